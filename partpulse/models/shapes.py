"""Similarity search and clustering of product demand patterns, independent of volume."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    get,
    lit,
    sqrt,
    transform,
    zip_with,
)

from partpulse.functions.arrays import array_sum
from partpulse.functions.columns import with_columns_computed_once
from partpulse.models.linear import MAX_ITERATIONS
from partpulse.operators import series
from partpulse.operators.neighbours import nearest_neighbours
from partpulse.operators.ordering import Ordering
from partpulse.periods import HALF_YEAR, REPORT_WEEK, Span
from partpulse.plans.rules import is_regular
from partpulse.sinks.scratch import eager_checkpoint
from partpulse.sources.schemas import PAIR_KEYS, PART_FIRST_KEYS
from partpulse.sources.warehouse import Warehouse

SEED = 7
# Partition sizing: keep some parallelism for small inputs and scale the task count for large ones.
MIN_SHAPES_PER_TASK = 25_000
MAX_SHAPES_PER_TASK = 1_000_000
PREFERRED_TASKS = 64


def similar_demand_neighbours(
    spark: SparkSession, source: str, week: int = REPORT_WEEK, top: int = 5
) -> DataFrame:
    """Find each regular product's nearest neighbours by correlation of weekly clicks over half a year.

    The search is approximate (see ``partpulse.operators.neighbours``); the returned correlations are exact.
    """
    non_constant = _regular_products(spark, source, week).filter(
        array_min("weekly_clicks") < array_max("weekly_clicks")
    )
    # Pearson correlation equals the cosine similarity of the mean-centred series.
    centred = transform(
        "weekly_clicks", lambda clicks: len(HALF_YEAR) * clicks - col("total_clicks")
    )
    norm = sqrt(array_sum(transform(centred, lambda value: F.pow(value, 2)), "double"))
    vector = transform(centred, lambda value: value / col("length")).alias("vector")
    key_order = Ordering(PART_FIRST_KEYS)
    vectors = key_order.in_blocks(
        with_columns_computed_once(non_constant, length=norm).select(*PAIR_KEYS, vector)
    )
    points = eager_checkpoint(
        key_order.with_running_sums(vectors, id=lit(1)).select(
            *PAIR_KEYS, "vector", "id"
        )
    )
    neighbour_keys = points.selectExpr(
        "id as neighbour_id",
        "mfr_name as neighbour_mfr",
        "part_number as neighbour_part",
    )
    neighbours = (
        nearest_neighbours(points, top)
        .join(points, "id")
        .join(neighbour_keys, "neighbour_id")
    )
    return neighbours.selectExpr(
        *PAIR_KEYS,
        "rank as neighbour_rank",
        "neighbour_mfr",
        "neighbour_part",
        "similarity as correlation",
    )


def demand_shape_clusters(
    spark: SparkSession, source: str, week: int = REPORT_WEEK, clusters: int = 8
) -> DataFrame:
    """Cluster regular products with k-means on their normalized weekly clicks over half a year."""
    clicked = _regular_products(spark, source, week).filter(col("total_clicks") > 0)
    shape = transform("weekly_clicks", lambda clicks: clicks / col("total_clicks"))
    clustered = _with_cluster_id(
        eager_checkpoint(
            clicked.select(*PAIR_KEYS, "total_clicks", shape.alias("shape"))
        ),
        clusters,
    )
    mean_shape = array(*(avg(get("shape", index)) for index in range(len(HALF_YEAR))))
    centroids = clustered.groupBy("cluster_id").agg(mean_shape.alias("centre"))
    squared_diffs = zip_with(
        "shape", "centre", lambda value, mean: F.pow(value - mean, 2)
    )
    distance = sqrt(array_sum(squared_diffs, "double")).alias("distance")
    return clustered.join(broadcast(centroids), "cluster_id").select(
        *PAIR_KEYS, "total_clicks", "cluster_id", distance
    )


def _regular_products(spark: SparkSession, source: str, week: int) -> DataFrame:
    regular = series.build_windows(
        Warehouse(spark, source).reportable_facts, Span.at(week)
    ).filter(is_regular())
    return with_columns_computed_once(
        regular,
        weekly_clicks=series.sums_or_zeros(HALF_YEAR),
        total_clicks=series.total(HALF_YEAR),
    )


def _with_cluster_id(shapes: DataFrame, clusters: int) -> DataFrame:
    row_count = shapes.count()
    if row_count == 0:
        return shapes.withColumn("cluster_id", lit(0))
    # Initial centroids are sampled by row position, so partitioning and sort order must depend only on the data.
    num_partitions = 1 + max(
        min(row_count // MIN_SHAPES_PER_TASK, PREFERRED_TASKS),
        row_count // MAX_SHAPES_PER_TASK,
    )
    repartitioned = shapes.repartition(num_partitions, *PAIR_KEYS).sortWithinPartitions(
        *PAIR_KEYS
    )
    features = array_to_vector("shape").alias("features")
    # The block solver fails when there are fewer distinct shapes than clusters.
    k_means = KMeans(
        k=clusters,
        seed=SEED,
        maxIter=MAX_ITERATIONS,
        solver="row",
        predictionCol="cluster_id",
    )
    return k_means.fit(repartitioned.select(features)).transform(
        shapes.select("*", features)
    )
