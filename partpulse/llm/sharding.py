"""Co-locate linked documents in evenly sized shards using balanced label propagation (Ugander, Backstrom, 2013).

Documents with identical text move together as one *unit*. Each unit gets an initial shard. In each pass, a unit
requests the shard with most of its neighbours, and each shard accepts the highest-gain requests that fit its quota.
A final rebalancing step moves the lowest-degree units from overloaded to underloaded shards. All work uses built-in
Spark operators, and only shard-level statistics are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    create_map,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    map_keys,
    octet_length,
    pmod,
    row_number,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from partpulse.functions.columns import record
from partpulse.llm.corpus import (
    document_key,
    doc_id_from_key,
    text_or_empty,
    join_results,
)
from partpulse.operators.joins import compute_key_salts, salted_join
from partpulse.operators.ordering import Ordering
from partpulse.sinks.scratch import Materializer, eager_checkpoint, scratch_tables

# Requests with similar gain are accepted by hash bucket, so quotas can be enforced without sorting units.
_NUM_BUCKETS = 256
_HEAVY_UNITS_PER_SHARD = 16
_PIECES_PER_SHARE = 4


def long_line_keys(min_bytes: int = 200) -> Column:
    """Return hash keys that link documents sharing a long line, such as a paragraph."""
    lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: octet_length(line) >= min_bytes
    )
    return transform(lines, lambda line: xxhash64(line))


@dataclass(frozen=True)
class Sharder:
    """Plans ``shards`` shards in ``passes`` passes, during which a shard may exceed its target size by ``slack``."""

    shards: int = 16
    passes: int = 4
    slack: float = 0.1

    def plan(self, docs: DataFrame, link_keys: Column) -> DataFrame:
        """Build a manifest of each row's ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``document`` key.

        ``link_keys`` is an array column; documents that share a non-null element are linked. ``size`` is the full
        text's UTF-8 byte length plus 1, with null text treated as empty. A shard deviates from the target size by
        roughly the size of the last units moved in rebalancing, unless it holds a single unit larger than the target.
        Identical texts are co-located unless their total size exceeds the target. Slots are zero-based within each
        shard and ordered by hash. Null ids and duplicate rows get no special handling: each row has its own slot.
        """
        text = text_or_empty()
        size = (octet_length(text).cast("long") + 1).alias("size")
        checksum = crc32(text).alias("text_crc32")
        keys = transform(array_compact(link_keys), lambda key: xxhash64(key)).alias(
            "keys"
        )
        order = Ordering([xxhash64("document"), "document"], group=["shard"])
        with scratch_tables(docs.sparkSession) as materialize:
            rows = materialize(
                docs.select(document_key().alias("document"), size, checksum, keys)
            )
            numbered = order.with_running_sums(
                order.in_blocks(self._with_shards(rows, materialize)), rows=lit(1)
            )
        doc_id = doc_id_from_key(col("document")).alias("doc_id")
        slot = (col("rows") - 1).alias("slot")
        return numbered.select(doc_id, "size", "text_crc32", "shard", slot, "document")

    def _with_shards(self, rows: DataFrame, materialize: Materializer) -> DataFrame:
        total_size, row_count = rows.agg(zeroifnull(F.sum("size")), count("*")).first()
        target_size = total_size / self.shards
        rows = self._with_units(rows, target_size)
        units = materialize(
            rows.groupBy("unit").agg(
                F.sum("size").alias("weight"), count("*").alias("count")
            )
        )
        assigned, loads = self._propagate(
            self._dealt(units),
            _build_edges(rows, materialize),
            target_size,
            materialize,
        )
        rebalanced = self._levelled(
            assigned,
            [load - target_size for load in loads],
            light=total_size // max(row_count, 1),
        )
        return salted_join(
            rows.drop("keys"), rebalanced, "unit", compute_key_salts(units, "unit")
        )

    def _with_units(self, rows: DataFrame, target_size: float) -> DataFrame:
        """Add a ``unit`` column. Duplicate groups larger than ``target_size`` are split into several linked units."""
        text_hash = col("document.text_hash")
        weights = rows.groupBy(text_hash).agg(F.sum("size").alias("weight"))
        # Safe to collect: there are always fewer oversized groups than shards.
        oversized = weights.filter(col("weight") > target_size).collect()
        if not oversized:
            return rows.withColumn("unit", text_hash)
        entries = (
            item
            for key, weight in oversized
            for item in (key, int(_PIECES_PER_SHARE * weight / target_size))
        )
        num_splits = create_map(*(lit(item).cast("long") for item in entries))[
            text_hash
        ]
        is_unsplit = num_splits.isNull()
        split_id = pmod(xxhash64("document"), num_splits)
        keys = when(is_unsplit, col("keys")).otherwise(
            array_append(coalesce("keys", array()), text_hash)
        )
        return rows.withColumns(
            {
                "unit": when(is_unsplit, text_hash).otherwise(
                    xxhash64(text_hash, split_id)
                ),
                "keys": keys,
            }
        )

    def _dealt(self, units: DataFrame) -> DataFrame:
        """Assign each unit an initial ``shard``: snake-order round robin for the largest, hashing for the rest."""
        order = desc("weight"), "unit"
        largest = units.orderBy(*order).limit(_HEAVY_UNITS_PER_SHARD * self.shards)
        position = (row_number().over(Window.orderBy(*order)) - 1) % (2 * self.shards)
        assigned = largest.select(
            "unit", least(position, 2 * self.shards - 1 - position).alias("shard")
        )
        shard = coalesce("shard", pmod(xxhash64("unit"), lit(self.shards)).cast("int"))
        return units.join(broadcast(assigned), "unit", "left").select(
            "unit", "weight", shard.alias("shard")
        )

    def _propagate(
        self,
        units: DataFrame,
        edges: DataFrame,
        target_size: float,
        materialize: Materializer,
    ) -> tuple[DataFrame, list]:
        """Run label propagation on linked units only. Return all units with their ``degree``, and the shard loads."""
        degrees = edges.groupBy("unit").agg(count("*").alias("degree"))
        units = materialize(units.join(degrees, "unit", "left").fillna({"degree": 0}))
        linked, loads = units.filter("degree > 0"), self._sums(
            units.select("shard", "weight")
        )
        salts = eager_checkpoint(
            compute_key_salts(linked, "unit", "degree").toDF("neighbour", "salts")
        )
        for iteration in range(self.passes):
            requests = materialize(self._requests(linked, edges, salts, iteration))
            accepted = eager_checkpoint(
                self._admitted(
                    requests, [target_size * (1 + self.slack) - load for load in loads]
                )
            )
            decisions = requests.join(
                broadcast(accepted), ["target", "level", "lot"], "left"
            )
            load_deltas = decisions.filter("is_admitted").selectExpr(
                "stack(2, target, weight, shard, -weight)"
            )
            loads = [
                load + delta
                for load, delta in zip(loads, self._sums(load_deltas), strict=True)
            ]
            linked = decisions.withColumn(
                "shard", expr("if(is_admitted, target, shard)")
            ).select(*units.columns)
        return linked.union(units.filter("degree = 0")), loads

    def _requests(
        self, linked: DataFrame, edges: DataFrame, salts: DataFrame, iteration: int
    ) -> DataFrame:
        """Add each unit's requested ``target`` shard, log2 gain ``level`` (null if no gain) and hash bucket ``lot``."""
        neighbour_shards = linked.selectExpr("unit as neighbour", "shard as target")
        votes = (
            salted_join(edges, neighbour_shards, "neighbour", salts)
            .groupBy("unit", "target")
            .count()
        )
        votes_by_unit = votes.groupBy("unit").agg(
            expr("map_from_entries(collect_list((target, count))) as votes")
        )
        current, votes = col("shard"), col("votes")
        # Allow only one direction per shard pair in each pass; otherwise neighbours would swap shards indefinitely.
        allowed = F.filter(
            map_keys(votes),
            lambda target: ((current + target + iteration) % 2 == 0)
            == (current < target),
        )
        best = array_max(
            transform(
                allowed,
                lambda target: record(
                    votes=votes[target], tie=F.hash("unit", target), target=target
                ),
            )
        )
        return linked.join(votes_by_unit, "unit").select(
            *linked.columns,
            best["target"].alias("target"),
            floor(log2(best["votes"] - coalesce(votes[current], lit(0)))).alias(
                "level"
            ),
            pmod(F.hash("unit", lit(iteration)), lit(_NUM_BUCKETS)).alias("lot"),
        )

    def _admitted(self, requests: DataFrame, quotas: Sequence[float]) -> DataFrame:
        """Accept buckets within quota, highest gain first. A shard has at most 64 levels of ``_NUM_BUCKETS`` buckets."""
        quota = _lookup_by_shard(quotas, "target")
        buckets = (
            requests.filter("level >= 0")
            .groupBy("target", "level", "lot")
            .agg(F.sum("weight").alias("weight"))
        )
        running_weight = F.sum("weight").over(
            Window.partitionBy("target").orderBy(desc("level"), "lot")
        )
        eligible = buckets.filter(col("weight") <= quota)
        return eligible.select(
            "target", "level", "lot", (running_weight <= quota).alias("is_admitted")
        ).filter("is_admitted")

    def _levelled(
        self, units: DataFrame, imbalances: Sequence[float], light: int
    ) -> DataFrame:
        """Assign each unit its final ``shard``, range-partitioning surplus units by cumulative weight to fill deficits."""
        surpluses = [max(imbalance, 0.0) for imbalance in imbalances]
        order = Ordering(
            ["degree", greatest("weight", lit(light)), "unit"], group=["shard"]
        )
        ordered_units = order.with_running_sums(
            order.in_blocks(units), given=col("weight")
        )
        midpoint = col("given") - col("weight") / 2
        global_offset = (
            _lookup_by_shard([0.0, *accumulate(surpluses)], "shard") + midpoint
        )
        range_bounds = lit(
            [0.0, *accumulate(max(-imbalance, 0.0) for imbalance in imbalances[:-1])]
        )
        target_shard = (
            F.size(F.filter(range_bounds, lambda bound: bound <= global_offset)) - 1
        )
        shard = when(
            midpoint < _lookup_by_shard(surpluses, "shard"), target_shard
        ).otherwise(col("shard"))
        return ordered_units.select("unit", shard.alias("shard"))

    def _sums(self, weights: DataFrame) -> list[int]:
        """Return the total weight per shard from a DataFrame with columns in (shard, weight) order."""
        sums = dict(
            weights.toDF("shard", "weight").groupBy("shard").sum("weight").collect()
        )
        return [sums.get(shard, 0) for shard in range(self.shards)]


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write ``docs`` to a new Parquet directory, partitioned by ``shard`` and sorted by ``slot``.

    Duplicate rows (same id and text) all get the lowest of their slots.
    """
    assignments = manifest.groupBy("document").agg(
        F.min("shard").alias("shard"), F.min("slot").alias("slot")
    )
    ordered = (
        join_results(docs, assignments)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    ordered.write.partitionBy("shard").parquet(path)


def _build_edges(rows: DataFrame, materialize: Materializer) -> DataFrame:
    """Build bidirectional (``unit``, ``neighbour``) edges, linking units that share a key to the one with the lowest id."""
    unit_keys = materialize(
        rows.select("unit", explode("keys").alias("key")).distinct()
    )
    key_stats = unit_keys.groupBy("key").agg(
        F.min("unit").alias("hub"), count("*").alias("count")
    )
    hubs = materialize(key_stats.filter("count > 1"))
    edges = (
        salted_join(unit_keys, hubs, "key", compute_key_salts(hubs, "key"))
        .filter("unit != hub")
        .select("unit", "hub")
    )
    return materialize(
        edges.distinct().selectExpr(
            "stack(2, unit, hub, hub, unit) as (unit, neighbour)"
        )
    )


def _lookup_by_shard(values: Sequence[float], shard_col: str) -> Column:
    return lit([float(value) for value in values])[col(shard_col)]
