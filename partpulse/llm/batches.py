"""Run numpy kernels over a text column in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partpulse.llm.corpus import decodable_text, with_struct_fields
from partpulse.workers import distribute_package

# Kernels use tens of bytes of memory per input byte. Texts are never split, so a long one can exceed this size.
CHUNK_BYTES = 2**19
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the workers, and cap the Arrow batch size for long texts unless it is already configured."""
    distribute_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(8 * CHUNK_BYTES))


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused and would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    # The system pool uses the same allocator as numpy.
    pa.system_memory_pool().release_unused()


def chunks(texts: pa.Array) -> Iterator[slice]:
    """Split non-null ``texts`` into consecutive slices of about ``CHUNK_BYTES`` each."""
    # Add a per-row overhead: sketches and other fixed-size results use memory even for an empty text.
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 256, dtype=np.int64)
    chunk_starts = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def annotate(
    docs: DataFrame,
    kernel: Callable[..., Sequence],
    output_ddl: str,
    *extra_columns: Column,
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` by running ``kernel`` on the texts; null texts are treated as empty.

    The kernel takes a list of texts and an Arrow array for each of the ``extra_columns``, and returns one sequence
    per output column. Only the kernel's inputs are serialized to Python, and there is no shuffle.
    """
    prepare_workers(docs.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    def run_kernel(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        output_chunks = [pa.array([], pa.struct(fields))]
        for chunk in chunks(texts):
            results = kernel(
                texts[chunk].to_pylist(), *(array[chunk] for array in extra_arrays)
            )
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(results, fields, strict=True)
            ]
            output_chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        release_memory()
        return pa.concat_arrays(output_chunks)

    # Kernels are deterministic. Marking the UDF nondeterministic stops Spark re-evaluating it to filter on its result.
    kernel_udf = arrow_udf(run_kernel, schema).asNondeterministic()
    return with_struct_fields(docs, kernel_udf(decodable_text(), *extra_columns))
