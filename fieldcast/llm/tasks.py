"""Helpers for running NumPy code on size-bounded chunks of text inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldcast.llm.arrays import lengths_to_offsets, run_offsets
from fieldcast.session import defaults
from fieldcast.shipping import ship_library
from fieldcast.sources.scratch import materialize, materialized

# Intermediate arrays use a few dozen times as much memory as the input text.
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Fields = tuple[np.ndarray | pa.Array | list, ...]

_MATERIALIZE_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def store(table: DataFrame, name: str) -> DataFrame:
    """Materialize ``table`` to shared storage with skew join handling and shuffle file cleanup."""
    with defaults(table.sparkSession, _MATERIALIZE_CONF):
        return materialize(table, name)


@contextmanager
def stored(table: DataFrame, name: str) -> Iterator[DataFrame]:
    """Materialize a large intermediate result like :func:`store`, deleting its files on exit."""
    with defaults(table.sparkSession, _MATERIALIZE_CONF), materialized(
        table, name
    ) as stored_table:
        yield stored_table


def prepare_session(spark: SparkSession) -> None:
    """Configure a session for Python tasks. The settings persist because evaluation is lazy.

    Arrow batches are limited to ``BATCH_BYTES`` unless the user has configured a size. The JVM and
    Python hold several copies of each batch, and larger batches would be split into chunks anyway.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    ship_library(spark)


def text_or_empty(column: Column | str = "text") -> Column:
    """Cast a column to valid UTF-8 text, replacing nulls with the empty string."""
    column = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of ``texts``, each exceeding ``chunk_bytes`` by at most one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = run_offsets(starts // chunk_bytes).tolist()
    return map(slice, boundaries, boundaries[1:])


def map_batches(
    table: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Fields]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition.

    Input columns are passed by position, and ``func`` yields tuples of columns in ``schema`` order.
    """
    prepare_session(table.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fields in func(batches):
            yield pa.record_batch(list(fields), schema=arrow_schema)
        # The worker is reused across tasks and would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()

    return table.toDF(*(f"_{i}" for i in range(len(table.columns)))).mapInArrow(
        process_partition, spark_schema
    )


def map_chunks(table: DataFrame, func: Callable[..., Fields], schema: str) -> DataFrame:
    """Apply ``func`` to each chunk, producing any number of output rows.

    ``func`` receives one argument per column. The first column must contain the texts.
    """

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Fields]:
        for batch in batches:
            for rows in chunks(batch.column(0)):
                yield func(*batch[rows].columns)

    return map_batches(table, process_chunks, schema)


def with_computed_columns(
    table: DataFrame,
    func: Callable[..., Fields],
    schema: str,
    *inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to chunks of ``inputs``.

    The first input must contain the texts, and ``func`` must return one row per input row. Only
    ``inputs`` are sent to the Python worker, and no shuffle is needed.
    """
    prepare_session(table.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        slices = chunks(columns[0], chunk_bytes)
        results = (func(*(column[rows] for column in columns)) for rows in slices)
        batches = [
            pa.record_batch(list(fields), schema=arrow_schema) for fields in results
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Wrap the UDF in explode() so that predicate pushdown can't cause a second evaluation.
    struct_col = unique_column_name(table, "computed")
    computed = table.withColumn(
        struct_col, explode(array(arrow_udf(process_batch, spark_schema)(*inputs)))
    )
    return computed.withColumns(
        {field: col(struct_col)[field] for field in spark_schema.names}
    ).drop(struct_col)


def unique_column_name(table: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``table``."""
    existing_names = {name.lower() for name in table.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name
