"""Schemas and readers for the tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from fieldcast.schema import ADVICE_COLUMNS, KEY, PANEL_COLUMNS, PROBS, stage_schema

# Tables with a fixed schema. Others, such as feature tables, use the schema stored in their files.
SCHEMAS = {
    "download_runs": (
        "run_id bigint, requested_at timestamp_ntz, latitudes array<double>, "
        "longitudes array<double>, start_date string, end_date string, variables array<string>"
    ),
    "point_files": (
        "file_id bigint, run_id bigint, file_name string, fetched_at timestamp_ntz, body string"
    ),
    "weather_readings": (
        "fetch_id bigint, fetched_at timestamp_ntz, date string, variable string, value double, "
        "latitude double, longitude double"
    ),
    "daily_csv_files": "file_id bigint, file_name string, body string",
    "daily_weather": f"date string, {stage_schema(PANEL_COLUMNS[1:])}",
    "clean_days": stage_schema(PANEL_COLUMNS),
    "day_scores": stage_schema((*KEY, *PROBS)),
    "holdout_scores": (
        "experiment_id bigint, label string, scheme string, model string, fold int, truth int, "
        "prob double"
    ),
    "issued_advice": stage_schema(ADVICE_COLUMNS),
}

# Size each micro-batch to about one full input split per core.
_BATCH_BYTES_PER_CORE = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, applying its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader with micro-batches sized to the cluster."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream."""
    reader = stream_reader(spark).schema(read_table(spark, data_dir, name).schema)
    # Use a glob pattern so that the path can be either a single file or a folder.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows (e.g. model coefficients) without Python tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
