"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fieldcast.sources.storage import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the shared root that is deleted on application exit."""
    return (
        Folder(spark, get_shared_root(spark))
        .make_temporary_child(_generate_unique_name(purpose))
        .path
    )


def create_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path ending in ``name``, inside a new scratch folder."""
    return posixpath.join(create_scratch_folder(spark, "table"), name)


def materialize(table: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back to truncate its lineage."""
    return _write_and_reload(create_scratch_path(table.sparkSession, name), table)


@contextmanager
def materialized(table: DataFrame, name: str) -> Iterator[DataFrame]:
    """Materialize a large DataFrame for a ``with`` block, deleting its files on exit."""
    spark = table.sparkSession
    with Folder(spark, get_shared_root(spark)).temporary_child(
        _generate_unique_name("table")
    ) as folder:
        yield _write_and_reload((folder / name).path, table)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across the actions in a ``with`` block."""
    if table.is_cached:
        yield table
        return
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def _generate_unique_name(purpose: str) -> str:
    return f"fieldcast-{purpose}-{uuid.uuid4().hex}"


def _write_and_reload(path: str, table: DataFrame) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
