"""Batch and streaming readers for point JSON files in a landing folder."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from fnmatch import fnmatchcase
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    count,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    xxhash64,
)

from fieldcast.schema import POINT_FILE_NAME
from fieldcast.session import defaults
from fieldcast.sources.storage import Folder
from fieldcast.sources.tables import local_table, stream_reader

log = logging.getLogger(__name__)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_FILE_READ_OPTIONS = {
    "pathGlobFilter": POINT_FILE_NAME.format(latitude="*", longitude="*"),
    "recursiveFileLookup": True,
}


def _build_file_columns(path: Column, body: Column) -> list[Column]:
    """Build the ``file_id`` (full path), ``file_name`` and ``body`` columns."""
    return [
        path.alias("file_id"),
        substring_index(path, "/", -1).alias("file_name"),
        body.cast("string").alias("body"),
    ]


def _select_file_contents(files_df: DataFrame) -> DataFrame:
    normalized_uri = regexp_replace("_metadata.file_path", r"\A(\w+):///", "$1:/")
    path = url_decode(replace(normalized_uri, lit("+"), lit("%2B")))
    return files_df.select(_build_file_columns(path, col("content")))


def _read_non_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    # Cap listing parallelism: by default Spark starts a task for each of thousands of run folders.
    with defaults(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(2 * spark.sparkContext.defaultParallelism)},
    ):
        return (
            spark.read.format("binaryFile").options(**_FILE_READ_OPTIONS).load(folder)
        )


def _list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of each zero-byte point file, distributing run folders across tasks."""
    uri = Folder(spark, folder).uri
    pattern = _FILE_READ_OPTIONS["pathGlobFilter"]
    arrow_uri = quote(uri.replace("s3a://", "s3://", 1), safe=":/@")
    schema = "path string, open boolean"
    try:
        fs.FileSystem.from_uri(arrow_uri)
    except (pa.ArrowException, OSError) as error:
        log.warning("files of no bytes under %s will get no verdict: %s", folder, error)
        return local_table(spark, [], schema)

    def expand_directories(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = fs.FileSystem.from_uri(arrow_uri)
            for batch in batches:
                entries = [entry for entry in batch.to_pylist() if not entry["open"]]
                for subdir in batch.filter(batch["open"])["path"].to_pylist():
                    for info in filesystem.get_file_info(
                        fs.FileSelector(root + subdir, True, recursive)
                    ):
                        needs_listing = (
                            info.type == fs.FileType.Directory and not recursive
                        )
                        if (
                            needs_listing
                            or info.size == 0
                            and fnmatchcase(info.base_name, pattern)
                        ):
                            entries.append(
                                {
                                    "path": info.path.removeprefix(root),
                                    "open": needs_listing,
                                }
                            )
                yield pa.RecordBatch.from_pylist(entries, batch.schema)

        # Skip hidden paths, as Spark's file scan does.
        return entries_df.mapInArrow(list_entries, schema).filter(
            ~col("path").rlike(r"/(\.|_[^/=]*(/|$))")
        )

    runs_df = expand_directories(
        local_table(spark, [("", True)], schema), recursive=False
    )
    empty_files_df = expand_directories(
        runs_df.repartition(spark.sparkContext.defaultParallelism, "path"), True
    )
    return empty_files_df.withColumn("path", concat(lit(uri), "path"))


def scan_point_json(spark: SparkSession, folder: str) -> DataFrame:
    """Scan ``folder`` recursively, reading each point file into a single row on an executor.

    Spark's scan skips zero-byte files, which interrupted downloads leave behind.
    These are listed separately so that they also get a validation status.
    """
    empty_files_df = _list_empty_files(spark, folder).select(
        _build_file_columns(col("path"), lit(""))
    )
    return _select_file_contents(_read_non_empty_files(spark, folder)).unionByName(
        empty_files_df
    )


def landing_fingerprint(spark: SparkSession, folder: str) -> str:
    """Return a fingerprint that changes if a non-empty point file is added, removed or rewritten."""
    checksum_expr = bit_xor(xxhash64("path", "length", "modificationTime"))
    n_files, checksum = (
        _read_non_empty_files(spark, folder).agg(count("*"), checksum_expr).first()
    )
    return f"{Folder(spark, folder).uri}: {n_files} files, {checksum}"


def stream_point_json(spark: SparkSession, folder: str) -> DataFrame:
    """Stream point files as they arrive under ``folder``.

    Files must appear atomically, for example through a rename. Zero-byte files are skipped.
    """
    reader = stream_reader(spark).format("binaryFile").schema(_FILE_SCHEMA)
    return _select_file_contents(reader.options(**_FILE_READ_OPTIONS).load(folder))
