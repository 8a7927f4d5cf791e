"""Read and write a corpus as compressed binary files of token ids.

A token directory contains ``shards/``, with files in the :mod:`fieldcast.llm.token_shard` format,
and ``manifest/``, a Parquet table of each shard's start offset in the global token stream. The
manifest is written last.
"""

from __future__ import annotations

import posixpath
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, conv, spark_partition_id, substring

from fieldcast.llm.arrays import run_offsets
from fieldcast.llm.documents import document_key, doc_id_from_key
from fieldcast.llm.tasks import (
    BATCH_BYTES,
    Fields,
    chunks,
    map_batches,
    store,
    text_or_empty,
)
from fieldcast.llm.token_shard import HEADER_DTYPE, ShardBuilder, TokenShard
from fieldcast.llm.tokenizing import shared_encoder
from fieldcast.operators.ordering import with_exclusive_cumsums

_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 23,
    percentile: float = 90,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids in ``doc_id`` order.

    ``path`` must not already exist. Shards roll over at a document boundary soon after reaching
    ``shard_tokens``. A null text produces only ``end_id``. Every row is written, including
    duplicates. Rows with the same id are ordered by text hash, and null ids sort last.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Use the input partition id as the last range key so heavily duplicated rows don't cause skew.
    keyed = docs.select(
        "text", document_key().alias("key"), spark_partition_id().alias("input")
    )
    sort_cols = ["key.unnamed", "key.id", "key.digest"]
    sorted_docs = keyed.repartitionByRange(*sort_cols, "input").sortWithinPartitions(
        *sort_cols
    )
    encode = partial(_encode_shards, definition, end_id, shard_tokens, percentile)
    shards = map_batches(
        sorted_docs.select(text_or_empty(), doc_id_from_key(col("key"))),
        encode,
        "file binary",
    )

    # The text sink writes each row's raw bytes followed by a newline. Writing one row per file uses
    # Spark's commit protocol on any file system, so task retries leave no orphaned files.
    writer = shards.select(col("file").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(posixpath.join(path, "shards"), compression="none")

    header_fields = {"shard": "number", "n_docs": "docs", "n_tokens": "tokens"}
    header_cols = [
        _parse_header_field(field).alias(name) for name, field in header_fields.items()
    ]
    shard_sizes = store(
        _read_shard_files(docs.sparkSession, path).select("file", *header_cols),
        "shards",
    )
    manifest = with_exclusive_cumsums(
        shard_sizes, {"start": col("n_tokens")}, ["shard"]
    )
    manifest.write.parquet(posixpath.join(path, "manifest"))


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Read token files into a DataFrame with one row per document.

    The columns are ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if ``with_ids`` is true,
    ``ids``. ``start`` is the document's offset in the global token stream. The checksum is computed
    over the decoded token ids as little-endian unsigned 32-bit integers.
    """
    token_cols = ["ids"] if with_ids else []
    schema = (
        "shard bigint, doc_id bigint, offset bigint, n_tokens bigint, ids_crc32 bigint"
    )
    docs = map_batches(
        _read_shard_files(spark, path).select("content"),
        partial(_decode_shards, with_ids),
        f"{schema}, ids array<bigint>" if with_ids else schema,
    )
    shard_starts = spark.read.parquet(posixpath.join(path, "manifest")).select(
        "shard", "start"
    )
    doc_start = (col("start") + col("offset")).alias("start")
    return docs.join(shard_starts, "shard").select(
        "doc_id", doc_start, "n_tokens", "ids_crc32", *token_cols
    )


def _read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(posixpath.join(path, "shards"))
    return files.filter("length > 0").select(
        col("_metadata.file_name").alias("file"), "content"
    )


def _encode_shards(
    definition: str,
    end_id: int,
    shard_tokens: int,
    percentile: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Fields]:
    encoder = shared_encoder(definition)
    builder = ShardBuilder(percentile)
    shard_numbers = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        texts, doc_ids = batch.columns
        # Each distinct word is looked up once per chunk, so larger chunks are more efficient.
        for rows in chunks(texts, BATCH_BYTES):
            tokens, offsets = encoder.encode(texts[rows])
            builder.add(
                doc_ids[rows],
                np.diff(offsets) + 1,
                np.insert(tokens, offsets[1:], end_id),
            )
            if builder.n_tokens >= shard_tokens:
                yield ([builder.content(next(shard_numbers))],)
                builder = ShardBuilder(percentile)
    if builder.n_tokens:
        yield ([builder.content(next(shard_numbers))],)


def _parse_header_field(field: str) -> Column:
    dtype, offset = HEADER_DTYPE.fields[field]
    big_endian_bytes = (
        substring("content", offset + n, 1) for n in range(dtype.itemsize, 0, -1)
    )
    return conv(F.hex(concat(*big_endian_bytes)), 16, 10).cast("bigint")


def _decode_shards(
    with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Fields]:
    for batch in batches:
        for content in batch.column(0):
            shard = TokenShard(content.as_buffer())
            boundaries = run_offsets(shard.doc_offsets[:-1] // _TOKENS_PER_BATCH)
            for start, stop in zip(boundaries, boundaries[1:]):
                offsets = shard.doc_offsets[start : stop + 1]
                tokens = shard.tokens(offsets[0], offsets[-1])
                local_offsets = offsets - offsets[0]
                checksums = list(map(zlib.crc32, np.split(tokens, local_offsets[1:-1])))
                token_cols = (
                    [pa.ListArray.from_arrays(local_offsets, tokens.astype(np.int64))]
                    if with_ids
                    else []
                )
                shard_numbers = np.full(stop - start, shard.number)
                doc_ids = shard.doc_ids[start:stop]
                yield shard_numbers, doc_ids, offsets[:-1], np.diff(
                    offsets
                ), checksums, *token_cols
