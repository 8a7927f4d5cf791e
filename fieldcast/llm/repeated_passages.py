"""Deduplicate long repeated passages across a corpus using a sparse suffix array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, count, struct, when

from fieldcast.llm.arrays import (
    covered,
    lengths_to_offsets,
    list_parent_indices,
    reduce_lists,
    run_offsets,
)
from fieldcast.llm.documents import KEY_TYPE, document_key, join_document_results
from fieldcast.llm.sparse_suffixes import SparseSuffixIndex
from fieldcast.llm.tasks import (
    Fields,
    map_batches,
    map_chunks,
    unique_column_name,
    store,
    stored,
    text_or_empty,
    with_computed_columns,
)
from fieldcast.llm.words import from_bytes, get_bytes_and_offsets, word_bounds

_ANCHOR_SCHEMA = f"key {KEY_TYPE}, position int, anchor bigint"
_SUFFIX_SCHEMA = f"{_ANCHOR_SCHEMA}, before binary, after binary"
_MATCH_SCHEMA = f"key {KEY_TYPE}, start int, end int, copy boolean, window bigint"
_COUNTS_SCHEMA = "n_words bigint, repeated_words bigint, removed_words bigint"


def remove_repeated_passages(
    docs: DataFrame, index: SparseSuffixIndex = SparseSuffixIndex()
) -> DataFrame:
    """Remove duplicate passages of at least ``index.min_words`` words from ``text``.

    The first occurrence, ordered by ``doc_id`` and then position, is kept. Repeats within a
    document are also removed. Words are split on ASCII whitespace and must match exactly.

    Adds ``n_words``, ``repeated_words`` (including first occurrences), ``removed_words`` and
    ``removed_spans`` (half-open ranges of word positions). No rows are dropped, but a text may
    become empty. Null texts stay null. Rows with the same id and text are treated as one document
    and get the same result.
    """
    spans = _find_repeated_spans(docs.select("doc_id", "text"), index)
    joined, result_col = join_document_results(docs, spans, document_key())

    cleaned_col = unique_column_name(joined, "rest")
    schema = f"{cleaned_col} string, {_COUNTS_SCHEMA}, removed_spans array<struct<start: int, end: int>>"
    cleaned = with_computed_columns(
        joined, _remove_spans, schema, text_or_empty(), col(result_col).spans
    )
    return cleaned.withColumn(
        "text", when(col("text").isNotNull(), col(cleaned_col))
    ).drop(result_col, cleaned_col)


def _find_repeated_spans(docs: DataFrame, index: SparseSuffixIndex) -> DataFrame:
    """Return the repeated ``spans`` of each document that has any.

    Spans may overlap. ``copy`` is true for occurrences after the first.
    """
    positions = _find_repeated_anchors(docs, index)
    candidates, result_col = join_document_results(
        docs, positions, document_key(), "inner", once=True
    )
    candidates = candidates.select(
        text_or_empty(), document_key(), col(result_col).positions
    )

    # Range partitioning can split one anchor's suffixes across partitions, so a passage may occur
    # in any number of documents. The partition count is explicit because Spark would otherwise
    # coalesce partitions of repetitive, highly compressible text.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = ["anchor", "after", "key", "position"]
    with stored(
        map_chunks(candidates, index.suffixes, _SUFFIX_SCHEMA), "suffixes"
    ) as suffixes:
        suffix_array = suffixes.repartitionByRange(
            num_partitions, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        matches = store(
            map_batches(suffix_array, index.matches, _MATCH_SCHEMA), "matches"
        )

    in_batch_spans = matches.filter(col("window").isNull()).drop("window")
    spans = in_batch_spans.unionByName(
        _find_cross_batch_repeats(matches.dropna(subset="window"))
    )
    span_list = collect_list(struct("start", "end", "copy")).alias("spans")
    return store(spans.groupBy("key").agg(span_list), "spans")


def _find_repeated_anchors(docs: DataFrame, index: SparseSuffixIndex) -> DataFrame:
    """Return the ``positions`` of repeated anchors in each document.

    Most anchors occur only once and can be excluded from the sort.
    """
    anchor_rows = map_chunks(
        docs.select(text_or_empty(), document_key()), index.anchors, _ANCHOR_SCHEMA
    )
    with stored(anchor_rows, "anchors") as anchors:
        repeated_anchors = store(
            anchors.groupBy("anchor").count().filter(col("count") > 1), "recurring"
        )
        per_document = anchors.join(repeated_anchors, "anchor", "semi").groupBy("key")
        return store(
            per_document.agg(collect_set("position").alias("positions")), "positions"
        )


def _find_cross_batch_repeats(windows: DataFrame) -> DataFrame:
    """Return spans for windows repeated across batches, given each batch's first occurrences."""
    location = struct("key", "start")
    window_stats = windows.groupBy("window").agg(
        F.min(location).alias("first"), count("*").alias("n")
    )
    repeated = windows.join(window_stats.filter(col("n") > 1), "window")
    return repeated.select(
        "key", "start", "end", (location != col("first")).alias("copy")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Fields:
    data, offsets = get_bytes_and_offsets(texts)
    word_starts, _, word_offsets = word_bounds(data, offsets)
    base_offsets = np.repeat(
        word_offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    start, end, is_copy = (
        field.to_numpy(zero_copy_only=False) for field in spans.flatten().flatten()
    )
    start = start + base_offsets
    end = end + base_offsets
    is_repeated = covered(start, end, len(word_starts))
    is_removed = covered(start[is_copy], end[is_copy], len(word_starts))

    word_to_text = list_parent_indices(word_offsets)
    runs = run_offsets(2 * word_to_text + is_removed)
    span_starts = runs[:-1][is_removed[runs[:-1]]]
    span_ends = runs[1:][is_removed[runs[:-1]]]
    text_idx = word_to_text[span_starts]
    # Also remove the whitespace that follows each span.
    next_word_starts = np.append(word_starts, len(data))[span_ends]
    keep_mask = ~covered(
        word_starts[span_starts],
        np.minimum(next_word_starts, offsets[text_idx + 1]),
        len(data),
    )
    cleaned_texts = from_bytes(
        data[keep_mask], lengths_to_offsets(reduce_lists(np.add, keep_mask, offsets))
    )

    bounds = [
        pa.array(bound - word_offsets[text_idx], pa.int32())
        for bound in (span_starts, span_ends)
    ]
    removed_spans = pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)),
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
    )
    counts = (
        reduce_lists(np.add, mask, word_offsets) for mask in (is_repeated, is_removed)
    )
    return cleaned_texts, np.diff(word_offsets), *counts, removed_spans
