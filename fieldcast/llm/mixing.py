"""Mix sources to target weights using full epochs followed by a quality-weighted sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    struct,
    to_json,
    when,
    xxhash64,
)

from fieldcast.functions.sql_text import quoted
from fieldcast.llm.arrays import reduce_lists
from fieldcast.llm.documents import document_key, doc_id_from_key, join_document_results
from fieldcast.llm.fitting import uniform
from fieldcast.llm.tasks import Fields, store, text_or_empty, with_computed_columns
from fieldcast.llm.words import is_word_byte, get_bytes_and_offsets, word_bounds
from fieldcast.operators.ordering import with_exclusive_cumsums

# Fallback weight for documents with missing or non-positive quality, so they are sampled last.
_MIN_QUALITY = 1e-30


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``budget`` times the corpus word count, capped at ``max_epochs``.

    ``quality`` names a column of document sampling weights. If unset, a document's weight is the
    fraction of its word bytes that are not ASCII digits or punctuation.
    """

    budget: float = 1.5
    max_epochs: int = 2
    quality: str | None = None
    seed: int = 42


def plan_mix(
    docs: DataFrame, source_weight: Column, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute each row's number of ``copies`` in the mix and the words they add (``taken``).

    ``source_weight`` may reference ``source``, ``source_size`` and ``rank``, the source's
    zero-based index in code point order. Null is a separate source and ranks last. Each source's
    ``target`` is its weighted share of the budget, with any shortfall redistributed to the others.

    Each source contributes as many full epochs as fit. The remainder is sampled in order of
    Efraimidis-Spirakis exponential keys, ``-ln(u) / quality``, for as long as the total moves
    closer to the target, so a source misses its target by at most half a document. Keys are
    hash-based, so reruns are deterministic. Texts with no words are never selected, and duplicate
    rows are counted separately.
    """
    plan_df = _compute_copy_counts(docs, source_weight, settings)
    return plan_df.select(
        doc_id_from_key(col("key")).alias("doc_id"),
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "source",
        "copies",
    )


def mix_documents(
    docs: DataFrame, source_weight: Column, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Replicate each row, unchanged, according to the copy counts from :func:`plan_mix`.

    Rows are replicated individually, so heavily duplicated rows do not cause task skew. If a
    source's budget runs out within a group of duplicates, only those that fit get an extra copy.
    """
    min_copies = F.min("copies")
    aggs = [
        min_copies.alias("copies"),
        (F.sum("copies") - min_copies * count("*")).alias("more"),
    ]
    counts_df = (
        _compute_copy_counts(docs, source_weight, settings).groupBy("key").agg(*aggs)
    )
    selected_df = store(counts_df.filter(col("copies") + col("more") > 0), "chosen")
    joined_df, result_col = join_document_results(
        docs, selected_df, document_key("source"), "inner"
    )
    exploded_copies = explode(array_repeat(lit(0), col(result_col).copies.cast("int")))
    mixed_df = joined_df.withColumn(result_col, exploded_copies).drop(result_col)
    extra_counts_df = selected_df.filter(col("more") > 0)
    return (
        mixed_df
        if extra_counts_df.isEmpty()
        else mixed_df.union(_select_extra_copies(docs, extra_counts_df))
    )


def add_source_targets(
    sizes_df: DataFrame, source_weight: Column, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``, for any number of sources."""
    ranked_df = with_exclusive_cumsums(
        sizes_df, {"rank": lit(1)}, [asc_nulls_last("source")]
    )
    weight = col("weight")
    capacity = col("source_size") * float(settings.max_epochs)
    sources_df = store(
        ranked_df.withColumn("weight", greatest(source_weight, lit(0.0))), "sources"
    )

    # Water-filling: the allocation per unit of weight increases as sources reach capacity.
    words_per_weight, prev_n_exhausted = 0.0, None
    while True:
        is_exhausted = capacity <= words_per_weight * weight
        n_exhausted, total_words, allocated_words, remaining_weight = sources_df.agg(
            count_if(is_exhausted),
            F.sum("source_size"),
            F.sum(when(is_exhausted, capacity).otherwise(0)),
            F.sum(when(~is_exhausted, weight)),
        ).first()
        if n_exhausted == prev_n_exhausted or not remaining_weight:
            return sources_df.select(
                *sizes_df.columns,
                least(capacity, words_per_weight * weight).alias("target"),
            )
        words_per_weight = max(
            words_per_weight,
            (settings.budget * total_words - allocated_words) / remaining_weight,
        )
        prev_n_exhausted = n_exhausted


def _compute_copy_counts(
    docs: DataFrame, source_weight: Column, settings: MixSettings
) -> DataFrame:
    input_quality = col(settings.quality) if settings.quality else lit(None)
    df = docs.select(
        document_key("source").alias("key"),
        "source",
        "text",
        input_quality.cast("double").alias("given"),
    )
    df = with_computed_columns(
        df, _compute_text_stats, "size bigint, lettered double", text_or_empty()
    )
    quality = nanvl("given", lit(0.0)) if settings.quality else col("lettered")
    sampling_key = -log(uniform(lit(settings.seed), "key")) / greatest(
        quality, lit(_MIN_QUALITY)
    )
    df = store(df.select("key", "source", "size", sampling_key.alias("race")), "sizes")

    size = col("size")
    source_size = col("source_size")
    target = col("target")
    sizes_df = df.groupBy("source").agg(F.sum(size).alias("source_size"))
    targets_df = add_source_targets(
        sizes_df, source_weight, settings
    ).withColumnRenamed("source", "of")
    cumulative_df = with_exclusive_cumsums(
        df, {"before": size}, ["race", "key"], by=["source"]
    )
    epochs = floor(target / source_size)
    has_extra_copy = col("before") + size / 2 <= target - epochs * source_size
    copies = when(size > 0, epochs + has_extra_copy.cast("int")).otherwise(0)
    plan_df = cumulative_df.join(targets_df, col("source").eqNullSafe(col("of")))
    return plan_df.withColumn("copies", copies)


def _select_extra_copies(docs: DataFrame, extra_counts_df: DataFrame) -> DataFrame:
    """Select ``more`` rows per ``key``. Numbering is range-partitioned as keys may be skewed."""
    row_struct = struct(*map(quoted, docs.columns)).alias("row")
    df = docs.select(document_key("source").alias("key"), row_struct).join(
        extra_counts_df, "key"
    )
    df = df.withColumn("draw", xxhash64(to_json("row")))
    numbered_df = with_exclusive_cumsums(df, {"before": lit(1)}, ["draw"], by=["key"])
    return numbered_df.filter(col("before") < col("more")).select("row.*")


def _compute_text_stats(texts: pa.Array) -> Fields:
    data, offsets = get_bytes_and_offsets(texts)
    is_letter = ((data | 0x20) - np.uint8(ord("a")) < 26) | (data >= 0x80)
    letter_bytes, word_bytes = (
        reduce_lists(np.add, mask, offsets) for mask in (is_letter, is_word_byte(data))
    )
    return np.diff(word_bounds(data, offsets)[2]), letter_bytes / word_bytes.clip(min=1)
