"""Quality rules based on per-document text metrics and per-host boilerplate line removal."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    expr,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from fieldcast.llm.arrays import (
    covered,
    list_parent_indices,
    reduce_lists,
    run_offsets,
    hash_integers,
    window_hashes,
    window_starts,
)
from fieldcast.llm.documents import document_key, join_document_results
from fieldcast.llm.tasks import (
    Fields,
    store,
    stored,
    text_or_empty,
    with_computed_columns,
)
from fieldcast.llm.words import is_word_byte, split_words, get_bytes_and_offsets

REPEAT_WINDOW_WORDS = 5

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality, boilerplate detection and minimum remaining content."""

    min_words: int = 10
    max_repeat_percent: int = 20
    # A line is removed if its document frequency within the host exceeds both thresholds.
    max_line_documents: int = 3
    max_line_share: float = 0.001
    # A document with removed lines is flagged as depleted if it falls below either threshold.
    min_chars_left: int = 40
    min_share_left: float = 0.2
    # Caps the document count allowed by ``max_line_share``, regardless of host size.
    line_documents_ceiling: int = 300


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add count metrics for ``text`` (all 0 if null). Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: words and the code points they contain;
    - ``n_symbols``: characters in ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by 5-grams that occur more than once in the text.
    """
    schema = ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS)
    return with_computed_columns(docs, _compute_text_metrics, schema, text_or_empty())


def normalize_line(line: Column) -> Column:
    """Lowercase, strip non-alphanumerics and replace numbers with 0 so dates and counters match."""
    return regexp_replace(
        regexp_replace(lower(line), r"[^\p{L}0-9]+", ""), "[0-9]+", "0"
    )


def strip_frequent_lines(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove lines from ``text`` that appear in too many documents from the same ``host``.

    Adds ``removed_lines``, ``removed_chars`` and a ``depleted`` flag. A line is counted once per
    document, and duplicate rows count as one document. Null is treated as a regular host. Lines
    with no letters or digits are neither removed nor counted, and null text stays null. Counting
    shuffles only hashes; texts are shuffled once, and only if the output ``text`` is used.
    """
    return _remove_lines(docs, _find_frequent_lines(docs, host, rules), host, rules)


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute metrics on the original text, strip frequent lines and add a ``kept`` flag.

    ``base_failed`` flags texts that are too short or too repetitive, including null and empty
    ones. ``kept`` is true unless ``base_failed`` or ``depleted`` is set. No rows are dropped.
    """
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    stripped_df = _remove_lines(
        add_text_metrics(docs), _find_frequent_lines(docs, host, rules), host, rules
    )
    return stripped_df.withColumns(
        {"base_failed": failed, "kept": ~failed & ~col("depleted")}
    )


def _find_frequent_lines(docs: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    """Return frequent line ``numbers`` and removed/total character counts per affected document."""
    # Compute the key before exploding; in the same select it would rehash the full text per line.
    keyed_df = docs.select(
        document_key(host).alias("key"), xxhash64(host).alias("host"), "text"
    )
    exploded_lines = posexplode(split(text_or_empty(), "\n")).alias("number", "line")
    hashed_df = keyed_df.select("key", "host", exploded_lines).withColumns(
        {"line": xxhash64(normalize_line(col("line"))), "chars": length("line")}
    )

    with stored(hashed_df, "lines") as all_lines_df:
        lines_df = all_lines_df.filter(col("line") != xxhash64(lit("")))
        doc_count = count_distinct("key")
        is_frequent = col("documents").isNotNull()
        share_threshold = rules.max_line_share * col("host_documents")
        frequent_df = (
            lines_df.groupBy("host", "line")
            .agg(doc_count.alias("documents"))
            .filter(col("documents") > rules.max_line_documents)
            .join(
                lines_df.groupBy("host").agg(doc_count.alias("host_documents")), "host"
            )
            .filter(
                col("documents")
                > least(share_threshold, lit(rules.line_documents_ceiling))
            )
        )
        removals_df = (
            lines_df.join(store(frequent_df, "frequent"), ["host", "line"], "left")
            .groupBy("key")
            .agg(
                collect_set(when(is_frequent, col("number"))).alias("numbers"),
                count_if(is_frequent).alias("lines"),
                F.sum(when(is_frequent, col("chars"))).alias("removed"),
                F.sum("chars").alias("chars"),
            )
            .filter(col("lines") > 0)
            # Duplicate rows inflate the sums, so divide by the number of copies.
            .withColumn("rows", expr("lines DIV size(numbers)"))
            .selectExpr(
                "key",
                "numbers",
                "removed DIV rows AS removed",
                "chars DIV rows AS chars",
            )
        )
        return store(removals_df, "removals")


def _remove_lines(
    docs: DataFrame, removals_df: DataFrame, host: str, rules: QualityRules
) -> DataFrame:
    joined_df, result_col = join_document_results(docs, removals_df, document_key(host))
    line_numbers, removed_chars, total_chars = (
        col(result_col)[field] for field in ("numbers", "removed", "chars")
    )
    min_chars = greatest(lit(rules.min_chars_left), rules.min_share_left * total_chars)
    output_columns = {
        "text": when(line_numbers.isNull(), col("text")).otherwise(
            _text_without_lines(line_numbers)
        ),
        "removed_lines": coalesce(array_size(line_numbers), lit(0)).cast("bigint"),
        "removed_chars": coalesce(removed_chars, lit(0)),
        "depleted": coalesce(total_chars - removed_chars < min_chars, lit(False)),
    }
    return joined_df.withColumns(output_columns).drop(result_col)


def _text_without_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    # Pass the lines as a lambda argument so the text is split once rather than once per line.
    return transform(array(split(text_or_empty(), "\n")), join_remaining_lines)[0]


def _compute_text_metrics(texts: pa.Array) -> Fields:
    data, offsets = get_bytes_and_offsets(texts)
    word_chars = reduce_lists(
        np.add, is_word_byte(data) & (data & 0xC0 != 0x80), offsets
    )
    n_symbols = reduce_lists(np.add, _IS_SYMBOL.take(data), offsets)

    lines = pc.split_pattern(texts, "\n")
    is_nonblank = pc.match_substring_regex(lines.values, r"[^\x20\x09-\x0D]")
    text_ids = pc.list_parent_indices(lines).filter(is_nonblank).to_numpy()
    line_ids = lines.values.filter(is_nonblank).dictionary_encode().indices.to_numpy()
    line_keys = np.sort(text_ids << 32 | line_ids)
    n_dup_lines = np.bincount(
        line_keys[1:][line_keys[1:] == line_keys[:-1]] >> 32, minlength=len(texts)
    )

    words = split_words(texts)
    starts, _ = window_starts(words.offsets, REPEAT_WINDOW_WORDS)
    text_word_hashes = hash_integers(
        list_parent_indices(words.offsets) << 32 | words.ids
    )
    ngram_hashes = window_hashes(text_word_hashes, REPEAT_WINDOW_WORDS)[starts]
    order = np.argsort(ngram_hashes)
    counts = np.diff(run_offsets(ngram_hashes[order]))
    repeat_starts = starts[order[np.repeat(counts > 1, counts)]]
    in_repeat = covered(
        repeat_starts, repeat_starts + REPEAT_WINDOW_WORDS, len(words.ids)
    )
    n_repeat_words = reduce_lists(np.add, in_repeat, words.offsets)
    return np.diff(words.offsets), word_chars, n_symbols, n_dup_lines, n_repeat_words
