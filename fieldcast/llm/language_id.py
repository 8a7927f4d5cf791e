"""Language identification using per-byte recurrent network predictions, averaged per document."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    lower,
    pmod,
    substring,
    xxhash64,
)

from fieldcast.llm.arrays import split_into_padded_rows, pad_lists, reduce_lists
from fieldcast.llm.fitting import sample_texts
from fieldcast.llm.recurrent import PADDING, BidirectionalGru, train_network
from fieldcast.llm.tasks import (
    Fields,
    unique_column_name,
    text_or_empty,
    with_computed_columns,
)
from fieldcast.llm.words import get_bytes_and_offsets

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
# Windows per inference batch, sized to keep the network's state in the CPU cache.
_INFERENCE_BATCH_SIZE = 1536


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with its class labels, network, and input window size in bytes."""

    languages: tuple[str, ...]
    network: BidirectionalGru | None
    window: int

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return the mean per-byte probability for each text and language."""
        data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
        windows, window_offsets = split_into_padded_rows(
            data, offsets, self.window, PADDING
        )
        sums = np.empty((len(windows), len(self.languages)))
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = windows[start : start + _INFERENCE_BATCH_SIZE]
            probs = self.network.probabilities(batch)
            probs *= np.ascontiguousarray(batch.T != PADDING, np.float32)
            sums[start : start + _INFERENCE_BATCH_SIZE] = probs.sum(axis=1).T
        return (
            reduce_lists(np.add, sums, window_offsets)
            / np.diff(offsets).clip(min=1)[:, None]
        )

    def predict(self, texts: pa.Array) -> Fields:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        probs = self.shares(texts)
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        label_ids = np.where(has_letter, probs.argmax(axis=1), len(self.languages))
        scores = np.where(has_letter, probs.max(axis=1).clip(0, 1).round(5), 0.0)
        return pa.array([*self.languages, UNDETERMINED]).take(label_ids), scores


def train_language_model(
    examples: DataFrame,
    label: str = "lang",
    max_examples: int = 8000,
    windows_per_example: int = 4,
    window: int = 64,
    units: int = 8,
    updates: int = 300,
    seed: int = 42,
) -> LanguageModel:
    """Train a language classifier on ``text``, using the ``label`` column as the target.

    Spark samples at most ``max_examples`` distinct texts, balanced by language, and extracts
    windows at random offsets in each. Only those windows are collected to the driver. Rows with a
    null label or no letters are ignored, and a model with no training examples predicts ``und``.
    Increase ``units`` and ``updates`` when training on more languages.
    """
    labelled_df = examples.select("text", col(label).cast("string").alias("label"))
    sample_df = sample_texts(labelled_df, max_examples, seed)
    start = pmod(xxhash64("draw", "cut"), length("raw")).cast("int") + 1
    window_table = (
        sample_df.filter(col("text").rlike(_LETTER_PATTERN))
        .withColumn("raw", lower("text").cast("binary"))
        .withColumn("cut", explode(lit(list(range(windows_per_example)))))
        .select("draw", "cut", "label", substring("raw", start, window).alias("bytes"))
        .orderBy("draw", "cut", "label")
        .limit(max_examples * windows_per_example)
        .toArrow()
    )
    if not len(window_table):
        return LanguageModel((), None, window)
    languages, labels = np.unique(window_table["label"].to_numpy(), return_inverse=True)
    data, offsets = get_bytes_and_offsets(window_table["bytes"].combine_chunks())
    windows = pad_lists(data, np.diff(offsets), window, PADDING)
    network = train_network(windows, labels, units, updates, seed)
    return LanguageModel(tuple(languages), network, window)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of ``text`` as ``lang_pred`` and its probability as ``score``.

    Each text is lowercased and split into non-overlapping windows, so every byte is classified once
    and a long text vectorises as well as many short ones. The score approximates the fraction of
    the text in that language. Null texts and texts with no letters get ``und`` with score 0. Ties
    are broken alphabetically by language. Rows are scored independently, so duplicates are kept.
    """
    return with_computed_columns(
        docs, model.predict, "lang_pred string, score double", text_or_empty()
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter to rows classified as one of ``languages`` with a score of at least ``min_score``.

    Matching rows are returned unchanged. By default all of the model's languages are allowed, so
    only texts with no letters or no dominant language are dropped.
    """
    lang_col = unique_column_name(docs, "language")
    score_col = unique_column_name(docs, "score")
    scored_df = with_computed_columns(
        docs, model.predict, f"{lang_col} string, {score_col} double", text_or_empty()
    )
    is_allowed = col(lang_col).isin(
        list(model.languages if languages is None else languages)
    )
    return scored_df.filter(is_allowed & (col(score_col) >= min_score)).drop(
        lang_col, score_col
    )
