"""Benchmark decontamination: detect verbatim or paraphrased benchmark items in documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    floor,
    lit,
    octet_length,
    size,
    sort_array,
)

from fieldcast.llm.arrays import reduce_lists
from fieldcast.llm.item_index import NgramIndex, TermIndex, sum_distinct_idf
from fieldcast.llm.latent import LatentSpace, Passages, fit_latent_space
from fieldcast.llm.tasks import (
    Fields,
    unique_column_name,
    store,
    text_or_empty,
    with_computed_columns,
)
from fieldcast.operators.ordering import with_exclusive_cumsums

LEAKS_TYPE = (
    "array<struct<overlap double, answer_found boolean, cosine double, item_id bigint>>"
)

# Limit intermediate array sizes: cosine similarities computed and candidates checked per batch.
_COSINE_BATCH_SIZE = 1 << 20
_CANDIDATE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class LeakSearchSettings:
    """Settings for candidate retrieval and leak detection.

    A document passage is a candidate for an item passage if their cosine similarity in the latent
    space is at least ``min_cosine``. Overlap is the length of the longest common subsequence of the
    item passage and the candidate's context window, as a fraction of the item passage. A leak
    requires ``min_overlap``, or ``min_overlap_with_answer`` if the item's answer follows closely.
    In both cases the shared terms must account for ``min_weight`` of the item passage's IDF weight,
    so that stop words alone cannot cause a match. A verbatim n-gram of ``run_words`` words with a
    total IDF of at least ``min_run_weight`` is also a leak, regardless of overlap. Frequent quoting
    lowers the IDF of an item's terms, so it is also enough for the n-gram to reach ``min_weight``
    times ``run_words`` times the item's mean IDF.

    An item shorter than half a passage is diluted by the surrounding words, so its cosine threshold
    scales with the square root of its length. The latent space also loses more information as the
    number of items grows, so a passage whose context window may share ``min_weight`` is a candidate
    regardless of similarity. The results therefore match an exhaustive pairwise comparison.
    """

    passage_words: int = 32
    rank: int = 256
    min_cosine: float = 0.45
    min_weight: float = 0.45
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    run_words: int = 13
    # Independent terms with this total IDF co-occur, in any order, in 1 in 3 million documents.
    min_run_weight: float = 15.0
    # An item with no answer is treated as a completion task, with its last words as the answer.
    closing_words: int = 3
    # Shorter items occur in clean text by chance, so they must match verbatim and either reach
    # ``min_run_weight``, or have at least ``min_question_words`` and an explicit answer nearby.
    min_item_words: int = 8
    min_question_words: int = 4
    # Bytes of benchmark data collected to the driver and sent to tasks per block.
    block_bytes: int = 1 << 20


class LeakFinder:
    """Indexes one block of benchmark items and searches batches of texts for them."""

    def __init__(
        self, space: LatentSpace, items: pa.Table, settings: LeakSearchSettings
    ) -> None:
        self.space, self.settings = space, settings
        self.item_ids = items["item_id"].to_pylist()
        questions, answers = (
            space.cut(items[name].combine_chunks()) for name in ("text", "answer")
        )
        self.item_words = np.diff(questions.offsets)
        self.items = np.split(questions.ids, questions.offsets[1:-1])
        self.answers = [
            answer if len(answer) else words[-settings.closing_words :]
            for words, answer in zip(
                self.items, np.split(answers.ids, answers.offsets[1:-1])
            )
        ]
        has_answer = np.diff(answers.offsets) > 0
        min_words = np.where(
            has_answer, settings.min_question_words, settings.min_item_words
        )
        weights = [sum_distinct_idf(words[None], space.idf)[0] for words in self.items]
        self.distinctive = np.array(weights) >= settings.min_run_weight
        query_mask = ((self.item_words >= min_words) | self.distinctive)[
            questions.texts
        ]
        self.query_items = questions.texts[query_mask]
        self.query_terms = questions.terms()[query_mask]
        self.query_directions = space.directions(questions)[query_mask]
        length_ratio = np.minimum(
            2 * self.item_words[self.query_items] / settings.passage_words, 1
        )
        self.min_cosines = settings.min_cosine * np.sqrt(length_ratio, dtype=np.float32)
        self.term_index = TermIndex(self.query_terms, space.idf, settings.min_weight)
        mean_idf = reduce_lists(
            np.add, space.idf[questions.ids], questions.offsets
        ) / self.item_words.clip(1)
        min_weights = (settings.min_weight * settings.run_words * mean_idf).clip(
            max=settings.min_run_weight
        )
        self.run_index = NgramIndex(
            questions, query_mask, space.idf, settings.run_words, min_weights
        )

    def find(self, texts: pa.Array) -> Fields:
        """Return, for each text, the best match for every benchmark item that leaked into it."""
        passages = self.space.cut(texts)
        best_matches = [{} for _ in range(len(texts))]
        embeddings = self.space.directions(passages)
        contexts = passages.surroundings()
        _, ngram_passages, ngram_hashes = self.run_index.runs(passages)
        batch_size = _COSINE_BATCH_SIZE // max(len(self.query_items), 1) + 1
        for start in range(0, len(embeddings), batch_size):
            cosines = embeddings[start : start + batch_size] @ self.query_directions.T
            batch_contexts = contexts[start : start + batch_size]
            ngram_matches = self.run_index.shared(
                ngram_passages - start, ngram_hashes, cosines.shape
            )
            is_similar = (cosines >= self.min_cosines) | self.term_index.reached(
                passages.halves, batch_contexts
            )
            candidates = np.flatnonzero(is_similar | ngram_matches)
            for offset in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
                rows, queries = np.divmod(
                    candidates[offset : offset + _CANDIDATE_BATCH_SIZE],
                    cosines.shape[1],
                )
                words = passages.halves.take(batch_contexts[rows], axis=0).reshape(
                    len(rows), -1
                )
                for row, query, overlap in self._aligned(
                    words, ngram_matches, rows, queries
                ):
                    item_idx, leaks = (
                        self.query_items[query],
                        best_matches[passages.texts[start + row]],
                    )
                    is_leak, answer_found = self._verdict(
                        passages, start + row, item_idx, overlap
                    )
                    if is_leak or ngram_matches[row, query]:
                        leak = (
                            overlap,
                            answer_found,
                            round(float(cosines[row, query]), 3),
                        )
                        leaks[item_idx] = max(leak, leaks.get(item_idx, leak))
        return (
            [
                [(*leak, self.item_ids[item_idx]) for item_idx, leak in leaks.items()]
                for leaks in best_matches
            ],
        )

    def _aligned(
        self,
        words: np.ndarray,
        ngram_matches: np.ndarray,
        rows: np.ndarray,
        queries: np.ndarray,
    ) -> zip:
        """Filter candidates and return ``(row, query, overlap)`` for those that pass.

        A candidate needs an n-gram match, or both ``min_weight`` and ``min_overlap_with_answer``.
        """
        terms = self.query_terms[queries]
        has_ngram_match = ngram_matches[rows, queries]
        unknown_id = len(self.space.vocabulary)
        weights = self.space.idf[terms]
        words = np.where(words == unknown_id, -1, words)
        # Keep the candidate axis contiguous in memory so each step vectorizes over all candidates.
        matches = (words.T.copy()[:, None] == terms.T.copy()).transpose(2, 0, 1)
        eligible = (weights * matches.any(axis=1)).sum(
            1
        ) >= self.settings.min_weight * weights.sum(1)
        eligible |= has_ngram_match
        lengths = (terms[eligible] != unknown_id).sum(axis=1)
        overlaps = lcs_lengths(matches[eligible]) / lengths
        accepted = (
            overlaps >= self.settings.min_overlap_with_answer
        ) | has_ngram_match[eligible]
        return zip(
            rows[eligible][accepted],
            queries[eligible][accepted],
            overlaps[accepted].tolist(),
        )

    def _verdict(
        self, passages: Passages, passage_idx: int, item_idx: int, overlap: float
    ) -> tuple[bool, bool]:
        """Return whether the item leaked, and whether its answer occurs within an item's length."""
        answer = self.answers[item_idx]
        width = self.settings.passage_words
        start = passages.starts[passage_idx]
        text_idx = passages.texts[passage_idx]
        lookahead = 2 * width + self.item_words[item_idx] + len(answer)
        end = min(start + lookahead, passages.offsets[text_idx + 1])
        words = passages.ids[max(start - width, passages.offsets[text_idx]) : end]
        answer_found = _contains_sequence(words, answer)
        if self.item_words[item_idx] < self.settings.min_item_words:
            is_significant = answer_found or self.distinctive[item_idx]
            return (
                is_significant and _contains_sequence(words, self.items[item_idx]),
                answer_found,
            )
        return answer_found or overlap >= self.settings.min_overlap, answer_found


def _contains_sequence(words: np.ndarray, sequence: np.ndarray) -> bool:
    if len(words) < len(sequence):
        return False
    return bool(
        (sliding_window_view(words, len(sequence)) == sequence).all(axis=1).any()
    )


def lcs_lengths(match_matrices: np.ndarray) -> np.ndarray:
    """Compute each pair's longest common subsequence length from its element equality matrix."""
    lengths = np.zeros((len(match_matrices), match_matrices.shape[2] + 1), np.int32)
    for matches in match_matrices.transpose(1, 0, 2):
        extended = np.maximum(lengths[:, 1:], lengths[:, :-1] + matches)
        lengths[:, 1:] = np.maximum.accumulate(extended, axis=1)
    return lengths[:, -1]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    settings: LeakSearchSettings = LeakSearchSettings(),
    into: str = "leaks",
) -> DataFrame:
    """Add column ``into`` with the benchmark items found in ``text`` and their scores, best first.

    ``benchmark`` has an integer ``item_id``, a ``text``, and optionally an answer column named by
    ``answer``. Matching ignores case and punctuation. Every document passage is compared with every
    item passage within the task that reads it; a large benchmark is split into blocks, with one
    pass per block. Null texts, empty texts and an empty benchmark produce no leaks. Benchmark items
    are deduplicated, but duplicate documents are preserved.
    """
    answers = text_or_empty(answer or lit("")).alias("answer")
    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text"), answers
    )
    item_bytes = octet_length("text") + octet_length("answer") + 8
    items = with_exclusive_cumsums(
        items.distinct(), {"before": item_bytes}, items.columns
    )
    items = items.withColumn("block", floor(col("before") / settings.block_bytes))
    items = store(items, "items")
    num_blocks = items.agg(F.max("block") + 1).first()[0] or 0

    annotated = docs.withColumn(into, array().cast(LEAKS_TYPE))
    block_leaks_col = unique_column_name(annotated, "found")
    for block in range(num_blocks):
        block_items = items.filter(col("block") == block).toArrow().sort_by("before")
        queries = pc.binary_join_element_wise(
            block_items["text"], block_items["answer"], " "
        ).combine_chunks()
        space = fit_latent_space(docs, queries, settings.passage_words, settings.rank)
        # Materialize the results of earlier blocks so that tasks hold only one block at a time.
        annotated = store(annotated, "marked") if block else annotated
        finder = LeakFinder(space, block_items, settings)
        annotated = with_computed_columns(
            annotated, finder.find, f"{block_leaks_col} {LEAKS_TYPE}", text_or_empty()
        )
        annotated = annotated.withColumn(
            into, sort_array(concat(into, block_leaks_col), asc=False)
        ).drop(block_leaks_col)
    return annotated


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    settings: LeakSearchSettings = LeakSearchSettings(),
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` detects a leak, leaving the others unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    annotated = find_leaks(docs, benchmark, answer, settings, into=leaks_col)
    return annotated.filter(size(leaks_col) == 0).drop(leaks_col)
