"""Detect license text anywhere in a document using the Dice coefficient of word bigrams."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, get, lit

from fieldcast.llm.arrays import find_matching_indices, list_parent_indices
from fieldcast.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from fieldcast.llm.tasks import Fields, text_or_empty, with_computed_columns
from fieldcast.llm.words import Words, split_terms

_MATCHES_SCHEMA = (
    "licenses array<struct<license: string, dice: double, start: int, end: int>>"
)


class Match(NamedTuple):
    """A passage matching a template. Matches sort by shared bigram count, then Dice score."""

    shared: int
    dice: float
    start: int
    end: int
    license: str


class LicenseMatcher:
    """An inverted index from word bigrams to the templates that contain them.

    With ``a`` bigrams in a passage, ``b`` in a template and ``s`` in their multiset intersection,
    Dice is ``2s / (a + b)``. To reach threshold ``t``, ``s`` and ``a`` must lie between
    ``b t / (2 - t)`` and ``b (2 - t) / t``. The lower bound prunes most templates for a whole text,
    and the upper bound limits the passage length for the rest. Neither causes false negatives.
    """

    def __init__(self, templates: Sequence[LicenseTemplate], min_dice: float) -> None:
        if not 0 < min_dice <= 1:
            raise ValueError("min_dice must be above 0 and at most 1")
        self.licenses = [template.license for template in templates]
        self.min_dice = min_dice
        template_words = _tokenize_and_normalize(
            pa.array([template.text for template in templates], pa.string())
        )
        self.vocabulary = pc.unique(template_words.vocabulary)
        keywords = _tokenize_and_normalize(
            pa.array([template.required for template in templates], pa.string())
        )
        required_ids = np.split(
            keywords.ids_in(self.vocabulary), keywords.offsets[1:-1]
        )
        self.required = [set(ids.tolist()) for ids in required_ids]

        _, _, template_ids, bigrams = self._known_bigrams(template_words)
        self.bigrams_of = [
            Counter(bigrams[template_ids == i].tolist()) for i in range(len(templates))
        ]
        self.sizes = np.bincount(template_ids, minlength=len(templates))
        self.fewest = np.ceil(self.sizes * min_dice / (2 - min_dice) - 1e-9)
        self.most = np.floor(self.sizes * (2 - min_dice) / min_dice + 1e-9)
        postings = np.unique([bigrams, template_ids], axis=1, return_counts=True)
        (self.posted_bigrams, self.posted_templates), self.posted_counts = postings

    def scan(self, texts: pa.Array) -> Fields:
        """Return the non-overlapping matches for each text, best match first."""
        words = _tokenize_and_normalize(texts)
        ids, positions, text_ids, bigrams = self._known_bigrams(words)
        bounds = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        matches_by_text = [[] for _ in range(len(texts))]
        for text_id, template_id in self.candidates(text_ids, bigrams):
            span = slice(*bounds[text_id : text_id + 2])
            offset = words.offsets[text_id]
            matches_by_text[text_id] += self._passages(
                template_id, ids[offset:], positions[span] - offset, bigrams[span]
            )
        return ([_drop_overlapping_matches(matches) for matches in matches_by_text],)

    def candidates(
        self, text_ids: np.ndarray, bigrams: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return (text, template) index pairs that meet the template's minimum bigram overlap."""
        stride = len(self.vocabulary) ** 2
        keys, counts = np.unique(text_ids * stride + bigrams, return_counts=True)
        posting_idx, key_idx = find_matching_indices(self.posted_bigrams, keys % stride)
        pairs = (
            keys[key_idx] // stride * len(self.sizes)
            + self.posted_templates[posting_idx]
        )
        pairs, pair_idx = np.unique(pairs, return_inverse=True)
        overlap = np.bincount(
            pair_idx, np.minimum(counts[key_idx], self.posted_counts[posting_idx])
        )
        candidate_texts, candidate_templates = np.divmod(pairs, len(self.sizes))
        has_min_overlap = overlap >= self.fewest[candidate_templates]
        return zip(
            candidate_texts[has_min_overlap].tolist(),
            candidate_templates[has_min_overlap].tolist(),
        )

    def _known_bigrams(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return word ids, plus the position, text index and code of each in-vocabulary bigram."""
        ids = words.ids_in(self.vocabulary)
        vocab_size = len(self.vocabulary)
        positions = np.flatnonzero((ids[:-1] < vocab_size) & (ids[1:] < vocab_size))
        text_ids = list_parent_indices(words.offsets)
        positions = positions[text_ids[positions] == text_ids[positions + 1]]
        return (
            ids,
            positions,
            text_ids[positions],
            ids[positions].astype(np.int64) * vocab_size + ids[positions + 1],
        )

    def _passages(
        self,
        template_id: int,
        word_ids: np.ndarray,
        positions: np.ndarray,
        bigrams: np.ndarray,
    ) -> Iterator[Match]:
        """Yield the best match, if any, starting at each bigram shared with the template."""
        template_counts = self.bigrams_of[template_id]
        template_size = int(self.sizes[template_id])
        max_bigrams = int(self.most[template_id])
        required_ids = self.required[template_id]
        max_counts = np.array(
            [template_counts.get(bigram, 0) for bigram in bigrams.tolist()]
        )
        positions, bigrams, max_counts = (
            values[max_counts > 0] for values in (positions, bigrams, max_counts)
        )
        # A bigram counts toward the overlap at most as many times as it occurs in the template.
        prev_occurrences = _find_previous_occurrences(bigrams, max_counts)
        for first in range(len(positions) - int(self.fewest[template_id]) + 1):
            start = int(positions[first])
            window = slice(first, positions.searchsorted(start + max_bigrams))
            if window.stop - first < self.fewest[template_id]:
                continue
            is_shared = prev_occurrences[window] < first
            overlap = is_shared.cumsum()
            dice = 2 * overlap / (positions[window] + (1 + template_size - start))
            for last in np.flatnonzero(is_shared & (dice >= self.min_dice))[-1:]:
                end, license_id = (
                    int(positions[first + last]) + 2,
                    self.licenses[template_id],
                )
                if all(word_id in word_ids[start:end] for word_id in required_ids):
                    yield Match(
                        int(overlap[last]), float(dice[last]), start, end, license_id
                    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` column listing the passages of ``text`` that match a template, best first.

    Each entry has the license, the Dice coefficient, and ``start`` and ``end`` offsets into the
    normalized words (lowercased alphanumeric runs, with "licence" spelled "license"). Overlapping
    passages are resolved by highest shared bigram count, then highest coefficient.
    The ``license`` and ``dice`` columns come from the first entry, and are null and 0 when nothing
    matches or the text is null. Rows are scanned independently, with no shuffle.
    """
    scanned_df = with_computed_columns(
        docs, LicenseMatcher(templates, min_dice).scan, _MATCHES_SCHEMA, text_or_empty()
    )
    best = get("licenses", 0)
    return scanned_df.withColumns(
        {"license": best.license, "dice": coalesce(best.dice, lit(0.0))}
    )


def _tokenize_and_normalize(texts: pa.Array) -> Words:
    terms = split_terms(texts)
    normalized_vocab = pc.replace_substring(terms.vocabulary, "licenc", "licens")
    return Words(normalized_vocab, terms.ids, terms.offsets)


def _find_previous_occurrences(values: np.ndarray, lags: np.ndarray) -> np.ndarray:
    """Return the index of each value ``lags`` occurrences earlier, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    ranks = np.argsort(order) - lags
    prev_indices = order[ranks.clip(min=0)]
    return np.where((ranks >= 0) & (values[prev_indices] == values), prev_indices, -1)


def _drop_overlapping_matches(matches: list[Match]) -> list[tuple]:
    selected, covered_positions = [], set()
    for match in sorted(matches, reverse=True):
        if covered_positions.isdisjoint(span := range(match.start, match.end)):
            covered_positions.update(span)
            selected.append((match.license, match.dice, match.start, match.end))
    return selected
