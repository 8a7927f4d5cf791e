"""Toxicity scoring that also detects insults obfuscated with spaces or inserted characters.

A few insults make a sentence or document toxic regardless of its length. Texts are therefore scored
by their most toxic words, and each toxic training sentence is represented by its trigger word.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    octet_length,
    regexp_extract_all,
    xxhash64,
)

from fieldcast.llm.arrays import (
    lookup_sorted,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    reduce_lists,
    run_offsets,
    window_starts,
)
from fieldcast.llm.fitting import Calibration, sample_texts, sample_texts_by_id
from fieldcast.llm.string_kernel import (
    KernelMachine,
    SubsequenceKernel,
    fit_kernel_machine,
)
from fieldcast.llm.tasks import (
    BATCH_BYTES,
    Fields,
    map_chunks,
    store,
    text_or_empty,
    with_computed_columns,
)
from fieldcast.llm.words import Words, from_bytes, split_words, get_bytes_and_offsets

# Match up to terminal punctuation or end of line. Long sentences split into 400-character chunks.
_SENTENCE_PATTERN = r"(?m)\S.{0,399}?(?:(?<=[.!?])(?=\s)|$)|\S.{0,399}"
_MAX_WORD_LENGTH = 40
# Maps leetspeak digits to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457", b"oieast")
_NGRAM_SIZES = (5, 7)
_MAX_TOXIC_NGRAMS = 20_000
# To flag a sentence, an n-gram must exceed these fractions of the per-text and global max log-odds.
_SHARE_OF_OWN, _SHARE_OF_ALL = 0.7, 0.3
# Weights for a text's three most toxic words, so one borderline word counts less than several.
_POOLING_WEIGHTS = (0.5, 0.3, 0.2)
# Augment each insult with this many one-letter insertions, sharing this fraction of its weight.
_DISGUISES, _DISGUISED_SHARE = 6, 0.1
_CLEAN_MARGIN = -1.0


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Training sample limits and classifier hyperparameters."""

    max_examples: int = 8000
    # Maximum sentences collected per category: toxic, clean, and hard negatives.
    max_sentences: int = 3000
    landmarks: int = 512
    cost: float = 0.5
    kernel: SubsequenceKernel = SubsequenceKernel()
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A word classifier and the calibration that maps a text's pooled margin to a probability."""

    machine: KernelMachine
    calibration: Calibration


def deobfuscate_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, strip punctuation and rejoin spaced-out letters.

    Leetspeak digits are decoded in words that contain at least one letter.
    """
    tokens = split_words(
        pc.replace_substring_regex(texts, rf"\S{{{_MAX_WORD_LENGTH}}}", r"\0 ")
    )
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM\pN]+", ""
    )
    data, offsets = get_bytes_and_offsets(normalized)
    decoded = from_bytes(
        np.frombuffer(data.tobytes().translate(_LEETSPEAK_TABLE), np.uint8), offsets
    )
    normalized = pc.if_else(
        pc.match_substring_regex(normalized, r"\pL"), decoded, normalized
    )
    is_single_char = pc.utf8_length(normalized).to_numpy()[tokens.ids] <= 1
    is_start = np.ones(len(is_single_char) + 1, bool)
    is_start[1:-1] = ~(is_single_char[:-1] & is_single_char[1:])
    is_start[tokens.offsets] = True
    data, offsets = get_bytes_and_offsets(normalized.take(tokens.ids))
    return Words.encode(
        from_bytes(data, offsets[is_start]),
        lengths_to_offsets(is_start)[tokens.offsets],
    )


def label_sentences(examples: DataFrame) -> DataFrame:
    """Split distinct rows of ``text`` and boolean ``label`` into labelled sentences.

    Every sentence of a clean text is labelled clean. In a toxic text, a sentence is labelled toxic
    if it contains one of the text's top-scoring n-grams, and ``witness`` holds the trigger word
    containing it. N-grams are scored by how overrepresented they are in toxic texts. The remaining
    sentences of a toxic text are dropped because their label is unknown.
    """
    ngrams, log_odds = _select_toxic_ngrams(examples)
    score_fn = partial(_max_ngram_log_odds, ngrams, log_odds)
    text_max = F.max("margin").over(Window.partitionBy("example"))
    threshold = greatest(
        _SHARE_OF_OWN * text_max, lit(_SHARE_OF_ALL * log_odds.max(initial=0))
    )
    toxic_df = (
        _with_most_toxic_words(
            _split_sentences(examples.filter("label")), score_fn, pooling=(1,)
        )
        .withColumn("marked", col("margin") > threshold)
        .filter("marked")
        .select("text", "label", col("word").alias("witness"))
    )
    clean_df = _split_sentences(examples.filter(~col("label")))
    return toxic_df.union(clean_df.select("text", "label", lit(None)))


def train_toxicity_model(
    examples: DataFrame,
    labels: DataFrame | None = None,
    label_col: str = "toxic",
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> ToxicityModel:
    """Train the classifier on sentences extracted from ``text`` rows labelled 0 or 1.

    Rows may be sentences or whole documents; unlabelled rows are ignored. ``label_col`` is read
    from ``examples``, or from ``labels`` joined on ``doc_id`` if given. After an initial fit, the
    top-scoring words of clean sentences are added as hard negatives. Calibration is fitted on whole
    rows. If either class is missing, every text gets the same score, below 0.5.
    """
    is_toxic = col(label_col).cast("boolean")
    sampling_args = (settings.max_examples, settings.seed)
    if labels is None:
        sample_df = sample_texts(examples.withColumn("label", is_toxic), *sampling_args)
    else:
        sample_df = sample_texts_by_id(
            examples, labels.withColumn("label", is_toxic), *sampling_args
        )
    sample_df = store(
        sample_df.repartition(-(-settings.max_examples // 1000)), "examples"
    )
    sentences_df = store(label_sentences(sample_df), "sentences")

    def collect_sample(df: DataFrame, *sort_cols: Column) -> pa.Table:
        seeded_hash = xxhash64(lit(settings.seed), "text")
        return (
            df.distinct()
            .orderBy(*sort_cols, seeded_hash)
            .limit(settings.max_sentences)
            .toArrow()
        )

    clean_df = sentences_df.filter(~col("label"))
    trigger_words = collect_sample(sentences_df.filter("label"))[
        "witness"
    ].combine_chunks()
    clean_words = deobfuscate_words(
        collect_sample(clean_df)["text"].combine_chunks()
    ).vocabulary
    if not len(trigger_words) or not len(clean_words):
        untrained = KernelMachine(
            settings.kernel, clean_words[:0], np.zeros(0), _CLEAN_MARGIN
        )
        return ToxicityModel(untrained, Calibration())

    classifier = _fit_word_classifier(trigger_words, clean_words, settings)
    scored_df = _with_most_toxic_words(
        clean_df, classifier.margins, pooling=(1,)
    ).dropna(subset="word")
    hard_negatives = collect_sample(
        scored_df.select("margin", col("word").alias("text")), desc("margin")
    )
    negatives = [
        hard_negatives["text"].combine_chunks().cast(clean_words.type),
        clean_words,
    ]
    classifier = _fit_word_classifier(
        trigger_words, pc.unique(pa.concat_arrays(negatives)), settings
    )

    # Drop the text before sorting, because the sort collects entire rows.
    scored_df = _with_most_toxic_words(sample_df, classifier.margins)
    scored_df = scored_df.select(
        "draw", "label", "weight", *_calibration_features()
    ).orderBy("draw", "label")
    rows = np.array(scored_df.drop("draw").take(settings.max_examples))
    return ToxicityModel(
        classifier, Calibration.fit(rows[:, 2:], rows[:, 0], rows[:, 1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and ``predicted`` (1 if >= 0.5).

    Also adds the most toxic ``word`` (the first on ties) and the pooled ``margin`` of the top
    three words. Texts that are null or have no words get a null word and the clean margin. Rows
    are scored independently, without a shuffle.
    """
    scored_df = _with_most_toxic_words(docs, model.machine.margins)
    score = model.calibration.probability(*_calibration_features())
    return scored_df.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def _split_sentences(examples: DataFrame) -> DataFrame:
    keyed_df = examples.withColumn("example", xxhash64("text"))
    sentence = explode(regexp_extract_all("text", lit(_SENTENCE_PATTERN), 0))
    return keyed_df.select("example", "label", sentence.alias("text"))


def _with_most_toxic_words(
    docs: DataFrame,
    score_fn: Callable[[pa.Array], np.ndarray],
    pooling: Sequence[float] = _POOLING_WEIGHTS,
) -> DataFrame:
    def pool_top_words(texts: pa.Array) -> Fields:
        words = deobfuscate_words(texts)
        margins = score_fn(words.vocabulary)[words.ids]
        has_words = np.diff(words.offsets) > 0
        top_ids = np.zeros((len(pooling), len(texts)), np.int64)
        pooled = np.zeros(len(texts))
        for rank, weight in enumerate(pooling):
            max_margins = reduce_lists(
                np.maximum, margins, words.offsets, _CLEAN_MARGIN
            )
            max_indices = np.flatnonzero(
                margins == np.repeat(max_margins, np.diff(words.offsets))
            )
            argmax = max_indices[
                np.searchsorted(max_indices, words.offsets[:-1][has_words])
            ]
            top_ids[rank, has_words], margins[argmax] = words.ids[argmax], -np.inf
            pooled += weight * max_margins.clip(min=_CLEAN_MARGIN)
        return words.vocabulary.take(pa.array(top_ids[0], mask=~has_words)), pooled

    # Each distinct word is scored once per chunk, so larger chunks are more efficient.
    schema = "word string, margin double"
    return with_computed_columns(
        docs, pool_top_words, schema, text_or_empty(), chunk_bytes=BATCH_BYTES
    )


def _calibration_features() -> list[Column]:
    """Return the margin and log length. Longer texts are more prone to false-positive words."""
    return [col("margin"), log(greatest(octet_length(text_or_empty()) / 1000, lit(1)))]


def _extract_byte_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return integer-packed byte n-grams of the space-padded words, and per-word offsets."""
    data, byte_offsets = get_bytes_and_offsets(words)
    data = np.insert(data, np.repeat(byte_offsets, 2)[1:-1], ord(" ")).astype(np.int64)
    ngrams, word_indices = [], []
    for size in _NGRAM_SIZES:
        starts, offsets = window_starts(
            byte_offsets + 2 * np.arange(len(byte_offsets)), size
        )
        ngrams.append(sum(data[starts + i] << 8 * i for i in range(size)))
        word_indices.append(list_parent_indices(offsets))
    word_indices = np.concatenate(word_indices)
    ngrams_by_word = np.concatenate(ngrams)[np.argsort(word_indices, stable=True)]
    return ngrams_by_word, lengths_to_offsets(
        np.bincount(word_indices, minlength=len(words))
    )


def _count_byte_ngrams(texts: pa.Array, labels: pa.Array) -> Fields:
    words = deobfuscate_words(texts)
    ngrams, offsets = _extract_byte_ngrams(words.vocabulary)
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    counts = np.diff(offsets)[words.ids]
    occurrences = inverse[concat_ranges(offsets[words.ids], counts)]
    pairs = np.repeat(list_parent_indices(words.offsets), counts) << 32 | occurrences
    pairs.sort()
    text_ids, ngram_ids = np.divmod(pairs[run_offsets(pairs)[:-1]], 1 << 32)
    is_toxic = labels.to_numpy(zero_copy_only=False)[text_ids]
    doc_freqs = (
        np.bincount(ngram_ids[mask], minlength=len(unique_ngrams))
        for mask in (is_toxic, ~is_toxic)
    )
    return unique_ngrams, *doc_freqs


def _select_toxic_ngrams(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the most toxic n-grams, sorted by packed value, and their smoothed log-odds ratios."""
    n_toxic, n_total = examples.agg(count_if("label"), count("*")).first()
    toxic_rate = (n_toxic + 0.5) / (n_total + 1)
    schema = "fragment bigint, toxic bigint, clean bigint"
    # Pseudocounts at the overall class ratio keep n-grams from scoring high just for being rare.
    prior = 1 + n_total**0.5 / 3
    log_odds = log(
        (F.sum("toxic") / toxic_rate + prior)
        / (F.sum("clean") / (1 - toxic_rate) + prior)
    )
    top_ngrams = (
        map_chunks(examples.select("text", "label"), _count_byte_ngrams, schema)
        .groupBy("fragment")
        .agg(log_odds.alias("strength"))
        .orderBy(desc("strength"), "fragment")
        .limit(_MAX_TOXIC_NGRAMS)
        .toArrow()
        .sort_by("fragment")
    )
    return top_ngrams["fragment"].to_numpy(), top_ngrams["strength"].to_numpy()


def _max_ngram_log_odds(
    cues: np.ndarray, strengths: np.ndarray, words: pa.Array
) -> np.ndarray:
    ngrams, offsets = _extract_byte_ngrams(words)
    return reduce_lists(
        np.maximum, lookup_sorted(cues, strengths, ngrams, 0.0), offsets
    )


def _fit_word_classifier(
    trigger_words: pa.Array, clean_words: pa.Array, settings: ToxicityTrainingSettings
) -> KernelMachine:
    """Fit a kernel classifier that separates trigger words from clean words.

    The most frequent trigger words fill up to half the landmarks; the first clean words follow.
    """
    toxic_words, counts = pc.value_counts(
        trigger_words.cast(clean_words.type)
    ).flatten()
    most_frequent = toxic_words.take(
        np.argsort(-counts.to_numpy(), stable=True)[: settings.landmarks // 2]
    )
    landmarks = pa.concat_arrays([most_frequent, clean_words])[: settings.landmarks]

    rng = random.Random(settings.seed)
    augmented_words = [
        word[:pos] + rng.choice(string.ascii_lowercase) + word[pos:]
        for word in toxic_words.to_pylist()
        for pos in rng.choices(range(len(word) + 1), k=_DISGUISES)
    ]
    words = pa.concat_arrays(
        [toxic_words, pa.array(augmented_words, clean_words.type), clean_words]
    )
    labels = np.where(np.arange(len(words)) < len(words) - len(clean_words), 1.0, -1.0)
    toxic_weights = counts.to_numpy() * len(clean_words) / len(trigger_words)
    augmented_weights = np.repeat(
        toxic_weights * _DISGUISED_SHARE / _DISGUISES, _DISGUISES
    )
    costs = settings.cost * np.concatenate(
        [toxic_weights, augmented_weights, np.ones(len(clean_words))]
    )
    return fit_kernel_machine(settings.kernel, words, labels, costs, landmarks)
