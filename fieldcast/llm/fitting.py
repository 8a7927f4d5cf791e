"""Shared utilities for model-based filters: bounded training samples and score calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    exp,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from fieldcast.llm.tasks import text_or_empty

MAX_CLASSES = 1000

# Histogram bin width and maximum absolute score, giving at most 20,001 bins.
_BIN_WIDTH, _LARGEST_SCORE = 0.005, 50.0


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def sample_texts(examples: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to roughly ``max_rows`` distinct ``(text, label)`` rows, balanced across labels.

    ``draw`` is a row's random value and ``weight`` is its inverse sampling rate. Sampling hashes
    the text, so it is independent of row order and partitioning. Rows with null labels are dropped.
    """
    return _stratified_sample(
        examples.withColumn("text", text_or_empty()), "text", max_rows, seed
    )


def sample_texts_by_id(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample like :func:`sample_texts`, using a separate table of ``doc_id`` and ``label``.

    The ids are sampled first and are few enough to broadcast, so only sampled texts are shuffled.
    """
    sampled_ids = (
        _stratified_sample(labels, "doc_id", max_rows, seed)
        .orderBy("draw", "label")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_ids), "doc_id"
    )
    return texts.groupBy("text", "label", "weight").agg(F.min("draw").alias("draw"))


def _stratified_sample(
    df: DataFrame, key_col: str, max_rows: int, seed: int
) -> DataFrame:
    labelled = df.select(key_col, "label").dropna(subset="label")
    counts = labelled.groupBy("label").count().take(MAX_CLASSES + 1)
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} distinct values")
    rates = {label: min(1.0, max_rows / len(counts) / count) for label, count in counts}
    entries = [lit(value) for entry in rates.items() for value in entry]
    rate = create_map(*entries)[col("label")] if rates else lit(1.0)
    weighted = labelled.withColumns(
        {"draw": uniform(lit(seed), key_col) / rate, "weight": 1 / rate}
    )
    return weighted.filter(col("draw") < 1).distinct()


@dataclass(frozen=True)
class Calibration:
    """Logistic mapping from raw scores to probabilities (Platt scaling).

    By default, the first score is interpreted directly as log-odds.
    """

    slopes: tuple[float, ...] = (1.0,)
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> Calibration:
        """Fit by weighted maximum likelihood, or return the default if either class is missing."""
        positives = weights @ labels
        negatives = weights @ (1 - labels)
        if not positives or not negatives:
            return cls()

        # Label smoothing keeps the slopes finite when the classes are perfectly separable.
        target = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design = np.column_stack([scores, np.ones(len(labels))])
        ridge = 1e-6 * np.eye(design.shape[1])

        def loss(coefs: np.ndarray) -> float:
            return weights @ (
                np.logaddexp(0, design @ coefs) - target * (design @ coefs)
            )

        coefs = np.zeros(design.shape[1])
        for _ in range(50):
            predicted = 0.5 + 0.5 * np.tanh(design @ coefs / 2)
            hessian = (
                design.T * (weights * predicted * (1 - predicted)) @ design + ridge
            )
            step = np.linalg.solve(hessian, design.T @ (weights * (predicted - target)))
            coefs = min(
                (coefs - step / 4**backtrack for backtrack in range(6)), key=loss
            )
        return cls(tuple(coefs[:-1].tolist()), float(coefs[-1]))

    def probability(self, *scores: Column) -> Column:
        log_odds = (
            sum(slope * score for slope, score in zip(self.slopes, scores))
            + self.intercept
        )
        return 1 / (1 + exp(-log_odds))


def fit_calibration(df: DataFrame, score: Column, is_positive: Column) -> Calibration:
    """Fit a calibration on a histogram of all scores; use the default for a non-positive slope."""
    clipped = greatest(least(score, lit(_LARGEST_SCORE)), lit(-_LARGEST_SCORE))
    histogram = df.groupBy(
        F.round(clipped / _BIN_WIDTH), is_positive.cast("int")
    ).count()
    bins, labels, counts = np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    calibration = Calibration.fit(bins * _BIN_WIDTH, labels, counts)
    return calibration if calibration.slopes[0] > 0 else Calibration()
