"""Column expressions for predicted probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    try_divide,
)

from fieldcast.functions.numbers import nan_to_null
from fieldcast.functions.sql_text import double, quoted

_BUCKETS_PER_LOG_ODDS = 128


def meets_threshold(prob_col: str, threshold: Column | float) -> Column:
    """Return whether a probability is at least the threshold; false for null and NaN."""
    return coalesce(nan_to_null(prob_col) >= threshold, lit(False))


def count_thresholds_met(prob_col: str, thresholds: Sequence[float]) -> Column:
    """Count how many of the ascending ``thresholds`` a probability meets; 0 for null and NaN."""
    value = quoted(prob_col)
    when_clauses = " ".join(
        f"WHEN {value} < {double(t)} THEN {n}" for n, t in enumerate(thresholds)
    )
    is_missing = f"{value} IS NULL OR isnan({value})"
    return expr(
        f"CASE WHEN {is_missing} THEN 0 {when_clauses} ELSE {len(thresholds)} END"
    )


def f1_score(
    true_positives: Column, predicted_positives: Column, actual_positives: Column
) -> Column:
    """Compute the F1 score of the positive class from row counts, or 0 when it is undefined."""
    return coalesce(
        try_divide(2 * true_positives, predicted_positives + actual_positives), lit(0.0)
    )


def bucketize_score(prob: Column) -> Column:
    """Map a probability to an order-preserving log-odds bucket, less than 1% wide in odds.

    Classifier scores cluster near 0 and 1, where the buckets are narrowest. There are fewer than
    100,000 buckets, and typical scores occupy a few thousand.
    """
    clipped = least(greatest(prob, lit(1e-300)), lit(1 - 2**-53))
    return floor(log(clipped / (1 - clipped)) * _BUCKETS_PER_LOG_ODDS)
