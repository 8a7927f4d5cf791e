"""Binary classification metrics for predictions with ``truth`` and ``prob`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnan,
    isnotnull,
    least,
    lit,
    shiftright,
    stddev_pop,
    try_divide,
    when,
)

from fieldcast.functions.numbers import nan_to_null, double_to_sortable_long
from fieldcast.functions.scores import f1_score, meets_threshold, bucketize_score
from fieldcast.operators.ordering import exclusive_cumsum
from fieldcast.operators.reshape import unpivot_variants
from fieldcast.schema import KEY, LABELS, PROBS, TARGETS, Target
from fieldcast.settings import VALIDATION_THRESHOLD
from fieldcast.sources.scratch import materialize

# Mean AUCs within this tolerance are ties: they differ only by floating-point summation order.
_AUC_TIE_TOLERANCE = 1e-12
# There are fewer than 2^62 doubles in [0, 1], so three levels of this many bits cover them all.
_LEVEL_BITS = 21


def join_labels(scores: DataFrame, labeled: DataFrame, how: str = "inner") -> DataFrame:
    """Join scores to labels on date and location, replacing NaN probabilities with null.

    Labels are unique per join key, so adaptive query execution can split skewed keys in the scores.
    """
    probabilities = scores.select(
        *KEY, *(nan_to_null(name).alias(name) for name in PROBS)
    )
    return probabilities.join(labeled.select(*KEY, *LABELS), list(KEY), how)


def unpivot_predictions(
    scored: DataFrame,
    keep: Sequence[Column | str] = (),
    targets: Sequence[Target] = TARGETS,
) -> DataFrame:
    """Unpivot to one row of ``label``, ``truth`` and ``prob`` per input row and target."""
    per_target = [
        {"label": target.label, "truth": col(target.label), "prob": col(target.prob)}
        for target in targets
    ]
    return unpivot_variants(scored, per_target, keep)


def drop_missing_probabilities(predictions: DataFrame) -> DataFrame:
    """Drop predictions whose probability is null or NaN."""
    return predictions.filter(isnotnull("prob") & ~isnan("prob"))


def _class_counts() -> list[Column]:
    has_score = isnotnull("prob")
    truth = col("truth")
    return [
        count_if(has_score & (truth == 1)).alias("positives"),
        count_if(has_score & (truth == 0)).alias("negatives"),
    ]


def _positive_negative_pair_count() -> Column:
    return col("positives").cast("double") * col("negatives")


def _merge_score_ranges(
    ranges: DataFrame, by: Sequence[str], order_col: str, *sum_cols: str
) -> DataFrame:
    """Merge each group's score ranges, adding cross-range concordant pairs to ``wins``.

    Each positive forms a concordant pair with every negative in a lower range.
    """
    negatives_below = exclusive_cumsum("negatives", by, [order_col]).cast("double")
    return (
        ranges.withColumn("wins", col("wins") + col("positives") * negatives_below)
        .groupBy(*by)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("positives", "negatives", "wins", *sum_cols)
            )
        )
    )


def binary_metrics(
    predictions: DataFrame, by: Sequence[str], threshold: float = VALIDATION_THRESHOLD
) -> DataFrame:
    """Compute exact ROC ``auc`` (null if single-class) and positive-class ``f1`` per group.

    Rows are counted per distinct score, then ranked hierarchically: scores within cells (buckets
    of adjacent doubles), cells within bands, and bands within the group. This limits each window
    partition to about two million rows, regardless of group size or score skew.
    """
    positives = col("positives")
    n_rows = col("positives") + col("negatives")
    predicted = meets_threshold("prob", threshold).cast("int")
    per_score = (
        predictions.withColumn("prob", nan_to_null("prob"))
        .groupBy(*by, "prob")
        .agg(*_class_counts())
        .withColumns(
            {
                "cell": shiftright(double_to_sortable_long("prob"), _LEVEL_BITS),
                "wins": _positive_negative_pair_count() / 2,
                "hits": positives * predicted,
                "predicted": n_rows * predicted,
            }
        )
    )
    sum_cols = "hits", "predicted"
    # Sort by the numeric key first to avoid most string comparisons on the grouping columns.
    per_cell = _merge_score_ranges(per_score, ["cell", *by], "prob", *sum_cols)
    banded_cells = per_cell.withColumn("band", shiftright("cell", _LEVEL_BITS))
    per_band = _merge_score_ranges(banded_cells, ["band", *by], "cell", *sum_cols)
    return _merge_score_ranges(per_band, by, "band", *sum_cols).select(
        *by,
        n_rows.alias("n_rows"),
        positives.alias("n_positive"),
        try_divide("wins", _positive_negative_pair_count()).alias("auc"),
        f1_score(col("hits"), col("predicted"), positives).alias("f1"),
    )


def approx_auc(
    predictions: DataFrame, by: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Estimate ROC ``auc`` per group within ``max_error``, shuffling only counts per score band.

    Pairs in the same band count as ties, which bounds the error. In the rare case that a group's
    scores are so concentrated that the bound exceeds ``max_error``, it falls back to exact AUC.
    """
    scored = drop_missing_probabilities(predictions)
    has_distinct_scores = F.min("prob") < F.max("prob")
    per_band = (
        scored.groupBy(*by, bucketize_score(col("prob")).alias("band"))
        .agg(*_class_counts(), has_distinct_scores.cast("int").alias("mixed"))
        .withColumns(
            {
                "wins": _positive_negative_pair_count() / 2,
                "doubt": _positive_negative_pair_count() / 2 * col("mixed"),
            }
        )
    )
    estimates = _merge_score_ranges(per_band, by, "band", "doubt").select(
        *by,
        col("positives").alias("n_positive"),
        col("negatives").alias("n_negative"),
        try_divide("wins", _positive_negative_pair_count()).alias("auc"),
        (col("doubt") <= _positive_negative_pair_count() * max_error).alias("certain"),
    )
    estimates = materialize(estimates, "auc")
    fallback_groups = estimates.filter(~col("certain")).drop("certain", "auc")
    within_tolerance = estimates.filter("certain").drop("certain")
    if fallback_groups.isEmpty():
        return within_tolerance
    exact = binary_metrics(scored.join(fallback_groups, list(by), "left_semi"), by)
    return within_tolerance.unionByName(
        fallback_groups.join(exact.select(*by, "auc"), list(by))
    )


def summarize_folds(fold_metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean and population stddev of ``auc`` and ``f1`` over folds that have an AUC."""
    f1 = when(isnotnull("auc"), col("f1"))
    return fold_metrics.groupBy(*by).agg(
        count("auc").alias("n_folds"),
        avg("auc").alias("auc_mean"),
        stddev_pop("auc").alias("auc_std"),
        coalesce(avg(f1), lit(0.0)).alias("f1_mean"),
        coalesce(stddev_pop(f1), lit(0.0)).alias("f1_std"),
    )


def mark_best_model(summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Flag each group's top ``model`` by ``auc_mean`` as ``best``, breaking ties by name."""
    group_window = Window.partitionBy(*by)
    score = coalesce("auc_mean", lit(-1.0))
    candidate = when(
        score >= F.max(score).over(group_window) - _AUC_TIE_TOLERANCE, col("model")
    )
    with_candidates = summary.withColumn("best", candidate)
    return with_candidates.withColumn(
        "best", col("model") == F.min("best").over(group_window)
    )


def reliability_table(
    predictions: DataFrame, by: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the mean probability, observed rate and Brier score per equal-width bin."""
    prob, truth = col("prob"), col("truth")
    bin_number = least(floor(prob * bins), lit(bins - 1)).cast("int")
    return (
        drop_missing_probabilities(predictions)
        .groupBy(*by, bin_number.alias("bin"))
        .agg(
            count("*").alias("n_rows"),
            avg(prob).alias("mean_prob"),
            avg(truth).alias("observed_rate"),
            avg((prob - truth) * (prob - truth)).alias("brier"),
        )
    )
