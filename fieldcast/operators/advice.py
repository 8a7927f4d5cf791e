"""Generate recommendations from predicted probabilities and build reports on them.

Recommendations may contain duplicate dates, so the row count per location is unbounded. Operators
reduce each location to one row per day, or to its top few rows, before shuffling it to one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bround,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    greatest,
    isnotnull,
    lit,
    row_number,
    unix_date,
    when,
)

from fieldcast.functions.numbers import nan_to_null
from fieldcast.functions.scores import meets_threshold
from fieldcast.operators.cleaning import nans_to_nulls
from fieldcast.operators.features import add_year_and_month, with_year
from fieldcast.operators.folds import class_totals
from fieldcast.operators.ordering import panel_order, top_rows, with_row_number
from fieldcast.operators.reshape import unpivot_variants, union_all_by_name
from fieldcast.schema import (
    ADVICE_COLUMNS,
    IRRIGATION,
    KEY,
    LOCATION,
    PLANTING,
    PROBS,
    RECOMMENDATIONS,
    TARGETS,
    Target,
)
from fieldcast.settings import Thresholds

# Day-of-year bitmap: 366 days fit in six 64-bit words.
_WORD_BITS, _WORDS_PER_YEAR = 64, 6


def should_recommend(target: Target, thresholds: Thresholds) -> Column:
    """Return whether the row's probability meets the target's threshold."""
    return meets_threshold(target.prob, getattr(thresholds, target.kind))


def recommend(scored_df: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Return each day's probabilities and recommendations. A missing probability means wait."""
    recommendation_cols = {
        t.recommendation: when(should_recommend(t, thresholds), t.act).otherwise(t.wait)
        for t in TARGETS
    }
    return nans_to_nulls(scored_df.select(*KEY, *PROBS)).withColumns(
        recommendation_cols
    )


def recompute_recommendations(
    scored_df: DataFrame, new: Thresholds, old: Thresholds = Thresholds()
) -> DataFrame:
    """Apply the ``new`` thresholds, setting ``changed`` where the ``old`` ones would disagree."""
    threshold_cols = [
        lit(getattr(new, t.kind)).alias(f"{t.kind}_threshold") for t in TARGETS
    ]
    changed = greatest(
        *(
            should_recommend(target, new) != should_recommend(target, old)
            for target in TARGETS
        )
    )
    advice_df = recommend(scored_df, new)
    return advice_df.select(
        *KEY, *PROBS, *threshold_cols, *RECOMMENDATIONS, changed.alias("changed")
    )


def _is_action_recommended(target: Target) -> Column:
    return col(target.recommendation) == target.act


def filter_recommended_actions(advice_df: DataFrame, target: Target) -> DataFrame:
    """Filter to planting days or irrigation alerts by exact match on the recommendation text."""
    return advice_df.filter(_is_action_recommended(target))


def actions(advice_df: DataFrame, targets: Sequence[Target] = TARGETS) -> DataFrame:
    """Unpivot to one row per recommended action, with its ``kind`` and ``prob``."""
    variants = [
        {
            "kind": target.kind,
            "prob": nan_to_null(target.prob),
            "advised": _is_action_recommended(target),
        }
        for target in targets
    ]
    long_df = unpivot_variants(
        advice_df.filter(reduce(or_, map(_is_action_recommended, targets))),
        variants,
        keep=KEY,
    )
    return long_df.filter("advised").select("kind", *LOCATION, "date", "prob")


def yearly_action_summary(
    advice_df: DataFrame, targets: Sequence[Target] = TARGETS
) -> DataFrame:
    """Return the date range, distinct date count and max probability per kind, location and year.

    A bitmap gives an exact distinct count in a single aggregation with fixed-size state, so this
    also works on streaming DataFrames. Rows with a null date are grouped under a null year.
    """
    word_index = f"dayofyear(date) div {_WORD_BITS}"
    bit_mask = f"shiftleft(1L, dayofyear(date) % {_WORD_BITS})"
    day_counts = [
        f"bit_count(bit_or(if({word_index} = {n}, {bit_mask}, 0)))"
        for n in range(_WORDS_PER_YEAR)
    ]
    return (
        with_year(actions(advice_df, targets))
        .groupBy("kind", *LOCATION, "year")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            expr(" + ".join(day_counts)).cast("bigint").alias("num_days"),
            F.max("prob").alias("max_prob"),
        )
    )


def action_summary(
    advice_df: DataFrame, targets: Sequence[Target] = TARGETS
) -> DataFrame:
    """Roll up :func:`yearly_action_summary` across years, per kind and location."""
    return (
        yearly_action_summary(advice_df, targets)
        .groupBy("kind", *LOCATION)
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("num_days").alias("num_days"),
            F.max("max_prob").alias("max_prob"),
        )
    )


def planting_summary(advice_df: DataFrame) -> DataFrame:
    """Summarize recommended planting days per location."""
    return action_summary(advice_df, [PLANTING]).drop("kind")


def irrigation_summary(advice_df: DataFrame) -> DataFrame:
    """Summarize recommended irrigation days (alerts) per location."""
    renames = {
        "first_date": "first_alert",
        "last_date": "last_alert",
        "num_days": "alerts",
    }
    return (
        action_summary(advice_df, [IRRIGATION]).drop("kind").withColumnsRenamed(renames)
    )


def compare_advice_to_rules(labeled_df: DataFrame, advice_df: DataFrame) -> DataFrame:
    """Compare total, rule-labeled and recommended day counts per kind and location."""
    variants = [
        {"kind": target.kind, "days": col("n_rows"), "rule_days": col(target.label)}
        for target in TARGETS
    ]
    rule_counts_df = unpivot_variants(
        class_totals(labeled_df, LOCATION), variants, keep=LOCATION
    )
    joined_df = rule_counts_df.join(
        action_summary(advice_df), ["kind", *LOCATION], "left"
    )
    return joined_df.fillna({"num_days": 0}).select(
        "kind",
        *LOCATION,
        "days",
        "rule_days",
        "num_days",
        "first_date",
        "last_date",
        "max_prob",
    )


def rank_actions(advice_df: DataFrame) -> DataFrame:
    """Rank recommended actions per kind and location by date, then by descending probability."""
    sort_cols = [asc_nulls_last("date"), desc_nulls_last("prob")]
    ranked_df = with_row_number(actions(advice_df), ["kind", *LOCATION], sort_cols)
    return ranked_df.select("kind", *LOCATION, "position", "date", "prob")


def find_action_streaks(advice_df: DataFrame) -> DataFrame:
    """Find all maximal streaks of consecutive recommended dates per kind and location."""
    group_cols = ["kind", *LOCATION]
    dated_df = actions(advice_df).filter(isnotnull("date"))
    daily_df = dated_df.groupBy(*group_cols, "date").agg(F.max("prob").alias("prob"))
    # Gaps and islands: date minus row number is constant within a streak, so it serves as its ID.
    streak_id = unix_date("date") - row_number().over(
        Window.partitionBy(*group_cols).orderBy("date")
    )
    return (
        daily_df.withColumn("run", streak_id)
        .groupBy(*group_cols, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("n_days"),
            F.max("prob").alias("max_prob"),
        )
        .drop("run")
    )


def recommendation_counts(advice_df: DataFrame) -> DataFrame:
    """Count rows per kind and recommendation text."""
    variants = [
        {"kind": target.kind, "action": col(target.recommendation)}
        for target in TARGETS
    ]
    long_df = unpivot_variants(advice_df, variants).filter(isnotnull("action"))
    return long_df.groupBy("kind", "action").agg(count("*").alias("n_rows"))


def monthly_mean_prob(advice_df: DataFrame, digits: int = 3) -> DataFrame:
    """Average the probabilities by calendar month, across all years and locations."""
    mean_cols = [bround(avg(nan_to_null(name)), digits).alias(name) for name in PROBS]
    dated_df = add_year_and_month(advice_df.filter(isnotnull("date")))
    return dated_df.groupBy("month").agg(count("*").alias("n_rows"), *mean_cols)


def get_latest_per_location(advice_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the latest ``n`` dated rows per location, ranked from 1 in ``recency``."""
    sort_cols = [
        *map(desc_nulls_last, ("date", *PROBS)),
        *map(asc_nulls_last, RECOMMENDATIONS),
    ]
    recency = row_number().over(Window.partitionBy(*LOCATION).orderBy(*sort_cols))
    dated_df = nans_to_nulls(advice_df.filter(isnotnull("date")))
    return dated_df.select(recency.alias("recency"), *ADVICE_COLUMNS).filter(
        col("recency") <= n
    )


def get_top_days(
    advice_df: DataFrame, k: int = 10, targets: Sequence[Target] = TARGETS
) -> DataFrame:
    """Return the top ``k`` rows by probability for each kind, regardless of recommendation."""

    def get_top_k(target: Target) -> DataFrame:
        scored_df = advice_df.select(*KEY, col(target.prob).alias("prob")).na.drop(
            subset=["prob"]
        )
        ranked_df = top_rows(scored_df, [desc("prob"), *panel_order()], k)
        return ranked_df.select(lit(target.kind).alias("kind"), "*")

    return union_all_by_name(map(get_top_k, targets))
