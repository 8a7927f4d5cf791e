"""Cross-validation and holdout splits: grouped by location, by year, and stratified by class."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    year,
)

from fieldcast.functions.numbers import total
from fieldcast.functions.sql_text import quoted
from fieldcast.operators.features import with_year
from fieldcast.operators.ordering import exclusive_cumsum, with_exclusive_cumsums
from fieldcast.operators.preprocessing import ClassCounts, count_classes
from fieldcast.schema import LABELS, LOCATION, Target
from fieldcast.settings import FoldSettings
from fieldcast.sources.scratch import materialize

TRAIN, TEST = "train", "test"


def class_totals(labeled: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each group's rows (``n_rows``) and positives (one column named after each label)."""
    positives = [F.sum(label).alias(label) for label in LABELS]
    return labeled.groupBy(*by).agg(count("*").alias("n_rows"), *positives)


def assign_group_folds(
    groups: DataFrame,
    k: int = FoldSettings.location_folds,
    key_cols: Sequence[str] = LOCATION,
) -> DataFrame:
    """Assign a ``fold`` in ``[0, k)`` to each group, given as a row of ``key_cols`` and ``n_rows``.

    Groups are assigned largest first, in serpentine order. Fold sizes then differ by at most the
    size of the largest group, and the assignment does not need to track running fold sizes.
    """
    ranked = with_exclusive_cumsums(
        groups, {"fold": lit(1)}, [desc("n_rows"), *key_cols]
    )
    cycle_position = col("fold") % (2 * k)
    return ranked.withColumn(
        "fold", least(cycle_position, 2 * k - 1 - cycle_position).cast("int")
    )


def assign_duplicate_group_folds(
    series: DataFrame, k: int = FoldSettings.location_folds
) -> DataFrame:
    """Add a ``fold`` to the output of ``group_identical_series``, keeping duplicates together."""
    group_keys = [f"leader_{name}" for name in LOCATION]
    locations = materialize(series, "twins")
    groups = locations.groupBy(*group_keys).agg(F.sum("n_days").alias("n_rows"))
    assigned = locations.join(assign_group_folds(groups, k, group_keys), group_keys)
    return assigned.select(*series.columns, "fold")


def get_latest_years(table: DataFrame, n: int) -> list[int]:
    """Return the latest ``n`` calendar years in the data, in descending order."""
    years = with_year(table).select("year").distinct()
    return [row.year for row in years.orderBy(desc("year")).take(n)]


def with_holdout_role(
    table: DataFrame, test_years: int = FoldSettings.test_years
) -> DataFrame:
    """Add a ``role``: ``test`` for the latest years in the data, ``train`` for earlier years."""
    is_holdout = year("date").isin(get_latest_years(table, test_years))
    return table.withColumn("role", when(is_holdout, TEST).otherwise(TRAIN))


def build_expanding_window_folds(
    years: DataFrame, settings: FoldSettings = FoldSettings()
) -> DataFrame:
    """Build backtest ``fold`` and ``role`` assignments from a table with one row per ``year``.

    Each fold extends the training window by one year and tests on the years that follow.
    """
    min_years = settings.min_train_years + settings.test_years
    other_cols = [name for name in years.columns if name != "year"]
    sorted_years = years.agg(
        sort_array(collect_list(struct("year", *other_cols))).alias("years")
    )
    fold = col("fold")
    role = when(col("pos") < fold + settings.min_train_years, TRAIN).otherwise(TEST)
    return (
        sorted_years.filter(size("years") >= min_years)
        .withColumn("fold", explode(sequence(lit(0), size("years") - min_years)))
        .select(
            fold, posexplode(F.slice("years", 1, fold + min_years)).alias("pos", "row")
        )
        .select(
            fold,
            "row.year",
            role.alias("role"),
            *(f"row.{name}" for name in other_cols),
        )
    )


def flag_usable_folds(fold_totals: DataFrame) -> DataFrame:
    """Flag folds with both classes in both train and test, based on :func:`class_totals`."""
    count_exprs, has_both_classes = [], []
    for role in (TRAIN, TEST):
        in_role = col("role") == role
        count_exprs.append(total(when(in_role, col("n_rows"))).alias(f"{role}_rows"))
        count_exprs.append(
            total(when(in_role, col("positives"))).alias(f"{role}_positives")
        )
        has_both_classes.append(
            col(f"{role}_positives").between(1, col(f"{role}_rows") - 1)
        )
    return (
        fold_totals.unpivot(["fold", "role", "n_rows"], LABELS, "label", "positives")
        .groupBy("label", "fold")
        .agg(*count_exprs)
        .withColumn("usable", has_both_classes[0] & has_both_classes[1])
    )


def assign_stratified_folds(
    labeled: DataFrame,
    k: int = FoldSettings.calibration_folds,
    class_counts: Mapping[Target, ClassCounts] | None = None,
) -> DataFrame:
    """Add ``planting_fold`` and ``irrigation_fold``, with ``k`` contiguous blocks per class.

    A row's rank within its class is the count of same-class rows at preceding locations plus those
    on earlier dates at its own location. This avoids sorting a whole class in a single task.
    """
    class_counts = class_counts or count_classes(labeled)
    weights = {"n_rows": lit(1), **{label: col(label) for label in LABELS}}
    offsets = with_exclusive_cumsums(
        class_totals(labeled, LOCATION),
        {f"{n}_before": col(n) for n in weights},
        LOCATION,
    ).drop(*weights)
    preceding_counts = {
        f"{name}_before": col(f"{name}_before")
        + exclusive_cumsum(weight, LOCATION, ["date"])
        for name, weight in weights.items()
    }
    folds = {}
    for target, counts in class_counts.items():
        positive_sql = _block_index_sql(f"{target.label}_before", counts.positives, k)
        negative_sql = _block_index_sql(
            f"n_rows_before - {target.label}_before", counts.negatives, k
        )
        folds[f"{target.kind}_fold"] = expr(
            f"if({target.label} = 1, {positive_sql}, {negative_sql})"
        )
    ranked = labeled.join(offsets, list(LOCATION)).withColumns(preceding_counts)
    return ranked.withColumns(folds).select(*map(quoted, labeled.columns), *folds)


def block_size(n_rows: int, k: int, block_index: int) -> int:
    """Return a block's size when ``n_rows`` is split into ``k`` near-equal blocks, larger first."""
    return n_rows // k + (block_index < n_rows % k)


def _block_index_sql(rank_sql: str, n_rows: int, k: int) -> str:
    """Build a SQL expression that maps a zero-based rank to its block index."""
    boundaries = accumulate(
        block_size(n_rows, k, block_index) for block_index in range(k - 1)
    )
    return " + ".join(
        ["0", *(f"int({rank_sql} >= {boundary})" for boundary in boundaries)]
    )
