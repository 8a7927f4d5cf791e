"""Prepare labelled data for modelling: feature selection, imputation, scaling and class weights."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lit,
    posexplode,
    stddev_pop,
    when,
)
from pyspark.sql.types import NumericType

from fieldcast.functions.locations import location_key
from fieldcast.functions.numbers import total
from fieldcast.functions.sql_text import double, finite
from fieldcast.operators.cleaning import nonfinite_to_null
from fieldcast.operators.medians import Span, indexed_medians
from fieldcast.schema import KEY, LABELS, TARGETS, Target, require_columns


class FeatureStats(NamedTuple):
    """Training statistics for a feature. Centre and scale are computed after imputation."""

    median: float
    center: float
    scale: float


class ClassCounts(NamedTuple):
    """Row counts per class for one label."""

    negatives: int
    positives: int

    @property
    def n_rows(self) -> int:
        return self.negatives + self.positives

    @property
    def n_classes(self) -> int:
        return (self.negatives > 0) + (self.positives > 0)

    def balanced_weight(self, label: str) -> Column:
        """Return row weights that sum to the row count and give each class equal total weight."""
        neg_weight, pos_weight = (
            self.n_rows / (self.n_classes * n) if n else 0.0 for n in self
        )
        return when(col(label) == 1, pos_weight).otherwise(neg_weight)


def select_features(
    table: DataFrame, exclude: Sequence[str] = (*KEY, *LABELS)
) -> list[str]:
    """Return the names of numeric columns not in ``exclude``, in schema order."""
    numeric_cols = [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if name not in exclude]


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the features into an array of doubles, replacing NaN and infinity with null."""
    return expr(f"array({', '.join(map(finite, features))})")


def is_complete(features: Sequence[str]) -> Column:
    """Return a predicate that is true when no feature is null, NaN or infinite."""
    return expr(" AND ".join(f"{finite(name)} IS NOT NULL" for name in features))


def filter_complete_rows(table: DataFrame) -> DataFrame:
    """Keep only rows in which every feature has a finite value."""
    return table.filter(is_complete(select_features(table)))


def build_feature_matrix(labeled: DataFrame) -> DataFrame:
    """Return each row's location key, ordered feature array, completeness flag and labels."""
    features = select_features(labeled)
    return labeled.select(
        *KEY,
        location_key().alias("location_key"),
        feature_array(features).alias("features"),
        is_complete(features).alias("complete"),
        *LABELS,
    )


def compute_feature_stats(
    train: DataFrame, features: Sequence[str]
) -> dict[str, FeatureStats]:
    """Compute exact statistics for each feature, omitting features with no finite values."""
    return compute_subset_stats(train, features, [lit(True)])[0]


def compute_subset_stats(
    table: DataFrame, features: Sequence[str], predicates: Sequence[Column]
) -> list[dict[str, FeatureStats]]:
    """Compute feature statistics for the rows matching each predicate, using shared scans."""
    flagged = table.select(
        array(*predicates).alias("within"), feature_array(features).alias("values")
    )
    agg_funcs = [avg, stddev_pop, F.min, F.max, count]
    flat_index = col("subset") * len(features) + col("feature")
    values = (
        flagged.select(posexplode("within").alias("subset", "inside"), "values")
        .filter("inside")
        .select("subset", posexplode("values").alias("feature", "value"))
        .select(flat_index.alias("index"), "value")
    )
    summaries = values.groupBy("index").agg(
        count("*"), *(func("value") for func in agg_funcs)
    )
    observed_stats = {
        index: (n_rows, mean, stddev, Span(low, high, n_values))
        for index, n_rows, mean, stddev, low, high, n_values in sorted(
            summaries.collect()
        )
        if n_values
    }
    medians = indexed_medians(
        values, {index: span for index, (*_, span) in observed_stats.items()}
    )
    subset_stats = [{} for _ in predicates]
    for index, summary in observed_stats.items():
        subset_idx, feature_idx = divmod(index, len(features))
        subset_stats[subset_idx][features[feature_idx]] = _compute_imputed_stats(
            *summary, medians[index]
        )
    return subset_stats


def _compute_imputed_stats(
    n_rows: int, mean: float, stddev: float, span: Span, median: float
) -> FeatureStats:
    """Pool the statistics of observed and imputed values to avoid another table scan."""
    if span.low == span.high:
        return FeatureStats(median, median, 1.0)
    observed_frac = span.size / n_rows
    shift = median - mean
    scale = math.sqrt(observed_frac) * math.hypot(
        stddev, math.sqrt(1 - observed_frac) * shift
    )
    return FeatureStats(median, mean + (1 - observed_frac) * shift, scale or 1.0)


def imputed_sql(name: str, stats: FeatureStats) -> str:
    """Build SQL that replaces a feature's null, NaN and infinite values with its median."""
    return f"coalesce({finite(name)}, {double(stats.median)})"


def standardized_sql(name: str, stats: FeatureStats) -> str:
    """Build SQL that imputes, centres and scales a feature."""
    return (
        f"({imputed_sql(name, stats)} - {double(stats.center)}) / {double(stats.scale)}"
    )


def impute_medians(
    table: DataFrame, stats_by_feature: Mapping[str, FeatureStats]
) -> DataFrame:
    """Impute missing feature values with precomputed medians."""
    imputed = {
        name: expr(imputed_sql(name, stats)) for name, stats in stats_by_feature.items()
    }
    return require_columns(table, stats_by_feature).withColumns(imputed)


def impute_median(
    train: DataFrame, table: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Impute missing feature values in ``table`` with medians from ``train``, where available."""
    train_stats = compute_feature_stats(train, features)
    features_without_stats = [name for name in features if name not in train_stats]
    return nonfinite_to_null(impute_medians(table, train_stats), features_without_stats)


def standardize(
    train: DataFrame, table: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Impute, centre and scale ``table`` using statistics from ``train``.

    Features with no finite values in ``train`` become null.
    """
    train_stats = compute_feature_stats(train, features)
    scaled = {
        name: expr(standardized_sql(name, stats)) for name, stats in train_stats.items()
    }
    return table.withColumns(dict.fromkeys(features, lit(None).cast("double")) | scaled)


def count_classes(
    labeled: DataFrame, targets: Sequence[Target] = TARGETS
) -> Mapping[Target, ClassCounts]:
    """Count the rows per class for each target in a single scan."""
    n_rows, *positives = labeled.agg(
        count("*"), *(total(t.label) for t in targets)
    ).first()
    return {
        t: ClassCounts(n_rows - n, n) for t, n in zip(targets, positives, strict=True)
    }


def add_balanced_class_weights(labeled: DataFrame) -> DataFrame:
    """Add ``planting_weight`` and ``irrigation_weight``, giving both classes equal total weight."""
    return labeled.withColumns(
        {
            f"{target.kind}_weight": counts.balanced_weight(target.label)
            for target, counts in count_classes(labeled).items()
        }
    )
