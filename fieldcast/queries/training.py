"""Queries that profile, preprocess and split the training table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fieldcast.functions.locations import location_key
from fieldcast.operators import diagnostics, folds, preprocessing
from fieldcast.schema import KEY, LABELS, LOCATION
from fieldcast.sources.tables import read_table


def _read_labeled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_days")


def _preprocess_with_train_stats(
    labeled_df: DataFrame, preprocess: Callable[..., DataFrame]
) -> DataFrame:
    feature_cols = preprocessing.select_features(labeled_df)
    split_df = folds.with_holdout_role(labeled_df)
    train_df = split_df.filter(col("role") == folds.TRAIN)
    return preprocess(train_df, split_df, feature_cols).select(
        *KEY, "role", *feature_cols
    )


def top_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their count of missing and infinite values."""
    return diagnostics.top_missing_features(_read_labeled_days(spark, data_dir))


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's median for imputation in a single pass."""
    return diagnostics.approx_feature_medians(_read_labeled_days(spark, data_dir))


def complete_case_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class counts before and after dropping incomplete rows to detect lost positives."""
    return diagnostics.complete_case_report(_read_labeled_days(spark, data_dir))


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per label and class."""
    return diagnostics.label_prevalence(_read_labeled_days(spark, data_dir))


def label_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive rows per label."""
    return diagnostics.label_positives(_read_labeled_days(spark, data_dir))


def prevalence_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class counts per label and calendar year."""
    return diagnostics.prevalence_by_year(_read_labeled_days(spark, data_dir))


def training_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training table's rows, locations, years and classes, and the folds they support."""
    return diagnostics.training_cardinalities(_read_labeled_days(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input: a location key, ordered feature array and labels for each row."""
    return preprocessing.build_feature_matrix(_read_labeled_days(spark, data_dir))


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features in all rows using exact medians from the training years."""
    return _preprocess_with_train_stats(
        _read_labeled_days(spark, data_dir), preprocessing.impute_median
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize features in all rows using statistics from the training years."""
    return _preprocess_with_train_stats(
        _read_labeled_days(spark, data_dir), preprocessing.standardize
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights that balance the two classes of each label."""
    return preprocessing.add_balanced_class_weights(
        _read_labeled_days(spark, data_dir).select(*KEY, *LABELS)
    )


def location_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each location to one of five cross-validation folds of similar size."""
    location_counts = (
        _read_labeled_days(spark, data_dir)
        .groupBy(*LOCATION)
        .agg(count("*").alias("n_rows"))
    )
    key_col = location_key().alias("location_key")
    return folds.assign_group_folds(location_counts).select(
        *LOCATION, key_col, "n_rows", "fold"
    )


def year_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test years of each backtest fold, with row and location counts."""
    location_year_counts = (
        _read_labeled_days(spark, data_dir).groupBy("year", *LOCATION).count()
    )
    year_counts = location_year_counts.groupBy("year").agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_locations")
    )
    return folds.build_expanding_window_folds(year_counts)


def usable_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag backtest folds whose train and test sets each contain both classes."""
    class_counts = folds.class_totals(_read_labeled_days(spark, data_dir), ["year"])
    return folds.flag_usable_folds(folds.build_expanding_window_folds(class_counts))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign complete rows to five unshuffled, stratified folds per label."""
    complete_df = preprocessing.filter_complete_rows(
        _read_labeled_days(spark, data_dir)
    )
    return folds.assign_stratified_folds(complete_df.select(*KEY, *LABELS))
