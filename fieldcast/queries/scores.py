"""Queries that evaluate stored probabilities and logged validation experiments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from fieldcast.functions.dates import format_period, explode_year_with_total
from fieldcast.models.calibration import isotonic_calibrate
from fieldcast.operators import metrics, thresholds
from fieldcast.plans import advice
from fieldcast.schema import LOCATION
from fieldcast.settings import ThresholdGrid
from fieldcast.sources.scratch import create_scratch_path
from fieldcast.sources.tables import read_table, table_path

_COMPARISON_KEY = ("experiment_id", "label", "scheme")
_CANDIDATE_KEY = (*_COMPARISON_KEY, "model")
_SCORES_AND_LABELS = ("day_scores", "labeled_days")


def _load_predictions(
    spark: SparkSession, data_dir: str, id_cols: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    scores, labeled = (read_table(spark, data_dir, name) for name in _SCORES_AND_LABELS)
    return metrics.unpivot_predictions(
        metrics.join_labels(scores, labeled, how), id_cols
    )


def join_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored probabilities to their ground-truth labels."""
    return metrics.join_labels(
        *(read_table(spark, data_dir, name) for name in _SCORES_AND_LABELS)
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC and F1 of the stored probabilities per label, by year and overall."""
    predictions = metrics.drop_missing_probabilities(
        _load_predictions(spark, data_dir, ["date"])
    )
    period_predictions = predictions.withColumn(
        "period", explode_year_with_total(year("date"))
    )
    metrics_df = metrics.binary_metrics(period_predictions, ["label", "period"])
    return metrics_df.withColumn("period", format_period(col("period")))


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored probabilities with the observed positive rate in each probability bin."""
    return metrics.reliability_table(_load_predictions(spark, data_dir), ["label"])


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct score to a calibrated probability using isotonic regression."""
    return isotonic_calibrate(_load_predictions(spark, data_dir, how="left"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and F1 for both labels at each candidate threshold."""
    return thresholds.threshold_sweep(
        _load_predictions(spark, data_dir), ThresholdGrid().values
    )


def tune_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold that maximizes F1 for each label."""
    paths = [table_path(data_dir, name) for name in _SCORES_AND_LABELS]
    return advice.tune_thresholds(spark, *paths).table


def location_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold that maximizes F1 per location and compare it with the default."""
    return thresholds.location_thresholds(_load_predictions(spark, data_dir, LOCATION))


def retuned_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and save advice for all scored days at tuned thresholds, flagging changed rows."""
    paths = [table_path(data_dir, name) for name in _SCORES_AND_LABELS]
    return advice.retune_advice(
        spark, *paths, create_scratch_path(spark, "advice.parquet")
    ).table


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC and F1 for each fold of each logged experiment."""
    predictions = read_table(spark, data_dir, "holdout_scores")
    return metrics.binary_metrics(predictions, [*_CANDIDATE_KEY, "fold"])


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each candidate model's AUC and F1 across its usable folds."""
    return metrics.summarize_folds(fold_metrics(spark, data_dir), _CANDIDATE_KEY)


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model per comparison. Only the best backtest model is ``chosen`` for use."""
    best_models = metrics.mark_best_model(
        fold_summary(spark, data_dir), _COMPARISON_KEY
    ).filter("best")
    is_backtest = col("scheme") == "backtest"
    return best_models.select(*_CANDIDATE_KEY, "auc_mean", is_backtest.alias("chosen"))


def approx_pooled_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate model's AUC over all logged predictions, to within 0.005."""
    predictions = read_table(spark, data_dir, "holdout_scores")
    return metrics.approx_auc(predictions, ["label", "scheme", "model"])
