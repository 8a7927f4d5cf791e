"""Queries that run a streaming job until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldcast.operators.reading_audits import summarize_ingested_readings
from fieldcast.plans.training import fit_regressions
from fieldcast.schema import LABELS
from fieldcast.sources.scratch import create_scratch_folder
from fieldcast.sources.tables import stream_table, table_path
from fieldcast.streaming.advice import AdviceSummary, ModelScoring, ScoreMonitor
from fieldcast.streaming.ingest import CleanRows, DailyPanel, PointFileIngest
from fieldcast.streaming.labels import PlantingLabels


def stream_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all point files and summarize the stored readings per location and variable."""
    job = PointFileIngest(spark, create_scratch_folder(spark, "stream"))
    return summarize_ingested_readings(
        job.catch_up(stream_table(spark, data_dir, "point_files"))
    )


def stream_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the wide daily panel, handling late and re-fetched readings."""
    job = DailyPanel(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "weather_readings"))


def stream_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append complete, deduplicated rows to the clean table and return it."""
    job = CleanRows(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "daily_weather"))


def stream_planting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain planting labels and their input features, correcting for late-arriving data."""
    job = PlantingLabels(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "clean_days"))


def stream_advice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain yearly planting and irrigation summaries per location."""
    job = AdviceSummary(spark, create_scratch_folder(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "issued_advice"))


def stream_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly confusion counts and F1 for the advice against ground-truth labels."""
    scores = stream_table(spark, data_dir, "day_scores")
    labels = stream_table(spark, data_dir, "labeled_days")
    return ScoreMonitor(spark, create_scratch_folder(spark, "stream")).catch_up(
        scores, labels
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save regression models, score incoming feature rows and return the stored advice."""
    models_dir = create_scratch_folder(spark, "models")
    fit_regressions(spark, table_path(data_dir, "labeled_days"), models_dir)
    job = ModelScoring(spark, create_scratch_folder(spark, "stream"), models_dir)
    return job.catch_up(stream_table(spark, data_dir, "labeled_days").drop(*LABELS))
