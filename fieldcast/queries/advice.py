"""Queries that generate and summarize recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldcast.operators import advice
from fieldcast.plans import advice as jobs
from fieldcast.sources.scratch import create_scratch_folder
from fieldcast.sources.tables import read_table, table_path


def _read_issued_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "issued_advice")


def recommend_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend planting and irrigation actions from stored probabilities at default thresholds."""
    return advice.recommend(read_table(spark, data_dir, "day_scores"))


def analyze_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both per-location summaries, as written alongside the planting days and alerts."""
    input_path = table_path(data_dir, "issued_advice")
    return jobs.analyze_recommendations(
        spark, input_path, create_scratch_folder(spark, "analysis")
    ).table


def planting_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, count and maximum probability of planting days per location."""
    return advice.planting_summary(_read_issued_advice(spark, data_dir))


def irrigation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, count and maximum probability of irrigation alerts per location."""
    return advice.irrigation_summary(_read_issued_advice(spark, data_dir))


def advice_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all planting days and irrigation alerts, numbered in report order per location."""
    return advice.rank_actions(_read_issued_advice(spark, data_dir))


def advice_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive days with a planting or irrigation recommendation into date ranges."""
    return advice.find_action_streaks(_read_issued_advice(spark, data_dir))


def recommendation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each recommendation was issued."""
    return advice.recommendation_counts(_read_issued_advice(spark, data_dir))


def monthly_mean_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean probabilities by month of the year to show seasonality."""
    return advice.monthly_mean_prob(_read_issued_advice(spark, data_dir))


def latest_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent recommendations for each location."""
    return advice.get_latest_per_location(_read_issued_advice(spark, data_dir))


def top_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten days by planting probability and the top ten by irrigation probability."""
    return advice.get_top_days(_read_issued_advice(spark, data_dir))
