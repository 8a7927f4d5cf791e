"""Queries that profile, clean and export the daily panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldcast.functions.dates import classify_date_format
from fieldcast.operators import cleaning, downloads, folds, panel_audits
from fieldcast.operators.ordering import preview
from fieldcast.plans import panel
from fieldcast.schema import LOCATION
from fieldcast.sources.scratch import create_scratch_path
from fieldcast.sources.tables import read_table, table_path


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw date string, parsed date and detected date format."""
    raw_df = read_table(spark, data_dir, "daily_weather").withColumn(
        "date_text", col("date")
    )
    date_format = classify_date_format(col("date_text"), col("date"))
    return cleaning.normalize_dates(raw_df).select(
        "date_text", *LOCATION, "date", date_format.alias("form")
    )


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the non-null and null counts for each column of the raw panel."""
    parsed_df = cleaning.parse_panel(read_table(spark, data_dir, "daily_weather"))
    return cleaning.profile_table(parsed_df)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in the raw panel, and keys with conflicting rows that cleaning keeps."""
    parsed_df = cleaning.parse_panel(read_table(spark, data_dir, "daily_weather"))
    return cleaning.count_duplicates(cleaning.dedupe_rows(parsed_df))


def clean_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete and duplicate rows from the panel, then save and return the result."""
    source_path = table_path(data_dir, "daily_weather")
    return panel.clean_daily_panel(
        spark, source_path, create_scratch_path(spark, "clean")
    ).table


def export_panel_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean panel to sorted CSV files and read it back with row positions."""
    source_path = table_path(data_dir, "clean_days")
    return panel.export_panel_csv(
        spark, source_path, create_scratch_path(spark, "export")
    ).table


def panel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the clean panel."""
    return preview(read_table(spark, data_dir, "clean_days"))


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing date ranges, which cause row-based windows to look back too far."""
    return panel_audits.find_date_gaps(read_table(spark, data_dir, "clean_days"))


def fill_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fill values and out-of-range values left after cleaning, and the affected features."""
    return panel_audits.audit_fill_values(read_table(spark, data_dir, "clean_days"))


def identical_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations with identical time series, which would leak data across location folds."""
    return panel_audits.group_identical_series(
        read_table(spark, data_dir, "clean_days")
    )


def leakage_safe_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign locations to five folds of similar size, keeping identical series in the same fold."""
    return folds.assign_duplicate_group_folds(identical_series(spark, data_dir))


def repair_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build download requests to backfill the clean panel's date gaps and fill values."""
    return downloads.build_backfill_requests(read_table(spark, data_dir, "clean_days"))
