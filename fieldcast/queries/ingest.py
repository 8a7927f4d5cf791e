"""Queries on download runs, landed files and long-format readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fieldcast.operators import documents, downloads, reading_audits
from fieldcast.operators.readings import pivot_mean
from fieldcast.plans import ingest
from fieldcast.plans.incremental import CurrentReadings, FeatureStore
from fieldcast.schema import KEY, VARIABLES
from fieldcast.sources.scratch import create_scratch_folder, create_scratch_path
from fieldcast.sources.tables import read_table, table_path

# The core measures, plus air pressure (kPa) and daily maximum and minimum temperature (Celsius).
ALL_VARIABLES = sorted([*VARIABLES, "PS", "T2M_MAX", "T2M_MIN"])
# Readings fetched before this date form the initial load; the rest are applied incrementally.
INITIAL_LOAD_CUTOFF = "2025-07-01"


def _split_readings_at_cutoff(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    readings = read_table(spark, data_dir, "weather_readings")
    is_initial_load = col("fetched_at") < lit(INITIAL_LOAD_CUTOFF).cast("timestamp_ntz")
    return [readings.filter(is_initial_load), readings.filter(~is_initial_load)]


def download_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the manifest: one URL and file name per download run and grid point."""
    runs_path = table_path(data_dir, "download_runs")
    return ingest.write_request_list(
        spark, runs_path, create_scratch_path(spark, "requests.parquet")
    ).table


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests to retry because their file is missing or invalid."""
    runs, files = (
        read_table(spark, data_dir, name) for name in ("download_runs", "point_files")
    )
    return downloads.find_pending_requests(runs, files)


def validate_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's validation status and content counts; quarantine invalid files."""
    files = read_table(spark, data_dir, "point_files").select(
        "file_id", "file_name", "body"
    )
    return ingest.validate_point_files(
        files, create_scratch_path(spark, "quarantine.parquet")
    )


def flatten_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid point files into one row per reading, keeping the source file ID."""
    files = read_table(spark, data_dir, "point_files")
    return documents.flatten_point_json(documents.parse_point_files(files))


def pivot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings to one row per location and day, averaging overlapping fetches."""
    return pivot_mean(read_table(spark, data_dir, "weather_readings"), ALL_VARIABLES)


def upsert_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current readings table after an initial load and an upsert of later fetches."""
    current_readings = CurrentReadings(spark, create_scratch_folder(spark, "readings"))
    for batch_df in _split_readings_at_cutoff(spark, data_dir):
        current_readings.merge(batch_df)
    return current_readings.read().drop("fetched_at")


def refresh_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored features after a refresh, flagging newly completed days with ``is_new``."""
    store = FeatureStore(spark, create_scratch_folder(spark, "features"))
    for batch_id, batch_df in enumerate(_split_readings_at_cutoff(spark, data_dir)):
        store.refresh(batch_df, batch_id)
    return store.read().select(
        *KEY,
        "t2m",
        "prectotcorr",
        "t2m_30d_avg",
        "prectotcorr_7d_sum",
        "cumulative_gdd_year",
        (col("complete_since") > 0).alias("is_new"),
    )


def variable_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the variables in the readings, which would become the columns of a wide panel."""
    return reading_audits.profile_variables(
        read_table(spark, data_dir, "weather_readings")
    )


def reading_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that conflict across fetches and would be silently averaged in the panel."""
    return reading_audits.find_conflicting_readings(
        read_table(spark, data_dir, "weather_readings")
    )


def coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days with readings and days that would remain after cleaning, per location and year."""
    return reading_audits.coverage_by_year(
        read_table(spark, data_dir, "weather_readings")
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles per location and variable."""
    return reading_audits.approx_value_quantiles(
        read_table(spark, data_dir, "weather_readings")
    )


def approx_panel_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the location and row counts of a rebuilt panel, per year and overall."""
    return reading_audits.approx_panel_size(
        read_table(spark, data_dir, "weather_readings")
    )
