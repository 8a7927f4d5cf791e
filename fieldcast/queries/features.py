"""Queries that derive features and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldcast.operators import features, labels
from fieldcast.operators.cleaning import drop_null_rows
from fieldcast.operators.readings import pivot_mean
from fieldcast.plans import panel
from fieldcast.schema import FILL_VALUE, KEY, LABELS
from fieldcast.sources.scratch import create_scratch_path
from fieldcast.sources.tables import read_table, table_path


def _rule_inputs_with_et0(spark: SparkSession, data_dir: str) -> DataFrame:
    daily_df = read_table(spark, data_dir, "clean_days")
    return features.ensure_features(features.add_evapotranspiration(daily_df))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return rolling temperature and rainfall features and year-to-date degree days."""
    input_path = table_path(data_dir, "clean_days")
    return panel.build_features(
        spark, input_path, create_scratch_path(spark, "features")
    ).table


def agro_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily vapour pressure deficit and evapotranspiration, with rolling aggregates."""
    return features.add_agro_features(read_table(spark, data_dir, "clean_days")).select(
        *KEY,
        "vpd_kpa",
        "et0_mm",
        "rain_14d_sum",
        "rain_3d_sum",
        "et0_7d_sum",
        "vpd_7d_avg",
    )


def et0_from_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily evapotranspiration, using the measured temperature range where available."""
    readings = read_table(spark, data_dir, "weather_readings").filter(
        col("value") != FILL_VALUE
    )
    daily_df = pivot_mean(readings, ["T2M", "ALLSKY_SFC_SW_DWN", "T2M_MAX", "T2M_MIN"])
    et0_df = features.add_measured_evapotranspiration(
        drop_null_rows(daily_df, ["t2m", "allsky_sfc_sw_dwn"])
    )
    return et0_df.select(*KEY, "range_measured", "t_range", "et0_mm")


def calendar_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling temperature and rainfall over calendar days, allowing date gaps and nulls."""
    daily_df = read_table(spark, data_dir, "feature_exports").select(
        *KEY, "t2m", "prectotcorr"
    )
    return features.add_calendar_features(daily_df).drop("t2m", "prectotcorr")


def label_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table and return both daily labels with their input features."""
    input_path = table_path(data_dir, "clean_days")
    return panel.label_days(
        spark, input_path, create_scratch_path(spark, "labeled")
    ).table.select(
        *KEY,
        "t2m_7d_avg",
        "rh2m_7d_avg",
        "allsky_7d_avg",
        "prectotcorr_7d_sum",
        "rain_3d_sum",
        "cumulative_gdd_year",
        "et0_7d_sum",
        *LABELS,
    )


def label_feature_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label a legacy feature table using its existing degree days and evapotranspiration."""
    return labels.add_labels(read_table(spark, data_dir, "feature_exports")).select(
        *KEY,
        "t2m_7d_avg",
        "allsky_7d_avg",
        "prectotcorr_7d_sum",
        "et0_7d_sum",
        "rain_3d_sum",
        "cumulative_gdd",
        *LABELS,
    )


def irrigation_with_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the irrigation flag that includes evapotranspiration and the sunshine-only flag."""
    return labels.explain_irrigation(_rule_inputs_with_et0(spark, data_dir)).select(
        *KEY, "et0_7d_sum", "deficit_mm", "sunny", "irrigation_flag", "sun_only_flag"
    )


def sunny_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how look-ahead bias in the sunshine threshold affects yearly sunny-day counts."""
    return labels.sunny_cutoffs(
        features.ensure_features(read_table(spark, data_dir, "clean_days"))
    )


def rule_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count planting and irrigation days per year for each rule set."""
    rule_sets = read_table(spark, data_dir, "rule_sets")
    return labels.compare_rule_sets(_rule_inputs_with_et0(spark, data_dir), rule_sets)


def readings_to_planting_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each location's yearly planting season from raw readings."""
    return (
        read_table(spark, data_dir, "weather_readings")
        .transform(pivot_mean)
        .transform(drop_null_rows)
        .transform(features.ensure_features)
        .transform(labels.label_planting)
        .transform(labels.planting_seasons)
    )


def planting_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of years with a planting day, per location and week of the year."""
    return labels.planting_calendar(
        labels.add_labels(read_table(spark, data_dir, "clean_days"))
    )


def fill_value_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels that change when fill values are treated as nulls rather than measurements."""
    return labels.fill_value_impact(read_table(spark, data_dir, "clean_days"))
