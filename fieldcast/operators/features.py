"""Rolling-window and agronomic features. All operators expect one row per location and date.

Unless noted otherwise, an "n-day" window covers n rows, so it extends across date gaps. ``by``
lists the columns that identify a series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    month,
    unix_date,
    when,
    year,
)

from fieldcast.functions.agronomy import (
    ASSUMED_TEMPERATURE_RANGE,
    BASE_TEMPERATURE,
    evapotranspiration,
    growing_degree_days,
    vapor_pressure_deficit,
)
from fieldcast.functions.numbers import TOLERANCE
from fieldcast.functions.series import cumulative_by_year, rolling_mean, rolling_sum
from fieldcast.operators.cleaning import nans_to_nulls
from fieldcast.schema import LOCATION

_DERIVED_FROM_DATE = {"derived_from": "date"}


def with_year(table: DataFrame) -> DataFrame:
    """Derive ``year`` from ``date``, overwriting any ``year`` column of unknown origin.

    A column previously added by this function is reused, since a new one would force another sort.
    """
    if "year" in table.columns and table.schema["year"].metadata == _DERIVED_FROM_DATE:
        return table
    return table.withColumn("year", year("date")).withMetadata(
        "year", _DERIVED_FROM_DATE
    )


def add_year_and_month(table: DataFrame) -> DataFrame:
    """Add the ``year`` and ``month`` of each date."""
    return with_year(table).withColumn("month", month("date"))


def add_weather_features(
    panel: DataFrame,
    base_temperature: float = BASE_TEMPERATURE,
    by: Sequence[str] = LOCATION,
) -> DataFrame:
    """Add 7- and 30-day temperature and rainfall, plus daily and year-to-date degree days."""
    degree_days = growing_degree_days(col("t2m"), base_temperature)
    cumulative_gdd = cumulative_by_year(col("gdd"), by)
    features = {
        "t2m_7d_avg": rolling_mean("t2m", 7, by),
        "t2m_30d_avg": rolling_mean("t2m", 30, by),
        "prectotcorr_7d_sum": rolling_sum("prectotcorr", 7, by),
        "prectotcorr_30d_sum": rolling_sum("prectotcorr", 30, by),
        "gdd": col("gdd"),
        "year": col("year"),
        "cumulative_gdd_year": cumulative_gdd,
    }
    passthrough_cols = [name for name in panel.columns if name not in features]
    return (
        with_year(nans_to_nulls(panel))
        .withColumn("gdd", degree_days)
        .select(
            *passthrough_cols,
            *(feature.alias(name) for name, feature in features.items()),
        )
        .withColumn("cumulative_gdd", col("cumulative_gdd_year"))
    )


def add_evapotranspiration(panel: DataFrame) -> DataFrame:
    """Add ``et0_mm`` using the assumed daily temperature range."""
    return panel.withColumn(
        "et0_mm", evapotranspiration(col("t2m"), col("allsky_sfc_sw_dwn"))
    )


def add_agro_features(panel: DataFrame, by: Sequence[str] = LOCATION) -> DataFrame:
    """Add daily and 7-day vapour pressure deficit and ET0, plus 14- and 3-day rainfall totals."""
    daily = with_year(nans_to_nulls(panel)).withColumn(
        "vpd_kpa", vapor_pressure_deficit(col("t2m"), col("rh2m"))
    )
    return add_evapotranspiration(daily).withColumns(
        {
            "rain_14d_sum": rolling_sum("prectotcorr", 14, by),
            "rain_3d_sum": rolling_sum("prectotcorr", 3, by),
            "et0_7d_sum": rolling_sum("et0_mm", 7, by),
            "vpd_7d_avg": rolling_mean("vpd_kpa", 7, by),
        }
    )


def add_measured_evapotranspiration(panel: DataFrame) -> DataFrame:
    """Add ``et0_mm`` from ``t2m_max`` and ``t2m_min``, or the assumed range if either is null."""
    raw_range = col("t2m_max") - col("t2m_min")
    measured_range = when(raw_range < TOLERANCE, 0.0).otherwise(raw_range)
    et0 = evapotranspiration(col("t2m"), col("allsky_sfc_sw_dwn"), col("t_range"))
    return (
        panel.withColumn("range_measured", raw_range.isNotNull())
        .withColumn("t_range", coalesce(measured_range, lit(ASSUMED_TEMPERATURE_RANGE)))
        .withColumn("et0_mm", et0)
    )


def add_calendar_features(panel: DataFrame) -> DataFrame:
    """Add temperature and rainfall over 7 and 30 calendar days, plus 30-day non-null counts."""
    date_window = Window.partitionBy(*LOCATION).orderBy(unix_date("date"))
    window_7d = date_window.rangeBetween(-6, 0)
    window_30d = date_window.rangeBetween(-29, 0)
    return nans_to_nulls(panel).withColumns(
        {
            "t2m_7d_avg": avg("t2m").over(window_7d),
            "t2m_30d_avg": avg("t2m").over(window_30d),
            "prectotcorr_7d_sum": F.sum("prectotcorr").over(window_7d),
            "prectotcorr_30d_sum": F.sum("prectotcorr").over(window_30d),
            "t2m_30d_count": count("t2m").over(window_30d),
            "prectotcorr_30d_count": count("prectotcorr").over(window_30d),
        }
    )


def ensure_features(table: DataFrame, by: Sequence[str] = LOCATION) -> DataFrame:
    """Add any missing features that the labelling rules need, including for legacy tables.

    Existing columns are preserved, except ``year`` and the cumulative degree days, which legacy
    tables never reset. ``et0_7d_sum`` defaults to 0 if there is no evapotranspiration column.
    """
    existing_cols = set(table.columns)

    def get_or_derive(name: str, derived: Column) -> Column:
        return col(name) if name in existing_cols else derived

    weekly_rain = get_or_derive(
        "prectotcorr_7d_sum_recalc", rolling_sum("prectotcorr", 7, by)
    )
    weekly_temperature = get_or_derive("t2m_7d_avg_recalc", rolling_mean("t2m", 7, by))
    degree_days = get_or_derive("gdd", growing_degree_days(col("t2m")))
    features = {
        "allsky_7d_avg": rolling_mean("allsky_sfc_sw_dwn", 7, by),
        "rh2m_7d_avg": rolling_mean("rh2m", 7, by),
        "prectotcorr_7d_sum_recalc": weekly_rain,
        "t2m_7d_avg_recalc": weekly_temperature,
        "t2m_7d_avg": weekly_temperature,
        "prectotcorr_7d_sum": weekly_rain,
        "gdd": degree_days,
        "rain_3d_sum": rolling_sum("prectotcorr", 3, by),
        "et0_7d_sum": (
            rolling_sum("et0_mm", 7, by) if "et0_mm" in existing_cols else lit(0.0)
        ),
    }
    missing = {
        name: feature for name, feature in features.items() if name not in existing_cols
    }
    return (
        with_year(nans_to_nulls(table))
        .withColumns(
            missing | {"cumulative_gdd_year": cumulative_by_year(degree_days, by)}
        )
        .withColumn("cumulative_gdd", col("cumulative_gdd_year"))
    )
