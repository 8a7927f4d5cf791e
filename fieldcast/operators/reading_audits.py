"""Data quality audits of long-format readings, before they are aggregated into a panel."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    bit_get,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    date_add,
    dayofmonth,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    least,
    percentile_approx,
    sequence,
    size,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from fieldcast.functions.dates import (
    days_in_year,
    format_period,
    explode_year_with_total,
)
from fieldcast.operators.readings import (
    has_location,
    has_value,
    parse_compact_dates,
    usable_readings,
)
from fieldcast.operators.reshape import with_column_evaluated_once
from fieldcast.schema import FILL_VALUE, KEY, LOCATION, VARIABLES

_DAYS_OF_MONTH = range(1, 32)


def profile_variables(readings: DataFrame) -> DataFrame:
    """Profile each variable: row and error counts, and usable rows' location count and date range."""
    is_usable = has_value() & has_location() & isnotnull("date")
    counts = {
        "n_rows": F.count("*"),
        "n_missing": count_if(~has_value()),
        "n_bad_dates": count_if(isnull("date")),
        "n_used": F.count("used_date"),
    }
    per_location = (
        parse_compact_dates(readings)
        .withColumn("used_date", when(is_usable, col("date")))
        .groupBy("variable", *LOCATION)
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min("used_date").alias("first_date"),
            F.max("used_date").alias("last_date"),
        )
    )
    return per_location.groupBy("variable").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.count("first_date").alias("n_locations"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def summarize_ingested_readings(readings: DataFrame) -> DataFrame:
    """Return file, reading and non-null value counts and the date range per location and variable."""
    series_keys = [*LOCATION, "variable"]
    per_file = readings.groupBy(*series_keys, "file_id").agg(
        F.count("*").alias("n_readings"),
        F.count("value").alias("n_values"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return per_file.groupBy(*series_keys).agg(
        F.count("*").alias("n_files"),
        F.sum("n_readings").alias("n_readings"),
        F.sum("n_values").alias("n_values"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def find_conflicting_readings(readings: DataFrame) -> DataFrame:
    """Find readings with conflicting values for the same date, location and variable.

    Readings are collected into arrays by series and month, then shuffled and sorted once. This
    avoids skew from high-volume locations and avoids repeating the keys for every day. Distinct
    values and fetches are counted only on days that may have a conflict.
    """
    monthly = _collect_monthly_readings(
        usable_readings(readings).filter(isnotnull("variable"))
    )
    n_fetches = size(collect_set("fetch_id")) + F.max(isnull("fetch_id").cast("bigint"))
    # Adding zero normalizes -0.0 to 0.0, so they count as one distinct value.
    value = col("value") + 0.0
    return (
        _find_conflict_candidates(monthly)
        .groupBy("_group", *KEY, "variable")
        .agg(
            F.count("*").alias("n_readings"),
            n_fetches.alias("n_fetches"),
            size(collect_set(value)).cast("bigint").alias("n_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
        )
        .filter(col("n_values") > 1)
        .drop("_group")
    )


def _collect_monthly_readings(df: DataFrame) -> DataFrame:
    """Collect ``day`` and ``value`` arrays per fetch, series and ``month``.

    Each Arrow batch is aggregated independently, so a group may produce several rows. Collecting
    the arrays natively in Spark would sort all readings.
    """
    keys = [*LOCATION, "variable", "fetch_id", "month"]

    def aggregate_batch(*columns: pa.Array) -> pa.Array:
        """Return each group's arrays at the index of its first row, and null for all other rows."""
        batch = pa.table(
            [*columns, np.arange(len(columns[0]))], [*keys, "day", "value", "row"]
        )
        aggregations = [("day", "list"), ("value", "list"), ("row", "min")]
        groups = batch.group_by(keys, use_threads=False).aggregate(aggregations)
        group_indices = np.full(len(batch), -1)
        group_indices[groups["row_min"].to_numpy()] = np.arange(len(groups))
        fields = [groups[name].combine_chunks() for name in ("day_list", "value_list")]
        structs = pa.StructArray.from_arrays(fields, ["day", "value"])
        return structs.take(pa.array(group_indices, mask=group_indices < 0))

    inputs = *keys, dayofmonth("date").cast("tinyint"), col("value").cast("double")
    arrays = arrow_udf(aggregate_batch, "day array<tinyint>, value array<double>")(
        *inputs
    )
    monthly = with_column_evaluated_once(
        df.withColumn("month", trunc("date", "month")), "_pack", arrays
    )
    return monthly.filter(isnotnull("_pack")).select(*keys, "_pack.*")


def _find_conflict_candidates(monthly: DataFrame) -> DataFrame:
    """Return individual readings for days that may have a conflict, partitioned by ``_group``.

    Monthly arrays are compared by their first value for each day, so the whole month is kept if
    one array has two different values for a day. Hash collisions can only add false positives.
    """
    hashed = monthly.withColumn("_group", xxhash64(*LOCATION, "variable", "month"))
    # Sort before adding the per-day columns, which the window's own sort would have to carry.
    ordered = hashed.repartition("_group").sortWithinPartitions("_group")
    day_columns = {
        f"_{n}": expr(f"get(value, int(array_position(day, {n}Y)) - 1)")
        for n in _DAYS_OF_MONTH
    }
    over = "OVER (PARTITION BY _group)"
    conflict_mask = " + ".join(
        f"if(min(_{n}) {over} < max(_{n}) {over}, {1 << n}L, 0)" for n in _DAYS_OF_MONTH
    )
    has_array_conflict = """size(array_distinct(day)) < size(day)
        AND value != transform(day, n -> value[array_position(day, n) - 1])"""
    return (
        ordered.withColumns(day_columns)
        .withColumn(
            "_disputed",
            expr(f"if(max({has_array_conflict}) {over}, -1, {conflict_mask})"),
        )
        .filter(col("_disputed") != 0)
        .withColumn("_reading", explode(arrays_zip("day", "value")))
        .filter(bit_get("_disputed", "_reading.day") == 1)
        .withColumn("date", date_add("month", col("_reading.day") - 1))
        .select("_group", *KEY, "variable", "fetch_id", "_reading.value")
    )


def coverage_by_year(readings: DataFrame) -> DataFrame:
    """Count observed days, complete days and complete days with fill values per location and year.

    Every year in a location's date range is included, even if it has no readings.
    """
    has_variable = [bool_or(col("variable") == variable) for variable in VARIABLES]
    daily_flags = (
        usable_readings(readings, VARIABLES)
        .groupBy(*KEY)
        .agg(
            least(*has_variable).alias("complete"),
            bool_or(col("value") == FILL_VALUE).alias("filled"),
        )
    )
    counts = {
        "days_seen": F.count("*"),
        "days_complete": count_if("complete"),
        "days_with_fill": count_if(col("complete") & col("filled")),
    }
    yearly_counts = daily_flags.groupBy(*LOCATION, F.year("date").alias("seen")).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    year, observed_year = col("year"), col("seen")
    next_observed = lead(observed_year).over(
        Window.partitionBy(*LOCATION).orderBy(observed_year)
    )
    return (
        yearly_counts.withColumn("through", coalesce(next_observed - 1, observed_year))
        .withColumn("year", explode(sequence(observed_year, "through")))
        .select(
            *LOCATION,
            year,
            days_in_year(year).alias("calendar_days"),
            *(
                when(year == observed_year, col(name)).otherwise(0).alias(name)
                for name in counts
            ),
        )
        .withColumn("coverage", col("days_complete") / col("calendar_days"))
    )


def approx_value_quantiles(readings: DataFrame, accuracy: int = 400) -> DataFrame:
    """Estimate p10, p50 and p90 per location and variable, within ``1 / accuracy`` rank error."""
    valid_readings = readings.filter(
        has_location() & has_value() & (col("value") != FILL_VALUE)
    )
    return (
        valid_readings.groupBy(*LOCATION, "variable")
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            percentile_approx("value", [0.1, 0.5, 0.9], accuracy).alias("quantiles"),
        )
        .withColumns(
            {name: col("quantiles")[i] for i, name in enumerate(("p10", "p50", "p90"))}
        )
        .drop("quantiles")
    )


def approx_panel_size(readings: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Estimate location and panel row counts per year and overall in a single scan.

    Theta sketches of the default size have a standard error of 0.8% and don't depend on row order.
    The overall estimates come from merging the yearly sketches.
    """
    distinct_keys = {"approx_locations": LOCATION, "approx_panel_rows": KEY}
    sketches = [
        theta_sketch_agg(xxhash64(*columns), log2_entries).alias(name)
        for name, columns in distinct_keys.items()
    ]
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, log2_entries)).alias(name)
        for name in distinct_keys
    ]
    return (
        usable_readings(readings)
        .groupBy(F.year("date").alias("year"))
        .agg(F.count("*").alias("n_readings"), *sketches)
        .withColumn("year", explode_year_with_total(col("year")))
        .groupBy(format_period(col("year")).alias("period"))
        .agg(F.sum("n_readings").alias("n_readings"), *estimates)
    )
