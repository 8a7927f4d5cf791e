"""Build download requests for the weather service. This module does not send them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    count_if,
    date_add,
    date_format,
    date_sub,
    datediff,
    explode,
    format_string,
    lag,
    lit,
    size,
    transform,
    when,
)

from fieldcast.functions.locations import point_file_name, spelled_location
from fieldcast.operators.documents import OK, parse_point_files
from fieldcast.schema import FILL_VALUE, KEY, LOCATION, MEASURES
from fieldcast.settings import RequestDefaults

_URL_TEMPLATE = (
    "%s?parameters=%s&community=%s&longitude=%s&latitude=%s&start=%s&end=%s&format=JSON"
)


def _explode_axis(axis: str) -> Column:
    # Adding zero normalizes -0.0 to 0.0, so they deduplicate to one coordinate.
    return explode(array_distinct(transform(array_compact(axis), lambda x: x + 0.0)))


def build_location_grid(runs: DataFrame) -> DataFrame:
    """Explode each run's ``latitudes`` and ``longitudes`` into one row per distinct grid point.

    A single run can be very large, so rows are repartitioned before exploding the longitudes.
    """
    latitude_rows = runs.withColumn("latitude", _explode_axis("latitudes")).drop(
        "latitudes"
    )
    repartitioned = latitude_rows.repartition("run_id", "latitude")
    return repartitioned.withColumn("longitude", _explode_axis("longitudes")).drop(
        "longitudes"
    )


def _build_request_url(
    start: Column, end: Column, variables: Column, defaults: RequestDefaults
) -> Column:
    latitude, longitude = spelled_location()
    endpoint = lit(defaults.endpoint)
    community = lit(defaults.community)
    parameters = array_join(variables, ",")
    return format_string(
        _URL_TEMPLATE, endpoint, parameters, community, longitude, latitude, start, end
    )


def build_request_manifest(
    runs: DataFrame, defaults: RequestDefaults = RequestDefaults()
) -> DataFrame:
    """Build the request URL and target file name for each run and grid point."""
    variables = array_compact("variables")
    url = _build_request_url(
        coalesce("start_date", lit(defaults.start_date)),
        coalesce("end_date", lit(defaults.end_date)),
        when(size(variables) > 0, variables).otherwise(lit(list(defaults.variables))),
        defaults,
    )
    return build_location_grid(runs).select(
        "run_id", *LOCATION, url.alias("url"), point_file_name().alias("file_name")
    )


def build_backfill_requests(
    panel: DataFrame,
    merge_days: int = 30,
    defaults: RequestDefaults = RequestDefaults(),
) -> DataFrame:
    """Build requests to backfill each series' missing dates and dates with a fill value.

    Gaps at most ``merge_days`` apart are merged into one request. ``faulty_days`` counts the days
    in each request that need backfilling. The panel must have one row per location and date.
    """
    date_window = Window.partitionBy(*LOCATION).orderBy("date")
    start_date = col("start_date")
    end_date = col("end_date")
    # A row's gap covers the missing dates before it, plus its own date if it has a fill value.
    gaps = (
        panel.select(*KEY, array_contains(array(*MEASURES), FILL_VALUE).alias("filled"))
        .withColumn(
            "start_date", coalesce(date_add(lag("date").over(date_window), 1), "date")
        )
        .withColumn("end_date", date_sub("date", (~col("filled")).cast("int")))
        .filter(start_date <= end_date)
    )
    starts_new_request = (
        datediff(start_date, lag(end_date).over(date_window)) > merge_days
    )
    requests = (
        gaps.withColumn("opens", starts_new_request)
        .withColumn("request", count_if("opens").over(date_window))
        .groupBy(*LOCATION, "request")
        .agg(
            F.min(start_date).alias("start_date"),
            F.max(end_date).alias("end_date"),
            F.sum(datediff(end_date, start_date) + 1).alias("faulty_days"),
        )
    )
    start_param, end_param = (
        date_format(day, "yyyyMMdd") for day in (start_date, end_date)
    )
    url = _build_request_url(
        start_param, end_param, lit(list(defaults.variables)), defaults
    )
    return requests.withColumn("url", url).drop("request")


def find_pending_requests(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Return requests whose file is absent from the run (``missing``) or invalid (``unsound``)."""
    file_statuses = parse_point_files(files).select("run_id", "file_name", "status")
    reason = when(col("status").isNull(), "missing").otherwise("unsound")
    return (
        build_request_manifest(runs)
        .join(file_statuses, ["run_id", "file_name"], "left")
        .filter(~col("status").eqNullSafe(OK))
        .select("run_id", *LOCATION, "file_name", reason.alias("reason"))
    )
