"""Sorting, top-k selection and ranking for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    format_string,
    lag,
    lit,
    monotonically_increasing_id,
    raise_error,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from fieldcast.functions.numbers import double_to_sortable_long
from fieldcast.schema import KEY, LOCATION, PANEL_ORDER
from fieldcast.sources.scratch import materialize

SortOrder = Sequence[Column | str]

LOCATION_SORT_KEYS = ("_latitude_place", "_longitude_place")
# Maximum group size to rank in a single task.
MAX_WINDOW_ROWS = 250_000


def panel_order(*extra_keys: Column | str) -> list[Column | str]:
    """Return the sort keys: latitude, longitude and date (nulls last), then ``extra_keys``."""
    return [*map(asc_nulls_last, PANEL_ORDER), *extra_keys]


def sort_panel(table: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Sort in the standard panel order, with a tie-breaker to avoid skew from duplicate keys."""
    return (
        _with_tie_breaker(table)
        .sort(*panel_order(*extra_keys), "_input")
        .drop("_input")
    )


def with_location_sort_keys(table: DataFrame) -> DataFrame:
    """Add the ``LOCATION_SORT_KEYS`` columns, an order-preserving integer encoding of coordinates.

    Spark normalizes doubles before grouping by them, and then no longer recognizes their existing
    partitioning or sort order. Integer keys avoid this.
    """
    return table.withColumns(
        {
            key: double_to_sortable_long(name)
            for key, name in zip(LOCATION_SORT_KEYS, LOCATION)
        }
    )


def transform_and_sort_panel(
    panel: DataFrame, transform: Callable[..., DataFrame]
) -> DataFrame:
    """Apply the per-series window operations in ``transform(panel, by=...)`` and sort the result.

    Range-partitioning by location first lets both steps share one shuffle and one sort.
    Duplicate dates within a location fail the job, since window results would depend on row order.
    """
    partitioned = with_location_sort_keys(panel).repartitionByRange(*LOCATION_SORT_KEYS)
    validated = _assert_unique_days(transform(partitioned, by=LOCATION_SORT_KEYS))
    return validated.sort(*LOCATION_SORT_KEYS, "year", "date").drop(*LOCATION_SORT_KEYS)


def _assert_unique_days(series: DataFrame) -> DataFrame:
    previous_date = lag("date").over(
        Window.partitionBy(*LOCATION_SORT_KEYS).orderBy("year", "date")
    )
    key_values = (col(name).cast("string") for name in KEY)
    error = raise_error(
        format_string("there are several rows for %s at (%s, %s)", *key_values)
    )
    is_unique = when(col("_previous") == col("date"), error).otherwise(True)
    return (
        series.withColumn("_previous", previous_date)
        .filter(is_unique)
        .drop("_previous")
    )


def top_rows(table: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position``. Each task keeps at most ``k`` rows."""
    position = row_number().over(Window.orderBy(*order))
    return table.orderBy(*order).limit(k).select(position.alias("position"), "*")


def preview(panel: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in the standard panel order."""
    return top_rows(panel, panel_order(), n)


def exclusive_cumsum(
    weight: Column | str, by: Sequence[Column | str], order: SortOrder
) -> Column:
    """Sum ``weight`` over the preceding rows in each group. Use only for groups of bounded size."""
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(weight).over(window), lit(0))


def with_exclusive_cumsums(
    table: DataFrame,
    weights: Mapping[str, Column],
    order: SortOrder,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an :func:`exclusive_cumsum` column for each weight, supporting groups of any size.

    Rows are range-partitioned and summed within each partition, so only partition totals are
    combined. Range boundaries are sampled, so the partitioned rows are materialized before being
    read twice.
    """
    partitioned = (
        _with_tie_breaker(table)
        .repartitionByRange(*by, *order, "_input")
        .drop("_input")
    )
    partition_key = struct(*by, spark_partition_id().alias("_range"))
    rows = materialize(partitioned.withColumn("_piece", partition_key), "ranges")

    group_keys = [col("_piece")[name] for name in by]
    offsets = (
        rows.groupBy("_piece")
        .agg(*(F.sum(weight).alias(f"_{name}") for name, weight in weights.items()))
        .withColumns(
            {
                f"_{name}": exclusive_cumsum(f"_{name}", group_keys, ["_piece"])
                for name in weights
            }
        )
    )
    cumsums = {
        name: col(f"_{name}") + exclusive_cumsum(weight, ["_piece"], order)
        for name, weight in weights.items()
    }
    return (
        rows.join(offsets, "_piece")
        .withColumns(cumsums)
        .select(*table.columns, *weights)
    )


def with_row_number(
    table: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add a 1-based ``position`` within each group.

    Uses a window if no group exceeds ``max_window_rows``, and range partitioning otherwise.
    """
    if table.groupBy(*by).count().filter(col("count") > max_window_rows).isEmpty():
        position = row_number().over(Window.partitionBy(*by).orderBy(*order))
        return table.withColumn("position", position.cast("bigint"))
    ranked = with_exclusive_cumsums(table, {"position": lit(1)}, order, by)
    return ranked.withColumn("position", col("position") + 1)


def with_file_order_row_number(file_scan: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` to a file scan, ordered by file name and then by line."""
    split = struct("_metadata.file_name", "_metadata.file_block_start")
    rows = file_scan.withColumn("_split", split)
    offsets = (
        rows.groupBy("_split")
        .count()
        .select("_split", exclusive_cumsum("count", [], ["_split"]).alias("_offset"))
    )
    split_row_number = row_number().over(Window.partitionBy("_split").orderBy("_read"))
    return (
        rows.withColumn("_read", monotonically_increasing_id())
        .join(offsets, "_split")
        .select(
            (col("_offset") + split_row_number).alias("position"), *file_scan.columns
        )
    )


def _with_tie_breaker(table: DataFrame) -> DataFrame:
    """As a last sort key, the input partition lets Spark spread a flood of copies over tasks."""
    return table.withColumn("_input", spark_partition_id())
