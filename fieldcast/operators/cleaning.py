"""Inspecting and cleaning the wide panel."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    least,
    lit,
    posexplode,
)

from fieldcast.functions.dates import parse_date
from fieldcast.functions.numbers import finite_or_null, nan_to_null, total
from fieldcast.functions.sql_text import quoted
from fieldcast.operators.reshape import with_column_evaluated_once
from fieldcast.schema import (
    FILL_VALUE,
    KEY,
    LOCATION,
    MEASURES,
    PANEL_COLUMNS,
    require_columns,
)

COPIES_COLUMN = "copies"


def normalize_dates(table: DataFrame, column: str = "date") -> DataFrame:
    """Make a column of ISO or compact text, of YYYYMMDD numbers or of timestamps into dates."""
    if dict(table.dtypes)[column].startswith(("date", "timestamp")):
        return table.withColumn(column, col(column).cast("date"))
    as_text = table.withColumn(column, col(column).cast("string"))
    return with_column_evaluated_once(as_text, column, parse_date(column))


def nans_to_nulls(table: DataFrame, skip: Sequence[str] = LOCATION) -> DataFrame:
    """Make null the only missing value of the floating-point columns.

    Coordinates are skipped by default: rewriting them would hide a partitioning by location.
    """
    floats = [name for name, kind in table.dtypes if kind in ("double", "float")]
    return table.withColumns(
        {name: nan_to_null(name) for name in floats if name not in skip}
    )


def nonfinite_to_null(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Make the columns doubles in which NaN and both infinities are null."""
    return table.withColumns({name: finite_or_null(name) for name in columns})


def fill_values_to_nulls(panel: DataFrame) -> DataFrame:
    """Make the service's fill value a missing measure. The standard jobs take it as a number."""
    return panel.replace(FILL_VALUE, None, list(MEASURES))


def drop_null_rows(table: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop the rows with null or NaN in any column, or in any of ``subset``."""
    return table.na.drop("any", subset=subset)


def parse_panel(panel: DataFrame) -> DataFrame:
    """The seven panel columns, with parsed dates and with null for NaN."""
    columns = require_columns(panel, PANEL_COLUMNS).select(*PANEL_COLUMNS)
    return nans_to_nulls(normalize_dates(columns), skip=())


def dedupe_rows(table: DataFrame) -> DataFrame:
    """One row per distinct row, with its number of ``copies``. Nulls equal each other."""
    return table.groupBy(*table.columns).agg(count("*").alias(COPIES_COLUMN))


def profile_table(table: DataFrame, weight: str | None = None) -> DataFrame:
    """Each column's type, and its present and missing values, from one scan.

    ``weight`` names a column that says how many rows each row stands for.
    """
    rows = "1" if weight is None else quoted(weight)
    names, kinds = zip(*((name, kind) for name, kind in table.dtypes if name != weight))
    missing = [total(expr(f"if({quoted(name)} IS NULL, {rows}, 0)")) for name in names]
    counts = nans_to_nulls(table, skip=()).agg(
        total(expr(rows)).alias("n_rows"), array(*missing).alias("missing")
    )
    index = col("index")
    n_missing = col("n_missing")
    return counts.select(
        "n_rows", posexplode("missing").alias("index", "n_missing")
    ).select(
        lit(list(names))[index].alias("column_name"),
        lit(list(kinds))[index].alias("data_type"),
        "n_rows",
        (col("n_rows") - n_missing).alias("n_present"),
        n_missing,
    )


def count_duplicates(distinct_rows: DataFrame) -> DataFrame:
    """From the result of :func:`dedupe_rows`: surplus copies, and days that occur twice."""
    n_rows = col("n_rows")
    n_versions = col("n_versions")
    keyed = least(*map(isnotnull, KEY))
    per_key = distinct_rows.groupBy(*KEY).agg(
        F.sum(COPIES_COLUMN).alias("n_rows"), count("*").alias("n_versions")
    )
    return per_key.agg(
        total(n_rows).alias("n_rows"),
        total(n_rows - n_versions).alias("n_duplicates"),
        count_if(keyed & (n_rows > 1)).alias("n_repeated_keys"),
        count_if(keyed & (n_versions > 1)).alias("n_conflicting_keys"),
    )
