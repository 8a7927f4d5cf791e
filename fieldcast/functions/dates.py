"""Date parsing and calendar expressions. Malformed strings parse to null and never fail a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    dayofyear,
    explode,
    expr,
    format_string,
    lit,
    make_date,
    when,
)

from fieldcast.functions.sql_text import quoted

# Full years within the nanosecond timestamp range, so that any consumer can read the output.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]*+"
_DATE_PATTERN = rf"\A{_WHITESPACE_PATTERN}(\d{{4}})(?:-(\d\d?)-(\d\d?)|(\d\d)(\d\d)){_WHITESPACE_PATTERN}\z"


def parse_day_key(col_name: str) -> Column:
    """Parse a column of exactly eight ASCII digits (``YYYYMMDD``) as a date.

    This runs on every reading, so it uses arithmetic, which is several times faster than parsing
    with a date format. A value with a sign or a space has at most seven digits, so it fails the
    ``FIRST_YEAR`` check.
    """
    # Check the length first: a failed cast throws an exception inside Spark, which is slow.
    date_int = f"try_cast(if(octet_length({quoted(col_name)}) = 8, {quoted(col_name)}, NULL) AS int)"
    year = f"int({date_int} div 10000)"
    month = f"int({date_int} div 100) % 100"
    day = f"{date_int} % 100"
    days_in_month = f"day(last_day(make_date({year}, {month}, 1)))"
    return expr(
        f"""CASE WHEN {year} BETWEEN {FIRST_YEAR} AND {LAST_YEAR} AND {month} BETWEEN 1 AND 12
            AND {day} >= 1 AND ({day} <= 28 OR {day} <= {days_in_month})
        THEN make_date({year}, {month}, {day}) END"""
    )


def parse_date(col_name: str) -> Column:
    """Parse a ``Y-M-D`` or ``YYYYMMDD`` column as a date, ignoring surrounding Unicode whitespace.

    Nearly all dates are zero-padded and have no whitespace, so they skip the regex.
    """
    text = quoted(col_name)
    is_full_iso = f"""octet_length({text}) = 10 AND substr({text}, 5, 1) = '-'
        AND substr({text}, 8, 1) = '-' AND substr({text}, 10) BETWEEN '0' AND '9'"""
    normalized = f"""CASE WHEN {is_full_iso} THEN {text} WHEN {text} RLIKE r'{_DATE_PATTERN}'
        THEN regexp_replace({text}, r'{_DATE_PATTERN}', '$1-$2$4-$3$5') END"""
    in_range = f"left({normalized}, 4) BETWEEN '{FIRST_YEAR}' AND '{LAST_YEAR}'"
    parsed_date = expr(f"CASE WHEN {in_range} THEN try_cast({normalized} AS date) END")
    return coalesce(parse_day_key(col_name), parsed_date)


def classify_date_format(text: Column, parsed: Column) -> Column:
    """Classify a date string as ``iso``, ``compact``, or ``invalid`` if it could not be parsed."""
    return (
        when(parsed.isNull(), "invalid")
        .when(text.contains("-"), "iso")
        .otherwise("compact")
    )


def days_in_year(year: Column) -> Column:
    """Return the number of days in the year: 365, or 366 in a leap year."""
    return dayofyear(make_date(year, lit(12), lit(31)))


def explode_year_with_total(year: Column) -> Column:
    """Explode each row into two: one with its year, and one with null for the all-years total."""
    return explode(array(year, lit(None)))


def format_period(year: Column) -> Column:
    """Format a year as four digits, or as ``all`` if it is null."""
    return when(year.isNull(), "all").otherwise(format_string("%04d", year))
