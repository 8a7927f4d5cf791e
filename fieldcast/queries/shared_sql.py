"""DuckDB SQL fragments shared across queries."""

from __future__ import annotations

from collections.abc import Iterable

from fieldcast.schema import VARIABLES

_SPACE = r"[\t-\r\x1c-\x1f\x85\pZ]"


def each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results."""
    return separator.join(template.format(name) for name in names)


def number(column: str) -> str:
    """Return a SQL expression that replaces NaN in ``column`` with null."""
    return f"if(isnan({column}), NULL, {column})"


def parse_compact_date(expr: str) -> str:
    """Return SQL that parses a YYYYMMDD string to a date, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}')
        AND left({expr}, 4) BETWEEN '1678' AND '2261'
        THEN try_strptime({expr}, '%Y%m%d')::DATE END"""


def parse_mixed_date(expr: str) -> str:
    """Return SQL that trims and parses an ISO or YYYYMMDD string to a date, or null if invalid."""
    trimmed = f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
    return f"""CASE WHEN regexp_full_match({trimmed}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
        AND left({trimmed}, 4) BETWEEN '1678' AND '2261'
        THEN try_cast({trimmed} AS DATE) ELSE {parse_compact_date(trimmed)} END"""


def trailing_window(n: int) -> str:
    """Return an OVER clause for the trailing ``n`` rows, partitioned by location."""
    return (
        f"OVER (PARTITION BY latitude, longitude ORDER BY date ROWS {n - 1} PRECEDING)"
    )


# Placeholder rows that keep a label in the output even when it has no rows to aggregate.
BOTH_LABELS = "SELECT unnest(['planting_window', 'irrigation_flag']) AS label"

YEAR_TO_DATE_WINDOW = (
    "OVER (PARTITION BY latitude, longitude, year(date) ORDER BY date)"
)

VALID_READINGS = f"""
SELECT * FROM (SELECT * REPLACE ({parse_compact_date("date")} AS date) FROM weather_readings)
WHERE date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(value)
"""


def daily_means(
    variables: Iterable[str] = VARIABLES, where: str = "true", extra: str = ""
) -> str:
    """Return SQL for each variable's mean per location and day, plus any ``extra`` aggregates."""
    means = ", ".join(
        f"avg(value) FILTER (variable = '{v}') AS {v.lower()}" for v in variables
    )
    return f"""
    SELECT date, latitude, longitude, {means} {extra} FROM ({VALID_READINGS})
    WHERE variable IN {tuple(variables)} AND {where} GROUP BY date, latitude, longitude
    """


def complete_days(where: str = "true") -> str:
    """Return SQL for the daily means, filtered to rows where all four measures are non-null."""
    return f"SELECT * FROM ({daily_means(where=where)}) WHERE COLUMNS(*) IS NOT NULL"
