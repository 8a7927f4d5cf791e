"""DuckDB SQL equivalents of the queries in :mod:`fieldcast.queries.panel`."""

from fieldcast.queries.shared_sql import each, parse_mixed_date, number
from fieldcast.schema import LOCATION, MEASURES, PANEL_COLUMNS

_PARSED = f"""
SELECT {parse_mixed_date("date")} AS date, {each(number("{0}") + " AS {0}", (*LOCATION, *MEASURES))}
FROM daily_weather
"""

NORMALIZED_DATES = f"""
SELECT *, CASE WHEN date IS NULL THEN 'invalid' WHEN date_text LIKE '%-%' THEN 'iso'
               ELSE 'compact' END AS form
FROM (
    SELECT w.date AS date_text, latitude, longitude, {parse_mixed_date("w.date")} AS date
    FROM daily_weather w
)
"""

_COLUMN_PROFILE = """
SELECT '{0}' AS column_name, if('{0}' = 'date', 'date', 'double') AS data_type, count(*) AS n_rows,
    count({0}) AS n_present, count(*) - count({0}) AS n_missing
FROM parsed
"""
PANEL_PROFILE = (
    f"WITH parsed AS ({_PARSED}) {each(_COLUMN_PROFILE, PANEL_COLUMNS, 'UNION ALL')}"
)

DUPLICATE_REPORT = f"""
WITH parsed AS ({_PARSED}), days AS (
    SELECT count(*) AS n, count(DISTINCT parsed) AS versions FROM parsed
    WHERE date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY date, latitude, longitude
)
SELECT (SELECT count(*) FROM parsed) AS n_rows,
    (SELECT count(*) - count(DISTINCT parsed) FROM parsed) AS n_duplicates,
    count(*) FILTER (n > 1) AS n_repeated_keys, count(*) FILTER (versions > 1) AS n_conflicting_keys
FROM days
"""

CLEAN_ROWS = f"SELECT DISTINCT * FROM ({_PARSED}) WHERE COLUMNS(*) IS NOT NULL"

ORDERED_PANEL = """
SELECT row_number() OVER (ORDER BY latitude, longitude, date) AS position, * FROM clean_days
"""

PANEL_PREVIEW = f"""
SELECT * REPLACE (position::INT AS position) FROM ({ORDERED_PANEL}) WHERE position <= 5
"""

DATE_GAPS = """
SELECT latitude, longitude, date + 1 AS gap_start,
    lead(date) OVER (PARTITION BY latitude, longitude ORDER BY date) - 1 AS gap_end,
    (gap_end - gap_start + 1)::INT AS missing_days
FROM clean_days QUALIFY missing_days > 0
"""

FILL_VALUE_AUDIT = f"""
WITH cells AS (
    SELECT *, value = -999 AS fill,
        NOT fill AND measure <> 't2m' AND (value < 0 OR measure = 'rh2m' AND value > 100) AS absurd,
        bool_or(fill OR absurd) OVER (
            PARTITION BY latitude, longitude, measure ORDER BY date ROWS 6 PRECEDING) AS spoiled
    FROM clean_days UNPIVOT (value FOR measure IN ({", ".join(MEASURES)}))
)
SELECT latitude, longitude, measure, count(*) FILTER (fill) AS n_fill,
    count(*) FILTER (absurd) AS n_impossible, count(*) FILTER (spoiled) AS n_spoiled,
    min(date) FILTER (fill OR absurd) AS first_date, max(date) FILTER (fill OR absurd) AS last_date
FROM cells GROUP BY ALL HAVING n_spoiled > 0
"""

IDENTICAL_SERIES = f"""
SELECT latitude, longitude, len(series) AS n_days,
    count(*) OVER (PARTITION BY series) AS group_size,
    first(latitude) OVER twins AS leader_latitude, first(longitude) OVER twins AS leader_longitude
FROM (
    SELECT latitude, longitude, list((date, {", ".join(MEASURES)}) ORDER BY date) AS series
    FROM clean_days GROUP BY ALL
)
WINDOW twins AS (PARTITION BY series ORDER BY latitude, longitude)
"""

REPAIR_REQUESTS = f"""
WITH calendar AS (
    SELECT latitude, longitude,
        unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM clean_days GROUP BY latitude, longitude
), faulty AS (
    SELECT *, date - lag(date) OVER (PARTITION BY latitude, longitude ORDER BY date) > 30 AS opens
    FROM calendar ANTI JOIN (FROM clean_days WHERE -999 NOT IN ({", ".join(MEASURES)}))
    USING (latitude, longitude, date)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY latitude, longitude ORDER BY date) AS n
    FROM faulty
)
SELECT latitude, longitude, min(date) AS start_date, max(date) AS end_date, count(*) AS faulty_days,
    'https://weather.example/api/temporal/daily/point'
    || '?parameters=T2M,PRECTOTCORR,RH2M,ALLSKY_SFC_SW_DWN&community=AG'
    || '&longitude=' || longitude || '&latitude=' || latitude
    || strftime(start_date, '&start=%Y%m%d') || strftime(end_date, '&end=%Y%m%d&format=JSON') AS url
FROM numbered GROUP BY latitude, longitude, n
"""
