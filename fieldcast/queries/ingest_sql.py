"""DuckDB reference SQL for :mod:`fieldcast.queries.ingest`."""

from fieldcast.queries.ingest import ALL_VARIABLES, INITIAL_LOAD_CUTOFF
from fieldcast.queries.shared_sql import (
    VALID_READINGS,
    YEAR_TO_DATE_WINDOW,
    parse_compact_date,
    complete_days,
    daily_means,
    trailing_window,
    number,
)

REQUESTS = """
WITH points AS (
    SELECT DISTINCT run_id, latitude + 0 AS latitude, longitude + 0 AS longitude
    FROM download_runs, unnest(latitudes) a(latitude), unnest(longitudes) b(longitude)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT run_id, latitude, longitude,
    'https://weather.example/api/temporal/daily/point?parameters='
    || CASE WHEN list_count(variables) > 0 THEN list_aggr(variables, 'string_agg', ',')
            ELSE 'T2M,PRECTOTCORR,RH2M,ALLSKY_SFC_SW_DWN' END
    || '&community=AG&longitude=' || longitude || '&latitude=' || latitude
    || '&start=' || coalesce(start_date, '20150101') || '&end=' || coalesce(end_date, '20251231')
    || '&format=JSON' AS url,
    'PowerData_Lat_' || latitude || '_Lon_' || longitude || '.json' AS file_name
FROM points JOIN download_runs USING (run_id)
"""

_NUMBER_TYPES = "'BIGINT', 'UBIGINT', 'DOUBLE'"
_DOCUMENTS = f"""
WITH parts AS (
    SELECT * EXCLUDE (document), json_type(document) AS kind,
        document -> '$.geometry.coordinates' AS point,
        document -> '$.properties.parameter' AS series
    FROM (SELECT *, try_cast(body AS JSON) AS document FROM point_files)
), variables AS (
    SELECT file_id, unnest(json_keys(series)) AS variable, unnest(series -> '$.*') AS days,
        unnest(json_type(series, '$.*')) AS type
    FROM parts
), entries AS (
    SELECT *, {parse_compact_date("day_key")} AS date FROM (
        SELECT file_id, variable, unnest(json_keys(days)) AS day_key,
            try_cast(unnest(days ->> '$.*') AS DOUBLE) AS value,
            unnest(json_type(days, '$.*')) AS type
        FROM variables
    )
), verdicts AS (
    SELECT file_id, run_id, file_name, point, CASE
        WHEN NOT file_name GLOB 'PowerData_Lat_*_Lon_*.json' THEN 'ignored'
        WHEN coalesce(body, '') = '' THEN 'empty'
        WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN coalesce(json_array_length(point), 0) < 2
            OR NOT list_has_all([{_NUMBER_TYPES}], json_type(point, '$[*]')) THEN 'bad_geometry'
        WHEN json_type(series) IS DISTINCT FROM 'OBJECT'
            OR file_id IN (SELECT file_id FROM variables WHERE type <> 'OBJECT')
            OR file_id IN (SELECT file_id FROM entries WHERE type NOT IN ({_NUMBER_TYPES}, 'NULL'))
            THEN 'bad_parameters'
        ELSE 'ok' END AS status
    FROM parts
), sound AS (
    SELECT file_id, try_cast(point -> 1 AS DOUBLE) AS latitude,
        try_cast(point -> 0 AS DOUBLE) AS longitude
    FROM verdicts WHERE status = 'ok'
)
"""

FILE_STATUSES = f"""
{_DOCUMENTS}, counted AS (
    SELECT file_id, latitude, longitude,
        (SELECT count(*) FROM variables v WHERE v.file_id = sound.file_id) AS n_variables,
        count(day_key) AS n_readings, count(day_key) - count(value) AS n_null,
        count(day_key) - count(date) AS n_bad_dates
    FROM sound LEFT JOIN entries USING (file_id) GROUP BY file_id, latitude, longitude
)
SELECT file_id, file_name, status, counted.* EXCLUDE (file_id)
FROM verdicts LEFT JOIN counted USING (file_id)
"""

POINT_READINGS = f"""
{_DOCUMENTS}
SELECT file_id, variable, day_key, date, value, latitude, longitude
FROM entries JOIN sound USING (file_id)
"""

PENDING_REQUESTS = f"""
{_DOCUMENTS}
SELECT run_id, latitude, longitude, file_name, if(status IS NULL, 'missing', 'unsound') AS reason
FROM ({REQUESTS}) LEFT JOIN verdicts USING (run_id, file_name)
WHERE status IS DISTINCT FROM 'ok'
"""

PIVOTED_READINGS = daily_means(ALL_VARIABLES)

LATEST_READINGS = f"""
SELECT DISTINCT ON (date, latitude, longitude, variable)
    date, latitude, longitude, variable, value, fetch_id
FROM ({VALID_READINGS}) ORDER BY fetched_at DESC, fetch_id DESC
"""

REFRESHED_FEATURES = f"""
WITH first_build AS (
    SELECT date, latitude, longitude, true AS known
    FROM ({complete_days(f"fetched_at < '{INITIAL_LOAD_CUTOFF}'")})
)
SELECT date, latitude, longitude, t2m, prectotcorr,
    avg(t2m) {trailing_window(30)} AS t2m_30d_avg,
    sum(prectotcorr) {trailing_window(7)} AS prectotcorr_7d_sum,
    sum(greatest(t2m - 10, 0)) {YEAR_TO_DATE_WINDOW} AS cumulative_gdd_year,
    known IS NULL AS is_new
FROM ({complete_days()}) LEFT JOIN first_build USING (date, latitude, longitude)
"""

VARIABLE_INVENTORY = f"""
WITH readings AS (
    SELECT variable, latitude, longitude, {parse_compact_date("date")} AS day, {number("value")} AS v,
        day IS NOT NULL AND v + latitude + longitude IS NOT NULL AS used
    FROM weather_readings
)
SELECT variable, count(*) AS n_rows, count(*) - count(v) AS n_missing,
    count(*) - count(day) AS n_bad_dates, count(*) FILTER (used) AS n_used,
    count(DISTINCT (latitude, longitude)) FILTER (used) AS n_locations,
    min(day) FILTER (used) AS first_date, max(day) FILTER (used) AS last_date
FROM readings GROUP BY variable
"""

READING_CONFLICTS = f"""
SELECT date, latitude, longitude, variable, count(*) AS n_readings,
    count(DISTINCT fetch_id) AS n_fetches, count(DISTINCT value) AS n_values,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM ({VALID_READINGS}) GROUP BY ALL HAVING n_values > 1
"""

YEARLY_COVERAGE = f"""
WITH days AS (
    SELECT latitude, longitude, year(date)::INT AS year, complete, filled FROM (
        {daily_means(extra=", count(DISTINCT variable) = 4 complete, bool_or(value = -999) filled")}
    )
), years AS (
    SELECT latitude, longitude, unnest(generate_series(min(year), max(year)))::INT AS year
    FROM days GROUP BY latitude, longitude
)
SELECT latitude, longitude, year, dayofyear(make_date(year, 12, 31))::INT AS calendar_days,
    count(complete) AS days_seen, count(*) FILTER (complete) AS days_complete,
    count(*) FILTER (complete AND filled) AS days_with_fill,
    days_complete / calendar_days AS coverage
FROM years LEFT JOIN days USING (latitude, longitude, year) GROUP BY latitude, longitude, year
"""
