"""DuckDB reference SQL for :mod:`fieldcast.queries.features`."""

from fieldcast.queries.shared_sql import (
    YEAR_TO_DATE_WINDOW,
    complete_days,
    daily_means,
    each,
    trailing_window,
    number,
)
from fieldcast.schema import MEASURES

_GDD = "greatest(t2m - 10, 0)"
_ET0 = "0.0023 * (t2m + 17.8) * sqrt({0}) * allsky_sfc_sw_dwn * 0.408"
_DAYS_WITH_ET0 = f"SELECT *, {_GDD} AS gdd, {_ET0.format(8)} AS et0_mm FROM clean_days"
_EXPORTS = f"""
SELECT date, latitude, longitude, {each(number("{0}") + " AS {0}", (*MEASURES, "gdd", "et0_mm"))}
FROM feature_exports
"""


def _build_labels_sql(daily_sql: str) -> str:
    return f"""
    WITH weekly AS (
        SELECT *, avg(t2m) {trailing_window(7)} AS t2m_7d_avg, avg(rh2m) {trailing_window(7)} AS rh2m_7d_avg,
            avg(allsky_sfc_sw_dwn) {trailing_window(7)} AS allsky_7d_avg,
            sum(prectotcorr) {trailing_window(7)} AS prectotcorr_7d_sum,
            sum(prectotcorr) {trailing_window(3)} AS rain_3d_sum,
            sum(et0_mm) {trailing_window(7)} AS et0_7d_sum,
            0 * gdd + sum(gdd) {YEAR_TO_DATE_WINDOW} AS cumulative_gdd_year
        FROM ({daily_sql})
    )
    SELECT *, et0_7d_sum - prectotcorr_7d_sum AS deficit_mm,
        median(allsky_7d_avg) OVER (PARTITION BY latitude, longitude) AS cutoff,
        allsky_7d_avg >= cutoff - 1e-9 AS sunny,
        prectotcorr_7d_sum <= 20 + 1e-9 AND t2m_7d_avg >= 15 - 1e-9 AS dry_and_warm,
        if(cumulative_gdd_year BETWEEN 50 - 1e-9 AND 300 + 1e-9
            AND t2m_7d_avg BETWEEN 8 - 1e-9 AND 28 + 1e-9
            AND prectotcorr_7d_sum BETWEEN -1e-9 AND 40 + 1e-9
            AND rain_3d_sum <= 20 + 1e-9, 1, 0) AS planting_window,
        if(dry_and_warm AND (sunny OR deficit_mm >= 4 - 1e-9), 1, 0) AS irrigation_flag
    FROM weekly
    """


def _build_labels_without_et0_sql(relation: str) -> str:
    return _build_labels_sql(f"SELECT *, {_GDD} AS gdd, 0e0 AS et0_mm FROM {relation}")


FEATURE_TABLE = f"""
SELECT *, avg(t2m) {trailing_window(7)} AS t2m_7d_avg, avg(t2m) {trailing_window(30)} AS t2m_30d_avg,
    sum(prectotcorr) {trailing_window(7)} AS prectotcorr_7d_sum,
    sum(prectotcorr) {trailing_window(30)} AS prectotcorr_30d_sum,
    {_GDD} AS gdd, year(date)::INT AS year,
    sum({_GDD}) {YEAR_TO_DATE_WINDOW} AS cumulative_gdd_year, cumulative_gdd_year AS cumulative_gdd
FROM clean_days
"""

AGRO_FEATURES = f"""
WITH daily AS (
    SELECT *, 0.6108 * exp(17.27 * t2m / nullif(t2m + 237.3, 0)) AS es, es - es * rh2m / 100 AS gap,
        CASE WHEN isfinite(gap) THEN greatest(gap, 0) END AS vpd_kpa
    FROM ({_DAYS_WITH_ET0})
)
SELECT date, latitude, longitude, vpd_kpa, et0_mm,
    sum(prectotcorr) {trailing_window(14)} AS rain_14d_sum,
    sum(prectotcorr) {trailing_window(3)} AS rain_3d_sum,
    sum(et0_mm) {trailing_window(7)} AS et0_7d_sum, avg(vpd_kpa) {trailing_window(7)} AS vpd_7d_avg
FROM daily
"""

MEASURED_RANGE_ET0 = f"""
SELECT date, latitude, longitude, t2m_max - t2m_min IS NOT NULL AS range_measured,
    CASE WHEN NOT range_measured THEN 8 WHEN t2m_max - t2m_min < 1e-9 THEN 0
         ELSE t2m_max - t2m_min END AS t_range,
    {_ET0.format("t_range")} AS et0_mm
FROM ({daily_means(("T2M", "ALLSKY_SFC_SW_DWN", "T2M_MAX", "T2M_MIN"), "value <> -999")})
WHERE t2m IS NOT NULL AND allsky_sfc_sw_dwn IS NOT NULL
"""

CALENDAR_WINDOWS = f"""
SELECT date, latitude, longitude, avg(t2m) OVER w7 AS t2m_7d_avg, avg(t2m) OVER w30 AS t2m_30d_avg,
    sum(prectotcorr) OVER w7 AS prectotcorr_7d_sum,
    sum(prectotcorr) OVER w30 AS prectotcorr_30d_sum,
    count(t2m) OVER w30 AS t2m_30d_count, count(prectotcorr) OVER w30 AS prectotcorr_30d_count
FROM ({_EXPORTS})
WINDOW w7 AS (PARTITION BY latitude, longitude ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
    w30 AS (PARTITION BY latitude, longitude ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
"""

LABELED_DAYS = f"""
SELECT date, latitude, longitude, t2m_7d_avg, rh2m_7d_avg, allsky_7d_avg, prectotcorr_7d_sum,
    rain_3d_sum, cumulative_gdd_year, et0_7d_sum, planting_window, irrigation_flag
FROM ({_build_labels_without_et0_sql("clean_days")})
"""

LABELED_EXPORTS = f"""
SELECT date, latitude, longitude, t2m_7d_avg, allsky_7d_avg, prectotcorr_7d_sum, et0_7d_sum,
    rain_3d_sum, cumulative_gdd_year AS cumulative_gdd, planting_window, irrigation_flag
FROM ({_build_labels_sql(_EXPORTS)})
"""

IRRIGATION_WITH_DEFICIT = f"""
SELECT date, latitude, longitude, et0_7d_sum, deficit_mm, sunny, irrigation_flag,
    if(dry_and_warm AND sunny, 1, 0) AS sun_only_flag
FROM ({_build_labels_sql(_DAYS_WITH_ET0)})
"""

SUNNY_CUTOFFS = f"""
WITH days AS (
    SELECT latitude, longitude, year(date)::INT AS year, allsky_7d_avg AS sun, cutoff, sunny
    FROM ({_build_labels_without_et0_sql("clean_days")})
), past AS (
    SELECT y.latitude, y.longitude, y.year, median(sun) AS cutoff_past
    FROM (SELECT DISTINCT latitude, longitude, year FROM days) y
    JOIN days d ON (d.latitude, d.longitude) = (y.latitude, y.longitude) AND d.year < y.year
    GROUP BY ALL
)
SELECT latitude, longitude, year, count(*) AS n_days, cutoff AS cutoff_all, cutoff_past,
    count(*) FILTER (sunny) AS sunny_all,
    sum((sun >= cutoff_past - 1e-9)::INT)::BIGINT AS sunny_past
FROM days LEFT JOIN past USING (latitude, longitude, year) GROUP BY ALL
"""

RULE_SET_COMPARISON = f"""
WITH days AS ({_build_labels_sql(_DAYS_WITH_ET0)}), places AS (
    SELECT latitude, longitude, list(allsky_7d_avg ORDER BY allsky_7d_avg) AS suns,
        unnest((SELECT list(rule_sets) FROM rule_sets), recursive := true)
    FROM days GROUP BY latitude, longitude
), cutoffs AS (
    SELECT * EXCLUDE (suns), 1 + sun_quantile * (len(suns) - 1) AS place,
        suns[floor(place)::INT] AS low,
        low + (place - floor(place)) * (suns[ceil(place)::INT] - low) AS sun_min
    FROM places
)
SELECT rule_set_id, rule_name, year(date)::INT AS year, count(*) AS n_days,
    count(*) FILTER (cumulative_gdd_year BETWEEN gdd_min - 1e-9 AND gdd_max + 1e-9
        AND t2m_7d_avg BETWEEN t7_min - 1e-9 AND t7_max + 1e-9
        AND prectotcorr_7d_sum BETWEEN rain7_min - 1e-9 AND rain7_max + 1e-9
        AND rain_3d_sum <= rain3_max + 1e-9) AS planting_days,
    count(*) FILTER (prectotcorr_7d_sum <= dry_rain7_max + 1e-9
        AND t2m_7d_avg >= warm_t7_min - 1e-9
        AND (deficit_mm >= deficit_min - 1e-9 OR allsky_7d_avg >= sun_min - 1e-9)
    ) AS irrigation_days
FROM days JOIN cutoffs USING (latitude, longitude) GROUP BY ALL
"""

PLANTING_SEASONS = f"""
SELECT latitude, longitude, year(date)::INT AS year, count(*) AS n_days, sum(gdd) AS gdd_total,
    count(*) FILTER (planting_window = 1) AS planting_days,
    min(date) FILTER (planting_window = 1) AS first_date,
    max(date) FILTER (planting_window = 1) AS last_date
FROM ({_build_labels_without_et0_sql(f"({complete_days()})")}) GROUP BY ALL
"""

PLANTING_CALENDAR = f"""
SELECT latitude, longitude, ((dayofyear(date) + 6) // 7)::INT AS week,
    count(DISTINCT year(date))::INT AS years_seen,
    (count(DISTINCT year(date)) FILTER (planting_window = 1))::INT AS years_open,
    years_open / years_seen AS chance
FROM ({LABELED_DAYS}) GROUP BY latitude, longitude, week
"""

_DAYS_WITH_FILLS_AS_NULL = f"""
SELECT *, if(t2m < 10, 0, t2m - 10) AS gdd, 0e0 AS et0_mm
FROM (SELECT * REPLACE ({each("nullif({0}, -999) AS {0}", MEASURES)}) FROM clean_days)
"""
FILL_VALUE_IMPACT = f"""
SELECT label, year, count(*) AS n_days, count(*) FILTER (was = 1) AS n_positive,
    count(*) FILTER (becomes > was) AS n_gained, count(*) FILTER (becomes < was) AS n_lost
FROM (
    SELECT year(date)::INT AS year, unnest(['planting_window', 'irrigation_flag']) AS label,
        unnest([a.planting_window, a.irrigation_flag]) AS was,
        unnest([b.planting_window, b.irrigation_flag]) AS becomes
    FROM ({LABELED_DAYS}) a JOIN ({_build_labels_sql(_DAYS_WITH_FILLS_AS_NULL)}) b USING (date, latitude, longitude)
)
GROUP BY label, year
"""
