"""DuckDB SQL equivalents of the queries in :mod:`fieldcast.queries.streams`."""

from fieldcast.queries.advice_sql import ADVISED_ACTIONS, SUMMARY_AGGREGATES
from fieldcast.queries.features_sql import LABELED_DAYS
from fieldcast.queries.ingest_sql import POINT_READINGS
from fieldcast.queries.scores_sql import PREDICTIONS
from fieldcast.queries.shared_sql import daily_means

DELIVERED_READINGS = f"""
SELECT latitude, longitude, variable, count(DISTINCT file_id) AS n_files, count(*) AS n_readings,
    count(value) AS n_values, min(date) AS first_date, max(date) AS last_date
FROM ({POINT_READINGS}) GROUP BY ALL
"""

DAILY_PANEL = daily_means(
    extra=", count(*) AS n_readings, count(DISTINCT variable) = 4 AS complete"
)

PLANTING_LABELS = f"""
SELECT date, latitude, longitude, t2m_7d_avg, prectotcorr_7d_sum, rain_3d_sum, cumulative_gdd_year,
    planting_window
FROM ({LABELED_DAYS})
"""

YEARLY_ACTION_SUMMARY = f"""
SELECT kind, latitude, longitude, year(date)::INT AS year, {SUMMARY_AGGREGATES}
FROM ({ADVISED_ACTIONS}) WHERE date IS NOT NULL GROUP BY ALL
"""

MONTHLY_CONFUSION = f"""
SELECT label, date_trunc('month', date)::DATE AS month_start,
    count(*) FILTER (act AND truth = 1) AS tp, count(*) FILTER (act AND truth = 0) AS fp,
    count(*) FILTER (NOT act AND truth = 1) AS fn, count(*) FILTER (NOT act AND truth = 0) AS tn,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (SELECT *, coalesce(prob >= 0.6e0, false) AS act FROM ({PREDICTIONS}))
GROUP BY label, month_start
"""
