"""DuckDB reference SQL for :mod:`fieldcast.queries.advice`."""

from fieldcast.queries.shared_sql import each, number
from fieldcast.schema import PROBS

_SELECT_NAN_AS_NULL = f"SELECT * REPLACE ({each(number('{0}') + ' AS {0}', PROBS)})"
_ISSUED_ADVICE = f"{_SELECT_NAN_AS_NULL} FROM issued_advice"
_ADVICE_BY_KIND = f"""
SELECT date, latitude, longitude, unnest(['planting', 'irrigation']) AS kind,
    unnest([planting_prob, irrigation_prob]) AS prob,
    unnest([planting_recommendation, irrigation_recommendation]) AS action,
    unnest(['Consider planting this week', 'Plan irrigation soon']) AS call_to_act
FROM ({_ISSUED_ADVICE})
"""
ADVISED_ACTIONS = f"SELECT * FROM ({_ADVICE_BY_KIND}) WHERE action = call_to_act"
SUMMARY_AGGREGATES = """min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT date) AS num_days, max(prob) AS max_prob"""

RECOMMENDED_ACTIONS = f"""
SELECT *,
    if(planting_prob >= 0.6e0, 'Consider planting this week', 'Hold') AS planting_recommendation,
    if(irrigation_prob >= 0.6e0, 'Plan irrigation soon', 'No action') AS irrigation_recommendation
FROM ({_SELECT_NAN_AS_NULL} FROM day_scores)
"""

ACTION_SUMMARY = f"""
SELECT kind, latitude, longitude, {SUMMARY_AGGREGATES} FROM ({ADVISED_ACTIONS}) GROUP BY ALL
"""

PLANTING_SUMMARY = (
    f"SELECT * EXCLUDE (kind) FROM ({ACTION_SUMMARY}) WHERE kind = 'planting'"
)

IRRIGATION_SUMMARY = f"""
SELECT latitude, longitude, first_date AS first_alert, last_date AS last_alert, num_days AS alerts,
    max_prob
FROM ({ACTION_SUMMARY}) WHERE kind = 'irrigation'
"""

ACTION_DETAILS = f"""
SELECT kind, latitude, longitude, row_number() OVER (
    PARTITION BY kind, latitude, longitude ORDER BY date NULLS LAST, prob DESC NULLS LAST
) AS position, date, prob
FROM ({ADVISED_ACTIONS})
"""

ACTION_SPELLS = f"""
SELECT kind, latitude, longitude, min(date) AS start_date, max(date) AS end_date,
    count(DISTINCT date) AS n_days, max(prob) AS max_prob
FROM (
    SELECT *,
        date - dense_rank() OVER (PARTITION BY kind, latitude, longitude ORDER BY date)::INT AS run
    FROM ({ADVISED_ACTIONS}) WHERE date IS NOT NULL
)
GROUP BY kind, latitude, longitude, run
"""

RECOMMENDATION_COUNTS = f"""
SELECT kind, action, count(*) AS n_rows FROM ({_ADVICE_BY_KIND}) WHERE action IS NOT NULL GROUP BY ALL
"""

MONTHLY_MEANS = f"""
SELECT month(date)::INT AS month, count(*) AS n_rows,
    {each("round_even(avg({0}), 3) AS {0}", PROBS)}
FROM ({_ISSUED_ADVICE}) WHERE date IS NOT NULL GROUP BY ALL
"""

LATEST_ADVICE = f"""
SELECT row_number() OVER (
    PARTITION BY latitude, longitude
    ORDER BY date DESC, planting_prob DESC NULLS LAST, irrigation_prob DESC NULLS LAST,
        planting_recommendation NULLS LAST, irrigation_recommendation NULLS LAST
)::INT AS recency, *
FROM ({_ISSUED_ADVICE}) WHERE date IS NOT NULL QUALIFY recency <= 5
"""

TOP_DAYS = f"""
SELECT kind, row_number() OVER (
    PARTITION BY kind ORDER BY prob DESC, latitude, longitude, date NULLS LAST
)::INT AS position, date, latitude, longitude, prob
FROM ({_ADVICE_BY_KIND}) WHERE prob IS NOT NULL QUALIFY position <= 10
"""
