"""DuckDB SQL equivalents of the queries in :mod:`fieldcast.queries.scores`."""

from fieldcast.queries.advice_sql import RECOMMENDED_ACTIONS
from fieldcast.queries.shared_sql import BOTH_LABELS, number

SCORES_WITH_TRUTH = f"""
SELECT date, latitude, longitude, planting_prob, irrigation_prob, planting_window, irrigation_flag
FROM ({RECOMMENDED_ACTIONS}) JOIN labeled_days USING (date, latitude, longitude)
"""

PREDICTIONS = f"""
SELECT date, latitude, longitude, unnest(['planting_window', 'irrigation_flag']) AS label,
    unnest([planting_window, irrigation_flag]) AS truth,
    unnest([planting_prob, irrigation_prob]) AS prob
FROM ({SCORES_WITH_TRUTH})
"""


def _build_metrics_sql(predictions_sql: str, group_by: str) -> str:
    """Build SQL for F1 and rank-sum AUC, assigning tied scores their average rank."""
    return f"""
    SELECT {group_by}, count(prob) AS n_rows, count(prob) FILTER (truth = 1) AS n_positive,
        (sum(place) FILTER (truth = 1 AND prob IS NOT NULL) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * (n_rows - n_positive), 0) AS auc,
        coalesce(2 * count(*) FILTER (truth = 1 AND prob >= 0.5)
            / nullif(n_positive + count(*) FILTER (prob >= 0.5), 0), 0) AS f1
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY prob NULLS LAST)
            + (count(*) OVER (PARTITION BY {group_by}, prob) - 1) / 2 AS place
        FROM ({predictions_sql})
    )
    GROUP BY {group_by}
    """


def _build_threshold_sweep_sql(predictions_sql: str, group_by: str) -> str:
    return f"""
    SELECT {group_by}, step, threshold, count(*) FILTER (act AND truth = 1) AS tp,
        count(*) FILTER (act AND truth = 0) AS fp, count(*) FILTER (NOT act AND truth = 1) AS fn,
        count(*) FILTER (NOT act AND truth = 0) AS tn,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM (
        SELECT *, step * 0.02e0 + 0.3e0 AS threshold, coalesce(prob >= threshold, false) AS act
        FROM (SELECT *, unnest(range(26))::INT AS step FROM ({predictions_sql}))
    )
    GROUP BY {group_by}, step, threshold
    """


_PERIODS = f"""
SELECT *, unnest([strftime(date, '%Y'), 'all']) AS period FROM ({PREDICTIONS})
WHERE prob IS NOT NULL
"""
SCORE_QUALITY = _build_metrics_sql(_PERIODS, "label, period")

RELIABILITY = f"""
SELECT label, least(floor(prob * 10), 9)::INT AS bin, count(*) AS n_rows, avg(prob) AS mean_prob,
    avg(truth) AS observed_rate, avg((prob - truth) ** 2) AS brier
FROM ({PREDICTIONS}) WHERE prob IS NOT NULL GROUP BY ALL
"""

THRESHOLD_SWEEP = _build_threshold_sweep_sql(
    f"{PREDICTIONS} UNION ALL BY NAME {BOTH_LABELS}", "label"
)

BEST_THRESHOLDS = f"""
SELECT DISTINCT ON (label) label, threshold, f1 FROM ({THRESHOLD_SWEEP}) ORDER BY f1 DESC, step
"""

LOCATION_THRESHOLDS = f"""
SELECT label, latitude, longitude, max(tp + fp + fn + tn) AS n_rows, max(tp + fn) AS n_positive,
    first(threshold ORDER BY f1 DESC, step) AS threshold, max(f1) AS f1,
    max(f1) FILTER (threshold = 0.6e0) AS default_f1
FROM ({_build_threshold_sweep_sql(PREDICTIONS, "label, latitude, longitude")}) GROUP BY ALL
"""

RETUNED_ADVICE = f"""
WITH best AS ({BEST_THRESHOLDS}), tuned AS (
    SELECT *, (SELECT threshold FROM best WHERE label = 'planting_window') AS planting_threshold,
        (SELECT threshold FROM best WHERE label = 'irrigation_flag') AS irrigation_threshold
    FROM ({RECOMMENDED_ACTIONS})
), reissued AS (
    SELECT *, if(planting_prob >= planting_threshold, 'Consider planting this week', 'Hold') AS sow,
        if(irrigation_prob >= irrigation_threshold, 'Plan irrigation soon', 'No action') AS water
    FROM tuned
)
SELECT date, latitude, longitude, planting_prob, irrigation_prob, planting_threshold,
    irrigation_threshold, sow AS planting_recommendation, water AS irrigation_recommendation,
    (sow, water) <> (r.planting_recommendation, r.irrigation_recommendation) AS changed
FROM reissued r
"""

FOLD_METRICS = _build_metrics_sql(
    f"SELECT * REPLACE ({number('prob')} AS prob) FROM holdout_scores",
    "experiment_id, label, scheme, model, fold",
)

FOLD_SUMMARY = f"""
SELECT experiment_id, label, scheme, model, count(auc) AS n_folds, avg(auc) AS auc_mean,
    stddev_pop(auc) AS auc_std, coalesce(avg(f1) FILTER (auc IS NOT NULL), 0) AS f1_mean,
    coalesce(stddev_pop(f1) FILTER (auc IS NOT NULL), 0) AS f1_std
FROM ({FOLD_METRICS}) GROUP BY ALL
"""

BEST_MODELS = f"""
SELECT DISTINCT ON (experiment_id, label, scheme)
    experiment_id, label, scheme, model, auc_mean, scheme = 'backtest' AS chosen
FROM (SELECT *, coalesce(auc_mean, -1) AS score FROM ({FOLD_SUMMARY}))
QUALIFY score >= max(score) OVER (PARTITION BY experiment_id, label, scheme) - 1e-12
ORDER BY model
"""
