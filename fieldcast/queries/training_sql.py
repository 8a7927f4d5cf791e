"""DuckDB SQL equivalents of the queries in :mod:`fieldcast.queries.training`."""

from fieldcast.queries.shared_sql import BOTH_LABELS, each
from fieldcast.schema import MODEL_FEATURES

_FINITE = f"""
SELECT * REPLACE ({each("if(isfinite({0}::DOUBLE), {0}::DOUBLE, NULL) AS {0}", MODEL_FEATURES)}),
    coalesce({each("isfinite({0}::DOUBLE)", MODEL_FEATURES, " AND ")}, false) AS complete
FROM labeled_days
"""
_BY_LABEL = (
    f"({_FINITE}) UNPIVOT (label_value FOR label IN (planting_window, irrigation_flag))"
)
_EVERY_LABEL = f"(FROM {_BY_LABEL} UNION ALL BY NAME {BOTH_LABELS})"

MISSING_FEATURES = f"""
SELECT row_number() OVER (ORDER BY n_missing DESC, feature)::INT AS position, feature, n_missing
FROM (SELECT {each("count(*) - count({0}) AS {0}", MODEL_FEATURES)} FROM ({_FINITE}))
UNPIVOT (n_missing FOR feature IN (*))
"""

COMPLETE_CASES = f"""
SELECT label, label_value, count(*) AS n_rows, count(*) FILTER (complete) AS n_complete,
    (SELECT count(*) FROM labeled_days) AS total_rows,
    (SELECT count(*) FROM ({_FINITE}) WHERE complete) AS total_complete
FROM {_BY_LABEL} GROUP BY label, label_value
"""

LABEL_PREVALENCE = (
    f"SELECT label, label_value, count(*) AS n_rows FROM {_BY_LABEL} GROUP BY ALL"
)

LABEL_POSITIVES = f"""
SELECT label, count(*) FILTER (label_value = 1) AS n_positive FROM {_EVERY_LABEL} GROUP BY ALL
"""

YEARLY_PREVALENCE = f"""
SELECT label, year(date)::INT AS year, count(*) FILTER (label_value = 0) AS n_0,
    count(*) FILTER (label_value = 1) AS n_1
FROM {_BY_LABEL} GROUP BY ALL
"""

CARDINALITIES = f"""
SELECT label, count(date) AS n_rows,
    count(DISTINCT (latitude, longitude)) FILTER (date IS NOT NULL) AS n_locations,
    count(DISTINCT year) AS n_years, 18 AS n_features, least(5, n_locations)::INT AS n_group_folds,
    greatest(n_years - 3, 0)::INT AS n_year_folds, count(*) FILTER (label_value = 1) AS n_positive,
    count(DISTINCT label_value) AS n_classes, n_classes = 2 AS trainable
FROM {_EVERY_LABEL} GROUP BY label
"""

FEATURE_MATRIX = f"""
SELECT date, latitude, longitude, (latitude + 0) || '_' || (longitude + 0) AS location_key,
    [{", ".join(MODEL_FEATURES)}] AS features, complete, planting_window, irrigation_flag
FROM ({_FINITE})
"""

_IMPUTE = "coalesce({0}, median({0}) FILTER (role = 'train') OVER ()) AS {0}"
IMPUTED_FEATURES = f"""
SELECT date, latitude, longitude, role, {each(_IMPUTE, MODEL_FEATURES)}
FROM (SELECT *, if(dense_rank() OVER (ORDER BY year DESC) > 2, 'train', 'test') AS role
      FROM ({_FINITE}))
"""

_STANDARDIZE = """({0} - avg({0}) FILTER (role = 'train') OVER ())
    / coalesce(nullif(stddev_pop({0}) FILTER (role = 'train') OVER (), 0), 1) AS {0}"""
STANDARDIZED_FEATURES = f"""
SELECT date, latitude, longitude, role, {each(_STANDARDIZE, MODEL_FEATURES)}
FROM ({IMPUTED_FEATURES})
"""

_WEIGHT = "count(*) OVER () / (count(DISTINCT {0}) OVER () * count(*) OVER (PARTITION BY {0}))"
CLASS_WEIGHTS = f"""
SELECT date, latitude, longitude, planting_window, irrigation_flag,
    {_WEIGHT.format("planting_window")} AS planting_weight,
    {_WEIGHT.format("irrigation_flag")} AS irrigation_weight
FROM labeled_days
"""

YEAR_FOLDS = """
WITH years AS (
    SELECT year, row_number() OVER (ORDER BY year) AS place, count(*) OVER () AS n_years,
        count(*) AS n_rows, count(DISTINCT (latitude, longitude)) AS n_locations
    FROM labeled_days GROUP BY year
)
SELECT fold::INT AS fold, year, if(place <= fold + 2, 'train', 'test') AS role, n_rows, n_locations
FROM (SELECT *, unnest(range(n_years - 3)) AS fold FROM years) WHERE place <= fold + 4
"""

USABLE_FOLDS = f"""
SELECT label, fold, count(*) FILTER (role = 'train') AS train_rows,
    count(*) FILTER (role = 'train' AND label_value = 1) AS train_positives,
    count(*) FILTER (role = 'test') AS test_rows,
    count(*) FILTER (role = 'test' AND label_value = 1) AS test_positives,
    count(DISTINCT (role, label_value)) = 4 AS usable
FROM (SELECT * FROM {_BY_LABEL}) JOIN ({YEAR_FOLDS}) USING (year) GROUP BY ALL
"""

_BLOCK = (
    "(ntile(5) OVER (PARTITION BY {0} ORDER BY latitude, longitude, date) - 1)::INT"
)
STRATIFIED_FOLDS = f"""
SELECT date, latitude, longitude, planting_window, irrigation_flag,
    {_BLOCK.format("planting_window")} AS planting_fold,
    {_BLOCK.format("irrigation_flag")} AS irrigation_fold
FROM ({_FINITE}) WHERE complete
"""
