"""Tests for the model jobs, using small synthetic tables and small random forests."""

import pytest
from pyspark.sql.functions import col, lit, year
from fieldcast.operators.features import add_agro_features, add_weather_features
from fieldcast.operators.folds import assign_duplicate_group_folds
from fieldcast.operators.panel_audits import group_identical_series
from fieldcast.operators.preprocessing import (
    compute_feature_stats,
    compute_subset_stats,
)
from fieldcast.settings import ModelSettings
from tests.builders import (
    INF,
    LABELED_SCHEMA,
    NAN,
    day,
    make_labeled_rows,
)
from tests.sql_comparison import assert_same_rows

SMALL_MODEL_SETTINGS = ModelSettings(trees=10)
EDGE_CASE_ROWS = [
    (day(1), 0.0, 0.5, NAN, INF, 0, 0),
    (day(2), 0.0, 0.5, None, 0.9, 0, 0),
]


@pytest.fixture(scope="module")
def labeled(table):
    return table(make_labeled_rows(n_locations=3) + EDGE_CASE_ROWS, LABELED_SCHEMA)


def test_subset_stats_match_stats_computed_separately_per_fold(labeled):
    predicates = [
        year("date") < 2022,
        col("latitude") != 1,
        col("date") == day(2),
        lit(False),
    ]
    for predicate, actual in zip(
        predicates, compute_subset_stats(labeled, ["a", "b"], predicates), strict=True
    ):
        expected = compute_feature_stats(labeled.filter(predicate), ["a", "b"])
        assert_same_rows(actual.items(), expected.items())
