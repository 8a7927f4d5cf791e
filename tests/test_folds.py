import random
from collections import Counter

import numpy as np
import pytest

from fieldcast.operators import folds
from fieldcast.operators.panel_audits import group_identical_series
from fieldcast.queries import training
from fieldcast.schema import TARGETS
from fieldcast.settings import FoldSettings
from tests.builders import (
    LABELED_SCHEMA,
    PANEL_SCHEMA,
    make_labeled_rows,
    make_weather_rows,
)
from tests.sql_comparison import assert_same_rows

GROUPS_SCHEMA = "latitude double, longitude double, n_rows bigint"
YEARS_SCHEMA = "year int, n_rows bigint, planting_window bigint, irrigation_flag bigint"


def assert_balanced(assignments):
    n_folds = min(5, len(assignments))
    fold_sizes = Counter()
    for row in assignments:
        fold_sizes[row.fold] += row.n_rows
    largest_groups = sorted(
        assignments, key=lambda row: (-row.n_rows, row.latitude, row.longitude)
    )[:n_folds]
    assert (
        set(fold_sizes) == {row.fold for row in largest_groups} == set(range(n_folds))
    )
    assert (
        max(fold_sizes.values()) - min(fold_sizes.values()) <= largest_groups[0].n_rows
    )


@pytest.mark.parametrize("n_groups", [3, 203])
def test_location_folds_are_balanced_in_any_input_order(table, settings, n_groups):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(n_groups)
    groups = [(float(n), 0.0, rng.choice([1, 30, 30, 4000])) for n in range(n_groups)]
    assignments = folds.assign_group_folds(table(groups, GROUPS_SCHEMA)).collect()
    assert_balanced(assignments)
    assert_same_rows(
        folds.assign_group_folds(table(groups[::-1], GROUPS_SCHEMA)), assignments
    )


def test_training_folds_are_balanced_and_keyed_by_location(spark, small_dir):
    assignments = training.location_folds(spark, small_dir).collect()
    assert_balanced(assignments)
    assert all(
        row.location_key == f"{row.latitude}_{row.longitude}" for row in assignments
    )


def test_duplicate_series_are_assigned_to_same_fold(table):
    duplicate_series = [
        (row[0], float(n), *row[2:])
        for n in range(4)
        for row in make_weather_rows(range(3))
    ]
    distinct_series = [
        row for n in range(4, 9) for row in make_weather_rows(range(5), float(n))
    ]
    assignments_df = folds.assign_duplicate_group_folds(
        group_identical_series(table(duplicate_series + distinct_series, PANEL_SCHEMA))
    )
    assert [row.fold for row in sorted(assignments_df.collect())] == [
        0,
        0,
        0,
        0,
        1,
        2,
        3,
        4,
        4,
    ]


def test_expanding_window_folds_skip_missing_years(table):
    years_df = table(zip([2021, 2015, 2016, 2018, 2019]), "year int")
    assignments = sorted(folds.build_expanding_window_folds(years_df).collect())
    assert [(row.fold, row.year) for row in assignments if row.role == "train"] == [
        *((0, year) for year in (2015, 2016)),
        *((1, year) for year in (2015, 2016, 2018)),
    ]
    test_assignments = [
        (row.fold, row.year) for row in assignments if row.role == "test"
    ]
    assert test_assignments == [(0, 2018), (0, 2019), (1, 2019), (1, 2021)]
    assert folds.build_expanding_window_folds(
        years_df, FoldSettings(min_train_years=4)
    ).isEmpty()


def test_fold_with_single_class_train_or_test_split_is_unusable(table):
    yearly_counts = [
        (2015, 5, 0, 5),
        (2016, 5, 0, 4),
        (2017, 5, 1, 0),
        (2018, 5, 1, 5),
        (2019, 5, 0, 5),
    ]
    flagged_df = folds.flag_usable_folds(
        folds.build_expanding_window_folds(table(yearly_counts, YEARS_SCHEMA))
    )
    expected = [
        ("planting_window", 0, 10, 0, 10, 2, False),
        ("planting_window", 1, 15, 1, 10, 1, True),
        ("irrigation_flag", 0, 10, 9, 10, 5, True),
        ("irrigation_flag", 1, 15, 9, 10, 10, False),
    ]
    assert_same_rows(flagged_df, expected)


@pytest.mark.parametrize("n_rows", [12, 700])
def test_stratified_folds_split_each_class_into_contiguous_blocks(
    table, settings, n_rows
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_labeled_rows(n_locations=30, n_years=1)[:n_rows]
    assignments_df = folds.assign_stratified_folds(table(rows[::-1], LABELED_SCHEMA))
    assignments = assignments_df.orderBy("latitude", "date").collect()
    assert [row[:7] for row in assignments] == rows
    for target in TARGETS:
        for label_value in (0, 1):
            fold_ids = [
                row[f"{target.kind}_fold"]
                for row in assignments
                if row[target.label] == label_value
            ]
            blocks = np.array_split(fold_ids, 5)
            assert fold_ids == [
                fold_id for fold_id, block in enumerate(blocks) for _ in block
            ]
