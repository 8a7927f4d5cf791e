import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from fieldcast.operators import preprocessing
from fieldcast.queries import training
from fieldcast.schema import MODEL_FEATURES
from fieldcast.sources.tables import read_table
from tests.builders import INF, LABELED_SCHEMA, NAN, day
from tests.sql_comparison import assert_same_rows


def reference_median(values):
    sorted_values = sorted(values)
    low = sorted_values[(len(values) - 1) // 2]
    high = sorted_values[len(values) // 2]
    return low if low == high else low / 2 + high / 2


def test_imputation_and_scaling_are_fit_on_training_rows_only(table):
    schema = "x double, constant double, unknown double"
    features = ["x", "constant", "unknown"]
    train_df = table([(x, 0.1, None) for x in (1.0, 2.0, 3.0, 10.0, None, INF)], schema)
    test_df = table([(NAN, None, -INF), (1000.0, 2.1, 5.0)], schema)
    imputed_df = preprocessing.impute_median(train_df, test_df, features)
    assert_same_rows(imputed_df, [(2.5, 0.1, None), (1000.0, 2.1, 5.0)])

    imputed_train = np.array([1, 2, 3, 10, 2.5, 2.5])
    low, high = (
        (np.array([2.5, 1000]) - imputed_train.mean()) / imputed_train.std()
    ).tolist()
    scaled_df = preprocessing.standardize(train_df, test_df, features)
    assert_same_rows(scaled_df, [(low, 0.0, None), (high, 2.0, None)])


def test_feature_matrix_uses_numeric_columns_except_keys_and_labels(table):
    df = table(
        [(day(0), 1.0, -3.0, INF, 2.0, 0, 1, "note", 7)],
        f"{LABELED_SCHEMA}, text string, n int",
    )
    (matrix_row,) = preprocessing.build_feature_matrix(df).collect()
    assert matrix_row[3:] == ("1.0_-3.0", [None, 2.0, 7.0], False, 0, 1)


def test_single_class_gets_weight_one(table):
    df = table(
        [(day(n), 1.0, 2.0, 0.0, 0.0, int(n == 0), 1) for n in range(4)], LABELED_SCHEMA
    )
    weights_df = preprocessing.add_balanced_class_weights(df).select(
        "planting_weight", "irrigation_weight"
    )
    assert_same_rows(weights_df, [(2.0, 1.0), *[(2 / 3, 1.0)] * 3])


def test_approx_medians_have_rank_error_within_one_thousandth(spark, small_dir):
    labeled = read_table(spark, small_dir, "labeled_days").toArrow()
    estimates = training.approx_feature_medians(spark, small_dir).collect()
    assert {row.feature for row in estimates} == set(MODEL_FEATURES)
    for feature, n, median in estimates:
        values = labeled[feature].to_numpy()
        values = np.sort(values[np.isfinite(values)])
        assert n == len(values)
        assert (
            values[math.floor(0.499 * n) - 1] <= median <= values[math.ceil(0.501 * n)]
        )


def test_subset_stats_projection_width_does_not_grow_with_fold_count(
    spark, monkeypatch
):
    features = [f"f{n}" for n in range(18)]
    df = spark.range(100).selectExpr(
        *(f"id * {n} AS {f}" for n, f in enumerate(features))
    )
    df_class, column_counts = type(df), []

    def track_column_count(method):
        def wrapper(*args):
            result_df = method(*args)
            column_counts.append(len(result_df.columns))
            return result_df

        return wrapper

    for name in ("select", "selectExpr"):
        monkeypatch.setattr(df_class, name, track_column_count(getattr(df_class, name)))
    subset_sizes = range(30, 100, 9)
    subset_stats = preprocessing.compute_subset_stats(
        df, features, [col("f1") < n for n in subset_sizes]
    )
    assert max(column_counts) <= len(features)
    medians = [[stats[name].median for name in features] for stats in subset_stats]
    assert medians == [[n * (size - 1) / 2 for n in range(18)] for size in subset_sizes]
