import random
import re

import numpy as np
import pytest
from fieldcast.operators import metrics
from fieldcast.queries import scores
from fieldcast.schema import PLANTING, TARGETS
from fieldcast.sources.tables import read_table
from tests.builders import NAN, PREDICTIONS_SCHEMA, pairwise_auc
from tests.sql_comparison import assert_same_rows

SAMPLE_PREDICTIONS = [
    (PLANTING.label, *pair)
    for pair in [(0, 0.1), (0, 0.35), (1, 0.45), (0, 0.45), (1, 0.9)]
]


def test_auc_and_f1_match_hand_computed_values(table):
    rows = [
        *SAMPLE_PREDICTIONS,
        (PLANTING.label, 1, NAN),
        ("one class", 0, 0.2),
        ("unscored", 1, None),
    ]
    expected = [
        (PLANTING.label, 5, 2, 11 / 12, 2 / 3),
        ("one class", 1, 0, None, 0.0),
        ("unscored", 0, 0, None, 0.0),
    ]
    assert_same_rows(
        metrics.binary_metrics(table(rows, PREDICTIONS_SCHEMA), ["label"]), expected
    )


@pytest.fixture(scope="module")
def shaped_scores():
    """Return labels and equally predictive uniform, tied, saturated and near-constant scores."""
    rng = random.Random(5)
    transforms = {
        "spread": lambda x: x,
        "tied": lambda x: round(x, 1),
        "saturated": lambda x: x**400,
        "crowded": lambda x: 0.51 + x * 1e-9,
    }
    base_probs = [rng.random() for _ in range(600)]
    labels = [int(rng.random() < x) for x in base_probs]
    return labels, {
        name: list(map(transform, base_probs)) for name, transform in transforms.items()
    }


@pytest.mark.parametrize(
    ("measure", "error"), [(metrics.binary_metrics, 1e-12), (metrics.approx_auc, 0.005)]
)
def test_auc_matches_pairwise_reference(table, shaped_scores, measure, error):
    labels, distributions = shaped_scores
    rows = [
        (name, *pair)
        for name, probs in distributions.items()
        for pair in zip(labels, probs)
    ]
    actual = {
        row.label: row.auc
        for row in measure(table(rows, PREDICTIONS_SCHEMA), ["label"]).collect()
    }
    expected = {
        name: pairwise_auc(labels, probs) for name, probs in distributions.items()
    }
    assert actual == pytest.approx(expected, abs=error)


def test_approx_pooled_auc_is_close_to_exact_auc(spark, dirty_dir):
    holdout_df = read_table(spark, dirty_dir, "holdout_scores")
    exact_metrics = sorted(
        metrics.binary_metrics(holdout_df, ["label", "scheme", "model"]).collect()
    )
    estimates = sorted(scores.approx_pooled_auc(spark, dirty_dir).collect())
    for estimate, exact in zip(estimates, exact_metrics, strict=True):
        assert estimate[:5] == (
            *exact[:3],
            exact.n_positive,
            exact.n_rows - exact.n_positive,
        )
        assert estimate.auc == pytest.approx(exact.auc, abs=0.005)


def test_best_model_falls_back_to_name_order_for_tied_or_missing_aucs(table):
    aucs = {
        "tie": (0.9, 0.9 + 1e-13),
        "none": (None, None),
        "rf": (0.8, 0.9),
        "only": (None, 0.0),
    }
    rows = [
        (case, *pair)
        for case, model_aucs in aucs.items()
        for pair in zip(("logreg", "rf"), model_aucs)
    ]
    summary_df = table(rows, "label string, model string, auc_mean double")
    best_df = (
        metrics.mark_best_model(summary_df, ["label"])
        .filter("best")
        .select("label", "model")
    )
    assert dict(best_df.collect()) == {
        "tie": "logreg",
        "none": "logreg",
        "rf": "rf",
        "only": "rf",
    }


def test_probability_of_one_falls_in_last_bin(table):
    predictions_df = table(
        [("x", 1, 1.0), ("x", 0, 0.9), ("x", 0, NAN)], PREDICTIONS_SCHEMA
    )
    assert_same_rows(
        metrics.reliability_table(predictions_df, ["label"]),
        [("x", 9, 2, 0.95, 0.5, 0.405)],
    )


def pool_adjacent_violators(positives, counts):
    blocks = []
    for block in zip(positives, counts, [1] * len(counts)):
        while blocks and blocks[-1][0] * block[1] > block[0] * blocks[-1][1]:
            block = tuple(map(sum, zip(blocks.pop(), block)))
        blocks.append(block)
    return [
        n_positive / n_rows
        for n_positive, n_rows, width in blocks
        for _ in range(width)
    ]


def test_isotonic_calibration_of_stored_scores_matches_least_squares_fit(
    spark, dirty_dir, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    labeled_pdf = scores.join_truth(spark, dirty_dir).toPandas()
    scores_pdf = read_table(spark, dirty_dir, "day_scores").toPandas()
    result_pdf = scores.isotonic_calibration(spark, dirty_dir).toPandas()
    for target in TARGETS:
        observed = labeled_pdf.groupby(target.prob)[target.label].agg(["sum", "count"])
        fitted_probs = pool_adjacent_violators(
            observed["sum"].tolist(), observed["count"].tolist()
        )
        actual = result_pdf[result_pdf.label == target.label].sort_values("score")
        assert actual.score.tolist() == sorted(
            scores_pdf[target.prob].dropna().unique()
        )
        assert (
            actual.n_fit.tolist()
            == observed["count"].reindex(actual.score, fill_value=0).tolist()
        )
        expected = np.interp(actual.score, observed.index, fitted_probs)
        assert actual.calibrated.to_numpy() == pytest.approx(expected, abs=1e-12)


def test_large_sorts_in_auc_plan_use_numeric_leading_key(table, capsys):
    metrics_df = metrics.binary_metrics(
        table(SAMPLE_PREDICTIONS, PREDICTIONS_SCHEMA).repartition(2), ["label"]
    )
    metrics_df.explain()
    assert re.findall(r"- Sort \[(\w+)#", capsys.readouterr().out) == [
        "label",
        "band",
        "cell",
    ]
    assert metrics_df.first().auc == pytest.approx(5.5 / 6)
