"""Prediction quality tests for the model queries with default settings."""

import numpy as np
import pytest

from fieldcast.queries import features, streams
from fieldcast.schema import KEY, LABELS, TARGETS
from fieldcast.sources.tables import read_table
from tests.builders import pairwise_auc


@pytest.fixture(scope="module")
def labeled(spark, small_dir):
    labeled_pdf = read_table(spark, small_dir, "labeled_days").toPandas()
    return labeled_pdf.replace([np.inf, -np.inf], np.nan)


def assert_min_auc(scored_pdf, min_auc):
    for target in TARGETS:
        assert scored_pdf[target.prob].between(0, 1).all()
        assert (
            pairwise_auc(scored_pdf[target.label], scored_pdf[target.prob]) >= min_auc
        )


def assert_valid_advice(advice_df, labeled_pdf):
    joined_pdf = advice_df.toPandas().merge(
        labeled_pdf[[*KEY, *LABELS]], how="outer", validate="one_to_one"
    )
    assert len(joined_pdf) == len(labeled_pdf)
    assert_min_auc(joined_pdf, 0.9)
    for target in TARGETS:
        expected = np.where(joined_pdf[target.prob] >= 0.6, target.act, target.wait)
        assert (joined_pdf[target.recommendation] == expected).all()


def test_streaming_scoring_produces_valid_advice_for_every_row(
    spark, small_dir, labeled
):
    assert_valid_advice(streams.stream_model_scoring(spark, small_dir), labeled)
