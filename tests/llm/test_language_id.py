import numpy as np
import pytest

from fieldcast.llm import queries
from fieldcast.llm.language_id import (
    identify_language,
    keep_languages,
    train_language_model,
)
from fieldcast.llm.recurrent import PADDING, BidirectionalGru
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    SYLLABLES,
    generate_text,
    with_conflicting_columns,
)
from tests.sql_comparison import assert_same_rows

LABELED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(table):
    rows = [
        (generate_text(60, n, language), language)
        for language in SYLLABLES
        for n in range(20)
    ]
    invalid_rows = [(None, "none"), ("123", "digits"), (generate_text(9, 0), None)]
    return train_language_model(table(rows + invalid_rows, LABELED_SCHEMA), updates=100)


@pytest.fixture
def network():
    return BidirectionalGru(
        *(
            weights.astype(float)
            for weights in BidirectionalGru.random(3, 2, np.random.default_rng(0))
        )
    )


def test_gradients_match_finite_differences(network):
    windows = np.array(
        [[1, 2, 3, 1, 2], [3, 3, 1, PADDING, PADDING], [2, 1, 1, 2, 3]], np.uint8
    )
    labels = np.array([0, 1, 1])

    def compute_loss():
        true_class_probs = network.probabilities(windows)[labels, :, np.arange(3)]
        return -np.log(true_class_probs[windows != PADDING]).mean()

    for weights, gradients in zip(network, network.gradient(windows, labels)):
        for idx in np.ndindex(*np.minimum(weights.shape, 5)):
            weights[idx] += 1e-6
            perturbed_loss = compute_loss()
            weights[idx] -= 1e-6
            assert (perturbed_loss - compute_loss()) / 1e-6 == pytest.approx(
                gradients[idx], abs=1e-5
            )


def test_gru_uses_bidirectional_context_and_ignores_padding(network):
    windows = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]], np.uint8)
    unpadded_probs = network.probabilities(windows)
    assert len(set(unpadded_probs[0, 1])) == 3
    padded = np.pad(windows, [(0, 0), (0, 4)], constant_values=PADDING)
    assert np.allclose(network.probabilities(padded)[:, :3], unpadded_probs)


def test_score_is_dominant_language_share_of_full_text(table, model):
    south_text = generate_text(3000, "a", "south")
    north_text = generate_text(9000, "b")
    (row,) = identify_language(
        table([(1, f"{south_text} {north_text.upper()}")], DOCS_SCHEMA), model
    ).collect()
    expected_share = len(north_text) / len(f"{south_text} {north_text}".encode())
    assert (row.lang_pred, row.score) == (
        "north",
        pytest.approx(expected_share, abs=0.03),
    )


def test_returns_prediction_for_every_edge_case_row(table, model):
    assert model.languages == ("east", "north", "south")
    docs = with_conflicting_columns(table(EDGE_CASE_DOCS, DOCS_SCHEMA), "score")
    rows = identify_language(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_DOCS)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0
        assert row.computed == "extra"


def test_language_filter_returns_matching_rows_unchanged(table, model):
    multilingual_text = " ".join(
        generate_text(n, 0, language) for language, n in zip(SYLLABLES, (300, 300, 200))
    )
    rows = [
        (1, generate_text(30, "x")),
        (2, generate_text(30, "x", "east")),
        (3, multilingual_text),
        (4, "42"),
        (5, None),
    ]
    docs = with_conflicting_columns(table(rows, DOCS_SCHEMA), "score", "language")
    assert_same_rows(keep_languages(docs, model), docs.filter("doc_id < 3"))
    assert_same_rows(keep_languages(docs, model, ["east"]), docs.filter("doc_id = 2"))


def test_predicts_undetermined_when_training_set_is_empty(table):
    empty_df = table([], LABELED_SCHEMA)
    untrained_model = train_language_model(empty_df)
    assert identify_language(empty_df, untrained_model).collect() == []
    assert identify_language(
        table([(1, "word")], DOCS_SCHEMA), untrained_model
    ).first()[2:] == ("und", 0.0)


def test_accuracy_on_held_out_documents(spark, dirty_dir):
    labeled_df = spark.read.parquet(f"{dirty_dir}/documents.parquet").dropna(
        subset=["text", "lang"]
    )
    predictions_df = (
        queries.document_languages(spark, dirty_dir)
        .filter("held_out")
        .join(labeled_df, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
