import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fieldcast.llm import queries
from fieldcast.llm.string_kernel import KernelMachine, SubsequenceKernel
from fieldcast.llm.toxicity import label_sentences, score_toxicity, train_toxicity_model
from tests.builders import pairwise_auc
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_text,
    with_conflicting_columns,
)

LABELED_SCHEMA = "text string, toxic int"
# Synthetic words used in place of real insults.
INSULTS = ["grobwyx", "plimfz", "dweczby"]


def make_sentence(seed, insult=""):
    return f"{generate_text(5, seed)} {insult} {generate_text(4, (seed, 'end'))}."


@pytest.fixture(scope="module")
def model(table):
    rows = [(make_sentence(n, INSULTS[n % 3]), 1) for n in range(60)]
    rows += [(make_sentence(n), 0) for n in range(100, 300)]
    return train_toxicity_model(
        table([*rows, (None, 0), ("", 1), (INSULTS[0], None)], LABELED_SCHEMA)
    )


def test_subsequence_kernel_matches_brute_force():
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (n_skipped := indices[2] - indices[0] - 2) <= 3:
                weights[tuple(padded[idx] for idx in indices)] += 0.7**n_skipped
        return weights

    def dot_product(a, b):
        return sum(
            weight * extract_features(b)[subsequence]
            for subsequence, weight in extract_features(a).items()
        )

    words = ["banana", "bandana", "a", "ñandú", "nab", "xyz"]
    gram_matrix = np.array([[dot_product(a, b) for b in words] for a in words])
    expected = gram_matrix / np.sqrt(
        np.outer(gram_matrix.diagonal(), gram_matrix.diagonal())
    )
    kernel = SubsequenceKernel()
    landmarks = pa.array(words)
    assert np.allclose(kernel.matrix(landmarks, landmarks), expected, atol=1e-6)
    classifier = KernelMachine(kernel, landmarks, np.arange(6.0), bias=-2.0)
    assert np.allclose(
        classifier.margins(landmarks), expected @ np.arange(6.0) - 2, atol=1e-5
    )
    assert classifier.margins(pa.array([""])).tolist() == [-2.0]


def test_document_label_is_attributed_to_toxic_sentence(table):
    toxic_rows = [
        (
            f"{make_sentence(-n)} {make_sentence(n, INSULTS[0])}\n{make_sentence(n + 0.5)}",
            True,
        )
        for n in range(20)
    ]
    clean_rows = [
        (f"{make_sentence(n)} {make_sentence(-n)}", False) for n in range(100, 160)
    ]
    rows = label_sentences(
        table(toxic_rows + clean_rows, "text string, label boolean")
    ).collect()
    expected = {(make_sentence(n, INSULTS[0]), INSULTS[0]) for n in range(20)}
    assert {(row.text, row.witness) for row in rows if row.label} == expected
    assert sum(not row.label for row in rows) == 120


def test_detects_insults_obfuscated_with_spaces_or_extra_characters(table, model):
    obfuscated = [
        "GROBWYX!!",
        "g r o b w y x",
        "p.l.i.m.f.z",
        "pli-mfz",
        "dweeczby",
        "grobxwyx",
    ]
    rows = [
        (1, make_sentence(random.Random(word).random(), word)) for word in obfuscated
    ]
    rows += [(0, make_sentence(n)) for n in range(1000, 1050)]
    rows += [(1, f"{generate_text(200_000, 1)} {' '.join(INSULTS)}")]
    scored_rows = score_toxicity(table(rows, DOCS_SCHEMA), model).drop("text").collect()
    assert [row for row in scored_rows if row.predicted != row.doc_id] == []


def test_normalizes_leetspeak_but_preserves_numbers(table, model):
    texts = ["gr0bwyx", "grobwyx", "PL1MFZ", "plimfz", "dw3czby", "dweczby", "1057"]
    rows = (
        score_toxicity(table(list(enumerate(texts)), DOCS_SCHEMA), model)
        .sort("doc_id")
        .collect()
    )
    *insult_results, number_result = [(row.word, row.score) for row in rows]
    assert insult_results[::2] == insult_results[1::2] and number_result[0] == "1057"
    assert [row.predicted for row in rows] == [1] * 6 + [0]


def test_edge_case_rows_are_classified_as_non_toxic(table, model):
    docs = with_conflicting_columns(
        table([*EDGE_CASE_DOCS, (1, "x" * 300_000)], DOCS_SCHEMA), "score", "word"
    )
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == len(EDGE_CASE_DOCS) + 1
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in rows)
    assert {row.word for row in rows if not row.text} == {None}


@pytest.mark.parametrize("rows", [[], [("only clean words", 0)], [("only grobwyx", 1)]])
def test_predicts_non_toxic_when_training_set_is_empty_or_single_class(table, rows):
    untrained_model = train_toxicity_model(table(rows, LABELED_SCHEMA))
    scored_rows = score_toxicity(table(rows, LABELED_SCHEMA), untrained_model).collect()
    assert [row.predicted for row in scored_rows] == [0] * len(rows)


def test_auc_and_accuracy_on_held_out_documents(spark, small_dir):
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    held_out_df = queries.toxicity_scores(spark, small_dir).filter("held_out")
    predictions = held_out_df.join(labels_df, "doc_id").toPandas()
    assert pairwise_auc(predictions.toxic, predictions.score) > 0.95
    assert (predictions.toxic == predictions.predicted).mean() > 0.95
