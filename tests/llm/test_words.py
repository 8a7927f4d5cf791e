import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldcast.llm.fitting import Calibration, sample_texts, sample_texts_by_id
from fieldcast.llm.tasks import BATCH_BYTES, chunks, map_batches
from fieldcast.llm.words import split_terms, split_words
from tests.llm.corpus import DOCS_SCHEMA, words_of
from tests.sql_comparison import assert_same_rows

TEXTS = st.lists(st.text("aB1é“—ß😀я.,\t\n\r\x0b\x0c\x1c\u00a0\u0301 "), max_size=6)


def as_lists(words):
    tokens = words.vocabulary.take(words.ids).to_pylist()
    return [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_word_and_term_tokenization_matches_reference_patterns(texts):
    sliced = pa.array(["cut off", *texts], pa.string())[1:]
    assert as_lists(split_words(sliced)) == list(map(words_of, texts))
    expected_terms = [regex.findall(r"[\pL\pM\pN]+", text.lower()) for text in texts]
    assert as_lists(split_terms(sliced)) == expected_terms


def test_chunks_include_each_text_once_without_splitting():
    texts = pa.array(["aaa", "", "b" * 20, "cc", "cc", "cc"])
    assert [texts[rows].to_pylist() for rows in chunks(texts, 5)] == [
        ["aaa", "", "b" * 20],
        ["cc"],
        ["cc", "cc"],
    ]


def test_sample_is_bounded_stratified_and_deduplicated(table):
    rows = [(f"text {n}", "many") for n in range(3000)] + [
        ("a", "few"),
        ("b", "few"),
    ] * 5
    samples = [
        sorted(
            sample_texts(
                table(input_rows, "text string, label string"), 200, seed=1
            ).collect()
        )
        for input_rows in (rows, rows[::-1])
    ]
    assert samples[0] == samples[1]
    assert [row.text for row in samples[0] if row.label == "few"] == ["a", "b"]
    assert (
        70 < sum(row.label == "many" and row.weight == 30 for row in samples[0]) < 130
    )


def test_sample_by_id_joins_labels_to_texts_without_duplicates(table):
    docs_df = table(
        [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")], DOCS_SCHEMA
    )
    labels = [(1, 1), (1, 1), (2, 0), (3, None), (9, 0), (None, 1)]
    sample_df = sample_texts_by_id(
        docs_df, table(labels, "doc_id bigint, label int"), 100, seed=1
    )
    assert_same_rows(sample_df.select("text", "label"), [("a", 1), ("", 0)])


def test_calibration_recovers_a_logistic_curve():
    scores = np.repeat(np.linspace(-3, 3, 25), 2)
    labels = np.tile([0.0, 1.0], 25)
    positive_rate = 1 / (1 + np.exp(1 - 2 * scores))
    calibration = Calibration.fit(
        scores, labels, 1e6 * np.where(labels, positive_rate, 1 - positive_rate)
    )
    assert np.allclose([*calibration.slopes, calibration.intercept], [2, -1], atol=1e-3)


def test_map_batches_limits_batch_bytes(spark):
    texts_df = spark.range(200, numPartitions=1).selectExpr("repeat('x', 100000)")
    sizes_df = map_batches(
        texts_df, lambda batches: (([b.nbytes],) for b in batches), "size bigint"
    )
    assert max(row.size for row in sizes_df.collect()) < BATCH_BYTES + 200_000
