import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from fieldcast.llm import latent, queries
from fieldcast.llm.decontamination import (
    LeakFinder,
    LeakSearchSettings,
    drop_contaminated,
    find_leaks,
    lcs_lengths,
)
from fieldcast.llm.latent import Passages, fit_latent_space
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_text,
    with_conflicting_columns,
)
from tests.sql_comparison import assert_same_rows

BENCHMARK_SCHEMA = "item_id bigint, text string, answer string"
CLEAN_DOCS = [(1000 + n, generate_text(150, n)) for n in range(60)]


def embed_in_filler_text(passage, seed):
    return f"{generate_text(40 + seed % 16, (seed, 'before'))} {passage} {generate_text(50, (seed, 'after'))}"


def replace_words(text, positions):
    """Replace the words at the given positions within each group of five."""
    return " ".join(
        f"new{n}" if n % 5 in positions else w for n, w in enumerate(text.split())
    )


def test_lcs_lengths_match_recursive_reference():
    @cache
    def reference_lcs(a, b):
        if not a or not b:
            return 0
        if a[0] == b[0]:
            return 1 + reference_lcs(a[1:], b[1:])
        return max(reference_lcs(a[1:], b), reference_lcs(a, b[1:]))

    a, b = np.split(np.random.default_rng(0).integers(4, size=(50, 20)), [12], axis=1)
    expected = [reference_lcs(tuple(x), tuple(y)) for x, y in zip(a, b)]
    assert lcs_lengths(a[:, :, None] == b[:, None, :]).tolist() == expected


def test_latent_space_approximates_exact_svd(table):
    texts = pa.array([text for _, text in CLEAN_DOCS])
    item_texts = pa.array([generate_text(20, -n) for n in range(1, 9)])
    space = fit_latent_space(
        table(CLEAN_DOCS, DOCS_SCHEMA).repartition(3), item_texts, rank=8
    )
    blocks = []
    for terms in (space.cut(batch).terms() for batch in (texts, item_texts)):
        tfidf = (
            np.array([np.bincount(row, minlength=len(space.idf)) for row in terms])
            * space.idf
        )
        blocks.append(
            tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True) / len(tfidf) ** 0.5
        )
    matrix = np.vstack(blocks)[:, :-1]
    basis = space.term_vectors[:-1] / space.idf[:-1, None]
    assert np.allclose(basis.T @ basis, np.eye(8), atol=1e-4)
    assert ((matrix @ basis) ** 2).sum() > 0.99 * (
        np.linalg.svdvals(matrix)[:8] ** 2
    ).sum()


def test_flags_copies_excerpts_and_paraphrases_but_not_word_overlap(table):
    question = generate_text(30, "question")
    essay = generate_text(300, "essay")
    items = [
        (1, question, "blue whale"),
        (1, question, "blue whale"),
        (None, essay, None),
    ]
    items += [(3, "ka ri", None), (4, None, None), (5, "", "x")]
    shuffled = " ".join(random.Random(0).sample(question.split(), 30))
    cases = {
        embed_in_filler_text(question.upper().replace(" ", ", "), 1): [1],
        embed_in_filler_text(replace_words(question, {2}), 2): [1],
        embed_in_filler_text(
            replace_words(question, {1, 3}) + " It is the Blue Whale.", 3
        ): [1],
        embed_in_filler_text(
            replace_words(question, {1, 3}) + " It is the blue shark.", 3
        ): [],
        embed_in_filler_text(f"{shuffled} blue whale", 4): [],
        embed_in_filler_text(" ".join(essay.split()[100:150]), 5): [None],
        f"{generate_text(200_000, 6)} {question}": [1],
    }
    docs = table([*enumerate(cases), *CLEAN_DOCS, *EDGE_CASE_DOCS], DOCS_SCHEMA)
    leaks_df = find_leaks(
        with_conflicting_columns(docs, "leaks"),
        table(items, BENCHMARK_SCHEMA),
        "answer",
    )
    expected = [
        *enumerate(cases.values()),
        *((doc_id, []) for doc_id, _ in CLEAN_DOCS + EDGE_CASE_DOCS),
    ]
    assert_same_rows(leaks_df.select("doc_id", "leaks.item_id"), expected)


@pytest.mark.parametrize(
    "search",
    [LeakSearchSettings(), LeakSearchSettings(block_bytes=100_000)],
    ids=["1", "2"],
)
def test_recall_with_more_items_than_dimensions_across_block_sizes(table, search):
    items = [(n, generate_text(10 + n % 50, (n, "item")), None) for n in range(600)]
    contaminated = [
        (n, embed_in_filler_text(replace_words(text, {2} if n % 2 else ()), n))
        for n, text, _ in items
    ]
    leaks_df = find_leaks(
        table(contaminated + CLEAN_DOCS, DOCS_SCHEMA),
        table(items, BENCHMARK_SCHEMA),
        settings=search,
    )
    pairs = leaks_df.selectExpr("doc_id", "explode(leaks.item_id)").collect()
    assert all(doc_id == item_id for doc_id, item_id in pairs)
    assert len(pairs) >= 0.97 * len(items)


@pytest.mark.parametrize("n_words", [8, 12, 40])
def test_retrieval_recall_against_exhaustive_search(table, n_words):
    item_texts = [generate_text(n_words, (n, "item")) for n in range(60)]
    texts = [
        embed_in_filler_text(replace_words(text, {3}), n)
        for n, text in enumerate(item_texts)
    ]
    space = fit_latent_space(
        table([*enumerate(texts), *CLEAN_DOCS], DOCS_SCHEMA), pa.array(item_texts)
    )
    items = pa.table({"item_id": range(60), "text": item_texts, "answer": [""] * 60})

    def find_pairs(search):
        (leaks_by_doc,) = LeakFinder(space, items, search).find(pa.array(texts))
        return {
            (doc, leak[-1]) for doc, leaks in enumerate(leaks_by_doc) for leak in leaks
        }

    retrieved = find_pairs(LeakSearchSettings())
    exhaustive = find_pairs(LeakSearchSettings(min_cosine=-np.inf))
    assert retrieved <= exhaustive and len(exhaustive) >= 60
    assert len(retrieved) >= 0.9 * len(exhaustive)


def test_finds_all_short_items_in_non_english_documents_with_full_block(
    spark, table, small_dir
):
    corpus = spark.read.parquet(f"{small_dir}/documents.parquet")
    rng = random.Random(0)
    texts = [
        (row.lang, (row.text or "").split())
        for row in corpus.orderBy("doc_id").collect()
    ]
    english = [words for lang, words in texts if lang == "en" and len(words) > 100]
    non_english = [words for lang, words in texts if lang != "en" and len(words) > 100]

    def sample_excerpt(word_lists, n_words):
        words = rng.choice(word_lists)
        start = rng.randrange(len(words) - n_words)
        return " ".join(words[start : start + n_words])

    items = [(n, sample_excerpt(english, 15 + n % 45), None) for n in range(4400)]
    short_items = [(n, text) for n, text, _ in items if len(text.split()) < 25]
    contaminated = [
        (
            -1 - n,
            f"{sample_excerpt(non_english, 40)} {t} {sample_excerpt(non_english, 40)}",
        )
        for n, t in short_items
    ]
    docs = corpus.select("doc_id", "text").union(table(contaminated, DOCS_SCHEMA))
    leaks_df = find_leaks(docs, table(items, BENCHMARK_SCHEMA)).filter("doc_id < 0")
    assert leaks_df.filter("array_contains(leaks.item_id, -1 - doc_id)").count() == len(
        contaminated
    )


def test_flags_13_gram_overlap_with_long_item_unless_words_are_common(table):
    words = generate_text(59, "long item").split()
    common_phrase = "ka ri tok nu hel va kii suo ja lak ka nu ri"
    items = [
        (0, "ka", None),
        (1, " ".join(words), None),
        (2, f"{common_phrase} {generate_text(40, -2)}", None),
    ]
    cases = {
        embed_in_filler_text(" ".join(words[start : start + 13]), start): [1]
        for start in range(47)
    }
    cases[embed_in_filler_text(" ".join(words[:12]), 1)] = []
    cases[embed_in_filler_text(" ".join([*words[:7], "gap", *words[7:13]]), 2)] = []
    cases[embed_in_filler_text(common_phrase, 3)] = []
    cases |= {" ".join(words[:7]): [], " ".join(words[7:14]): []}
    leaks_df = find_leaks(
        table([*enumerate(cases), *CLEAN_DOCS], DOCS_SCHEMA),
        table(items, BENCHMARK_SCHEMA),
    )
    expected = [*enumerate(cases.values()), *((doc_id, []) for doc_id, _ in CLEAN_DOCS)]
    assert_same_rows(leaks_df.select("doc_id", "leaks.item_id"), expected)


def test_short_question_requires_exact_match_and_answer(table):
    items = [
        (1, "Which whale is the largest?", "blue"),
        (2, "Who painted the ceiling?", None),
    ]
    cases = {
        embed_in_filler_text("which whale is the largest: the blue one", 1): [1],
        embed_in_filler_text("Which whale is the largest? The grey one.", 2): [],
        embed_in_filler_text("which blue whale is not the largest", 3): [],
        embed_in_filler_text("Who painted the ceiling?", 4): [],
    }
    leaks_df = find_leaks(
        table([*enumerate(cases), *CLEAN_DOCS], DOCS_SCHEMA),
        table(items, BENCHMARK_SCHEMA),
        "answer",
    )
    expected = [*enumerate(cases.values()), *((doc_id, []) for doc_id, _ in CLEAN_DOCS)]
    assert_same_rows(leaks_df.select("doc_id", "leaks.item_id"), expected)


def test_short_item_without_answer_requires_exact_match_and_rare_words(table):
    # The questions are synthetic.
    seven_word_question = "Which glacier feeds Lake Orvane every spring?"
    five_word_question = "Who tuned Velmar's harp?"
    common_phrase = "ka ri tok nu hel va kii"
    cases = {
        embed_in_filler_text(seven_word_question.upper(), 1): [1],
        embed_in_filler_text(five_word_question, 2): [2],
        embed_in_filler_text(seven_word_question.replace("feeds", "fills"), 3): [],
        embed_in_filler_text(common_phrase, 4): [],
        embed_in_filler_text("hush " * 7, 5): [],
    }
    items = [
        (1, seven_word_question),
        (2, five_word_question),
        (3, common_phrase),
        (4, "hush " * 7),
    ]
    items = table(items, "item_id bigint, text string")
    leaks_df = find_leaks(table([*enumerate(cases), *CLEAN_DOCS], DOCS_SCHEMA), items)
    expected = [*enumerate(cases.values()), *((doc_id, []) for doc_id, _ in CLEAN_DOCS)]
    assert_same_rows(leaks_df.select("doc_id", "leaks.item_id"), expected)


def test_drops_all_documents_containing_high_frequency_item(table):
    item = generate_text(14, "hot")
    docs = table(
        [*((n, embed_in_filler_text(item, n)) for n in range(200)), *CLEAN_DOCS],
        DOCS_SCHEMA,
    )
    docs = with_conflicting_columns(docs, "leaks")
    items = table(
        [(0, item, None), *((n, generate_text(30, -n), None) for n in range(1, 30))],
        BENCHMARK_SCHEMA,
    )
    assert_same_rows(drop_contaminated(docs, items), docs.filter("doc_id >= 1000"))


def test_handles_empty_corpus_or_benchmark(table):
    docs = table(CLEAN_DOCS[:2], DOCS_SCHEMA)
    items = table([(1, generate_text(20, 1), None)], BENCHMARK_SCHEMA)
    assert_same_rows(drop_contaminated(docs, items.limit(0)), docs)
    assert drop_contaminated(docs.limit(0), items).collect() == []


def test_benchmark_leaks_query_matches_substring_search(spark, dirty_dir):
    docs, items = (
        spark.read.parquet(f"{dirty_dir}/{name}.parquet").collect()
        for name in ("documents", "benchmark")
    )
    expected = [
        (d.doc_id, i.item_id) for d in docs for i in items if i.text in (d.text or "")
    ]
    leaks_df = queries.benchmark_leaks(spark, dirty_dir).selectExpr(
        "doc_id", "explode(leaks.item_id)"
    )
    assert_same_rows(leaks_df, expected)


def test_vocabulary_and_latent_space_use_all_documents_in_large_corpus(table):
    # Synthetic corpus: each topic's two words occur in exactly one document.
    topics = [(-1 - n, f"left{n} right{n} " * 40) for n in range(20)]
    filler = [(n, f"plain filler {n}") for n in range(10_000)]
    docs = table(topics + filler, DOCS_SCHEMA)
    space = fit_latent_space(
        docs, pa.array(["some question"]), rank=22, corpus_terms=42
    )
    topic_terms = [[f"{prefix}{n}" for n in range(20)] for prefix in ("left", "right")]
    expected_terms = {
        "some",
        "question",
        "plain",
        "filler",
        *topic_terms[0],
        *topic_terms[1],
    }
    assert set(space.vocabulary.to_pylist()) == expected_terms
    left_vectors, right_vectors = (
        space.directions(space.cut(pa.array(words))) for words in topic_terms
    )
    assert np.allclose(left_vectors @ right_vectors.T, np.eye(20), atol=1e-3)


def test_iterations_do_not_rescan_passages_of_frequent_terms(spark, table, monkeypatch):
    passage_count = spark.sparkContext.accumulator(0)
    original_gram_times = latent._gram_times

    def gram_times_spy(passages, *args, **kwargs):
        passage_count.add(len(passages.starts))
        return original_gram_times(passages, *args, **kwargs)

    monkeypatch.setattr(latent, "_gram_times", gram_times_spy)
    fit_latent_space(
        table(CLEAN_DOCS, DOCS_SCHEMA),
        pa.array([generate_text(20, -1)]),
        rank=8,
        corpus_terms=500,
    )
    assert passage_count.value == 2


def test_latent_space_is_independent_of_paired_term_count(table, monkeypatch):
    docs = table(
        [*CLEAN_DOCS, *((n, generate_text(n, -n)) for n in range(50))], DOCS_SCHEMA
    )
    item_texts = pa.array([generate_text(20, -n) for n in range(1, 9)])
    gram_matrices = []
    for n_paired_terms in (0, 280, 4096):
        monkeypatch.setattr(latent, "_PAIRED_TERMS", n_paired_terms)
        vectors = fit_latent_space(
            docs, item_texts, rank=8, corpus_terms=250
        ).term_vectors
        gram_matrices.append(vectors @ vectors.T)
    assert all(np.allclose(gram, gram_matrices[0], atol=1e-4) for gram in gram_matrices)


def test_context_window_extends_half_a_passage_within_text_boundaries():
    offsets = np.cumsum([0, 1, 0, 2, 3, 4, 5, 9, 0, 8])
    passages = Passages.of_ids(np.arange(offsets[-1]), offsets, 99, passage_words=4)
    for start, text_idx, rows in zip(
        passages.starts, passages.texts, passages.surroundings()
    ):
        expected = range(
            max(start - 2, offsets[text_idx]), min(start + 6, offsets[text_idx + 1])
        )
        assert [term for term in passages.halves[rows].ravel() if term != 99] == list(
            expected
        )
