import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fieldcast.llm.queries import URL_RULES
from fieldcast.llm.url_filter import (
    DistributedUrlModel,
    filter_urls,
    score_urls,
    train_url_model,
)
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.sql_comparison import assert_same_rows

LABELED_SCHEMA = "url string, rejected boolean"


def generate_labeled_urls(count, seed):
    rng = random.Random(seed)
    benign_urls = [
        f"https://{generate_text(1, rng.random())}.example/{generate_text(1, n)}"
        for n in range(count)
    ]
    spam_urls = [
        f"http://win-{rng.getrandbits(24):x}.example/?r={n}" for n in range(count)
    ]
    return [(url, False) for url in benign_urls] + [(url, True) for url in spam_urls]


def test_longest_matching_rule_takes_precedence(table):
    matched_cases = [
        (
            "https://M.Example.ORG/es/1?q=/x",
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17#top",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("a://Ä.com/de/x\ny://z", "Ä.com", "/de/x\ny://z", "com/de/", "block"),
        *[("://com/fr/", "com", "/fr/", "com/fr/", "allow")] * 2,
    ]
    unmatched_cases = [
        ("http://example.org", "example.org", ""),
        ("http://a.org?/es/", "a.org", ""),
        ("http://a.org:80/", "a.org:80", "/"),
        ("http://a.net/" + "é" * 600_000, "a.net", "/" + "é" * 600_000),
        *((url, "", "") for url in (None, "", "example.org/es/")),
    ]
    pages_df = table(
        [case[:1] for case in matched_cases + unmatched_cases], "url string"
    )
    classified_df = filter_urls(
        with_conflicting_columns(pages_df, "host", "rejected", "verdict"), URL_RULES
    )
    rows = classified_df.select(
        "url", "host", "path", "rule", "verdict", "block_probability"
    ).collect()
    assert_same_rows([row[:5] for row in rows if row.rule], matched_cases)
    assert_same_rows([row[:3] for row in rows if not row.rule], unmatched_cases)
    assert all(
        (r.verdict == "block") == (r.block_probability > 0.5)
        for r in rows
        if not r.rule
    )


def fit_witten_bell(urls, order):
    def extract_ngrams(url):
        symbols = (*["start"] * order, *url.encode(), "end")
        return [
            (symbols[i - order : i], symbols[i]) for i in range(order, len(symbols))
        ]

    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        ngram for url in set(urls) for ngram in extract_ngrams(url)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][symbol] += 1

    def probability(context, symbol):
        backoff_prob = probability(context[1:], symbol) if context else 1 / 256
        counts = counts_by_context[context]
        if not counts:
            return backoff_prob
        return (counts[symbol] + len(counts) * backoff_prob) / (
            counts.total() + len(counts)
        )

    return lambda url: np.mean(
        [math.log(probability(*ngram)) for ngram in extract_ngrams(url)]
    )


def test_log_ratios_match_reference_witten_bell_models(table):
    rows = generate_labeled_urls(30, seed=1)
    train_df = table([*rows, *rows[:9], (None, True), ("x", None)], LABELED_SCHEMA)
    model = train_url_model(train_df, held_out=0)
    score_benign, score_spam = (
        fit_witten_bell([u for u, r in rows if r == label], 4)
        for label in (False, True)
    )
    urls = [url for url, _ in generate_labeled_urls(3, seed=2)] + ["", "ünknown"]
    (ratios,) = model.log_ratios(pa.array(urls))
    assert ratios == pytest.approx(
        [score_spam(url) - score_benign(url) for url in urls]
    )


def test_rare_host_contexts_are_retained_in_large_training_set(table):
    rare_url = "http://qzxjq.example/"
    rows = [*generate_labeled_urls(4000, seed=1), (rare_url, True)]
    model = train_url_model(table(rows, LABELED_SCHEMA), held_out=0)
    score_benign, score_spam = (
        fit_witten_bell([u for u, r in rows if r == label], 4)
        for label in (False, True)
    )
    assert model.log_ratios(pa.array([rare_url]))[0] == pytest.approx(
        [score_spam(rare_url) - score_benign(rare_url)]
    )


def test_distributed_model_scores_match_broadcast_model(table):
    train_df = table(generate_labeled_urls(60, seed=1), LABELED_SCHEMA)
    broadcast_model = train_url_model(train_df)
    distributed_model = train_url_model(train_df, max_sent_grams=100)
    assert isinstance(distributed_model, DistributedUrlModel)
    rows = [
        *generate_labeled_urls(5, seed=2) * 2,
        (None, None),
        ("", True),
        ("ünknown", False),
    ]
    pages_df = with_conflicting_columns(
        table(rows, LABELED_SCHEMA), "id", "whole_url", "ratio"
    )
    assert_same_rows(
        score_urls(pages_df, distributed_model), score_urls(pages_df, broadcast_model)
    )


def test_pruned_model_is_bounded_normalized_and_classifies_unseen_urls(table):
    model = train_url_model(
        table(generate_labeled_urls(400, seed=1), LABELED_SCHEMA), min_share=0.005
    )
    assert len(model.accepted.grams) <= 5 / 0.005
    http_ngrams = int.from_bytes(b"http") << 8 | np.arange(256)
    assert np.exp(model.accepted.log_probabilities(http_ngrams)).sum() == pytest.approx(
        1
    )
    scored_rows = score_urls(
        table(generate_labeled_urls(100, seed=2), LABELED_SCHEMA), model
    ).collect()
    assert all(abs(row.block_probability - row.rejected) < 0.1 for row in scored_rows)


def test_unmatched_urls_are_allowed_when_a_training_class_is_missing(table):
    pages_df = table([("http://a.org/",), ("http://a.net/",)], "url string")
    classified_df = filter_urls(pages_df, URL_RULES).select(
        "rule", "verdict", "block_probability"
    )
    assert_same_rows(classified_df, [("org/", "allow", 0.5), (None, "allow", 0.5)])
    assert filter_urls(pages_df.limit(0), []).collect() == []
