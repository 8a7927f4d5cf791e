from collections import Counter

from fieldcast.llm import queries, queries_sql
from fieldcast.llm.quality import (
    QualityRules,
    apply_quality_rules,
    add_text_metrics,
    strip_frequent_lines,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    DOCS_WITH_SOURCE_SCHEMA,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.sql_comparison import assert_matches_sql, assert_same_rows


def reference_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference(table):
    texts = [
        "a " * 6,
        "a " * 5,
        "a b c d e X a b c d e",
        "x\n\nx\n \n \nx \nx",
        "<é> #1 & $2*",
    ]
    rows = [*EDGE_CASE_DOCS, *enumerate(texts)]
    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    assert_same_rows(add_text_metrics(table(rows, DOCS_SCHEMA)).drop("text"), expected)


def test_strips_lines_above_per_host_document_frequency_threshold(table):
    bodies = [generate_text(30, n) for n in range(9)]
    cases = [
        (0, f"Page 1 of 20\n{bodies[0]}\n---", None, f"{bodies[0]}\n---", 1, True),
        (
            1,
            f"{bodies[1]}\nPAGE 17, of 3!\n---\npage 2 of 2",
            None,
            f"{bodies[1]}\n---",
            2,
            True,
        ),
        *[(2, f"page 3 of 4\n{bodies[2]}\n---", None, f"{bodies[2]}\n---", 1, True)]
        * 2,
        (3, "page 5 of 6\na b c d e f g\n---", None, "a b c d e f g\n---", 1, False),
    ]
    # On this host the line is in only three distinct documents; duplicate lines and rows don't count.
    for n in (4, 5, 6, 6):
        text = f"page 1 of 2\n{bodies[n]}\npage 2 of 2"
        cases.append((n, text, "other", text, 0, True))
    docs = table([case[:3] for case in cases], DOCS_WITH_SOURCE_SCHEMA)
    docs = with_conflicting_columns(docs, "line", "host", "kept")
    result = apply_quality_rules(docs).select(
        "doc_id", "text", "source", "removed_lines", "kept"
    )
    assert_same_rows(
        result,
        [(n, cleaned_text, host, *rest) for n, _, host, cleaned_text, *rest in cases],
    )


def test_line_frequency_threshold_scales_with_host_size(table):
    texts = ["menu"] * 5 + [generate_text(5, n) for n in range(45)]
    rows = [
        (n, texts[n], host)
        for host, n_docs in [("a", 20), ("b", 50)]
        for n in range(n_docs)
    ]
    result = strip_frequent_lines(
        table(rows, DOCS_WITH_SOURCE_SCHEMA), rules=QualityRules(max_line_share=0.1)
    )
    assert_same_rows(
        result.filter("depleted").select("source", "text"), [("a", "")] * 5
    )


def test_line_frequency_threshold_is_capped_for_large_hosts(spark):
    text_expr = "CASE WHEN id < 301 THEN 'footer' WHEN id < 601 THEN 'rarer' ELSE 'menu' END AS text"
    docs = spark.range(400_000).selectExpr(
        "id AS doc_id", text_expr, "'large' AS source"
    )
    text_counts_df = strip_frequent_lines(docs).groupBy("text").count()
    assert_same_rows(text_counts_df, [("rarer", 300), ("", 399_700)])


def test_preserves_edge_case_text_and_handles_empty_input(table):
    docs = table([(*row, None) for row in EDGE_CASE_DOCS], DOCS_WITH_SOURCE_SCHEMA)
    expected = [(*row, len(words_of(row[1])) >= 10) for row in EDGE_CASE_DOCS]
    assert_same_rows(
        apply_quality_rules(docs).select("doc_id", "text", "kept"), expected
    )
    assert apply_quality_rules(docs.limit(0)).collect() == []


def test_strips_frequent_lines_from_very_long_document(table):
    rows = [
        (0, "menu\nown\n" * 150_000, None),
        *((n, "menu", None) for n in range(1, 4)),
    ]
    result = strip_frequent_lines(table(rows, DOCS_WITH_SOURCE_SCHEMA)).filter(
        "doc_id = 0"
    )
    assert result.select("text", "removed_lines").first() == (
        "own\n" * 150_000,
        150_000,
    )


def test_quality_verdicts_query_matches_sql(spark, dirty_dir):
    result = queries.quality_verdicts(spark, dirty_dir)
    assert_matches_sql(result, queries_sql.QUALITY_VERDICTS, dirty_dir)
