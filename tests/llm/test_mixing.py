from collections import Counter

import pytest
from pyspark.sql.functions import lit

from fieldcast.llm import queries
from fieldcast.llm.mixing import (
    MixSettings,
    mix_documents,
    plan_mix,
    add_source_targets,
)
from fieldcast.llm.queries import source_weight
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    DOCS_WITH_SOURCE_SCHEMA,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.sql_comparison import assert_same_rows

SOURCE_SIZES = [("B", 10), ("a", 100), ("b", 290), ("é", 0), (None, 600)]


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (0.02, [10, 4, 2, 0, 4]),
        (1.42, [20, 200, 400, 0, 800]),
        (3, [20, 200, 580, 0, 1200]),
    ],
)
def test_redistributes_budget_from_capped_sources(table, budget, targets):
    sizes_df = table(SOURCE_SIZES, "source string, source_size bigint")
    result = add_source_targets(sizes_df, source_weight(), MixSettings(budget))
    assert_same_rows(
        result,
        [(*source, float(target)) for source, target in zip(SOURCE_SIZES, targets)],
    )


def assert_near_targets(plan):
    for _, rows in plan.groupby("source", dropna=False):
        (target,), (source_size,) = set(rows.target), set(rows.source_size)
        non_empty_rows = rows[rows["size"] > 0]
        assert source_size == rows["size"].sum()
        assert abs(rows.taken.sum() - target) <= rows["size"].max() / 2 + 1e-6
        assert all(
            target // source_size <= n <= min(target // source_size + 1, 2)
            for n in non_empty_rows.copies
        )


def test_source_mix_query_meets_targets_and_is_deterministic(
    spark, dirty_dir, settings
):
    plan = queries.source_mix(spark, dirty_dir).toPandas()
    assert_near_targets(plan)
    assert plan.drop_duplicates("source").target.sum() == pytest.approx(
        1.5 * plan["size"].sum()
    )

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    repartitioned_df = spark.read.parquet(f"{dirty_dir}/documents.parquet").repartition(
        5
    )
    rerun_df = plan_mix(repartitioned_df, source_weight()).select("doc_id", "taken")
    assert_same_rows(rerun_df, zip(plan.doc_id, plan.taken))


def test_sampling_is_weighted_by_quality(table):
    quality_scores = [1.0, 4.0, None, 0.0, float("nan")]
    rows = [(n, "a b", "s", quality_scores[n % 5]) for n in range(20_000)]
    plan = plan_mix(
        table(rows, f"{DOCS_WITH_SOURCE_SCHEMA}, q double"),
        lit(1),
        MixSettings(budget=0.1, quality="q"),
    )
    sample_counts = Counter(
        row.doc_id % 5 for row in plan.filter("copies > 0").collect()
    )
    assert set(sample_counts) == {0, 1} and sample_counts.total() == 2000
    # A weight-4 document is excluded with probability p**4, where p is that of a weight-1 document.
    assert 1 - sample_counts[1] / 4000 == pytest.approx(
        (1 - sample_counts[0] / 4000) ** 4, abs=0.04
    )


def test_mix_matches_plan_for_edge_cases_and_duplicates(table):
    rows = [(*row, None) for row in EDGE_CASE_DOCS] + [(2, "", "void")]
    rows += [(1, generate_text(1000, 1), "equal")] * 400
    docs = with_conflicting_columns(
        table(rows, DOCS_WITH_SOURCE_SCHEMA), "size", "copies", "rank"
    )
    plan = plan_mix(docs, lit(1)).toPandas()
    assert sorted(plan["size"]) == sorted(len(words_of(text)) for _, text, _ in rows)
    assert_near_targets(plan)

    mixed_df = mix_documents(docs, lit(1))
    assert mixed_df.columns == docs.columns
    size_counts = Counter(
        len(words_of(row.text)) for row in mixed_df.select("text").collect()
    )
    assert size_counts == +Counter(plan.groupby("size").copies.sum().to_dict())


def test_empty_input_returns_empty_mix(table):
    assert (
        mix_documents(table([], DOCS_WITH_SOURCE_SCHEMA), source_weight()).collect()
        == []
    )


@pytest.mark.parametrize("budget", [0.25, 1.5])
def test_mix_of_duplicates_meets_budget_and_preserves_columns(spark, budget):
    duplicates_df = spark.range(4000, numPartitions=4).selectExpr(
        "7L AS doc_id", "'the same words' AS text", "'hot' AS source", "id AS arrival"
    )
    duplicates_df = with_conflicting_columns(duplicates_df, "row", "more", "before")
    mixed_df = mix_documents(duplicates_df, lit(1), MixSettings(budget=budget))
    assert mixed_df.dtypes == duplicates_df.dtypes
    copy_counts = [count for _, count in mixed_df.groupBy("arrival").count().collect()]
    assert sum(copy_counts) == 4000 * budget
    assert (len(copy_counts), max(copy_counts)) == (
        (4000, 2) if budget > 1 else (1000, 1)
    )
