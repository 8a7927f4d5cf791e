import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc_nulls_last, spark_partition_id

from fieldcast.operators import ordering
from tests.builders import PANEL_SCHEMA, day, make_weather_rows
from tests.sql_comparison import assert_same_rows


@pytest.fixture(autouse=True)
def many_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("max_window_rows", [10_000, 10], ids=["window", "ranges"])
def test_row_number_handles_ties_nulls_and_skewed_groups(table, max_window_rows):
    rng = random.Random(3)
    rows = [(rng.choice("aab"), rng.choice([None, *range(30)])) for _ in range(400)]
    rows += [("a", 7)] * 300 + [(None, 1), (None, 2)]
    rng.shuffle(rows)
    numbered_df = ordering.with_row_number(
        table(rows, "g string, x int"), ["g"], [desc_nulls_last("x")], max_window_rows
    )
    group_counts, expected = Counter(), []
    for group, x in sorted(rows, key=lambda row: 1 if row[1] is None else -row[1]):
        group_counts[group] += 1
        expected.append((group, x, group_counts[group]))
    assert_same_rows(numbered_df, expected)


def test_exclusive_cumsums_span_range_partitions(table):
    df = table([(n, n % 7) for n in range(499, -1, -1)], "n int, weight int")
    cumsums_df = ordering.with_exclusive_cumsums(df, {"before": col("weight")}, ["n"])
    assert_same_rows(
        cumsums_df, [(n, n % 7, sum(m % 7 for m in range(n))) for n in range(500)]
    )


def test_sort_distributes_skewed_key_across_partitions(table):
    skewed_df = table(
        make_weather_rows(range(100)) + make_weather_rows([50]) * 900, PANEL_SCHEMA
    ).repartition(8)
    rows = ordering.sort_panel(skewed_df).select("date", spark_partition_id()).collect()
    assert rows == sorted(rows)
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 400


def test_null_dates_sort_last(table):
    rows = [
        (None, *make_weather_rows([0])[0][1:]),
        *make_weather_rows([1, 0]),
        *make_weather_rows([9], latitude=-1.0),
    ]
    preview_df = ordering.preview(table(rows, PANEL_SCHEMA), 9).select(
        "position", "date"
    )
    assert_same_rows(preview_df, [(1, day(9)), (2, day(0)), (3, day(1)), (4, None)])
