import math
from datetime import date, datetime

import pytest

from fieldcast.operators import reading_audits
from fieldcast.queries import ingest
from fieldcast.queries.shared_sql import VALID_READINGS
from fieldcast.sources.tables import SCHEMAS, read_table
from tests.builders import NAN, day
from tests.sql_comparison import assert_same_rows, connect

READINGS_SCHEMA = SCHEMAS["weather_readings"]


def reading(date_key="20200101", variable="T2M", value=1.0, latitude=1.0, fetch=1):
    return (fetch, datetime(2025, 1, 1), date_key, variable, value, latitude, 2.0)


def test_conflicts_count_duplicates_fetches_and_distinct_values(table):
    rows = [reading(), reading(), reading(fetch=2), reading(value=5.0, fetch=3)]
    rows += [reading("20200102"), reading("20200102", fetch=2)]
    conflicts_df = reading_audits.find_conflicting_readings(
        table(rows, READINGS_SCHEMA)
    )
    assert_same_rows(conflicts_df, [(day(0), 1.0, 2.0, "T2M", 4, 3, 2, 1.0, 5.0, 2.0)])


def test_coverage_includes_years_without_readings(table):
    rows = [
        reading(variable=name) for name in ("ALLSKY_SFC_SW_DWN", "PRECTOTCORR", "RH2M")
    ]
    rows += [reading(value=-999.0), reading("20220101", value=-999.0)]
    coverage_df = reading_audits.coverage_by_year(table(rows, READINGS_SCHEMA)).drop(
        "latitude", "longitude"
    )
    expected = [
        (2020, 366, 1, 1, 1, 1 / 366),
        (2021, 365, 0, 0, 0, 0.0),
        (2022, 365, 1, 0, 0, 0.0),
    ]
    assert_same_rows(coverage_df, expected)


def test_profile_includes_variable_without_valid_rows(table):
    rows = [
        reading("ANN", "PS", None),
        reading(variable="PS", latitude=None),
        reading("16780101"),
    ]
    first_date = date(1678, 1, 1)
    expected = [
        ("PS", 2, 1, 1, 0, 0, None, None),
        ("T2M", 1, 0, 0, 1, 1, first_date, first_date),
    ]
    assert_same_rows(
        reading_audits.profile_variables(table(rows, READINGS_SCHEMA)), expected
    )


def test_approx_quantiles_have_rank_error_within_one_percent(spark, dirty_dir):
    exact = connect(dirty_dir).sql(
        """SELECT latitude, longitude, variable, list(value ORDER BY value) FROM weather_readings
        WHERE latitude + longitude IS NOT NULL AND NOT isnan(value) AND value <> -999
        GROUP BY ALL"""
    )
    values_by_key = {tuple(key): values for *key, values in exact.fetchall()}
    estimates = ingest.approx_reading_quantiles(spark, dirty_dir).collect()
    assert {row[:3] for row in estimates} == set(values_by_key)
    for row in estimates:
        values = values_by_key[row[:3]]
        n = len(values)
        assert (row.n_values, row.min_value, row.max_value) == (
            n,
            values[0],
            values[-1],
        )
        for quantile, estimate in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            min_rank = math.floor((quantile - 0.01) * n)
            max_rank = math.ceil((quantile + 0.01) * n + 1)
            assert (
                values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, n) - 1]
            )


def test_approx_panel_size_is_within_tolerance_and_ignores_duplicates(spark, dirty_dir):
    exact = connect(dirty_dir).sql(
        f"""SELECT coalesce(year(date)::TEXT, 'all'), count(*),
            count(DISTINCT (latitude, longitude)), count(DISTINCT (date, latitude, longitude))
        FROM ({VALID_READINGS}) GROUP BY ROLLUP (year(date)) ORDER BY 1"""
    )
    estimates = sorted(ingest.approx_panel_size(spark, dirty_dir).collect())
    for estimate, expected in zip(estimates, exact.fetchall(), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)

    readings_df = read_table(spark, dirty_dir, "weather_readings")
    duplicated_estimates_df = reading_audits.approx_panel_size(
        readings_df.union(readings_df).repartition(5)
    )
    assert [row[2:] for row in sorted(duplicated_estimates_df.collect())] == [
        row[2:] for row in estimates
    ]


def test_conflicts_plan_has_one_scan_one_shuffle_and_one_sort(
    spark, table, tmp_path, capsys
):
    latitude_value_pairs = [(-0.0, 1.0), (0.0, 2.0), (NAN, 1.0), (NAN, 3.0), (4.0, 1.0)]
    rows = [
        reading(value=v, fetch=n, latitude=latitude)
        for n, (latitude, v) in enumerate(latitude_value_pairs)
    ]
    table(rows, READINGS_SCHEMA).write.parquet(
        str(tmp_path / "weather_readings.parquet")
    )
    conflicts_df = ingest.reading_conflicts(spark, str(tmp_path))
    conflicts_df.explain()
    plan_text = capsys.readouterr().out
    assert [
        plan_text.count(f"- {node} ") for node in ("FileScan", "Exchange", "Sort")
    ] == [1, 1, 1]
    assert_same_rows(
        conflicts_df.select("n_fetches", "mean_value"), [(2, 1.5), (2, 2.0)]
    )


def test_daily_conflicts_are_detected_without_shuffling_individual_readings(
    spark, table, tmp_path
):
    date_keys = [day(n).strftime("%Y%m%d") for n in range(366)]
    rows = [reading(key, fetch=fetch) for fetch in (1, 2) for key in date_keys]
    rows += [
        reading(key, value=4.0 if n < 31 else 1.0, fetch=3)
        for n, key in enumerate(date_keys)
    ]
    table(rows, READINGS_SCHEMA).coalesce(1).write.parquet(
        str(tmp_path / "weather_readings.parquet")
    )
    conflicts_df = ingest.reading_conflicts(spark, str(tmp_path))
    expected = [(day(n), 1.0, 2.0, "T2M", 3, 3, 2, 1.0, 4.0, 2.0) for n in range(31)]
    assert sorted(map(tuple, conflicts_df.collect())) == expected
    last_stage = conflicts_df._jdf.queryExecution().executedPlan().executedPlan().plan()
    shuffle_records = (
        last_stage.collectLeaves()
        .head()
        .plan()
        .metrics()
        .apply("shuffleRecordsWritten")
    )
    assert shuffle_records.value() == 3 * 12


def test_conflicts_are_independent_of_row_order_and_batch_boundaries(table, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = [reading("20200131", value=value) for value in (0.0, -0.0, 6.0)]
    rows += [reading("20200229", value=float(n % 2), fetch=n % 4) for n in range(8)]
    rows += [reading("20200130", fetch=n) for n in range(4)]
    expected = [
        (day(30), 1.0, 2.0, "T2M", 3, 1, 2, 0.0, 6.0, 2.0),
        (day(59), 1.0, 2.0, "T2M", 8, 4, 2, 0.0, 1.0, 0.5),
    ]
    for readings_df in (
        table(rows, READINGS_SCHEMA).coalesce(1),
        table(rows[::-1], READINGS_SCHEMA).repartition(4),
    ):
        assert_same_rows(
            reading_audits.find_conflicting_readings(readings_df), expected
        )
