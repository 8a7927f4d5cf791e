"""Test streaming jobs on three batches of out-of-order rows, with restarts and a simulated crash."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from fieldcast.operators.advice import recommend, yearly_action_summary
from fieldcast.operators.cleaning import parse_panel
from fieldcast.queries.streams_sql import MONTHLY_CONFUSION
from fieldcast.sources.incremental import IncrementalTable
from fieldcast.sources.tables import SCHEMAS, stream_table
from fieldcast.streaming.advice import AdviceSummary, ScoreMonitor
from fieldcast.streaming.ingest import CleanRows, PointFileIngest
from tests.builders import (
    ADVICE_SCHEMA,
    LABELED_SCHEMA,
    NAN,
    day,
    document,
    make_labeled_rows,
)
from tests.sql_comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def deliver(spark, table, tmp_path, monkeypatch, settings):
    """Restart a job after each input batch. The second run crashes after a commit and is retried."""
    settings({"spark.sql.shuffle.partitions": "2"})
    original_commit = IncrementalTable.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise ConnectionError("made-up crash")

    def run(job_type, tables, *args, between=lambda: None):
        def catch_up():
            streams = [stream_table(spark, str(tmp_path), name) for name in tables]
            return job_type(spark, str(tmp_path / "job"), *args).catch_up(*streams)

        for batch_index in range(3):
            for name, rows in tables.items():
                shuffled_rows = random.Random(name).sample(rows, len(rows))
                batch_df = table(
                    shuffled_rows[batch_index::3], SCHEMAS.get(name, LABELED_SCHEMA)
                )
                batch_df.coalesce(1).write.mode("append").parquet(
                    str(tmp_path / f"{name}.parquet")
                )
            if batch_index == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(IncrementalTable, "commit", commit_then_fail)
                    with pytest.raises(StreamingQueryException, match="made-up crash"):
                        catch_up()
            result_df = catch_up()
            between()
        return result_df

    return run


def test_each_file_is_ingested_or_quarantined_exactly_once(spark, deliver, tmp_path):
    file_name = "PowerData_Lat_1.0_Lon_2.0.json"
    body = document({"T2M": {"20200101": 1, "x": None}})
    files = [(n, n, file_name, None, body if n < 6 else body[:n]) for n in range(12)]
    readings_df = deliver(PointFileIngest, {"point_files": files})
    assert_same_rows(
        readings_df.groupBy("file_id").count(), [(str(n), 2) for n in range(6)]
    )
    quarantined_df = PointFileIngest(spark, str(tmp_path / "job")).quarantine.read()
    assert_same_rows(
        quarantined_df,
        [(str(n), file_name, "not_json", body[:n]) for n in range(6, 12)],
    )


def test_duplicates_are_dropped_across_restarts(table, deliver):
    date_formats = ["2015-01-{:02d}", "201501{:02d}", " 2015-1-{} ", "{}"]
    rows = [
        (date_format.format(n), 1.0, 2.0, 3.0, rain, 5.0, 6.0)
        for date_format in date_formats
        for n in range(1, 9)
        for rain in (0.0, -0.0, 1.0, NAN)
    ]
    expected = (
        parse_panel(table(rows, SCHEMAS["daily_weather"]))
        .na.drop()
        .distinct()
        .collect()
    )
    assert len(expected) == 16
    assert_same_rows(deliver(CleanRows, {"daily_weather": rows}), expected)


def test_running_job_picks_up_new_files(spark, table, tmp_path):
    def append_batch(*dates):
        batch_df = table(
            [(date, *[1.0] * 6) for date in dates], SCHEMAS["daily_weather"]
        )
        batch_df.coalesce(1).write.mode("append").parquet(
            str(tmp_path / "daily_weather.parquet")
        )

    append_batch("20200101")
    job = CleanRows(spark, str(tmp_path / "job"))
    query = job.start(
        stream_table(spark, str(tmp_path), "daily_weather"), every="50 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_batch("2020-01-01", "2020-01-02")
        # Wait twice: the first call can return after a file listing that started before the write.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result().select("date"), [(day(0),), (day(1),)])


def make_score_rows(offsets):
    rng = random.Random(2)
    probs = [None, NAN, 0.1, 0.6, 0.7, 0.9]
    dates = [None if offset is None else day(offset) for offset in offsets]
    return [(date, 0.0, 0.5, rng.choice(probs), rng.choice(probs)) for date in dates]


def test_advice_summary_deduplicates_days_across_batches(table, deliver):
    scores_df = table(
        make_score_rows([None, *range(340, 400)] * 3), SCHEMAS["day_scores"]
    )
    advice_rows = recommend(scores_df).collect()
    expected_df = yearly_action_summary(table(advice_rows, ADVICE_SCHEMA)).filter(
        "year IS NOT NULL"
    )
    assert_same_rows(
        deliver(AdviceSummary, {"issued_advice": advice_rows}), expected_df
    )


def test_scores_and_labels_join_regardless_of_arrival_order(deliver, tmp_path):
    tables = {
        "day_scores": make_score_rows([None, *range(0, 600, 5), *[15] * 30] * 2),
        "labeled_days": make_labeled_rows(n_locations=2, n_years=2),
    }
    assert_matches_sql(deliver(ScoreMonitor, tables), MONTHLY_CONFUSION, str(tmp_path))
