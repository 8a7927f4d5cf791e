import itertools
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from fieldcast.operators.features import add_weather_features
from fieldcast.plans.incremental import CurrentReadings, FeatureStore
from fieldcast.schema import KEY, LOCATION, VARIABLES, stage_schema
from fieldcast.sources.incremental import IncrementalTable
from fieldcast.sources.storage import Folder
from fieldcast.sources.tables import SCHEMAS
from tests.builders import day, make_weather_rows
from tests.sql_comparison import assert_same_rows

READINGS_SCHEMA = SCHEMAS["weather_readings"]
LOCATIONS_SCHEMA = "latitude double, longitude double, n int"


def read_batch_rows(spark, table_dir, batch_id):
    (path,) = table_dir.glob(f"*0{batch_id}-changes")
    return spark.read.schema(stage_schema(KEY)).parquet(str(path))


def test_upserts_keep_latest_values_across_snapshots(spark, table, tmp_path):
    target_table = IncrementalTable(
        spark, str(tmp_path), LOCATIONS_SCHEMA, LOCATION, snapshot_every=2, buckets=1
    )
    assert target_table.last_batch() == -1 and target_table.read().isEmpty()
    expected = {}
    for batch_id in range(6):
        changes = {float(batch_id): batch_id, batch_id + 1.0: batch_id}
        assert target_table.commit(
            table([(x, 0.0, n) for x, n in changes.items()], LOCATIONS_SCHEMA), batch_id
        )
        expected |= changes
        assert_same_rows(target_table.read().drop("longitude"), expected.items())
    assert not target_table.commit(table([(0.0, 0.0, 99)], LOCATIONS_SCHEMA), 5)
    assert len(target_table.superseded_paths()) == 6

    lookup_df = table(
        [(1.0, 0.0, 0), (5.0, 0.0, 0), (5.0, 0.0, 1), (2.0, 9.0, 0)], LOCATIONS_SCHEMA
    )
    assert_same_rows(
        target_table.read(lookup_df.drop("n")), [(1.0, 0.0, 1), (5.0, 0.0, 5)]
    )
    assert target_table.read(table([], LOCATIONS_SCHEMA).drop("n")).isEmpty()


def test_failed_commit_leaves_table_unchanged_and_can_be_retried(
    spark, table, tmp_path
):
    target_table = IncrementalTable(spark, str(tmp_path), LOCATIONS_SCHEMA, LOCATION)
    target_table.commit(table([(1.0, 0.0, 1)], LOCATIONS_SCHEMA), 0)
    update_df = table([(1.0, 0.0, 2)], LOCATIONS_SCHEMA)
    failing_df = update_df.repartition(2).withColumn(
        "n", raise_error("lost").cast("int")
    )
    with pytest.raises(PySparkException):
        target_table.commit(failing_df, 1)
    assert_same_rows(target_table.read(), [(1.0, 0.0, 1)])
    assert target_table.commit(update_df, 1)
    assert_same_rows(target_table.read(), update_df)


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_merge_keeps_latest_fetch_regardless_of_batch_order(
    spark, table, tmp_path, order
):
    def make_fetch_rows(fetch_id, year, values):
        fetched_at = datetime(year, 1, 1)
        return [
            (fetch_id, fetched_at, key, "T2M", v, 1.0, 2.0) for key, v in values.items()
        ]

    batches = [
        make_fetch_rows(9, 2021, {"20200101": 1.0, "20200102": 1.0, "20200103": 1.0}),
        make_fetch_rows(1, 2022, {"20200102": 2.0, "20200103": 2.0}) * 2,
        make_fetch_rows(2, 2022, {"20200102": None, "20200103": -999.0}),
    ]
    current_readings = CurrentReadings(spark, str(tmp_path))
    for index in [*order, order[0]]:
        current_readings.merge(table(batches[index], READINGS_SCHEMA))
    expected = [(day(0), 1.0, 9), (day(1), 2.0, 1), (day(2), -999.0, 2)]
    assert_same_rows(
        current_readings.read().select("date", "value", "fetch_id"), expected
    )
    assert read_batch_rows(spark, tmp_path, 3).isEmpty()


def as_readings(panel_rows, variables=VARIABLES):
    return [
        (1, datetime(2025, 1, 1), f"{row[0]:%Y%m%d}", variable, value, row[1], row[2])
        for row in panel_rows
        for variable, value in zip(VARIABLES, row[3:])
        if variable in variables
    ]


def test_out_of_order_batch_raises_instead_of_being_dropped(spark, table, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    batches = [
        table(as_readings(make_weather_rows([n])), READINGS_SCHEMA) for n in range(3)
    ]
    for batch_id in (0, 2, 0):
        store.refresh(batches[batch_id], batch_id)
    with pytest.raises(ValueError, match="batch 1 is new, but follows batch 2"):
        store.refresh(batches[1], 1)
    store.refresh(batches[1], 3)
    assert store.read().count() == 3


def test_reads_and_compaction_only_touch_affected_buckets(spark, table, tmp_path):
    target_table = IncrementalTable(
        spark, str(tmp_path), LOCATIONS_SCHEMA, LOCATION, snapshot_every=2, buckets=16
    )
    locations = [(float(n), -float(n)) for n in range(100)]
    target_table.commit(
        table([(*location, 0) for location in locations], LOCATIONS_SCHEMA), 0
    )
    for batch_id in (1, 2):
        update_df = table(
            [(*locations[0], batch_id), (*locations[-1], batch_id)], LOCATIONS_SCHEMA
        )
        target_table.commit(update_df, batch_id)
        result_df = target_table.read(update_df.drop("n"))
        assert_same_rows(result_df, update_df)
        assert len({file.split("/")[-2] for file in result_df.inputFiles()}) == 2
    assert len(list(tmp_path.glob("*-snapshot/_bucket=*"))) == 2
    assert dict(target_table.read().groupBy("n").count().collect()) == {0: 98, 2: 2}
    superseded_paths = target_table.superseded_paths()
    active_files = target_table.read().inputFiles()
    assert len(superseded_paths) == 4 and not any(
        f"{path}/" in file for path in superseded_paths for file in active_files
    )


def test_appended_batches_are_compacted_and_readable_with_truncated_marker_file(
    spark, table, tmp_path
):
    target_table = IncrementalTable(spark, str(tmp_path), "n int", snapshot_every=2)
    for batch_id in range(5):
        target_table.commit(table([(batch_id,)], "n int"), batch_id)
    Folder(spark, str(tmp_path)).write_text("_RECENT", "0000")
    assert target_table.last_batch() == 4
    assert_same_rows(target_table.read(), zip(range(5)))
    assert len({file.split("/")[-3] for file in target_table.read().inputFiles()}) == 2
