"""Physical plan properties that matter at scale: shuffles, sorts, and scan pushdown."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from fieldcast.operators.features import add_agro_features, add_weather_features
from fieldcast.operators.metrics import join_labels
from fieldcast.operators.panel_audits import group_identical_series
from fieldcast.queries import advice, features, ingest, panel, scores
from fieldcast.sources import scratch
from fieldcast.sources.csv_exports import scan_csv_lines
from fieldcast.sources.point_files import scan_point_json
from fieldcast.sources.tables import SCHEMAS
from tests.builders import (
    LABELED_SCHEMA,
    PANEL_SCHEMA,
    day,
    make_labeled_rows,
    write_weather_point_file,
    make_weather_rows,
)


@pytest.fixture
def plan(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan_text, node_name):
    return len(re.findall(rf"[+:]- {node_name}\b", plan_text))


@pytest.fixture
def splits_skew(plan, settings):
    """Check whether AQE splits a skewed join partition, with thresholds lowered for tiny tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )

    def uses_skew_join(df):
        df.collect()
        return "skew=true" in plan(df)

    return uses_skew_join


def test_group_identical_series_splits_skewed_partition(table, splits_skew):
    identical_rows = [(day(0), float(n), 0.0, 1.0, 2.0, 3.0, 4.0) for n in range(3000)]
    assert splits_skew(group_identical_series(table(identical_rows, PANEL_SCHEMA)))


def test_join_labels_splits_skewed_partition(table, splits_skew):
    skewed_df = table(
        [(day(0), 0.0, 0.5, n / 9000, 0.0) for n in range(9000)], SCHEMAS["day_scores"]
    )
    assert splits_skew(
        join_labels(skewed_df, table(make_labeled_rows(), LABELED_SCHEMA))
    )


def test_scan_csv_lines_splits_skewed_partition(spark, tmp_path, settings, splits_skew):
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    (tmp_path / "huge.csv").write_text("\n".join(["t2m", *map(str, range(5000))]))
    assert splits_skew(scan_csv_lines(spark, str(tmp_path), max_whole_bytes=0))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (ingest.flatten_point_files, 0),
        (ingest.pivot_readings, 1),
        (panel.panel_preview, 0),
        (features.label_feature_exports, 1),
        (features.sunny_cutoffs, 2),
        (features.fill_value_impact, 2),
        (features.rule_set_comparison, 2),
        (features.readings_to_planting_seasons, 3),
        (scores.fold_metrics, 4),
        (advice.latest_advice, 1),
        (advice.top_days, 0),
    ],
)
def test_queries_stay_within_shuffle_limit_and_avoid_slow_operators(
    spark, tiny_dir, plan, query, shuffles
):
    plan_text = plan(query(spark, tiny_dir))
    assert count_plan_nodes(plan_text, "Exchange") <= shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan_text)


def test_pivot_prunes_filters_and_partially_aggregates_before_shuffle(
    spark, tiny_dir, plan
):
    plan_text = plan(ingest.pivot_readings(spark, tiny_dir))
    assert "In(variable" in plan_text and "fetch" not in plan_text
    assert "partial_avg" in plan_text.partition("Exchange")[2]


def test_valid_json_document_is_parsed_once(spark, tiny_dir, plan):
    plan_text = plan(ingest.flatten_point_files(spark, tiny_dir))
    assert len(re.findall(r"StructField\(parameter", plan_text)) == 1


def test_latest_advice_applies_window_group_limit_before_shuffle(spark, tiny_dir, plan):
    plan_text = plan(advice.latest_advice(spark, tiny_dir))
    assert "WindowGroupLimit" in plan_text.partition("Exchange")[2]


def test_scan_point_json_uses_one_file_scan_and_no_join(spark, tmp_path, plan):
    write_weather_point_file(tmp_path, make_weather_rows([0]))
    plan_text = plan(scan_point_json(spark, str(tmp_path)))
    assert count_plan_nodes(plan_text, "FileScan") == 1 and "Join" not in plan_text


def test_scratch_tables_are_written_to_configured_shared_directory(spark):
    (file,) = scratch.materialize(spark.range(1, numPartitions=1), "one").inputFiles()
    shared_dir = spark.conf.get(
        scratch.CHECKPOINT_SETTING, spark.sparkContext.getCheckpointDir()
    )
    assert shared_dir.removeprefix("file:") in file


def test_cluster_requires_configured_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_materialized_table_is_deleted_on_context_exit(spark):
    with scratch.materialized(
        spark.range(1, numPartitions=1), "one"
    ) as materialized_df:
        (file,) = (Path(urlparse(uri).path) for uri in materialized_df.inputFiles())
        assert file.exists()
    assert not file.parents[1].exists() and file.parents[2].exists()
