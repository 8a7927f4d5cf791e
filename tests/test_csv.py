import pytest
from py4j.protocol import Py4JJavaError

from fieldcast.operators.csv_lines import find_malformed_lines, parse_panel_lines
from fieldcast.sources import stages
from fieldcast.sources.csv_exports import scan_csv_lines
from fieldcast.sources.stages import read_stage, write_stage
from fieldcast.sources.storage import Folder
from tests.builders import ADVICE_SCHEMA, INF, PANEL_SCHEMA, day
from tests.sql_comparison import assert_same_rows

# Synthetic CSV exports with deliberately malformed content.
EXPORTS = {
    "a.csv": "T2M,extra,Date\r\n1.5,x,2020-1-1\r\n\r\nT2M,extra,Date\r\nNaN,,20200102\r\n1,2\r\n",
    "b.csv": "\ufeffdate,latitude\n2020-01-03,4e1\n2020-01-03,4e1\n1,2,3\nsoon,north",
    "empty.csv": "",
    "header.csv": "date\n",
}
EXPECTED_ROWS = [
    (day(0), None, None, None, None, None, 1.5),
    (day(1), *[None] * 6),
    *[(day(2), 40.0, *[None] * 5)] * 2,
    (None,) * 7,
]


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "in").mkdir()
    for name, text in EXPORTS.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    return str(tmp_path / "in")


@pytest.mark.parametrize(
    "max_whole_bytes", [1 << 20, 0], ids=["whole files", "split files"]
)
def test_columns_are_resolved_from_per_file_headers(
    spark, exports, settings, max_whole_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": "24"})
    lines_df = scan_csv_lines(spark, exports, max_whole_bytes)
    assert_same_rows(parse_panel_lines(lines_df).drop("file"), EXPECTED_ROWS)
    assert_same_rows(
        find_malformed_lines(lines_df).select("line"), [("1,2",), ("1,2,3",)]
    )


def test_read_stage_applies_declared_types_and_infers_extra_columns(spark, tmp_path):
    file = tmp_path / "stage.csv"
    file.write_text(
        "date,T2M,planting_window,Soil.pH,note\n20200101,1,1.0,6.5,ok\nx,warm,0,,\n"
    )
    stage_df = read_stage(spark, str(file))
    columns = ["date", "t2m", "planting_window", "Soil.pH", "note"]
    assert stage_df.dtypes == list(
        zip(columns, ["date", "double", "int", "double", "string"])
    )
    assert_same_rows(
        stage_df, [(day(0), 1.0, 1, 6.5, "ok"), (None, None, 0, None, None)]
    )


@pytest.mark.parametrize("name", ["advice", "advice.parquet"])
def test_stage_round_trip_is_lossless(spark, table, tmp_path, name):
    # Simulate manual edits to the recommendation text.
    rows = [
        (day(0), 0.1 + 0.2, -1e-9, INF, None, ' "Hold", then\r\nsow \\ ', ""),
        (None, 1e22, 0.0, -INF, 5e-324, None, "río\n"),
    ]
    path = str(tmp_path / name)
    written_df = write_stage(table(rows, ADVICE_SCHEMA), path)
    for result_df in (written_df, read_stage(spark, path)):
        assert set(map(tuple, result_df.collect())) == set(rows)


def test_write_stage_does_not_overwrite_unrelated_files(table, tmp_path):
    (tmp_path / "thesis.txt").write_text("only copy")
    for path in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(FileExistsError):
            write_stage(table([], PANEL_SCHEMA), str(path))
    assert (tmp_path / "thesis.txt").read_text() == "only copy"


def test_read_stage_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("t2m,rh2m\n1,2\n")
    (tmp_path / "b.csv").write_text("rh2m,t2m\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_stage(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("ending", ["", "\r", "\r\n", "\n\r", "\r\r\n", "\n\n"])
def test_whole_file_and_split_scans_return_same_lines(spark, tmp_path, ending):
    (tmp_path / "a.csv").write_bytes(f"date,t2m\r\n2020-01-02,2{ending}".encode())
    whole_file_df, split_df = (
        scan_csv_lines(spark, str(tmp_path), limit) for limit in (1 << 20, 0)
    )
    assert_same_rows(whole_file_df, split_df)
    assert_same_rows(
        parse_panel_lines(whole_file_df).select("date", "t2m"), [(day(1), 2.0)]
    )


def test_large_advice_file_is_read_in_multiple_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    file = tmp_path / "advice.csv"
    file.write_text(
        "date,planting_recommendation\n" + '2020-01-01,"Hold, ""maybe"""\n' * 1000
    )
    advice_df = read_stage(spark, str(file))
    assert advice_df.rdd.getNumPartitions() > 4
    assert_same_rows(advice_df, [(day(0), 'Hold, "maybe"')] * 1000)


@pytest.mark.parametrize("name", ["_archive/old.csv", ".notes", "part-time.txt"])
def test_write_stage_does_not_overwrite_unrelated_hidden_or_part_prefixed_files(
    table, tmp_path, name
):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("only copy")
    with pytest.raises(FileExistsError):
        write_stage(table([], PANEL_SCHEMA), str(tmp_path))


@pytest.mark.parametrize(
    "name", ["part-100000-c1234-c000.csv", "part-00000-c1234-c1000.csv"]
)
def test_rejects_too_many_part_files_to_sort_by_name(
    spark, table, tmp_path, settings, name
):
    (tmp_path / "part-99999-c1234-c999.csv").touch()
    assert stages.file_names_preserve_order(Folder(spark, str(tmp_path)))
    (tmp_path / name).touch()
    assert not stages.file_names_preserve_order(Folder(spark, str(tmp_path)))

    settings({"spark.sql.shuffle.partitions": "100001"})
    with pytest.raises(ValueError, match="too many to keep their order"):
        write_stage(table([], PANEL_SCHEMA), str(tmp_path / "new"))
