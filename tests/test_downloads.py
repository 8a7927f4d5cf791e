from fieldcast.operators.downloads import (
    build_location_grid,
    find_pending_requests,
    build_backfill_requests,
    build_request_manifest,
)
from fieldcast.settings import RequestDefaults
from fieldcast.sources.tables import SCHEMAS
from tests.builders import PANEL_SCHEMA, day, document
from tests.sql_comparison import assert_same_rows

RUNS_SCHEMA = SCHEMAS["download_runs"]


def test_grid_ignores_null_and_duplicate_coordinates(table):
    runs = [(1, None, [1.0, None, 1.0], [0.0, -0.0, 3.0]), (2, None, [], [1.0])]
    grid_df = build_location_grid(
        table([(*run, None, None, None) for run in runs], RUNS_SCHEMA)
    )
    assert_same_rows(
        grid_df.select("run_id", "latitude", "longitude"),
        [(1, 1.0, 0.0), (1, 1.0, 3.0)],
    )


def test_requests_fall_back_to_defaults(table):
    runs = [
        (1, None, [41.35], [-3.0], None, None, [None]),
        (2, None, [0.0005], [1.0], "20200101", "", ["B", None, " A", "B"]),
    ]
    requests_df = build_request_manifest(
        table(runs, RUNS_SCHEMA), RequestDefaults(endpoint="https://x.example")
    )
    first, second = sorted(requests_df.collect())
    assert first.file_name == "PowerData_Lat_41.35_Lon_-3.0.json"
    assert first.url == (
        "https://x.example?parameters=T2M,PRECTOTCORR,RH2M,ALLSKY_SFC_SW_DWN&community=AG"
        "&longitude=-3.0&latitude=41.35&start=20150101&end=20251231&format=JSON"
    )
    assert second.url == (
        "https://x.example?parameters=B, A,B&community=AG"
        "&longitude=1.0&latitude=0.0005&start=20200101&end=&format=JSON"
    )


def test_request_is_pending_unless_valid_file_matches_run_and_name(table):
    runs_df = table(
        [(1, None, [1.0], [1.0, 2.0, 3.0, 4.0], None, None, None)], RUNS_SCHEMA
    )
    valid_body = document({}, (99, 99))
    files = [
        (1, "PowerData_Lat_1.0_Lon_1.0.json", valid_body),
        (1, "PowerData_Lat_1.0_Lon_2.0.json", None),
        (1, "PowerData_Lat_1.0_Lon_3.0 (1).json", valid_body),
        (2, "PowerData_Lat_1.0_Lon_4.0.json", valid_body),
    ]
    pending_df = find_pending_requests(
        runs_df, table(files, "run_id bigint, file_name string, body string")
    )
    expected = [(2.0, "unsound"), (3.0, "missing"), (4.0, "missing")]
    assert_same_rows(pending_df.select("longitude", "reason"), expected)


def test_nearby_gaps_and_fill_values_merge_into_one_backfill_request(table):
    missing_days = {3, 4, 12}
    fill_value_days = {0, 5, 8, 19}
    rain_by_day = {
        n: -999.0 if n in fill_value_days else 0.0
        for n in range(20)
        if n not in missing_days
    }
    panel_df = table(
        [(day(n), 1.0, 2.0, 9.0, mm, 50.0, 9.0) for n, mm in rain_by_day.items()],
        PANEL_SCHEMA,
    )
    requests = sorted(build_backfill_requests(panel_df, merge_days=3).collect())
    expected_ranges = [
        (day(0), day(8), 5),
        (day(12), day(12), 1),
        (day(19), day(19), 1),
    ]
    assert [row[2:5] for row in requests] == expected_ranges
    assert requests[0].url.endswith(
        "&latitude=1.0&start=20200101&end=20200109&format=JSON"
    )
