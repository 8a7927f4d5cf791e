import pytest
from pyspark.sql.functions import lit

from fieldcast.operators import features
from tests.builders import NAN, PANEL_SCHEMA, day, make_weather_rows


def column(df, name):
    return [row[name] for row in df.orderBy("date").collect()]


def make_panel_rows(day_offsets, values):
    return [
        (day(n), 1.0, 2.0, 10.0, value, 50.0, value)
        for n, value in zip(day_offsets, values)
    ]


def test_row_windows_span_date_gaps_and_calendar_windows_do_not(table):
    panel_df = table(make_panel_rows([0, 1, 7, 8], [1.0, 2.0, 4.0, 8.0]), PANEL_SCHEMA)
    assert column(features.add_agro_features(panel_df), "rain_3d_sum") == [1, 3, 7, 14]
    assert column(features.add_weather_features(panel_df), "prectotcorr_7d_sum") == [
        1,
        3,
        7,
        15,
    ]
    assert column(features.add_calendar_features(panel_df), "prectotcorr_7d_sum") == [
        1,
        3,
        6,
        12,
    ]


def test_cumulative_gdd_skips_missing_values_and_resets_each_year(table):
    panel_df = table(
        make_panel_rows([-4, -3, -2, -1, 0], [11.0, None, NAN, 12.0, 15.0]),
        PANEL_SCHEMA,
    )
    assert column(features.add_weather_features(panel_df), "cumulative_gdd") == [
        1,
        None,
        None,
        3,
        5,
    ]


def test_existing_features_are_preserved_but_cumulative_gdd_is_recomputed(table):
    existing_features = {
        "t2m_7d_avg_recalc": 7.0,
        "rain_3d_sum": 8.0,
        "gdd": 2.0,
        "cumulative_gdd_year": 99.0,
    }
    panel_df = table(make_panel_rows([0, 1], [30.0, 30.0]), PANEL_SCHEMA)
    input_df = panel_df.withColumns(
        {name: lit(value) for name, value in existing_features.items()}
    )
    result_df = features.ensure_features(input_df)
    assert column(result_df, "t2m_7d_avg") == [7, 7]
    assert column(result_df, "rain_3d_sum") == [8, 8]
    assert (
        column(result_df, "cumulative_gdd_year")
        == column(result_df, "cumulative_gdd")
        == [2, 4]
    )
    assert column(result_df, "et0_7d_sum") == [0, 0]
    with_et0_df = features.ensure_features(input_df.withColumn("et0_mm", lit(1.5)))
    assert column(with_et0_df, "et0_7d_sum") == [1.5, 3]


@pytest.fixture
def clean_path(table, tmp_path):
    path = str(tmp_path / "clean.parquet")
    table(
        make_weather_rows(range(500), 10.0) + make_weather_rows(range(300), 9.0),
        PANEL_SCHEMA,
    ).write.parquet(path)
    return path
