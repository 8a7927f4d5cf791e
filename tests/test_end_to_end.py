import json

import pytest

from fieldcast import cli
from fieldcast.sources.stages import write_stage
from tests.builders import PANEL_SCHEMA, read_csv_folder, make_weather_rows


def test_cli_passes_paths_and_settings_to_job(table, tmp_path, capsys):
    input_path = str(tmp_path / "clean")
    write_stage(table(make_weather_rows(range(365)), PANEL_SCHEMA), input_path)
    cli.main(
        ["label-days", input_path, str(tmp_path / "labeled"), "--planting.gdd-max", "0"]
    )
    (positives,) = json.loads(capsys.readouterr().out)["positives"]
    assert positives["planting_window"] == 0 < positives["irrigation_flag"]


def test_cli_accepts_grid_coordinates(spark, tmp_path):
    cli.main(
        [
            "write-grid-requests",
            str(tmp_path / "requests"),
            "--grid.latitudes",
            "-1.5",
            "2",
        ]
    )
    header, lines = read_csv_folder(tmp_path / "requests")
    assert header == ["latitude", "longitude", "url", "file_name"] and len(lines) == 10
    assert lines[0][3] == "PowerData_Lat_-1.5_Lon_-87.0.json"


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert "positional arguments" in capsys.readouterr().out
