"""Synthetic data builders and helpers for the tests."""

from __future__ import annotations

import csv
import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from pathlib import Path

import numpy as np

from fieldcast.schema import (
    ADVICE_COLUMNS,
    KEY,
    LABELS,
    PANEL_COLUMNS,
    VARIABLES,
    stage_schema,
)

NAN, INF = math.nan, math.inf
PANEL_SCHEMA = stage_schema(PANEL_COLUMNS)
ADVICE_SCHEMA = stage_schema(ADVICE_COLUMNS)
LABELED_SCHEMA = f"{stage_schema(KEY)}, a double, b double, {stage_schema(LABELS)}"
PREDICTIONS_SCHEMA = "label string, truth int, prob double"


def day(offset: int) -> date:
    """Return the date ``offset`` days after 1 January 2020."""
    return date(2020, 1, 1) + timedelta(offset)


def make_weather_rows(
    day_offsets: Iterable[int], latitude: float = 1.0, longitude: float = 2.0
) -> list[tuple]:
    """Generate panel rows with seasonal variation and random rainfall."""
    rng = random.Random(f"{latitude} {longitude}")
    rows = []
    for offset in day_offsets:
        season = -math.cos(2 * math.pi * offset / 365.25)
        irradiance, temperature = 14 + 9 * season + rng.uniform(
            -3, 3
        ), 12 + 11 * season + rng.uniform(-3, 3)
        rain = rng.expovariate(0.15) if rng.random() < 0.3 else 0.0
        measures = (
            round(value, 2)
            for value in (irradiance, rain, rng.uniform(40, 95), temperature)
        )
        rows.append((day(offset), latitude, longitude, *measures))
    return rows


def make_labeled_rows(
    n_locations: int = 6, n_years: int = 5, rows_per_year: int = 24
) -> list[tuple]:
    """Generate training rows labeled for planting by feature ``a`` and for irrigation by ``b``."""
    rng = random.Random(7)
    rows = []
    for location in range(n_locations):
        for offset in range(0, 365 * n_years, 365 // rows_per_year):
            a, b = rng.random(), rng.random()
            rows.append(
                (day(offset), float(location), 0.5, a, b, int(a > 0.8), int(b < 0.3))
            )
    return rows


def document(series: dict, coordinates: Sequence = (2.0, 1.0)) -> str:
    geometry = {"coordinates": coordinates}
    return json.dumps({"geometry": geometry, "properties": {"parameter": series}})


def write_weather_point_file(folder: Path, rows: Sequence[tuple]) -> None:
    """Write one location's panel rows to a point JSON file."""
    latitude, longitude = rows[0][1:3]
    series = {
        variable: {f"{row[0]:%Y%m%d}": row[3 + index] for row in rows}
        for index, variable in enumerate(VARIABLES)
    }
    folder.mkdir(parents=True, exist_ok=True)
    file_name = f"PowerData_Lat_{latitude}_Lon_{longitude}.json"
    (folder / file_name).write_text(document(series, (longitude, latitude)))


def read_csv_folder(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Return the shared header and the data rows of a folder's CSV files, in file name order."""
    headers, rows = set(), []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="") as csv_file:
            header, *data_rows = csv.reader(csv_file)
        headers.add(tuple(header))
        rows += data_rows
    (header,) = headers
    return list(header), rows


def pairwise_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs (ties count 0.5)."""
    labels = np.array(list(labels))
    scores = np.array(list(scores))
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(margins).mean() + 1) / 2)
