import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col
from fieldcast.functions.dates import parse_date, parse_day_key
from fieldcast.functions.numbers import (
    double_to_sortable_long,
    parse_decimal,
    format_decimal,
)
from fieldcast.functions.scores import (
    meets_threshold,
    bucketize_score,
    count_thresholds_met,
)
from tests.builders import INF, NAN


@pytest.fixture
def evaluate(table):
    """Return a helper that loads values into column ``x`` and evaluates an expression on them."""

    def evaluate_expression(expression, values, dtype="string"):
        return [
            row[0]
            for row in table(zip(values), f"x {dtype}").select(expression).collect()
        ]

    return evaluate_expression


def test_parse_date_accepts_both_formats_and_surrounding_whitespace(evaluate):
    texts = [
        "2015-01-05",
        "2015-1-5",
        "20150105",
        "\t20150105\t",
        "\u00a02015-01-5\u3000\n",
    ]
    assert evaluate(parse_date("x"), texts) == [date(2015, 1, 5)] * len(texts)


def test_parse_date_returns_null_for_invalid_dates(evaluate):
    # Synthetic invalid dates.
    texts = [
        None,
        "",
        "20150230",
        "2015-13-01",
        "2015/01/05",
        "2015-01-05 00:00:00",
        "2015-01",
    ]
    texts += [
        "201501051",
        "150105",
        "20150105.0",
        "２０１５０１０５",
        "2015-0105",
        "2015-001-05",
    ]
    texts += [
        "1677-12-31",
        "22620101",
        "0015-01-05",
        "2015-01-05 ok",
        "2015 0105",
        "1420416000",
    ]
    texts += [
        "2015-01-5T",
        "2015-01-T5",
        "2015-01- 5",
        "2015- 1-05",
        "+015-01-05",
        "20x5-01-05",
    ]
    assert evaluate(parse_date("x"), texts) == [None] * len(texts)


def test_parse_day_key_matches_python_dates_in_supported_range(evaluate):
    def expected_date(year, month, day):
        try:
            return date(year, month, day) if 1678 <= year <= 2261 else None
        except ValueError:
            return None

    years = (0, 1677, 1678, 1900, 2000, 2023, 2024, 2261, 2262)
    date_parts = [
        (year, month, day) for year in years for month in range(14) for day in range(33)
    ]
    keys = [f"{year:04d}{month:02d}{day:02d}" for year, month, day in date_parts]
    assert evaluate(parse_day_key("x"), keys) == [
        expected_date(*parts) for parts in date_parts
    ]


def test_parse_day_key_requires_exactly_eight_ascii_digits(evaluate):
    # Synthetic malformed day keys.
    keys = [
        None,
        "",
        "ANN",
        " 20150105",
        "020150105",
        "+20150105",
        "-2015010",
        "2015-1-5",
    ]
    keys += ["20150105\n", "2.015e07", "２０１５０１０５"]
    assert evaluate(parse_day_key("x"), keys) == [None] * len(keys)


def test_format_decimal_returns_shortest_round_trip_representation(evaluate):
    rng = random.Random(1)
    values = [
        -3.0,
        41.35,
        0.0,
        0.001,
        0.0005,
        -1.25e-7,
        1e7,
        -123456789.5,
        2.5e10,
        0.1 + 0.2,
    ]
    values += [2.0**exponent for exponent in range(-60, 60)]
    values += [round(rng.uniform(-180, 180), rng.randrange(16)) for _ in range(2000)]
    values += [round(rng.uniform(1e-6, 1e-3), rng.randrange(6, 14)) for _ in range(500)]
    expected = [np.format_float_positional(value + 0.0, trim="0") for value in values]
    assert evaluate(format_decimal("x"), values, "double") == expected


def test_sortable_long_matches_signed_ieee754_magnitude_bits(evaluate):
    powers = 2.0 ** np.arange(-1074, 1024)
    magnitudes = np.concatenate(
        [powers, np.nextafter(powers, 0), np.nextafter(powers, INF)]
    )
    magnitudes = np.concatenate([magnitudes, powers * 1.4142, powers * (2 - 2**-52)])
    bits = magnitudes.view(np.int64)
    assert evaluate(
        double_to_sortable_long("x"), [*magnitudes, *-magnitudes], "double"
    ) == [*bits, *-bits]


def test_only_decimal_numbers_are_parsed(evaluate):
    valid_cases = {
        "1": 1.0,
        "-999": -999.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1.5e2": 150.0,
        "1E-1": 0.1,
    }
    invalid_cases = dict.fromkeys(
        ["", "NaN", "inf", "Infinity", "1d", "0x1p3", " 1", "1e", ".", None]
    )
    cases = valid_cases | invalid_cases
    assert evaluate(parse_decimal(col("x")), cases) == list(cases.values())


def test_missing_probabilities_never_meet_thresholds(evaluate):
    probs = [0.6, 0.59, 0.2, 1.0, None, NAN]
    assert evaluate(meets_threshold("x", 0.6), probs, "double") == [
        True,
        False,
        False,
        True,
        False,
        False,
    ]
    assert evaluate(count_thresholds_met("x", [0.3, 0.6, INF]), probs, "double") == [
        2,
        1,
        0,
        2,
        0,
        0,
    ]


def test_bucketize_score_preserves_order(evaluate):
    scores = sorted(
        [0.0, 5e-324, 1e-310, 1e-30, 1 - 2**-53, 1.0, *np.linspace(0, 1, 999).tolist()]
    )
    buckets = evaluate(bucketize_score(col("x")), scores, "double")
    assert buckets == sorted(buckets)
    assert buckets[-1] - buckets[0] < 100_000
