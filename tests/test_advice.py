from fieldcast.operators import advice
from fieldcast.schema import IRRIGATION, LOCATION, PLANTING, RECOMMENDATIONS
from fieldcast.settings import Thresholds
from tests.builders import ADVICE_SCHEMA, NAN, day
from tests.sql_comparison import assert_same_rows


def make_planting_advice_row(day_offset, prob, recommendation=PLANTING.act):
    return (
        None if day_offset is None else day(day_offset),
        1.0,
        2.0,
        prob,
        0.1,
        recommendation,
        IRRIGATION.wait,
    )


def test_action_threshold_is_inclusive_and_not_met_by_missing_probabilities(table):
    scored_df = table(
        [
            make_planting_advice_row(0, 0.6),
            make_planting_advice_row(1, 0.59),
            make_planting_advice_row(2, None),
            make_planting_advice_row(3, NAN),
        ],
        ADVICE_SCHEMA,
    )
    recommendations_df = advice.recommend(scored_df).select(
        "planting_prob", "planting_recommendation"
    )
    assert_same_rows(
        recommendations_df,
        [(0.6, PLANTING.act), (0.59, "Hold"), (None, "Hold"), (None, "Hold")],
    )
    changed_df = advice.recompute_recommendations(
        scored_df, Thresholds(planting=0.5)
    ).filter("changed")
    expected = [(day(1), PLANTING.act, "No action")]
    assert_same_rows(changed_df.select("date", *RECOMMENDATIONS), expected)


def test_summary_counts_distinct_days_across_leap_year(table):
    rows = [make_planting_advice_row(offset, 0.7) for offset in range(-1, 367)] * 2 + [
        make_planting_advice_row(None, 0.9),
        make_planting_advice_row(5, NAN),
    ]
    summary_df = advice.planting_summary(table(rows, ADVICE_SCHEMA))
    assert_same_rows(summary_df, [(1.0, 2.0, day(-1), day(366), 368, 0.9)])


def test_summary_requires_exact_text_match_and_does_not_count_null_dates(table):
    # Simulate manual edits to the recommendation text.
    edited_rows = [
        make_planting_advice_row(0, 1.0, text)
        for text in (PLANTING.act.lower(), PLANTING.act + " ", "", None)
    ]
    summary_df = advice.action_summary(
        table([*edited_rows, make_planting_advice_row(None, NAN)], ADVICE_SCHEMA)
    )
    assert_same_rows(summary_df, [("planting", 1.0, 2.0, None, None, 0, None)])


def test_streaks_span_year_boundary_and_end_on_day_without_action(table):
    rows = [
        make_planting_advice_row(-1, 0.7),
        make_planting_advice_row(0, NAN),
        make_planting_advice_row(0, 0.1, "Hold"),
        make_planting_advice_row(1, 0.9, "Hold"),
        make_planting_advice_row(2, None),
    ]
    streaks_df = advice.find_action_streaks(
        table([*rows, *rows, make_planting_advice_row(None, 1.0)], ADVICE_SCHEMA)
    )
    expected = [(day(-1), day(0), 2, 0.7), (day(2), day(2), 1, None)]
    assert_same_rows(streaks_df.drop("kind", *LOCATION), expected)
