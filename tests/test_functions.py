"""Tests for column expressions and settings against independently computed values."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col, lit

from searoom import DEFAULTS, Settings
from searoom.functions import geo, rules, times
from searoom.functions.columns import first_failed_rule, parse_decimal
from tests.builders import make_df, great_circle_distance_m, destination_point

POINT_TYPE = "struct<latitude double, longitude double>"
POINT_PAIR_SCHEMA = f"a {POINT_TYPE}, b {POINT_TYPE}"


def evaluate(spark, column, schema, rows):
    """Evaluate a column expression for each row and return the values in input order."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value for (value,) in make_df(spark, tuples, schema).select(column).collect()
    ]


def assert_evaluates_to(spark, column, schema, expected):
    assert dict(zip(expected, evaluate(spark, column, schema, expected))) == expected


def test_distances(spark):
    metres_per_degree = 6371000 * math.pi / 180
    expected = {
        ((55.22326, 14.244362), (55.223108, 14.244368)): pytest.approx(16.905912257),
        ((0, 179.5), (0, -179.5)): pytest.approx(metres_per_degree),
        ((89.5, 0), (89.5, 180)): pytest.approx(metres_per_degree),
        ((12.3, 45.6), (-12.3, -134.4)): pytest.approx(180 * metres_per_degree),
        ((55, 14), (55, 14)): 0.0,
        ((None, 14), (55, 14)): None,
    }
    assert_evaluates_to(
        spark,
        geo.distance_m(geo.point("a"), geo.point("b")),
        POINT_PAIR_SCHEMA,
        expected,
    )


def test_destination_from_bearing_and_distance_matches_target(spark):
    a, b = geo.point("a"), geo.point("b")
    destination = geo.destination(a, geo.initial_bearing(a, b), geo.distance_m(a, b))
    pairs = [
        ((55, 14), (55.1, 13.9)),
        ((51, 179.9), (51, -179.9)),
        ((89.9, 0), (89.9, 170)),
    ]
    for actual, (_, expected) in zip(
        evaluate(spark, array(*destination), POINT_PAIR_SCHEMA, pairs), pairs
    ):
        assert great_circle_distance_m(actual, expected) < 0.001


def test_interpolation_takes_shortest_path_across_antimeridian(spark):
    interpolated = geo.interpolate(geo.point("a"), geo.point("b"), lit(0.75))
    assert_evaluates_to(
        spark,
        array(*interpolated),
        POINT_PAIR_SCHEMA,
        {((0, 179), (4, -179)): [3.0, -179.5]},
    )


def test_course_difference_returns_smallest_angle(spark):
    expected = {(350, 10): 20, (10, 350): 20, (0, 180): 180, (5, 5): 0, (None, 5): None}
    assert_evaluates_to(
        spark, geo.course_difference("a", "b"), "a double, b double", expected
    )


def test_grid_cell_width_is_uniform_across_zero(spark):
    cell = array(*geo.grid_cell(geo.point(), 0.05))
    expected = {(0.03, -0.03): [0, -1], (55.22326, 14.244362): [1104, 284]}
    assert_evaluates_to(spark, cell, "latitude double, longitude double", expected)


def test_parse_report_time_is_strict_and_returns_null_for_malformed_input(spark):
    malformed = [
        None,
        "",
        "29/02/2021 00:00:00",
        "13/12/2021 24:00:00",
        "13/12/2021 02:27:60",
    ]
    malformed += [
        "2021-12-13 02:27:18",
        "1/12/2021 02:27:18",
        "13/12/2021 02:27",
        "ø" * 19,
    ]
    malformed += [
        " 13/12/2021 02:27:18",
        "13/12/2021 02:27:18\n",
        "13/12/2021 02:27:18Z",
    ]
    expected = dict.fromkeys(malformed) | {
        "13/12/2021 02:27:18": datetime(2021, 12, 13, 2, 27, 18),
        "29/02/2020 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
    }
    assert_evaluates_to(spark, times.parse_report_time("text"), "text string", expected)


def test_time_bucket_counts_whole_minutes_since_epoch(spark):
    expected = {
        datetime(2021, 12, 13, 2, 27, 59): 27_322_707,
        datetime(2021, 12, 13, 2, 28): 27_322_708,
        datetime(1969, 12, 31, 23, 59, 59): -1,
    }
    assert_evaluates_to(
        spark, times.time_bucket("ts", 60), "ts timestamp_ntz", expected
    )


def test_timestamp_in_session_timezone_dst_gap_round_trips(spark):
    seconds = times.epoch_seconds(times.parse_result_time("text"))
    formatted = times.format_result_time(times.from_epoch_seconds(seconds))
    assert_evaluates_to(
        spark, formatted, "text string", {"2021-03-14 02:30:00": "2021-03-14 02:30:00"}
    )


def test_parse_decimal_accepts_only_finite_decimals(spark):
    expected = dict.fromkeys(
        ["55,5", "12f", "0x1p3", "NaN", "1e999", "", "Unknown", None]
    )
    expected |= {"-1.5": -1.5, ".5": 0.5, "3.": 3.0, "+1e2": 100.0}
    assert_evaluates_to(spark, parse_decimal("text"), "text string", expected)


def test_first_failed_rule_treats_null_as_failure(spark):
    failed_rule = first_failed_rule(
        {"positive": col("n") > 0, "even": col("n") % 2 == 0}
    )
    assert_evaluates_to(
        spark,
        failed_rule,
        "n int",
        {2: None, 1: "even", -1: "positive", None: "positive"},
    )


def test_keywords_match_as_substrings_or_whole_words(spark):
    matches = array(
        *(
            rules.matches_keywords(["TUG", "SAR"], whole_words)
            for whole_words in (False, True)
        )
    )
    expected = {
        ("tug-7", None): [True, True],
        (None, "SAR"): [True, True],
        ("PORTUGAL", "Cargo"): [True, False],
        ("ØSAR", None): [True, False],
        ("LISA", "RoRo"): [False, False],
        (None, None): [False, False],
    }
    assert_evaluates_to(
        spark, matches, "vessel_name string, ship_type string", expected
    )


@pytest.mark.parametrize(
    "centre", [(55.225, 14.245), (0, 0), (-85, 20), (89.5, 0), (50, 179.5)]
)
def test_bounding_box_contains_search_circle(centre):
    settings = Settings(center_lat=centre[0], center_lon=centre[1])
    (south, north), (west, east) = rules.search_bounding_box(settings)
    for course in range(360):
        latitude, longitude = destination_point(centre, course, 49.999 * 1852)
        assert south <= latitude <= north and west <= longitude <= east


def test_grid_cells_must_span_encounter_distance():
    rules.validate_grid_size(DEFAULTS)
    with pytest.raises(ValueError, match="grid_deg"):
        rules.validate_grid_size(Settings(grid_deg=0.005))


def test_settings_from_mapping_coerces_types():
    settings = Settings.from_mapping(
        {"period_end": "2022-02-01", "service_keywords": ["TUG"]}
    )
    assert settings == Settings(
        period_end=datetime(2022, 2, 1), service_keywords=("TUG",)
    )


@pytest.mark.parametrize(
    "values",
    [{"radius": 5}, {"radius_nm": 0}, {"center_lat": 91}, {"period_end": "2020-01-01"}],
)
def test_invalid_settings_raise_error_with_key_name(values):
    with pytest.raises(ValueError, match=next(iter(values))):
        Settings.from_mapping(values)
