"""Boundary tests for the cleaning and candidate pair rules, using hand-built reports."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from searoom import Settings
from searoom.operators import cleaning, encounters
from searoom.operators.cases import build_summary_lines
from searoom.operators.episodes import encounter_episodes
from searoom.primitives.copies import expand_copies
from tests.builders import (
    A,
    B,
    C,
    D,
    at,
    make_encounter,
    north,
    raw,
    make_report,
    collect_sorted_rows,
    make_voyage,
)

JUMP = north(20_000)

# Case name -> (one vessel's reports, time offsets in seconds of the reports expected after cleaning).
CLEANING_CASES = {
    "repeats stay": ([make_report()] * 3, [0, 0, 0]),
    "unreadable time": ([make_report(ts_text="10/12/2021")], []),
    "last second of the month": (
        [make_report(second=1_857_599), make_report(second=1_857_600)],
        [1_857_599],
    ),
    "first second of the month": (
        [make_report(second=-820_801), make_report(second=-820_800)],
        [-820_800],
    ),
    "no speed": ([make_report(sog=None), make_report(sog=float("nan"))], []),
    "no course or name": (
        [make_report(cog=None, vessel_name=None, ship_type=None)],
        [0],
    ),
    "classes": (
        [
            make_report(type_of_mobile=mobile_type)
            for mobile_type in ("Class B", "AtoN", None)
        ],
        [0],
    ),
    "just inside the circle": ([make_report(place=north(92_590))], [0]),
    "just outside the circle": ([make_report(place=north(92_610))], []),
    "44.9 knots": (
        [make_report(), make_report(second=3600, place=north(44.9 * 1852))],
        [0, 3600],
    ),
    "45.1 knots": (
        [make_report(), make_report(second=3600, place=north(45.1 * 1852))],
        [0],
    ),
    "return from a jump": (
        [
            make_report(),
            make_report(A, 10, JUMP),
            make_report(A, 20),
            make_report(A, 30),
        ],
        [0, 30],
    ),
    "jump within a second": ([make_report(), make_report(place=JUMP)], [0, 0]),
    "copy of a jump": (
        [make_report(), make_report(A, 10, JUMP), make_report(A, 10, JUMP)],
        [0, 10],
    ),
    "jump from an excluded status": (
        [make_report(navigational_status=None), make_report(A, 10, JUMP)],
        [],
    ),
    "statuses": (
        [
            make_report(navigational_status=status)
            for status in ("Moored", None, "moored")
        ],
        [0],
    ),
    "mean speed on the limit": (
        [make_report(sog=0.4), make_report(second=1, sog=1.6)],
        [1],
    ),
    "repeats weigh on the mean": (
        [make_report(sog=0.4)] * 2 + [make_report(second=1, sog=1.6)],
        [],
    ),
    "row speed on the limit": ([make_report(sog=0.5), make_report(second=1)], [0, 1]),
    "keywords go by row": (
        [make_report(vessel_name="Sardinia"), make_report(second=1)],
        [1],
    ),
    "keyword in the type": ([make_report(ship_type="Pilot")], []),
}

# Case name -> (overrides for the second vessel in a baseline crossing, whether a candidate is expected).
PAIR_CASES = {
    "499 metres": ({"place": north(499)}, True),
    "501 metres": ({"place": north(501)}, False),
    "end of the minute": ({"second": 59}, True),
    "minute before": ({"second": -1}, False),
    "5 knots": ({"sog": 5.0}, True),
    "4.9 knots": ({"sog": 4.9}, False),
    "20 degrees across north": ({"cog": 340.0}, True),
    "19.9 degrees": ({"cog": 19.9}, False),
    "no course": ({"cog": None}, False),
}


def make_cases_df(spark, reports_by_case):
    """Combine all test cases into one DataFrame, storing the case name in `callsign`."""
    rows = [
        row | {"callsign": case}
        for case, reports in reports_by_case.items()
        for row in reports
    ]
    return raw(spark, rows)


def find_encounter_candidates(spark, reports):
    return encounters.find_candidates(cleaning.valid_reports(raw(spark, reports)))


@pytest.fixture(scope="module")
def cleaned(spark):
    cases_df = make_cases_df(
        spark, {case: reports for case, (reports, _) in CLEANING_CASES.items()}
    )
    cleaned_df = cleaning.clean_positions(cases_df, scope=["callsign"])
    return collect_sorted_rows(expand_copies(cleaned_df), "callsign", "ts")


@pytest.fixture(scope="module")
def paired(spark):
    crossing = {"place": north(100), "cog": 90.0}
    reports_by_case = {
        case: [make_report(A), make_report(B, **crossing | overrides)]
        for case, (overrides, _) in PAIR_CASES.items()
    }
    valid_df = cleaning.valid_reports(
        make_cases_df(spark, reports_by_case), keep=["callsign"]
    )
    candidates_df = encounters.find_candidates(valid_df, scope=["callsign"])
    return Counter(row.callsign for row in candidates_df.collect())


@pytest.mark.parametrize("case", CLEANING_CASES)
def test_cleaning_rule(cleaned, case):
    _, expected_seconds = CLEANING_CASES[case]
    assert [ts for name, ts in cleaned if name == case] == list(
        map(at, expected_seconds)
    )


@pytest.mark.parametrize("case", PAIR_CASES)
def test_pair_rule(paired, case):
    _, is_candidate = PAIR_CASES[case]
    assert paired[case] == int(is_candidate)


def test_only_mmsis_in_vessel_range_are_valid(spark):
    mmsis = [None, 0, 199_999_999, 200_000_000, 799_999_999, 800_000_000, 2_000_000_000]
    valid_df = cleaning.valid_reports(raw(spark, [make_report(mmsi) for mmsi in mmsis]))
    assert collect_sorted_rows(valid_df, "mmsi") == [(200_000_000,), (799_999_999,)]


def test_settings_allow_null_status_and_whole_word_keyword_matching(spark):
    lenient_settings = Settings(keep_null_status=True, whole_word_keywords=True)
    reports = [
        make_report(A, navigational_status=None),
        make_report(B, vessel_name="SARDINIA"),
        make_report(C, vessel_name="SAR 7"),
    ]
    assert collect_sorted_rows(
        cleaning.clean_positions(raw(spark, reports), lenient_settings), "mmsi"
    ) == [(A,), (B,)]


def test_candidate_uses_closest_pair_when_timestamps_tie(spark):
    (candidate,) = find_encounter_candidates(
        spark, make_encounter(A, B, 0, 300) + make_encounter(A, B, 0, 50) * 2
    ).collect()
    assert candidate.dist_m == pytest.approx(50, abs=0.1)


def test_top_encounters_breaks_distance_ties_by_mmsi_then_time(spark):
    reports = (
        make_encounter(C, D)
        + make_encounter(A, B, 600)
        + make_encounter(A, B, 300)
        + make_encounter(C, D, 900, 10)
    )
    top_df = encounters.top_encounters(find_encounter_candidates(spark, reports), 3)
    expected = [(1, C, at(900)), (2, A, at(300)), (3, A, at(600))]
    assert collect_sorted_rows(top_df, "rank_no", "mmsi_1", "time_1") == expected


def test_episode_ends_when_gap_exceeds_ten_minutes(spark):
    reports = (
        make_encounter(A, B)
        + make_encounter(A, B, 600, 20)
        + make_encounter(A, B, 1201)
    )
    episodes_df = encounter_episodes(find_encounter_candidates(spark, reports))
    expected = [(at(0), 2, at(600)), (at(1201), 1, at(1201))]
    assert (
        collect_sorted_rows(episodes_df, "start_ts", "n_candidates", "closest_ts")
        == expected
    )


def test_tracks_cover_exactly_ten_minutes_before_and_after_event(spark):
    reports = (
        make_voyage(A, [-601, -600, 600, 601])
        + make_voyage(B, [0])
        + make_voyage(C, [0])
    )
    event_df = encounters.closest_encounter(
        find_encounter_candidates(spark, make_encounter(A, B))
    )
    valid_df = cleaning.valid_reports(raw(spark, reports))
    tracks_df = encounters.extract_tracks(valid_df, event_df)
    assert collect_sorted_rows(
        encounters.extract_event_tracks(valid_df, event_df.first())
    ) == collect_sorted_rows(tracks_df)
    assert collect_sorted_rows(tracks_df, "mmsi", "ts") == [
        (A, at(-600)),
        (A, at(600)),
        (B, at(0)),
    ]


def test_summary_rounding_matches_python_float_formatting(spark):
    event_df = encounters.closest_encounter(
        find_encounter_candidates(spark, make_encounter(A, B, vessel_name=None))
    )
    overrides = {"event_lat": 55.2231845, "event_lon": -0.0000005001, "dist_m": 1234.25}
    lines_df = build_summary_lines(
        event_df.withColumns({name: lit(value) for name, value in overrides.items()})
    )
    assert [text for _, text in collect_sorted_rows(lines_df)] == [
        f"Vessel A MMSI: {A}",
        "Vessel A Name: None",
        f"Vessel B MMSI: {B}",
        "Vessel B Name: None",
        "Timestamp: 2021-12-10 12:00:00",
        f"Latitude: {55.2231845:.6f}",
        "Longitude: -0.000001",
        "Min distance: 1234.2 m",
    ]
