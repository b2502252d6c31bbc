"""Tests for encounter analyses using synthetic scenarios with known outcomes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import array_join, collect_list, sort_array

from searoom.operators import approaches, collisions, episodes
from searoom.operators.cleaning import valid_reports
from searoom.operators.encounters import find_candidates
from searoom.plans import encounters
from searoom.sources.scratch import materialize
from tests.builders import (
    CENTRE,
    A,
    B,
    C,
    at,
    destination_point,
    raw,
    collect_sorted_rows,
    make_voyage,
)

# Time in seconds at which vessel A, sailing north at 10 knots, passes the centre in each scenario.
HEAD_ON, CROSSING, OVERTAKING, COLLISION = MEETINGS = (0, 36_000, 72_000, 108_000)
METRES_PER_S = 10 * 1852 / 3600


def make_passing_voyage(
    mmsi, pass_time_s, first=-700, last=700, through=CENTRE, **kwargs
):
    return make_voyage(
        mmsi,
        range(pass_time_s + first, pass_time_s + last + 1, 10),
        through,
        pass_time_s,
        **kwargs,
    )


def group_by_encounter(df, *columns):
    """Collect the given columns as sorted tuples, grouped by the scenario nearest in time."""
    rows_by_scenario = {}
    for start_ts, *values in collect_sorted_rows(df, "start_ts", *columns):
        scenario = min(
            MEETINGS, key=lambda pass_time_s: abs(at(pass_time_s) - start_ts)
        )
        rows_by_scenario.setdefault(scenario, []).append(tuple(values))
    return rows_by_scenario


@pytest.fixture(scope="module")
def valid(spark):
    reports = [
        row
        for pass_time_s in MEETINGS[:3]
        for row in make_passing_voyage(A, pass_time_s)
    ]
    turning_point = destination_point(CENTRE, 0, 50 * METRES_PER_S)
    reports += make_passing_voyage(B, HEAD_ON, last=-60, cog=180.0)
    reports += make_passing_voyage(
        B, HEAD_ON - 50, first=0, through=turning_point, cog=220.0
    )
    reports += make_passing_voyage(B, CROSSING + 40, cog=270.0)
    reports += make_passing_voyage(B, OVERTAKING, cog=20.0, sog=20.0)
    reports += make_passing_voyage(A, COLLISION, last=0) + make_passing_voyage(
        B, COLLISION, last=0, cog=90.0
    )
    reports += make_passing_voyage(B, COLLISION, first=10, cog=90.0, sog=1.0)
    reports += make_passing_voyage(C, COLLISION + 3000, vessel_name="RESCUE 1")
    return materialize(valid_reports(raw(spark, reports)))


@pytest.fixture(scope="module")
def found(valid):
    return materialize(episodes.encounter_episodes(find_candidates(valid)))


def test_give_way_roles_follow_steering_rules(found, valid):
    assessment_df = collisions.give_way_assessment(found, valid)
    assert group_by_encounter(assessment_df, "mmsi", "situation", "role", "action") == {
        HEAD_ON: [
            (A, "head_on", "give_way", "held_on"),
            (B, "head_on", "give_way", "turned_to_starboard"),
        ],
        CROSSING: [
            (A, "crossing", "give_way", "held_on"),
            (B, "crossing", "stand_on", "held_on"),
        ],
        OVERTAKING: [
            (A, "overtaking", "stand_on", "held_on"),
            (B, "overtaking", "give_way", "held_on"),
        ],
        COLLISION: [
            (A, "crossing", "stand_on", "held_on"),
            (B, "crossing", "give_way", "held_on"),
        ],
    }


def test_every_crossing_and_overtaking_has_one_vessel_in_each_role(
    spark, large_sample_dir
):
    assessment_df = encounters.give_way_assessment(spark, large_sample_dir)
    roles = array_join(sort_array(collect_list("role")), " ").alias("roles")
    episode_roles_df = assessment_df.groupBy(*episodes.EPISODE_KEY, "situation").agg(
        roles
    )
    assert collect_sorted_rows(
        episode_roles_df.filter("situation != 'unknown'")
        .select("situation", "roles")
        .distinct()
    ) == [
        ("crossing", "give_way stand_on"),
        ("head_on", "give_way give_way"),
        ("overtaking", "give_way stand_on"),
        ("passing", "none none"),
    ]


def test_same_position_40_seconds_apart_has_nonzero_separation(found, valid):
    expected_dist_m = pytest.approx(20 * METRES_PER_S * math.sqrt(2), abs=0.5)
    aligned_df = episodes.time_aligned_separation(found, valid)
    separations = group_by_encounter(
        aligned_df, "reported_dist_m", "aligned_ts", "aligned_dist_m"
    )
    assert separations[CROSSING] == [(0.0, at(CROSSING + 20), expected_dist_m)]

    cpa_df = approaches.closest_point_of_approach(valid).withColumnRenamed(
        "ts", "start_ts"
    )
    cpa_warnings = group_by_encounter(cpa_df, "tcpa_s", "cpa_m")[CROSSING]
    assert cpa_warnings == [
        (pytest.approx(tcpa_s, abs=0.1), expected_dist_m)
        for tcpa_s in (210, 150, 90, 30)
    ]


def test_only_collision_scenario_has_multiple_indicators(found, valid):
    suspects_df = collisions.collision_suspects(found, valid)
    indicators = group_by_encounter(
        suspects_df, "touched", "slowed", "fell_silent", "attended", "n_signs"
    )
    assert indicators == {COLLISION: [(True, True, True, True, 4)]}
