"""Tests for lane detection, anomalous tracks and smoothing on synthetic traffic with known ground truth."""

from __future__ import annotations

import math
import random
from statistics import NormalDist, mean, median

import pytest
from pyspark.sql.functions import bool_and, col, count

from searoom.models import lanes, smoothing
from searoom.models.kalman import NoiseModel
from searoom.operators.track_repair import assign_tracks
from tests.builders import (
    CENTRE,
    A,
    at,
    great_circle_distance_m,
    destination_point,
    make_track_points,
    make_report,
    collect_sorted_rows,
    make_voyage,
)

HALF_PASSAGE_S = 7200
MIDNIGHT = 43_200


def make_lane_traffic(first_mmsi, course, midpoint, n_vessels=20, cross_track_sd_m=400):
    """Generate parallel 40-nautical-mile voyages, normally distributed about a line through `midpoint`."""
    rng = random.Random(first_mmsi)
    reports = []
    for mmsi in range(first_mmsi, first_mmsi + n_vessels):
        offset_position = destination_point(
            midpoint, course + 90, rng.gauss(0, cross_track_sd_m)
        )
        times = range(-HALF_PASSAGE_S + rng.randrange(120), HALF_PASSAGE_S, 120)
        reports += make_voyage(mmsi, times, offset_position, cog=course)
    return reports


def test_lane_network_recovers_routes_and_crossings(spark):
    crossing = (10.0, 179.9)
    routes = {
        90.0: crossing,
        0.0: crossing,
        270.0: destination_point(crossing, 0, 60_000),
    }
    reports = make_voyage(
        A, range(0, 9000, 5), destination_point(crossing, 45, 20_000), cog=135.0
    )
    for index, (course, midpoint) in enumerate(routes.items(), start=1):
        reports += make_lane_traffic(A + 100 * index, course, midpoint)
    legs = lanes.build_lane_network(make_track_points(spark, reports)).collect()

    assert len({leg.lane_id for leg in legs}) == len(routes)
    for course, midpoint in routes.items():
        route_legs = [leg for leg in legs if round(leg.course) % 360 == course]
        centreline = [
            destination_point(midpoint, course, distance_m)
            for distance_m in range(-40_000, 40_000, 100)
        ]
        assert 32 < sum(leg.length_nm for leg in route_legs) < 42
        assert median(leg.n_passages for leg in route_legs) == pytest.approx(
            20, rel=0.25
        )
        assert median(leg.width_m for leg in route_legs) == pytest.approx(
            4 * 400, rel=0.4
        )
        for leg in route_legs:
            assert (
                min(
                    great_circle_distance_m((leg.from_lat, leg.from_lon), position)
                    for position in centreline
                )
                < 400
            )
    junctions = [leg for leg in legs if leg.junction]
    assert [leg.junction for leg in junctions] == ["crossing"] * 2
    assert all(
        great_circle_distance_m((leg.from_lat, leg.from_lon), crossing) < 8000
        for leg in junctions
    )


@pytest.mark.parametrize("width_m", [1600, 10_000])
def test_detects_single_lane_with_expected_width(spark, width_m):
    reports = []
    for index in range(60):
        offset_position = destination_point(
            CENTRE, 0, NormalDist(0, width_m / 4).inv_cdf((index + 0.5) / 60)
        )
        times = range(index * 2 - HALF_PASSAGE_S, HALF_PASSAGE_S, 120)
        reports += make_voyage(A + index, times, offset_position, cog=90.0)
    legs = lanes.build_lane_network(make_track_points(spark, reports)).collect()
    assert len({leg.lane_id for leg in legs}) == 1
    assert median(leg.width_m for leg in legs) == pytest.approx(width_m, rel=0.2)


@pytest.mark.parametrize(("junction", "before"), [("merge", True), ("split", False)])
def test_detects_merge_and_split_junctions_at_branch_point(spark, junction, before):
    branch_reports = [
        row
        for row in make_lane_traffic(A + 100, 60.0, CENTRE)
        if (row["latitude"] < CENTRE[0]) == before
    ]
    legs = lanes.build_lane_network(
        make_track_points(spark, make_lane_traffic(A, 90.0, CENTRE) + branch_reports)
    ).collect()
    assert len({leg.lane_id for leg in legs}) == 2
    (leg,) = (leg for leg in legs if leg.junction)
    assert (
        leg.junction == junction
        and great_circle_distance_m((leg.from_lat, leg.from_lon), CENTRE) < 10_000
    )


def test_smoothing_recovers_turning_track_despite_noise_outliers_and_stale_positions(
    spark,
):
    rng = random.Random(5)
    radius_m = 8000
    speed_mps = 10 * 1852 / 3600
    true_positions = {}
    reports = []
    outlier_timestamps = []
    for index, second in enumerate(range(MIDNIGHT - 3000, MIDNIGHT + 3000, 12)):
        second += rng.randrange(6)
        angle = math.degrees((second - MIDNIGHT) * speed_mps / radius_m)
        true_positions[at(second)] = destination_point((20, 180), angle, radius_m)
        position = destination_point(
            destination_point(true_positions[at(second)], 0, rng.gauss(0, 8)),
            90,
            rng.gauss(0, 8),
        )
        if index % 50 == 20:
            previous_position = reports[-1]["latitude"], reports[-1]["longitude"]
            position = rng.choice(
                [
                    previous_position,
                    destination_point(position, 10, 9000),
                    destination_point(position, 180, 120),
                ]
            )
            outlier_timestamps.append(at(second))
        motion = {"sog": rng.gauss(10, 0.2), "cog": rng.gauss(angle + 90, 1) % 360}
        reports.append(make_report(A, second, position, **motion))

    tracks_df = assign_tracks(make_track_points(spark, reports))
    noise = smoothing.estimate_noise(tracks_df)
    rows = sorted(smoothing.smooth_tracks(tracks_df, noise).collect())
    errors = [
        great_circle_distance_m((row.latitude, row.longitude), true_positions[row.ts])
        for row in rows
    ]
    assert noise.position_m == pytest.approx(8, rel=0.2)
    assert [row.ts for row in rows] == list(true_positions)
    assert [row.ts for row in rows if not row.position_used] == outlier_timestamps
    assert mean(errors) < 5 and max(errors) < 20
    assert (
        mean(error < 2.45 * row.position_sd_m for error, row in zip(errors, rows))
        > 0.85
    )
    assert mean(abs(row.sog - 10) for row in rows) < 0.1


def test_vessels_sharing_mmsi_get_separate_tracks(spark):
    reports = make_voyage(A, range(0, 9000, 20)) + make_voyage(
        A, range(10, 9000, 20), (54.0, 12.0), cog=90.0
    )
    smoothed_df = smoothing.smooth_tracks(
        assign_tracks(make_track_points(spark, reports)), NoiseModel()
    )
    track_stats_df = smoothed_df.groupBy("track_no").agg(
        count("*"), bool_and(col("latitude") > 55)
    )
    assert collect_sorted_rows(track_stats_df) == [(1, 450, True), (2, 450, False)]


def test_time_sliced_smoothing_matches_unsliced_within_one_metre(spark, monkeypatch):
    rng = random.Random(2)
    reports = make_voyage(A, range(0, 15_000, 30))
    for row in reports:
        row["latitude"] += rng.gauss(0, 8) / 111_000
    tracks_df = assign_tracks(make_track_points(spark, reports))
    sliced_rows = collect_sorted_rows(
        smoothing.smooth_tracks(tracks_df, NoiseModel()), "ts", "latitude", "longitude"
    )
    monkeypatch.setattr(smoothing, "SLICE_S", 10**10)
    unsliced_rows = collect_sorted_rows(
        smoothing.smooth_tracks(tracks_df, NoiseModel()), "ts", "latitude", "longitude"
    )
    assert (
        max(
            great_circle_distance_m(a[1:], b[1:])
            for a, b in zip(sliced_rows, unsliced_rows, strict=True)
        )
        < 1
    )
