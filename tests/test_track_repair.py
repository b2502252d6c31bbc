"""Compare sequential track algorithms with pure-Python references that process whole tracks."""

from __future__ import annotations

import math
import random
from bisect import bisect
from collections import namedtuple
from itertools import groupby

import pytest
from pyspark.sql.functions import array, explode, expr, lit

from searoom.operators.simplification import simplified_tracks
from searoom.operators.track_repair import (
    assign_tracks,
    last_good_speed_filter,
    summarize_tracks,
)
from searoom.plans import tracks as queries
from searoom.plans.stages import PipelineStages
from searoom.primitives import chunks
from tests.builders import (
    CENTRE,
    A,
    B,
    C,
    at,
    make_df,
    great_circle_distance_m,
    destination_point,
    collect_sorted_rows,
)

Fix = namedtuple("Fix", "mmsi ts latitude longitude")
SMALL_CHUNK_SIZE = 40


@pytest.fixture(scope="module")
def long_tracks(spark):
    """Build multi-hour tracks with a shared MMSI, an initial outlier and a circular route."""
    rng = random.Random(3)
    fixes = []
    for second in sorted(rng.sample(range(4 * 3600), 400)):
        position = destination_point(
            rng.choice([CENTRE, CENTRE, (55.5, 14.0)]), 80, second * 4
        )
        fixes.append(
            (
                A,
                at(second),
                *destination_point(position, 0, rng.choice([0] * 20 + [9000])),
            )
        )
    fixes += [
        (B, at(second), 55.0 if second else 56.9, 14.0)
        for second in range(0, 14_000, 60)
    ]
    fixes += [
        (C, at(n * 30), *destination_point((51, 180), n * 2, 3000)) for n in range(400)
    ]
    return make_df(
        spark, fixes, "mmsi bigint, ts timestamp_ntz, latitude double, longitude double"
    )


@pytest.fixture(scope="module")
def awkward_points(spark, awkward_dir):
    return PipelineStages(spark, awkward_dir).points(through="longitude")


def group_by_vessel(points_df):
    fixes = map(Fix._make, collect_sorted_rows(points_df))
    return [list(track) for _, track in groupby(fixes, key=lambda fix: fix.mmsi)]


def elapsed_seconds(start, end):
    return (end.ts - start.ts).total_seconds()


def speed_knots(start, end):
    return (
        great_circle_distance_m(start[2:], end[2:])
        * 3440.065
        / 6371000
        / (elapsed_seconds(start, end) / 3600)
    )


def reference_filter_tracks(points_df):
    rows = []
    for last_valid_fix, *remaining_fixes in group_by_vessel(points_df):
        rows.append((*last_valid_fix, True, None, None))
        for fix in remaining_fixes:
            speed = speed_knots(last_valid_fix, fix)
            rows.append(
                (
                    *fix,
                    speed <= 45,
                    last_valid_fix.ts,
                    pytest.approx(speed, rel=1e-6, abs=1e-6),
                )
            )
            if speed <= 45:
                last_valid_fix = fix
    return rows


def reference_split_tracks(points_df):
    rows = []
    for fixes in group_by_vessel(points_df):
        tracks = []
        for fix in fixes:
            candidates = [
                t
                for t in tracks
                if elapsed_seconds(t[-1], fix) <= 1800 and speed_knots(t[-1], fix) <= 45
            ]
            if candidates:
                max(candidates, key=lambda track: track[-1].ts).append(fix)
            else:
                tracks.append([fix])
        for track_no, track in enumerate(tracks, start=1):
            mmsi, start_ts, *start_position = track[0]
            rows.append(
                (mmsi, track_no, start_ts, track[-1].ts, *start_position, len(track))
            )
    return rows


def enumerate_segments(points_df):
    for first_fix, *remaining_fixes in group_by_vessel(points_df):
        segments = [[first_fix]]
        for fix in remaining_fixes:
            if elapsed_seconds(segments[-1][-1], fix) > 1800:
                segments.append([])
            segments[-1].append(fix)
        yield from enumerate(segments, start=1)


def interpolation_error_m(fix, start, end):
    fraction = elapsed_seconds(start, fix) / elapsed_seconds(start, end)
    delta_lon = (end.longitude - start.longitude + 180) % 360 - 180
    delta_lat = end.latitude - start.latitude
    interpolated = (
        start.latitude + fraction * delta_lat,
        start.longitude + fraction * delta_lon,
    )
    return great_circle_distance_m(fix[2:], interpolated)


def reference_simplify_segment(segment):
    errors = [
        interpolation_error_m(fix, segment[0], segment[-1]) for fix in segment[1:-1]
    ]
    if max(errors, default=0) <= 50:
        return {segment[0], segment[-1]}
    split_index = errors.index(max(errors)) + 1
    return reference_simplify_segment(
        segment[: split_index + 1]
    ) | reference_simplify_segment(segment[split_index:])


def assert_valid_simplification(simplified_df, points_df, allowance=1.2):
    rows = collect_sorted_rows(simplified_df, *Fix._fields, "segment_no")
    expected, reference_count = [], 0
    simplified_fixes = {row[:-1] for row in rows}
    for segment_no, segment in enumerate_segments(points_df):
        retained = [fix for fix in segment if fix in simplified_fixes]
        assert (retained[0], retained[-1]) == (segment[0], segment[-1])
        for fix in set(segment) - simplified_fixes:
            next_index = bisect(retained, fix)
            assert (
                interpolation_error_m(
                    fix, retained[next_index - 1], retained[next_index]
                )
                <= 50
            )
        expected += [(*fix, segment_no) for fix in retained]
        reference_count += len(reference_simplify_segment(segment))
    assert rows == expected
    assert len(rows) <= allowance * reference_count


def test_speed_filter_matches_reference(spark, awkward_dir, awkward_points):
    filtered_df = queries.last_good_speed_filter(spark, awkward_dir)
    assert collect_sorted_rows(filtered_df) == reference_filter_tracks(awkward_points)


def test_speed_filter_carries_state_across_chunks(long_tracks):
    filtered_df = last_good_speed_filter(long_tracks, chunk_points=SMALL_CHUNK_SIZE)
    assert collect_sorted_rows(filtered_df) == reference_filter_tracks(long_tracks)


def test_track_split_matches_reference(spark, awkward_dir, awkward_points):
    split_df = queries.shared_mmsi_track_split(spark, awkward_dir)
    assert collect_sorted_rows(split_df) == reference_split_tracks(awkward_points)


def test_assigns_interleaved_tracks_across_chunks(long_tracks):
    split_df = summarize_tracks(
        assign_tracks(long_tracks, chunk_points=SMALL_CHUNK_SIZE)
    )
    assert collect_sorted_rows(split_df) == reference_split_tracks(long_tracks)


def test_simplification_error_is_within_50_metres(spark, awkward_dir, awkward_points):
    assert_valid_simplification(
        queries.simplified_tracks(spark, awkward_dir), awkward_points
    )


def test_simplification_error_bound_holds_across_chunks_and_antimeridian(long_tracks):
    assert_valid_simplification(
        simplified_tracks(long_tracks, chunk_points=SMALL_CHUNK_SIZE), long_tracks
    )


@pytest.mark.parametrize("bulge_m", [0, 80, 900])
def test_simplification_drops_redundant_chunk_endpoints(spark, bulge_m):
    """Cover a vessel stationary for six chunks, and curves too gradual to detect in one chunk."""
    fixes = [
        (
            A,
            at(n * 60),
            *destination_point(CENTRE, 0, bulge_m * math.sin(n / 359 * math.pi)),
        )
        for n in range(360)
    ]
    points_df = make_df(
        spark, fixes, "mmsi bigint, ts timestamp_ntz, latitude double, longitude double"
    )
    simplified_df = simplified_tracks(points_df, chunk_points=SMALL_CHUNK_SIZE)
    assert_valid_simplification(simplified_df, points_df, allowance=2 if bulge_m else 1)


def test_chunks_stay_intact_across_small_batches(
    long_tracks, small_batches, monkeypatch
):
    monkeypatch.setattr(chunks, "BATCH_POINTS", 20)
    mmsi_offsets = explode(array(*(lit(10 * i) for i in range(6))))
    fleet_df = long_tracks.withColumn("shift", mmsi_offsets).withColumn(
        "mmsi", expr("mmsi + shift")
    )
    assert collect_sorted_rows(
        last_good_speed_filter(fleet_df)
    ) == reference_filter_tracks(fleet_df.drop("shift"))
