"""Tests comparing sketch-based and sampled estimates with exact results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from searoom.operators.episodes import sample_episodes_for_review
from searoom.operators.sketches import QUANTILES, estimate_vessels_between
from searoom.plans import audits, encounters, traffic
from searoom.sources.stored_table import StoredTable
from searoom.sources.tables import read_table
from tests.builders import at, make_df, great_circle_distance_m, collect_sorted_rows
from tests.comparison import run_reference_query

EPISODES_SCHEMA = (
    "mmsi_1 bigint, mmsi_2 bigint, start_ts timestamp_ntz, min_dist_m double"
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_vessels_are_estimated_from_stored_sketches(spark, data_dir, tmp_path):
    mmsis_by_area_day = defaultdict(list)
    areas = collect_sorted_rows(read_table(spark, data_dir, "watch_areas"))
    for point in run_reference_query("track_points", data_dir).to_pylist():
        for area, _, *centre, radius_nm in areas:
            dist_m = great_circle_distance_m(
                centre, (point["latitude"], point["longitude"])
            )
            if dist_m * 3440.065 / 6371000 <= radius_nm:
                mmsis_by_area_day[area, point["ts"].date()].append(point["mmsi"])

    def expected_vessel_count(area, last_day, n_days):
        days = (last_day - timedelta(offset) for offset in range(n_days))
        exact_count = len(
            {mmsi for day in days for mmsi in mmsis_by_area_day.get((area, day), [])}
        )
        return pytest.approx(exact_count, rel=0.02)

    estimates_df = traffic.approx_distinct_vessels(
        spark, data_dir, output_dir=str(tmp_path)
    )
    assert collect_sorted_rows(estimates_df) == [
        (
            *key,
            len(mmsis_by_area_day[key]),
            *(expected_vessel_count(*key, n_days) for n_days in (1, 7, 31)),
        )
        for key in sorted(mmsis_by_area_day)
    ]
    sketches_df = StoredTable(spark, str(tmp_path)).read()
    for area, estimate in collect_sorted_rows(
        estimate_vessels_between(sketches_df, date(2021, 12, 9), date(2021, 12, 12))
    ):
        assert estimate == expected_vessel_count(area, date(2021, 12, 12), 4)


def test_speed_quantiles_are_within_rank_tolerance(spark, data_dir):
    speeds_by_type = defaultdict(list)
    for step in run_reference_query("implied_speeds", data_dir).to_pylist():
        if step["prev_ts"] and step["prev_ts"] < step["ts"]:
            ship_type = "Undefined" if step["ship_type"] is None else step["ship_type"]
            speeds_by_type[ship_type].append(step["implied_speed_kn"])

    rows = audits.approx_speed_quantiles(spark, data_dir).collect()
    assert sorted(row.ship_type for row in rows) == sorted(speeds_by_type)
    for row in rows:
        speeds = speeds_by_type[row.ship_type]
        assert (row.n_steps, row.n_implausible) == (
            len(speeds),
            sum(speed > 45 for speed in speeds),
        )
        rank_tolerance = 1 + 0.0005 * len(speeds)
        for name, quantile in QUANTILES.items():
            assert (
                sum(speed < row[name] - 1e-6 for speed in speeds)
                <= quantile * len(speeds) + rank_tolerance
            )
            assert (
                sum(speed <= row[name] + 1e-6 for speed in speeds)
                >= quantile * len(speeds) - rank_tolerance
            )


def test_review_sample_is_subset_with_weights_summing_to_episode_count(
    spark, awkward_dir
):
    sample_df = encounters.episode_review_sample(spark, awkward_dir)
    episodes = run_reference_query("encounter_episodes", awkward_dir).select(
        sample_df.columns[:4]
    )
    sampled_rows = collect_sorted_rows(sample_df)
    assert {row[:4] for row in sampled_rows} <= {
        tuple(row.values()) for row in episodes.to_pylist()
    }
    assert sum(row[-1] for row in sampled_rows) == pytest.approx(episodes.num_rows)


def test_stratified_sample_is_uniform_per_band_and_independent_of_row_order(spark):
    distances = [50.0] * 3 + [150.0] * 30 + [150.1] * 1000
    episodes = [(1, 2, at(i), dist_m) for i, dist_m in enumerate(distances)]
    sampled_rows = collect_sorted_rows(
        sample_episodes_for_review(make_df(spark, episodes, EPISODES_SCHEMA))
    )
    assert Counter(row[-3:] for row in sampled_rows) == {
        ("very_close", 3, 1.0): 3,
        ("close", 30, 1.5): 20,
        ("passing", 1000, 50.0): 20,
    }
    assert 4 <= sum(row[2] > at(533) for row in sampled_rows) <= 16
    assert (
        collect_sorted_rows(
            sample_episodes_for_review(make_df(spark, episodes[::-1], EPISODES_SCHEMA))
        )
        == sampled_rows
    )
    assert (
        collect_sorted_rows(
            sample_episodes_for_review(
                make_df(spark, episodes, EPISODES_SCHEMA), seed=1
            )
        )
        != sampled_rows
    )


def test_relative_speeds_match_brute_force_pairwise_comparison(spark, data_dir):
    latest_reports = {}
    for row in run_reference_query("bucketed_positions", data_dir).to_pylist():
        if (
            5 <= row["sog"] <= 102.2
            and row["cog"] is not None
            and 0 <= row["cog"] < 360
        ):
            vessel_minute = row["mmsi"], row["time_bucket"]
            values = [
                row[name] for name in ("ts", "latitude", "longitude", "sog", "cog")
            ]
            latest_reports[vessel_minute] = max(
                latest_reports.get(vessel_minute, []),
                [*values, row["grid_lat"], row["grid_lon"]],
            )
    velocities_by_cell = defaultdict(list)
    for (mmsi, _), (*_, sog, cog, grid_lat, grid_lon) in latest_reports.items():
        velocities_by_cell[grid_lat, grid_lon].append(
            (mmsi, sog * np.exp(1j * np.radians(cog)))
        )

    rows = traffic.expected_pass_frequency(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(velocities_by_cell)
    for row in rows:
        mmsis, velocities = map(np.array, zip(*velocities_by_cell[row[:2]]))
        relative_kn = np.abs(velocities[:, None] - velocities)[mmsis[:, None] < mmsis]
        assert (row.vessel_minutes, row.n_pairs) == (len(mmsis), len(relative_kn))
        expected_mean_kn = (
            pytest.approx(relative_kn.mean(), rel=0.01, abs=0.25)
            if row.n_pairs
            else None
        )
        assert row.mean_relative_kn == expected_mean_kn
        area_m2 = 5559.745**2 * np.cos(np.radians((row.grid_lat + 0.5) * 0.05))
        swept_m2 = row.n_pairs * (row.mean_relative_kn or 0) * 1852 / 60 * 1000
        assert row.expected_passes == pytest.approx(swept_m2 / (44_640 * area_m2))
