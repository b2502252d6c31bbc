"""Test primitives against brute-force results, with lowered thresholds to exercise skew handling."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from itertools import accumulate, groupby, pairwise, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, sha2, spark_partition_id

from searoom.functions.geo import point
from searoom.primitives import joins, ranks, sequences
from searoom.primitives.components import connected_components
from searoom.primitives.copies import (
    deduplicate_with_counts,
    expand_copies,
    deduplicate_within_batches,
)
from searoom.primitives.proximity import find_close_pairs, join_candidate_circles
from searoom.session import temporary_options
from tests.builders import (
    at,
    make_df,
    great_circle_distance_m,
    destination_point,
    collect_sorted_rows,
)

EDGE_CASE_LOCATIONS = [(55.2, 14.2), (0, 0), (-30, 180), (90, 0), (-89.995, 77)]
FIXES_SCHEMA = "mmsi bigint, ts timestamp_ntz, latitude double, longitude double"


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def low_limits(monkeypatch):
    """Lower the join thresholds so that any key with more than a few rows counts as skewed."""
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", 5)
    monkeypatch.setattr(joins, "BLOCK_ROWS", 4)


@pytest.fixture
def moments(chance):
    """Return sorted, distinct (mmsi, second) pairs clustered around midnight, with multi-day gaps."""
    midnights = [43_200 + day * 86_400 for day in (0, 1, 9)]
    bursts = {
        (1, chance.choice(midnights) + chance.randint(-9000, 9000)) for _ in range(150)
    }
    return sorted(
        bursts | {(2, 5), (3, 0), (3, 600), (3, 1201), (3, 43_199), (3, 43_200)}
    )


def make_timeline_df(spark, events):
    rows = [(mmsi, at(second), second) for mmsi, second in events]
    return make_df(spark, rows, "mmsi bigint, ts timestamp_ntz, n int")


def get_largest_partition_share(df):
    sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def test_expand_copies_restores_duplicates_across_partitions(spark):
    rows = [(1, "a")] * 1000 + [(None, None)] * 10 + [(2, None)] * 11 + [(3, "b")]
    df = make_df(spark, rows, "n int, text string")
    restored_df = expand_copies(deduplicate_with_counts(df), block=10)
    assert collect_sorted_rows(restored_df) == collect_sorted_rows(df)
    assert get_largest_partition_share(restored_df) < 0.3


def test_batch_deduplication_keeps_distinct_rows_and_drops_most_duplicates(spark):
    rows = [(at(0), 1.5), (at(0), None), (None, None)]
    deduplicated = collect_sorted_rows(
        deduplicate_within_batches(
            make_df(spark, rows * 500, "ts timestamp_ntz, x double")
        )
    )
    assert set(deduplicated) == set(rows)
    assert len(deduplicated) < 30


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_with_and_without_broadcast(
    spark, monkeypatch, how
):
    rows = [(1, n) for n in range(200)] + [(2, 0), (2, 0), (3, 0), (None, 0)]
    df = make_df(spark, rows, "key int, n int")
    lookup_df = make_df(
        spark, [(1, "a"), (2, "b"), (2, "c"), (None, "d")], "key int, text string"
    )
    expected = collect_sorted_rows(df.join(lookup_df, "key", how))
    assert (
        collect_sorted_rows(joins.lookup_join(df, lookup_df, ["key"], how)) == expected
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
    assert (
        collect_sorted_rows(joins.lookup_join(df, lookup_df, ["key"], how)) == expected
    )


@pytest.mark.parametrize("payload", ["repeat('x', 3000)", "array_repeat(id, 500)"])
def test_lookup_join_skips_broadcast_above_byte_limit(
    spark, monkeypatch, capsys, payload
):
    df = spark.range(50)
    lookup_df = spark.range(10).selectExpr("id", f"{payload} AS wide")
    expected = collect_sorted_rows(joins.lookup_join(df, lookup_df, ["id"]))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 20_000)
    joined_df = joins.lookup_join(df, lookup_df, ["id"])
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_sorted_rows(joined_df) == expected


@pytest.mark.parametrize("flood", ["7", "null"])
def test_large_lookup_join_salts_only_skewed_keys(
    spark, monkeypatch, low_limits, flood
):
    df = spark.range(6000).selectExpr(f"if(id < 2000, id, {flood}) AS key", "id")
    lookup_df = spark.range(0, 2000, 7).selectExpr("id AS key", "-id AS found")
    assert [row._key.key for row in joins._find_skewed_keys(df, ["key"]).collect()] in (
        [7],
        [None],
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    for how in ("inner", "left_semi", "left_anti", "left"):
        joined_df = joins.lookup_join(df, lookup_df, ["key"], how)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            df.join(lookup_df, "key", how)
        )
    # AQE would otherwise coalesce these small partitions into a single task.
    with temporary_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert get_largest_partition_share(joined_df) < 0.3


def test_many_to_many_join_handles_left_only_skew(spark, low_limits):
    left_df = make_df(spark, [(0, x % 50) for x in range(400)], "key int, x int")
    pairs_df = joins.many_to_many_join(
        left_df, make_df(spark, [(0, 1), (0, 2)], "key int, y int"), ["key"]
    )
    assert collect_sorted_rows(pairs_df, "x", "y") == sorted(
        (x % 50, y) for x in range(400) for y in (1, 2)
    )
    assert get_largest_partition_share(pairs_df) < 0.4


@pytest.mark.parametrize("ascending", [None, ("x", "y")])
def test_many_to_many_join_distributes_skewed_key_without_losing_pairs(
    spark, chance, low_limits, ascending
):
    rows = [(0, chance.choice([5, chance.randrange(40)])) for _ in range(160)]
    rows += [(key, value) for key in (1, 2, None) for value in (1, 2, 2)]
    left_df, right_df = (make_df(spark, rows, f"key int, {name} int") for name in "xy")
    pairs_df = joins.many_to_many_join(left_df, right_df, ["key"], ascending)
    assert collect_sorted_rows(pairs_df, "key", "x", "y") == sorted(
        (left_key, x, y)
        for (left_key, x), (right_key, y) in product(rows, rows)
        if left_key is not None and left_key == right_key and (x < y or not ascending)
    )
    assert get_largest_partition_share(pairs_df) < 0.4


@pytest.mark.parametrize("tolerance_s", [None, 45])
@pytest.mark.parametrize("crowded", [False, True])
def test_find_close_pairs_matches_brute_force(
    spark, request, chance, crowded, tolerance_s
):
    if crowded:
        request.getfixturevalue("low_limits")
    fixes = [
        (
            chance.randrange(8),
            chance.randrange(150),
            destination_point(origin, course, chance.uniform(0, 1200)),
        )
        for origin in EDGE_CASE_LOCATIONS
        for course in range(0, 360, 3)
    ]

    def is_close_pair(a, b):
        times_match = (
            abs(a[1] - b[1]) <= tolerance_s if tolerance_s else a[1] // 60 == b[1] // 60
        )
        return (
            a[0] < b[0] and times_match and great_circle_distance_m(a[2], b[2]) <= 500
        )

    rows = [
        (mmsi, at(second), *position, n)
        for n, (mmsi, second, position) in enumerate(fixes)
    ]
    pairs_df = find_close_pairs(
        make_df(spark, rows, f"{FIXES_SCHEMA}, n int"),
        500.0,
        60,
        tolerance_s=tolerance_s,
    )
    expected = [
        (m, n)
        for (m, a), (n, b) in product(enumerate(fixes), repeat=2)
        if is_close_pair(a, b)
    ]
    assert len(expected) > 1000
    assert collect_sorted_rows(pairs_df, "a.n", "b.n") == expected


@pytest.mark.parametrize("largest_m", [3e3, 2e6, 3e7])
def test_circle_join_matches_each_contained_point_once(spark, chance, largest_m):
    circles = [
        (n, centre, largest_m / (n + 1)) for n, centre in enumerate(EDGE_CASE_LOCATIONS)
    ]
    positions = [
        destination_point(centre, course, radius * chance.uniform(0.5, 1.1))
        for _, centre, radius in circles
        for course in range(0, 360, 10)
    ]
    joined_df = join_candidate_circles(
        make_df(spark, positions, "latitude double, longitude double"),
        make_df(
            spark,
            circles,
            "n int, c struct<latitude double, longitude double>, radius double",
        ),
        point("c"),
        col("radius"),
    )
    match_counts = Counter(collect_sorted_rows(joined_df, "n", "latitude", "longitude"))
    for (n, centre, radius), position in product(circles, positions):
        if great_circle_distance_m(centre, position) <= radius:
            assert match_counts[n, *position] == 1


def test_windows_are_inclusive_and_may_overlap(spark, moments):
    intervals = [(3, 0, 600), (3, 600, 1200), (1, 40_000, 45_000), (4, 0, 10)]
    windows_df = make_df(
        spark,
        [(mmsi, at(start), at(end), start) for mmsi, start, end in intervals],
        "mmsi bigint, from_ts timestamp_ntz, to_ts timestamp_ntz, first int",
    )
    expected = sorted(
        (mmsi, second, start)
        for (mmsi, second), (window_mmsi, start, end) in product(moments, intervals)
        if mmsi == window_mmsi and start <= second <= end
    )
    df = make_timeline_df(spark, moments)
    assert (
        collect_sorted_rows(joins.window_join(windows_df, df), "mmsi", "n", "first")
        == expected
    )
    expected_distinct = sorted({row[:2] for row in expected})
    assert (
        collect_sorted_rows(joins.filter_to_windows(df, windows_df), "mmsi", "n")
        == expected_distinct
    )


@pytest.mark.parametrize("reach_s", [None, 600])
def test_neighbours_are_found_across_time_slices(spark, moments, reach_s):
    df = make_timeline_df(spark, moments)
    if reach_s:
        neighbours_df = sequences.with_near_neighbours(
            df, ["n"], reach_s, following=True
        )
    else:
        neighbours_df = sequences.with_neighbours(
            df, ["mmsi"], ["ts"], ["n"], following=True
        )
    adjacent_pairs = [(a, b) for a, b in pairwise(moments) if a[0] == b[0]]
    adjacent_pairs = [
        (a, b) for a, b in adjacent_pairs if not reach_s or b[1] - a[1] <= reach_s
    ]
    lags = {b: a[1] for a, b in adjacent_pairs}
    leads = {a: b[1] for a, b in adjacent_pairs}
    expected = [(*event, lags.get(event), leads.get(event)) for event in moments]
    assert (
        collect_sorted_rows(neighbours_df, "mmsi", "n", "previous.n", "following.n")
        == expected
    )


def test_running_count_accumulates_across_days(spark, moments):
    is_odd = col("n") % 2 == 1
    counts_df = sequences.with_running_count(
        make_timeline_df(spark, moments), ["mmsi"], "ts", is_odd, "so_far"
    )
    expected = [
        running_count
        for _, vessel_events in groupby(moments, key=lambda event: event[0])
        for running_count in accumulate(second % 2 for _, second in vessel_events)
    ]
    assert [
        row[-1] for row in collect_sorted_rows(counts_df, "mmsi", "n", "so_far")
    ] == expected


def test_sessionize_splits_only_when_gap_is_exceeded(spark):
    intervals = [
        (0, 0),
        (600, 600),
        (1201, 5000),
        (1300, 1400),
        (5600, 5600),
        (6201, 6201),
    ]
    rows = [(1, at(start), at(end), 1) for start, end in intervals]
    df = make_df(
        spark, rows, "key int, start_ts timestamp_ntz, end_ts timestamp_ntz, n bigint"
    )
    assert collect_sorted_rows(
        sequences.sessionize(df, ["key"], 600, {"n": F.sum})
    ) == [
        (1, 1, at(0), at(600), 2),
        (1, 2, at(1201), at(5600), 3),
        (1, 3, at(6201), at(6201), 1),
    ]


def test_row_numbers_follow_global_order_across_partitions(spark):
    df = spark.range(400_000).select(
        sha2(col("id").cast("string"), 256).alias("text"), "id"
    )
    numbered_df = ranks.with_row_number(df, [desc("id")], "place")
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_rows(
        numbered_df.groupBy(col("place") + col("id")).count()
    ) == [(400_000, 400_000)]


@pytest.mark.parametrize("low", [False, True])
def test_medians_are_exact_with_low_sketch_accuracy(spark, chance, monkeypatch, low):
    monkeypatch.setattr(ranks, "BRACKET_ACCURACY", 50)
    groups = [
        [chance.random() for _ in range(size)] for size in (1, 2, 3, 4, 25, 1000, 5001)
    ]
    groups += [[1.0] * 500 + [2.0] * 500, [3.0] * 10]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    medians_df = ranks.exact_medians(
        make_df(spark, rows, "key int, x double"), ["key"], "x", "mid", low
    )
    median_fn = statistics.median_low if low else statistics.median
    assert collect_sorted_rows(medians_df) == list(enumerate(map(median_fn, groups)))


def test_connected_components_handles_chains_stars_and_isolated_nodes(
    spark, chance, small_batches
):
    chain = list(range(60))
    star = list(range(100, 300))
    edges = [
        *pairwise(chain),
        *((100, leaf) for leaf in star),
        (500, 500),
        (1, 0),
        (1, 0),
    ]
    chance.shuffle(edges)
    labels_df = connected_components(make_df(spark, edges, "source int, target int"))
    components = groupby(
        collect_sorted_rows(labels_df, "component", "node"), key=lambda row: row[0]
    )
    assert sorted([node for _, node in group] for _, group in components) == [
        chain,
        star,
        [500],
    ]
