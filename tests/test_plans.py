"""Tests for the physical plan properties that the search relies on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import explode, lit, sequence

from searoom.operators import cleaning, encounters, tracks
from searoom.plans import search
from searoom.plans.stages import PipelineStages
from searoom.sources.position_csv import read_position_files
from tests.builders import A, B, make_encounter, raw, collect_sorted_rows, write_csv
from tests.comparison import assert_same_rows, run_reference_query


@pytest.fixture(scope="module")
def verbose(spark):
    """Return a Spark session that doesn't truncate scan metadata in query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


@pytest.fixture
def plan_of(capsys):
    """Provide a function that executes a DataFrame and returns its final physical plan."""

    def get_final_plan(df):
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_area_filters_are_pushed_down_and_unused_columns_pruned(
    verbose, sample_dir, plan_of
):
    plan = plan_of(PipelineStages(verbose, sample_dir).in_area)
    pushed_filters, read_schema = re.search(
        r"PushedFilters: \[(.*)\], ReadSchema: (.*)", plan
    ).groups()
    for column in ("latitude", "longitude", "mmsi"):
        assert f"GreaterThanOrEqual({column}," in pushed_filters
    assert "In(type_of_mobile," in pushed_filters
    assert not re.search("rot|heading|imo|callsign", read_schema)
    assert "Exchange" not in plan


def test_csv_files_are_scanned_once_and_each_field_parsed_once(
    verbose, tmp_path, plan_of
):
    write_csv(tmp_path / "day.csv", make_encounter(A, B))
    positions_df = cleaning.area_positions(read_position_files(verbose, str(tmp_path)))
    plan = plan_of(
        cleaning.implied_speeds(positions_df).where("navigational_status != 'Moored'")
    )
    assert plan.count("FileScan text") == plan.count("split(line_text") == 1
    assert plan.count("try_cast(latitude") == plan.count("RLIKE(ts_text") == 1


def test_lag_uses_one_window_over_reports_regardless_of_shuffle_partitions(
    spark, sample_dir, capsys
):
    def get_normalized_plan(n_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        PipelineStages(session, sample_dir).steps.explain()
        return re.sub(
            rf"#\w+|plan_id=\d+|, {n_partitions}\), ENSURE", "", capsys.readouterr().out
        )

    plan = get_normalized_plan(20_000)
    assert plan == get_normalized_plan(8), "a wide shuffle must not shorten the slices"
    windows = re.findall(r"Window \[.*\], \[(.*?)\], \[(\w+)", plan)
    assert windows == [("mmsi, _slice", "ts"), ("mmsi", "_slice")]
    assert re.search(r"Aggregate\(key=\[mmsi, _slice\], functions=\[partial_max", plan)


def test_event_vessel_and_time_filters_are_pushed_down_to_track_scan(
    verbose, sample_dir, plan_of
):
    stages = PipelineStages(verbose, sample_dir)
    event = encounters.closest_encounter(stages.candidates).first()
    plan = plan_of(encounters.extract_event_tracks(stages.clean, event))
    pushed_filters = re.search(r"PushedFilters: (.*), ReadSchema", plan)[1]
    assert all(
        predicate in pushed_filters
        for predicate in ("In(mmsi,", "GreaterThanOrEqual(ts,", "LessThanOrEqual(ts,")
    )


def test_search_of_stored_clean_positions_does_not_require_raw_reports(
    spark, sample_dir, tmp_path
):
    search.bucketed_positions(spark, sample_dir, output_dir=str(tmp_path))
    assert_same_rows(
        search.top_encounters(spark, str(tmp_path)),
        run_reference_query("top_encounters", sample_dir),
    )
    with pytest.raises(FileNotFoundError):
        search.valid_reports(spark, str(tmp_path))


def test_candidate_pairs_use_single_equi_join_without_python_udfs(
    verbose, sample_dir, plan_of
):
    plan = plan_of(
        encounters.top_encounters(PipelineStages(verbose, sample_dir).candidates, 10)
    )
    assert len(re.findall(r"SortMergeJoin \[bucket#\w+, cell#\w+\]", plan)) == 1
    assert "TakeOrderedAndProject" in plan
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)


def test_track_segments_partitions_points_by_slice_and_only_summaries_by_vessel(
    verbose, sample_dir, plan_of
):
    plan = plan_of(
        tracks.track_segments(PipelineStages(verbose, sample_dir).points(through="sog"))
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), 8\)", re.sub(r"#\w+", "", plan)
    )
    assert [keys.count(",") + 1 for keys in reversed(shuffle_keys)] == [2, 2, 2, 1]
    assert "vessel_name" not in plan


def test_duplicate_reports_are_counted_without_join_fan_out(spark):
    copy_index = explode(sequence(lit(1), lit(200_000)))
    clean_df = cleaning.clean_positions(
        raw(spark, make_encounter(A, B)).withColumn("copy", copy_index)
    )
    assert collect_sorted_rows(clean_df, "mmsi", "copies") == [
        (A, 1),
        (A, 199_999),
        (B, 1),
        (B, 199_999),
    ]
    assert encounters.find_candidates(clean_df).count() == 1
