"""Tests for watch area searches where candidate pairs far outnumber input reports."""

from __future__ import annotations

from searoom.operators.encounters import find_candidates, top_encounters
from searoom.plans import search
from searoom.plans.stages import PipelineStages
from searoom.sources.stored_table import StoredTable
from tests.builders import (
    CENTRE,
    A,
    B,
    at,
    make_encounter,
    collect_sorted_rows,
    write_tables,
)
from tests.footprint import stored_rows


def test_candidates_are_counted_and_ranked_without_materializing(spark, tmp_path):
    dense_reports = [
        row for second in range(60) for row in make_encounter(A, B, second)
    ]
    tied_reports = [
        row for minute in range(2, 14) for row in make_encounter(A, B, 60 * minute, 40)
    ]
    reports = dense_reports + tied_reports + make_encounter(A, B, sog=11.0)
    areas = [(1, "area", *CENTRE, 5.0)]
    data_dir = write_tables(tmp_path / "data", ais_reports=reports, watch_areas=areas)
    with stored_rows(spark) as row_counts:
        result_df = search.multi_area_search(spark, data_dir, output_dir=str(tmp_path))
    assert collect_sorted_rows(result_df, "n_candidates", "event_ts") == [
        (3612, at(120))
    ]
    assert max(row_counts.values()) <= len(reports)
    expected_df = top_encounters(PipelineStages(spark, data_dir).candidates, 10)
    actual_df = StoredTable(
        spark, f"{tmp_path}/top_encounters", partition_by="area_id"
    ).read()
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def test_candidate_self_join_reuses_shuffle_exchange(spark, tmp_path, capsys):
    stages = PipelineStages(
        spark, write_tables(tmp_path, ais_reports=make_encounter(A, B))
    )
    candidates_df = find_candidates(stages.clean)
    assert len(candidates_df.collect()) == 1
    candidates_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out
