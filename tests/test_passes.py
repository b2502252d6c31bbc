"""Tests for the correctness and storage footprint of pass detection between sparse reports."""

from __future__ import annotations

from searoom.operators import passes
from searoom.plans import encounters
from tests.builders import A, B, C, make_voyage, write_tables
from tests.comparison import assert_same_rows, run_reference_query
from tests.footprint import stored_rows


def crossing(tmp_path):
    times = range(-3100, 3000, 590)
    reports = (
        make_voyage(A, times)
        + make_voyage(B, times, cog=90.0)
        + make_voyage(C, [1, 200], cog=200.0)
    )
    return write_tables(tmp_path, ais_reports=reports), len(reports)


def test_long_legs_do_not_inflate_materialized_row_counts(spark, tmp_path):
    data_dir, n_reports = crossing(tmp_path)
    with stored_rows(spark) as row_counts:
        passes_df = encounters.passes_between_reports(spark, data_dir)
    assert_same_rows(passes_df, run_reference_query("passes_between_reports", data_dir))
    assert passes_df.count() == 3 and max(row_counts.values()) <= 2 * n_reports


def test_detects_pass_spanning_sparse_and_dense_slices(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(passes, "MAX_LEGS_PER_SLICE", 4)
    data_dir, _ = crossing(tmp_path)
    passes_df = encounters.passes_between_reports(spark, data_dir)
    assert_same_rows(passes_df, run_reference_query("passes_between_reports", data_dir))
