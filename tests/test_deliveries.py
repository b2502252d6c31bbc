"""Tests for how the feed delivery report scales with input size."""

from __future__ import annotations

from searoom.operators.quality import feed_delivery_report
from searoom.primitives import copies
from tests.builders import (
    A,
    B,
    delay_reports,
    north,
    raw,
    make_report,
    collect_sorted_rows,
)


def test_partition_count_scales_with_input_without_pre_shuffle_aggregation(
    spark, small_batches, monkeypatch, capsys
):
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 2)
    duplicates = [
        make_report(None, sog=float("nan"), rot=rot) for rot in (0.0, -0.0)
    ] * 10
    conflicts = [
        make_report(A),
        *delay_reports([make_report(A), make_report(A, place=north(50))], 1),
    ]
    edge_cases = [
        make_report(A, latitude=float("inf")),
        make_report(B, ts_text=None),
        make_report(B),
    ]
    daily_df = feed_delivery_report(raw(spark, duplicates + conflicts + edge_cases))
    daily_df.explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[-1]
    assert (
        ", 13)" in pre_shuffle_plan.splitlines()[0]
        and "Aggregate" not in pre_shuffle_plan
    )
    counts = collect_sorted_rows(
        daily_df, "n_rows", "n_unreadable", "n_late", "n_repeats", "n_conflicting"
    )
    assert counts == [(2, 0, 2, 1, 2), (24, 1, 0, 19, 1)]
