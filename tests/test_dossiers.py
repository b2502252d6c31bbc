"""Tests for encounter dossiers with overlapping tracks."""

from __future__ import annotations

import pyarrow.parquet as pq

from searoom.plans import search
from tests.builders import A, make_voyage, write_tables
from tests.footprint import stored_rows


def test_tracks_are_written_once_and_sorted_by_episode(spark, tmp_path):
    times = range(-300, 301, 100)
    reports = [
        row
        for n in range(6)
        for row in make_voyage(A + n, times, cog=60.0 * n, sog=20.0)
    ]
    data_dir = write_tables(tmp_path / "data", ais_reports=reports)
    with stored_rows(spark) as row_counts:
        dossiers_df = search.encounter_dossier_job(
            spark, data_dir, output_dir=f"{tmp_path}/out"
        )
    assert [row.n_points for row in dossiers_df.collect()] == [len(times)] * 15 * 6
    assert max(row_counts.values()) <= len(reports)
    sort_keys = ["mmsi_1", "mmsi_2", "start_ts", "mmsi", "ts"]
    paths = tmp_path.glob("out/tracks/**/*.parquet")
    tables = [pq.read_table(path, columns=sort_keys) for path in paths]
    assert sum(map(len, tables)) == 15 * len(reports)
    assert all(
        table == table.sort_by([(key, "ascending") for key in sort_keys])
        for table in tables
    )
