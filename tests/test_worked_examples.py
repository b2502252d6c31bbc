"""Test queries against hand-calculated results, mostly with cases on both sides of a threshold.

A query and its reference SQL can share a bug, so the expected rows are derived independently
of both. All input data is synthetic.
"""

from __future__ import annotations

import math
from datetime import date, timedelta
from itertools import product

import pytest

from searoom.plans.catalogue import all_queries
from searoom.sources.tables import REPORT_FIELDS
from tests.background import started_for
from tests.builders import (
    CENTRE,
    A,
    B,
    C,
    D,
    at,
    delay_reports,
    make_encounter,
    destination_point,
    north,
    make_report,
    collect_sorted_rows,
    make_voyage,
    write_tables,
)

DAY, MILE = 86_400, 1852
TODAY = date(2021, 12, 10)
E, F = D + 1, D + 2
ROW, COLUMN = 1104, 284
EXAMPLES = {}


def example(build):
    """Register a builder that returns input tables and expected rows for the same-named query."""
    EXAMPLES[build.__name__] = build
    return build


def reports(*parts):
    return {
        "ais_reports": [
            row for part in parts for row in ([part] if "mmsi" in part else part)
        ]
    }


def make_encounter_at(position, mmsi_a, mmsi_b, second=0):
    return [
        make_report(mmsi_a, second, position),
        make_report(mmsi_b, second, destination_point(position, 0, 100), cog=90.0),
    ]


@example
def cleaning_funnel():
    rejected_by_rule = {
        "timestamp": make_report(ts_text="32/12/2021 00:00:00", sog=None),
        "required_fields": make_report(sog=float("nan")),
        "month": make_report(ts_text="01/01/2022 00:00:00"),
        "mmsi_format": make_report(199_999_999),
        "mobile_class": make_report(type_of_mobile="AtoN"),
        "coarse_box": make_report(place=(49.9, 14.0)),
        "radius_box": make_report(place=(57.0, 14.0)),
        "radius": make_report(place=destination_point(CENTRE, 45, 50.1 * MILE)),
        "implied_speed": make_report(A, 3600, north(46 * MILE)),
        "status": make_report(B, navigational_status=None),
        "mean_speed": make_report(C, sog=0.9),
        "row_speed": make_report(A, -60, sog=0.4),
        "keywords": make_report(D, vessel_name="Portugal"),
    }
    expected = [
        (n + 1, rule, 15 - n, 1, 14 - n) for n, rule in enumerate(rejected_by_rule)
    ]
    return reports([make_report()] * 2, *rejected_by_rule.values()), expected


@example
def feed_delivery_report():
    today_batch = [
        make_report(),
        make_report(),
        make_report(ts_text=None),
        *delay_reports([make_report(B, DAY)], -1),
    ]
    late_batch = delay_reports(
        [make_report(), make_report(A, 0, north(5)), make_report(C)], 3
    )
    rows = [
        (TODAY, 4, 1, 2, 0, 1, None, 1, 2),
        (TODAY + timedelta(3), 3, 0, 0, 3, 0, 3, 1, 2),
    ]
    return reports(today_batch, late_batch), rows


@example
def multi_area_search():
    areas = [
        (1, "both", *CENTRE, 0.055),
        (2, "one", *CENTRE, 0.053),
        (3, "empty", 0.0, 180.0, 9.0),
    ]
    rows = [
        (1, 3, 3, 1, A, B, at(0), 100.0),
        (2, 2, 2, 0, *[None] * 4),
        (3, 0, 0, 0, *[None] * 4),
    ]
    return reports(make_encounter(A, B), make_report()) | {"watch_areas": areas}, rows


@example
def clean_positions_revised():
    overrides = {
        "navigational_status": None,
        "vessel_name": "PORTUGAL",
        "ship_type": "Unknown",
    }
    track = [
        make_report(A, 0, cog=360.0, **overrides),
        make_report(A, 10, north(9000)),
        make_report(A, 20, **overrides),
    ]
    rejected = [
        make_report(A, 30, sog=102.3),
        make_report(B),
        make_report(B, 60, vessel_name="TUG 7"),
    ]
    valid_rows = [
        (A, at(second), *CENTRE, 10.0, cog) for second, cog in ((0, None), (20, 0.0))
    ]
    return reports(track * 2, rejected), [
        (*row, None, "PORTUGAL", None) for row in valid_rows
    ]


@example
def two_sided_glitches():
    far_position = north(MILE)
    track = [
        make_report(A, 0),
        make_report(A, 60, far_position),
        make_report(A, 120),
        make_report(A, 201, far_position),
        make_report(A, 280),
    ]
    return reports(track * 2), [
        (A, at(60), *far_position, 60.0, 60.0, True),
        (A, at(120), *CENTRE, 60.0, 3600 / 81, False),
        (A, at(280), *CENTRE, 3600 / 79, None, False),
    ]


@example
def threshold_sweep():
    input_reports = [
        make_report(A, sog=5.0),
        make_report(B, place=north(249), cog=20.0),
        make_report(C, cog=None),
    ]
    return reports(input_reports), [
        (
            metres,
            sog,
            course_diff,
            *(
                (1, 1, 249.0)
                if metres > 100 and sog < 8 and course_diff < 45
                else (0, 0, None)
            ),
        )
        for metres, sog, course_diff in product(
            (100, 250, 500, 1000), (2, 5, 8), (0, 20, 45)
        )
    ]


@example
def exclusion_rule_comparison():
    fishing_reports = make_encounter(
        C, D, 600, 50, navigational_status="Engaged in fishing"
    )
    standard_row = (A, B, at(0), 100.0, 1)
    fishing_row = (C, D, at(600), 50.0, None)
    pilot_row = (
        E,
        F,
        at(1200),
        80.0,
        None,
    )
    rankings = {
        "standard": [standard_row],
        "with_both": [fishing_row, pilot_row, standard_row],
        "with_fishing": [fishing_row, standard_row],
        "with_service": [pilot_row, standard_row],
    }
    rows = [
        (name, rank, *row)
        for name, ranked in rankings.items()
        for rank, row in enumerate(ranked, 1)
    ]
    return (
        reports(
            make_encounter(A, B),
            fishing_reports,
            make_encounter(E, F, 1200, 80, ship_type="Pilot"),
        ),
        rows,
    )


@example
def multi_vessel_situations():
    tables = reports(
        make_encounter(A, B),
        make_encounter(B, C, 300, 60),
        make_encounter(C, D, 600),
        make_encounter(D, E, 901),
    )
    return tables, [(at(0), A, B, at(600), 3, 4, 60.0)]


@example
def watch_area_visits():
    positions = {
        0: north(0.99 * MILE),
        1800: CENTRE,
        3601: north(MILE / 2),
        3700: north(1.01 * MILE),
    }
    tables = reports(
        [make_report(A, second, position) for second, position in positions.items()]
    )
    rows = [
        (1, A, at(0), at(1800), 2, 0.0, False),
        (1, A, at(3601), at(3601), 1, 0.5, True),
    ]
    return tables | {"watch_areas": [(1, "area", *CENTRE, 1.0)]}, rows


def make_port_calls():
    """Build tables of vessels stopping about ten minutes in ports 1 and 2, with varied transits."""
    trips = {
        A: (3600, 600),
        B: (7200, 600),
        C: (DAY, 600),
        D: (DAY + 1, 600),
        E: (3600, 599),
    }
    rows = []
    for mmsi, (arrival, dwell_seconds) in trips.items():
        rows += [
            make_report(mmsi, -600, sog=0.0),
            make_report(mmsi, 0, north(10), sog=0.4),
        ]
        rows += [
            make_report(mmsi, second, north(9000), sog=0.0)
            for second in (arrival, arrival + dwell_seconds)
        ]
    return reports(rows) | {
        "ports": [(1, "a", *CENTRE, 500.0), (2, "b", *north(9000), 500.0)]
    }


@example
def port_to_port_flows():
    return make_port_calls(), [(1, 2, 3, 3, 2.0)]


@example
def stationary_stops():
    arrivals = {A: 3600, B: 7200, C: DAY, D: DAY + 1}
    rows = [(mmsi, at(-600), at(0), 2, *CENTRE, 1) for mmsi in (*arrivals, E)]
    rows += [
        (mmsi, at(arrival), at(arrival + 600), 2, *north(9000), 2)
        for mmsi, arrival in arrivals.items()
    ]
    return make_port_calls(), sorted(rows)


@example
def case_archive_audit():
    vessel_lines = f"Vessel A MMSI: {A}\nVessel B MMSI: {B}"
    summary = f"{vessel_lines}\nTimestamp: {at(0)}\nLatitude: 55\nLongitude: 14"
    cases = {
        "ok": (summary, B, 600, 55.0),
        "outside_window": (summary, B, 601, 55.0),
        "other_vessels": (summary, C, 0, 55.0),
        "damaged_rows": (summary, B, 0, None),
        "bad_summary": (summary.replace("55", "55,1"), B, 0, 55.0),
        "no_summary": (None, B, 0, 55.0),
    }
    summaries, tracks = [(9, summary)], []
    for case_id, (text, other_mmsi, second, latitude) in enumerate(cases.values()):
        summaries += [(case_id, text)] if text else []
        tracks += [(case_id, A, "a", str(at(0)), 55.0, 14.0, 9.0)]
        tracks += [(case_id, other_mmsi, "b", str(at(second)), latitude, 14.0, 9.0)]
    rows = [
        *((case_id, 2, finding) for case_id, finding in enumerate(cases)),
        (9, 0, "no_tracks"),
    ]
    return {"case_summaries": summaries, "case_tracks": tracks}, rows


@example
def summary_file_fields():
    summaries = [(1, "title\r\n Time :\t12:00 \rname: a\nname: None\nName:"), (2, "")]
    return {"case_summaries": summaries}, [
        (1, "Name", ""),
        (1, "Time", "12:00"),
        (1, "name", "None"),
    ]


@example
def pair_rule_funnel():
    candidates = [
        make_report(B, 0, north(501), cog=90.0),
        make_report(C, 60, sog=4.9, cog=90.0),
        make_report(D, 120, cog=19.0),
        *[make_report(E, 180, cog=20.0)] * 2,
        make_report(F, 0, north(12_000)),
    ]
    stages = ("neighbours", "distance", "speed", "course", "distinct_times")
    rows = [(n + 1, stage, 5 - n) for n, stage in enumerate(stages)]
    return (
        reports([make_report(A, second) for second in (0, 60, 120, 180)], candidates),
        rows,
    )


@example
def track_segments():
    track = [
        make_report(A, 0),
        make_report(A, 1800, north(MILE), sog=4.0),
        make_report(A, 1801),
        make_report(A, 3602),
    ]
    return reports(track), [
        (A, 1, at(0), at(1801), 3, 8.0, 1.0, 1, None),
        (A, 2, at(3602), at(3602), 1, 10.0, 0.0, 0, 1801),
    ]


@example
def vessel_name_history():
    names = [
        (0, " Ada@@"),
        (10, "ADA"),
        (20, "unknown"),
        (DAY, "ADA"),
        (DAY, "Bo"),
        (DAY + 5, "ada"),
    ]
    return reports(
        [make_report(A, second, vessel_name=name) for second, name in names]
    ), [
        (A, 1, "ADA", at(0), at(DAY)),
        (A, 2, "BO", at(DAY), at(DAY + 5)),
        (A, 3, "ADA", at(DAY + 5), None),
    ]


def make_three_encounters():
    """Build input tables with two A-B encounters, one B-C encounter and none involving D."""
    extra_reports = [make_report(C, 9000, ship_type="Tanker"), make_report(D, 20_000)]
    return reports(
        make_encounter(A, B),
        make_encounter(A, B, 3000, 200),
        make_encounter(B, C, 6000, 60),
        extra_reports,
    )


@example
def top_vessel_pairs():
    names = [f"VESSEL {mmsi}" for mmsi in (A, B, C)]
    return make_three_encounters(), [
        (1, B, C, *names[1:], at(6000), 60.0, 1),
        (2, A, B, *names[:2], at(0), 100.0, 2),
    ]


@example
def vessel_encounter_rates():
    return make_three_encounters(), [
        (A, 2, 2, 1, 100.0, 60.0, 2),
        (B, 3, 3, 2, 60.0, 60.0, 1),
        (C, 2, 1, 1, 60.0, 30.0, 3),
        (D, 1, 0, 0, None, 0.0, 4),
    ]


@example
def ship_type_encounter_matrix():
    return make_three_encounters(), [
        ("Cargo", "Cargo", 2, 1, 100.0, 150.0),
        ("Cargo", "Tanker", 1, 1, 60.0, 60.0),
    ]


@example
def encounter_network_components():
    return make_three_encounters(), [(mmsi, A, 3, 2) for mmsi in (A, B, C)]


@example
def encounter_risk_grid():
    return make_three_encounters(), [(ROW, COLUMN, 8, 3, 375.0, 60.0)]


@example
def encounter_hotspots():
    counts = {
        (0, 0): 3,
        (1, 1): 3,
        (3, 1): 3,
        (2, 1): 1,
        (6, 0): 1,
        (8, 0): 1,
        (0, 1): 2,
    }
    cells = [cell for cell, count in counts.items() for _ in range(count)]
    positions = [
        (CENTRE[0] + row_offset / 20, CENTRE[1] + col_offset / 20)
        for row_offset, col_offset in cells
    ]
    return reports(
        *(
            make_encounter_at(position, A, B, n * 9000)
            for n, position in enumerate(positions)
        )
    ), [
        (ROW, COLUMN, 3, 1, 2, 6),
        (ROW + 1, COLUMN + 1, 3, 1, 2, 6),
        (ROW + 3, COLUMN + 1, 3, 2, 1, 3),
    ]


@example
def traffic_density_grid():
    rows = [
        ("2021-12-10", 3, 1, 2, 8.0),
        ("2021-12-11", 1, 1, 1, 12.0),
        ("all", 4, 1, 3, 9.0),
    ]
    track = [
        make_report(),
        make_report(A, 59),
        make_report(A, 60, sog=4.0),
        make_report(A, DAY, sog=12.0),
    ]
    return reports(track), [(ROW, COLUMN, *row) for row in rows]


@example
def neighbourhood_congestion():
    input_reports = [
        make_report(A),
        make_report(A, 60),
        make_report(B, 60, north(5560)),
        make_report(C, 119, north(11_120)),
    ]
    rows = [(ROW, 2, 1, 2), (ROW + 1, 1, 1, 3), (ROW + 2, 1, 1, 2)]
    return reports(input_reports), [
        (grid_row, COLUMN, *counts, at(60)) for grid_row, *counts in rows
    ]


@example
def minute_edge_misses():
    crossing_reports = [
        make_report(B, 119, north(100), cog=90.0),
        make_report(C, 120, north(100), cog=90.0),
    ]
    return reports(make_report(A, 59), crossing_reports), [
        (A, B, 1, 0, 100.0, None, "missed")
    ]


@example
def nearest_vessel_per_minute():
    input_reports = [
        make_report(mmsi, 0, north(metres))
        for mmsi, metres in ((A, 0), (B, 1850), (C, 1950), (D, 3804))
    ]
    rows = [(A, 1, B, 1850.0), (B, 2, C, 100.0), (C, 1, B, 100.0), (D, 0, None, None)]
    return reports(input_reports), [(mmsi, at(0), *rest) for mmsi, *rest in rows]


@example
def sharp_manoeuvres():
    samples = [
        (0, 10.0, 0.0),
        (240, 10.0, 350.0),
        (300, 10.0, 20.0),
        (301, 5.0, 49.0),
        (362, 1.0, 99.0),
    ]
    track = [make_report(A, second, sog=sog, cog=cog) for second, sog, cog in samples]
    rows = [(A, at(300), 30.0, 10.0, 10.0, True), (A, at(301), 29.0, 10.0, 5.0, False)]
    return reports(track, make_encounter(A, B)), rows


@example
def keyword_exclusion_audit():
    keyword_matches = [
        make_report(A, vessel_name="Portugal"),
        *[make_report(B, vessel_name="sar-1", ship_type="SAR")] * 2,
    ]
    return reports(keyword_matches), [
        (A, "TUG", 1, 0, True, "Portugal"),
        (B, "SAR", 2, 2, False, "sar-1"),
    ]


@example
def status_speed_conflicts():
    moored_reports = [
        make_report(A, n, sog=sog, navigational_status="Moored")
        for n, sog in enumerate([4.9, 5.0, 9.0, 102.3])
    ]
    return reports(moored_reports, make_report(B, navigational_status="moored")), [
        (A, "Moored", 4, 2, 0.5, at(1), at(2), 9.0)
    ]


@example
def worldwide_encounters():
    antimeridian_pair = [
        make_report(A, 0, (0.0, 179.999)),
        make_report(B, 59, (0.0, -179.999), cog=20.0),
    ]
    return reports(antimeridian_pair, make_report(C, 60, (0.0, 180.0), cog=90.0)), [
        (A, B, at(0), 1, 222.39)
    ]


@example
def parallel_sailing_spells():
    time_offsets = [*range(0, 1800, 180), *range(1860, 2400, 60)]
    parallel_track = [
        make_report(B, second, north(100), cog=19.0) for second in time_offsets
    ]
    return reports(
        [make_report(A, second) for second in time_offsets], parallel_track
    ), [(A, B, at(0), at(1620), 10, 100.0)]


@example
def shared_mmsi_suspects():
    position_jumps = [
        make_report(mmsi, n, north(n % 2 * 2 * MILE))
        for mmsi, count in ((A, 11), (B, 10))
        for n in range(count)
    ]
    return reports(position_jumps), [(A, TODAY, 10, 10, 2.0)]


@example
def incident_match_check():
    tables = reports(
        make_encounter(A, B),
        make_report(C, place=(0.0, 0.0)),
        make_report(D, sog=0.0),
        make_report(E, 120),
    )
    cases = [(B, 600), (B, 601), (A, 0), (C, 0), (D, 0), (E, 0)]
    incidents = [
        (n, other_mmsi, A, at(second), None, None)
        for n, (other_mmsi, second) in enumerate(cases)
    ]
    unmatched_reasons = (
        "not_heard",
        "incomplete",
        "outside_area",
        "cleaned_away",
        "no_encounter",
    )
    rows = [
        (0, "found", at(0), 100.0),
        *((n, reason, None, None) for n, reason in enumerate(unmatched_reasons, 1)),
    ]
    return tables | {"incident_reports": incidents}, rows


@example
def incident_tracks():
    incidents = [
        (1, A, A, at(0), None, None),
        (2, None, A, at(1), None, None),
        (3, A, B, None, None, None),
    ]
    rows = [(1, A, at(-600), -600), (2, A, at(601), 600)]
    tables = reports(make_report(A, -600), make_report(A, 601)) | {
        "incident_reports": incidents
    }
    return tables, [(*row, *CENTRE, 10.0, 0.0) for row in rows]


@example
def reception_gap_grid():
    regular_reports = [
        make_report(mmsi, second)
        for mmsi in (A, B, C)
        for second in range(0, 3601, 900)
    ]
    sparse_reports = [make_report(D, second, north(5560)) for second in (0, 901, 2700)]
    return reports(regular_reports, sparse_reports), [
        (ROW, COLUMN, 3, 0, 0.0),
        (ROW + 1, COLUMN, 1, 2, 1.0),
    ]


@example
def report_repair_job():
    reference_reports = [
        make_report(A, 0, sog=7.0, callsign="X"),
        make_report(A, 120, sog=9.0, callsign="Y"),
        make_report(B, callsign="Y"),
    ]
    all_repairs_fields = {
        "ts_text": str(at(60) - timedelta(weeks=1024)),
        "callsign": "X",
        "sog": None,
    }
    repairable = [
        *[make_report(None, **all_repairs_fields)] * 2,
        make_report(A, 180, sog=float("nan")),
    ]
    unrepairable = [
        make_report(A, 181, sog=None),
        make_report(None, callsign="Y"),
        make_report(None, callsign="x"),
    ]
    cog_and_status = (0.0, "Under way using engine")
    return reports(reference_reports, repairable, unrepairable), [
        *[
            (
                A,
                at(60),
                *CENTRE,
                7.0,
                *cog_and_status,
                "VESSEL None",
                "Cargo",
                "time_format,rollover,id,speed",
            )
        ]
        * 2,
        (A, at(180), *CENTRE, 9.0, *cog_and_status, f"VESSEL {A}", "Cargo", "speed"),
    ]


@example
def encounter_dossier_job():
    witness_reports = [
        make_report(C, -600, north(12_000), vessel_name=None),
        *[make_report(C, 600, north(9250))] * 2,
    ]
    out_of_range_reports = [make_report(D, 0, north(9320)), make_report(E, 601)]
    rows = [
        (A, "party", 1, 0, 0, 50.0),
        (B, "party", 1, 0, 0, 50.0),
        (C, "witness", 3, -600, 600, 9200.0),
    ]
    return reports(make_encounter(A, B), witness_reports, out_of_range_reports), [
        (
            A,
            B,
            at(0),
            mmsi,
            role,
            f"VESSEL {mmsi}",
            count,
            at(first_seen),
            at(last_seen),
            metres,
        )
        for mmsi, role, count, first_seen, last_seen, metres in rows
    ]


@example
def passes_between_reports():
    # On perpendicular courses at 10 knots each, separation changes at 7.28 m/s, or 495 m in 68 s.
    unobserved_pass = make_voyage(A, [-300, 300]) + make_voyage(
        B, [-200, 400], cog=90.0
    )
    observed_pass = make_voyage(C, [8700, 9000, 9300], when=9000) + make_voyage(
        D, [8700, 9000, 9300], when=9000, cog=90.0
    )
    approx_zero = pytest.approx(0, abs=1)
    return reports(
        unobserved_pass, observed_pass, make_voyage(E, [-300, 301], cog=200.0)
    ), [
        (A, B, at(-68), at(68), 137, approx_zero, False),
        (C, D, at(8932), at(9068), 137, approx_zero, True),
    ]


@example
def approach_warning_backtest():
    predicted_encounter = make_voyage(A, [-180, -120, 1]) + make_voyage(
        B, [-180, -120, 1], cog=90.0
    )
    false_alarm = make_voyage(C, [8880], when=9000) + make_voyage(
        D, [8880], north(300), 9000, cog=90.0
    )
    rows = [
        (100, 2, 0, 1, 1, 181.0),
        (250, 3, 1, 1, 1, 181.0),
        (500, 3, 1, 2, 1, 181.0),
    ]
    unpredicted_encounter = [
        make_report(E, 20_000, cog=180.0),
        make_report(F, 20_000, north(400)),
    ]
    return reports(predicted_encounter, false_alarm, unpredicted_encounter), rows


@example
def field_quality_profile():
    rows = [
        make_report(sog=102.2, cog=360.0, heading=511.0, imo="Unknown", callsign=" "),
        make_report(
            5,
            sog=102.3,
            latitude=91.0,
            longitude=math.nan,
            ts_text="x",
            ship_type="Undefined",
        ),
    ]
    missing_counts = {
        "rot": 2,
        "heading": 1,
        "imo": 2,
        "callsign": 1,
        "longitude": 1,
        "ship_type": 1,
    }
    invalid_fields = ("ts_text", "mmsi", "latitude", "sog", "cog", "heading")
    counts = [
        (name, 2, missing_counts.get(name, 0), name in invalid_fields)
        for name in sorted(REPORT_FIELDS)
    ]
    return reports(rows), [(TODAY, *row) for row in counts]


@example
def vessel_activity():
    far_position = north(9000)
    track = [
        make_report(A, 0, sog=0.0, vessel_name=None),
        make_report(A, 60, sog=2.0),
        make_report(A, 61, far_position),
    ]
    return reports(
        track, make_report(B, vessel_name=None, navigational_status="Moored")
    ), [
        (A, f"VESSEL {A}", 3, 1, at(0), *CENTRE, at(61), *far_position, 1.0, True, 1),
        (B, str(B), 1, 0, at(0), *CENTRE, at(0), *CENTRE, None, False, 0),
    ]


@example
def heavy_transmitters():
    tables = reports(
        [make_report(A)] * 1995, [make_report(5)] * 4, make_report(B), make_report(None)
    )
    return tables, [(5, 4, 0.002, 2000), (A, 1995, 0.9975, 2000)]


@example
def track_points():
    conflicting_reports = [
        make_report(),
        make_report(cog=360.0),
        make_report(A, 0, north(5), sog=1.0),
        make_report(sog=102.3),
    ]
    text_values = ("Under way using engine", f"VESSEL {A}", "Cargo")
    return reports(conflicting_reports, make_report(A, 1, (91.0, 0.0))), [
        (A, at(0), *CENTRE, 10.0, None, *text_values, 3, 2)
    ]


@example
def encounters_within_tolerance():
    crossing_reports = [
        make_report(B, second, north(100), cog=90.0) for second in (-61, -60, 59)
    ]
    rows = [
        (A, B, at(0), at(-60), -60, False, 100.0),
        (A, B, at(0), at(59), 59, True, 100.0),
    ]
    return reports(make_report(A), crossing_reports), rows


@example
def rescue_responses():
    rescue_track = [
        make_report(C, 0, vessel_name="RESCUE"),
        make_report(C, 7200, north(1890)),
        make_report(C, 7201),
    ]
    excluded_reports = [
        make_report(D, 60, north(1900), ship_type="SAR"),
        make_report(E, 120),
    ]
    return reports(make_encounter(A, B, 0, 80), rescue_track, excluded_reports), [
        (A, B, at(0), C, at(7200), 7200, 1, 1850.0)
    ]


@example
def encounter_aftermath():
    slowing_track = [
        make_report(A, -600),
        make_report(A, 120),
        make_report(A, 121, sog=4.9),
    ]
    rows = [(A, 1, 10.0, 1, 4.9, "slowed"), (B, 0, None, 0, None, "silent")]
    return reports(make_encounter(A, B), slowing_track, make_report(B, 601)), [
        (A, B, at(0), *row) for row in rows
    ]


@example
def resampled_tracks():
    track = [
        make_report(A, 30),
        make_report(A, 120, north(300)),
        make_report(A, 721, north(600)),
    ]
    interpolated_position = pytest.approx(north(100)[0], abs=1e-6), CENTRE[1]
    return reports(track), [
        (A, at(60), *interpolated_position, True),
        (A, at(120), *north(300), False),
    ]


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_example(name):
        tables, expected = EXAMPLES[name]()
        result_df = all_queries()[name](spark, write_tables(root / name, **tables))
        return result_df.columns, collect_sorted_rows(result_df), expected

    with started_for(
        test_query_gives_the_worked_answer, request, run_example
    ) as futures:
        yield futures


def about(column, value):
    """Apply a comparison tolerance to float values other than coordinates.

    Coordinates must match exactly, but they are rounded to six decimals, so measurements
    derived from them are approximate.
    """
    is_measure = isinstance(value, float) and not column.endswith(
        ("itude", "_lat", "_lon")
    )
    return pytest.approx(value, rel=2e-3) if is_measure else value


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_gives_the_worked_answer(results, request, name):
    columns, actual, expected = results[request.node.name].result()
    assert actual == [tuple(map(about, columns, row)) for row in expected]
