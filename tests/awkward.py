"""Generate a small dataset that covers as many edge cases as possible.

All data is synthetic, including the deliberately corrupted lines and files.
"""

from __future__ import annotations

import random
from pathlib import Path

from tests.builders import (
    CENTRE,
    HEADER,
    Report,
    at,
    csv_line,
    delay_reports,
    destination_point,
    make_voyage,
    write_tables,
)

DAY = 86_400
MIDNIGHT = DAY // 2
FIRST_MMSI = 311_000_000
NAN, INFINITY = float("nan"), float("inf")
EXTREME_LOCATIONS = [(51.4, 180.0), (0.0, 0.0), (89.999, 10.0), (-89.9, -170.0)]
PORT_LOCATIONS = [
    destination_point(CENTRE, 270, 20_000),
    destination_point(CENTRE, 270, 20_500),
    destination_point(CENTRE, 90, 9_000),
]

CORRUPT_FIELD_VALUES = {
    "ts_text": [
        None,
        "",
        "2021-12-10 12:00:00",
        "10/12/2021 12:00",
        " 10/12/2021 12:00:00",
    ]
    + ["31/11/2021 12:00:00", "10/12/2021 24:00:00", "01/01/2022 00:00:00", "Unknown"],
    "type_of_mobile": [None, "class a", "Class A ", "Class B", "Base Station"],
    "mmsi": [None, 0, -5, 199_999_999, 800_000_000, 2**62],
    "latitude": [None, NAN, 91.0, -INFINITY, 55.9, 90.0],
    "longitude": [None, NAN, 181.0, -180.0, 14.9],
    "navigational_status": [
        None,
        "",
        "Moored",
        "moored",
        "Unknown",
        "Engaged in fishing",
    ],
    "sog": [None, NAN, 102.3, -1.0, 0.0, 0.5, 5.0],
    "cog": [None, NAN, 360.0, 409.5, -3.0],
    "heading": [511.0, NAN],
    "imo": ["Unknown", " 123 ", "456"],
    "vessel_name": [
        None,
        "",
        "Unknown",
        " ærø, nord@@",
        "SARDINE",
        "A: B",
        "\U0001f6a2",
        "ﬀ",
    ],
    "ship_type": [None, "Undefined", "Tanker "],
}


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write the edge-case tables to `data_dir` and return its path."""
    rng = random.Random(seed)
    reports, incidents = _generate_traffic(rng)
    reports = _corrupt_reports(reports, rng)
    summaries, tracks = _generate_cases(rng)
    areas = [
        (*CENTRE, 50.0),
        (*CENTRE, 0.4),
        *((*location, 30.0) for location in EXTREME_LOCATIONS),
        (-40, 60, 5),
    ]
    return write_tables(
        data_dir,
        ais_reports=reports,
        ais_csv_lines=_generate_csv_lines(reports, rng),
        incident_reports=[
            (incident_id, *row, None) for incident_id, row in enumerate(incidents)
        ],
        case_summaries=summaries,
        case_tracks=tracks,
        watch_areas=[(area_id, "area", *area) for area_id, area in enumerate(areas)],
        ports=[
            (port_id, "port", *location, 1500.0)
            for port_id, location in enumerate(PORT_LOCATIONS)
        ],
    )


def _generate_traffic(rng: random.Random) -> tuple[list[Report], list[tuple]]:
    """Generate port calls and converging vessel groups, often at midnight or a grid cell corner."""
    reports, incidents = [], []
    locations = [
        CENTRE,
        (55.25, 14.25),
        (55.2, 14.3),
        (55.5, 14.0),
        (55.03, 14.52),
    ] * 2 + EXTREME_LOCATIONS
    for index, location in enumerate(locations):
        encounter_s = (index - 3) * DAY + rng.choice([MIDNIGHT, 0, 777])
        mmsis = rng.sample(range(FIRST_MMSI, FIRST_MMSI + 25), rng.randint(2, 5))
        for mmsi in mmsis:
            times = sorted(rng.sample(range(encounter_s - 900, encounter_s + 900), 70))
            waypoint = destination_point(
                location, rng.uniform(0, 360), rng.uniform(0, 150)
            )
            course = round(rng.uniform(0, 359), 1)
            speed = round(rng.uniform(4, 16), 1)
            status = rng.choice(
                ["Under way using engine"] * 7 + ["Engaged in fishing", "Moored"]
            )
            reports += make_voyage(
                mmsi,
                times,
                waypoint,
                encounter_s,
                course,
                speed,
                navigational_status=status,
            )
        responder_fields = {
            "vessel_name": rng.choice(["RESCUE 1", "Tug-7", "PORTUGAL"])
        }
        reports += make_voyage(
            FIRST_MMSI + 30 + index % 4,
            range(encounter_s, encounter_s + 1500, 97),
            location,
            encounter_s + 200,
            **responder_fields,
        )
        for other_mmsi in (mmsis[1], rng.choice([None, mmsis[0], FIRST_MMSI + 30, 5])):
            incidents.append(
                (
                    mmsis[0],
                    other_mmsi,
                    at(encounter_s + rng.choice([0, 90.5, -700])),
                    "routine",
                )
            )
    incidents.append((FIRST_MMSI, FIRST_MMSI + 1, None, None))

    for escort_id in (40, 41):
        reports += make_voyage(
            FIRST_MMSI + escort_id,
            range(5000, 7000, escort_id),
            destination_point(CENTRE, 90, escort_id * 100),
        )
    for call_index in range(9):
        start = call_index * 9000 + MIDNIGHT - 18_500
        times = sorted(rng.sample(range(start, start + 5000), rng.choice([4, 21])))
        location = rng.choice([*PORT_LOCATIONS, CENTRE])
        reports += make_voyage(FIRST_MMSI + 50, times, location, start, sog=0.1)
    for location in (CENTRE, PORT_LOCATIONS[0]):
        reports += make_voyage(FIRST_MMSI + 60, rng.sample(range(2000), 40), location)
    return reports, incidents


def _corrupt_reports(reports: list[Report], rng: random.Random) -> list[Report]:
    """Inject corrupt fields, duplicates, same-timestamp conflicts and late arrivals."""
    corrupted_reports = []
    for row in reports:
        variants = [row] * rng.choice([1] * 8 + [2, 5])
        if rng.random() < 0.25:
            field = rng.choice(list(CORRUPT_FIELD_VALUES))
            corrupt_row = row | {field: rng.choice(CORRUPT_FIELD_VALUES[field])}
            variants = rng.choice(
                [[corrupt_row], [corrupt_row, corrupt_row], [corrupt_row, row]]
            )
        for variant in variants:
            corrupted_reports += delay_reports(
                [variant], rng.choice([0] * 12 + [1, 1, 2, 9, -1])
            )
    rng.shuffle(corrupted_reports)
    return corrupted_reports


def _generate_csv_lines(reports: list[Report], rng: random.Random) -> list[tuple]:
    lines_by_file: dict[str, list[str]] = {"header only.csv": [HEADER]}
    for row in reports:
        non_finite_overrides = {
            name: "Unknown"
            for name, value in row.items()
            if str(value) in ("nan", "-inf")
        }
        line = csv_line(row | non_finite_overrides)
        malformed_lines = [
            "",
            "   ",
            HEADER,
            "~" * 3000,
            line[:60],
            line + ",1,2",
            line.replace(",", ";")[:40],
        ]
        name = f"a+b %20={row['file_date'].day % 4}.csv"
        lines_by_file.setdefault(name, [line]).append(
            rng.choice(malformed_lines) if rng.random() < 0.1 else line
        )
    return [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_cases(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    valid_text = "T: x\n===\nVessel A MMSI: 1\nVessel B MMSI: 002\nTimestamp: 2021-03-14 02:30:00\n"
    valid_text += "Latitude: 55.5\nLongitude: -14.25\n"
    texts = [valid_text] * 6 + [
        valid_text.replace("\n", "\r"),
        valid_text.replace(": ", " :\t"),
        valid_text[:60],
        "",
    ]
    texts += [
        valid_text + suffix
        for suffix in ("Latitude: 55,5", "latitude:\n:", "Longitude: NaN")
    ]
    texts += [
        valid_text + "Vessel B MMSI: 1",
        valid_text + "Vessel A MMSI: " + "9" * 19,
    ]
    corruptions = [
        {"mmsi": None},
        {"mmsi": 3},
        {"latitude": NAN},
        {"ts_text": "2021-03-14 02:30"},
    ]
    corruptions += [{"ts_text": "2021-03-14 02:40:01"}]
    tracks = [
        {
            "case_id": case_id,
            "mmsi": mmsi,
            "vessel_name": rng.choice([None, "", " B", "A, Ø"]),
            "ts_text": f"2021-03-14 02:{rng.choice([20, 30, 40])}:00",
            "latitude": rng.choice([55.4, 55.5]),
            "longitude": rng.choice([14.1, 14.2]),
        }
        | (rng.choice(corruptions) if rng.random() < 0.1 else {})
        for case_id in range(2, 62)
        for mmsi in [1, 2] * 3
    ]
    return [(case_id, texts[case_id % len(texts)]) for case_id in range(60)], tracks
