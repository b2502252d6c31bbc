"""Search results represented as a *case*: a summary text and a track file.

Summaries are rows of (`case_id`, `summary_text`); tracks follow the `case_tracks` schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    btrim,
    coalesce,
    col,
    concat,
    count,
    expr,
    format_string,
    greatest,
    inline,
    least,
    lit,
    max_by,
    posexplode,
    split,
    struct,
    when,
)

from searoom.functions import rules
from searoom.functions.columns import (
    finite,
    first_failed_rule,
    greatest_by,
    is_true,
    least_by,
    parse_decimal,
)
from searoom.functions.geo import map_aspect
from searoom.functions.times import (
    format_result_time,
    parse_result_time,
    interval_seconds,
)
from searoom.operators.cleaning import FIX_COLUMNS
from searoom.primitives.copies import deduplicate_with_counts
from searoom.settings import DEFAULTS, Settings

# The first two lines of a summary file; the labelled lines follow.
SUMMARY_HEADING = ("CLOSE ENCOUNTER SEARCH: FINDINGS", "=" * 40)

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

EVENT_COLUMNS = ("event_ts", "event_lat", "event_lon")
TRACK_SORT_COLUMNS = ("case_id", "mmsi", *FIX_COLUMNS, "vessel_name")


def build_summary_lines(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Format each row of `candidates_to_events` as labelled lines (`line_no`, `line_text`)."""
    # Unlike format_string, format_number rounds the exact binary value to the nearest decimal.
    values_by_label = {
        "Vessel A MMSI": col("mmsi_a"),
        "Vessel A Name": coalesce("name_a", lit("None")),
        "Vessel B MMSI": col("mmsi_b"),
        "Vessel B Name": coalesce("name_b", lit("None")),
        "Timestamp": format_result_time("ts_a"),
        "Latitude": expr("format_number(event_lat, '0.000000')"),
        "Longitude": expr("format_number(event_lon, '0.000000')"),
        "Min distance": expr("format_number(dist_m, '0.0') || ' m'"),
    }
    lines = (
        struct(
            lit(line_no).alias("line_no"),
            concat(lit(f"{label}: "), value.cast("string")).alias("line_text"),
        )
        for line_no, (label, value) in enumerate(
            values_by_label.items(), start=len(SUMMARY_HEADING) + 1
        )
    )
    return events.select(*keep, inline(array(*lines)))


def parse_summary_fields(summaries: DataFrame) -> DataFrame:
    """Split each summary's `label: value` lines on the first colon; keep a label's last value."""
    lines = posexplode(split("summary_text", r"[\r\n]")).alias("line_no", "line")
    name, value = (
        btrim(split("line", ":", 2)[index], lit(WHITESPACE)) for index in (0, 1)
    )
    return (
        summaries.select("case_id", lines)
        .filter(col("line").contains(":"))
        .groupBy("case_id", name.alias("field_name"))
        .agg(max_by(value, "line_no").alias("field_value"))
    )


def parse_case_events(summaries: DataFrame) -> DataFrame:
    """Parse the event time, position and both MMSIs from each summary.

    Unparseable values become null. Summaries with no fields are omitted.
    """

    def get_field(label: str) -> Column:
        return F.max(when(col("field_name") == label, col("field_value")))

    def parse_mmsi(label: str) -> Column:
        return when(
            get_field(label).rlike(r"\A\d{1,18}\z"), get_field(label).try_cast("bigint")
        )

    return (
        parse_summary_fields(summaries)
        .groupBy("case_id")
        .agg(
            parse_result_time(get_field("Timestamp")).alias("event_ts"),
            parse_decimal(get_field("Latitude")).alias("event_lat"),
            parse_decimal(get_field("Longitude")).alias("event_lon"),
            parse_mmsi("Vessel A MMSI").alias("mmsi_a"),
            parse_mmsi("Vessel B MMSI").alias("mmsi_b"),
        )
    )


def _parse_tracks(tracks: DataFrame) -> DataFrame:
    parsed_cols = {
        "ts": parse_result_time("ts_text"),
        "latitude": finite("latitude"),
        "longitude": finite("longitude"),
    }
    return tracks.withColumns(parsed_cols).withColumn(
        "drawable", rules.has_fields("mmsi", *FIX_COLUMNS)
    )


def build_chart_points(events: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the drawable track rows, deduplicated with a `copies` count.

    Only includes cases whose event from `parse_case_events` has a timestamp and a position.
    """
    drawable = deduplicate_with_counts(
        _parse_tracks(tracks).filter("drawable").select(*TRACK_SORT_COLUMNS)
    )
    return drawable.join(
        events.filter(rules.has_fields(*EVENT_COLUMNS)), "case_id", "left_semi"
    )


def chart_marks(events: DataFrame, points: DataFrame) -> DataFrame:
    """Return the label, track endpoints and event per case and vessel in `build_chart_points`."""
    first_fix = least_by(*FIX_COLUMNS)
    last_fix = greatest_by(*FIX_COLUMNS)
    first_name = least_by(*FIX_COLUMNS, "vessel_name", where=col("vessel_name") != "")[
        "vessel_name"
    ]
    mmsi_str = col("mmsi").cast("string")
    track_summaries = points.groupBy("case_id", "mmsi").agg(
        format_string("%s (%s)", coalesce(first_name, mmsi_str), mmsi_str).alias(
            "label"
        ),
        F.sum("copies").alias("n_points"),
        first_fix["latitude"].alias("start_lat"),
        first_fix["longitude"].alias("start_lon"),
        last_fix["latitude"].alias("end_lat"),
        last_fix["longitude"].alias("end_lon"),
    )
    markers = track_summaries.join(events.select("case_id", *EVENT_COLUMNS), "case_id")
    return markers.withColumn("aspect", map_aspect("event_lat"))


def case_archive_audit(
    summaries: DataFrame, tracks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each case's summary and track file, returning the first failed check or `ok`."""
    vessel_stats = (
        _parse_tracks(tracks)
        .groupBy("case_id", "mmsi")
        .agg(
            count("*").alias("n_track_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            bool_and("drawable").alias("drawable"),
        )
    )
    case_stats = vessel_stats.groupBy("case_id").agg(
        F.sum("n_track_rows").alias("n_track_rows"),
        count("mmsi").alias("n_vessels"),
        F.min("mmsi").alias("least_mmsi"),
        F.max("mmsi").alias("greatest_mmsi"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        bool_and("drawable").alias("drawable"),
    )
    event_ts = col("event_ts")
    max_offset = interval_seconds(settings.track_window_s)
    outside_window = (col("first_ts") < event_ts - max_offset) | (
        col("last_ts") > event_ts + max_offset
    )
    checks = {
        "no_summary": col("has_summary"),
        "no_tracks": col("n_track_rows") > 0,
        "bad_summary": rules.has_fields(*EVENT_COLUMNS, "mmsi_a", "mmsi_b"),
        "other_vessels": (col("n_vessels") <= 2)
        & (col("least_mmsi") == least("mmsi_a", "mmsi_b"))
        & (col("greatest_mmsi") == greatest("mmsi_a", "mmsi_b")),
        "outside_window": ~is_true(outside_window),
        "damaged_rows": col("drawable"),
    }
    return (
        summaries.select("case_id", lit(True).alias("has_summary"))
        .join(parse_case_events(summaries), "case_id", "left")
        .join(case_stats, "case_id", "full")
        .select(
            "case_id",
            coalesce("n_track_rows", lit(0)).alias("n_track_rows"),
            coalesce(first_failed_rule(checks), lit("ok")).alias("finding"),
        )
    )
