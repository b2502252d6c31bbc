"""Build and analyse tracks: time-ordered points, deduplicated per vessel and second."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    lit,
    median,
    sequence,
    struct,
    to_date,
    when,
)

from searoom.functions import rules
from searoom.functions.columns import is_true, least_by
from searoom.functions.geo import (
    course_difference,
    distance_nm,
    interpolate,
    knots,
    point,
)
from searoom.functions.times import bucket_start, epoch_seconds, seconds_between
from searoom.operators.cleaning import FIX_COLUMNS, REPORT_ORDER
from searoom.primitives.sequences import (
    as_span,
    sessionize,
    with_near_neighbours,
    with_neighbours,
)
from searoom.settings import DEFAULTS, Settings
from searoom.units import MINUTE_S

POSITION_COLUMNS = ("latitude", "longitude")


def filter_usable_reports(valid_reports: DataFrame) -> DataFrame:
    """Keep reports with valid coordinates and speed, and set invalid courses to null."""
    course = when(rules.is_valid_direction(), col("cog"))
    return valid_reports.filter(
        rules.has_valid_coordinates() & rules.has_valid_speed()
    ).withColumn("cog", course)


def track_points(valid_reports: DataFrame, through: str = "cog") -> DataFrame:
    """Deduplicate usable reports per vessel and second, keeping the first in `REPORT_ORDER`.

    Only columns up to and including `through` are selected. Later columns only break ties, so
    pruning them leaves the values unchanged and greatly reduces the shuffle size.
    """
    value_cols = REPORT_ORDER[1 : REPORT_ORDER.index(through) + 1]
    deduplicated = (
        filter_usable_reports(valid_reports)
        .groupBy("mmsi", "ts")
        .agg(least_by(*value_cols).alias("chosen"))
    )
    return deduplicated.select("mmsi", "ts", "chosen.*")


def build_counted_track_points(valid_reports: DataFrame) -> DataFrame:
    """Build track points with all columns, plus counts of source reports and distinct positions."""
    return (
        filter_usable_reports(valid_reports)
        .groupBy("mmsi", *FIX_COLUMNS)
        .agg(
            least_by(*REPORT_ORDER[len(FIX_COLUMNS) :]).alias("details"),
            count("*").alias("n_reports"),
        )
        .groupBy("mmsi", "ts")
        .agg(
            least_by(*POSITION_COLUMNS, "details.*").alias("chosen"),
            F.sum("n_reports").alias("n_reports"),
            count("*").alias("n_positions"),
        )
        .select("mmsi", "ts", "chosen.*", "n_reports", "n_positions")
    )


def with_step_metrics(points: DataFrame) -> DataFrame:
    """Add `step_nm` and `step_kn`, the distance and implied speed from the `previous` point."""
    with_distance = points.withColumn(
        "step_nm", distance_nm(point("previous"), point())
    )
    return with_distance.withColumn(
        "step_kn", knots("step_nm", seconds_between("previous.ts", "ts"))
    )


def track_segments(points: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sessionize tracks into segments separated by long reporting gaps.

    Position jumps are counted but excluded from the distance.
    """
    is_jump = is_true(col("step_kn") > settings.max_speed_kn)
    metrics = {
        "n_points": lit(1),
        "sog": col("sog"),
        "distance_nm": coalesce(when(~is_jump, col("step_nm")), lit(0.0)),
        "n_jumps": is_jump.cast("int"),
    }
    steps = with_step_metrics(
        with_near_neighbours(points, POSITION_COLUMNS, settings.segment_gap_s)
    )
    spans = steps.withColumns(metrics).select("mmsi", *as_span("ts"), *metrics)
    segments = sessionize(
        spans, ["mmsi"], settings.segment_gap_s, dict.fromkeys(metrics, F.sum)
    )
    prev_end_ts = lag("end_ts").over(Window.partitionBy("mmsi").orderBy("session_no"))
    return segments.select(
        "mmsi",
        col("session_no").alias("segment_no"),
        "start_ts",
        "end_ts",
        "n_points",
        (col("sog") / col("n_points")).alias("mean_sog"),
        "distance_nm",
        "n_jumps",
        seconds_between(prev_end_ts, "start_ts").alias("gap_before_s"),
    )


def build_track_legs(points: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build one leg per point, covering the interval from `first_second` to `last_second`.

    A leg covers its point's own second. It also covers every second after the `previous` point if
    that point is within the interpolation gap and the step is not a jump. Legs never overlap.
    """
    steps = with_step_metrics(
        with_near_neighbours(points, POSITION_COLUMNS, settings.interpolation_gap_s)
    )
    leg_start = when(
        col("step_kn") <= settings.max_speed_kn, epoch_seconds("previous.ts") + 1
    )
    return steps.withColumn("last_second", epoch_seconds("ts")).select(
        "mmsi",
        *FIX_COLUMNS,
        "previous",
        coalesce(leg_start, "last_second").alias("first_second"),
        "last_second",
    )


def position_on_leg(second: Column) -> list[Column]:
    """Linearly interpolate `latitude` and `longitude` at the given second of a leg."""
    start = col("first_second") - 1
    end = col("last_second")
    interpolated = interpolate(
        point("previous"), point(), (second - start) / (end - start)
    )
    return [
        when(second == end, col(name)).otherwise(value).alias(name)
        for name, value in zip(POSITION_COLUMNS, interpolated)
    ]


def explode_range(first: Column, last: Column) -> Column:
    """Generate one row per integer from `first` to `last` inclusive, or none for an empty range."""
    return explode(when(first <= last, sequence(first, last)))


def interpolate_positions(
    requests: DataFrame, points: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the vessel's `position` struct at each row's `second`, dropping rows no leg covers."""
    second = col("second")
    first = col("first_second")
    last = col("last_second")
    minutes = explode_range(floor(first / MINUTE_S), floor(last / MINUTE_S))
    keyed_requests = requests.select(
        "mmsi",
        "second",
        floor(second / MINUTE_S).alias("minute"),
        struct("*").alias("asked"),
    )
    return (
        build_track_legs(points, settings)
        .withColumn("minute", minutes)
        .join(keyed_requests, ["mmsi", "minute"])
        .filter(second.between(first, last))
        .select("asked.*", struct(*position_on_leg(second)).alias("position"))
    )


def resampled_tracks(
    points: DataFrame, settings: Settings = DEFAULTS, interval_s: int = MINUTE_S
) -> DataFrame:
    """Resample vessel positions onto a shared, regular time grid, without extrapolating."""
    ticks = explode_range(
        ceil(col("first_second") / interval_s), floor(col("last_second") / interval_s)
    )
    second = col("tick") * interval_s
    return (
        build_track_legs(points, settings)
        .withColumn("tick", ticks)
        .select(
            "mmsi",
            bucket_start("tick", interval_s).alias("minute_ts"),
            *position_on_leg(second),
            (second != col("last_second")).alias("interpolated"),
        )
    )


def shared_mmsi_suspects(
    points: DataFrame,
    settings: Settings = DEFAULTS,
    min_jump_nm: float = 1.0,
    min_jumps: int = 10,
    max_steps_per_jump: int = 5,
) -> DataFrame:
    """Find the days on which frequent position jumps suggest that several vessels share an MMSI."""
    is_jump = (col("step_nm") > min_jump_nm) & (col("step_kn") > settings.max_speed_kn)
    n_jumps = col("n_jumps")
    return (
        with_step_metrics(with_neighbours(points, ["mmsi"], ["ts"], FIX_COLUMNS))
        .groupBy("mmsi", to_date("ts").alias("report_date"))
        .agg(
            count("step_nm").alias("n_steps"),
            count_if(is_jump).alias("n_jumps"),
            # Group size is bounded: at most one step per second of the day.
            median(when(is_jump, col("step_nm"))).alias("median_jump_nm"),
        )
        .filter(
            (n_jumps >= min_jumps) & (n_jumps * max_steps_per_jump >= col("n_steps"))
        )
    )


def sharp_manoeuvres(
    points: DataFrame,
    settings: Settings = DEFAULTS,
    max_gap_s: int = 60,
    min_turn_deg: float = 30.0,
) -> DataFrame:
    """Find short steps where a vessel under way turns sharply or loses at least half its speed."""
    sog_before = col("sog_before")
    return (
        with_near_neighbours(points, ["sog", "cog"], max_gap_s)
        .select(
            "mmsi",
            "ts",
            course_difference("previous.cog", "cog").alias("turn_deg"),
            col("previous.sog").alias("sog_before"),
            col("sog").alias("sog_after"),
        )
        .filter(sog_before >= settings.under_way_sog)
        .filter(
            (col("turn_deg") >= min_turn_deg) | (col("sog_after") <= sog_before / 2)
        )
    )
