"""Data quality reports on the raw feed and the effect of the cleaning rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnotnull,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)

from searoom.functions import rules
from searoom.functions.columns import all_of, finite, first_failed_rule, total
from searoom.functions.times import parse_report_time
from searoom.operators.cleaning import REPORT_COLUMNS, implied_speeds, parse_reports
from searoom.operators.tracks import POSITION_COLUMNS
from searoom.operators.vessels import cleaning_totals
from searoom.primitives.copies import (
    count_copies_within_batches,
    estimate_num_partitions,
)
from searoom.settings import DEFAULTS, STATIONARY_STATUSES, Settings
from searoom.sources.scratch import materialize
from searoom.sources.tables import REPORT_FIELDS

# Placeholder strings that indicate a missing value.
MISSING_TEXT = ("", "Unknown", "Unknown value", "Undefined")


def unpivot_steps(
    totals: DataFrame, label_col: str, steps: Mapping[str, list[Column]]
) -> DataFrame:
    """Unpivot a totals row into one row per step: `step_no`, name in `label_col`, and metrics."""
    step_structs = (
        struct(lit(step_no).alias("step_no"), lit(name).alias(label_col), *columns)
        for step_no, (name, columns) in enumerate(steps.items(), start=1)
    )
    return totals.select(inline(array(*step_structs)))


def sum_all_columns(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames, whose schemas may differ, and sum every column into a single row."""
    unioned = dfs[0]
    for df in dfs[1:]:
        unioned = unioned.unionByName(df, allowMissingColumns=True)
    return unioned.agg(*(total(name).alias(name) for name in unioned.columns))


def cleaning_funnel(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the input, dropped and output reports of each cleaning rule, in pipeline order."""
    row_rules = rules.validity_rules(settings) | rules.area_rules(settings)
    rule_names = list(row_rules)
    failed_rule = col("failed")
    passed_counts = [
        total(
            "received", failed_rule.isNull() | ~failed_rule.isin(rule_names[: i + 1])
        ).alias(name)
        for i, name in enumerate(rule_names)
    ]
    # Null out rejected reports except for the reason, so they shuffle as a few counted rows.
    validated = parse_reports(raw).withColumn("failed", first_failed_rule(row_rules))
    masked = validated.withColumns(
        {name: when(failed_rule.isNull(), col(name)) for name in REPORT_COLUMNS}
    )
    vessel_rule_totals = cleaning_totals(settings)
    totals = (
        implied_speeds(masked, settings, scope=["failed"])
        .groupBy("failed", "mmsi")
        .agg(
            total("copies").alias("received"),
            *(expr.alias(name) for name, expr in vessel_rule_totals.items()),
        )
        .agg(
            total("received").alias("received"),
            *passed_counts,
            *(
                total(name, failed_rule.isNull()).alias(name)
                for name in vessel_rule_totals
            ),
        )
    )
    step_names = ["received", *row_rules, *vessel_rule_totals]
    steps = {
        name: [
            col(prev_name).alias("rows_in"),
            (col(prev_name) - col(name)).alias("rows_dropped"),
            col(name).alias("rows_out"),
        ]
        for prev_name, name in zip(step_names, step_names[1:])
    }
    return unpivot_steps(totals, "rule_name", steps)


def field_quality_profile(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count missing and out-of-range values per delivery day and field in a single scan."""
    validity_checks = {
        "ts_text": parse_report_time("ts_text").isNotNull(),
        "mmsi": rules.has_vessel_id(settings),
        "latitude": col("latitude").between(*rules.LATITUDES),
        "longitude": col("longitude").between(*rules.LONGITUDES),
        "sog": rules.has_valid_speed(),
        "cog": rules.is_valid_direction("cog"),
        "heading": rules.is_valid_direction("heading"),
    }

    def profile_field(name: str, dtype: str) -> Column:
        is_missing = (finite(name) if dtype == "double" else col(name)).isNull()
        if dtype == "string":
            is_missing |= col(name).isin(*MISSING_TEXT)
        return struct(
            lit(name).alias("field_name"),
            count("*").alias("n_rows"),
            count_if(is_missing).alias("n_missing"),
            count_if(~is_missing & ~validity_checks.get(name, lit(True))).alias(
                "n_invalid"
            ),
        )

    profiles = array(
        *(profile_field(name, dtype) for name, dtype in REPORT_FIELDS.items())
    )
    per_day = raw.groupBy("file_date").agg(profiles.alias("profiles"))
    return per_day.select("file_date", inline("profiles"))


def feed_delivery_report(raw: DataFrame) -> DataFrame:
    """Count late, early, duplicate and conflicting reports per delivery day.

    A single shuffle co-locates potential duplicates and conflicts. Its partition count scales
    with the number of reports, so the rows per task stay bounded as the feed grows.
    """
    has_fix = all_of(
        isnotnull(value) for value in ("mmsi", "ts", *map(finite, POSITION_COLUMNS))
    )
    partition_key = when(has_fix, F.hash("mmsi", "ts")).otherwise(
        F.hash(*REPORT_FIELDS)
    )
    report_counts = (
        count_copies_within_batches(raw.select(*REPORT_FIELDS, "file_date"))
        .withColumn("ts", parse_report_time("ts_text"))
        .withColumn("kin", partition_key)
        .repartition(estimate_num_partitions(raw, raw.count()), "kin")
        .groupBy("kin", "ts", *REPORT_FIELDS, "file_date")
        .agg(F.sum("copies").alias("n"))
    )
    first_file_date = F.min("file_date").over(Window.partitionBy("kin", *REPORT_FIELDS))
    fix_window = Window.partitionBy("kin", "located", "mmsi", "ts")
    positions_match = all_of(
        F.min(name).over(fix_window) == F.max(name).over(fix_window)
        for name in POSITION_COLUMNS
    )
    days_late = datediff("file_date", to_date("ts"))
    return (
        report_counts.withColumns(
            {"original": col("file_date") == first_file_date, "located": has_fix}
        )
        .withColumn("conflicting", col("located") & ~positions_match)
        .groupBy("file_date")
        .agg(
            F.sum("n").alias("n_rows"),
            total("n", col("ts").isNull()).alias("n_unreadable"),
            total("n", days_late == 0).alias("n_on_time"),
            total("n", days_late > 0).alias("n_late"),
            total("n", days_late < 0).alias("n_ahead"),
            F.max(when(days_late > 0, days_late)).alias("max_days_late"),
            (F.sum("n") - count_if("original")).alias("n_repeats"),
            total("n", col("conflicting")).alias("n_conflicting"),
        )
    )


def keyword_exclusion_audit(
    positions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count matches per vessel and service keyword, flagging those with no whole-word match."""
    keyword_matches = array(
        *(
            struct(
                lit(keyword).alias("keyword"),
                rules.matches_keywords([keyword]).alias("hit"),
                rules.matches_keywords([keyword], whole_word=True).alias("whole_word"),
            )
            for keyword in settings.service_keywords
        )
    ).cast("array<struct<keyword: string, hit: boolean, whole_word: boolean>>")
    # Text is matched once per distinct name and type of a vessel, not once per report.
    return (
        positions.groupBy("mmsi", "vessel_name", "ship_type")
        .count()
        .select("mmsi", "vessel_name", "count", inline(keyword_matches))
        .filter("hit")
        .groupBy("mmsi", "keyword")
        .agg(
            F.sum("count").alias("n_hits"),
            total("count", col("whole_word")).alias("n_whole_word"),
            (~bool_or("whole_word")).alias("inside_word_only"),
            F.min("vessel_name").alias("example_name"),
        )
    )


def status_speed_conflicts(
    positions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find vessels under way with a stationary status, which excludes them from the search."""
    is_conflict = rules.is_under_way(settings)
    conflict_ts = when(is_conflict, col("ts"))
    return (
        positions.filter(col("navigational_status").isin(*STATIONARY_STATUSES))
        .groupBy("mmsi", "navigational_status")
        .agg(
            count("*").alias("n_reports"),
            count_if(is_conflict).alias("n_conflicts"),
            (count_if(is_conflict) / count("*")).alias("conflict_share"),
            F.min(conflict_ts).alias("first_ts"),
            F.max(conflict_ts).alias("last_ts"),
            F.max(when(is_conflict, col("sog"))).alias("max_sog"),
        )
        .filter(col("n_conflicts") > 0)
    )


def heavy_transmitters(raw: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the MMSIs that account for at least `min_share` of the feed.

    The counts are exact. Map-side aggregation leaves so little data to shuffle that a
    frequent-items sketch would save nothing.
    """
    counts = materialize(raw.filter(col("mmsi").isNotNull()).groupBy("mmsi").count())
    n_total = lit(counts.agg(total("count")).first()[0]).cast("bigint")
    return counts.select(
        "mmsi",
        col("count").alias("est_reports"),
        try_divide("count", n_total).alias("est_share"),
        n_total.alias("n_total"),
    ).filter(col("est_share") >= min_share)
