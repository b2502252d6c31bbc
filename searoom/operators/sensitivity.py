"""Sensitivity analysis of the detection rules. Each comparison runs the pair search only once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
)

from searoom.functions import rules
from searoom.functions.columns import any_of, is_true, total
from searoom.operators.cleaning import is_moving_vessel, mean_sog
from searoom.operators.encounters import (
    CANDIDATE_KEY,
    VESSEL_PAIR,
    find_encounter_pairs,
    flatten_pairs,
    select_motion_columns,
    on_differing_courses,
)
from searoom.operators.quality import sum_all_columns, unpivot_steps
from searoom.operators.traffic import cell_presence, neighbourhoods
from searoom.primitives.joins import lookup_join
from searoom.primitives.proximity import find_close_pairs
from searoom.primitives.ranks import top_k_rows, with_row_number
from searoom.settings import DEFAULTS, FISHING_STATUS, Settings
from searoom.sources.scratch import materialize
from searoom.sources.tables import to_ddl, create_local_relation

STANDARD_VARIANT = "standard"


def pair_rule_funnel(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the report pairs in adjacent grid cells and those remaining after each pair rule."""
    rules.validate_grid_size(settings)
    # Halve the sum because each pair is counted once per side, possibly in different cells.
    adjacent_total = neighbourhoods(
        cell_presence(clean, settings, settings.bucket_s)
    ).agg((F.sum("n_pairs") / 2).cast("bigint").alias("neighbours"))
    weight = col("a.copies") * col("b.copies")
    both_under_way = least("sog_1", "sog_2") >= settings.under_way_sog
    close_pair_counts = (
        flatten_pairs(
            find_close_pairs(
                select_motion_columns(clean, "copies"),
                settings.max_dist_m,
                settings.bucket_s,
            )
        )
        .groupBy(*CANDIDATE_KEY)
        .agg(
            total(weight).alias("distance"),
            total(weight, both_under_way).alias("speed"),
            total(weight, both_under_way & on_differing_courses(settings)).alias(
                "course"
            ),
        )
        .withColumn("distinct_times", (col("course") > 0).cast("bigint"))
        .drop(*CANDIDATE_KEY)
    )
    totals = sum_all_columns(adjacent_total, close_pair_counts)
    stages = {name: [col(name).alias("n_pairs")] for name in totals.columns}
    return unpivot_steps(totals, "stage", stages)


def threshold_sweep(
    clean: DataFrame,
    settings: Settings = DEFAULTS,
    distances_m: Sequence[int] = (100, 250, 500, 1000),
    speeds_kn: Sequence[int] = (2, 5, 8),
    course_diffs: Sequence[int] = (0, 20, 45),
) -> DataFrame:
    """Compute candidate count, vessel pair count and minimum distance per threshold combination."""
    loosest_settings = replace(
        settings,
        max_dist_m=max(distances_m),
        under_way_sog=min(speeds_kn),
        min_course_diff=min(course_diffs),
    )
    thresholds = {
        "max_dist_m": distances_m,
        "min_sog": speeds_kn,
        "min_course_diff": course_diffs,
    }

    # Shuffle one row per candidate, holding its distance for each speed and course threshold pair.
    def build_min_distance_agg(min_sog: int, min_course_diff: int) -> Column:
        meets_thresholds = (least("sog_1", "sog_2") >= min_sog) & (
            col("course_diff") >= min_course_diff
        )
        return struct(
            lit(min_sog).alias("min_sog"),
            lit(min_course_diff).alias("min_course_diff"),
            F.min(when(meets_thresholds, col("dist_m"))).alias("dist_m"),
        )

    min_distances = array(
        *(build_min_distance_agg(*pair) for pair in product(speeds_kn, course_diffs))
    )
    per_vessel_pair = (
        find_encounter_pairs(select_motion_columns(clean), loosest_settings)
        .groupBy(*CANDIDATE_KEY)
        .agg(min_distances.alias("outcomes"))
        .select(*VESSEL_PAIR, inline("outcomes"))
        .withColumn("max_dist_m", explode(lit(list(distances_m))))
        .filter(col("dist_m") <= col("max_dist_m"))
        .groupBy(*thresholds, *VESSEL_PAIR)
        .agg(count("*").alias("n_candidates"), F.min("dist_m").alias("dist_m"))
    )
    threshold_grid = create_local_relation(
        clean.sparkSession,
        list(product(*thresholds.values())),
        to_ddl(dict.fromkeys(thresholds, "int")),
    )
    return (
        per_vessel_pair.unionByName(threshold_grid, allowMissingColumns=True)
        .groupBy(*thresholds)
        .agg(
            total("n_candidates").alias("n_candidates"),
            count("mmsi_1").alias("n_vessel_pairs"),
            F.min("dist_m").alias("closest_m"),
        )
    )


def build_exclusion_variants(settings: Settings) -> dict[str, Settings]:
    """Return the standard settings and variants that include fishing, service craft or both."""
    statuses = tuple(
        status for status in settings.excluded_statuses if status != FISHING_STATUS
    )
    with_fishing = replace(settings, excluded_statuses=statuses)
    return {
        STANDARD_VARIANT: settings,
        "with_fishing": with_fishing,
        "with_service": replace(settings, service_keywords=()),
        "with_both": replace(with_fishing, service_keywords=()),
    }


def exclusion_rule_comparison(
    reports: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each variant's closest vessel pairs with their rank under the standard rules.

    `reports` is the output of `implied_speeds`.
    """
    variants = build_exclusion_variants(settings)
    shared_variants = [
        when(col(f"a.{name}") & col(f"b.{name}"), name) for name in variants
    ]
    closest = F.min(struct("dist_m", col("time_1").alias("event_ts")))
    pairs = materialize(
        find_encounter_pairs(_filter_clean_in_any_variant(reports, variants), settings)
        .withColumn("rule_set", explode(array(*shared_variants)))
        .filter(col("rule_set").isNotNull())
        .groupBy("rule_set", *VESSEL_PAIR)
        .agg(closest.alias("closest"))
        .select("rule_set", *VESSEL_PAIR, "closest.*")
    )
    order_cols = ["dist_m", *VESSEL_PAIR]
    standard_pairs = pairs.filter(col("rule_set") == STANDARD_VARIANT).select(
        *order_cols
    )
    standard_ranks = with_row_number(standard_pairs, order_cols, "standard_rank").drop(
        "dist_m"
    )
    return (
        top_k_rows(pairs, order_cols, settings.top_k, per=["rule_set"])
        .join(standard_ranks, list(VESSEL_PAIR), "left")
        .select(
            "rule_set", "rank_no", *VESSEL_PAIR, "event_ts", "dist_m", "standard_rank"
        )
    )


def _filter_clean_in_any_variant(
    reports: DataFrame, variants: Mapping[str, Settings]
) -> DataFrame:
    """Keep reports that are clean under any variant, adding a boolean column per variant."""
    rule_flags = {
        name: struct(
            rules.has_allowed_status(variant).alias("ordinary"),
            (rules.is_moving(variant) & ~rules.is_service_craft(variant)).alias(
                "wanted"
            ),
        )
        for name, variant in variants.items()
    }
    plausible_reports = materialize(
        select_motion_columns(
            reports.filter("plausible").withColumns(rule_flags), "copies", *variants
        )
    )
    idle_flags = {
        f"idle_{name}": ~is_moving_vessel(mean_sog(col(f"{name}.ordinary")), variant)
        for name, variant in variants.items()
    }
    idle_vessels = (
        plausible_reports.groupBy("mmsi")
        .agg(*(is_idle.alias(name) for name, is_idle in idle_flags.items()))
        .filter(any_of(map(col, idle_flags)))
    )
    clean_flags = {
        name: col(f"{name}.ordinary")
        & col(f"{name}.wanted")
        & ~is_true(col(f"idle_{name}"))
        for name in variants
    }
    flagged = lookup_join(
        plausible_reports, idle_vessels, ["mmsi"], "left"
    ).withColumns(clean_flags)
    return select_motion_columns(flagged, *variants).filter(any_of(map(col, variants)))
