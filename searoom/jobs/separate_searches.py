"""Run many independent searches in one Spark job: one per file date, or one per watch area.

The date or area is part of every shuffle key, so the searches share their scans instead of looping.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rank

from searoom.functions import rules
from searoom.functions.times import time_bucket
from searoom.jobs.merges import merge_loaded_days, get_unloaded_days
from searoom.operators.cleaning import (
    clean_positions,
    implied_speeds,
    filter_moving_traffic,
    valid_reports,
)
from searoom.operators.encounters import (
    VESSEL_PAIR,
    aggregate_candidates_by_bucket,
    find_candidates,
    top_encounters,
)
from searoom.operators.places import join_watch_areas
from searoom.primitives.joins import lookup_join
from searoom.settings import DEFAULTS, Settings
from searoom.sources.deliveries import filter_by_file_dates
from searoom.sources.scratch import materialize
from searoom.sources.stored_table import StoredTable
from searoom.sources.tables import create_local_relation

log = logging.getLogger(__name__)

DAYS_PER_BATCH = 7


def backfill_daily_searches(
    raw: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
    first_day: date = date.min,
    last_day: date = date.max,
    days_per_step: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Search each file date in a range independently and return each date's closest encounter.

    Results are written to the `top_encounters` table, partitioned by file date. Dates are processed
    in batches of `days_per_step`, and a restart skips completed batches.
    """
    spark = raw.sparkSession
    top_table = StoredTable(
        spark, f"{output_dir}/top_encounters", partition_by="file_date"
    )
    completed = StoredTable(spark, f"{output_dir}/days")
    in_range = col("file_date").between(first_day.isoformat(), last_day.isoformat())
    pending = get_unloaded_days(completed, raw.filter(in_range))
    while pending or not completed.exists:
        batch = pending[:days_per_step]
        clean = clean_positions(
            filter_by_file_dates(raw, batch), settings, ["file_date"]
        )
        days = create_local_relation(spark, [(day,) for day in batch], "file_date date")
        results = _run_grouped_searches(days, clean, top_table, batch, settings)
        completed.append(results, file_dates=merge_loaded_days(completed, batch))
        pending = pending[len(batch) :]
        log.info("searched %d days, %d to go", len(batch), len(pending))
    return completed.read().filter(in_range)


def search_watch_areas(
    raw: DataFrame, areas: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Search each watch area independently and return each area's closest encounter.

    The search area in `settings` is ignored. Results are written to the `top_encounters` table,
    partitioned by area.
    """
    top_table = StoredTable(
        raw.sparkSession, f"{output_dir}/top_encounters", partition_by="area_id"
    )
    valid = valid_reports(raw.filter(rules.has_valid_coordinates()), settings)
    in_area = join_watch_areas(valid, areas).select("area_id", *valid.columns)
    clean = filter_moving_traffic(
        implied_speeds(in_area, settings, ["area_id"]), settings, ["area_id"]
    )
    counts = in_area.groupBy("area_id").agg(count("*").alias("n_reports"))
    searches = (
        areas.select("area_id").join(counts, "area_id", "left").fillna(0, ["n_reports"])
    )
    return _run_grouped_searches(searches, clean, top_table, None, settings)


def _run_grouped_searches(
    searches: DataFrame,
    clean: DataFrame,
    top_table: StoredTable,
    overwrite_partitions: list[date] | None,
    settings: Settings,
) -> DataFrame:
    """Write each search's top encounters and add its counts and closest encounter to its row.

    The first column of `searches` is the grouping key and must also be present in `clean`.
    """
    key = searches.columns[0]
    buckets = materialize(aggregate_candidates_by_bucket(clean, settings, [key]))
    # The top k candidates lie in the k buckets with the smallest distances, including ties.
    bucket_rank = rank().over(Window.partitionBy(key).orderBy("dist_m"))
    top_buckets = buckets.withColumn("place", bucket_rank).filter(
        col("place") <= settings.top_k
    )
    join_keys = [key, "time_bucket"]
    bucketed = clean.withColumn("time_bucket", time_bucket("ts", settings.bucket_s))
    pruned = materialize(
        lookup_join(bucketed, top_buckets.select(*join_keys), join_keys, "left_semi")
    )
    candidates = find_candidates(pruned, settings, [key])
    top_table.replace(
        top_encounters(candidates, settings.top_k, [key]), overwrite_partitions
    )
    closest = top_table.read(overwrite_partitions).filter(col("rank_no") == 1)
    event = closest.select(key, *VESSEL_PAIR, col("time_1").alias("event_ts"), "dist_m")
    return (
        searches.join(
            clean.groupBy(key).agg(F.sum("copies").alias("n_clean")), key, "left"
        )
        .join(
            buckets.groupBy(key).agg(F.sum("n_candidates").alias("n_candidates")),
            key,
            "left",
        )
        .join(event, key, "left")
        .fillna(0, ["n_clean", "n_candidates"])
    )
