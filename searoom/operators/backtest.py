"""Backtest predicted approaches against observed encounters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, median

from searoom.functions.times import seconds_between, time_bucket
from searoom.operators.encounters import VESSEL_PAIR
from searoom.sources.scratch import materialize
from searoom.sources.tables import create_local_relation

LIMITS_M = (100, 250, 500)


def approach_warning_backtest(
    approaches: DataFrame,
    episodes: DataFrame,
    limits_m: Sequence[int] = LIMITS_M,
    horizon_s: int = 600,
) -> DataFrame:
    """Count warnings, false positives, events and detected events for each distance limit.

    A warning is a predicted approach within the limit, and an event is an episode within it. They
    match if the vessel pair is the same and the closest approach follows within `horizon_s`.
    `median_lead_s` is the median lead time of the first warning for each detected event.
    """
    limit = explode(lit(list(limits_m))).alias("limit_m")
    warnings = (
        materialize(approaches)
        .select("*", limit)
        .filter(col("cpa_m") <= col("limit_m"))
    )
    events = episodes.select("*", limit).filter(col("min_dist_m") <= col("limit_m"))

    keys = ["limit_m", *VESSEL_PAIR]
    bucket = time_bucket("closest_ts", horizon_s)
    matches = materialize(
        warnings.select(*keys, "ts", time_bucket("ts", horizon_s).alias("block"))
        .join(
            events.withColumn("block", explode(array(bucket - 1, bucket))),
            [*keys, "block"],
        )
        .select(
            *keys,
            "ts",
            "closest_ts",
            seconds_between("ts", "closest_ts").alias("lead_s"),
        )
        .filter(col("lead_s").between(1, horizon_s))
    )
    lead_times = matches.groupBy(*keys, "closest_ts").agg(
        F.max("lead_s").alias("lead_s")
    )
    dfs_by_label = {
        "warning": warnings.select("limit_m"),
        "confirmed": matches.select(*keys, "ts").distinct().select("limit_m"),
        "event": events.select("limit_m"),
        "announced": lead_times.select("limit_m", "lead_s"),
    }
    combined = create_local_relation(
        episodes.sparkSession, list(zip(limits_m)), "limit_m int"
    )
    for label, df in dfs_by_label.items():
        combined = combined.unionByName(
            df.withColumn(label, lit(True)), allowMissingColumns=True
        )
    return combined.groupBy("limit_m").agg(
        count("warning").alias("n_warnings"),
        (count("warning") - count("confirmed")).alias("n_unconfirmed"),
        count("event").alias("n_events"),
        count("announced").alias("n_announced"),
        # The exact median keeps a count per distinct value, and there are at most `horizon_s`.
        median("lead_s").alias("median_lead_s"),
    )
