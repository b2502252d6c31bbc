"""Predict the destination port and arrival time of a vessel that has left port.

Each candidate port is scored by naive Bayes on a few binned features. The features are relative,
such as the port's bearing from the vessel's course, so they generalize to unseen routes. The ETA is
the sailing time at the vessel's speed plus the typical delay for the remaining distance.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    map_from_arrays,
    percentile_approx,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from searoom.functions.columns import greatest_by
from searoom.functions.geo import distance_m, initial_bearing, point, signed_angle
from searoom.functions.times import (
    epoch_seconds,
    from_epoch_seconds,
    interval_seconds,
    seconds_between,
)
from searoom.operators.places import port_passages, stationary_stops
from searoom.operators.tracks import POSITION_COLUMNS
from searoom.primitives.joins import lookup_join, window_join
from searoom.primitives.proximity import distance_join
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize
from searoom.sources.stored_table import StoredTable
from searoom.units import METRES_PER_NM, METRES_PER_SECOND_PER_KNOT

ROUTE_KEY = ("from_port_id", "port_id")
# A passage lasts at most a day, and few ships exceed 25 knots.
MAX_PORT_DISTANCE_M = 24 * 25 * METRES_PER_NM
# Within this distance of a port, speed and course are poor predictors of the voyage.
HARBOUR_M = 2000.0
DEFAULT_SPEED_KN = 12.0
# Additive smoothing for each feature bin, as a fraction of one vessel's weight.
PRIOR_WEIGHT = 0.05


def passage_points(
    points: DataFrame, ports: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return track points between port stops, with both ports, `departure_ts` and `arrival_ts`."""
    window_bounds = {
        "from_ts": col("departure_ts") + interval_seconds(1),
        "to_ts": col("arrival_ts") - interval_seconds(1),
    }
    passages = port_passages(stationary_stops(points, ports, settings)).drop("hours")
    return window_join(passages.withColumns(window_bounds), points)


@dataclass(frozen=True)
class ArrivalForecaster:
    """Destination and ETA model: route counts, feature bin log odds, typical speed and delays."""

    routes: DataFrame
    log_odds: dict[str, float]
    speed_kn: float
    delays_s: dict[str, float]

    @classmethod
    def fit(
        cls, points: DataFrame, ports: DataFrame, settings: Settings = DEFAULTS
    ) -> ArrivalForecaster:
        """Fit on `passage_points` output, weighting vessels equally regardless of report count."""
        points = materialize(points)
        cruise_sog = when(col("sog") >= settings.under_way_sog, col("sog"))
        weight = (1 / count("*")).alias("weight")
        vessels = materialize(
            points.groupBy("mmsi").agg(weight, avg(cruise_sog).alias("kn"))
        )
        speed_kn = round(vessels.agg(avg("kn")).first()[0] or DEFAULT_SPEED_KN, 1)
        by_route = points.groupBy("from_port_id", col("to_port_id").alias("port_id"))
        passage_count = count_distinct("mmsi", "departure_ts").alias("passages")
        routes = materialize(by_route.agg(passage_count))

        # Exclude each passage from its own route count to avoid target leakage.
        is_destination = col("port_id") == col("to_port_id")
        weighted = lookup_join(points, vessels.drop("kn"), ["mmsi"])
        candidates = _candidate_destinations(weighted, routes, ports)
        candidates = candidates.withColumn(
            "passages", col("passages") - is_destination.cast("int")
        )
        feature_bins = candidates.withColumn(
            "clue", explode(array(*_binned_features()))
        )
        bin_weights = (
            feature_bins.groupBy("clue", is_destination).agg(F.sum("weight")).collect()
        )

        delay_s = seconds_between("ts", "arrival_ts") - _remaining_sailing_time_s(
            speed_kn, settings
        )
        by_vessel = candidates.filter(is_destination).groupBy(
            _distance_bin().alias("band"), "mmsi"
        )
        by_bin = by_vessel.agg(
            percentile_approx(delay_s, 0.5).alias("delay_s")
        ).groupBy("band")
        delays = by_bin.agg(F.round(percentile_approx("delay_s", 0.5), -1)).collect()
        return cls(routes, _log_odds(bin_weights), speed_kn, dict(delays))

    def predict(
        self, points: DataFrame, ports: DataFrame, settings: Settings = DEFAULTS
    ) -> DataFrame:
        """Predict the destination port and arrival time for track points with a `from_port_id`.

        Each point is predicted independently. A model fitted on no data picks the port whose
        bearing is closest to the vessel's course.
        """
        score = sum(
            _lookup_or_zero(self.log_odds, feature) for feature in _binned_features()
        )
        best = greatest_by(
            score, -col("off_bow"), -col("to_go_m"), "port_id", "to_go_m"
        )
        predictions = (
            _candidate_destinations(points, self.routes, ports)
            .groupBy("mmsi", "ts", "from_port_id", "sog", "sailed_m")
            .agg(
                best["port_id"].alias("pred_port_id"), best["to_go_m"].alias("to_go_m")
            )
        )
        remaining_s = _remaining_sailing_time_s(
            self.speed_kn, settings
        ) + _lookup_or_zero(self.delays_s, _distance_bin())
        arrival = from_epoch_seconds(
            epoch_seconds("ts") + greatest(ceil(remaining_s), lit(1))
        )
        return predictions.select(
            "mmsi",
            "ts",
            "from_port_id",
            "pred_port_id",
            arrival.alias("pred_arrival_ts"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the routes as a table, with the other model parameters as its metadata."""
        params = {
            "log_odds": self.log_odds,
            "speed_kn": self.speed_kn,
            "delays_s": self.delays_s,
        }
        StoredTable(spark, path).replace(self.routes, **params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ArrivalForecaster:
        """Load the model most recently saved to `path`."""
        table = StoredTable(spark, path)
        return cls(table.read(), **table.progress)


def _candidate_destinations(
    points: DataFrame, routes: DataFrame, ports: DataFrame
) -> DataFrame:
    """Return one row per point and candidate destination, with distances and angles.

    Candidates are the ports within range of the origin and those on known routes from it. The two
    lowest port ids are always included, so that even a remote origin has a candidate.
    """
    locations = ports.select("port_id", *POSITION_COLUMNS)
    fallback_ids = [row.port_id for row in locations.orderBy("port_id").take(2)]
    pairs = (
        routes.select(*ROUTE_KEY)
        .union(
            distance_join(locations, locations, [], MAX_PORT_DISTANCE_M).select(
                "a.port_id", "b.port_id"
            )
        )
        .union(
            locations.select(
                "port_id", explode(lit(fallback_ids).cast("array<bigint>"))
            )
        )
        .filter(col("from_port_id") != col("port_id"))
        .distinct()
        .join(routes, list(ROUTE_KEY), "left")
        .fillna(0, ["passages"])
    )
    for key, name in zip(ROUTE_KEY, ("origin", "port")):
        pairs = pairs.join(
            locations.select("port_id", struct(*POSITION_COLUMNS)).toDF(key, name), key
        )

    def angle_diff(first: Column, second: Column) -> Column:
        return F.abs(signed_angle(first - second))

    origin, port = point("origin"), point("port")
    return lookup_join(points, pairs, ["from_port_id"]).withColumns(
        {
            "sailed_m": distance_m(origin, point()),
            "to_go_m": distance_m(point(), port),
            "off_bow": angle_diff(initial_bearing(point(), port), col("cog")),
            "off_line": angle_diff(
                initial_bearing(origin, port), initial_bearing(origin, point())
            ),
        }
    )


def _binned_features() -> list[Column]:
    """Return a candidate's features as `name:bin` strings, omitting the bin for null values."""
    features = {
        "off_bow": col("off_bow"),
        "off_line": when(col("sailed_m") > HARBOUR_M, col("off_line")),
        "length": (col("sailed_m") + col("to_go_m")) / 10_000,
        "passages": log2(col("passages") + 1),
    }
    return [
        concat_ws(":", lit(name), _log_scale_bin(value))
        for name, value in features.items()
    ]


def _log_scale_bin(value: Column) -> Column:
    return floor(2 * log2(1 + value)).cast("string")


def _distance_bin() -> Column:
    return _log_scale_bin(col("to_go_m") / 100)


def _remaining_sailing_time_s(default_speed_kn: float, settings: Settings) -> Column:
    """Estimate the remaining time from the vessel's speed if cruising, otherwise the default."""
    is_at_sea = least("sailed_m", "to_go_m") > HARBOUR_M
    is_cruising = is_at_sea & (col("sog") >= settings.under_way_sog)
    speed = when(is_cruising, col("sog")).otherwise(default_speed_kn)
    return col("to_go_m") / (speed * METRES_PER_SECOND_PER_KNOT)


def _log_odds(bin_weights: list[tuple[str, bool, float]]) -> dict[str, float]:
    """Compute each feature bin's smoothed log-likelihood ratio for true vs. false destinations."""
    weights = Counter(
        {(feature_bin, label): weight for feature_bin, label, weight in bin_weights}
    )
    neg_total, pos_total = (
        sum(w for _, y, w in bin_weights if y == label) + 1 for label in (False, True)
    )

    def likelihood_ratio(feature_bin: str) -> float:
        expected_weight = weights[feature_bin, False] * pos_total / neg_total
        return (weights[feature_bin, True] + PRIOR_WEIGHT) / (
            expected_weight + PRIOR_WEIGHT
        )

    return {
        key: round(math.log(likelihood_ratio(key)), 3)
        for key, _, _ in sorted(bin_weights)
    }


def _lookup_or_zero(mapping: dict[str, float], key: Column) -> Column:
    """Look up `key` in `mapping`, defaulting to 0 for unseen keys."""
    keys = lit([*mapping]).cast("array<string>")
    values = lit([*mapping.values()]).cast("array<double>")
    return zeroifnull(try_element_at(map_from_arrays(keys, values), key))
