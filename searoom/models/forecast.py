"""Short-term vessel position forecasts using dead reckoning with a learned correction.

The speed and course of a single report are noisy. The mean velocity over the last few minutes is
more stable but lags behind changes. The model learns how to weight them along and across track.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    atan2,
    coalesce,
    col,
    degrees,
    hypot,
    struct,
    when,
    zeroifnull,
)

from searoom.functions.columns import evaluate_once
from searoom.functions.geo import destination, plane_offset_m, point
from searoom.functions.times import epoch_seconds, timestamp_literal, interval_seconds
from searoom.operators.encounters import is_encounter_eligible
from searoom.operators.tracks import POSITION_COLUMNS, interpolate_positions
from searoom.primitives.sequences import lag_struct, assign_overlapping_slices
from searoom.settings import DEFAULTS, Settings
from searoom.sources.files import Files
from searoom.sources.scratch import materialize
from searoom.units import DAY_S, METRES_PER_SECOND_PER_KNOT

AXES = ("along", "across")
# Lag offsets (in points) to compare against, and the lookback window (in seconds) of each feature.
LOOKBACK_POINTS = (27, 9, 3, 1)
LOOKBACK_S = (100, 400, 1200)
# A larger gap between mean and reported velocity indicates a manoeuvre or position jump, not noise.
MAX_DRIFT_M_PER_S = 0.5


def with_drift(points: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the track points under way with the drift features `along` and `across` added.

    Both are arrays with one value per `LOOKBACK_S` window: the mean velocity over at most that
    window minus the reported velocity, in m/s, or 0 if there is no usable earlier point.
    """
    slice_window = Window.partitionBy("mmsi", "slice").orderBy("ts")
    lags = {
        f"back_{n}": lag_struct(["second", *POSITION_COLUMNS], n, slice_window)
        for n in LOOKBACK_POINTS
    }

    def compute_drift(lag_col: str) -> Column:
        offset = plane_offset_m(point(lag_col), point()).seen_along("cog")
        age_s = col("second") - col(f"{lag_col}.second")
        return struct(
            age_s.alias("age_s"),
            (offset.along / age_s - _speed()).alias("along"),
            (offset.across / age_s).alias("across"),
        )

    def select_longest_lag(span_s: int) -> Column:
        drifts = map(col, lags)
        return coalesce(
            *(when((d["age_s"] <= span_s) & _is_noise(d), d) for d in drifts)
        )

    span_drifts = {
        f"within_{span_s}": select_longest_lag(span_s) for span_s in LOOKBACK_S
    }
    features = (
        array(*(zeroifnull(f"{name}.{axis}") for name in span_drifts)).alias(axis)
        for axis in AXES
    )
    return (
        assign_overlapping_slices(
            points.withColumn("second", epoch_seconds("ts")), DAY_S, max(LOOKBACK_S)
        )
        .withColumns(lags)
        .filter(col("at_home") & is_encounter_eligible(settings))
        .withColumns({name: compute_drift(name) for name in lags})
        .withColumns(span_drifts)
        .select(*points.columns, *features)
    )


@dataclass(frozen=True)
class PositionForecaster:
    """Linear model that corrects dead reckoning.

    `weights` holds the drift feature coefficients per axis. All zeros gives plain dead reckoning.
    """

    horizon_s: int
    weights: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        settings: Settings = DEFAULTS,
        horizon_s: int = 300,
        max_error_m_per_s: float = MAX_DRIFT_M_PER_S,
    ) -> PositionForecaster:
        """Fit the model to the vessels' actual positions `horizon_s` later. Reads `points` twice.

        Examples whose dead reckoning error exceeds `max_error_m_per_s` are excluded, because
        unpredictable turns would otherwise dominate the least-squares fit.
        """
        queries = with_drift(points, settings).withColumn(
            "second", epoch_seconds("ts") + horizon_s
        )
        offset = plane_offset_m(point(), point("position")).seen_along("cog")
        error = struct(
            (offset.along / horizon_s - _speed()).alias("along"),
            (offset.across / horizon_s).alias("across"),
        )
        examples = materialize(
            interpolate_positions(queries, points, settings)
            .select(*AXES, evaluate_once(error.alias("error")))
            .filter(_is_noise(col("error"), max_error_m_per_s))
        )
        if examples.isEmpty():
            return cls(horizon_s, {axis: [0.0] * len(LOOKBACK_S) for axis in AXES})

        def fit_axis(axis: str) -> list[float]:
            training_data = examples.select(
                array_to_vector(col(axis)).alias("features"),
                col(f"error.{axis}").alias("label"),
            )
            regression = LinearRegression(
                fitIntercept=False, regParam=1e-3, solver="normal"
            )
            return regression.fit(training_data).coefficients.toArray().tolist()

        return cls(horizon_s, {axis: fit_axis(axis) for axis in AXES})

    def predict(
        self,
        points: DataFrame,
        settings: Settings = DEFAULTS,
        since: datetime | None = None,
    ) -> DataFrame:
        """Predict `pred_lat` and `pred_lon` for each track point under way, without lookahead.

        Points before `since` get no forecast and are read only as needed for the lookback window.
        """
        if since:
            recent = points.filter(
                col("ts")
                >= timestamp_literal(since) - interval_seconds(max(LOOKBACK_S))
            )
            return self.predict(recent, settings).filter(
                col("ts") >= timestamp_literal(since)
            )
        along, across = (
            sum(col(axis)[i] * weight for i, weight in enumerate(self.weights[axis]))
            for axis in AXES
        )
        forward_speed = _speed() + along
        displacement_cols = {
            "bearing": col("cog") + degrees(atan2(across, forward_speed)),
            "metres": hypot(across, forward_speed) * self.horizon_s,
        }
        predicted = destination(point(), col("bearing"), col("metres"))
        corrected = with_drift(points, settings).withColumns(displacement_cols)
        return corrected.select(
            "mmsi",
            "ts",
            predicted.lat.alias("pred_lat"),
            predicted.lon.alias("pred_lon"),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to `model.json` in `model_dir`."""
        Files(spark).write_json(f"{model_dir}/model.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> PositionForecaster:
        """Load the model last saved to `model_dir`."""
        return cls(**Files(spark).read_json(f"{model_dir}/model.json"))


def _speed() -> Column:
    return col("sog") * METRES_PER_SECOND_PER_KNOT


def _is_noise(drift: Column, threshold: float = MAX_DRIFT_M_PER_S) -> Column:
    return hypot(*(drift[axis] for axis in AXES)) <= threshold
