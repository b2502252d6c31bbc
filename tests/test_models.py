"""Tests for ML models: holdout accuracy, persistence, and minimal or empty training data."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, getbit, lit, median, when

from searoom import DEFAULTS
from searoom.functions.geo import Point, destination, distance_m, point
from searoom.functions.times import epoch_seconds
from searoom.models import behaviour, flows, forecast
from searoom.models.arrivals import ArrivalForecaster, passage_points
from searoom.models.classifier import Classifier
from searoom.models.forecast import PositionForecaster
from searoom.operators.incidents import filter_complete_incidents
from searoom.operators.tracks import interpolate_positions
from searoom.plans import encounters
from searoom.plans.catalogue import all_queries, run_query
from searoom.plans.stages import PipelineStages
from searoom.sources.scratch import materialize
from tests.builders import (
    A,
    B,
    C,
    at,
    make_df,
    great_circle_distance_m,
    destination_point,
    make_track_points,
    make_report,
    collect_sorted_rows,
    make_voyage,
)
from tests.comparison import run_reference_query

VECTORS_SCHEMA = (
    "east_nm double, north_nm double, east_kn double, north_kn double, copies bigint"
)


@pytest.fixture(scope="module")
def models_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def learnt(spark, large_sample_dir, models_dir):
    """Run all model training queries concurrently and return their results keyed by query name."""

    def train(name):
        output_dir = str(models_dir / name)
        return name, materialize(
            run_query(name, spark, large_sample_dir, output_dir=output_dir)
        )

    with ThreadPoolExecutor() as pool:
        return dict(
            pool.map(train, (name for name in all_queries() if name.endswith("_model")))
        )


def compute_holdout_auc(scored_df, label_col):
    """Return the holdout ROC AUC: the probability that a positive row outscores a negative one."""
    rows = collect_sorted_rows(scored_df.filter("held_out"), label_col, "score")
    pos_scores, neg_scores = (
        np.array([score for label, score in rows if label is target])
        for target in (True, False)
    )
    assert min(len(pos_scores), len(neg_scores)) >= 20
    return (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2


def test_collision_suspects_include_confirmed_collisions(spark, sample_dir):
    suspect_pairs = set(
        collect_sorted_rows(
            encounters.collision_suspects(spark, sample_dir), "mmsi_1", "mmsi_2"
        )
    )
    incidents_df = filter_complete_incidents(
        PipelineStages(spark, sample_dir).table("incident_reports")
    )
    matched_ids = (
        run_reference_query("incident_match_check", sample_dir)
        .drop_null()["incident_id"]
        .to_pylist()
    )
    confusion_matrix = Counter(
        (incident.verdict, (incident.mmsi_1, incident.mmsi_2) in suspect_pairs)
        for incident in incidents_df.filter(
            col("incident_id").isin(matched_ids)
        ).collect()
    )
    assert (
        confusion_matrix["collision", True] > 0 == confusion_matrix["collision", False]
    )
    assert confusion_matrix["routine", False] > 0 == confusion_matrix["routine", True]


def test_forecast_does_not_use_future_points(spark):
    model = PositionForecaster(300, {"along": [0.3] * 3, "across": [0.3] * 3})
    past = [row | {"sog": 10.3} for row in make_voyage(A, range(0, 900, 30))]
    future = make_voyage(A, range(900, 1500, 30), sog=10.5)
    past_forecasts, all_forecasts = (
        collect_sorted_rows(model.predict(make_track_points(spark, reports)))
        for reports in (past, past + future)
    )
    assert all_forecasts[: len(past)] == past_forecasts
    assert (
        collect_sorted_rows(
            model.predict(make_track_points(spark, past), since=at(600))
        )
        == past_forecasts[20:]
    )


def test_forecast_falls_back_to_dead_reckoning_without_training_data(spark):
    start_positions = {A: (51.0, 179.999), B: (89.999, 0.0)}
    reports = [
        make_report(mmsi, 0, position, cog=45.0, sog=12.0)
        for mmsi, position in start_positions.items()
    ]
    points_df = make_track_points(
        spark, [*reports, make_report(C, cog=None), make_report(C, 1, sog=4.9)]
    )
    forecasts = collect_sorted_rows(
        PositionForecaster.fit(points_df).predict(points_df)
    )
    assert [row[0] for row in forecasts] == list(start_positions)
    for mmsi, _, *position in forecasts:
        assert (
            great_circle_distance_m(
                position, destination_point(start_positions[mmsi], 45, 1852)
            )
            < 0.2
        )
        assert abs(position[1]) <= 180


def test_saved_classifier_scores_new_rows_without_holdout_leakage(spark, tmp_path):
    train_rows = [(x, x > 50, False) for x in map(float, range(100))]
    inverted_holdout_rows = [(x, x < 50, True) for x in (10.0, 90.0) * 200]
    missing_value_rows = [(None, None, False), (float("nan"), None, True)]
    examples_df = make_df(
        spark,
        train_rows + inverted_holdout_rows + missing_value_rows,
        "x double, high boolean, held_out boolean",
    )
    behaviour.Examples(examples_df, ["x"], "high").learn(~col("held_out")).save(
        spark, str(tmp_path)
    )
    model = Classifier.load(spark, str(tmp_path))
    new_df = make_df(spark, [(None,), (10.0,), (90.0,)], "x double")
    (_, missing_score), (_, low_score), (_, high_score) = collect_sorted_rows(
        model.with_probability(new_df, True, "score")
    )
    assert low_score < 0.1 and high_score > 0.9 and 0 <= missing_score <= 1


@pytest.mark.parametrize("label", [None, "Cargo"])
def test_classifier_handles_fewer_than_two_classes(spark, label):
    train_df = make_df(spark, [(1.0, label)], "x double, kind string")
    model = Classifier.fit(train_df, ["x"], "kind")
    scored_df = model.with_probability(
        model.with_class(train_df, "guess"), "Cargo", "score"
    )
    assert collect_sorted_rows(scored_df, "guess", "score") == [
        (label, float(label == "Cargo"))
    ]


def test_examples_cover_every_vessel_and_hour_with_expected_labels(spark, awkward_dir):
    valid_df = PipelineStages(spark, awkward_dir).valid
    fishing_votes = Counter()
    for row in run_reference_query("track_points", awkward_dir).to_pylist():
        vessel_hour = row["mmsi"], row["ts"].replace(minute=0, second=0)
        fishing_votes[vessel_hour] += (
            1 if row["navigational_status"] == "Engaged in fishing" else -1
        )
    hourly_labels = collect_sorted_rows(
        behaviour.fishing_examples(valid_df).rows, "mmsi", "hour_ts", "reported_fishing"
    )
    assert hourly_labels == [
        (*vessel_hour, fishing_votes[vessel_hour] > 0)
        for vessel_hour in sorted(fishing_votes)
    ]

    registry = run_reference_query("vessel_registry_upsert", awkward_dir).to_pylist()
    ship_types = {vessel["mmsi"]: vessel["ship_type"] for vessel in registry}
    vessel_labels = collect_sorted_rows(
        behaviour.ship_type_examples(valid_df).rows, "mmsi", "known_type"
    )
    assert vessel_labels == sorted(
        {(mmsi, ship_types[mmsi]) for mmsi, _ in fishing_votes}
    )


@pytest.mark.parametrize("n_distinct", [0, 1, 3])
def test_cluster_count_is_capped_at_distinct_vector_count(spark, n_distinct):
    vectors = [(0.1 * n, 1.0, 2.0, 3.0, 5) for n in range(n_distinct)] * 2
    clusters_df = flows.traffic_flow_clusters(make_df(spark, vectors, VECTORS_SCHEMA))
    assert collect_sorted_rows(clusters_df, "east_nm", "n_reports") == [
        (pytest.approx(0.1 * n), 10) for n in range(n_distinct)
    ]


def test_classifier_learns_every_class_of_high_cardinality_label(spark):
    feature_cols = [f"bit_{bit}" for bit in range(7)]
    train_df = spark.range(2400).select(
        concat(lit("type "), col("id") % 120).alias("kind"),
        *(
            getbit(col("id") % 120, lit(bit)).alias(name)
            for bit, name in enumerate(feature_cols)
        ),
    )
    model = Classifier.fit(train_df, feature_cols, "kind")
    correct_df = model.with_class(train_df, "guess").filter("guess = kind")
    assert len(model.classes) == correct_df.select("kind").distinct().count() == 120


def test_arrival_forecast_falls_back_to_port_ahead_without_training_data(spark):
    port_positions = {
        1: (55.0, 14.0),
        2: (55.0, 14.5),
        3: (56.0, 14.0),
        4: (-40.0, 170.0),
    }
    ports_df = make_df(
        spark,
        [
            (port_id, "port", *position, 500.0)
            for port_id, position in port_positions.items()
        ],
        "ports",
    )
    points_df = make_track_points(
        spark,
        [
            make_report(A, 0, (55.5, 14.0), sog=30.0),
            make_report(B, 0, port_positions[4], cog=None),
        ],
    )
    model = ArrivalForecaster.fit(passage_points(points_df, ports_df), ports_df)
    underway_df = points_df.withColumn(
        "from_port_id", when(col("mmsi") == A, 1).otherwise(4)
    )
    on_course_forecast, remote_forecast = collect_sorted_rows(
        model.predict(underway_df, ports_df), "mmsi", "pred_port_id", "pred_arrival_ts"
    )
    assert on_course_forecast == (A, 3, at(3603)) and remote_forecast[1] in (1, 2)


def test_excluding_manoeuvres_from_training_does_not_increase_median_error(
    spark, sample_dir
):
    points_df = materialize(PipelineStages(spark, sample_dir).points())
    train_df = points_df.filter(col("ts") < lit("2021-12-22").cast("timestamp_ntz"))
    median_errors = []
    for max_error in (forecast.MAX_DRIFT_M_PER_S, float("inf")):
        model = PositionForecaster.fit(train_df, max_error_m_per_s=max_error)
        forecasts_df = model.predict(points_df, since=DEFAULTS.held_out_from)
        evaluation_df = interpolate_positions(
            forecasts_df.withColumn("second", epoch_seconds("ts") + 300), points_df
        )
        error_m = distance_m(Point(col("pred_lat"), col("pred_lon")), point("position"))
        median_errors.append(evaluation_df.agg(median(error_m)).first()[0])
    assert median_errors[0] <= median_errors[1]
