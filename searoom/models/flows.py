"""Main traffic flows, found by k-means clustering on position and velocity."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    desc,
    expr,
)

from searoom.functions import rules
from searoom.functions.columns import weighted_mean
from searoom.functions.geo import vector_from_course
from searoom.primitives.copies import estimate_num_partitions
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize
from searoom.sources.tables import to_ddl, create_local_relation
from searoom.units import NM_PER_DEGREE

COORDINATES = ("east_nm", "north_nm", "east_kn", "north_kn")
# Up to this row count, repartitioning is not worth the shuffle, regardless of file layout.
MAX_ROWS_IN_PLACE = 200_000
_SCHEMA = to_ddl(
    {"cluster_no": "int", **dict.fromkeys(COORDINATES, "double"), "n_reports": "bigint"}
)

Centre = Sequence[float]


def flow_vectors(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Convert reports of vessels under way to feature vectors, weighted by `copies`.

    The features are the east and north components of the offset from the search centre (nautical
    miles) and of the velocity (knots).
    """
    lon_scale = math.cos(math.radians(settings.center_lat))
    features = (
        (col("longitude") - settings.center_lon) * NM_PER_DEGREE * lon_scale,
        (col("latitude") - settings.center_lat) * NM_PER_DEGREE,
        *vector_from_course(col("sog"), "cog"),
    )
    under_way = clean.filter(rules.is_under_way(settings) & rules.is_valid_direction())
    return under_way.select(*features, "copies").toDF(*COORDINATES, "copies")


def traffic_flow_clusters(
    vectors: DataFrame, k: int = 16, max_gain: float = 0.005
) -> DataFrame:
    """Cluster the output of `flow_vectors` and return `k` centres with their report counts.

    Spark's k-means guarantees neither convergence nor non-empty clusters, so its centres are
    checked and refined until another iteration would reduce the cost by a fraction of at most
    `max_gain`. Fewer than `k` centres are returned only if there are fewer distinct vectors.
    """
    spark = vectors.sparkSession
    vectors = materialize(vectors)
    centres = _initial_centres(vectors, k)
    if not centres:
        return create_local_relation(spark, [], _SCHEMA)

    weight = col("copies")
    aggregations = (
        F.sum(weight).alias("n"),
        array(*(weighted_mean(name, weight) for name in COORDINATES)).alias("mean"),
        F.sum(col("cost") * weight).alias("cost"),
    )
    while True:
        assigned = _with_nearest_centre(vectors, centres)
        clusters = sorted(assigned.groupBy("place").agg(*aggregations).collect())
        cost = sum(cluster.cost for cluster in clusters)
        gain = sum(c.n * math.dist(c.mean, centres[c.place]) ** 2 for c in clusters)
        if len(clusters) < k and cost > 0:
            candidates = (
                assigned.filter(col("cost") > 0).select("cost", *COORDINATES).distinct()
            )
            seeds = candidates.orderBy(desc("cost"), *COORDINATES).take(
                k - len(clusters)
            )
            centres = [centres[c.place] for c in clusters] + [
                seed[1:] for seed in seeds
            ]
        elif gain > max_gain * cost + 1e-12:
            centres = [cluster.mean for cluster in clusters]
        else:
            rows = [
                (i, *centres[c.place], c.n) for i, c in enumerate(clusters, start=1)
            ]
            return create_local_relation(spark, rows, _SCHEMA)


def _initial_centres(vectors: DataFrame, k: int) -> list[Centre]:
    """Return initial centres from Spark's k-means.

    Inputs with fewer than two distinct vectors are handled separately because Spark fails on them.
    """
    bounds = (array(*map(agg_fn, COORDINATES)) for agg_fn in (F.min, F.max))
    min_values, max_values, n_rows = vectors.agg(*bounds, count("*")).first()
    if min_values == max_values:
        return [min_values] if n_rows else []
    if n_rows <= MAX_ROWS_IN_PLACE:
        return _k_means(vectors, k)
    # K-means holds each partition as deserialized objects, several times its size on disk.
    repartitioned = vectors.repartition(
        estimate_num_partitions(vectors, n_rows)
    ).persist()
    try:
        return _k_means(repartitioned, k)
    finally:
        repartitioned.unpersist()


def _k_means(vectors: DataFrame, k: int) -> list[Centre]:
    features = vectors.select(
        array_to_vector(array(*COORDINATES)).alias("features"), "copies"
    )
    model = KMeans(k=k, weightCol="copies", maxIter=15, tol=0.05, seed=0).fit(features)
    return [centre.tolist() for centre in model.clusterCenters()]


def _with_nearest_centre(vectors: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add the nearest centre's index (`place`, lowest on ties) and squared distance (`cost`)."""
    squared_distances = (
        expr(
            " + ".join(
                f"pow({name} - ({value!r}D), 2)"
                for name, value in zip(COORDINATES, centre)
            )
        )
        for centre in centres
    )
    return (
        vectors.withColumn("costs", array(*squared_distances))
        .withColumn("cost", array_min("costs"))
        .withColumn("place", array_position("costs", col("cost")) - 1)
    )
