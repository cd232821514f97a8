"""Cluster stores into compact geographic zones, using k-means on latitude and longitude."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, inline, lit, struct, transform

from gondola.analytics.stores import get_current_stores
from gondola.operators.execution import materialize
from gondola.operators.proximity import POSITION_COLUMNS
from gondola.sources.warehouse import Warehouse

MODEL_NAME = "store_zones"

# Maximum distance, in degrees, between a centroid and the mean position of its stores.
CONVERGENCE_TOLERANCE = 0.005

_CENTROIDS_TABLE = f"models/{MODEL_NAME}/centres"
_CENTROID_COLUMNS = ["centre_latitude", "centre_longitude"]

Centroid = Sequence[float]


def assign_nearest_centroid(
    stores: DataFrame, centroids: Sequence[Centroid]
) -> DataFrame:
    """Add the nearest centroid as ``centre_latitude`` and ``centre_longitude``, and its squared distance as ``gap``."""
    latitude, longitude = map(col, POSITION_COLUMNS)
    candidates = transform(
        lit([list(centroid) for centroid in centroids]).cast("array<array<double>>"),
        lambda centroid: struct(
            (
                F.pow(latitude - centroid[0], 2) + F.pow(longitude - centroid[1], 2)
            ).alias("gap"),
            centroid[0].alias("centre_latitude"),
            centroid[1].alias("centre_longitude"),
        ),
    )
    return stores.select("*", inline(array(array_min(candidates))))


def _summarize_zones(locations: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Return each non-empty zone's lowest store id, mean position, farthest location and location count."""
    store_count = col("stores")
    return (
        assign_nearest_centroid(locations, centroids)
        .groupBy(*_CENTROID_COLUMNS)
        .agg(
            F.min("id").alias("zone_id"),
            array(
                *(
                    F.sum(col(axis) * store_count) / F.sum(store_count)
                    for axis in POSITION_COLUMNS
                )
            ).alias("mean"),
            F.max(array("gap", *POSITION_COLUMNS)).alias("farthest"),
            F.count("*").alias("spots"),
        )
    )


def _has_converged(zone: Row) -> bool:
    return (
        math.dist(zone.mean, (zone.centre_latitude, zone.centre_longitude))
        <= CONVERGENCE_TOLERANCE
    )


def fit_centroids(locations: DataFrame, count: int) -> list[Centroid]:
    """Fit the centroids of ``count`` non-empty zones to distinct locations, weighted by their ``stores`` count.

    Spark's k-means may leave clusters empty or stop before converging. Its result is therefore checked and refined
    until every centroid is at its zone's mean, reseeding empty clusters from the farthest locations.
    """
    first_locations = locations.select(*POSITION_COLUMNS).take(count + 1)
    if len(first_locations) <= count:
        return first_locations
    features_df = locations.withColumn(
        "features", array_to_vector(array(*POSITION_COLUMNS))
    )
    model = KMeans(
        k=count, weightCol="stores", maxIter=100, tol=CONVERGENCE_TOLERANCE / 5, seed=0
    ).fit(features_df)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        zones = _summarize_zones(locations, centroids).collect()
        if len(zones) == count and all(map(_has_converged, zones)):
            return centroids
        farthest = sorted(
            (zone.farthest for zone in zones if zone.spots > 1), reverse=True
        )
        centroids = [zone.mean for zone in zones] + [
            position for _, *position in farthest[: count - len(zones)]
        ]


def cluster_store_zones(
    stores: DataFrame, warehouse: Warehouse, count: int = 20
) -> DataFrame:
    """Cluster the current stores into zones, each identified by its lowest store id, and save the centroids."""
    current_stores = get_current_stores(stores)
    locations = materialize(
        current_stores.groupBy(*POSITION_COLUMNS).agg(
            F.count("*").alias("stores"), F.min("id").alias("id")
        )
    )
    zones = _summarize_zones(locations, fit_centroids(locations, count)).select(
        "zone_id", *_CENTROID_COLUMNS
    )
    warehouse.save(_CENTROIDS_TABLE, zones)
    return assign_zones_to_new_stores(current_stores, warehouse).select(
        "id", "zone_id", *_CENTROID_COLUMNS
    )


def assign_zones_to_new_stores(stores: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the ``zone_id`` and centroid of the nearest saved zone to rows with coordinates."""
    zones = warehouse.spark.read.parquet(warehouse.path(_CENTROIDS_TABLE))
    return (
        assign_nearest_centroid(stores, zones.select(*_CENTROID_COLUMNS).collect())
        .join(zones, _CENTROID_COLUMNS)
        .drop("gap")
    )
