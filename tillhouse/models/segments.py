"""Cluster stores by their hourly ticket distribution using k-means.

The algorithm is implemented here because library versions do not guarantee two required properties: no
cluster is empty, and every store is assigned to its nearest centroid. Only the centroids (24 values
each) are collected to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    desc,
    element_at,
    lit,
    map_from_entries,
    min_by,
    sqrt,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from tillhouse.reports.activity import filter_known_stores
from tillhouse.storage.scratch import materialize

SEGMENTS = 3

# Maximum centroid shift at convergence, and the distance below which two profiles are treated as identical.
TOLERANCE = 1e-5
SAME_PROFILE_TOLERANCE = 1e-12

_HOURS = range(24)

Centroid = list[float]


def build_hourly_profiles(sales: DataFrame) -> DataFrame:
    """Return each store's ticket count, peak hour (earliest on ties) and share of tickets per hour (``profile``)."""
    count = col("count")
    profile = transform(
        lit(list(_HOURS)), lambda hour: zeroifnull(col("counts")[hour]) / col("tickets")
    )
    return (
        filter_known_stores(sales)
        .groupBy("location_name", "hour")
        .count()
        .groupBy("location_name")
        .agg(
            F.sum(count).alias("tickets"),
            min_by("hour", struct(-count, "hour")).alias("peak_hour"),
            map_from_entries(collect_list(struct("hour", count))).alias("counts"),
        )
        .select("location_name", "tickets", "peak_hour", profile.alias("profile"))
    )


def _centroid_distances(centroids: Sequence[Centroid]) -> Column:
    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    return transform(lit(list(centroids)), euclidean_distance)


def _assign_clusters(profiles: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add the 1-based index of the closest centroid (``nearest``) and the distance to it (``gap``)."""
    min_distance = array_min("distances")
    nearest_index = array_position("distances", min_distance).cast("int")
    return profiles.withColumn("distances", _centroid_distances(centroids)).withColumns(
        {"gap": min_distance, "nearest": nearest_index}
    )


def _fill_missing_centroids(
    profiles: DataFrame, centroids: Sequence[Centroid], n_segments: int
) -> list[Centroid]:
    """Add centroids by farthest-first traversal until there are ``n_segments`` or no distinct profiles remain."""
    centroids = list(centroids)
    while len(centroids) < n_segments:
        farthest_store = (
            _assign_clusters(profiles, centroids)
            .orderBy(desc("gap"), "location_name")
            .first()
        )
        if farthest_store.gap < SAME_PROFILE_TOLERANCE:
            break
        centroids.append(farthest_store.profile)
    return centroids


def segment_stores(sales: DataFrame, n_segments: int = SEGMENTS) -> DataFrame:
    """Return each store's ``segment`` and ``distance`` to its centroid. Segments are numbered by minimum store name."""
    profiles = materialize(build_hourly_profiles(sales))
    columns = ("location_name", "tickets", "peak_hour")
    busiest_store = profiles.orderBy(desc("tickets"), "location_name").first()
    if busiest_store is None:
        return profiles.select(
            *columns, lit(1).alias("segment"), lit(0.0).alias("distance")
        )

    aggregations = [
        F.min("location_name").alias("first_store"),
        array(*(avg(col("profile")[hour]) for hour in _HOURS)).alias("mean"),
    ]
    means = [busiest_store.profile]
    while True:
        centroids = _fill_missing_centroids(profiles, means, n_segments)
        assignments = _assign_clusters(profiles, centroids)
        segments = sorted(
            assignments.groupBy("nearest").agg(*aggregations).collect(),
            key=lambda segment: segment.first_store,
        )
        means = [segment.mean for segment in segments]
        centroid_shifts = [
            math.dist(segment.mean, centroids[segment.nearest - 1])
            for segment in segments
        ]
        if len(segments) == len(centroids) and max(centroid_shifts) <= TOLERANCE:
            break

    segment_id = array_position(
        lit([segment.nearest for segment in segments]), col("nearest")
    ).cast("int")
    return assignments.select(
        *columns,
        segment_id.alias("segment"),
        element_at(_centroid_distances(means), segment_id).alias("distance")
    )
