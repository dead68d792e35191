"""Seasonal regimes: k-means clustering of stations by their monthly level profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.operators.aggregates import monthly_normals
from aquifold.workspace import checkpoint

MONTHS_PER_YEAR = 12
# Annual amplitude, in metres, below which a station has no meaningful seasonality.
MIN_AMPLITUDE = 0.001

_SEEDS = range(1, 11)
# K-means iterates until no station changes cluster. After _PATIENCE iterations, a few reassignments are tolerated.
_PATIENCE, _MAX_PASSES = 100, 1_000
_REASSIGNMENT_TOLERANCE = 0.01

Centroid = list[float]


def build_seasonal_profiles(readings: DataFrame) -> DataFrame:
    """Compute the ``amplitude`` and z-score ``profile`` of each station that has all twelve monthly normals.

    Z-scores are rounded to nine decimals so that they do not depend on floating-point summation order.
    """
    return (
        monthly_normals(
            readings.where("level IS NOT NULL"), ["code_bss"], "day", "level"
        )
        .groupBy("code_bss")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(month, normal_mean))).normal_mean AS normals"
            ),
            F.expr("max(normal_mean) - min(normal_mean) AS amplitude"),
            F.expr("avg(normal_mean) AS mean"),
            F.expr("stddev_pop(normal_mean) AS deviation"),
        )
        .where(f"size(normals) = {MONTHS_PER_YEAR} AND amplitude > {MIN_AMPLITUDE}D")
        .withColumn(
            "profile",
            F.expr(
                "transform(normals, n -> round(try_divide(n - mean, deviation), 9))"
            ),
        )
        .select("code_bss", "amplitude", "profile")
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add each profile's k-means ``cluster`` and its ``distance`` to that cluster's centroid.

    Raises ``RuntimeError`` unless at least 99% of stations end up assigned to their nearest centroid. With fewer
    distinct profiles than ``num_clusters``, each gets its own cluster. The result is deterministic for given rows,
    regardless of data size or partitioning.
    """
    profiles = checkpoint(profiles)
    for seed in _SEEDS:
        centroids = _init_centroids(profiles, num_clusters, seed)
        if len(centroids) < num_clusters:
            return _with_centroid_distance(
                _assign_clusters(profiles, centroids), centroids
            )
        for iteration in range(_MAX_PASSES):
            assigned = _assign_clusters(profiles, centroids)
            means = _compute_centroids(assigned)
            if len(means) < num_clusters:
                break
            if means == centroids or (
                iteration >= _PATIENCE
                and _reassigned_fraction(assigned, means) <= _REASSIGNMENT_TOLERANCE
            ):
                return _with_centroid_distance(assigned, means)
            centroids = means
    raise RuntimeError(
        f"k-means left a cluster empty, or did not settle, from each of {len(_SEEDS)} starts"
    )


def _init_centroids(
    profiles: DataFrame, num_clusters: int, seed: int
) -> list[Centroid]:
    """Initialize centroids with k-means++, using exponential keys from a station code hash for weighted sampling."""
    centroids: list[Centroid] = []
    while len(centroids) < num_clusters:
        weight_sql = f"coalesce(pow(array_min({_distances_sql(centroids)}), 2), 1)"
        uniform_sql = f"(pmod(xxhash64(code_bss, {seed}, {len(centroids)}), {2**48}) + 0.5D) / {2**48}"
        candidates = profiles.selectExpr("*", f"{weight_sql} AS weight").where(
            "weight > 0"
        )
        sampled_row = candidates.orderBy(
            F.expr(f"-ln({uniform_sql}) / weight"), "code_bss"
        ).first()
        if sampled_row is None:
            break
        centroids.append(sampled_row.profile)
    return sorted(centroids)


def _reassigned_fraction(assigned: DataFrame, centroids: list[Centroid]) -> float:
    reassigned = _assign_clusters(
        assigned.withColumnRenamed("cluster", "before"), centroids
    )
    return reassigned.selectExpr("avg(int(cluster <> before))").first()[0]


def _distances_sql(centroids: list[Centroid]) -> str:
    """Build SQL for the array of Euclidean distances from ``profile`` to each centroid."""
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    )
    return f"""transform(cast(array({centroids_sql}) AS array<array<double>>), centre ->
        sqrt(aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, d) -> total + d)))"""


def _assign_clusters(profiles: DataFrame, centroids: list[Centroid]) -> DataFrame:
    return profiles.selectExpr(
        "*", f"{_distances_sql(centroids)} AS distances"
    ).selectExpr(
        *profiles.columns,
        "int(array_position(distances, array_min(distances))) - 1 AS cluster",
    )


def _compute_centroids(assigned: DataFrame) -> list[Centroid]:
    """Compute the mean profile of each non-empty cluster, collecting only one row per cluster to the driver."""
    mean = F.expr(
        f"array({', '.join(f'round(avg(profile[{month}]), 9)' for month in range(MONTHS_PER_YEAR))})"
    )
    return [
        centroid
        for _, centroid in sorted(assigned.groupBy("cluster").agg(mean).collect())
    ]


def _with_centroid_distance(
    assigned: DataFrame, centroids: list[Centroid]
) -> DataFrame:
    return assigned.selectExpr(
        "*", f"get({_distances_sql(centroids)}, cluster) AS distance"
    )
