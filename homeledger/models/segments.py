"""Cluster villas into market segments by price and size.

Uses Lloyd's k-means with one aggregation per iteration, initialized from equal-frequency price
bins. This makes the result deterministic and never worse than the bins. MLlib's k-means does not
accept a custom initialization.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.models.pricing import PLAUSIBLE_PRICE
from homeledger.operators.market import KNOWN_SIZES, get_villas_on_sale
from homeledger.operators.numbering import number_rows

_FEATURES = {
    "price": "last_price_usd",
    "building": "building_size_sqm",
    "land": "land_size_are",
}
# Stop iterating when at most this fraction of the villas would be reassigned.
_CONVERGENCE_THRESHOLD = 0.02
_DISTANCE_TOLERANCE = 1e-9

Point = tuple[float, ...]


def segment_villas(master: DataFrame, num_segments: int = 6) -> DataFrame:
    """Return the segment (1 is the cheapest) and centroid distance of each villa on sale."""
    villas = get_villas_on_sale(master).filter(f"{PLAUSIBLE_PRICE} AND {KNOWN_SIZES}")
    log_features = villas.selectExpr(
        "code", *[f"ln({column}) AS {feature}" for feature, column in _FEATURES.items()]
    )
    ranked = number_rows(log_features, ["price", "code"], start=0)
    num_points, *feature_stats = ranked.selectExpr(
        "count(*)",
        *[f"struct(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES],
    ).first()
    if num_points == 0:
        return ranked.selectExpr("code", "1 AS segment", "0D AS distance")
    points = ranked.withColumns(
        {
            feature: (F.col(feature) - mean) / stddev if stddev > 0 else F.lit(0.0)
            for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
        }
    )

    assignment, centroids = _fit_kmeans(
        points,
        F.expr(f"int(row_no * {num_segments} DIV {num_points})"),
        num_segments,
        num_points,
    )
    clusters_by_price = sorted(centroids, key=centroids.get)
    segment = F.array_position(F.lit(clusters_by_price), assignment).cast("int")
    distance = F.element_at(
        _compute_distances([centroids[index] for index in clusters_by_price]),
        F.col("segment"),
    )
    return points.withColumn("segment", segment).select(
        "code", "segment", distance.alias("distance")
    )


def _fit_kmeans(
    points: DataFrame, price_bins: Column, num_clusters: int, num_points: int
) -> tuple[Column, dict[int, Point]]:
    """Run k-means and return the cluster assignment expression and each cluster's centroid."""
    means, _ = _update_centroids(points, price_bins, price_bins)
    assignment = _assign_nearest_centroid(list(means.values()))
    means, _ = _update_centroids(points, assignment, price_bins)
    # Every iteration that reassigns a villa lowers the sum of squares, so the loop terminates.
    while True:
        centroids = list(means.values())
        if len(centroids) < num_clusters:
            centroids += _find_farthest_point(points, centroids)
        new_assignment = _assign_nearest_centroid(centroids)
        new_means, num_reassigned = _update_centroids(
            points, new_assignment, assignment
        )
        if (
            len(centroids) == len(means)
            and num_reassigned <= _CONVERGENCE_THRESHOLD * num_points
        ):
            break
        assignment, means = new_assignment, new_means
    return assignment, means


def _update_centroids(
    points: DataFrame, new_assignment: Column, old_assignment: Column
) -> tuple[dict[int, Point], int]:
    """Return the centroids under ``new_assignment`` and the number of reassigned points."""
    clusters = points.select(
        *_FEATURES, new_assignment.alias("new"), old_assignment.alias("old")
    ).groupBy("new")
    rows = sorted(
        clusters.agg(F.expr("count_if(new <> old)"), *map(F.avg, _FEATURES)).collect()
    )
    return {row[0]: row[2:] for row in rows}, sum(row[1] for row in rows)


def _find_farthest_point(points: DataFrame, centroids: list[Point]) -> list[Point]:
    """Return the farthest point to reseed an empty cluster, or ``[]`` if all are centroids."""
    with_distance = points.withColumn(
        "away", F.array_min(_compute_distances(centroids))
    )
    candidates = with_distance.filter(F.col("away") > _DISTANCE_TOLERANCE).orderBy(
        F.desc("away"), "code"
    )
    return [tuple(row) for row in candidates.select(*_FEATURES).take(1)]


def _compute_distances(centroids: list[Point]) -> Column:
    def build_distance_sql(centroid: Point) -> str:
        deltas = [
            f"({feature} - double('{value}'))"
            for feature, value in zip(_FEATURES, centroid)
        ]
        return f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})"

    return F.expr(f"array({', '.join(map(build_distance_sql, centroids))})")


def _assign_nearest_centroid(centroids: list[Point]) -> Column:
    distances = _compute_distances(centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int")
