"""Lloyd's k-means with user-supplied initial centroids, which MLlib's Python API does not support."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr


class Centroid(NamedTuple):
    latitude: float
    longitude: float
    rows: int = 0


def centroid_aggregates() -> list[Column]:
    """Return the aggregates for the centroid of points weighted by ``count``, in :class:`Centroid` field order."""
    total_weight = F.sum("count")
    means = [
        (F.sum(col(name) * col("count")) / total_weight).alias(name)
        for name in ("latitude", "longitude")
    ]
    return [*means, total_weight.alias("rows")]


def fit_centroids(
    points_df: DataFrame, centroids: list[Centroid], iterations: int
) -> list[Centroid]:
    """Iteratively move each centroid to the weighted mean of its assigned points. Empty clusters keep their position.

    ``points_df`` has ``latitude``, ``longitude`` and ``count`` columns, and should be cached. Each iteration scans it
    once and shuffles one row per centroid and task.
    """
    for _ in range(iterations if centroids else 0):
        updated_centroids = {
            row[0]: Centroid(*row[1:])
            for row in points_df.groupBy(_nearest(centroids))
            .agg(*centroid_aggregates())
            .collect()
        }
        centroids = [
            updated_centroids.get(index, centroid._replace(rows=0))
            for index, centroid in enumerate(centroids)
        ]
    return centroids


def _nearest(centroids: list[Centroid]) -> Column:
    """Return the index of the nearest centroid by squared Euclidean distance in degrees. Ties go to the lowest index."""
    distances = ", ".join(
        f"(latitude - {lat!r}D) * (latitude - {lat!r}D) + (longitude - {lng!r}D) * (longitude - {lng!r}D)"
        for lat, lng, _ in centroids
    )
    return expr(
        f"array_position(array({distances}), array_min(array({distances}))) - 1"
    )
