"""K-means clustering with cluster ids ordered by feature mean."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    struct,
)

from downfield.functions.numeric import squared_distance
from downfield.models.moments import compute_moments
from downfield.models.scaling import Scaler

_MAX_ITERATIONS = 30

# Squared distances below this are floating-point error between equal points.
_SAME_POINT_TOLERANCE = 1e-20


def add_clusters(
    df: DataFrame, features: Sequence[str], num_clusters: int, output_col: str
) -> DataFrame:
    """Cluster rows on their standardised `features` and add the cluster id as `output_col`.

    Clusters are numbered from 0 by their mean of the first feature. All `num_clusters` ids are
    used if there are at least that many distinct feature vectors.
    """
    moments = compute_moments(df, features)
    if not moments.count:
        return df.withColumn(output_col, lit(0))
    points = df.withColumn("_point", array(*Scaler.fit(moments).columns().values()))
    k_means = KMeans(k=num_clusters, maxIter=_MAX_ITERATIONS, tol=5e-3, seed=0)
    model = k_means.fit(points.select(array_to_vector("_point").alias("features")))
    centres = [centre.tolist() for centre in model.clusterCenters()]

    # K-means can return too few clusters when most rows share a few feature vectors. Seed each
    # missing cluster with the point farthest from its assigned centre.
    clusters = _compute_cluster_stats(points, centres)
    while len(clusters) < num_clusters:
        distance, farthest_point = max(cluster.farthest for cluster in clusters)
        if distance <= _SAME_POINT_TOLERANCE:
            break
        centres = [
            *(centres[cluster.index_of_centre] for cluster in clusters),
            farthest_point,
        ]
        clusters = _compute_cluster_stats(points, centres)

    centre_order = [
        cluster.index_of_centre
        for cluster in sorted(clusters, key=lambda row: row.mean)
    ]
    cluster_id = (
        array_position(lit(centre_order), _nearest_centre(centres)["index_of_centre"])
        - 1
    )
    return points.select(*df.columns, cluster_id.cast("int").alias(output_col))


def _nearest_centre(centres: Sequence[Sequence[float]]) -> Column:
    candidates = (
        struct(
            squared_distance("_point", centre).alias("distance"),
            lit(index).alias("index_of_centre"),
        )
        for index, centre in enumerate(centres)
    )
    return array_min(array(*candidates))


def _compute_cluster_stats(
    points: DataFrame, centres: Sequence[Sequence[float]]
) -> list[Row]:
    """Collect each non-empty cluster's mean and the point farthest from its centre."""
    mean = array(*(avg(col("_point")[axis]) for axis in range(len(centres[0]))))
    return (
        points.select("_point", _nearest_centre(centres).alias("nearest"))
        .groupBy("nearest.index_of_centre")
        .agg(
            mean.alias("mean"),
            F.max(struct("nearest.distance", "_point")).alias("farthest"),
        )
        .collect()
    )
