"""User and item segmentation by k-means clustering of normalized latent factors."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tastemesh.functions.vectors import l2_normalize
from tastemesh.operators.factor_model import FactorModel
from tastemesh.plans.branches import map_concurrently, union_all
from tastemesh.schema import SIDES, MatrixSide

CENTER_SCHEMA = "side string, segment int, center array<double>"

K_MEANS_PARAMS = {
    "featuresCol": "direction",
    "predictionCol": "segment",
    "initSteps": 4,
    "maxIter": 25,
}


def taste_segments(
    model: FactorModel, n_segments: int = 10, n_starts: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Cluster each side's L2-normalized factors with k-means, keeping the best of ``n_starts`` runs.

    Returns the assignments ``(side, id, segment, features)`` and the cluster centers, at most
    ``n_segments`` per side. Each id is assigned to the segment with the nearest center. Zero
    vectors are not normalized.
    """
    spark = model.factors.sparkSession
    unit_vector = array_to_vector(l2_normalize("features", model.settings.rank))

    def cluster_side(side: MatrixSide) -> tuple[DataFrame, list[tuple]]:
        points = model.factors.where(col("side") == side.name).withColumn(
            "direction", unit_vector
        )
        if points.isEmpty():
            return points.withColumn("segment", lit(0)), []

        def fit_kmeans(seed_offset: int) -> KMeansModel:
            return KMeans(
                k=n_segments, seed=model.settings.seed + seed_offset, **K_MEANS_PARAMS
            ).fit(points)

        kmeans_models = map_concurrently(spark, fit_kmeans, range(n_starts))
        best_model = min(
            kmeans_models, key=lambda candidate: candidate.summary.trainingCost
        )
        centers = enumerate(best_model.clusterCenters())
        return best_model.transform(points), [
            (side.name, i, center.tolist()) for i, center in centers
        ]

    assignments, centers = zip(*map_concurrently(spark, cluster_side, SIDES))
    return (
        union_all(assignments).select("side", "id", "segment", "features"),
        spark.createDataFrame(
            [row for rows in centers for row in rows], CENTER_SCHEMA
        ).coalesce(1),
    )
