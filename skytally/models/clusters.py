"""K-means clustering of airports by delay cause."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.analytics.delays import positive_delay_minutes
from skytally.functions.flights import all_not_null, cause_minutes
from skytally.schemas import CAUSES
from skytally.session import run_concurrently
from skytally.sources.shared import checkpoint

SHARE_COLUMNS = {cause: cause.removesuffix("_delay") + "_share" for cause in CAUSES}


def compute_cause_shares(flights: DataFrame) -> DataFrame:
    """Return each cause's share of positive delay minutes for every non-null origin with such delays."""
    totals = (
        F.coalesce(F.sum(positive_delay_minutes(cause)), F.lit(0.0)).alias(cause)
        for cause in CAUSES
    )
    minutes = (
        flights.filter(all_not_null(["origin_airport"]))
        .groupBy("origin_airport")
        .agg(*totals)
    )
    total = cause_minutes()
    shares = (
        F.try_divide(cause, total).alias(share)
        for cause, share in SHARE_COLUMNS.items()
    )
    return minutes.filter(total > 0).select("origin_airport", *shares)


def cluster_airports(
    flights: DataFrame,
    num_clusters: int = 4,
    num_runs: int = 4,
    max_passes: int = 10_000,
) -> DataFrame:
    """Add a k-means `cluster` ID to the output of `compute_cause_shares`, weighting all airports equally.

    K-means can converge to a poor local optimum, so it is fitted with `num_runs` different seeds and
    the lowest-cost model is used. Raises RuntimeError if that model did not converge within `max_passes`.
    """
    shares = checkpoint(compute_cause_shares(flights))
    features = array_to_vector(F.array(*SHARE_COLUMNS.values()))
    # Deduplicate feature vectors into weighted points so that no two initial centroids coincide.
    points = checkpoint(
        shares.groupBy(*SHARE_COLUMNS.values())
        .count()
        .select(features.alias("features"), "count")
    )
    k = min(num_clusters, points.count())
    if k < 2:
        return shares.withColumn("cluster", F.lit(0))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=k,
            initSteps=k,
            seed=seed,
            weightCol="count",
            predictionCol="cluster",
            maxIter=max_passes + 1,
        )
        return kmeans.fit(points)

    best_model = min(
        run_concurrently(flights.sparkSession, fit, range(num_runs)),
        key=lambda model: model.summary.trainingCost,
    )
    if best_model.summary.numIter > max_passes:
        raise RuntimeError(f"k-means has not converged in {max_passes} passes")
    return best_model.transform(shares.withColumn("features", features)).drop(
        "features"
    )
