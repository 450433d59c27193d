"""Cluster hotels into two demand patterns, such as holiday and urban, by monthly booking share."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.errors import NotConvergedError
from roomtally.functions.dates import MONTHS, is_month_name, month_names
from roomtally.operators.joins import Lookup
from roomtally.scratch import checkpoint_with_metrics

# Lloyd's algorithm converges when no hotel changes cluster, at which point centroids stop moving.
_CONVERGENCE_TOLERANCE = 1e-12


def build_monthly_profiles(bookings_df: DataFrame) -> DataFrame:
    """Return each hotel's ``bookings``, ``peak_month`` and ``profile`` of twelve monthly shares."""
    month = F.col("arrival_date_month")
    counts_df = (
        bookings_df.filter(
            F.col("hotel").isNotNull() & is_month_name("arrival_date_month")
        )
        .groupBy("hotel")
        .agg(
            F.count("*").alias("bookings"),
            F.array(*(F.count_if(month == name) for name in MONTHS)).alias("months"),
        )
    )
    peak_month_number = F.array_position("months", F.array_max("months")).cast("int")
    return counts_df.select(
        "hotel",
        "bookings",
        F.element_at(month_names(), peak_month_number).alias("peak_month"),
        F.transform("months", lambda count: count / F.col("bookings")).alias("profile"),
    )


def cluster_hotels(
    bookings_df: DataFrame, seed: int = 0, max_steps: int = 1000
) -> DataFrame:
    """Cluster hotels with k-means (k=2) on their monthly profiles, weighted by booking count.

    Cluster 0 contains the hotel that sorts first, and is the only cluster if all profiles are
    equal. ``distance`` is the Euclidean distance from a hotel's profile to its cluster centroid.
    Raises NotConvergedError if assignments are still changing after ``max_steps`` iterations.
    """
    profiles_df, metrics = checkpoint_with_metrics(
        build_monthly_profiles(bookings_df), differ=F.min("profile") != F.max("profile")
    )
    if metrics["differ"]:
        features_df = profiles_df.withColumn(
            "features", array_to_vector(F.col("profile"))
        )
        kmeans = KMeans(
            k=2, weightCol="bookings", predictionCol="side", initSteps=5, seed=seed
        ).setParams(tol=_CONVERGENCE_TOLERANCE, maxIter=max_steps + 1)
        model = kmeans.fit(features_df)
        if model.summary.numIter > max_steps:
            raise NotConvergedError(f"The clusters did not settle in {max_steps} steps")
        clustered_df = model.transform(features_df).drop("features")
    else:
        clustered_df = profiles_df.withColumn("side", F.lit(0))

    shares = [F.col("profile")[index] for index in range(len(MONTHS))]
    weight = F.col("bookings")
    centroids = Lookup(
        clustered_df.groupBy("side").agg(
            F.array(*(F.sum(share * weight) / F.sum(weight) for share in shares)).alias(
                "centre"
            ),
            F.min("hotel").alias("first_hotel"),
        ),
        ["side"],
        first_side=F.min_by("side", "first_hotel"),
    )
    squared_distance = sum(
        (share - F.col("centre")[index]) ** 2 for index, share in enumerate(shares)
    )
    return centroids.join_to(clustered_df).select(
        "hotel",
        "bookings",
        "peak_month",
        (F.col("side") != F.lit(centroids.totals["first_side"]))
        .cast("bigint")
        .alias("cluster_id"),
        F.sqrt(squared_distance).alias("distance"),
    )
