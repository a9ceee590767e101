"""K-means customer segmentation on monthly fee, installation delay, tickets and add-ons."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnledger import rules
from churnledger.functions.numbers import clamp, null_to_zero
from churnledger.functions.terms import all_not_null
from churnledger.operators.customers import build_subscribers
from churnledger.operators.series import create_literal_df
from churnledger.operators.skew import left_join
from churnledger.sources.tables import Tables

FEATURES = ("monthly_fee", "delay", "tickets", "addons")
MAX_TICKETS, MAX_ADDONS = 6, 2


def features(tables: Tables) -> DataFrame:
    """Build the clustering features for customers with a non-null fee and installation delay."""

    def count_per_customer(table: str, id_column: str, name: str) -> DataFrame:
        return (
            tables[table]
            .groupBy("customer_id")
            .agg(F.count_distinct(id_column).alias(name))
        )

    joined = left_join(
        build_subscribers(tables, installed=True).where(
            all_not_null("monthly_fee", "installation_delay_days")
        ),
        count_per_customer("support_tickets", "ticket_id", "tickets"),
        count_per_customer("upsells", "upsell_id", "addons"),
        on=["customer_id"],
    )
    return joined.select(
        "customer_id",
        F.col("monthly_fee").cast("double"),
        clamp(F.col("installation_delay_days"), 0, rules.MAX_DELAY_DAYS).alias("delay"),
        clamp(null_to_zero("tickets"), 0, MAX_TICKETS).cast("int").alias("tickets"),
        clamp(null_to_zero("addons"), 0, MAX_ADDONS).cast("int").alias("addons"),
    )


def fit_scaling(customers: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of each feature."""
    stats = customers.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    )
    rows = [(name, *mean_std) for name, mean_std in zip(FEATURES, stats.first())]
    return create_literal_df(
        customers.sparkSession, rows, "feature string, mean double, std double"
    )


def fit_centroids(
    customers: DataFrame, scaling: DataFrame, num_segments: int, seed: int
) -> DataFrame:
    """Fit k-means and return the centroids in standardized units, numbered by ascending fee.

    Customers with identical features are aggregated into one weighted point, so each iteration
    processes distinct feature vectors rather than individual customers.
    """
    points = customers.groupBy(*FEATURES).count()
    points = points.select(
        array_to_vector(F.array(*_standardize_features(scaling))).alias("features"),
        "count",
    )
    kmeans = KMeans(k=num_segments, seed=seed, weightCol="count", maxIter=50, tol=0.005)
    centroids = [] if customers.isEmpty() else kmeans.fit(points).clusterCenters()
    rows = list(enumerate(sorted(centroid.tolist() for centroid in centroids)))
    return create_literal_df(
        customers.sparkSession, rows, "segment int, centre array<double>"
    )


def assign(customers: DataFrame, scaling: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each customer to the nearest centroid's segment. Also works for unseen customers."""
    scaled_features = _standardize_features(scaling)
    distances = [
        F.struct(
            sum(
                (x - coord) ** 2 for x, coord in zip(scaled_features, row.centre)
            ).alias("distance"),
            F.lit(row.segment).alias("segment"),
        )
        for row in centroids.collect()
    ]
    nearest_segment = (
        F.array_min(F.array(*distances))["segment"] if distances else F.lit(None)
    )
    return customers.withColumn("segment", nearest_segment.cast("int"))


def summarize_segments(assignments: DataFrame) -> DataFrame:
    """Compute the customer count and feature means for each segment."""
    means = [F.avg(name).alias(name) for name in FEATURES]
    return assignments.groupBy("segment").agg(F.count("*").alias("customers"), *means)


def _standardize_features(scaling: DataFrame) -> list[Column]:
    stats = {row.feature: row for row in scaling.collect()}
    return [
        (
            (F.col(name) - stats[name].mean) / stats[name].std
            if stats[name].std
            else F.lit(0.0)
        )
        for name in FEATURES
    ]
