"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillworks.functions.money import total_as_double
from tillworks.functions.times import date_of
from tillworks.models.clustering import fit_k_means
from tillworks.operators.customers import customer
from tillworks.operators.orders import latest_order_date
from tillworks.session import materialize
from tillworks.sources.tables import Shop

MEASURES = ("recency_days", "order_count", "order_value")


def segment_customers(shop: Shop, num_segments: int = 5) -> DataFrame:
    """Return each customer's RFM measures and ``segment``. Segments are numbered by ascending spend."""
    totals = shop.shop_orders.groupBy(customer()).agg(
        F.max(date_of("created_at")).alias("last_date"),
        count("*").alias("order_count"),
        total_as_double("price").alias("order_value"),
    )
    recency = datediff(latest_order_date(shop), "last_date")
    customers = materialize(
        totals.withColumn("recency_days", recency).select("email", *MEASURES)
    )

    # Log-transform the measures so that a few resellers do not take up most of the segments.
    log_cols = [
        log1p(greatest(F.col(measure).cast("double"), lit(0.0))) for measure in MEASURES
    ]
    means, stddevs = customers.agg(
        array(*map(avg, log_cols)), array(*map(stddev_pop, log_cols))
    ).first()
    if not any(stddevs):
        return customers.withColumn("segment", lit(0))
    standardized = (
        (col - mean) / (stddev or 1.0)
        for col, mean, stddev in zip(log_cols, means, stddevs)
    )
    points = customers.withColumn("features", array_to_vector(array(*standardized)))

    # Use several seeds, since a single run can give one outlier its own segment.
    model = fit_k_means(points, "email", num_segments, iterations=100, attempts=3)
    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = array_position(lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(points).select(
        *customers.columns, segment.cast("int").alias("segment")
    )


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Return the customer count and mean RFM measures for each segment."""
    means = (
        avg(measure).cast("double").alias(f"mean_{measure}") for measure in MEASURES
    )
    return segmented.groupBy("segment").agg(count("*").alias("customers"), *means)
