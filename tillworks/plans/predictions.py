"""Model training and prediction jobs. Those that can be evaluated publish their metrics as ``*_quality``.

Jobs with a ``relearn`` parameter save their model in ``output_dir`` and reuse it unless ``relearn`` is set.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub

from tillworks.functions.columns import cast_units_to_bigint
from tillworks.functions.money import cast_money_to_double
from tillworks.functions.times import date_of
from tillworks.models import (
    categorizer,
    delivery_time,
    forecast,
    payment_risk,
    recommender,
    segments,
    suspicion,
)
from tillworks.models.fitted import load_or_fit
from tillworks.operators import catalog_files, fulfilment
from tillworks.operators.lifecycle import replay_log
from tillworks.plans.catalog import read_uploads
from tillworks.session import run_concurrently, materialize
from tillworks.sources.changes import Replace
from tillworks.sources.warehouse import Warehouse, open_shop

_log = logging.getLogger(__name__)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_days: int = 28,
) -> DataFrame:
    """Recommend ten new products to each customer, and evaluate on a holdout of the latest orders."""
    purchases = materialize(
        recommender.get_purchases(open_shop(spark, data_dir), held_out_days)
    )
    train, holdout = (
        purchases.where(condition).drop("held_out")
        for condition in ("NOT held_out", "held_out")
    )

    def recommend_by_cluster() -> DataFrame:
        clusters = materialize(recommender.cluster_customers(train))
        return materialize(
            recommender.recommend(
                train, clusters, recommender.compute_cluster_scores(train, clusters)
            )
        )

    def recommend_by_popularity() -> DataFrame:
        return materialize(
            recommender.recommend(
                train,
                recommender.assign_single_cluster(holdout),
                recommender.compute_popularity_scores(train),
            )
        )

    recommendations, baseline = run_concurrently(
        spark, recommend_by_cluster, recommend_by_popularity
    )
    metrics = recommender.hits(recommendations, baseline, holdout)
    return _publish(
        Warehouse(spark, output_dir), "recommendations", recommendations, metrics
    )


def category_suggestions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    relearn: bool = False,
) -> DataFrame:
    """Suggest a category for every uploaded product from its name alone."""
    shop = open_shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    model = load_or_fit(
        warehouse, "category_model", lambda: categorizer.fit(shop), relearn
    )
    records = catalog_files.parse_uploads(read_uploads(spark, data_dir, csv_dir))
    records = materialize(
        records.select("upload_id", "line_no", "name", "categories")
    ).dropna(subset="name")
    suggestions = materialize(categorizer.predict_categories(model, records))
    metrics = categorizer.compute_hit_rates(model, suggestions, records, shop)
    return _publish(warehouse, "category_suggestions", suggestions, metrics)


def unpaid_order_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    relearn: bool = False,
) -> DataFrame:
    """Score the non-payment risk of orders from the last 90 days with a model trained on earlier orders."""
    warehouse = Warehouse(spark, output_dir)
    examples = materialize(
        payment_risk.build_labeled_examples(open_shop(spark, data_dir))
    )
    model = load_or_fit(
        warehouse,
        "risk_model",
        lambda: payment_risk.fit(examples.where("NOT recent")),
        relearn,
    )
    scored = materialize(
        payment_risk.score(model, examples.where("recent")).select(
            "order_id", "unpaid", "risk"
        )
    )
    return _publish(warehouse, "order_risks", scored, payment_risk.compute_auc(scored))


def delivery_time_estimates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    relearn: bool = False,
    estimated_days: int = 10,
) -> DataFrame:
    """Predict the transit time of recently picked-up orders with a model trained on earlier trips."""
    shop = open_shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    cutoff = shop.order_commands.agg(
        date_sub(F.max(date_of("ts")), estimated_days - 1).cast("timestamp_ntz")
    ).scalar()
    trips = delivery_time.with_load(
        fulfilment.get_trips(replay_log(shop)), shop.order_lines
    )
    trips = materialize(trips.withColumn("cut", cutoff))
    train = trips.where("delivered_at < cut")
    model = load_or_fit(
        warehouse, "delivery_model", lambda: delivery_time.fit(train), relearn
    )
    predictions = delivery_time.predict_delivery_hours(
        model, trips.where("picked_up_at >= cut")
    )
    result = predictions.selectExpr(
        "order_id", "email AS courier_email", "hours AS actual_hours", "estimated_hours"
    )
    return _publish(
        warehouse,
        "delivery_estimates",
        result,
        delivery_time.compute_mae(model, predictions),
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest each category's daily unit forecast against actual orders for the last two weeks."""
    forecasts = materialize(forecast.backtest_forecast(open_shop(spark, data_dir)))
    metrics = forecast.compute_forecast_errors(forecasts)
    published = _publish(
        Warehouse(spark, output_dir),
        "demand_forecast",
        forecasts.drop("baseline_units"),
        metrics,
    )
    return cast_units_to_bigint(published)


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    segmented = cast_money_to_double(
        segments.segment_customers(open_shop(spark, data_dir))
    )
    changes = {
        "customer_segments": Replace(segmented),
        "segment_profiles": Replace(segments.summarize_segments(segmented)),
    }
    return Warehouse(spark, output_dir).publish(changes).read("customer_segments")


def suspicious_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each email from its logins, denied requests, wallets and order commands."""
    return suspicion.compute_suspicion_scores(
        suspicion.compute_account_signals(open_shop(spark, data_dir))
    )


def _publish(
    warehouse: Warehouse, name: str, predictions: DataFrame, metrics: DataFrame
) -> DataFrame:
    warehouse.publish({name: Replace(predictions), f"{name}_quality": Replace(metrics)})
    if _log.isEnabledFor(logging.INFO):
        _log.info(
            "Quality of %s: %s",
            name,
            warehouse.read(f"{name}_quality").first().asDict(),
        )
    return warehouse.read(name)
