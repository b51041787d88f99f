"""Predict non-payment risk with logistic regression on order size, order date and customer payment history."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    unix_date,
)

from tillworks.functions.columns import or_zero
from tillworks.functions.times import date_of
from tillworks.models.fitted import FittedModel
from tillworks.operators import orders
from tillworks.operators.customers import customer
from tillworks.operators.ordering import with_running_totals
from tillworks.session import materialize
from tillworks.sources.tables import Shop

# Prior strength: at this many orders, a customer's own history and the shop average have equal weight.
PRIOR_ORDERS = 5


def build_labeled_examples(shop: Shop, scoring_days: int = 90) -> DataFrame:
    """Return order-time features, the ``unpaid`` label and a ``recent`` flag for every order with an escrow."""
    line_counts = shop.order_lines.groupBy("order_id").agg(
        count("*").alias("line_count")
    )
    return (
        orders.get_order_headers(shop)
        .join(shop.escrows, "contract")
        .join(line_counts, "order_id", "left")
        .select(
            "order_id",
            customer(),
            col("order_price").cast("double").alias("price"),
            or_zero("line_count"),
            unix_date(date_of("created_at")).alias("day"),
            (~col("paid")).alias("unpaid"),
            (
                datediff(orders.latest_order_date(shop), date_of("created_at"))
                < scoring_days
            ).alias("recent"),
        )
    )


def fit(examples: DataFrame) -> FittedModel:
    """Fit coefficients and per-customer payment history on the training split of ``build_labeled_examples``."""
    label = col("unpaid").cast("int")
    history = materialize(
        examples.groupBy("email").agg(
            count("*").alias("placed"), F.sum(label).alias("left_unpaid")
        )
    )
    order_count, unpaid_count, last_day = examples.agg(
        count("*"), count_if("unpaid"), F.max("day")
    ).first()
    base_rate = (unpaid_count + 1) / (order_count + 2)
    constants = {
        "rate": base_rate,
        "last_day": last_day or 0,
        "intercept": math.log(base_rate / (1 - base_rate)),
    }
    if 0 < unpaid_count < order_count:
        # Exclude each order from its own customer's history to prevent target leakage.
        leave_one_out = {
            "placed": col("placed") - 1,
            "left_unpaid": col("left_unpaid") - label,
        }
        features = _build_features(constants)
        vector = array_to_vector(array(*features.values())).alias("features")
        training = materialize(
            examples.join(history, "email")
            .withColumns(leave_one_out)
            .select(vector, label.alias("label"))
        )
        regression = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training)
        constants |= {
            "intercept": regression.intercept,
            **dict(zip(features, map(float, regression.coefficients))),
        }
    return FittedModel(history, constants)


def score(model: FittedModel, examples: DataFrame) -> DataFrame:
    """Add ``risk`` to rows from ``build_labeled_examples``. New customers default to the shop-wide unpaid rate."""
    terms = (
        feature * model.constants.get(name, 0.0)
        for name, feature in _build_features(model.constants).items()
    )
    log_odds = sum(terms, lit(model.constants["intercept"]))
    return examples.join(model.table, "email", "left").select(
        *examples.columns, (1 / (1 + exp(-log_odds))).alias("risk")
    )


def compute_auc(predictions: DataFrame) -> DataFrame:
    """Compute ROC ``auc``: the probability that an unpaid order scores above a paid one, counting ties as half."""
    counts_by_risk = predictions.groupBy("risk").agg(
        count_if("unpaid").alias("unpaid"), count_if(~col("unpaid")).alias("paid")
    )
    concordant_pairs = col("unpaid") * (col("paid_so_far") - col("paid") / 2)
    return with_running_totals(counts_by_risk, ["risk"], paid_so_far=col("paid")).agg(
        F.sum("unpaid").alias("unpaid_orders"),
        F.sum("paid").alias("paid_orders"),
        try_divide(
            F.sum(concordant_pairs), F.sum("unpaid").cast("double") * F.sum("paid")
        ).alias("auc"),
    )


def _build_features(constants: dict) -> dict[str, Column]:
    smoothed_rate = (or_zero("left_unpaid") + PRIOR_ORDERS * constants["rate"]) / (
        or_zero("placed") + PRIOR_ORDERS
    )
    return {
        "log_price": log1p(greatest("price", lit(0.0))),
        "log_lines": log1p("line_count"),
        "years_on": (col("day") - constants["last_day"]) / 365,
        "customer_log_odds": log(smoothed_rate / (1 - smoothed_rate)),
    }
