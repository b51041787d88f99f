"""Predict a product's category from its name, using a decision list over words.

Each word maps to the most frequent category among products containing it. A name is assigned the
category of the word with the highest smoothed precision, which is reported as the confidence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    avg,
    col,
    count,
    explode,
    lit,
    lower,
    regexp_extract_all,
    split,
    struct,
)

from tillworks.models.fitted import FittedModel
from tillworks.operators import catalog
from tillworks.operators.joins import disable_broadcast
from tillworks.session import materialize
from tillworks.sources.tables import Shop

# Pseudocount of negative examples per word, so that rare words get low confidence.
SMOOTHING = 3


def fit(shop: Shop) -> FittedModel:
    """Learn each word's category from the stored products. The empty word maps to the most frequent category."""
    links = materialize(catalog.get_distinct_links(shop))
    words = (
        catalog.products(shop)
        .join(links, "product_id", "left_semi")
        .select("product_id", _explode_words())
    )
    pair_counts = (
        disable_broadcast(words)
        .join(links, "product_id")
        .groupBy("word", "category_id")
        .count()
    )
    top_category = F.min(struct(-col("count"), "category_id"))["category_id"]
    rules = pair_counts.groupBy("word").agg(
        top_category.alias("category_id"), F.max("count").alias("agreeing")
    )
    confidence = (col("agreeing") / (col("count") + SMOOTHING)).alias("confidence")
    return FittedModel(
        rules.join(words.groupBy("word").count(), "word").select(
            "word", "category_id", confidence
        ),
        {},
    )


def predict_categories(model: FittedModel, records: DataFrame) -> DataFrame:
    """Return upload_id, line_no, category_id and confidence per record. Predictions are null if the model is empty."""
    candidates = records.select("upload_id", "line_no", _explode_words()).join(
        model.table, "word", "left"
    )
    best_candidate = F.max(struct("confidence", "category_id")).alias("vote")
    return (
        candidates.groupBy("upload_id", "line_no")
        .agg(best_candidate)
        .select("upload_id", "line_no", "vote.category_id", "vote.confidence")
    )


def compute_hit_rates(
    model: FittedModel, predictions: DataFrame, records: DataFrame, shop: Shop
) -> DataFrame:
    """Compute how often records list the predicted category, with the most frequent category as a baseline."""
    category_names = catalog.categories(shop).select(
        "category_id", lower("name").alias("suggested")
    )
    baseline_category = (
        model.table.where("word = ''")
        .join(category_names, "category_id")
        .select("suggested")
        .scalar()
    )
    actual_categories = split(lower("categories"), r"\|")
    labeled_predictions = (
        predictions.join(records, ["upload_id", "line_no"])
        .join(category_names, "category_id", "left")
        .withColumn("commonest", baseline_category)
    )
    return labeled_predictions.agg(
        count("*").alias("records"),
        avg(array_contains(actual_categories, col("suggested")).cast("int")).alias(
            "hit_rate"
        ),
        avg(array_contains(actual_categories, col("commonest")).cast("int")).alias(
            "baseline_hit_rate"
        ),
    )


def _explode_words() -> Column:
    words = regexp_extract_all(lower("name"), lit(r"[\p{L}\p{N}][\p{L}\p{N}'-]*"), 0)
    return explode(array_union(words, array(lit("")))).alias("word")
