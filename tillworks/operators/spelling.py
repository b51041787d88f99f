"""Spelling corrections for search terms at edit distance 1 from a word in the catalog.

Uses symmetric deletion: words that differ by one insertion, deletion or substitution become equal after
deleting at most one character from each. Joining on these deletion variants avoids a cross join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    sequence,
    split,
    struct,
    transform,
    xxhash64,
)

from tillworks.operators.joins import disable_broadcast


def suggest_corrections(terms: DataFrame, products: DataFrame) -> DataFrame:
    """For each lowercase ``name_term``, return the word at edit distance 1 found in the most product names, if any."""
    word_counts = (
        products.select(
            explode(array_distinct(split(lower("name"), " "))).alias("word")
        )
        .where("word != ''")
        .groupBy("word")
        .agg(count("*").alias("product_count"))
    )
    candidates = (
        disable_broadcast(
            word_counts.withColumn("shortened", _deletion_variant_hashes("word"))
        )
        .join(
            terms.select(
                "name_term", _deletion_variant_hashes("name_term").alias("shortened")
            ),
            "shortened",
        )
        .where(levenshtein("name_term", "word") == 1)
    )
    most_frequent_word = F.min(struct(-col("product_count"), "word"))["word"]
    return candidates.groupBy("name_term").agg(
        most_frequent_word.alias("correction"),
        F.max("product_count").alias("product_count"),
    )


def _deletion_variant_hashes(column: str) -> Column:
    """Explode a word into the hashes of itself and each of its single-character deletion variants."""

    def hash_variant(position: Column) -> Column:
        return xxhash64(overlay(column, lit(""), position, 1))

    return explode(
        array_distinct(transform(sequence(lit(1), length(column) + 1), hash_variant))
    )
