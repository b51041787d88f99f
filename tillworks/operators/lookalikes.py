"""Near-duplicate detection between uploaded and stored product names, excluding exact matches.

Similarity is the Jaccard index of two names' character trigram sets. MinHash LSH generates candidate
pairs, which are then scored exactly, so false negatives are possible but false positives are not.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    least,
    length,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillworks.functions.columns import prevent_inlining
from tillworks.operators.joins import skew_join, disable_broadcast, union_by_name
from tillworks.session import materialize

MIN_SIMILARITY = 0.8
# A pair at exactly the threshold shares a band with probability 1 - (1 - 0.8^8)^36 = 99.87%.
BANDS, HASHES_PER_BAND = 36, 8
# A bucket with more names than this on both sides is split before candidate pairs are generated.
MAX_BUCKET_SIZE = 16


def find_similar_products(
    records_df: DataFrame, products_df: DataFrame, crowded: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return upload_id, line_no, product_id and similarity for each record-product pair with similar names."""
    uploaded_df = materialize(
        records_df.select("upload_id", "line_no", col("name_key").alias("new"))
    )
    stored_df = products_df.select(
        col("id").alias("product_id"), lower("name").alias("old")
    )
    names_df = union_by_name(
        uploaded_df.selectExpr("true AS is_new", "new AS name"),
        stored_df.selectExpr("false AS is_new", "old AS name"),
    )
    pairs_df = _find_candidate_pairs(
        names_df.where(length("name") >= 3).distinct(), crowded
    ).where("new != old")

    trigrams_df = pairs_df.withColumns(
        {"new_pieces": _trigrams("new"), "old_pieces": _trigrams("old")}
    )
    overlap_df = trigrams_df.withColumn(
        "shared", prevent_inlining(size(array_intersect("new_pieces", "old_pieces")))
    )
    similarity = col("shared") / (
        size("new_pieces") + size("old_pieces") - col("shared")
    )
    matches_df = overlap_df.select("new", "old", similarity.alias("similarity")).where(
        col("similarity") >= MIN_SIMILARITY
    )
    return uploaded_df.join(matches_df.join(stored_df, "old"), "new").select(
        "upload_id", "line_no", "product_id", "similarity"
    )


def _find_candidate_pairs(names_df: DataFrame, crowded: int) -> DataFrame:
    """Pair the ``new`` and ``old`` names that share an LSH bucket. The bucket join shuffles only their hashes."""
    names_df = materialize(
        names_df.withColumns(
            {"tag": xxhash64("name"), "bands": _band_keys(col("name"))}
        )
    )
    buckets_df = _split_oversized_buckets(
        names_df.select("is_new", "tag", explode("bands").alias("bucket")),
        names_df,
        crowded,
    )
    return (
        disable_broadcast(
            buckets_df.where("is_new").selectExpr("bucket", "tag AS new_tag")
        )
        .join(
            buckets_df.where("NOT is_new").selectExpr("bucket", "tag AS old_tag"),
            "bucket",
        )
        .select("new_tag", "old_tag")
        .distinct()
        .join(
            names_df.where("is_new").selectExpr("tag AS new_tag", "name AS new"),
            "new_tag",
        )
        .join(
            names_df.where("NOT is_new").selectExpr("tag AS old_tag", "name AS old"),
            "old_tag",
        )
        .select("new", "old")
    )


def _split_oversized_buckets(
    buckets_df: DataFrame, names_df: DataFrame, max_size: int
) -> DataFrame:
    """Split oversized buckets, such as products with a long common prefix, by their rarest trigrams.

    This is prefix filtering: similar names differ in at most 20% of their trigrams, so they must
    share one among each name's rarest 20% plus one. The split therefore loses no matching pair.
    """
    smaller_side_count = least(count_if("is_new"), count_if(~col("is_new")))
    oversized_df = materialize(
        buckets_df.groupBy("bucket")
        .agg(smaller_side_count.alias("names"))
        .where(col("names") > max_size)
    )
    if oversized_df.isEmpty():
        return buckets_df
    members_df = buckets_df.join(oversized_df, "bucket", "left_semi")
    trigrams_df = names_df.join(members_df, ["is_new", "tag"], "left_semi").select(
        "is_new", "tag", explode(_trigrams("name")).alias("piece")
    )
    trigrams_by_frequency = sort_array(collect_list(struct("count", "piece")))["piece"]
    prefix_length = count("*") - floor(count("*") * MIN_SIMILARITY) + 1
    rare_trigrams_df = (
        skew_join(trigrams_df, trigrams_df.groupBy("piece").count(), "piece")
        .groupBy("is_new", "tag")
        .agg(F.slice(trigrams_by_frequency, 1, prefix_length.cast("int")).alias("rare"))
    )
    split_df = members_df.join(rare_trigrams_df, ["is_new", "tag"]).withColumn(
        "piece", explode("rare")
    )
    return union_by_name(
        buckets_df.join(oversized_df, "bucket", "left_anti"),
        split_df.select("is_new", "tag", xxhash64("bucket", "piece").alias("bucket")),
    )


def _trigrams(column: str) -> Column:
    return array_distinct(regexp_extract_all(column, lit("(?s)(?=(...))."), 1))


def _band_keys(name: Column) -> Column:
    """Compute one key per MinHash band. The name must have at least three code points."""
    multipliers = np.random.default_rng(0).integers(
        0, 2**64, (BANDS, HASHES_PER_BAND), np.uint64
    ) | np.uint64(1)

    # Nested so that the UDF is serialized with the task and executors need not import this library.
    @pandas_udf("array<bigint>")
    def band_keys(names: pd.Series) -> pd.Series:
        code_points = np.frombuffer(
            "".join(names).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        trigram_counts = names.str.len().to_numpy() - 2
        start_offsets = np.cumsum(trigram_counts) - trigram_counts
        positions = np.arange(trigram_counts.sum()) + 2 * np.repeat(
            np.arange(len(names)), trigram_counts
        )
        trigram_hashes = (
            code_points[positions] << 42
            | code_points[positions + 1] << 21
            | code_points[positions + 2]
        )
        for multiplier in multipliers[0, :2]:
            trigram_hashes *= multiplier
            trigram_hashes ^= trigram_hashes >> 32
        keys = np.zeros((len(multipliers), len(names)), np.uint64)
        for band, band_multipliers in enumerate(multipliers):
            for multiplier in band_multipliers:
                keys[band] += np.minimum.reduceat(
                    trigram_hashes * multiplier, start_offsets
                )
        return pd.Series(list(np.ascontiguousarray(keys.T).view(np.int64)))

    return band_keys(name)
