"""Market basket analysis. A basket is the set of existing products in one existing order.

A basket of n products has n(n-1)/2 pairs, and a bulk order can cover much of the catalog. Each
analysis here is exact but avoids enumerating all pairs in such baskets.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    when,
    xxhash64,
)

from tillworks.functions.columns import or_zero
from tillworks.operators import catalog, orders
from tillworks.operators.joins import skew_join, disable_broadcast, union_by_name
from tillworks.operators.ordering import with_position
from tillworks.session import run_concurrently, materialize, get_shuffle_partitions
from tillworks.sources.tables import Shop

# Baskets with more products than this are bulk baskets, and are split into chunks of about this size.
BULK_SIZE = 256
# Target rows per aggregation task. Items and bitmaps take many times their shuffle size in memory.
ROWS_PER_TASK = 1_000_000

_PAIR_COLUMNS = ["product_a", "product_b"]
# The two halves of a 128-bit hash of a set of baskets.
_CLASS_COLUMNS = ["class_high", "class_low"]


def get_basket_items(shop: Shop) -> DataFrame:
    """Return the distinct (order_id, product_id) pairs for existing orders and products."""
    valid_lines = orders.join_lines_to_orders(shop).join(
        catalog.products(shop), "product_id", "left_semi"
    )
    key_columns = ("order_id", "product_id")
    num_partitions = _num_partitions(valid_lines.sparkSession, shop.order_lines.count())
    return (
        valid_lines.select(*key_columns)
        .repartition(num_partitions, *key_columns)
        .distinct()
    )


def find_frequent_pairs(
    items: DataFrame, min_baskets: int = 3, bulk_size: int = BULK_SIZE
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with confidence and lift."""
    items = materialize(items)
    support = materialize(
        items.groupBy("product_id").count().where(col("count") >= min_baskets)
    )
    items_with_size = materialize(
        _with_basket_size(items.join(support, "product_id", "left_semi"))
    )
    cooccurrences = _count_shared_baskets(items_with_size, min_baskets - 1, bulk_size)
    basket_count = items.agg(count_distinct("order_id")).scalar()
    pair_count = col("together")
    return (
        cooccurrences.where(pair_count >= min_baskets)
        .join(support.toDF("product_a", "with_a"), "product_a")
        .join(support.toDF("product_b", "with_b"), "product_b")
        .select(
            *_PAIR_COLUMNS,
            pair_count,
            (pair_count / col("with_a")).alias("confidence_ab"),
            (pair_count / col("with_b")).alias("confidence_ba"),
            (
                pair_count.cast("double")
                * basket_count
                / (col("with_a").cast("double") * col("with_b"))
            ).alias("lift"),
        )
    )


def find_frequent_itemsets(
    items: DataFrame, min_baskets: int = 5, support_denominator: int = 1000
) -> DataFrame:
    """Return itemsets of two or more products that meet the minimum support.

    An itemset must occur in at least ``min_baskets`` baskets and in at least
    ``1 / support_denominator`` of all baskets.
    """
    items = materialize(items)
    basket_count = items.select("order_id").distinct().count()
    threshold = max(min_baskets, math.ceil(basket_count / support_denominator))
    # At most support_denominator * mean basket size products are frequent, which bounds the collected arrays.
    frequent_products = (
        items.groupBy("product_id").count().where(col("count") >= threshold)
    )
    transactions = (
        skew_join(items, frequent_products, "product_id", "left_semi")
        .groupBy("order_id")
        .agg(collect_list("product_id").alias("items"))
    )
    transactions = materialize(transactions.where(size("items") > 1).select("items"))
    # Subtract half a basket so that rounding cannot change the effective threshold.
    min_support = min(1.0, (threshold - 0.5) / max(transactions.count(), 1))
    fp_growth = FPGrowth(
        minSupport=min_support, numPartitions=get_shuffle_partitions(items.sparkSession)
    )
    itemsets = fp_growth.fit(transactions).freqItemsets
    return itemsets.where((size("items") > 1) & (col("freq") >= threshold)).select(
        array_join(sort_array("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("freq").alias("baskets"),
        (col("freq") / basket_count).alias("support"),
    )


def compute_copurchase_rank(
    items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute product PageRank, weighting each edge by the number of baskets its two products share.

    Scores propagate from products to baskets and back, and each product's own contribution is
    subtracted. This is equivalent to propagating over all pairs, but linear in the number of order lines.
    """
    copurchased_items = materialize(
        _with_basket_size(materialize(items)).where("size > 1")
    )
    neighbour_counts, scores = run_concurrently(
        items.sparkSession,
        lambda: materialize(count_neighbours(copurchased_items)),
        lambda: _compute_pagerank(copurchased_items, iterations, damping),
    )
    return neighbour_counts.join(scores, "product_id").select(
        "product_id", "neighbours", "score"
    )


def count_neighbours(
    items_with_size: DataFrame,
    bulk_size: int = BULK_SIZE,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Count, for each product, the distinct other products that share a basket with it.

    ``items_with_size`` should be materialized and must include the basket ``size``.

    Baskets are encoded as bitmaps of 64-bit words, using a contiguous product index. Products in the
    same bulk baskets form an equivalence class. Those baskets' bitmaps are ORed once per class, in
    tiles of ``bulk_size`` classes, and each product then adds only the extra neighbours from its small baskets.

    Every item joins to every word of its basket, a fan-out Spark cannot estimate from the input size.
    Partition counts are therefore derived from the number of rows those joins will produce.
    """
    is_bulk = col("size") > bulk_size
    class_hashes = (
        bit_xor(when(is_bulk, xxhash64(lit(column), "order_id")).otherwise(0)).alias(
            column
        )
        for column in _CLASS_COLUMNS
    )
    flags = bool_or(is_bulk).alias("has_bulk"), (count("*") > rows_per_task // 4).alias(
        "popular"
    )
    products = with_position(
        items_with_size.groupBy("product_id").agg(*class_hashes, *flags),
        [*_CLASS_COLUMNS, "product_id"],
        "number",
    )
    items = materialize(items_with_size.join(products, "product_id"))
    bitmaps = items.groupBy("order_id", "size", shiftright("number", 6).alias("word"))
    bitmaps = materialize(
        bitmaps.agg(expr("bit_or(shiftleft(1L, int(number % 64)))").alias("bits"))
    )

    # Use explicit partition counts: the join inputs are small, so AQE would coalesce their partitions.
    def estimate_partitions(fanout: DataFrame) -> int:
        return _num_partitions(
            items_with_size.sparkSession,
            fanout.agg(F.sum("meetings")).first()[0] or 0,
            rows_per_task,
        )

    num_tiles = ceil(col("size") / bulk_size)
    basket_classes = (
        items.where(is_bulk)
        .select(
            "order_id",
            pmod(_CLASS_COLUMNS[0], num_tiles).alias("tile"),
            *_CLASS_COLUMNS,
        )
        .distinct()
    )
    word_counts = (
        bitmaps.where(is_bulk).groupBy("order_id").agg(count("*").alias("meetings"))
    )
    num_bulk_partitions = estimate_partitions(
        skew_join(basket_classes, word_counts, "order_id")
    )
    tile_partitioning = (num_bulk_partitions, "order_id", "tile")
    tiled_bitmaps = bitmaps.where(is_bulk).withColumn(
        "tile", explode(sequence(lit(0), num_tiles - 1))
    )
    class_bitmaps = materialize(
        disable_broadcast(basket_classes.repartition(*tile_partitioning))
        .join(tiled_bitmaps.repartition(*tile_partitioning), ["order_id", "tile"])
        .repartition(num_bulk_partitions, *_CLASS_COLUMNS, "word")
        .groupBy(*_CLASS_COLUMNS, "word")
        .agg(bit_or("bits").alias("counted"))
    )

    num_partitions = estimate_partitions(
        bitmaps.where(~is_bulk).withColumnRenamed("size", "meetings")
    )
    small_basket_bitmaps = bitmaps.where(~is_bulk).repartition(
        num_partitions, "order_id"
    )
    class_partitioning = (
        max(num_partitions, num_bulk_partitions),
        *_CLASS_COLUMNS,
        "word",
    )
    bulk_product_bitmaps = _merge_basket_bitmaps(
        items.where(~is_bulk & col("has_bulk")), small_basket_bitmaps, num_partitions
    ).repartition(*class_partitioning)
    bulk_product_bitmaps = bulk_product_bitmaps.join(
        disable_broadcast(class_bitmaps.repartition(*class_partitioning)),
        [*_CLASS_COLUMNS, "word"],
        "left",
    )
    extra_counts = (
        union_by_name(
            bulk_product_bitmaps,
            _merge_basket_bitmaps(
                items.where(~col("has_bulk")), small_basket_bitmaps, num_partitions
            ),
        )
        .groupBy("product_id")
        .agg(
            F.sum(
                bit_count(col("bits").bitwiseAND(bitwise_not(or_zero("counted"))))
            ).alias("further")
        )
    )
    bulk_counts = class_bitmaps.groupBy(*_CLASS_COLUMNS).agg(
        F.sum(bit_count("counted")).alias("in_bulk")
    )
    neighbour_counts = skew_join(products, bulk_counts, _CLASS_COLUMNS).join(
        extra_counts, "product_id", "left"
    )
    return neighbour_counts.select(
        "product_id", (or_zero("in_bulk") + or_zero("further") - 1).alias("neighbours")
    )


def _num_partitions(
    spark: SparkSession, row_count: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


def _merge_basket_bitmaps(
    items: DataFrame, bitmaps: DataFrame, num_partitions: int
) -> DataFrame:
    """OR the basket ``bits`` per product and word, using two-stage aggregation for popular products."""
    key_columns = ["product_id", *_CLASS_COLUMNS, "word"]
    merged_bits = bit_or("bits").alias("bits")
    joined = items.repartition(num_partitions, "order_id").join(
        disable_broadcast(bitmaps), "order_id"
    )
    preaggregated = union_by_name(
        joined.where("NOT popular").select(*key_columns, "bits"),
        joined.where("popular").groupBy(*key_columns).agg(merged_bits),
    )
    return (
        preaggregated.repartition(num_partitions, "product_id", "word")
        .groupBy(*key_columns)
        .agg(merged_bits)
    )


def _compute_pagerank(
    items_with_size: DataFrame, iterations: int, damping: float
) -> DataFrame:
    chunks = materialize(
        _chunk_baskets(items_with_size, BULK_SIZE).select("order_id", "products")
    )
    exploded_products = explode("products").alias("product_id")
    nodes = materialize(
        items_with_size.groupBy("product_id").agg(
            F.sum(col("size") - 1).alias("weight"), count("*").alias("baskets")
        )
    )
    initial_score = 1 / max(nodes.count(), 1)
    scores = nodes.withColumn("score", lit(initial_score))
    contribution = col("score") / col("weight")
    for _ in range(iterations):
        item_scores = chunks.select("order_id", exploded_products).join(
            scores, "product_id", "left"
        )
        basket_totals = item_scores.groupBy("order_id").agg(
            F.sum(contribution).alias("flow")
        )
        incoming_contributions = skew_join(chunks, basket_totals, "order_id").select(
            exploded_products, "flow"
        )
        self_loop_corrections = scores.withColumn(
            "flow", -contribution * col("baskets")
        )
        scores = materialize(
            union_by_name(incoming_contributions, self_loop_corrections)
            .groupBy("product_id")
            .agg(
                F.max("weight").alias("weight"),
                F.max("baskets").alias("baskets"),
                ((1 - damping) * initial_score + damping * F.sum("flow")).alias(
                    "score"
                ),
            )
        )
    return scores


def _with_basket_size(items: DataFrame) -> DataFrame:
    return skew_join(
        items,
        items.groupBy("order_id").agg(count("*").alias("size")),
        "order_id",
        "inner",
    )


def _chunk_baskets(items_with_size: DataFrame, chunk_size: int) -> DataFrame:
    """Split each basket by hash into ``products`` arrays of up to roughly ``chunk_size`` elements."""
    return (
        items_with_size.withColumn("chunks", ceil(col("size") / chunk_size))
        .groupBy(
            "order_id", "chunks", pmod(xxhash64("product_id"), "chunks").alias("chunk")
        )
        .agg(collect_list("product_id").alias("products"))
    )


def _count_shared_baskets(
    items_with_size: DataFrame, max_pruned: int, bulk_size: int
) -> DataFrame:
    """Count shared baskets (``together``) per pair. Pairs sharing ``max_pruned`` or fewer may be omitted.

    Uses prefix filtering: each product's ``max_pruned`` largest bulk baskets are excluded from
    candidate generation. A pair that shares more baskets than that still co-occurs in the smallest
    one. The pruned baskets are then checked for the candidate pairs only.
    """
    bulk_items = items_with_size.where(col("size") > bulk_size)
    if bulk_items.isEmpty():
        return _count_pairs(items_with_size, bulk_size)
    size_rank = row_number().over(
        Window.partitionBy("product_id").orderBy(desc("size"), "order_id")
    )
    pruned_items = (
        bulk_items.withColumn("rank", size_rank)
        .where(col("rank") <= max_pruned)
        .select("order_id", "product_id")
    )
    candidate_pairs = materialize(
        _count_pairs(
            items_with_size.join(pruned_items, pruned_items.columns, "left_anti"),
            bulk_size,
        )
    )

    def find_pruned_matches(pruned_column: str, other_column: str) -> DataFrame:
        return (
            skew_join(
                candidate_pairs,
                pruned_items.withColumnRenamed("product_id", pruned_column),
                pruned_column,
                "inner",
            )
            .join(
                bulk_items.withColumnRenamed("product_id", other_column),
                ["order_id", other_column],
                "left_semi",
            )
            .select(*_PAIR_COLUMNS, "order_id", lit(1).alias("together"))
        )

    pruned_matches = union_by_name(
        find_pruned_matches("product_a", "product_b"),
        find_pruned_matches("product_b", "product_a"),
    ).distinct()
    return (
        union_by_name(candidate_pairs, pruned_matches)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("together").alias("together"))
    )


def _count_pairs(items_with_size: DataFrame, chunk_size: int) -> DataFrame:
    """Count product pairs in tiles (pairs of basket chunks) to distribute a large basket across tasks."""
    chunks = (
        _chunk_baskets(items_with_size, chunk_size)
        .withColumn("partner", explode(sequence(lit(0), col("chunks") - 1)))
        .withColumns(
            {"low": least("chunk", "partner"), "high": greatest("chunk", "partner")}
        )
    )
    tile_columns = ["order_id", "low", "high"]
    product_arrays = (
        first(when(col("chunk") == col(side), col("products")), True).alias(
            f"{side}_products"
        )
        for side in ("low", "high")
    )
    # Use an explicit partition count: tiles are small until exploded, so AQE would coalesce their partitions.
    return (
        chunks.repartition(
            get_shuffle_partitions(items_with_size.sparkSession), *tile_columns
        )
        .groupBy(*tile_columns)
        .agg(*product_arrays)
        .withColumn("one", explode("low_products"))
        .withColumn("other", explode("high_products"))
        .where("low < high OR one < other")
        .groupBy(
            least("one", "other").alias("product_a"),
            greatest("one", "other").alias("product_b"),
        )
        .agg(count("*").alias("together"))
    )
