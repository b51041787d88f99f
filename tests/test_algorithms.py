"""Tests for code paths that only run on large data, triggered here by lowering the thresholds."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tests.support.estimates import find_similar_product_pairs
from tests.support.one_by_one import ReferenceShop
from tests.support.tables import (
    assert_same_rows,
    timestamp_at,
    sample_shop_dir,
    to_tuples,
)
from tillworks.operators import orders
from tillworks.operators.baskets import (
    find_frequent_pairs,
    compute_copurchase_rank,
    count_neighbours,
)
from tillworks.operators.catalog_files import parse_uploads
from tillworks.operators.components import component_roots
from tillworks.operators.lookalikes import find_similar_products
from tillworks.operators.search import match_terms
from tillworks.session import materialize
from tillworks.sources.warehouse import open_shop


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(5).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2300)),
        (7000, 7000),
    ]
    roots_df = component_roots(spark.createDataFrame(edges, "one int, other int"))
    assert_same_rows(
        roots_df,
        [
            *((node, 0) for node in range(1, 1000)),
            *((node, 2000) for node in [*range(2001, 2300), 5000]),
        ],
    )


def test_pair_counts_are_exact_when_most_baskets_are_bulk(spark):
    rng = random.Random(6)
    baskets = [
        sorted(rng.sample(range(40), rng.choice([1, 2, 3, 4, 6, 9, 9, 25])))
        for _ in range(40)
    ]
    items_df = spark.createDataFrame(
        [
            (order_id, product)
            for order_id, basket in enumerate(baskets)
            for product in basket
        ],
        "order_id long, product_id long",
    )
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    actual_df = find_frequent_pairs(items_df, bulk_size=4).select(
        "product_a", "product_b", "together"
    )
    assert_same_rows(
        actual_df, [(*pair, count) for pair, count in pair_counts.items() if count >= 3]
    )


@pytest.fixture
def order_of_everything(spark):
    """Build one basket of 100,000 products (five billion pairs), plus two small baskets for every two products."""
    products_df = spark.range(100_000).select(col("id").alias("product_id"))
    return products_df.selectExpr(
        "explode(array(-1, product_id div 2, 100000 + product_id div 2)) AS order_id",
        "product_id",
    )


def test_frequent_pairs_avoids_pair_explosion_on_full_catalog_order(
    order_of_everything,
):
    pairs_df = (
        find_frequent_pairs(order_of_everything)
        .groupBy(col("product_b") - col("product_a"), "together")
        .count()
    )
    assert to_tuples(pairs_df) == [(1, 3, 50_000)]


def test_copurchase_rank_avoids_pair_explosion_on_full_catalog_order(
    order_of_everything,
):
    ranks_df = (
        compute_copurchase_rank(order_of_everything, iterations=2)
        .groupBy("neighbours", F.round("score", 12))
        .count()
    )
    assert to_tuples(ranks_df) == [(99_999, 0.00001, 100_000)]


def test_splitting_oversized_buckets_preserves_similar_products(spark):
    shop = open_shop(spark, sample_shop_dir("sf0.01"))
    records_df = parse_uploads(shop.catalog_uploads)
    split_matches = to_tuples(
        find_similar_products(records_df, shop.products, crowded=0)
    )
    assert_same_rows(split_matches, find_similar_products(records_df, shop.products))
    assert (
        len(split_matches)
        >= 0.95
        * len(find_similar_product_pairs(ReferenceShop(sample_shop_dir("sf0.01"))))
        > 0
    )


def test_order_history_keeps_large_order_in_one_record(spark, awkward_dir):
    ids_df = spark.range(10_001)
    shop = open_shop(spark, awkward_dir).replacing(
        products=ids_df.selectExpr("id", "string(id) AS name", "1 AS price"),
        order_lines=materialize(
            ids_df.selectExpr(
                "id", "1 AS order_id", "id AS product_id", "1 AS quantity"
            )
        ),
    )
    assert to_tuples(
        orders.build_order_history(shop)
        .where("order_id = 1")
        .select(F.size("products"))
    ) == [(10_001,)]


def compute_neighbour_counts(items_df, **options):
    sized_items_df = items_df.join(
        items_df.groupBy("order_id").agg(F.count("*").alias("size")), "order_id"
    )
    return count_neighbours(materialize(sized_items_df), **options)


def test_neighbour_counts_avoid_pair_explosion_on_overlapping_bulk_orders_with_sparse_ids(
    spark,
):
    # Three orders of 20,000 products, each overlapping the previous one by half.
    items_df = spark.range(60_000).selectExpr(
        "id div 20000 AS order_id", "(id - order_id * 10000) * 997 AS product_id"
    )
    assert_same_rows(
        compute_neighbour_counts(items_df).groupBy("neighbours").count(),
        [(19_999, 20_000), (29_999, 20_000)],
    )


def test_neighbour_counts_are_exact_across_bulk_and_small_baskets(spark):
    rng = random.Random(8)
    baskets = [
        rng.sample(range(0, 300_000, 1000), rng.choice([2, 3, 5, 6, 40, 90]))
        for _ in range(25)
    ]
    items = [
        (order_id, product)
        for order_id, basket in enumerate(baskets)
        for product in basket
    ]
    expected = {
        product: len(set().union(*(b for b in baskets if product in b))) - 1
        for _, product in items
    }
    actual_df = compute_neighbour_counts(
        spark.createDataFrame(items, "order_id long, product_id long"), bulk_size=5
    )
    assert_same_rows(actual_df, expected.items())


def test_basket_union_partition_count_scales_with_input_size(spark, capsys):
    # Product 0 is in every basket, and the last basket is a bulk one.
    rng = random.Random(9)
    baskets = [[0, *rng.sample(range(1, 2000), size)] for size in [*[19] * 200, 300]]
    items = [
        (order_id, product)
        for order_id, basket in enumerate(baskets)
        for product in basket
    ]
    neighbourhoods = {}
    for order_id, product in items:
        neighbourhoods.setdefault(product, set()).update(baskets[order_id])
    actual_df = compute_neighbour_counts(
        spark.createDataFrame(items, "order_id long, product_id long"),
        rows_per_task=790,
    )
    actual_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(product_id#\w+, word#\w+, (\d+)\)", capsys.readouterr().out
    )
    assert partition_counts and min(map(int, partition_counts)) > 50
    assert_same_rows(
        actual_df,
        [(product, len(members) - 1) for product, members in neighbourhoods.items()],
    )


def test_salting_names_preserves_term_matches(spark):
    names_df = spark.range(60).selectExpr(
        "'name' AS field", "id", "concat('lamp ', id) AS text"
    )
    terms_df = spark.createDataFrame(
        [("name", term) for term in ("%", "_______", "p 1", "nothing")],
        ["field", "term"],
    )
    counts_df = (
        match_terms(terms_df, names_df)
        .groupBy("term")
        .agg(F.count("*"), count_distinct("id"))
    )
    assert_same_rows(counts_df, [("%", 60, 60), ("_______", 50, 50), ("p 1", 11, 11)])
