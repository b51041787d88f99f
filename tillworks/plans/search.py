"""Catalog search jobs: run all logged searches as a batch, or a single search by ``name`` and ``category``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, count_distinct, sort_array

from tillworks.functions.money import cast_money_to_double
from tillworks.operators.activity import find_zero_result_searches
from tillworks.operators.catalog import with_joined_categories
from tillworks.operators.joins import union_by_name
from tillworks.operators.search import (
    TERM_COLUMNS,
    CatalogSearch,
    SingleSearch,
    match_by_name,
    get_logged_searches,
    find_unmatched_terms,
)
from tillworks.operators.spelling import suggest_corrections
from tillworks.session import materialize
from tillworks.sources.changes import JsonRecords
from tillworks.sources.tables import Shop
from tillworks.sources.warehouse import Warehouse, open_shop


def product_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Publish the products matching each search, with all their categories, as JSON records."""
    hits = _build_search(spark, data_dir, name, category).products
    warehouse = Warehouse(spark, output_dir).publish(
        {"product_hits": JsonRecords(hits)}
    )
    return cast_money_to_double(
        with_joined_categories(warehouse.read_export("product_hits"))
    )


def category_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Publish each search's category names as a JSON list; return them with their product counts."""
    search = _build_search(spark, data_dir, name, category)
    hits = materialize(search.categories)
    category_lists = (
        union_by_name(hits, search.searches)
        .groupBy(*TERM_COLUMNS)
        .agg(sort_array(collect_list("name")).alias("categories"))
    )
    Warehouse(spark, output_dir).publish({"category_hits": JsonRecords(category_lists)})
    return hits


def products_by_name(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """List the products whose names match each name term, regardless of category."""
    shop = open_shop(spark, data_dir)
    return cast_money_to_double(
        match_by_name(shop.products, _resolve_search_terms(shop, name), "name_term")
    )


def categories_by_name(
    spark: SparkSession, data_dir: str, category: str | None = None
) -> DataFrame:
    """List the categories whose names match each category term, regardless of their products."""
    shop = open_shop(spark, data_dir)
    return match_by_name(
        shop.categories, _resolve_search_terms(shop, category), "category_term"
    )


def searches_without_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the logged zero-result searches with their search and user counts."""
    shop = open_shop(spark, data_dir)
    return find_zero_result_searches(shop.access_log, shop)


def search_term_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling corrections for unmatched logged name terms that are one edit from a catalog word."""
    shop = open_shop(spark, data_dir)
    term_counts = (
        get_logged_searches(shop.access_log)
        .groupBy("name_term")
        .agg(count_distinct("access_id").alias("searches"))
    )
    unmatched_terms = materialize(
        find_unmatched_terms(materialize(term_counts), shop.products)
    )
    return unmatched_terms.join(
        suggest_corrections(unmatched_terms, shop.products), "name_term"
    )


def _build_search(
    spark: SparkSession, data_dir: str, name: str | None, category: str | None
) -> CatalogSearch | SingleSearch:
    shop = open_shop(spark, data_dir)
    if name is None and category is None:
        return CatalogSearch(get_logged_searches(shop.access_log), shop)
    return SingleSearch(name, category, shop)


def _resolve_search_terms(shop: Shop, term: str | None) -> DataFrame | str:
    return get_logged_searches(shop.access_log) if term is None else term
