"""Views of the stored catalog shared across reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    exists,
    size,
    sort_array,
    when,
)

from tillworks.functions.checks import first_failure
from tillworks.operators.joins import union_by_name
from tillworks.sources.tables import Shop


def products(shop: Shop) -> DataFrame:
    """Return the product_id, name and price of every product."""
    return shop.products.withColumnRenamed("id", "product_id")


def categories(shop: Shop) -> DataFrame:
    """Return the category_id and name of every category."""
    return shop.categories.withColumnRenamed("id", "category_id")


def links(shop: Shop) -> DataFrame:
    """Return the (product_id, category_id) links whose product and category both exist, keeping duplicates."""
    return (
        shop.product_categories.join(categories(shop), "category_id", "left_semi")
        .join(products(shop), "product_id", "left_semi")
        .select("product_id", "category_id")
    )


def get_distinct_links(shop: Shop) -> DataFrame:
    """Return ``links`` with duplicates removed."""
    return links(shop).distinct()


def collect_product_categories(shop: Shop) -> DataFrame:
    """Return every product with ``categories``, a sorted array of its distinct category names."""
    category_names = (
        shop.product_categories.join(categories(shop), "category_id")
        .groupBy("product_id")
        .agg(sort_array(collect_set("name")).alias("categories"))
    )
    return (
        products(shop)
        .join(category_names, "product_id", "left")
        .withColumn("categories", coalesce("categories", array()))
    )


def join_link_details(shop: Shop) -> DataFrame:
    """Left join every link to its product and category, then append unlinked products and categories."""
    product_details = products(shop).withColumnRenamed("name", "product_name")
    category_details = categories(shop).withColumnRenamed("name", "category_name")
    all_links = shop.product_categories.withColumnRenamed("id", "link_id")
    return union_by_name(
        all_links.join(product_details, "product_id", "left").join(
            category_details, "category_id", "left"
        ),
        product_details.join(
            all_links.select("product_id").distinct(), "product_id", "left_anti"
        ),
        category_details.join(
            all_links.select("category_id").distinct(), "category_id", "left_anti"
        ),
    ).select(
        "link_id", "product_id", "product_name", "price", "category_id", "category_name"
    )


def build_upload_records(shop: Shop) -> DataFrame:
    """Return every product in the three-field upload format, with any re-import error in ``problem``."""
    import_error = first_failure(
        (size("categories") == 0, "no category"),
        (
            exists("categories", lambda name: name.contains("|")),
            "separator in a category",
        ),
        (col("price") <= 0, "price not above 0"),
    )
    return with_joined_categories(
        collect_product_categories(shop).select(
            "categories", "name", "price", import_error.alias("problem")
        )
    )


def with_joined_categories(df: DataFrame) -> DataFrame:
    """Format the ``categories`` array as the pipe-delimited string used in uploads, or null if it is empty."""
    return df.withColumn(
        "categories", when(size("categories") > 0, array_join("categories", "|"))
    )
