"""Jobs that validate and import catalog files.

Uploads are read from the ``catalog_uploads`` table, or from a directory of CSV files given as ``csv_dir``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from tillworks.functions.money import cast_money_to_double
from tillworks.operators import catalog, catalog_files
from tillworks.operators.catalog_import import CatalogImport
from tillworks.operators.joins import union_by_name
from tillworks.operators.lookalikes import find_similar_products
from tillworks.session import materialize, new_scratch_folder
from tillworks.sources.changes import Append, Changes, Replace
from tillworks.sources.uploads import read_upload_folder, write_upload_folder
from tillworks.sources.warehouse import LIVE_TABLES, PREVIEWS, Warehouse, open_shop


def catalog_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Import uploaded files in order, each atomically, and return what each one added."""
    warehouse = Warehouse(spark, output_dir, data_dir)
    warehouse.publish(
        plan_catalog_import(warehouse, read_uploads(spark, data_dir, csv_dir))
    )
    return warehouse.read("upload_outcomes").drop("ts")


def catalog_new_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an import preview of the product table only and return the new rows."""
    warehouse = _preview_uploads(
        spark, data_dir, output_dir, "products", lambda result: result.products
    )
    return cast_money_to_double(warehouse.added("products"))


def catalog_category_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an import preview of the category table only and return the full table."""
    warehouse = _preview_uploads(
        spark,
        data_dir,
        output_dir,
        "categories",
        lambda result: result.categories.withColumn("is_new", lit(True)),
    )
    return warehouse.read("categories").fillna(False)


def catalog_new_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an import preview of the product-category link table only and return the new rows."""
    warehouse = _preview_uploads(
        spark, data_dir, output_dir, "product_categories", lambda result: result.links
    )
    return warehouse.added("product_categories")


def catalog_file_records(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Parse the uploaded files into numbered, typed records, including malformed ones."""
    records = catalog_files.parse_uploads(read_uploads(spark, data_dir, csv_dir))
    return cast_money_to_double(
        records.select(
            "upload_id", "line_no", "field_count", *catalog_files.FIELDS, "price"
        )
    )


def catalog_record_errors(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """List every malformed record and invalid price, so that a file can be fixed in one pass."""
    return catalog_files.find_invalid_records(
        catalog_files.parse_uploads(read_uploads(spark, data_dir, csv_dir))
    )


def catalog_duplicate_names(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """List uploaded names that already exist in the catalog or appear earlier in the same file."""
    records = catalog_files.parse_uploads(read_uploads(spark, data_dir, csv_dir))
    names = materialize(records.select("upload_id", "line_no", "name", "name_key"))
    return catalog_files.find_duplicate_names(
        names, open_shop(spark, data_dir).products
    )


def catalog_upload_precheck(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Validate each uploaded file independently against the existing catalog, without importing it."""
    return catalog_files.validate_uploads(
        read_uploads(spark, data_dir, csv_dir), open_shop(spark, data_dir).products
    )


def approx_lookalike_products(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Find uploaded products that are likely duplicates of existing ones, based on name similarity."""
    records = catalog_files.parse_uploads(read_uploads(spark, data_dir, csv_dir))
    return find_similar_products(records, open_shop(spark, data_dir).products)


def product_category_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a denormalized catalog table: one row per product with the list of its categories."""
    category_lists = catalog.collect_product_categories(open_shop(spark, data_dir))
    warehouse = Warehouse(spark, output_dir).publish(
        {"product_category_lists": Replace(category_lists)}
    )
    with_counts = warehouse.read("product_category_lists").withColumn(
        "category_count", size("categories").cast("bigint")
    )
    return cast_money_to_double(catalog.with_joined_categories(with_counts))


def catalog_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalog to a new directory in the upload format and return the records as an import would parse them.

    Products that the format cannot represent are excluded from the CSV files. They are returned with
    their ``problem`` and written as JSON to the ``_left_out`` subdirectory.
    """
    export_dir = output_dir or new_scratch_folder(spark)
    records = materialize(catalog.build_upload_records(open_shop(spark, data_dir)))
    write_upload_folder(records.where("problem IS NULL").drop("problem"), export_dir)
    excluded = records.dropna(subset="problem")
    excluded.write.json(f"{export_dir}/_left_out")
    exported = catalog_file_records(spark, data_dir, export_dir).select(
        "categories", "name", "price"
    )
    return union_by_name(exported, cast_money_to_double(excluded))


def read_uploads(spark: SparkSession, data_dir: str, csv_dir: str | None) -> DataFrame:
    """Read uploads from ``csv_dir`` if it is given, otherwise from the ``catalog_uploads`` table."""
    return (
        read_upload_folder(spark, csv_dir)
        if csv_dir
        else open_shop(spark, data_dir).catalog_uploads
    )


def plan_catalog_import(warehouse: Warehouse, uploads: DataFrame) -> Changes:
    """Plan the appends to the catalog and quarantine tables for unprocessed uploads."""
    warehouse.reserve_for(LIVE_TABLES)
    result = CatalogImport(
        warehouse.unseen(uploads, "upload_outcomes", "upload_id"), warehouse.shop
    )
    return {
        "products": Append(result.products),
        "categories": Append(result.categories),
        "product_categories": Append(result.links),
        "upload_outcomes": Append(result.outcomes),
        "rejected_uploads": Append(result.rejected),
    }


def _preview_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: str,
    select_rows: Callable[[CatalogImport], DataFrame],
) -> Warehouse:
    """Append to ``table`` the new rows from uploads not yet processed for that table."""
    shop = open_shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir, data_dir)
    warehouse.reserve_for(PREVIEWS)
    tracking_table = f"uploads_in_{table}"
    result = CatalogImport(
        warehouse.unseen(shop.catalog_uploads, tracking_table, "upload_id"), shop
    )
    return warehouse.publish(
        {table: Append(select_rows(result)), tracking_table: Append(result.verdicts)}
    )
