"""Parsing and validation of uploaded catalog files: headerless CSV with categories, name and price."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    get,
    lower,
    posexplode,
    posexplode_outer,
    size,
    struct,
    when,
)

from tillworks.functions.checks import first_failure
from tillworks.functions.columns import prevent_inlining
from tillworks.functions.csv_text import split_fields, split_records, unquote
from tillworks.functions.money import parse_price
from tillworks.operators.joins import skew_join, filter_by_keys
from tillworks.session import materialize

FIELDS = ("categories", "name", "price_text")

# The shop's error messages for an invalid file, in order of precedence.
MISSING_FILE = "Field file is missing."
WRONG_FIELD_COUNT = "Incorrect number of values on line %d."
INVALID_PRICE = "Incorrect price on line %d."
DUPLICATE_NAME = "Product %s already exists."


def parse_uploads(uploads: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Parse uploads into one row per CSV record, numbered from 0 per upload. Malformed records are kept.

    Fields are populated only for records that have exactly three, and ``price`` only if it is
    valid. With ``keep_empty``, an upload without records yields one row with a null ``line_no``.
    """
    explode = posexplode_outer if keep_empty else posexplode
    records = uploads.select(
        "upload_id",
        "ts",
        col("content").isNotNull().alias("has_file"),
        explode(split_records("content")).alias("line_no", "record"),
    )
    # File sizes can be heavily skewed, so rebalance the records before splitting them into fields.
    tokenized = records.hint("rebalance").withColumn(
        "fields", prevent_inlining(split_fields("record"))
    )
    has_expected_fields = size("fields") == len(FIELDS)
    return tokenized.select(
        "upload_id",
        "ts",
        "has_file",
        "line_no",
        when(col("line_no").isNotNull(), size("fields")).alias("field_count"),
        *(
            when(has_expected_fields, unquote(get("fields", index))).alias(name)
            for index, name in enumerate(FIELDS)
        ),
    ).withColumns({"price": parse_price("price_text"), "name_key": lower("name")})


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return records with the wrong number of fields or an invalid price."""
    error_type = first_failure(
        (_has_wrong_field_count(), "field_count"), (_has_invalid_price(), "price")
    )
    validation_results = records.select(
        "upload_id",
        "line_no",
        prevent_inlining(error_type).alias("problem"),
        "price_text",
    )
    return validation_results.dropna(subset="problem")


def find_duplicate_names(records: DataFrame, products: DataFrame) -> DataFrame:
    """Return records whose name matches an existing product or an earlier record in the file, ignoring case."""
    named_records = records.where(col("name").isNotNull())
    matching_products = filter_by_keys(
        products.withColumn("name_key", lower("name")), named_records, "name_key"
    )
    existing_names = matching_products.groupBy("name_key").agg(
        F.min("id").alias("product_id")
    )
    duplicates_in_file = (
        named_records.groupBy("upload_id", "name_key")
        .agg(F.min("line_no").alias("first_line_no"), count("*").alias("uses"))
        .where("uses > 1")
    )
    earlier_line_no = when(col("first_line_no") < col("line_no"), col("first_line_no"))
    return (
        skew_join(
            skew_join(named_records, duplicates_in_file, ["upload_id", "name_key"]),
            existing_names,
            "name_key",
        )
        .select(
            "upload_id",
            "line_no",
            "name",
            "product_id",
            earlier_line_no.alias("earlier_line_no"),
        )
        .dropna(how="all", subset=["product_id", "earlier_line_no"])
    )


def summarize_file_errors(records: DataFrame, products: DataFrame) -> DataFrame:
    """Validate each upload independently and return its first ``malformed`` message and ``duplicate`` record.

    ``records`` must have been parsed with ``keep_empty``. Error type takes precedence over line number.
    """
    field_count_error_line = F.min(when(_has_wrong_field_count(), col("line_no")))
    price_error_line = F.min(when(_has_invalid_price(), col("line_no")))
    error_message = first_failure(
        (~col("has_file"), MISSING_FILE),
        (
            field_count_error_line.isNotNull(),
            format_string(WRONG_FIELD_COUNT, field_count_error_line),
        ),
        (price_error_line.isNotNull(), format_string(INVALID_PRICE, price_error_line)),
    )
    file_summaries = records.groupBy("upload_id", "ts", "has_file").agg(
        error_message.alias("malformed"), count("line_no").alias("record_count")
    )
    return file_summaries.join(
        get_first_record(find_duplicate_names(records, products), "duplicate"),
        "upload_id",
        "left",
    )


def get_first_record(records: DataFrame, output_column: str) -> DataFrame:
    """Return each upload's first record as a (line_no, name) struct in ``output_column``."""
    return records.groupBy("upload_id").agg(
        F.min(struct("line_no", "name")).alias(output_column)
    )


def validation_message(duplicate: Column) -> Column:
    """Build a file's error message from its ``summarize_file_errors`` row and first duplicate-name record."""
    return coalesce(
        "malformed",
        when(duplicate.isNotNull(), format_string(DUPLICATE_NAME, duplicate["name"])),
    )


def validate_uploads(uploads: DataFrame, products: DataFrame) -> DataFrame:
    """Validate each upload independently and return its error message, if any, and record count."""
    file_errors = summarize_file_errors(
        materialize(
            parse_uploads(uploads, keep_empty=True).drop("categories", "price_text")
        ),
        products,
    )
    return file_errors.select(
        "upload_id",
        validation_message(col("duplicate")).alias("message"),
        "record_count",
    )


def _has_wrong_field_count() -> Column:
    return col("field_count") != len(FIELDS)


def _has_invalid_price() -> Column:
    return col("price").isNull()
