"""Strict JSON parsing of request bodies.

Bodies are parsed as variants because only that type distinguishes a missing key from a JSON null,
and the integer 1 from "1", 1.0 and true.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tillworks.session import configure_session


def with_parsed_body(requests_df: DataFrame, schema: str) -> DataFrame:
    """Parse ``body`` into a ``json`` struct column with ``schema``, null unless it is exactly one JSON object.

    A field that does not match its declared type becomes null without affecting other fields. A
    ``variant`` field accepts any value, including JSON null, so it is null only if its key is missing.
    """
    configure_session(requests_df.sparkSession)
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the body
    # in an array that must end with the body's own hash.
    body_hash = xxhash64("body")
    wrapped = try_parse_json(
        concat(lit("["), "body", lit(","), body_hash.cast("string"), lit("]"))
    )
    is_single_value = try_variant_get("json", "$[1]", "bigint") == body_hash
    parsed = when(is_single_value, try_variant_get("json", "$[0]", schema))
    return requests_df.withColumn("json", wrapped).withColumn("json", parsed)


def positive_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer from 1 to 2^63-1, otherwise null."""
    number = value.try_cast("bigint")
    return when((number > 0) & (schema_of_variant(value) == "BIGINT"), number)


def as_text(value: Column) -> Column:
    """Return the content of a JSON string, null for a JSON null, or the JSON text of any other value."""
    return value.try_cast("string")


def is_absent_or_empty(value: Column) -> Column:
    """Check whether a key is missing or its value is an empty string. A JSON null counts as present."""
    return value.isNull() | as_text(value).eqNullSafe("")
