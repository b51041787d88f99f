"""Column expressions for request validation."""

from pyspark.sql import Column
from pyspark.sql.functions import col, length, when

# The only email format the shop accepts: no dots before the @, no subdomains.
EMAIL_PATTERN = r"\A[\p{L}\p{N}_]+@[a-zA-Z_]+\.[a-zA-Z]{2,3}\z"
MAX_EMAIL_LENGTH = 256


def first_failure(*checks: tuple[Column, object]) -> Column:
    """Return the message of the first (condition, message) pair whose condition is true, or null if none is."""
    (condition, message), *rest = checks
    result = when(condition, message)
    for condition, message in rest:
        result = result.when(condition, message)
    return result


def is_missing(column: str) -> Column:
    """Check whether a string column is null or empty. Whitespace counts as present."""
    return col(column).isNull() | (col(column) == "")


def is_email(column: str) -> Column:
    """Check whether the entire untrimmed string is an email address in the accepted format."""
    return (length(column) <= MAX_EMAIL_LENGTH) & col(column).rlike(EMAIL_PATTERN)


def accepted() -> Column:
    """Check whether an outcome row represents an accepted request, indicated by a null message."""
    return col("message").isNull()
