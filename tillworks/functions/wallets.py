"""Validate and normalize wallet addresses: 40 case-insensitive hex digits with an optional 0x prefix."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, lower, nullif, substr, when

ADDRESS_PATTERN = r"\A(0[xX])?[0-9a-fA-F]{40}\z"
# Placeholder for an escrow's courier address until the order is picked up.
ZERO_ADDRESS = "0" * 40


def is_address(text: Column) -> Column:
    """Check whether a string is a well-formed wallet address. Return false for null."""
    return coalesce(text.rlike(ADDRESS_PATTERN), lit(False))


def wallet(address: Column | str) -> Column:
    """Normalize an address for comparison by lowercasing it and stripping the 0x prefix."""
    lowered = lower(address)
    return when(lowered.startswith("0x"), substr(lowered, lit(3))).otherwise(lowered)


def normalize_courier_address(address: Column | str) -> Column:
    """Normalize a courier's address, returning null for the zero address (no courier assigned)."""
    return nullif(wallet(address), lit(ZERO_ADDRESS))


def to_stored_address(hex_digits: Column | str) -> Column:
    """Add the 0x prefix used for addresses in the escrow table."""
    return concat(lit("0x"), hex_digits)
