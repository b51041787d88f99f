"""Price, payment and payout calculations, using exact decimals so results do not depend on row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    lit,
    nullif,
    trim,
    try_multiply,
    try_sum,
    when,
)
from pyspark.sql.types import DecimalType

from tillworks.schemas import MONEY_TYPE

COURIER_PERCENT = 20
OWNER_PERCENT = 80

NUMBER_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?\z"


def parse_price(text: Column | str) -> Column:
    """Parse a price, rounding half up to six decimal places. Return null unless it is above 0 and below 10^14."""
    trimmed = trim(text)
    # Range-check as a double first, because decimal arithmetic would expand extreme exponents in full.
    is_plausible = trimmed.rlike(NUMBER_PATTERN) & trimmed.try_cast("double").between(
        1e-7, 1e15
    )
    return nullif(when(is_plausible, trimmed.try_cast(MONEY_TYPE)), lit(0))


def line_total_as_double(price: str, units: str) -> Column:
    """Multiply price by units exactly and cast to double, falling back to double arithmetic on decimal overflow."""
    return coalesce(
        try_multiply(price, units).cast("double"),
        col(price).cast("double") * col(units),
    )


def total_as_double(amount: Column | str) -> Column:
    """Sum amounts exactly and cast to double, falling back to double arithmetic on decimal overflow."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(
        try_sum(amount).cast("double"), F.sum(amount.cast("double")), lit(0.0)
    )


def amount_due(price: Column | str) -> Column:
    """Return the customer's escrow payment: the price rounded up to whole units, or null on bigint overflow."""
    return ceil(price).try_cast("bigint")


def split_payout(amount: Column, owner_takes_rest: bool = False) -> dict[str, Column]:
    """Split an escrow's amount into courier_share, owner_share and remainder.

    The escrow pays the courier first and applies the owner's percentage to the remaining balance,
    leaving about 16% undistributed. With ``owner_takes_rest``, the owner receives that entire balance.
    """
    courier_share = _percent(amount, COURIER_PERCENT)
    balance = amount - courier_share
    owner_share = balance if owner_takes_rest else _percent(balance, OWNER_PERCENT)
    return {
        "courier_share": courier_share,
        "owner_share": owner_share,
        "remainder": balance - owner_share,
    }


def _percent(amount: Column, percent: int) -> Column:
    return call_function("div", amount.cast("decimal(20,0)") * percent, lit(100))


def cast_money_to_double(df: DataFrame) -> DataFrame:
    """Cast the money columns in a final result to double."""
    money_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DecimalType) and field.dataType.scale
    ]
    return df.withColumns({name: col(name).cast("double") for name in money_columns})
