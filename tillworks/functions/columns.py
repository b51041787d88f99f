"""Column expressions shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    explode,
    lit,
    shiftright,
    signum,
    when,
)

from tillworks.schemas import UNITS_TYPE

_LARGEST_BIGINT = 2**63 - 1


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows in a group that match ``condition``, returning 0 if none match."""
    return F.sum(
        when(condition, col(value) if isinstance(value, str) else value).otherwise(0)
    )


def sum_quantities(quantity: Column | str = "quantity") -> Column:
    """Sum 64-bit quantities into a scale-0 decimal. The high and low 32 bits are summed as longs for speed."""
    quantity = (col(quantity) if isinstance(quantity, str) else quantity).cast("bigint")
    high = F.sum(shiftright(quantity, 32))
    low = F.sum(quantity.bitwiseAND(2**32 - 1))
    return high.cast(UNITS_TYPE) * 2**32 + low


def cast_units_to_bigint(df: DataFrame) -> DataFrame:
    """Cast the unit totals in a final result to bigint, clamping out-of-range values."""
    unit_columns = (name for name, dtype in df.dtypes if dtype == UNITS_TYPE)
    return df.withColumns({name: _clamp_to_bigint(col(name)) for name in unit_columns})


def overflows_bigint(*columns: str) -> Column:
    """Check whether ``cast_units_to_bigint`` would clamp any of these totals."""
    return array_max(array(*map(F.abs, columns))) > _LARGEST_BIGINT


def or_zero(column: str) -> Column:
    """Replace nulls in a measure, such as those from an outer join, with 0, keeping the column name."""
    return coalesce(column, lit(0)).alias(column)


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so Spark does not inline it into every downstream filter that references it."""
    return explode(array(expr))


def _clamp_to_bigint(units: Column) -> Column:
    return coalesce(
        units.try_cast("bigint"), signum(units).cast("bigint") * _LARGEST_BIGINT
    )
