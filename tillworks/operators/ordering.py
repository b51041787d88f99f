"""Row numbers, running totals and as-of values without shuffling a whole table or key to a single task.

A window function processes each window partition in one task. These operators instead sort the rows
into evenly sized range partitions, compute within each, and carry a small summary across partitions.
The sort columns must define a total order so that task retries are deterministic.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    last,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    split,
    struct,
    when,
)

from tillworks.operators.joins import skew_join
from tillworks.session import materialize

_SLICE, _ROW = "_slice", "_row"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_MASK = (1 << 33) - 1


def with_position(
    df: DataFrame, order: list, output_col: str, within: str | None = None
) -> DataFrame:
    """Add a 1-based row number sorted by ``order``, restarting for each value of ``within``."""
    sorted_df = _materialize_sorted_partitions(
        df, [within, *order] if within else order
    )
    offset = _compute_partition_offsets(sorted_df, {output_col: lit(1)})[output_col]
    numbered_df = sorted_df.select(
        *df.columns, (offset + col(_ROW) + 1).alias(output_col)
    )
    if not within:
        return numbered_df
    group_starts_df = numbered_df.groupBy(within).agg(F.min(output_col).alias("_start"))
    return skew_join(numbered_df, group_starts_df, within, "inner").select(
        *df.columns, (col(output_col) - col("_start") + 1).alias(output_col)
    )


def with_running_totals(df: DataFrame, order: list, **amounts: Column) -> DataFrame:
    """Add a cumulative sum for each of ``amounts``, up to and including the current row."""
    running_window = (
        Window.partitionBy(_SLICE)
        .orderBy(_ROW)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sorted_df = _materialize_sorted_partitions(
        df,
        order,
        {
            f"_{name}": F.sum(amount).over(running_window)
            for name, amount in amounts.items()
        },
    )
    offsets = _compute_partition_offsets(sorted_df, amounts)
    return sorted_df.select(
        *df.columns,
        *((offsets[name] + col(f"_{name}")).alias(name) for name in amounts),
    )


def with_previous(df: DataFrame, key: str, order: list, **values: Column) -> DataFrame:
    """For each of ``values``, add the last non-null value from preceding rows with the same ``key``.

    Applied to the union of two tables, this is an as-of join.
    """
    sorted_df = _materialize_sorted_partitions(df, [key, *order])
    preceding_window = (
        Window.partitionBy(_SLICE, key)
        .orderBy(_ROW)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_previous = {
        name: last(value, True).over(preceding_window) for name, value in values.items()
    }
    if _is_single_partition(sorted_df):
        return sorted_df.select(
            *df.columns, *(value.alias(name) for name, value in local_previous.items())
        )

    # A partition carries forward only the last value of its last key; only its first key can inherit a value.
    last_values = [
        F.max(struct(key, when(value.isNotNull(), col(_ROW)), value.alias("value")))[
            "value"
        ].alias(name)
        for name, value in values.items()
    ]
    boundaries_df = sorted_df.groupBy(_SLICE).agg(
        array(F.min(key), F.max(key)).alias("keys"), *last_values
    )
    boundaries_df = boundaries_df.select(
        _SLICE, posexplode("keys").alias("is_last", key), *values
    )
    boundary_window = Window.partitionBy(key).orderBy(_SLICE, "is_last")
    inherited_cols = {
        f"_inherited_{name}": last(when(col("is_last") == 1, col(name)), True).over(
            boundary_window
        )
        for name in values
    }
    inherited_df = (
        boundaries_df.withColumns(inherited_cols)
        .where("is_last = 0")
        .select(_SLICE, key, *inherited_cols)
    )

    previous_cols = (
        coalesce(value, f"_inherited_{name}").alias(name)
        for name, value in local_previous.items()
    )
    # The broadcast side has one row per partition, regardless of data volume.
    return sorted_df.join(broadcast(inherited_df), [_SLICE, key], "left").select(
        *df.columns, *previous_cols
    )


def _materialize_sorted_partitions(
    df: DataFrame, order: list, extra_cols: dict[str, Column] | None = None
) -> DataFrame:
    """Sort and materialize the rows. Range partition bounds are sampled, so they must be computed only once."""
    position_cols = {
        _SLICE: spark_partition_id(),
        _ROW: monotonically_increasing_id().bitwiseAND(_ROW_MASK),
    }
    return materialize(
        df.orderBy(*order).withColumns(position_cols).withColumns(extra_cols or {})
    )


def _is_single_partition(sorted_df: DataFrame) -> bool:
    """Return whether there is at most one partition, as is typical of a micro-batch. Each has its own file."""
    return len(sorted_df.inputFiles()) <= 1


def _compute_partition_offsets(
    sorted_df: DataFrame, amounts: dict[str, Column]
) -> dict[str, Column]:
    """Sum each amount over all preceding partitions. Collects one row per partition to the driver."""
    if _is_single_partition(sorted_df):
        return dict.fromkeys(amounts, lit(0))
    totals_df = sorted_df.groupBy(_SLICE).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    rows, offset_cols = totals_df.collect(), {}
    for name, dtype in totals_df.drop(_SLICE).dtypes:
        partition_totals = {row[_SLICE]: row[name] for row in rows}
        offsets = accumulate(
            (
                partition_totals.get(partition_id) or 0
                for partition_id in range(max(partition_totals, default=0))
            ),
            initial=0,
        )
        # Use a single string literal to avoid one JVM call per partition.
        offset_cols[name] = split(lit(",".join(map(str, offsets))), ",").cast(
            f"array<{dtype}>"
        )[col(_SLICE)]
    return offset_cols
