"""Joins that stay parallel when the join key is skewed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    greatest,
    lit,
    shiftright,
    xxhash64,
)

# Maximum Bloom filter size in 64-bit words. The false positive rate is about 5% with ten million keys.
_FILTER_WORDS = 1 << 20


def skew_join(
    df: DataFrame, summary_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``summary_df`` that was just grouped or joined on the join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
    and Spark skips the shuffle for a side already partitioned by the key. Wrapping the key in ``greatest``
    preserves its value but hides that partitioning from the planner. This adds no cost to a broadcast join.
    """
    join_keys = [on] if isinstance(on, str) else on
    return df.join(
        summary_df.withColumns({key: greatest(key, key) for key in join_keys}), on, how
    )


def filter_by_keys(
    table: DataFrame, batch_df: DataFrame, key: str | list[str]
) -> DataFrame:
    """Return the rows of ``table`` whose key occurs in ``batch_df``.

    An outer join from a small batch would shuffle the whole table, because the preserved side cannot
    be broadcast. A semi join can broadcast the batch's keys if there are few, so the table is only scanned.
    """
    return table.join(batch_df.select(key).distinct(), key, "left_semi")


def bloom_filter_by_keys(
    table: DataFrame, batch_df: DataFrame, key: list[str]
) -> DataFrame:
    """Return the rows of ``table`` whose key occurs in ``batch_df``, plus some false positives.

    The table is not shuffled. The keys may be too many to broadcast, so only a bounded-size Bloom
    filter is broadcast. Rows with equal keys, including null keys, are all kept or all dropped.
    """
    return _bloom_join(table, batch_df, key, "left_semi")


def bloom_anti_join(table: DataFrame, batch_df: DataFrame, key: list[str]) -> DataFrame:
    """Perform an exact anti join that scans the table twice and shuffles only candidate matches."""
    candidates_df = bloom_filter_by_keys(table, batch_df, key)
    return union_by_name(
        _bloom_join(table, batch_df, key, "left_anti"),
        candidates_df.join(batch_df, key, "left_anti"),
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side whose size Spark greatly underestimates, such as explode output."""
    return df.hint("merge")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _bloom_join(
    table: DataFrame, batch_df: DataFrame, key: list[str], how: str
) -> DataFrame:
    """Semi or anti join a table to a Bloom filter in which each key of ``batch_df`` sets three bits of one word."""
    key_hash = xxhash64(
        *(col(column).try_cast(table.schema[column].dataType) for column in key)
    )
    word_index = shiftright(key_hash, 18).bitwiseAND(_FILTER_WORDS - 1)
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = batch_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return table.join(
        broadcast(bloom_df),
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask),
        how,
    )
