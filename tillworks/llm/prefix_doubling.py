"""Sort suffixes to a given depth by distributed prefix doubling.

Based on Manber and Myers (1993), with the discarding technique from Dementiev et al., "Better
External Memory Suffix Array Construction" (2008). Positions are first ranked by a short prefix. Each
round pairs a position's rank with the rank at a fixed offset, and Spark sorts the pairs to rank
prefixes twice as long. A position with a unique rank has a unique prefix and is discarded.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_get,
    bit_or,
    col,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    substring,
    when,
)

from tillworks.llm.arrays import segment_ids
from tillworks.llm.frames import stored, with_group_aggregates
from tillworks.llm.tasks import Columns, map_partitions

_RANK_PAIR_COLUMNS = ["head", "tail"]


def find_duplicate_positions(
    passages: DataFrame, width: int, seed_bytes: int = 32
) -> DataFrame:
    """Return ``doc_id`` and ``start`` of each ``width``-byte substring that also occurs earlier in ``passages``.

    A passage is the binary ``text`` that begins at ``origin`` in document ``doc_id``. The first round
    sorts at most ``seed_bytes`` bytes per position.
    """
    depths = [width]
    while depths[0] > seed_bytes:
        depths.insert(0, -(-depths[0] // 2))
    offsets = [next_depth - depth for depth, next_depth in pairwise(depths)]

    ranks = _rank_duplicate_pairs(
        _extract_seed_prefixes(passages, width, depths[0], offsets)
    )
    for offset in offsets:
        ranks = _rank_duplicate_pairs(_build_rank_pairs(ranks, offset))
    return ranks.where("later").select("doc_id", "start")


def _extract_seed_prefixes(
    passages: DataFrame, width: int, depth: int, offsets: list[int]
) -> DataFrame:
    """Extract the ``depth``-byte prefix at every position needed to rank a full ``width``-byte substring.

    ``roles`` is a bitmask with two bits per remaining round: whether the position is needed as a
    head, and whether it is needed as a tail.
    """
    shifts, roles = {0}, lit(0)
    for offset in reversed(offsets):
        tail_shifts = {shift + offset for shift in shifts}
        roles = roles * 4 + _is_needed(tail_shifts) * 2 + _is_needed(shifts)
        shifts |= tail_shifts
    required_positions = concat(
        *(sequence(lit(shift), col("last") + shift) for shift in sorted(shifts))
    )
    passages = passages.withColumn("last", length("text") - width).where("last >= 0")
    return passages.withColumn(
        "place", explode(array_distinct(required_positions))
    ).select(
        # Cast to string: strings also sort bytewise but, unlike binary values, are compared without copying.
        substring("text", col("place") + 1, depth).cast("string").alias("head"),
        lit(0).alias("tail"),
        "doc_id",
        (col("origin") + col("place")).alias("start"),
        roles.alias("roles"),
    )


def _is_needed(shifts: set[int]) -> Column:
    """Return 1 if ``place`` minus any of ``shifts`` starts a full-width substring in its passage, else 0."""
    return reduce(
        or_,
        ((col("place") - shift).between(0, col("last")) for shift in sorted(shifts)),
    ).cast("int")


def _build_rank_pairs(ranks: DataFrame, offset: int) -> DataFrame:
    """Pair each position's rank (``head``) with the rank ``offset`` bytes later (``tail``), if neither is unique."""
    halves = ranks.withColumn("half", explode(lit([0, 1]))).where(
        bit_get("roles", "half") == 1
    )
    is_head = col("half") == 0
    # Each key has two rows that lie far apart, so map-side aggregation would only add overhead.
    aligned = halves.select(
        "doc_id",
        (col("start") - col("half") * offset).alias("start"),
        "half",
        "rank",
        "roles",
    )
    pairs = (
        aligned.repartition("doc_id", "start")
        .groupBy("doc_id", "start")
        .agg(
            F.max(when(is_head, col("rank"))).alias("head"),
            F.max(when(~is_head, col("rank"))).alias("tail"),
            bit_or(when(is_head, shiftright("roles", 2))).alias("roles"),
        )
    )
    return pairs.dropna(subset=_RANK_PAIR_COLUMNS)


def _rank_duplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Return positions with a duplicated pair, adding ``rank`` and a ``later`` flag for all but the first occurrence.

    A pair's rank is the sort position of its first occurrence. Ties are broken by document position,
    which spreads a skewed pair across many tasks. Runs at a batch boundary may continue in the
    adjacent batch, so their ranks are reconciled afterwards with a small aggregation.
    """

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            pair_changed = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in _RANK_PAIR_COLUMNS
                )
            )
            bounds = np.concatenate(
                (
                    [0],
                    np.flatnonzero(pair_changed.to_numpy(zero_copy_only=False)) + 1,
                    [len(batch)],
                )
            )
            run_ids = segment_ids(bounds)
            is_boundary = (run_ids == 0) | (run_ids == run_ids[-1])
            keep_idx = np.flatnonzero(is_boundary | (np.diff(bounds) > 1)[run_ids])
            run_starts = bounds[run_ids[keep_idx]]
            boundary_pairs = (
                batch[name].take(pa.array(keep_idx, mask=~is_boundary[keep_idx]))
                for name in _RANK_PAIR_COLUMNS
            )
            position_cols = (
                batch[name].take(keep_idx) for name in ("doc_id", "start", "roles")
            )
            yield *position_cols, batch["place"].take(
                run_starts
            ), run_starts != keep_idx, *boundary_pairs

    ordered = pairs.orderBy(*_RANK_PAIR_COLUMNS, "doc_id", "start").withColumn(
        "place", monotonically_increasing_id()
    )
    pair_schema = ", ".join(
        f"{name} {dict(pairs.dtypes)[name]}" for name in _RANK_PAIR_COLUMNS
    )
    schema = (
        f"doc_id long, start int, roles int, rank long, later boolean, {pair_schema}"
    )
    ranked = stored(map_partitions(ordered, rank_batches, schema))
    boundary_rows = with_group_aggregates(
        ranked.where("tail IS NOT NULL"),
        _RANK_PAIR_COLUMNS,
        "rank",
        having="size > 1",
        size=count("*"),
        lowest=F.min("rank"),
    )
    reconciled = boundary_rows.select(
        "doc_id", "start", "roles", "lowest", expr("later OR rank != lowest")
    )
    return ranked.where("tail IS NULL").drop(*_RANK_PAIR_COLUMNS).union(reconciled)
