"""Approximate nearest neighbour search by cosine similarity, using shifted space-filling curves.

Based on Liao, Lopez and Leutenegger, "High Dimensional Similarity Search with Space Filling Curves"
(2001). Spark sorts all vectors and queries along several Hilbert curves and splits each ordering
into blocks. Each query is compared with the blocks in a window around its position on every curve,
and the top candidates from all windows are merged by exact cosine similarity.

The required window size depends on the data, so it is calibrated: exact neighbours are computed by
brute force for a bounded sample of queries, and the window is made just wide enough to reach the
target recall. It stays narrow for clustered vectors and approaches a full scan for unstructured ones.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from tillworks.llm.arrays import positions_in_segments, run_bounds
from tillworks.llm.frames import deduplicate_by_id, stored, with_group_aggregates
from tillworks.llm.hilbert import Curves
from tillworks.llm.tasks import Columns, split_batches_by_key, map_partitions
from tillworks.operators.joins import skew_join, union_by_name
from tillworks.operators.ordering import with_position

log = logging.getLogger(__name__)

_QUERY_BATCH_SIZE = 64
_ROUNDING_TOLERANCE = 1e-12
_MATCH_SCHEMA = "point long, vec_id long, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Parameters for nearest neighbour search.

    Grids are scaled using at most ``scale_sample`` vectors, and the window radius is calibrated on
    at most ``recall_sample`` queries.
    """

    curves: int = 16
    block_size: int = 1024
    recall: float = 0.96
    recall_sample: int = 256
    scale_sample: int = 2048
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the cosine similarity ``score``.

    Both inputs need ``vec_id`` and ``embedding``. A query never matches its own id, and ties go to
    the smaller id. Vectors that are null, empty or zero, or contain a null or non-finite component,
    are excluded. Shorter vectors are zero-padded. Rows with a null id are dropped and the rest are
    deduplicated by id (see ``deduplicate_by_id``). Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    # Search identical queries once. Only the first k + 1 duplicates of a vector can appear in the results.
    queries = stored(
        with_group_aggregates(
            _clean_vectors(queries), ["embedding"], "vec_id", point=F.min("vec_id")
        )
    )
    duplicate_rank = row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    points = union_by_name(
        _clean_vectors(vectors)
        .withColumn("copy", duplicate_rank)
        .where(col("copy") <= k + 1)
        .withColumn("asks", lit(0)),
        queries.where("vec_id = point").withColumn("asks", lit(1)),
    )
    points = stored(points.select("vec_id", "asks", "embedding"))
    n_points, n_queries, dimensions = points.agg(
        count("*"), F.sum("asks"), F.max(size("embedding"))
    ).first()

    if n_queries:
        index = stored(_with_curve_ranks(points, n_points, dimensions, settings))
        matches = _search_blocks(
            index,
            n_points,
            _fit_window_radius(index, k, dimensions, settings),
            k + 1,
            dimensions,
            settings,
        )
    else:
        matches = points.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    merged = _top_k_matches(
        matches.groupBy("point", "vec_id").agg(F.max("score").alias("score")),
        "point",
        k + 1,
    ).drop("rank")
    results = skew_join(
        queries.select(col("vec_id").alias("query_id"), "point"),
        merged,
        "point",
        "inner",
    )
    return _top_k_matches(results.where("vec_id != query_id"), "query_id", k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_vectors = vectors.where(
        is_finite & exists("embedding", lambda value: value != 0)
    )
    return deduplicate_by_id(
        valid_vectors.select(col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )


def _top_k_matches(matches: DataFrame, key: str, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy(key).orderBy(desc("score"), "vec_id"))
    return matches.withColumn("rank", rank).where(col("rank") <= k)


def _sample_points(points: DataFrame, sample_size: int) -> pa.Table:
    return (
        points.orderBy(xxhash64("vec_id"), "vec_id", "asks")
        .limit(sample_size)
        .toArrow()
    )


def _with_curve_ranks(
    points: DataFrame, n_points: int, dimensions: int, settings: SearchSettings
) -> DataFrame:
    """Add ``places``: each point's 0-based rank on every curve."""
    sample = _Vectors(_sample_points(points, settings.scale_sample), dimensions)
    curves = Curves.fit(sample.units, settings.curves, settings.seed)

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for curve, keys in enumerate(
                curves.keys(_Vectors(pa.table(batch), dimensions).units)
            ):
                yield np.full(len(batch), curve), keys, batch["content"], batch[
                    "asks"
                ], batch["vec_id"]

    hashed_points = points.withColumn("content", F.hash("embedding"))
    keyed = map_partitions(
        hashed_points,
        compute_keys,
        "curve int, key long, content int, asks int, vec_id long",
    )
    ranked = with_position(keyed, keyed.columns, "position").groupBy("vec_id", "asks")
    curve_ranks = transform(
        sort_array(collect_list("position")), lambda position: (position - 1) % n_points
    )
    return points.join(ranked.agg(curve_ranks.alias("places")), ["vec_id", "asks"])


def _fit_window_radius(
    index: DataFrame, k: int, dimensions: int, settings: SearchSettings
) -> int:
    """Return the window radius, in curve positions, that reaches the target recall on a sample of queries."""
    sample = _sample_points(index.where("asks = 1"), settings.recall_sample)
    queries = _Vectors(sample, dimensions)
    query_ranks = _to_padded_matrix(sample["places"], settings.curves)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), settings.block_size):
                table = pa.table(batch.slice(start, settings.block_size))
                block = _Vectors(table, dimensions)
                block_ranks = _to_padded_matrix(table["places"], settings.curves)
                for query_idx, match_idx, scores in block.nearest(queries, k + 1):
                    rank_gap = np.abs(
                        query_ranks[query_idx] - block_ranks[match_idx]
                    ).min(axis=1)
                    yield queries.ids[query_idx], block.ids[match_idx], scores, rank_gap

    exact = map_partitions(
        index.where("asks = 0"), scan_partition, f"{_MATCH_SCHEMA}, gap double"
    ).where("vec_id != point")
    rank_gaps = (
        _top_k_matches(exact, "point", k).select("gap").toArrow()["gap"].to_numpy()
    )
    if not len(rank_gaps):
        return 0
    radius = int(np.quantile(rank_gaps, settings.recall, method="higher"))
    log.info(
        "Windows of %d places each way hold %.3f of the sampled true neighbours.",
        radius,
        np.mean(rank_gaps <= radius),
    )
    return radius


def _search_blocks(
    index: DataFrame,
    n_points: int,
    radius: int,
    k: int,
    dimensions: int,
    settings: SearchSettings,
) -> DataFrame:
    """Return each query's top ``k`` matches in every block its window overlaps. Tasks load one block at a time."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, runs in groupby(
            split_batches_by_key(batches, "curve", "block", "asks"),
            lambda run: run[0][:2],
        ):
            vector_batches = []
            for (*_, is_query), batch in runs:
                if not is_query:
                    vector_batches.append(batch)
                elif vector_batches:
                    block = _Vectors(pa.Table.from_batches(vector_batches), dimensions)
                    queries = _Vectors(pa.table(batch), dimensions)
                    for query_idx, match_idx, scores in block.nearest(queries, k):
                        yield queries.ids[query_idx], block.ids[match_idx], scores

    row_radius = col("asks").cast("long") * max(radius, 2 * k)
    first = greatest(col("place") - row_radius, lit(0))
    last = least(col("place") + row_radius, lit(n_points - 1))
    blocks = sequence(
        floor(first / settings.block_size), floor(last / settings.block_size)
    )
    exploded = index.select(
        "vec_id", "asks", "embedding", posexplode("places").alias("curve", "place")
    )
    exploded = exploded.select(
        "curve", explode(blocks).alias("block"), "asks", "vec_id", "embedding"
    )
    exploded = exploded.repartition("curve", "block").sortWithinPartitions(
        "curve", "block", "asks"
    )
    return map_partitions(exploded, search_partition, _MATCH_SCHEMA)


class _Vectors:
    """A batch of double-precision vectors and their ids."""

    def __init__(self, table: pa.Table, dimensions: int):
        self.ids = table["vec_id"].to_numpy()
        values = _to_padded_matrix(table["embedding"], dimensions)
        # Scaling by a power of two preserves cosine similarity and avoids overflow or underflow when squaring.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values**2).sum(axis=1))
        self.units = self.values / self.norms[:, None]

    def nearest(
        self, queries: "_Vectors", k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query indices, match indices and cosine similarities for each query's ``k`` nearest vectors.

        A matrix product selects the candidates. Its rounding error depends on the matrix shapes, so
        the final scores are recomputed pair by pair.
        """
        kth = max(len(self.ids) - k, 0)
        for start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
            approx = queries.units[start : start + _QUERY_BATCH_SIZE] @ self.units.T
            query_idx, match_idx = np.nonzero(
                approx
                >= np.partition(approx, kth, axis=1)[:, kth, None] - _ROUNDING_TOLERANCE
            )
            query_idx += start
            dot_products = (queries.values[query_idx] * self.values[match_idx]).sum(
                axis=1
            )
            scores = dot_products / (queries.norms[query_idx] * self.norms[match_idx])
            top_k = np.lexsort((self.ids[match_idx], -scores, query_idx))[
                positions_in_segments(np.diff(run_bounds(query_idx))) < k
            ]
            yield query_idx[top_k], match_idx[top_k], scores[top_k]


def _to_padded_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an array column to a zero-padded matrix of doubles."""
    column = column.combine_chunks()
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < column.value_lengths().to_numpy()[:, None]] = (
        column.flatten().to_numpy()
    )
    return matrix
