"""Near-duplicate detection with SuperMinHash: LSH banding, exact Jaccard verification and union-find.

Documents that share a signature band fall into the same bucket. A bucket can hold a third of the
corpus, so its candidate pairs are never materialised. These steps still connect every matching pair
in a bucket:

1. Collapse documents with identical shingle sets to one representative.
2. Compare each bucket member with the most central one, the pivot. This resolves buckets of copies.
3. In buckets that still span several components, prune members with too many shingles exclusive to
   their own component to match outside it. This resolves buckets caused by boilerplate or templates.
4. Compare the rest exhaustively in tiles of bounded size, skipping pairs within the main component.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillworks.llm.arrays import segment_ids, positions_in_segments, mix64, segment_sums
from tillworks.llm.frames import (
    broadcast_if_small,
    get_texts_by_id,
    deduplicate_by_id,
    stored,
    with_group_aggregates,
    exclude_documents,
)
from tillworks.llm.superminhash import band_keys, shingle_sets, compute_signatures
from tillworks.llm.tasks import (
    Columns,
    split_batches_by_key,
    to_list_array,
    map_partitions,
    map_texts,
)
from tillworks.llm.union_find import find_connected_components, union_find
from tillworks.operators.joins import skew_join, disable_broadcast

_EDGE_SCHEMA = "node long, root long"
# Per-document overhead, in shingles, used when sizing tiles. Limits the number of short documents per tile.
_DOCUMENT_WEIGHT = 128


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least
    ``percent``. With 30 bands of 5 rows, the false negative rate is about 7 in a million at exactly
    80% similarity, and about 2 in 100 million at 85%. ``tile_shingles`` controls task size and does
    not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 30
    band_size: int = 5
    tile_shingles: int = 32_000

    def reached(
        self, intersection: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether the given intersection and union sizes meet the Jaccard threshold."""
        return 100 * intersection >= self.percent * union


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    The full text is compared, with only A to Z lowercased. Text shorter than a shingle counts as one
    shingle. Text that is null or has no words has no shingles and matches nothing. Rows with a null
    id are dropped and the rest are deduplicated by id (see ``deduplicate_by_id``). Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    texts = get_texts_by_id(docs)
    sketches = stored(_compute_sketches(texts, similarity))
    non_empty = sketches.where("n_shingles > 0")
    duplicates = with_group_aggregates(
        non_empty.drop("buckets"), ["set_sum", "mixed_set_sum"], twin=F.min("doc_id")
    )
    duplicates = stored(duplicates.where("doc_id != twin").select("doc_id", "twin"))

    members = _get_bucket_members(
        non_empty.join(broadcast_if_small(duplicates), "doc_id", "left_anti")
    )
    components = find_connected_components(
        stored(_find_pivot_edges(members, texts, similarity))
    )
    unresolved = stored(
        _filter_multi_component_buckets(
            _with_component_id(members.drop("pivot"), components, "doc_id")
        )
    )
    if not unresolved.isEmpty():
        unresolved = stored(
            _filter_multi_component_buckets(
                _prune_candidates(unresolved, texts, similarity)
            )
        )
    if not unresolved.isEmpty():
        components = find_connected_components(
            stored(
                components.unionByName(_find_tile_edges(unresolved, texts, similarity))
            )
        )

    documents = sketches.join(duplicates, "doc_id", "left").withColumn(
        "twin", coalesce("twin", "doc_id")
    )
    return _with_component_id(documents, components, "twin").select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the document with the smallest id in each of the ``near_duplicate_groups``, preserving all columns."""
    return exclude_documents(
        deduplicate_by_id(docs),
        near_duplicate_groups(docs, similarity).where("doc_id != component_id"),
    )


def _compute_sketches(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute each document's shingle count, two checksums that identify its shingle set, and its LSH buckets."""

    def sketch_batch(batch: pa.RecordBatch, contents: list[bytes]) -> Columns:
        shingles, bounds = shingle_sets(contents, similarity.shingle_words)
        keys = band_keys(
            compute_signatures(
                shingles, bounds, similarity.bands * similarity.band_size
            ),
            similarity.bands,
        )
        checksums = (
            segment_sums(values, bounds).view(np.int64)
            for values in (shingles, mix64(shingles))
        )
        return (
            batch["doc_id"],
            np.diff(bounds),
            *checksums,
            to_list_array(keys.ravel(), np.arange(len(bounds)) * similarity.bands),
        )

    schema = "doc_id long, n_shingles long, set_sum long, mixed_set_sum long, buckets array<long>"
    return map_texts(texts, sketch_batch, schema)


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the non-pivot members of multi-document buckets, each with its bucket's ``pivot``.

    A document's centrality is the total size of its buckets. It is highest for the text that the
    others were derived from, which makes that text the pivot in every band.
    """
    members = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    members = with_group_aggregates(
        members, ["bucket"], having="size > 1", size=count("*")
    )
    # A hash-based fraction breaks ties consistently across buckets.
    tiebreaker = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    centrality = F.sum("size").over(Window.partitionBy("doc_id")) + tiebreaker
    members = stored(
        members.select("bucket", "doc_id", "n_shingles", centrality.alias("centrality"))
    )
    members = with_group_aggregates(
        members, ["bucket"], pivot=max_by("doc_id", "centrality")
    )
    return stored(members.where("doc_id != pivot"))


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the (member, pivot) pairs whose full shingle sets meet the similarity threshold."""

    def verify_pairs(batch: pa.RecordBatch, contents: list[bytes]) -> Columns:
        doc_ids = batch["doc_id"].to_numpy()
        pivot_ids = batch["pivot"].to_numpy()
        _, first_idx, pivot_idx = np.unique(
            pivot_ids, return_index=True, return_inverse=True
        )
        shingles, bounds = shingle_sets(
            contents + batch["pivot_text"].take(first_idx).to_pylist(),
            similarity.shingle_words,
        )
        sets = [shingles[start:stop] for start, stop in pairwise(bounds.tolist())]
        pivot_idx, sizes = pivot_idx + len(contents), np.diff(bounds)
        overlap = np.array(
            [
                len(np.intersect1d(doc_set, sets[i], True))
                for doc_set, i in zip(sets, pivot_idx)
            ]
        )
        is_match = similarity.reached(
            overlap, sizes[: len(contents)] + sizes[pivot_idx] - overlap
        )
        return doc_ids[is_match], pivot_ids[is_match]

    pairs = members.select("doc_id", "pivot").distinct()
    pivot_texts = _get_referenced_texts(
        pairs.select(col("pivot").alias("doc_id")), texts
    ).toDF("pivot", "pivot_text")
    pair_texts = skew_join(pairs, pivot_texts, "pivot", "inner").join(
        _get_referenced_texts(pairs, texts), "doc_id"
    )
    return map_texts(pair_texts, verify_pairs, _EDGE_SCHEMA)


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span several components.

    Adds the bucket's most central member as ``leader`` and that member's component as ``main_group``.
    """
    return with_group_aggregates(
        members.select("bucket", "doc_id", "n_shingles", "centrality", "component_id"),
        ["bucket"],
        having="mixed",
        mixed=F.min("component_id") != F.max("component_id"),
        leader=max_by("doc_id", "centrality"),
        main_group=max_by("component_id", "centrality"),
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Drop members that provably cannot match another component in their bucket.

    The intersection of such a pair can contain only shingles that occur in several components. The
    union contains the member's whole set plus the other document's component-exclusive shingles,
    whose count is at least the bucket's minimum. This gives an upper bound on Jaccard similarity.
    """

    def extract_shingles(batch: pa.RecordBatch, contents: list[bytes]) -> Columns:
        shingles, bounds = shingle_sets(contents, similarity.shingle_words)
        return (
            batch["doc_id"],
            batch["component_id"],
            to_list_array(shingles.view(np.int64), bounds),
        )

    documents = broadcast_if_small(members.select("doc_id", "component_id").distinct())
    sets = map_texts(
        texts.join(documents, "doc_id"),
        extract_shingles,
        "doc_id long, component_id long, shingles array<long>",
    )
    shingles = stored(sets).select(
        "doc_id", "component_id", explode("shingles").alias("shingle")
    )
    spans_components = F.min("component_id") != F.max("component_id")
    shared_shingles = with_group_aggregates(
        shingles, ["shingle"], having="mixed", mixed=spans_components
    )
    members = stored(
        members.join(
            shared_shingles.groupBy("doc_id").agg(count("*").alias("common")), "doc_id"
        )
    )
    candidates = members.where(similarity.reached(col("common"), col("n_shingles")))
    candidates = with_group_aggregates(
        candidates, ["bucket"], least_own=F.min(col("n_shingles") - col("common"))
    )
    return stored(
        candidates.where(
            similarity.reached(col("common"), col("n_shingles") + col("least_own"))
        )
    )


def _find_tile_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Find edges between the components of ``members`` by blockwise comparison.

    Buckets with the same leader mostly hold the same documents, so they are merged first. Members
    outside the main component are assigned to the first blocks, and a tile pairs one of those blocks
    with itself or any later block.
    """
    is_outside = col("component_id") != col("main_group")
    weight = (col("n_shingles") + _DOCUMENT_WEIGHT) / similarity.tile_shingles
    members = members.select(
        "leader",
        "doc_id",
        "component_id",
        is_outside.alias("outside"),
        weight.alias("weight"),
    )
    with_block_counts = with_group_aggregates(
        members.distinct(),
        ["leader"],
        outer_blocks=ceil(F.sum(when(col("outside"), col("weight")).otherwise(0))),
        inner_blocks=ceil(F.sum(when(col("outside"), 0).otherwise(col("weight")))),
    )
    n_outer = col("outer_blocks")
    n_inner = col("inner_blocks")
    doc_hash = F.hash("doc_id")
    block = when(col("outside"), pmod(doc_hash, n_outer)).otherwise(
        n_outer + pmod(doc_hash, n_inner)
    )
    n_partners = when(col("outside"), n_outer + n_inner).otherwise(n_outer)
    blocks = with_block_counts.select(
        "leader",
        "doc_id",
        "component_id",
        block.alias("block"),
        n_partners.alias("partners"),
    )
    tiles = blocks.join(_get_referenced_texts(members, texts), "doc_id")
    tiles = tiles.withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
    tiles = tiles.withColumns(
        {"first": least("block", "partner"), "second": greatest("block", "partner")}
    )
    tile_keys = ["leader", "first", "second"]

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (_, first_block, second_block), runs in groupby(
            split_batches_by_key(batches, *tile_keys), itemgetter(0)
        ):
            yield _compare_blocks(
                pa.Table.from_batches([batch for _, batch in runs]),
                first_block,
                second_block,
                similarity,
            )

    tiles = (
        tiles.select(*tile_keys, "block", "component_id", "text")
        .repartitionByRange(*tile_keys)
        .sortWithinPartitions(*tile_keys)
    )
    return map_partitions(tiles, compare_tiles, _EDGE_SCHEMA)


def _compare_blocks(
    tile: pa.Table, first_block: int, second_block: int, similarity: SimilaritySettings
) -> Columns:
    """Count overlaps with an inverted index of the second block; return a spanning forest of matched components."""
    shingles, bounds = shingle_sets(tile["text"].to_pylist(), similarity.shingle_words)
    block_ids = tile["block"].to_numpy()
    component_ids = tile["component_id"].to_numpy()
    sizes = np.diff(bounds)
    shingle_rows = segment_ids(bounds)
    positions = np.flatnonzero(block_ids[shingle_rows] == second_block)
    positions = positions[np.argsort(shingles[positions])]
    index = shingles[positions]
    shingle_rows = shingle_rows[positions]

    edges = [np.empty((2, 0), np.int64)]
    for row in np.flatnonzero(block_ids == first_block):
        doc_set = shingles[bounds[row] : bounds[row + 1]]
        starts = np.searchsorted(index, doc_set)
        counts = np.searchsorted(index, doc_set, "right") - starts
        overlap = np.bincount(
            shingle_rows[np.repeat(starts, counts) + positions_in_segments(counts)],
            minlength=len(tile),
        )
        matched_ids = np.unique(
            component_ids[similarity.reached(overlap, sizes[row] + sizes - overlap)]
        )
        edges.append(
            np.stack((matched_ids, np.full_like(matched_ids, component_ids[row])))
        )
    return union_find(*np.concatenate(edges, axis=1))


def _get_referenced_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Filter ``texts`` to the ids in the materialised ``df``, so later joins shuffle only those texts."""
    return disable_broadcast(
        texts.join(
            broadcast_if_small(df.select("doc_id").distinct()), "doc_id", "left_semi"
        )
    )


def _with_component_id(
    df: DataFrame, components: DataFrame, join_key: str
) -> DataFrame:
    joined = skew_join(
        df, components.select(col("node").alias(join_key), "root"), join_key
    )
    return joined.withColumn("component_id", coalesce("root", join_key)).drop("root")
