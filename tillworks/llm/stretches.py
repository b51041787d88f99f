"""Lossless reduction of the input to suffix sorting.

Sorting a row for every byte of a corpus would shuffle hundreds of times its size. Instead, each window
of ``width`` bytes selects a content-defined anchor within it (a minimizer; Roberts et al., 2004), and
consecutive windows with the same anchor form a span, or "stretch". Equal windows have equal anchors:

- A span with a unique anchor contains no duplicate and need not be sorted.
- Identical spans would sort the same way, so the first represents them all and the rest are duplicates.
- Different spans with equal anchors may share some windows. These still need to be sorted.

Spans are treated as identical if their 64-bit anchor hashes and 64-bit content hashes both match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, inline, struct, substring

from tillworks.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    segment_ids,
    run_bounds,
    run_starts,
    mix64,
    segment_sums,
)
from tillworks.llm.frames import stored
from tillworks.llm.tasks import Columns, map_partitions, map_texts
from tillworks.llm.words import concat_texts

_SLICE_BYTES = 1 << 19
_BLOCK_SIZE = 1 << 16
_BLOCK_OFFSETS = np.arange(_BLOCK_SIZE, dtype=np.uint32)
_SPAN_COLUMNS = ["doc_id", "origin", "start", "length"]
_SPAN_SCHEMA = "doc_id long, origin int, start int, length int"


def reduce_passages(
    passages: DataFrame, width: int, anchor_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split passages (doc_id, origin, text) into duplicate spans (doc_id, start, length) and passages still to sort.

    A window outside those spans has an earlier occurrence in the input if and only if it has one in the new passages.
    """
    if not max(8, width - _BLOCK_SIZE // 2) <= anchor_bytes <= width:
        raise ValueError(
            f"Anchors of {anchor_bytes} bytes do not suit windows of {width}."
        )

    def fingerprint_spans(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
        buffer, bounds = concat_texts(texts)
        data = np.frombuffer(buffer, np.uint8)
        text_ids, starts, lengths, anchors = _extract_anchored_spans(
            data, bounds, width, anchor_bytes
        )
        anchor_hashes = _hash_bounded_spans(data, anchors, anchor_bytes, anchor_bytes)
        content_hashes = _hash_bounded_spans(
            data, starts, lengths, 2 * width - anchor_bytes
        )
        origin = batch["origin"].to_numpy()[text_ids]
        return (
            anchor_hashes,
            content_hashes,
            batch["doc_id"].take(text_ids),
            origin,
            origin + starts - bounds[text_ids],
            lengths,
        )

    spans = map_texts(
        passages,
        fingerprint_spans,
        f"anchor long, content long, {_SPAN_SCHEMA}",
        _SLICE_BYTES,
    )
    sorted_spans = spans.orderBy("anchor", "content", "doc_id", "start")
    shared_spans = stored(
        map_partitions(
            sorted_spans, _find_shared_spans, f"{_SPAN_SCHEMA}, repeated boolean"
        )
    )

    candidates = shared_spans.where("NOT repeated").groupBy("doc_id", "origin")
    candidates = candidates.agg(
        collect_list(struct("start", "length")).alias("stretches")
    )
    excerpts = passages.join(candidates, ["doc_id", "origin"]).select(
        "doc_id", "origin", "text", inline("stretches")
    )
    text = substring("text", col("start") - col("origin") + 1, col("length"))
    excerpts = excerpts.select(
        "doc_id", col("start").alias("origin"), text.alias("text")
    )
    return shared_spans.where("repeated").select("doc_id", "start", "length"), stored(
        excerpts
    )


def _extract_anchored_spans(
    data: np.ndarray, bounds: np.ndarray, width: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start, length and anchor start of each span in the output of ``concat_texts``."""
    changes, anchors = _find_anchor_changes(data, width - anchor_bytes + 1)
    window_stops = np.maximum(bounds[1:] - width, bounds[:-1])
    split_points = np.sort(
        np.concatenate(
            (
                changes[(changes > bounds[0]) & (changes < bounds[-1])],
                bounds,
                window_stops,
            )
        )
    )
    split_points = split_points[run_starts(split_points)]
    text_ids = np.searchsorted(bounds, split_points[:-1], "right") - 1
    in_bounds = split_points[:-1] < window_stops[text_ids]
    starts = split_points[:-1][in_bounds]
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
    return (
        text_ids[in_bounds],
        starts,
        np.diff(split_points)[in_bounds] + width - 1,
        anchors,
    )


def _find_anchor_changes(
    data: np.ndarray, num_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows whose anchor differs from the previous window's, and their anchors.

    The anchor is the position with the lowest 8-byte hash among a window's first ``num_candidates``, leftmost
    on ties. Within a block, hash and position are packed into 32 bits, so a plain minimum finds it.
    """
    chunks = sliding_uint64_view(data)
    changes = []
    anchors = []
    for offset in range(0, len(chunks), _BLOCK_SIZE - num_candidates + 1):
        minima = (chunks[offset : offset + _BLOCK_SIZE] * GOLDEN_GAMMA).view("<u4")[
            1::2
        ] & (_BLOCK_SIZE - 1) * _BLOCK_SIZE
        minima |= _BLOCK_OFFSETS[: len(minima)]
        num_covered = 1
        while step := min(num_covered, num_candidates - num_covered):
            minima = np.minimum(minima[:-step], minima[step:])
            num_covered += step
        change_indices = np.flatnonzero(run_starts(minima))
        changes.append(offset + change_indices)
        anchors.append(offset + (minima[change_indices] % _BLOCK_SIZE).astype(np.int64))
    changes = np.concatenate(changes)
    anchors = np.concatenate(anchors)
    is_new_anchor = run_starts(anchors)
    return changes[is_new_anchor], anchors[is_new_anchor]


def _hash_bounded_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, max_length: int
) -> np.ndarray:
    """Hash spans of 8 to ``max_length`` bytes in a fixed number of steps; shorter spans repeat their last chunk."""
    chunks = sliding_uint64_view(data)
    last_starts = starts + lengths - 8
    hashes = mix64((last_starts - starts).view(np.uint64))
    for offset in range(0, max_length, 8):
        hashes = mix64(hashes + chunks[np.minimum(starts + offset, last_starts)])
    return hashes.view(np.int64)


def _find_shared_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Filter sorted spans to duplicates of the previous span and spans that may share an anchor with others.

    An anchor at either end of a batch may continue in another task, so its spans are kept for sorting.
    """
    for batch in batches:
        anchor_hashes = batch["anchor"].to_numpy()
        is_first = run_starts(anchor_hashes, batch["content"].to_numpy())
        bounds = run_bounds(anchor_hashes)
        needs_sort = segment_sums(is_first, bounds) > 1
        needs_sort[[0, -1]] = True
        indices = np.flatnonzero(~is_first | needs_sort[segment_ids(bounds)])
        yield *(batch[name].take(indices) for name in _SPAN_COLUMNS), ~is_first[indices]
