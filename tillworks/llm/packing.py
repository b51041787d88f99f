"""Pack documents into training sequences with shortest-pack-first histogram packing.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The plan is
built from the length histogram alone, whose size depends on the sequence length rather than the
corpus size. Chunks are then assigned to slots by their rank in a distributed sort.
"""

from dataclasses import dataclass
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.arrays import segment_bounds, segment_ids, positions_in_segments
from tillworks.llm.frames import stored
from tillworks.llm.tasks import Columns, map_texts, encode_utf8
from tillworks.llm.tokenizing import worker_encoder
from tillworks.operators.ordering import with_position

_ID_BYTES = 4
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "sequences",
    "first_sequence",
    "offset",
)


@dataclass(frozen=True, order=True)
class Pattern:
    """A layout shared by ``sequences`` sequences of ``tokens`` tokens, as ``runs`` of (chunk length, chunk count)."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, n_sequences: int) -> "Pattern":
        """Return the pattern for ``n_sequences`` of these sequences, each with a chunk of ``length`` appended."""
        last_length, n_chunks = self.runs[-1]
        runs = (
            (*self.runs[:-1], (length, n_chunks + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.tokens + length, runs, n_sequences)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each row's text, append ``eos_id`` and split it into chunks of at most ``max_length`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, which holds little-endian
    unsigned 32-bit integers. Null or empty text yields one chunk containing only ``eos_id``. Rows
    are not deduplicated, so repeated documents are packed repeatedly, and null ids are preserved.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def chunk_batch(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
        ids, bounds = worker_encoder(tokenizer_broadcast.value).encode(texts)
        ids = np.insert(ids, bounds[1:], eos_id).astype("<u4", copy=False)
        n_tokens = np.diff(bounds) + 1
        n_chunks = -(-n_tokens // max_length)
        row_idx = segment_ids(segment_bounds(n_chunks))
        start = positions_in_segments(n_chunks) * max_length
        length = np.minimum(n_tokens[row_idx] - start, max_length)
        buffers = [
            None,
            pa.py_buffer((segment_bounds(length) * _ID_BYTES).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        binary_ids = pa.Array.from_buffers(pa.binary(), len(row_idx), buffers)
        return (
            batch["doc_id"].take(row_idx),
            start,
            length,
            n_tokens[row_idx],
            binary_ids,
        )

    texts = docs.select(col("doc_id").cast("long"), encode_utf8())
    return map_texts(
        texts,
        chunk_batch,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def shortest_pack_first(histogram: dict[int, int], max_length: int) -> list[Pattern]:
    """Build packing patterns by assigning chunks, longest first, to the shortest sequences with room for them.

    Chunks that fit no existing sequence go into as few new sequences as possible, so a very common
    length does not produce one sequence per chunk. Each length adds at most three patterns.
    """
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        if not 0 < length <= max_length:
            raise ValueError(
                f"A piece of {length} tokens cannot be packed into sequences of {max_length}."
            )
        while remaining and patterns and patterns[0].tokens + length <= max_length:
            shortest = heappop(patterns)
            n_assigned = min(remaining, shortest.sequences)
            heappush(patterns, shortest.extended(length, n_assigned))
            if n_assigned < shortest.sequences:
                heappush(
                    patterns,
                    Pattern(
                        shortest.tokens, shortest.runs, shortest.sequences - n_assigned
                    ),
                )
            remaining -= n_assigned
        max_chunks = max_length // length
        for n_chunks, n_sequences in (
            (max_chunks, remaining // max_chunks),
            (remaining % max_chunks, 1),
        ):
            if n_chunks and n_sequences:
                heappush(
                    patterns,
                    Pattern(n_chunks * length, ((length, n_chunks),), n_sequences),
                )
    return sorted(patterns, reverse=True)


def pack_sequences(chunks: DataFrame, max_length: int = 4096) -> DataFrame:
    """Assign each chunk a dense, 0-based ``sequence_id`` and an ``offset`` within that sequence.

    Packing patterns depend only on ``length``. Other columns are passed through, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. Chunks of equal length are ordered by row
    hash, so reruns produce the same sequences.
    """
    chunks = stored(chunks.drop("sequence_id", "offset"))
    patterns = shortest_pack_first(
        dict(chunks.groupBy("length").count().collect()), max_length
    )
    # Safe to broadcast: at most 3 * max_length patterns, each with at most sqrt(2 * max_length) distinct lengths.
    slots = broadcast(chunks.sparkSession.createDataFrame(_slots(patterns)))

    rows = chunks.select("length", struct("*").alias("piece"))
    ranked = with_position(
        rows, [desc("length"), xxhash64("piece"), F.hash("piece")], "rank"
    )
    joined = ranked.join(slots, "length").withColumn(
        "place", col("rank") - col("first_rank")
    )
    return joined.where("place >= 0 AND place < pieces").select(
        "piece.*",
        expr("first_sequence + place % sequences").alias("sequence_id"),
        expr("offset + place div sequences * length").alias("offset"),
    )


def sequences(packed: DataFrame, pad_id: int, max_length: int = 4096) -> DataFrame:
    """Concatenate packed chunks into sequences with ``sequence_id``, ``tokens``, chunk ``offsets`` and ``ids``.

    Each sequence is padded to ``max_length`` with ``pad_id``, unless its length is a power of two.
    """
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    n_bytes = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(max_length) * _ID_BYTES
    )
    padded = rpad(ids, n_bytes.cast("int"), lit(pad_id.to_bytes(_ID_BYTES, "little")))
    return grouped.select(
        "sequence_id",
        "tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def _slots(patterns: list[Pattern]) -> pa.Table:
    """Build a lookup table with the chunk rank range, sequence range and offset of each run in each pattern."""
    runs, first_sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, n_chunks in pattern.runs:
            runs.append(
                (
                    length,
                    n_chunks * pattern.sequences,
                    pattern.sequences,
                    first_sequence,
                    offset,
                )
            )
            offset += length * n_chunks
        first_sequence += pattern.sequences
    length, n_chunks, *location_cols = (
        np.array(sorted(runs, reverse=True), np.int64).reshape(-1, 5).T
    )
    return pa.table(
        [length, segment_bounds(n_chunks)[:-1] + 1, n_chunks, *location_cols],
        names=_SLOT_COLUMNS,
    )
