"""Shingle sets and their SuperMinHash signatures, for a slice of texts inside a task.

After Ertl, "SuperMinHash: A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
"""

from itertools import count, pairwise

import numpy as np

from tillworks.llm.arrays import (
    GOLDEN_GAMMA,
    segment_bounds,
    segment_ids,
    positions_in_segments,
    run_starts,
    mix64,
    segment_sums,
)
from tillworks.llm.words import Words

_UNSET = np.iinfo(np.uint64).max
_FRACTION_BITS = 48


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct runs of ``width`` words as sorted 64-bit hashes, and the texts' bounds among them.

    A text with fewer words is one shingle, and a text without words has none.
    """
    words = Words.of(texts)
    missing = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], missing), 0)
    counts = words.counts + missing

    runs = hashes[: max(len(hashes) - width + 1, 0)].copy()
    for place in range(1, width):
        runs *= GOLDEN_GAMMA
        runs += hashes[place : place + len(runs)]
    sizes = np.maximum(counts - width + 1, 0)
    shingles = mix64(
        runs[
            np.repeat(segment_bounds(counts)[:-1], sizes) + positions_in_segments(sizes)
        ]
    )

    bounds = segment_bounds(sizes)
    for start, stop in pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    distinct = run_starts(shingles)
    distinct[bounds[:-1][sizes > 0]] = True
    return shingles[distinct], segment_bounds(segment_sums(distinct, bounds))


def compute_signatures(
    shingles: np.ndarray, bounds: np.ndarray, length: int
) -> np.ndarray:
    """A row of ``length`` values per set. Two rows agree in a place with the sets' Jaccard similarity as chance.

    Each shingle walks through the places in an order of its own and offers, at the ``rank``-th, that
    rank plus a random fraction; a place keeps its lowest offer. As no shingle can win many places,
    the estimate varies less than MinHash's. Later ranks never beat earlier ones, so a set is done once
    all its places are filled, which takes a long text one round. The orders are arithmetic
    progressions modulo a prime: they need no memory, and on any two places they act like a random order.
    """
    size = next(
        number
        for number in count(max(length, 2))
        if all(number % factor for factor in range(2, number))
    )
    table = np.full((len(bounds) - 1, size), _UNSET)
    row = segment_ids(bounds)
    place = ((shingles >> 32) * size >> 32).view(np.int64)
    for rank, salt in enumerate(np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_GAMMA):
        offers = (
            mix64(shingles + salt) >> (64 - _FRACTION_BITS) | rank << _FRACTION_BITS
        )
        np.minimum.at(table.ravel(), row * size + place, offers)
        unfinished = np.flatnonzero((table.max(axis=1) == _UNSET)[row])
        if not len(unfinished):
            break
        shingles = shingles[unfinished]
        row = row[unfinished]
        place = place[unfinished]
        place += 1 + ((shingles & 0xFFFFFFFF) * (size - 1) >> 32).view(np.int64)
        place %= size
    return table[:, :length]


def band_keys(rows: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band of consecutive places in each signature."""
    placed = mix64(rows + np.arange(rows.shape[1], dtype=np.uint64) * GOLDEN_GAMMA)
    return placed.reshape(len(rows), bands, -1).sum(axis=2).view(np.int64)
