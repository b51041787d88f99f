"""Brute-force reference implementations of the corpus operators, using dictionaries of id to text."""

import math
import re
from collections import Counter
from itertools import combinations, groupby

import numpy as np


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def duplicate_groups(texts: dict) -> list[tuple]:
    groups: dict[str, list[int]] = {}
    for doc_id, text in texts.items():
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", text or ""), []).append(doc_id)
    return [
        (doc_id, min(group), len(group))
        for group in groups.values()
        for doc_id in group
    ]


def shingle_set(text: str | None, width: int) -> set[tuple]:
    tokens = words(text)
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else []
    return {tuple(tokens[start : start + width]) for start in starts}


def near_duplicate_groups(
    texts: dict, width: int, threshold_pct: int = 80
) -> list[tuple]:
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    roots = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if roots[left_id] != roots[right_id] and 100 * min(
            len(left), len(right)
        ) >= threshold_pct * max(len(left), len(right)):
            overlap = len(left & right)
            if overlap and 100 * overlap >= threshold_pct * (
                len(left) + len(right) - overlap
            ):
                new_root, old_root = sorted((roots[left_id], roots[right_id]))
                roots = {
                    doc_id: new_root if root == old_root else root
                    for doc_id, root in roots.items()
                }
    return [(doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in texts]


def remove_duplicate_substrings(texts: dict, width: int) -> list[tuple]:
    """Return each document's id, size in bytes, removed spans and remaining bytes."""
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
            )
        )
    return rows


class Trigrams:
    """Dictionary-backed trigram model with Dirichlet smoothing. The empty token marks the end of a text."""

    def __init__(self, texts, strength: float):
        self.strength = strength
        self.counts = Counter()
        self.contexts = Counter()
        for text in texts:
            for trigram in self.trigrams(text):
                self.counts.update(trigram[start:] for start in range(3))
                self.contexts.update(trigram[start:2] for start in range(3))
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    @staticmethod
    def trigrams(text: str | None) -> list[tuple]:
        tokens = [b"", b"", *words(text), b""]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def chance(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.contexts[()] + 0.5 * (len(self.vocabulary) + 1)
            )
        prior = self.strength * math.sqrt(self.counts[ngram[-2:-1]] + 1)
        return (self.counts[ngram] + prior * self.chance(ngram[1:])) / (
            self.contexts[ngram[:-1]] + prior
        )

    def score(self, text: str | None, order: int = 3) -> float:
        return sum(
            math.log10(self.chance(trigram[-order:])) for trigram in self.trigrams(text)
        )

    def unigram_row(self, text: str | None) -> tuple:
        in_vocab = [self.counts[trigram[2:]] > 0 for trigram in self.trigrams(text)]
        return len(in_vocab), sum(in_vocab), self.score(text, order=1)


def nearest_neighbours(vectors: dict, queries: dict, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query_id, query in queries.items():
        query = np.array(query, float)
        similarities = (matrix * query).sum(axis=1) / (
            np.linalg.norm(matrix, axis=1) * np.linalg.norm(query)
        )
        top_k = [
            idx
            for idx in np.lexsort((ids, -similarities))[: k + 1]
            if ids[idx] != query_id
        ][:k]
        rows += [
            (query_id, rank, int(ids[idx]), float(similarities[idx]))
            for rank, idx in enumerate(top_k, 1)
        ]
    return rows


def source_targets(
    sizes: dict, weights: dict, budget_fraction: float = 1.0, max_copies: int = 3
) -> dict:
    """Allocate the word budget across sources by weight, redistributing any excess over a source's cap."""
    targets, uncapped, budget = (
        dict.fromkeys(sizes, 0.0),
        {name for name in sizes if weights.get(name)},
        sum(sizes.values()),
    )
    budget *= budget_fraction
    while uncapped:
        targets |= {
            name: budget * weights[name] / sum(weights[other] for other in uncapped)
            for name in uncapped
        }
        capped = {
            name: float(max_copies * sizes[name])
            for name in uncapped
            if targets[name] > max_copies * sizes[name]
        }
        if not capped:
            break
        targets, uncapped, budget = (
            targets | capped,
            uncapped - capped.keys(),
            budget - sum(capped.values()),
        )
    return targets


def sequence_lengths(chunks: list[dict]) -> list[int]:
    """Return the length of each packed sequence, asserting that its chunks have no gaps or overlaps."""
    sorted_chunks = sorted(
        chunks, key=lambda chunk: (chunk["sequence_id"], chunk["offset"])
    )
    lengths = []
    for sequence_id, sequence_chunks in groupby(
        sorted_chunks, lambda chunk: chunk["sequence_id"]
    ):
        assert sequence_id == len(lengths)
        lengths.append(0)
        for chunk in sequence_chunks:
            assert chunk["offset"] == lengths[-1]
            lengths[-1] += chunk["length"]
    return lengths
