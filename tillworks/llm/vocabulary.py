"""Unigram vocabulary for a language model: every token in a corpus, with ids assigned by descending count."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod

from tillworks.llm.arrays import segment_bounds, run_bounds, segment_sums
from tillworks.llm.frames import get_texts_by_id, stored
from tillworks.llm.tasks import (
    Columns,
    split_batches_by_key,
    to_list_array,
    map_partitions,
    map_texts,
    from_list_array,
)
from tillworks.llm.trie import MAX_MAPPED_FILES, map_arrays, write_shards
from tillworks.llm.words import Words
from tillworks.operators.ordering import with_position

SLICE_BYTES = 4 << 20
UNIGRAM_COLUMNS = {
    "doc_id": "long",
    "n_tokens": "long",
    "n_known": "long",
    "unigram_score": "double",
}
UNIGRAM_SCORES_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in UNIGRAM_COLUMNS.items()
)
# The end-of-text token uses the hash of the empty word.
_END_TOKEN = 0
# A split slice has one row per text (doc id, token codes) and one row per shard (shard id, hashes to look up).
_SLICE_PARTS_SCHEMA = "slice long, is_text boolean, name long, numbers array<long>"


@dataclass(frozen=True)
class TokenizedSlice:
    """A tokenized slice of texts. Token ``i`` has id ``ids[kinds[i]]``; ``bounds`` holds each text's token offsets."""

    doc_ids: pa.Array
    kinds: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """Token ids keyed by 64-bit token hash, stored in memory-mapped ``shards`` under ``folder``.

    Counts are run-length encoded: ids from ``first_ids[i]`` up to the next entry have count ``counts[i]``.
    The table is small, since ``n`` tokens have at most ``sqrt(2n)`` distinct counts. Its last entry is
    the id shared by all out-of-vocabulary tokens, with count 0.
    """

    folder: str
    shards: int
    first_ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, folder: str, words_per_shard: int) -> "Vocabulary":
        """Count all tokens in the output of ``get_texts_by_id`` and write their ids to ``folder``."""

        def count_tokens(batch: pa.RecordBatch, contents: list[bytes]) -> Columns:
            codes, hashes = pd.factorize(_hash_tokens(contents)[0])
            return hashes, np.bincount(codes)

        def sort_by_hash(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
            words = pa.Table.from_batches(batches).sort_by("hash")
            return [words["hash"].to_numpy(), words["position"].to_numpy() - 1]

        token_counts = map_texts(
            texts, count_tokens, "hash long, count long", SLICE_BYTES
        )
        token_counts = token_counts.groupBy("hash").agg(F.sum("count").alias("count"))
        ranked = with_position(token_counts, [desc("count"), "hash"], "position")
        count_histogram = sorted(
            ranked.groupBy("count").agg(F.count("*")).collect(), reverse=True
        )
        counts, words_with_count = np.array([*count_histogram, (0, 1)], np.int64).T
        first_ids = segment_bounds(words_with_count)[:-1]

        num_shards = int(first_ids[-1]) // words_per_shard + 1
        sharded = ranked.select(
            pmod("hash", lit(num_shards)).alias("shard"), "hash", "position"
        )
        write_shards(sharded, num_shards, folder, "words", sort_by_hash)
        return cls(folder, num_shards, first_ids, counts)

    @property
    def size(self) -> int:
        """The number of distinct tokens, which is also the out-of-vocabulary id."""
        return int(self.first_ids[-1])

    @cached_property
    def tokens(self) -> int:
        """The total number of tokens in the corpus."""
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    @cached_property
    def end_id(self) -> int:
        """The id of the end-of-text token."""
        return int(self._ids(np.array([_END_TOKEN]))[0])

    def map_tokens(
        self, texts: DataFrame, func: Callable[[TokenizedSlice], Columns], schema: str
    ) -> DataFrame:
        """Tokenize the output of ``get_texts_by_id`` and apply ``func`` to each slice.

        With at most ``MAX_MAPPED_FILES`` shards, every task memory-maps the vocabulary. Otherwise,
        each slice's distinct hashes are shuffled to their shards and the slice is reassembled from
        the lookup results, so a task needs only one shard at a time. Both paths give the same ids.
        """

        def process_slice(batch: pa.RecordBatch, contents: list[bytes]) -> Columns:
            tokens, bounds = _hash_tokens(contents)
            codes, hashes = pd.factorize(tokens, sort=True)
            return func(
                TokenizedSlice(batch["doc_id"], codes, bounds, self._ids(hashes))
            )

        if self.shards <= MAX_MAPPED_FILES:
            return map_texts(texts, process_slice, schema, SLICE_BYTES)
        parts = stored(
            map_texts(texts, self._taken_apart, _SLICE_PARTS_SCHEMA, SLICE_BYTES)
        )
        lookups = (
            parts.where("NOT is_text")
            .hint("rebalance", "name")
            .sortWithinPartitions("name")
        )
        parts = parts.where("is_text").unionByName(
            map_partitions(lookups, self._answered, _SLICE_PARTS_SCHEMA)
        )
        parts = parts.repartition("slice").sortWithinPartitions(
            "slice", "is_text", "name"
        )
        return map_partitions(
            parts, lambda batches: map(func, _assemble_slices(batches)), schema
        )

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Return the corpus count of each token id."""
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Convert counts to probabilities, with add-0.5 smoothing over the vocabulary and the unknown token."""
        return (counts + 0.5) / (self.tokens + 0.5 * (self.size + 1))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and the log10 ``unigram_score`` for each document."""
        return self.map_tokens(
            get_texts_by_id(docs), self.score_tokens, UNIGRAM_SCORES_SCHEMA
        )

    def score_tokens(self, tokens: TokenizedSlice) -> Columns:
        """Compute the output columns of ``score`` for one slice."""
        counts = self.count(tokens.ids)
        bounds = tokens.bounds
        is_known = (counts > 0)[tokens.kinds]
        scores = np.log10(self.probability(counts))[tokens.kinds]
        return (
            tokens.doc_ids,
            np.diff(bounds),
            segment_sums(is_known, bounds),
            segment_sums(scores, bounds),
        )

    def _taken_apart(self, batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
        """Split a slice into text and lookup rows. Token codes follow shard order, matching how results are read."""
        tokens, bounds = _hash_tokens(texts)
        codes, hashes = pd.factorize(tokens, sort=True)
        shard_order = np.argsort(hashes % self.shards, kind="stable")
        codes = np.argsort(shard_order)[codes]
        hashes = hashes[shard_order]
        shard_bounds = run_bounds(hashes % self.shards)
        part_ids = np.concatenate(
            (batch["doc_id"].to_numpy(), hashes[shard_bounds[:-1]] % self.shards)
        )
        values = to_list_array(
            np.concatenate((codes, hashes)),
            np.concatenate((bounds, len(codes) + shard_bounds[1:])),
        )
        return (
            np.full(len(part_ids), part_ids[0]),
            np.arange(len(part_ids)) < len(texts),
            part_ids,
            values,
        )

    def _answered(self, lookups: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Replace the hashes in each shard lookup row with token ids."""
        for batch in lookups:
            hashes, bounds = from_list_array(batch["numbers"])
            yield batch["slice"], batch["is_text"], batch["name"], to_list_array(
                self._ids(hashes), bounds
            )

    def _ids(self, hashes: np.ndarray) -> np.ndarray:
        ids = np.full(len(hashes), self.size)
        for shard, indices in (
            pd.Series(hashes).groupby(hashes % self.shards).indices.items()
        ):
            if arrays := map_arrays(self.folder, f"words-{shard}"):
                known_hashes, known_ids = arrays
                positions = np.minimum(
                    np.searchsorted(known_hashes, hashes[indices]),
                    len(known_hashes) - 1,
                )
                ids[indices] = np.where(
                    known_hashes[positions] == hashes[indices],
                    known_ids[positions],
                    self.size,
                )
        return ids


def _assemble_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenizedSlice]:
    """Reassemble slices from parts sorted by slice, with lookup results before text rows."""
    for _, keyed_batches in groupby(
        split_batches_by_key(batches, "slice"), itemgetter(0)
    ):
        parts = pa.Table.from_batches(batch for _, batch in keyed_batches)
        part_ids = parts["name"].combine_chunks()
        values = parts["numbers"].combine_chunks()
        num_lookups = np.count_nonzero(~parts["is_text"].to_numpy())
        yield TokenizedSlice(
            part_ids[num_lookups:],
            *from_list_array(values[num_lookups:]),
            from_list_array(values[:num_lookups])[0],
        )


def _hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased word hashes, with an end token after each text, and each text's token offsets."""
    words = Words.of(texts)
    return np.insert(
        words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN
    ), words.bounds + np.arange(len(texts) + 1)
