"""Score texts with an unpruned trigram model stored in a sharded Elias-Fano trie.

The model uses hierarchical Dirichlet smoothing (MacKay and Peto, 1995). Given counts ``n`` and a prior
``s = strength * sqrt(n(b) + 1)``, which scales like the number of distinct neighbours of ``b``::

    P(c | b)    = (n(b c)   + s P(c))     / (n(b)   + s)
    P(c | a b)  = (n(a b c) + s P(c | b)) / (n(a b) + s)
                = (n(a b c) / s + P(c | b)) * backoff(a b),   backoff(a b) = s / (n(a b) + s)

The trie stores n-grams in reverse order (``c``, ``b``, ``a``) and is sharded by the bigram ``b c``, so even the
most frequent word is distributed across all shards. A bigram's backoff weight is applied when the bigram is
looked up, one token before it is used as context. Each token therefore needs only one shard: tokens are shuffled
by shard, each task memory-maps one shard at a time, and a text's score is the sum of its partial scores.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from tillworks.llm.arrays import (
    GOLDEN_GAMMA,
    segment_bounds,
    segment_ids,
    run_bounds,
    run_starts,
    segment_sums,
)
from tillworks.llm.frames import get_texts_by_id, stored
from tillworks.llm.tasks import (
    Columns,
    split_batches_by_key,
    to_list_array,
    map_partitions,
)
from tillworks.llm.trie import TrieLevel, map_arrays, write_arrays, write_shards
from tillworks.llm.vocabulary import (
    UNIGRAM_COLUMNS,
    UNIGRAM_SCORES_SCHEMA,
    TokenizedSlice,
    Vocabulary,
)
from tillworks.operators.joins import disable_broadcast
from tillworks.session import get_shared_folder
from tillworks.sources.files import HadoopFileSystem

_ID_BITS = 32
_ID_MASK = (1 << _ID_BITS) - 1
_TOKENS_PER_BATCH = 1 << 18
# Partial scores are summed as fixed-point integers in this unit, so the result is order-independent.
_SCORE_UNIT = 2.0**-16
# Metadata passed through the shard lookup with each block. A slice's first block also holds its unigram scores.
_SLICE_METADATA_SCHEMA = (
    f"slice long, doc_ids array<long>, unigrams array<struct<{UNIGRAM_SCORES_SCHEMA}>>"
)


@dataclass(frozen=True)
class TrigramModel:
    """A trigram language model with ``shards`` trie shards stored in ``vocabulary.folder``."""

    vocabulary: Vocabulary
    shards: int
    strength: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        strength: float = 40.0,
        tokens_per_shard: int = 2_000_000,
    ) -> "TrigramModel":
        """Count every unigram, bigram and trigram in ``docs`` and write the trie.

        The model is written to a new subfolder of ``folder``, which must be accessible to all executors, and
        a later session can ``load`` it from there. By default it only lasts for the current session. The shard
        count scales with corpus size. Documents are preprocessed as in ``score``. A model fitted on an empty
        corpus scores every text as 0.
        """
        spark = docs.sparkSession
        fs = HadoopFileSystem(spark, folder or get_shared_folder(spark))
        path = f"{fs.absolute(folder or fs.folder_until_exit(get_shared_folder(spark)))}/model-{uuid.uuid4().hex}"
        texts = get_texts_by_id(docs)
        vocabulary = Vocabulary.fit(texts, path, tokens_per_shard)
        if vocabulary.size > _ID_MASK:
            raise ValueError(
                f"{vocabulary.size} distinct tokens do not fit {_ID_BITS}-bit ids."
            )
        model = cls(vocabulary, vocabulary.tokens // tokens_per_shard + 1, strength)

        counts = vocabulary.map_tokens(
            texts, model._count_trigrams, "shard long, size long, block binary"
        )
        write_shards(counts, model.shards, path, "trigrams", model._encode_shard)
        if folder:
            shard_counts = np.array([vocabulary.shards, model.shards])
            write_arrays(
                path,
                "summary",
                [
                    shard_counts,
                    np.array([strength]),
                    vocabulary.first_ids,
                    vocabulary.counts,
                ],
            )
        return model

    @classmethod
    def load(cls, path: str) -> "TrigramModel":
        """Load the model saved at ``path`` (its ``vocabulary.folder``).

        The summary is written last, so a partially written model is never loaded.
        """
        (vocab_shards, trie_shards), (strength,), first_ids, counts = map_arrays(
            path, "summary"
        )
        return cls(
            Vocabulary(path, int(vocab_shards), first_ids, counts),
            int(trie_shards),
            float(strength),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id`` and ``score``, the log10 probability of its full text.

        Texts are tokenized into ASCII-lowercased words plus one end token. Out-of-vocabulary words map to a
        single unknown token. A null or empty text has only the end token. Rows with a null id are dropped, and
        rows that share an id are treated as one document (see ``deduplicate_by_id``). Other columns are
        ignored; empty input produces empty output.
        """
        return _aggregate_document_scores(self._answers(docs))

    def score_with_unigrams(self, docs: DataFrame) -> DataFrame:
        """Return the columns of both ``Vocabulary.score`` and ``score`` in a single pass over the texts."""
        partials = self._answers(docs)
        return disable_broadcast(partials.select(inline("unigrams"))).join(
            _aggregate_document_scores(partials), "doc_id"
        )

    def _answers(self, docs: DataFrame) -> DataFrame:
        """Compute each shard's partial scores, with one row per query block.

        The result is materialized because a retried task may split its rows into different slices.
        """
        schema = f"shard long, size long, block binary, {_SLICE_METADATA_SCHEMA}, tokens array<long>"
        queries = self.vocabulary.map_tokens(
            get_texts_by_id(docs), self._route_trigrams, schema
        )
        # Any task can memory-map any shard, so Spark is free to split the skewed partition of a hot shard.
        queries = queries.hint("rebalance", "shard").sortWithinPartitions("shard")
        return stored(
            map_partitions(
                queries, self._answer, f"{_SLICE_METADATA_SCHEMA}, units array<long>"
            )
        )

    def _shard_of(self, bigrams: np.ndarray) -> np.ndarray:
        return ((bigrams * GOLDEN_GAMMA >> 32) * self.shards >> 32).astype(
            np.min_scalar_type(self.shards)
        )

    def _count_trigrams(self, tokens: TokenizedSlice) -> Columns:
        """Return a slice's distinct trigrams and their counts, serialized as one block per shard."""
        bigrams, prev2 = _extract_trigrams(tokens)
        bigrams, bigram_idx = np.unique(bigrams, return_inverse=True)
        trigrams = np.sort(bigram_idx << _ID_BITS | prev2)
        bounds = run_bounds(trigrams)
        trigrams = trigrams[bounds[:-1]]
        bigrams = bigrams[trigrams >> _ID_BITS]
        shard_ids = self._shard_of(bigrams)
        order = np.argsort(shard_ids, kind="stable")
        return _serialize_blocks(
            shard_ids[order],
            bigrams[order],
            trigrams[order] & _ID_MASK,
            np.diff(bounds)[order],
        )

    def _encode_shard(self, batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
        """Encode the three trie levels of a shard.

        Bigram nodes store their log probability and backoff weight; trigram nodes store their log numerator.
        """
        current, prev, prev2, counts = _merge_trigram_counts(
            _deserialize_blocks(chunk, 4)
            for batch in batches
            for chunk in _batch_blocks(batch)
        )
        bigram_bounds = run_bounds(current, prev)
        current, prev = (
            ids[bigram_bounds[:-1]].astype(np.int64) for ids in (current, prev)
        )
        bigram_counts = segment_sums(counts, bigram_bounds)
        probs, prior = self._bigram_chance(current, prev, bigram_counts)
        backoff_prior = self._prior(self.vocabulary.count(current))
        backoff = np.where(
            current == self.vocabulary.end_id,
            1,
            backoff_prior / (bigram_counts + backoff_prior),
        )

        is_new_word = run_starts(current)
        bigram_idx = segment_ids(bigram_bounds)
        return [
            *TrieLevel.encode(
                np.zeros(is_new_word.sum(), np.int64), current[is_new_word]
            ),
            *TrieLevel.encode(
                np.cumsum(is_new_word) - 1, prev, np.log10(probs), np.log10(backoff)
            ),
            *TrieLevel.encode(
                bigram_idx,
                prev2.astype(np.int64),
                np.log10(counts / prior[bigram_idx] + probs[bigram_idx]),
            ),
        ]

    def _route_trigrams(self, tokens: TokenizedSlice) -> Columns:
        """Partition a slice's trigrams into one query block per shard, with its document ids and their token counts."""
        bigrams, prev2 = _extract_trigrams(tokens)
        shard_ids = self._shard_of(bigrams)
        order = np.argsort(shard_ids, kind="stable")
        shard_ids = shard_ids[order]
        doc_idx = segment_ids(tokens.bounds)[order]
        doc_bounds = run_bounds(shard_ids, doc_idx)
        shard_bounds = run_bounds(shard_ids[doc_bounds[:-1]])
        num_blocks = len(shard_bounds) - 1
        unigrams = pa.StructArray.from_arrays(
            self.vocabulary.score_tokens(tokens), list(UNIGRAM_COLUMNS)
        )
        return (
            *_serialize_blocks(shard_ids, bigrams[order], prev2[order]),
            pa.repeat(tokens.doc_ids[0], num_blocks),
            to_list_array(tokens.doc_ids.take(doc_idx[doc_bounds[:-1]]), shard_bounds),
            to_list_array(unigrams, np.append(0, np.full(num_blocks, len(unigrams)))),
            to_list_array(np.diff(doc_bounds), shard_bounds),
        )

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (shard,), shard_batches in groupby(
            split_batches_by_key(batches, "shard"), itemgetter(0)
        ):
            arrays = map_arrays(self.vocabulary.folder, f"trigrams-{shard}")
            levels = (
                (TrieLevel(arrays[:2]), TrieLevel(arrays[2:6]), TrieLevel(arrays[6:]))
                if arrays
                else None
            )
            for chunk in (
                chunk for _, batch in shard_batches for chunk in _batch_blocks(batch)
            ):
                scores = self._token_scores(levels, *_deserialize_blocks(chunk, 3))
                sums = segment_sums(
                    scores, segment_bounds(chunk["tokens"].flatten().to_numpy())
                )
                doc_bounds = segment_bounds(chunk["doc_ids"].value_lengths().to_numpy())
                units = to_list_array(
                    np.rint(sums / _SCORE_UNIT).astype(np.int64), doc_bounds
                )
                yield chunk["slice"], chunk["doc_ids"], chunk["unigrams"], units

    def _token_scores(
        self,
        levels: tuple[TrieLevel, ...] | None,
        current: np.ndarray,
        prev: np.ndarray,
        prev2: np.ndarray,
    ) -> np.ndarray:
        """Return each token's contribution to its text's score.

        The backoff weight of a text's initial context is applied at its end token.
        """
        bigrams = _pack_bigram(current, prev)
        order = np.argsort(bigrams)
        bounds = run_bounds(bigrams[order])
        current, prev = (
            ids[order[bounds[:-1]]].astype(np.int64) for ids in (current, prev)
        )
        bigram_idx = segment_ids(bounds)

        num_docs = self.vocabulary.count(self.vocabulary.end_id)
        log_backoff = (current == self.vocabulary.end_id) * -np.log10(
            1 + num_docs / self._prior(num_docs)
        )
        log_probs = np.log10(self._bigram_chance(current, prev, 0)[0])
        if levels:
            unigram_level, bigram_level, trigram_level = levels
            is_new_word = run_starts(current)
            parents = unigram_level.find(
                np.zeros(is_new_word.sum(), np.int64), current[is_new_word]
            )
            nodes = bigram_level.find(parents[np.cumsum(is_new_word) - 1], prev)
            log_backoff += bigram_level.value(1, nodes, 0.0)
            log_probs = bigram_level.value(0, nodes, log_probs)
            log_probs = trigram_level.value(
                0,
                trigram_level.find(nodes[bigram_idx], prev2[order]),
                log_probs[bigram_idx],
            )
        else:
            log_probs = log_probs[bigram_idx]
        scores = np.empty(len(order))
        scores[order] = log_probs + log_backoff[bigram_idx]
        return scores

    def _bigram_chance(
        self, current: np.ndarray, prev: np.ndarray, counts: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the smoothed ``P(current | prev)`` for bigrams seen ``counts`` times, and the prior used."""
        context_counts = self.vocabulary.count(prev)
        prior = self._prior(context_counts)
        return (
            counts + prior * self.vocabulary.probability(self.vocabulary.count(current))
        ) / (context_counts + prior), prior

    def _prior(self, counts: np.ndarray) -> np.ndarray:
        return self.strength * np.sqrt(counts + 1)


def _aggregate_document_scores(answers: DataFrame) -> DataFrame:
    """Sum the partial scores in ``answers`` into one ``score`` per document.

    Partitioning by slice lets each task pre-aggregate, leaving few rows for the final ``groupBy``.
    """
    answers = (
        answers.drop("unigrams").repartition("slice").sortWithinPartitions("slice")
    )
    sums = map_partitions(answers, _sum_partial_scores, "doc_id long, units long")
    return sums.groupBy("doc_id").agg((F.sum("units") * _SCORE_UNIT).alias("score"))


def _sum_partial_scores(answers: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in answers:
        partials = pa.table(
            {name: batch[name].flatten() for name in ("doc_ids", "units")}
        )
        sums = partials.group_by("doc_ids", use_threads=False).aggregate(
            [("units", "sum")]
        )
        yield sums["doc_ids"].to_numpy(), sums["units_sum"].to_numpy()


def _extract_trigrams(tokens: TokenizedSlice) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed bigram ending at each token and the id of the token two positions back.

    Each text is treated as left-padded with two end tokens.
    """
    ids = tokens.ids[tokens.kinds]
    prev, prev2 = np.roll(ids, 1), np.roll(ids, 2)
    prev2[tokens.bounds[:-1]] = ids[-1]
    return _pack_bigram(ids, prev), prev2


def _pack_bigram(current: np.ndarray, prev: np.ndarray) -> np.ndarray:
    return current.astype(np.uint64) << _ID_BITS | prev.astype(np.uint64)


def _serialize_blocks(
    shard_ids: np.ndarray, bigrams: np.ndarray, *extra_columns: np.ndarray
) -> Columns:
    """Serialize rows into one compressed block per shard, returning the shard ids, row counts and blocks.

    One Spark row per n-gram would dominate the job's cost. Blocks store 32-bit columns as byte planes,
    which compress well because frequent tokens have small ids.
    """
    table = np.stack(
        [
            column.astype("<u4")
            for column in (bigrams >> _ID_BITS, bigrams, *extra_columns)
        ],
        axis=1,
    ).view(np.uint8)
    bounds = run_bounds(shard_ids)
    codec = pa.Codec("zstd", 1)
    blocks = [
        codec.compress(table[start:stop].T.copy(), asbytes=True)
        for start, stop in pairwise(bounds)
    ]
    return shard_ids[bounds[:-1]], np.diff(bounds), blocks


def _deserialize_blocks(batch: pa.RecordBatch, num_columns: int) -> np.ndarray:
    """Decode blocks produced by ``_serialize_blocks`` and concatenate their columns."""
    codec, width = pa.Codec("zstd"), 4 * num_columns
    blocks = zip(batch["block"].to_pylist(), batch["size"].to_pylist())
    planes = [
        np.ndarray((width, size), np.uint8, codec.decompress(block, size * width))
        for block, size in blocks
    ]
    return np.concatenate(planes, axis=1).T.copy().view("<u4").T


def _batch_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch of blocks into chunks with a bounded number of n-grams."""
    for start, stop in pairwise(
        run_bounds(segment_bounds(batch["size"].to_numpy())[:-1] // _TOKENS_PER_BATCH)
    ):
        yield batch.slice(start, stop - start)


def _merge_trigram_counts(chunks: Iterable[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Sum counts by trigram, in trigram order. Merging incrementally keeps memory usage close to the result size."""
    buffered, merge_threshold = [], 16 * _TOKENS_PER_BATCH
    for chunk in chunks:
        buffered.append(chunk)
        if sum(len(columns[0]) for columns in buffered) > merge_threshold:
            buffered = [_sum_trigram_counts(buffered)]
            merge_threshold = max(merge_threshold, 2 * len(buffered[0][0]))
    return _sum_trigram_counts(buffered)


def _sum_trigram_counts(chunks: list) -> tuple[np.ndarray, ...]:
    current, prev, prev2, counts = (np.concatenate(column) for column in zip(*chunks))
    trigrams = (
        np.unique(_pack_bigram(current, prev), return_inverse=True)[1] << _ID_BITS
        | prev2
    )
    order = np.argsort(trigrams, kind="stable")
    bounds = run_bounds(trigrams[order])
    first_idx = order[bounds[:-1]]
    return (
        current[first_idx],
        prev[first_idx],
        prev2[first_idx],
        segment_sums(counts[order].astype(np.int64), bounds),
    )
