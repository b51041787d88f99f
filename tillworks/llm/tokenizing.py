"""Batch tokenization inside a Spark task."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from tillworks.llm.arrays import segment_bounds, positions_in_segments
from tillworks.llm.words import Words

_CACHE_SLOTS = 1 << 22
_START_BITS = 24
_STRINGS_PER_CALL = 512
_PROBE_TEXT = b" Two  words,\tthen\nit's 12 more.\r\n"


class TextEncoder:
    """Tokenizer wrapper that encodes each distinct word once, provided whitespace only separates tokens.

    Most words in a corpus are repeats, so a fixed-size cache (64 to 96 MB when full) avoids most
    of the BPE merge work. Words are identified by 62 bits of a hash. If the token ids depend on
    whitespace, the encoder falls back to tokenizing full texts.
    """

    def __init__(
        self,
        definition: str,
        cache_slots: int = _CACHE_SLOTS,
        id_buffer_size: int = 1 << _START_BITS,
    ):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = np.array_equal(
            self._encode_each([_PROBE_TEXT])[0],
            self._encode_each(_PROBE_TEXT.split())[0],
        )
        # The low bits of a word's hash select its slot. The slot stores the high bits and an offset
        # into ``_ids``, which holds the word's token count followed by its token ids.
        self._slots = np.zeros(cache_slots, np.uint64)
        self._ids = np.empty(
            id_buffer_size,
            np.min_scalar_type(max(self._tokenizer.get_vocab().values())),
        )
        self._used = 0

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and the per-text bounds."""
        if not self._by_word:
            return self._encode_each(texts)
        words = Words.of(texts, lower=False)
        codes, hashes = pd.factorize(words.hashes())
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        ids, starts, counts = self._encode_distinct(words, word_indices, hashes)
        bounds = segment_bounds(counts[codes])
        gather_indices = np.repeat(
            starts[codes] - bounds[:-1], np.diff(bounds)
        ) + np.arange(bounds[-1])
        return ids[gather_indices], bounds[words.bounds]

    def _encode_distinct(
        self, words: Words, word_indices: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the token ids of the words at ``word_indices``, with each word's start offset and token count."""
        slots = self._slots[hashes % len(self._slots)]
        is_cached = (slots ^ hashes) >> _START_BITS == 0
        cached_starts = (slots[is_cached] % (1 << _START_BITS)).view(np.int64)
        cache_misses = word_indices[~is_cached]
        cached_counts = self._ids[cached_starts].astype(np.int64)
        cached_ids = self._ids[
            np.repeat(cached_starts + 1, cached_counts)
            + positions_in_segments(cached_counts)
        ]

        data = words.data.tobytes()
        spans = zip(
            words.starts[cache_misses].tolist(), words.lengths[cache_misses].tolist()
        )
        new_ids, new_bounds = self._encode_each(
            [data[start : start + length] for start, length in spans]
        )
        self._remember(hashes[~is_cached], new_ids, new_bounds)

        starts, counts = np.empty((2, len(hashes)), np.int64)
        starts[is_cached], counts[is_cached] = (
            segment_bounds(cached_counts)[:-1],
            cached_counts,
        )
        starts[~is_cached], counts[~is_cached] = len(cached_ids) + new_bounds[
            :-1
        ], np.diff(new_bounds)
        return np.concatenate((cached_ids, new_ids)), starts, counts

    def _remember(
        self, hashes: np.ndarray, ids: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Cache the words, evicting any entries in their slots. If they do not fit, clear the cache instead."""
        counts = np.diff(bounds)
        if self._used + len(counts) + len(ids) > len(self._ids):
            self._slots[:], self._used = 0, 0
        elif counts.max(initial=0) <= np.iinfo(self._ids.dtype).max:
            starts = self._used + bounds[:-1] + np.arange(len(counts))
            self._slots[hashes % len(self._slots)] = (
                hashes >> _START_BITS << _START_BITS | starts.view(np.uint64)
            )
            entries = np.insert(ids, bounds[:-1], counts)
            self._ids[self._used : self._used + len(entries)] = entries
            self._used += len(entries)

    def _encode_each(self, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            decoded = [
                string.decode(errors="replace")
                for string in strings[start : start + _STRINGS_PER_CALL]
            ]
            ids += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    decoded, add_special_tokens=False
                )
            ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), segment_bounds(
            [len(token_ids) for token_ids in ids]
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder:
    """Return this Python worker's cached encoder. It defaults to one thread, as Spark gives each task one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)
