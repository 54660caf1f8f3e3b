"""Encode texts as token ids with ``tokenizers``, caching ids per word when doing so cannot change the result."""

from __future__ import annotations

from array import array
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer, pre_tokenizers

from moraine.llm.words import combine, concat_ranges, raw_bytes, segment_sums

# Each encoder caches words shorter than SLOT_BYTES with at most SLOT_IDS tokens in a 30 MB table. The cache is kept
# small because it stays in memory in each Python worker, and workers are reused by later jobs.
CACHE_SLOTS = 2**19
SLOT_BYTES = 24
SLOT_IDS = 8

# Batch size for uncached words. The overhead of a tokenizer call is roughly the cost of encoding one word.
WORDS_PER_CALL = 256


class TextEncoder:
    """Produces the same token ids as running the tokenizer on each full text, without adding special tokens.

    With byte-level BPE, only uncached words are sent to the tokenizer. The cache is direct-mapped: a word's hash
    selects its slot, evicting any previous entry. Each slot stores the word itself, so a collision causes a cache miss
    but never an incorrect id.
    """

    def __init__(self, tokenizer: Tokenizer, slots: int = CACHE_SLOTS):
        self._tokenizer = tokenizer
        self._token_bytes = (
            _token_bytes(tokenizer) if _supports_word_caching(tokenizer) else None
        )
        self._keys = np.zeros((slots, SLOT_BYTES // 8), np.uint64)
        self._ids = np.zeros((slots, SLOT_IDS), np.uint32)
        self._counts = np.zeros(slots, np.uint8)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return their concatenated token ids and per-text token counts."""
        if self._token_bytes is None:
            return self._encode_each(texts.to_pylist())
        words, text_offsets = _split_before_whitespace(texts)
        ids, starts, counts = self._look_up(words.dictionary)
        codes = words.indices.to_numpy()
        lengths = counts.take(codes)
        return ids.take(concat_ranges(starts.take(codes), lengths)), segment_sums(
            lengths, text_offsets
        )

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer and each distinct word's offset and token count, encoding and caching misses."""
        keys, fits_slot = _build_cache_keys(words)
        slots = (reduce(combine, keys.T) % np.uint64(len(self._counts))).astype(
            np.int64
        )
        misses = np.flatnonzero(
            reduce(np.bitwise_or, (self._keys.take(slots, axis=0) ^ keys).T)
        )
        new_ids, new_counts, order = self._encode_words(words.take(misses))
        misses = misses[order]

        ids = np.concatenate([self._ids.take(slots, axis=0).ravel(), new_ids])
        starts = SLOT_IDS * np.arange(len(words))
        counts = self._counts.take(slots).astype(np.int64)
        starts[misses], counts[misses] = (
            SLOT_IDS * len(words) + np.cumsum(new_counts) - new_counts,
            new_counts,
        )

        cacheable = misses[fits_slot[misses] & (new_counts <= SLOT_IDS)]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_indices]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[to_cache],
            counts[to_cache],
        )
        self._ids[target_slots] = ids.take(
            starts[to_cache, None] + np.arange(SLOT_IDS), mode="clip"
        )
        return ids, starts, counts

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids, per-word token counts and the order in which the words were encoded.

        Words whose token boundaries survive concatenation are encoded in batches, and the resulting ids are split
        back into words by byte length. All other words are encoded individually.
        """
        data, offsets = raw_bytes(words)
        byte_values = np.frombuffer(data, np.uint8)
        can_batch = _is_space_or_newline(
            byte_values[offsets[:-1]]
        ) & _follows_non_whitespace(byte_values, offsets[1:])
        unbatched_ids, unbatched_counts = self._encode_each(
            words.filter(~can_batch).to_pylist()
        )

        data, offsets = raw_bytes(words.filter(can_batch))
        batch_offsets = [*offsets[::WORDS_PER_CALL], len(data)]
        ids, _ = self._encode_each(
            [data[start:end].decode() for start, end in pairwise(batch_offsets)]
        )
        counts = np.diff(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, side="right")
        )
        return (
            np.r_[unbatched_ids, ids],
            np.r_[unbatched_counts, counts],
            np.argsort(can_batch, kind="stable"),
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call so the library does not spawn threads that compete with Spark tasks.
        encode = self._tokenizer.encode_batch_fast
        encoded = [
            array("I", encode([text], add_special_tokens=False)[0].ids)
            for text in texts
        ]
        return np.frombuffer(b"".join(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64, len(encoded)
        )


def _supports_word_caching(tokenizer: Tokenizer) -> bool:
    """Return whether tokens map directly to input bytes and never cross from non-whitespace into whitespace."""
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            getattr(model, name, 1)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and None not in map(model.token_to_id, splitter.alphabet())
        and not any(
            tok.lstrip or tok.rstrip or " " in tok.content or "\n" in tok.content
            for tok in added_tokens
        )
        and all(tok.content.isascii() for tok in added_tokens)
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token, indexed by id. Byte-level tokens have one character per byte."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths


def _split_before_whitespace(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split before each space or newline that follows non-whitespace, and return the words and per-text offsets."""
    data, offsets = raw_bytes(texts)
    byte_values = np.frombuffer(data, np.uint8)
    whitespace_positions = 1 + np.flatnonzero(_is_space_or_newline(byte_values[1:]))
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[whitespace_positions] = _follows_non_whitespace(
        byte_values, whitespace_positions
    )
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words.dictionary_encode(), np.searchsorted(word_offsets, offsets)


def _is_space_or_newline(byte_values: np.ndarray) -> np.ndarray:
    return (byte_values == 0x20) | (byte_values == 0x0A)


def _follows_non_whitespace(
    byte_values: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions whose preceding character is guaranteed not to be whitespace."""
    last, second_last, third_last = (
        byte_values.take(positions - lookback, mode="clip") for lookback in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three starting with E1, E2 or E3.
    return (
        (last > 0x20)
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )


def _build_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return cache keys (words padded to the slot width, length in the last byte) and a mask of the words that fit."""
    data, offsets = raw_bytes(words)
    sizes = np.minimum(np.diff(offsets), SLOT_BYTES)
    keys = sliding_window_view(
        np.frombuffer(data + bytes(SLOT_BYTES), np.uint8), SLOT_BYTES
    )[offsets[:-1]]
    keys *= np.tri(SLOT_BYTES + 1, SLOT_BYTES, -1, np.uint8).take(sizes, axis=0)
    keys[:, -1] = sizes
    return keys.view(np.uint64), sizes < SLOT_BYTES
