"""Vectorised word splitting for Arrow string arrays, without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Translation tables for UTF-8 bytes, applied before splitting on whitespace. Non-ASCII characters are unchanged.
IDENTITY_TRANSLATION = bytes(range(256))
LOWER_CASE = IDENTITY_TRANSLATION.lower()
LETTERS_AND_DIGITS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in LOWER_CASE
)
LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in LOWER_CASE
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.codes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across processes."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]


def raw_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts, and their start offsets plus the final end offset."""
    large_strings = texts.cast(pa.large_string())
    _, offsets, data = large_strings.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_strings) + 1, 8 * large_strings.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_words(texts: pa.Array, translation: bytes = IDENTITY_TRANSLATION) -> Words:
    data, offsets = raw_bytes(texts)
    buffers = pa.py_buffer(offsets), pa.py_buffer(data.translate(translation))
    tokens = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(len(texts), *buffers)
    )
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(pa.array(is_word)).dictionary_encode()
    ends = tokens.offsets.to_numpy()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        ends - np.searchsorted(np.flatnonzero(~is_word), ends),
    )


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each pair of 64-bit hashes into one order-sensitive hash, using the SplitMix64 constants."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    return mixed


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values[offsets[i]:offsets[i + 1]]`` for each ``i``. The offsets must cover all values."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def distinct_per_text(
    text_indices: np.ndarray, values: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate 32-bit values within each text. Return the flattened values and per-text offsets."""
    keys = np.sort(text_indices.astype(np.int64) << 32 | values.astype(np.int64))
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys & 0xFFFFFFFF, np.searchsorted(keys, np.arange(n_texts + 1) << 32)
