"""A wavelet matrix of token ids ("The wavelet matrix", Information Systems 47, 2015).

The first bit-plane holds the most significant bit of every token's code. The tokens are then stably partitioned by
that bit, zeros before ones, and the next plane holds their next bit. Rank and select queries map positions between
planes, so a token can be read, counted or located without decoding the whole sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Reorder tokens in chunks of this size so that the intermediate index arrays stay in the CPU cache.
_RUN_TOKENS = 2**14


class BitPlane:
    """A bit vector with constant-time rank, using absolute counts per 256-bit block and relative counts per word."""

    def __init__(self, words: np.ndarray, size: int):
        self.words, self.size = words, size
        popcounts = np.bitwise_count(words)
        prefix_counts = np.cumsum(popcounts, dtype=np.uint32) - popcounts
        self._before_block = prefix_counts[::4].copy()
        self._in_block = (
            prefix_counts - np.repeat(self._before_block, 4)[: len(words)]
        ).astype(np.uint8)
        self.zeros = size - int(popcounts.sum())

    @staticmethod
    def words_for(size: int) -> int:
        """Return the number of 64-bit words needed for ``size`` bits plus the one-past-the-end position."""
        return size // 64 + 1

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = (
            np.packbits(bits, bitorder="little")
            .tobytes()
            .ljust(8 * cls.words_for(len(bits)), b"\0")
        )
        return cls(np.frombuffer(packed, "<u8"), len(bits))

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            self.words.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, bit: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        index = positions >> 6
        low_bits = self.words[index] & (
            (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        )
        n_ones = (
            self._before_block[index >> 2].astype(np.int64)
            + self._in_block[index]
            + np.bitwise_count(low_bits)
        )
        return np.where(bit, n_ones, positions - n_ones)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Find the position of the occurrence of ``bit`` with each zero-based rank, using binary search."""
        positions = np.zeros_like(ranks)
        for power in reversed(range(self.size.bit_length())):
            candidates = np.minimum(positions + 2**power, self.size)
            positions = np.where(
                self.rank(bit, candidates) <= ranks, candidates, positions
            )
        return positions

    def descend(self, bit: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Map positions that hold ``bit`` to their positions in the next plane."""
        return self.rank(bit, positions) + self.zeros * bit

    def reordered(self, codes: np.ndarray) -> np.ndarray:
        """Permute ``codes`` from this plane's order into the next plane's order."""
        next_codes = np.empty_like(codes)
        for chunk, source_indices, target_slice in self._moves():
            next_codes[target_slice] = codes[chunk].take(source_indices)
        return next_codes

    def restored(self, next_codes: np.ndarray) -> np.ndarray:
        """Invert the permutation applied by :meth:`reordered`."""
        codes = np.empty_like(next_codes)
        for chunk, source_indices, target_slice in self._moves():
            codes[chunk][source_indices] = next_codes[target_slice]
        return codes

    def _moves(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield (chunk, indices within it, target slice in the next plane) for each chunk's zeros, then its ones."""
        bits, write_offsets = self.bits(), [0, self.zeros]
        for start in range(0, self.size, _RUN_TOKENS):
            chunk = slice(start, start + _RUN_TOKENS)
            for bit, (source_indices,) in enumerate(
                [(~bits[chunk]).nonzero(), bits[chunk].nonzero()]
            ):
                yield chunk, source_indices, slice(
                    write_offsets[bit], write_offsets[bit] + len(source_indices)
                )
                write_offsets[bit] += len(source_indices)


class WaveletMatrix:
    """A sequence of fewer than 2^32 token ids. ``symbols`` maps each code to its token id."""

    def __init__(self, symbols: np.ndarray, planes: list[BitPlane]):
        self.symbols, self.planes = symbols, planes

    @staticmethod
    def planes_for(symbols: int) -> int:
        return max(symbols - 1, 1).bit_length()

    @classmethod
    def of(cls, token_ids: np.ndarray) -> WaveletMatrix:
        """Build a matrix, assigning codes to token ids in descending order of frequency.

        This way unused ids add no planes, and the high-order planes compress well.
        """
        counts = np.bincount(token_ids)
        symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype(
            "<u4"
        )
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(symbols)))
        id_to_code[symbols] = np.arange(len(symbols))
        codes, planes = id_to_code[token_ids], []
        for level in reversed(range(cls.planes_for(len(symbols)))):
            planes.append(BitPlane.of(codes & (1 << level) != 0))
            if level:
                codes = planes[-1].reordered(codes)
        return cls(symbols, planes)

    def __len__(self) -> int:
        return self.planes[0].size

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros_like(positions)
        for plane in self.planes:
            bits = plane.get(positions)
            codes = 2 * codes + bits
            positions = plane.descend(bits, positions)
        return self.symbols[codes]

    def count(self, token_id: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token_id`` in ``[start, end)``."""
        low, high = self._bottom_range(
            token_id, start, len(self) if end is None else end
        )
        return int(high - low)

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return all positions of ``token_id`` in ascending order."""
        positions = np.arange(*self._bottom_range(token_id, 0, len(self)))
        for plane, bit in reversed(self._path(token_id)):
            positions = plane.select(bit, positions - plane.zeros * bit)
        return positions

    def to_array(self) -> np.ndarray:
        """Decode all token ids by inverting the permutations from the last plane to the first."""
        codes = self.planes[-1].bits().astype(np.min_scalar_type(len(self.symbols)))
        for level, plane in enumerate(reversed(self.planes[:-1]), start=1):
            codes[plane.zeros :] |= 1 << level
            codes = plane.restored(codes)
        return self.symbols[codes]

    def _path(self, token_id: int) -> list[tuple[BitPlane, bool]]:
        """Return the (plane, bit) pairs of the token's code, or an empty list if the token does not occur."""
        codes = np.flatnonzero(self.symbols == token_id).tolist()
        last = len(self.planes) - 1
        return [
            (plane, bool(code >> (last - depth) & 1))
            for code in codes
            for depth, plane in enumerate(self.planes)
        ]

    def _bottom_range(self, token_id: int, start: int, end: int) -> np.ndarray:
        path = self._path(token_id)
        bounds = np.array([start, end if path else start])
        for plane, bit in path:
            bounds = plane.descend(bit, bounds)
        return bounds
