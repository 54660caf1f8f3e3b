"""b-bit MinHash signatures of word shingles (Li and König, "b-Bit Minwise Hashing", 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from moraine.llm.words import LOWER_CASE, combine, split_words, segment_sums


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and signature operations for near-duplicate detection.

    Two texts are near-duplicates if their shingle sets have a Jaccard similarity of at least ``percent``. A shingle is
    ``shingle_words`` consecutive words with ASCII letters lowercased; a shorter text forms a single shingle. The LSH
    band size and the estimated similarity cutoff are chosen so that each has a false negative probability below
    ``miss_chance`` for a pair exactly at the threshold.
    """

    percent: int = 80
    shingle_words: int = 5
    minima: int = 192
    bits: int = 2
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and self.minima > 0
            and self.minima % 64 == 0
            and 1 <= self.bits <= 8
        ):
            raise ValueError(
                "percent must be from 1 to 100, minima a multiple of 64, and bits from 1 to 8"
            )

    @property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that ``miss_chance`` allows, which minimises false positives."""
        miss_probs = {
            rows: (1 - (self.percent / 100) ** rows) ** (self.minima // rows)
            for rows in range(1, self.minima + 1)
        }
        return max(
            (
                rows
                for rows, miss_prob in miss_probs.items()
                if miss_prob < self.miss_chance
            ),
            default=1,
        )

    @property
    def least_estimate(self) -> float:
        """The estimated similarity a pair must exceed to qualify for exact comparison."""
        p_collision = 0.5**self.bits
        p_match = p_collision + (1 - p_collision) * self.percent / 100
        n_hashes = self.minima
        pmf = [
            math.comb(n_hashes, k) * p_match**k * (1 - p_match) ** (n_hashes - k)
            for k in range(n_hashes + 1)
        ]
        min_matches = np.searchsorted(np.cumsum(pmf), self.miss_chance)
        return ((min_matches - 0.5) / n_hashes - p_collision) / (1 - p_collision)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets."""
        words = split_words(texts, LOWER_CASE)
        hashes = words.hashes()
        remaining = words.remaining()
        shingles = hashes
        for shift in range(1, self.shingle_words):
            shingles = combine(shingles, np.roll(hashes, -shift) * (remaining > shift))
        is_start = remaining >= np.repeat(
            np.minimum(words.counts, self.shingle_words), words.counts
        )
        shingles = shingles[is_start]
        offsets = np.r_[0, np.cumsum(segment_sums(is_start, words.bounds))]
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[offsets < len(shingles)]] = True
        return shingles[is_first], np.r_[0, np.cumsum(segment_sums(is_first, offsets))]

    def minima_of(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of MinHash values per set, rehashed so that their low bits are uniformly distributed."""
        seeds = combine(np.arange(1, self.minima + 1, dtype=np.uint64), np.uint64(0))
        values = shingles.astype(np.uint32)
        non_empty = np.diff(offsets) > 0
        min_hashes = np.zeros((len(non_empty), self.minima), np.uint64)
        permuted = np.empty_like(values)
        starts = offsets[:-1][non_empty]
        for hash_idx, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            min_hashes[non_empty, hash_idx] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return combine(min_hashes, seeds)

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Compute one row of LSH bucket keys per set. Sets share a key if all MinHash values in that band match."""
        rows = self.band_rows
        bands = min_hashes[:, : self.minima // rows * rows].reshape(
            len(min_hashes), -1, rows
        )
        return np.bitwise_xor.reduce(bands, axis=2).view(np.int64)

    def pack(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into 64-bit words, indexed by set, bit plane and word."""
        bit_planes = (
            min_hashes.astype(np.uint8)[:, None, :]
            >> np.arange(self.bits, dtype=np.uint8)[:, None]
        ) & 1
        return np.packbits(bit_planes, axis=2).view(np.uint64)

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate a packed signature's Jaccard similarity to each candidate, correcting for b-bit collisions."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(candidates ^ signature, axis=1)
        ).sum(axis=1)
        return 1 - mismatches / (self.minima * (1 - 0.5**self.bits))

    def are_linked(
        self, shingles: np.ndarray, candidates: list[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of candidates whose exact Jaccard similarity to a non-empty shingle set meets the threshold."""
        sizes = np.array([len(candidate) for candidate in candidates])
        flattened = np.concatenate(candidates)
        is_shared = (
            shingles.take(shingles.searchsorted(flattened), mode="clip") == flattened
        )
        intersection_sizes = np.add.reduceat(
            is_shared, sizes.cumsum() - sizes, dtype=np.int64
        )
        return 100 * intersection_sizes >= self.percent * (
            len(shingles) + sizes - intersection_sizes
        )
