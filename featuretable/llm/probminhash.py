"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

Implements ProbMinHash1 from Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the (probability)
Jaccard similarity", 2020. With equal weights, the similarity reduces to the standard Jaccard index.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from featuretable.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_chunks,
    count_per_row,
    mix64,
    sizes_to_offsets,
    sizes_to_row_indices,
    run_length_encode,
)
from featuretable.llm.words import Words, span_hashes


class Shingles(NamedTuple):
    """Shingle hashes for a batch of texts, sorted within each text and including duplicates, with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "Shingles":
        """Hash each n-gram of ``size`` normalized words. A shorter text is one shingle: its words, or its bytes if none."""
        words = Words.normalized(texts)
        ngram_counts = np.maximum(words.counts - size + 1, 0)
        offsets = sizes_to_offsets(np.maximum(ngram_counts, 1))
        hashes = np.insert(
            words.gram_hashes(size)[words.begins_gram(size)],
            sizes_to_offsets(ngram_counts)[:-1][ngram_counts == 0],
            0,
        )
        for word_count in np.unique(words.counts[ngram_counts == 0]):
            short_idx = np.flatnonzero(words.counts == word_count)
            bounds = words.text_offsets
            if word_count:
                hashes[offsets[short_idx]] = words.gram_hashes(word_count)[
                    words.offsets[short_idx]
                ]
            else:
                hashes[offsets[short_idx]] = span_hashes(
                    words.data, bounds[short_idx], bounds[short_idx + 1]
                )
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        return cls(hashes, offsets)

    def weighted(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text index, hash and weight of each text's distinct shingles, in chunks."""
        is_boundary = np.ones(len(self.hashes) + 1, bool)
        is_boundary[1:-1] = self.hashes[1:] != self.hashes[:-1]
        is_boundary[self.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        for chunk in iter_chunks(len(bounds) - 1):
            starts, ends = bounds[chunk], bounds[1:][chunk]
            yield sizes_to_row_indices(
                count_per_row(starts, self.offsets)
            ), self.hashes[starts], compute_shingle_weights(ends - starts)


def compute_shingle_weights(occurrences: np.ndarray) -> np.ndarray:
    """Return sublinear term-frequency weights, so that a heavily repeated line does not dominate a text."""
    return 1 + np.log(occurrences)


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Return one signature per text. Two signatures match in a register with probability equal to the texts' similarity.

    Each shingle seeds a Poisson process whose rate is its weight, and each arrival is assigned to a random register. A
    register stores the shingle that arrives first. A shingle stops drawing once its arrival time exceeds that of every
    register of its text, so most shingles of a long text stop after one arrival.
    """
    min_times = np.full((len(shingles.offsets) - 1) * num_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    for text_idx, hashes, weights in shingles.weighted():
        last_times = np.zeros(len(hashes))
        num_arrivals = 0
        while len(hashes):
            # Draw more arrivals per iteration as the number of active shingles shrinks.
            num_draws = min(max(len(min_times) // len(hashes), 1), num_registers)
            random_bits = mix64(
                hashes
                + GOLDEN_RATIO_64
                * np.arange(
                    num_arrivals + 1, num_arrivals + num_draws + 1, dtype=np.uint64
                )[:, None]
            )
            intervals = -np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32)
            times = last_times + np.cumsum(intervals, axis=0) / weights
            register_idx = text_idx * num_registers + (
                (random_bits & 0xFFFFFFFF) * num_registers >> 32
            ).view(np.int64)
            np.minimum.at(min_times, register_idx.ravel(), times.ravel())
            min_idx = np.flatnonzero(times == min_times[register_idx])
            signatures[register_idx.ravel()[min_idx]] = hashes[min_idx % len(hashes)]
            active = np.flatnonzero(
                times[-1] < min_times.reshape(-1, num_registers).max(axis=1)[text_idx]
            )
            text_idx = text_idx[active]
            hashes = hashes[active]
            weights = weights[active]
            last_times = times[-1, active]
            num_arrivals += num_draws
    return signatures.reshape(-1, num_registers)


def compute_band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band of each signature, seeded with the band index so that bands hash differently."""
    hashes = np.arange(num_bands, dtype=np.uint64)
    for registers in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        hashes = mix64(hashes * GOLDEN_RATIO_64 + registers)
    return hashes


def probability_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the exact probability Jaccard similarity of two sorted arrays of shingle hashes.

    With weights x and y, this is the sum over the shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i).
    """
    (left, left_counts), (right, right_counts) = run_length_encode(
        left
    ), run_length_encode(right)
    right_idx = np.searchsorted(right, left)
    is_shared = right.take(right_idx, mode="clip") == left
    left_weights = compute_shingle_weights(left_counts)
    right_weights = compute_shingle_weights(right_counts)
    x = left_weights[is_shared]
    y = right_weights[right_idx[is_shared]]
    # When sorted by x / y, the maximum is the y term up to shingle i and the x term after it.
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    x_suffix_sum = left_weights.sum() - x.cumsum()
    y_prefix_sum = right_weights.sum() - y.sum() + y.cumsum()
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())
