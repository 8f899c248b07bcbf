"""Bit-sliced position index for finding strings at edit distance 1 from a query, 64 strings at a time.

For each position and character, a bitset marks the strings with that character at that position. A query is scanned
one character at a time while tracking three bitsets: exact matches so far, matches with one substitution, and matches
with one insertion, which are looked up at the next position.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featuretable.llm.arrays import (
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    unpack,
)

_ONE, _ALL = np.uint64(1), ~np.uint64(0)


def _low_bit_masks(counts: np.ndarray) -> np.ndarray:
    """Return 64-bit masks with the lowest ``counts`` bits set, clamping each count to [0, 64]."""
    return np.where(
        counts >= 64, _ALL, (_ONE << counts.clip(0, 63).astype(np.uint64)) - _ONE
    )


def _find_set_bits(machine_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit offset of every set bit."""
    nonzero_idx = np.flatnonzero(machine_words)
    bits = np.flatnonzero(
        np.unpackbits(
            machine_words[nonzero_idx].astype("<u8").view(np.uint8), bitorder="little"
        )
    )
    return nonzero_idx[bits >> 6], bits & 63


class PositionIndex:
    """Index over strings of ``width`` or ``width + 1`` code points."""

    def __init__(self, strings: pa.Array, width: int):
        code_points = np.frombuffer(
            unpack(strings)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        alphabet, char_ids = np.unique(code_points, return_inverse=True)
        lengths = pc.utf8_length(strings).to_numpy().astype(np.int64)
        self.width = width
        self.is_longer = lengths > width
        self._end_mark = len(alphabet)
        self._letters = np.full((width + 1, len(strings)), self._end_mark, np.int32)
        self._letters[concat_ranges(0, lengths), sizes_to_row_indices(lengths)] = (
            char_ids
        )
        self._string_numbers = np.arange(len(strings))
        self._bits = _ONE << (self._string_numbers & 63).astype(np.uint64)

    def bitsets(self, position: int) -> np.ndarray:
        """Return one bitset per character, marking the strings that have it at ``position``. The last row marks padding."""
        bitsets = np.zeros(
            (self._end_mark + 1, (len(self._bits) + 63) // 64), np.uint64
        )
        np.add.at(
            bitsets, (self._letters[position], self._string_numbers >> 6), self._bits
        )
        return bitsets

    def near_pairs(
        self, block_sizes: np.ndarray, allow_append: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find pairs within each block where one substitution or insertion turns a string of ``width`` into the other.

        Blocks are runs of consecutive strings. A pair whose second string only appends a character to the first is
        included only in blocks where ``allow_append`` is set. Returns each pair once, as two arrays of string indices.
        """
        queries = np.flatnonzero(~self.is_longer)
        blocks = sizes_to_row_indices(block_sizes)[queries]
        bounds = sizes_to_offsets(block_sizes)
        first_words = bounds[blocks] >> 6
        word_counts = ((bounds[blocks + 1] + 63) >> 6) - first_words
        # Vectorize across all queries, with one state entry per query and 64-bit word that its block overlaps.
        query_idx = np.repeat(queries, word_counts)
        block_idx = np.repeat(blocks, word_counts)
        word_idx = concat_ranges(first_words, word_counts)
        exact = _low_bit_masks(bounds[block_idx + 1] - 64 * word_idx) & ~_low_bit_masks(
            bounds[block_idx] - 64 * word_idx
        )
        substituted = np.zeros_like(exact)
        inserted = np.zeros_like(exact)

        next_bitsets = self.bitsets(0)
        for position in range(self.width):
            current_bitsets = next_bitsets
            next_bitsets = self.bitsets(position + 1)
            flat_idx = (
                self._letters[position, query_idx] * np.int64(current_bitsets.shape[1])
                + word_idx
            )
            matches = current_bitsets.take(flat_idx)
            shifted_matches = next_bitsets.take(flat_idx)
            substituted = substituted & matches | exact & ~matches
            inserted = (inserted | exact) & shifted_matches
            exact &= matches

        same_length = next_bitsets[self._end_mark, word_idx]
        insertion_matches = np.where(
            allow_append[block_idx], inserted | exact, inserted & ~exact
        )
        state_idx, bit_offsets = _find_set_bits(
            substituted & same_length | insertion_matches & ~same_length
        )
        left = query_idx[state_idx]
        right = 64 * word_idx[state_idx] + bit_offsets
        is_canonical = self.is_longer[right] | (left < right)
        return left[is_canonical], right[is_canonical]
