"""Vectorized tokenization and word hashing on the UTF-8 bytes of a batch of texts."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featuretable.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_chunks,
    mix64,
    sizes_to_offsets,
    sizes_to_row_indices,
    pack,
    concat_ranges,
    unpack,
)


def make_byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([code])) is not None for code in range(256)
    )


_NON_WHITESPACE_BYTES = make_byte_class(rb"[^\x20\x09-\x0D]")
_LOWERCASE_WORD_BYTES = make_byte_class(rb"[0-9a-z\x80-\xFF]")


def byte_class_mask(data: np.ndarray, byte_class: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a class built by :func:`make_byte_class`."""
    return np.frombuffer(data.tobytes().translate(byte_class), bool)


def _hash_spans(
    uint64_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans using ``uint64_view``, which holds the 8-byte block starting at each byte offset.

    Each hash is computed from a sum over the span's blocks, so a span can cross chunk boundaries.
    """
    offsets = sizes_to_offsets((lengths + 7) >> 3)
    sums = lengths.astype(np.uint64)
    for chunk in iter_chunks(offsets[-1]):
        bounds = offsets.clip(chunk.start, chunk.stop)
        block_counts = np.diff(bounds)
        byte_offsets = (
            np.arange(chunk.start, chunk.stop) - np.repeat(offsets[:-1], block_counts)
        ) << 3
        blocks = uint64_view[np.repeat(starts, block_counts) + byte_offsets]
        bytes_beyond_end = np.maximum(
            byte_offsets + 8 - np.repeat(lengths, block_counts), 0
        )
        blocks <<= (bytes_beyond_end << 3).view(np.uint64)
        prefix_sums = np.cumulative_sum(
            mix64(blocks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
            include_initial=True,
        )
        sums += np.diff(prefix_sums[bounds - chunk.start])
    return mix64(sums)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = np.empty(len(starts), np.uint64)
    for chunk in iter_chunks(len(starts)):
        hashes[chunk] = _hash_spans(
            uint64_view, starts[chunk], ends[chunk] - starts[chunk]
        )
    return hashes


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts: their concatenated bytes, the offset of each text and the span of each word."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, without normalization."""
        return cls._find(texts, _NON_WHITESPACE_BYTES)

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Tokenize for matching: lowercase A-Z, then extract runs of ASCII letters, digits and non-ASCII characters."""
        return cls._find(pc.ascii_lower(texts), _LOWERCASE_WORD_BYTES)

    @classmethod
    def _find(cls, texts: pa.Array, word_bytes: bytes) -> "Words":
        # Append a line break to each text so that words and lines cannot cross text boundaries.
        empty = pa.scalar("", texts.type)
        line_break = pa.scalar("\n", texts.type)
        data, offsets = unpack(pc.binary_join_element_wise(texts, empty, line_break))
        in_word = np.append(False, byte_class_mask(data, word_bytes))
        return cls(
            data,
            offsets,
            np.flatnonzero(in_word[1:] > in_word[:-1]),
            np.flatnonzero(in_word[1:] < in_word[:-1]),
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        """The number of words before each text, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text containing each word."""
        return sizes_to_row_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def begins_gram(self, size: int) -> np.ndarray:
        """Return a boolean mask of the words that start an n-gram of ``size`` words within a single text."""
        is_start = np.ones(len(self.starts), bool)
        tail_lengths = np.minimum(self.counts, size - 1)
        is_start[concat_ranges(self.offsets[1:] - tail_lengths, tail_lengths)] = False
        return is_start

    def gram_starts(self, size: int) -> np.ndarray:
        """Return the indices of the words that start an n-gram of ``size`` words within a single text."""
        return np.flatnonzero(self.begins_gram(size))

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each word. Only hashes at :meth:`gram_starts` are valid."""
        ngram_hashes = self.hashes.copy()
        for shift in range(1, size):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes[:-shift] += self.hashes[shift:]
        for chunk in iter_chunks(len(ngram_hashes)):
            ngram_hashes[chunk] = mix64(ngram_hashes[chunk])
        return ngram_hashes

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as a string array."""
        sizes = self.ends[indices] - self.starts[indices]
        return pack(
            self.data[concat_ranges(self.starts[indices], sizes)],
            sizes_to_offsets(sizes),
        ).cast(pa.string())
