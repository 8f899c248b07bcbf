"""Vectorized extraction of hashed character n-gram features."""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from featuretable.llm.arrays import GOLDEN_RATIO_64, mix64, sizes_to_offsets, unpack
from featuretable.llm.words import span_hashes

GRAM_SIZES = range(3, 7)
FEATURE_BITS = 24

_SPACE = ord(" ")
_CASED_CODE_POINTS = 0x20000


@cache
def _build_case_fold_table() -> np.ndarray:
    """Map each code point to lowercase, or to a space for separators, punctuation, controls and ASCII symbols."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for code_point in range(_CASED_CODE_POINTS):
        character = chr(code_point)
        is_delimiter = unicodedata.category(character)[0] in "ZPC" or (
            character.isascii() and not character.isalnum()
        )
        table[code_point] = _SPACE if is_delimiter else ord(character.lower()[0])
    return table


def extract_char_ngrams(
    texts: pa.Array,
) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Return the text offsets and an iterator of (start positions, feature indices) for each n-gram size.

    N-grams are taken within a single lowercased word and its surrounding spaces. Each whole word is also a feature.
    """
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, texts, space, empty)
    code_points = np.frombuffer(
        unpack(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return sizes_to_offsets(pc.utf8_length(padded).to_numpy()), _iter_ngrams(
        _build_case_fold_table().take(code_points)
    )


def _iter_ngrams(code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    in_word = code_points != _SPACE
    word_bounds = np.flatnonzero(np.diff(in_word)) + 1
    char_bytes = code_points.itemsize
    yield word_bounds[::2], _to_feature_indices(
        span_hashes(
            code_points.view(np.uint8),
            char_bytes * word_bounds[::2],
            char_bytes * word_bounds[1::2],
        )
    )

    char_hashes = mix64(code_points.astype(np.uint64))
    hashes = char_hashes[:-1] * GOLDEN_RATIO_64 + char_hashes[1:]
    is_within_word = np.ones(len(code_points) - 1, bool)
    for size in range(3, GRAM_SIZES.stop):
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + char_hashes[size - 1 :]
        is_within_word = is_within_word[:-1] & in_word[size - 2 : -1]
        if size in GRAM_SIZES:
            starts = np.flatnonzero(is_within_word)
            yield starts, _to_feature_indices(hashes[starts])


def _to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - FEATURE_BITS)).view(np.int64)
