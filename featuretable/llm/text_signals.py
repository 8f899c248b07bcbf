"""Text quality signals that need no word list, so they work for any space-delimited language."""

import numpy as np
import pyarrow as pa

from featuretable.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_byte_slices,
    count_per_row,
    split_passages,
)
from featuretable.llm.tasks import SLICE_BYTES
from featuretable.llm.words import Words, make_byte_class, byte_class_mask, span_hashes

PASSAGE_BYTES = 2**18

_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20
_PHRASE_LENGTH = 5

_BYTE_CLASSES = {
    "letters": make_byte_class(rb"[A-Za-z\x80-\xFF]"),
    "capitals": make_byte_class(rb"[A-Z]"),
    "digits": make_byte_class(rb"[0-9]"),
    "symbols": make_byte_class(rb"[#$%&*+/<=>@\[\\\]^_`{|}~]"),
    "stops": make_byte_class(rb"[.]"),
    "commas": make_byte_class(rb"[,;:]"),
    "exclamations": make_byte_class(rb"[!?]"),
}
_SENTENCE_END = make_byte_class(rb"""[.!?"']""")

# Each signal is a ratio of two counts: (numerator, denominator).
SIGNALS = {
    "words": ("words", "texts"),
    "word_length": ("word_bytes", "words"),
    "line_length": ("words", "lines"),
    "letter_share": ("letters", "word_bytes"),
    "capital_share": ("capitals", "letters"),
    "digit_share": ("digits", "word_bytes"),
    "symbols_per_word": ("symbols", "words"),
    "stops_per_word": ("stops", "words"),
    "commas_per_word": ("commas", "words"),
    "exclamations_per_word": ("exclamations", "words"),
    "short_word_share": ("short_words", "words"),
    "long_word_share": ("long_words", "words"),
    "lettered_word_share": ("lettered_words", "words"),
    "capitalized_word_share": ("capitalized_words", "words"),
    "repeated_word_share": ("repeated_words", "words"),
    "repeated_pair_share": ("repeated_pairs", "words"),
    "repeated_phrase_share": ("repeated_phrases", "words"),
    "repeated_line_share": ("repeated_lines", "lines"),
    "finished_line_share": ("finished_lines", "lines"),
}


def _count_duplicate_hashes(
    hashes: np.ndarray, passage_indices: np.ndarray, num_passages: int
) -> np.ndarray:
    """Count the duplicate hashes in each passage, excluding first occurrences."""
    keys = hashes + passage_indices.view(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    return np.bincount(
        passage_indices[order[1:][np.diff(keys[order]) == 0]], minlength=num_passages
    )


def _compute_counts(passages: pa.Array) -> dict[str, np.ndarray]:
    words = Words.between_spaces(passages)
    word_sizes = words.ends - words.starts
    first_bytes = words.data[words.starts]

    def sum_per_passage(weights: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_numbers, weights, len(passages))

    def count_duplicate_ngrams(n: int) -> np.ndarray:
        starts = words.gram_starts(n)
        return _count_duplicate_hashes(
            words.gram_hashes(n)[starts], words.text_numbers[starts], len(passages)
        )

    line_bounds = np.unique(
        np.searchsorted(
            words.starts, np.append(0, np.flatnonzero(words.data == ord("\n")))
        )
    )
    first_words = line_bounds[:-1]
    line_ends = words.ends[line_bounds[1:] - 1]
    line_hashes = span_hashes(words.data, words.starts[first_words], line_ends)
    return {
        name: np.add.reduceat(
            byte_class_mask(words.data, byte_class),
            words.text_offsets[:-1],
            dtype=np.int64,
        )
        for name, byte_class in _BYTE_CLASSES.items()
    } | {
        "words": words.counts,
        "word_bytes": sum_per_passage(word_sizes),
        "short_words": sum_per_passage(word_sizes <= _SHORT_WORD_BYTES),
        "long_words": sum_per_passage(word_sizes >= _LONG_WORD_BYTES),
        "lettered_words": sum_per_passage(
            byte_class_mask(first_bytes, _BYTE_CLASSES["letters"])
        ),
        "capitalized_words": sum_per_passage(
            byte_class_mask(first_bytes, _BYTE_CLASSES["capitals"])
        ),
        "repeated_words": count_duplicate_ngrams(1),
        "repeated_pairs": count_duplicate_ngrams(2),
        "repeated_phrases": count_duplicate_ngrams(_PHRASE_LENGTH),
        "lines": count_per_row(first_words, words.offsets),
        "repeated_lines": _count_duplicate_hashes(
            line_hashes, words.text_numbers[first_words], len(passages)
        ),
        "finished_lines": count_per_row(
            first_words[byte_class_mask(words.data[line_ends - 1], _SENTENCE_END)],
            words.offsets,
        ),
    }


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Return one row of ``SIGNALS`` values per full text. All values are 0 for a text with no words.

    Words are split on ASCII whitespace, lengths are in bytes, and lines with no words are ignored. Long texts are
    processed one passage at a time to bound memory, so duplicates are only detected within ``PASSAGE_BYTES``.
    """
    passages, offsets = split_passages(texts, PASSAGE_BYTES)
    chunks = [
        _compute_counts(passages[rows])
        for rows in iter_byte_slices(passages, SLICE_BYTES)
    ]
    counts = {
        name: np.add.reduceat(
            np.concatenate([chunk[name] for chunk in chunks]), offsets[:-1]
        )
        for name in chunks[0]
    }
    counts["texts"] = np.ones(len(texts))
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in SIGNALS.values()
        ]
    )
