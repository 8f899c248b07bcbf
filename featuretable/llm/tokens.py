"""Cached tokenization using a tokenizer file from the ``tokenizers`` library.

Most tokenizers never merge across word boundaries, and most words repeat. Texts are therefore split into segments at
word ends, only segments missing from the worker's cache are passed to the library, and the token ids are reassembled
in order. The result is identical to encoding whole texts, but many times faster.
"""

import os
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from featuretable.llm.arrays import (
    iter_chunks,
    sizes_to_offsets,
    pack,
    concat_ranges,
    unpack,
)
from featuretable.llm.tasks import worker_cache
from featuretable.llm.words import make_byte_class, byte_class_mask, span_hashes
from featuretable.sources.filesystem import read_text

TOKEN_DTYPE = np.dtype("<u4")

# The cache uses 16 bytes per slot and 4 per token id, 112 MiB in total.
_CACHE_SLOTS = 2**22
_CACHE_IDS = 12 * 2**20
_CACHE_SLOT_DTYPE = np.dtype(
    [("hash", np.uint64), ("start", np.int32), ("size", np.int32)]
)

_PARTS_PER_SEQUENCE = 256

_SPACE_OR_PUNCTUATION = make_byte_class(rb"[ \n.,]")
_ASCII_LETTER = make_byte_class(rb"[A-Za-z]")

# Detects tokenizers that can't be split at word ends: those that add a prefix space or merge punctuation with newlines.
_PROBE_TEXT = "It's one of the  best.\nOf the\r\n\n 12 345 wörds,\n\n\t(end), etc. \n"


def get_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the local ``TOKENIZER_DIR`` directory."""
    return f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{file_name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file for use with :func:`load_encoder`. Its size is determined by the vocabulary."""
    return spark.sparkContext.broadcast(read_text(spark, path))


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return offsets where a period or comma follows an ASCII letter, or a space or newline follows non-whitespace."""
    candidates = np.flatnonzero(byte_class_mask(data[3:], _SPACE_OR_PUNCTUATION)) + 3
    prev1 = data[candidates - 1]
    prev2 = data[candidates - 2]
    prev3 = data[candidates - 3]
    # In UTF-8, all non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    after_non_whitespace = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    return candidates[
        byte_class_mask(prev1, _ASCII_LETTER)
        | (after_non_whitespace & (data[candidates] <= 0x20))
    ]


class Encoder:
    """Encodes texts without adding special tokens. Special token strings in the input are treated as plain text."""

    def __init__(
        self,
        definition: str,
        cache_slots: int = _CACHE_SLOTS,
        cache_ids: int = _CACHE_IDS,
    ):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._slots = np.zeros(cache_slots, _CACHE_SLOT_DTYPE)
        self._ids = np.empty(cache_ids, TOKEN_DTYPE)
        self._ids_used = 0
        self.largest_id = max(self._tokenizer.get_vocab().values())
        probe = pa.array([_PROBE_TEXT])
        self.respects_word_ends = np.array_equal(
            self._encode_by_word(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the texts."""
        ids, offsets = (
            self._encode_by_word(texts)
            if self.respects_word_ends
            else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_DTYPE
        )
        return ids, sizes_to_offsets(np.fromiter(map(len, encodings), np.int64))

    def _encode_parts(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-segment token counts. Batching many segments per sequence is much faster."""
        ids = [np.empty(0, TOKEN_DTYPE)]
        sizes = [np.empty(0, np.int64)]
        for sequence in batched(
            segments.cast(pa.string()).to_numpy(zero_copy_only=False),
            _PARTS_PER_SEQUENCE,
        ):
            encoding = self._tokenizer.encode(
                sequence, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_DTYPE))
            sizes.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(sequence)
                )
            )
        return np.concatenate(ids), np.concatenate(sizes)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack(texts)
        split_points = np.sort(
            np.concatenate([text_offsets, _find_word_ends(data)]), kind="stable"
        )
        first_segments = np.searchsorted(split_points, text_offsets)
        ids = [np.empty(0, TOKEN_DTYPE)]
        offsets = np.zeros_like(text_offsets)
        for chunk in iter_chunks(len(split_points) - 1):
            bounds = split_points[chunk.start : chunk.stop + 1]
            chunk_data = data[bounds[0] : bounds[-1]]
            bounds = bounds - bounds[0]
            entries = self._look_up(
                pack(chunk_data, bounds),
                span_hashes(chunk_data, bounds[:-1], bounds[1:]),
            )
            ids.append(self._ids[concat_ranges(entries["start"], entries["size"])])
            offsets += sizes_to_offsets(entries["size"])[
                first_segments.clip(chunk.start, chunk.stop) - chunk.start
            ]
        return np.concatenate(ids), offsets

    def _look_up(self, segments: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each segment's cache entry, encoding and caching misses. An empty segment matches an empty slot."""
        if self._ids_used + segments.nbytes > len(self._ids):
            self._slots.fill(0)
            self._ids_used = 0
        slots = (hashes % len(self._slots)).view(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        ids, sizes = self._encode_parts(segments.take(misses[first_indices]))
        new_entries = np.rec.fromarrays(
            [new_hashes, self._store(ids) + sizes_to_offsets(sizes)[:-1], sizes],
            _CACHE_SLOT_DTYPE,
        )
        self._slots[slots[misses[first_indices]]] = new_entries
        entries[misses] = new_entries[inverse]
        return entries

    def _store(self, ids: np.ndarray) -> int:
        start, self._ids_used = self._ids_used, self._ids_used + len(ids)
        if self._ids_used > len(self._ids):
            self._ids = np.resize(self._ids, self._ids_used)
        self._ids[start : self._ids_used] = ids
        return start


@worker_cache
def load_encoder(definition: str) -> Encoder:
    """Return the worker's encoder for the given tokenizer file contents. Its word cache persists across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
