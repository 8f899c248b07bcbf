"""Detect benchmark text in training documents using winnowing.

The minimum k-gram hash in each window of words is kept as a fingerprint. Identical windows have the same fingerprint,
so a join on fingerprints finds every shared window. Each fingerprint carries its surrounding words, so a candidate can
be extended in both directions into full windows, which are then compared word for word. The result is therefore exact,
and full texts are never shuffled. Windows are deduplicated across items before the join, and documents that match the
same item sets share one item list. This avoids a join explosion on instructions common to many documents and items.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretable.llm.arrays import (
    iter_chunks,
    make_list_array,
    sizes_to_offsets,
    concat_ranges,
    make_struct_array,
)
from featuretable.llm.bloom import BloomFilter
from featuretable.llm.tasks import document_key, map_texts, exclude_documents
from featuretable.llm.words import Words
from featuretable.runtime import (
    broadcast_if_small,
    collect_lookup,
    materialize,
    materialize_table,
)

WINDOW_WORDS = 10
GRAM_WORDS = 5

# Oversize the Bloom filter so that the first probe rejects nearly all of a clean document's fingerprints.
_BLOOM_SIZE_FACTOR = 4

_WINDOW_JOIN_KEYS = ["fingerprint", "width", "window"]
_POSITION_MASK = np.uint64(2**16 - 1)
_FINGERPRINT_SCHEMA = "n_words long, seeds array<struct<fingerprint long, width int, start long, context array<string>>>"


class _Matches(NamedTuple):
    """The scanned documents (one narrow row each), their windows that match the benchmark, and all item windows."""

    scanned: DataFrame
    windows: DataFrame
    item_windows: DataFrame


def winnow(words: Words, width: int, gram_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of the leftmost minimum k-grams of all windows of ``width`` words."""
    gram_words = min(gram_words, width)
    gram_hashes = words.gram_hashes(gram_words)
    is_window_start = words.begins_gram(width)
    is_selected = np.zeros(len(gram_hashes), bool)
    for chunk in iter_chunks(len(gram_hashes)):
        # Store each hash's offset within the window in its low bits, so the minimum also gives the argmin.
        masked_hashes = gram_hashes[chunk.start : chunk.stop + width] & ~_POSITION_MASK
        min_hashes = masked_hashes.copy()
        for offset in range(1, width - gram_words + 1):
            np.minimum(
                min_hashes[:-offset],
                masked_hashes[offset:] | offset,
                out=min_hashes[:-offset],
            )
        window_starts = np.flatnonzero(is_window_start[chunk])
        is_selected[
            chunk.start
            + window_starts
            + (min_hashes[window_starts] & _POSITION_MASK).view(np.int64)
        ] = True
    return np.flatnonzero(is_selected), gram_hashes[is_selected]


def _compute_fingerprints(
    widths: Sequence[int],
    gram_words: int,
    predicate: Callable[[Words, int, np.ndarray, np.ndarray], np.ndarray],
) -> Column:
    """Return a struct of ``n_words`` and ``seeds``: the fingerprints of ``text``, per width, that pass ``predicate``.

    A seed's ``context`` holds the words of all windows that contain its k-gram, beginning at word index ``start``.
    """

    def iter_seeds(words: Words, width: int) -> Iterator[np.ndarray]:
        positions, hashes = winnow(words, width, gram_words)
        for chunk in iter_chunks(len(positions)):
            selected = chunk.start + np.flatnonzero(
                predicate(words, width, positions[chunk], hashes[chunk])
            )
            yield np.stack(
                [
                    positions[selected],
                    hashes[selected].view(np.int64),
                    np.full(len(selected), width),
                ]
            )

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        words = Words.normalized(texts)
        seed_chunks = [np.empty((3, 0), np.int64)]
        for width in widths:
            seed_chunks += iter_seeds(words, width)
        seeds = np.concatenate(seed_chunks, axis=1)
        positions, hashes, width = seeds[:, np.argsort(seeds[0])]
        text_index = np.searchsorted(words.offsets, positions, "right") - 1
        word_index = positions - words.offsets[text_index]
        lookback = np.minimum(np.maximum(width - gram_words, 0), word_index)
        context_sizes = lookback + np.minimum(
            width, words.counts[text_index] - word_index
        )
        context = make_list_array(
            words.strings(concat_ranges(positions - lookback, context_sizes)),
            sizes_to_offsets(context_sizes),
        )
        rows = make_struct_array(
            fingerprint=hashes,
            width=width.astype(np.int32),
            start=word_index - lookback,
            context=context,
        )
        return make_struct_array(
            n_words=words.counts,
            seeds=make_list_array(rows, np.searchsorted(positions, words.offsets)),
        )

    return map_texts("text", fingerprint_texts, _FINGERPRINT_SCHEMA)


def _explode_windows(seeds: DataFrame) -> DataFrame:
    """Explode each seed's context into one row per ``window``, with that window's ``start``."""
    windows_expr = "transform(sequence(1, size(context) - width + 1), at -> array_join(slice(context, at, width), ' '))"
    exploded = seeds.selectExpr(
        "*", f"posexplode_outer({windows_expr}) AS (shift, window)"
    )
    return exploded.withColumn("start", F.col("start") + F.col("shift")).drop(
        "context", "shift"
    )


def _build_item_windows(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return each item's fingerprints and the windows around them. An item shorter than a window is a single window."""

    def has_width(
        words: Words, width: int, positions: np.ndarray, _: np.ndarray
    ) -> np.ndarray:
        return (
            np.minimum(words.counts, window_words)[words.text_numbers[positions]]
            == width
        )

    fingerprints = _compute_fingerprints(
        range(1, window_words + 1), gram_words, has_width
    )
    seeds = benchmark.select("item_id", fingerprints["seeds"].alias("seeds")).select(
        "item_id", F.inline("seeds")
    )
    return materialize_table(_explode_windows(seeds).drop("start").distinct())


def _scan_documents(
    docs: DataFrame, item_windows: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return one narrow row per document, with the seeds that pass a Bloom filter of the item fingerprints."""
    counts_by_width = dict(
        collect_lookup(
            item_windows.groupBy("width").count(), "window widths", window_words
        )
    )
    hashes = item_windows.selectExpr("fingerprint AS first", "fingerprint AS second")
    bloom_filter = BloomFilter.build(
        hashes, _BLOOM_SIZE_FACTOR * sum(counts_by_width.values())
    )
    fingerprints = _compute_fingerprints(
        sorted(counts_by_width),
        gram_words,
        lambda words, width, positions, gram_hashes: bloom_filter.contains(
            gram_hashes, gram_hashes
        ),
    )
    return materialize_table(
        docs.select(document_key().alias("key"), fingerprints.alias("found")).select(
            "key", "found.*"
        )
    )


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> _Matches:
    if not 1 <= gram_words <= window_words <= _POSITION_MASK:
        raise ValueError(
            f"Expected 1 <= gram_words <= window_words <= {_POSITION_MASK}."
        )
    item_windows = _build_item_windows(benchmark, window_words, gram_words)
    scanned = _scan_documents(docs, item_windows, window_words, gram_words)
    fingerprints = broadcast_if_small(item_windows.select("fingerprint").distinct())
    candidates = scanned.select("key", F.inline("seeds")).join(
        fingerprints, "fingerprint", "semi"
    )
    return _Matches(
        scanned,
        _explode_windows(candidates).join(
            broadcast_if_small(_hash_item_sets(item_windows)), _WINDOW_JOIN_KEYS
        ),
        item_windows,
    )


def _hash_item_sets(item_windows: DataFrame) -> DataFrame:
    """Return each distinct window with ``item_set``, a 64-bit hash of the set of items that contain it."""
    return item_windows.groupBy(_WINDOW_JOIN_KEYS).agg(
        F.bit_xor(F.xxhash64("item_id")).alias("item_set")
    )


def _collect_item_ids(
    contaminated_docs: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Return the sorted ``item_ids`` for each ``item_list``, which is the hash of a document's ``item_sets``."""
    set_members = (
        item_windows.join(_hash_item_sets(item_windows), _WINDOW_JOIN_KEYS)
        .select("item_set", "item_id")
        .distinct()
    )
    item_lists = contaminated_docs.dropDuplicates(["item_list"]).select(
        "item_list", F.explode("item_sets").alias("item_set")
    )
    list_members = item_lists.join(broadcast_if_small(set_members), "item_set")
    return list_members.groupBy("item_list").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Find the words in documents (``doc_id``, ``text``) that match a window of an item (``item_id``, ``text``).

    Texts are tokenized with :meth:`Words.normalized`. A window is ``window_words`` consecutive words of an item, or the
    entire item if it is shorter. ``gram_words`` only affects performance. Returns one row per input row, even if its id
    is null or duplicated: ``doc_id``, ``n_words``, ``n_hit``, the maximal ``spans`` of matched words (zero-based
    ``start``, exclusive ``end``) and the sorted, distinct ``item_ids``.

    A null or empty text has no words and matches nothing. An item with a null id still matches, but is omitted from
    ``item_ids``. If the benchmark is empty, all documents are clean. Other columns are ignored.
    """
    scanned, windows, item_windows = _match_windows(
        docs, benchmark, window_words, gram_words
    )
    # Each set holds at most one window per width and word position, however many items or duplicate rows there are.
    doc_matches = windows.groupBy("key").agg(
        F.expr(
            "collect_set(struct(start AS first, start + width - 1 AS last)) AS runs"
        ),
        F.expr("sort_array(collect_set(item_set)) AS item_sets"),
    )
    hit_positions = F.expr(
        "sort_array(array_distinct(flatten(transform(runs, run -> sequence(run.first, run.last)))))"
    )
    contaminated = doc_matches.withColumn("hit", hit_positions).selectExpr(
        "key",
        "item_sets",
        "xxhash64(item_sets) AS item_list",
        "bigint(size(hit)) AS n_hit",
        """zip_with(
            filter(hit, (word, place) -> NOT get(hit, place - 1) <=> word - 1),
            filter(hit, (word, place) -> NOT get(hit, place + 1) <=> word + 1),
            (first, last) -> named_struct('start', first, 'end', last + 1)) AS spans""",
    )
    contaminated = materialize(contaminated)
    docs_with_hits = scanned.join(
        broadcast_if_small(contaminated.drop("item_sets")), "key", "left"
    )
    # Clean documents have a null join key. Salt it with a non-matching value per document to avoid skewing one task.
    salted = docs_with_hits.withColumn(
        "item_list", F.coalesce("item_list", F.xxhash64("key"))
    )
    results = salted.join(
        broadcast_if_small(_collect_item_ids(contaminated, item_windows)),
        "item_list",
        "left",
    )
    array_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    )
    return results.select(
        "key.doc_id", "n_words", F.zeroifnull("n_hit").alias("n_hit"), *array_cols
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no match, keeping all columns."""
    windows = _match_windows(docs, benchmark, window_words, gram_words).windows
    return exclude_documents(docs, windows.select("key").distinct())
