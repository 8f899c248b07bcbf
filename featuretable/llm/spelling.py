"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1.

Neighbours (words at edit distance 1) are found with a bit-sliced position index. The vocabulary is partitioned into
blocks so that no task holds all of it and the work scales linearly with its size. Words in a block are identical
outside one span of positions, their *core*. Each word is assigned to a block for each of its halves, and for each half
at a length one letter shorter. Oversized blocks are split by bisecting the core again. Spans for the same length never
overlap, and a pair belongs to the span containing its first difference, so every pair is found exactly once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretable.functions.expressions import column
from featuretable.llm.arrays import sizes_to_offsets, run_length_encode
from featuretable.llm.position_index import PositionIndex
from featuretable.llm.tasks import (
    Batches,
    map_batches,
    sanitize_text,
    make_temp_column_name,
)
from featuretable.operators.combine import union_all
from featuretable.runtime import broadcast_if_small, materialize, materialize_table

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
FORM_RATIO = 10
BLOCK_WORDS = 2048

_ASCII_LOWER_CASE = "abcdefghijklmnopqrstuvwxyz"
_NEIGHBOURS_SCHEMA = "word string, n long, n_near long, form string, form_n long"

# Blocks are indexed in batches of up to about this many words, so that all their query bitsets fit in the CPU cache.
_INDEXED_WORDS = 4096

# Longer texts are split into passages first, because an array of all their words is many times the size of the text.
_PASSAGE_CHARACTERS = 2**18


def _split_passages(text: Column, letters: str) -> Column:
    """Split a text into contiguous passages without breaking a run of letters."""
    passages = F.regexp_extract_all(
        text, F.lit(f"(?s).{{1,{_PASSAGE_CHARACTERS}}}+[{letters}]*+"), 0
    )
    return F.when(F.octet_length(text) > _PASSAGE_CHARACTERS, passages).otherwise(
        F.array(text)
    )


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return one row per maximal run of at least ``min_length`` ``letters`` in each ``text``, with A-Z lowercased.

    The new ``word`` column replaces ``text`` and any existing ``word``; other columns are preserved. Null and empty
    texts produce no rows. Memory use for a very long text is a small multiple of its size, regardless of word count.
    """
    other_cols = [
        column(name) for name in docs.columns if name.lower() not in ("text", "word")
    ]
    temp_col = make_temp_column_name(docs)
    passages = docs.select(
        *other_cols,
        F.explode(_split_passages(sanitize_text("text"), letters)).alias(temp_col),
    )
    matches = F.regexp_extract_all(temp_col, F.lit(f"[{letters}]{{{min_length},}}"), 0)
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    translated = F.translate(temp_col, _ASCII_LOWER_CASE.upper(), _ASCII_LOWER_CASE)
    word = F.when(
        F.octet_length(temp_col) == F.length(temp_col), F.lower(temp_col)
    ).otherwise(translated)
    return passages.select(*other_cols, F.explode(matches).alias(temp_col)).select(
        *other_cols, word.alias("word")
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each ``word`` meeting ``min_length`` and ``min_count`` with its row count ``n``, duplicates included."""
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    return word_counts.filter(
        (F.col("n") >= min_count) & (F.length("word") >= min_length)
    )


def _blocking_key() -> Column:
    """Build the key shared by a block's words: the ``width`` of the shorter cores, and the core's prefix and suffix."""
    return F.expr(
        "struct(stop - start AS width, left(word, start) AS head, right(word, length - stop) AS tail)"
    )


def _bisect_cores(spans: DataFrame) -> DataFrame:
    """Emit a row for each non-empty half of a word's span, given as ``start`` to ``stop`` in words of ``length``."""
    midpoint = "int((start + stop) DIV 2)"
    halves = f"inline(array(struct(start, {midpoint} AS stop), struct({midpoint} AS start, stop)))"
    return spans.selectExpr("word", "n", "length", halves).filter("start < stop")


def _assign_blocks(vocabulary: DataFrame, block_words: int) -> DataFrame:
    """Return one row per word and block.

    Blocks hold at most ``block_words`` words, except those with a one-letter core, which are bounded by alphabet size.
    """
    lengths = vocabulary.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS length"
    )
    pending = _bisect_cores(lengths.selectExpr("*", "0 AS start", "length AS stop"))
    finalized = []
    while True:
        keyed = pending.withColumn(
            "key", F.when(F.expr("stop - start > 1"), F.xxhash64(_blocking_key()))
        )
        block_sizes = keyed.filter("key IS NOT NULL").groupBy("key").count()
        oversized_keys = broadcast_if_small(
            block_sizes.filter(F.col("count") > block_words).select("key")
        )
        if oversized_keys.isEmpty():
            return union_all([*finalized, pending])
        finalized.append(keyed.join(oversized_keys, "key", "anti").drop("key"))
        pending = _bisect_cores(
            materialize_table(keyed.join(oversized_keys, "key", "semi").drop("key"))
        )


def _rebatch_by_block(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup rows sorted by block into batches of complete, equal-width blocks, yielding each with its block sizes."""
    carryover = None
    for batch in batches:
        for offset in range(0, len(batch), _INDEXED_WORDS):
            rows = batch.slice(offset, _INDEXED_WORDS)
            rows = rows if carryover is None else pa.concat_batches([carryover, rows])
            key_changes = (
                pc.not_equal(rows[name][1:], rows[name][:-1])
                for name in ("width", "head", "tail")
            )
            block_starts = np.flatnonzero(
                np.append(True, np.any(list(map(np.asarray, key_changes)), axis=0))
            )
            width_offsets = sizes_to_offsets(
                run_length_encode(rows["width"].to_numpy()[block_starts[:-1]])[1]
            )
            for start, stop in zip(width_offsets[:-1], width_offsets[1:]):
                yield rows[block_starts[start] : block_starts[stop]], np.diff(
                    block_starts[start : stop + 1]
                )
            carryover = rows[block_starts[-1] :]
    if carryover is not None:
        yield carryover, np.array([len(carryover)])


def _search_blocks(batches: Batches) -> Batches:
    """Yield each word's neighbour count and most frequent neighbour within each block."""
    for rows, sizes in _rebatch_by_block(batches):
        rows = rows.filter(np.repeat(sizes > 1, sizes))
        sizes = sizes[sizes > 1]
        if not len(sizes):
            continue
        core_ends_word = (
            pc.binary_length(rows["tail"]).to_numpy()[sizes_to_offsets(sizes)[:-1]] == 0
        )
        left, right = PositionIndex(rows["core"], rows["width"][0].as_py()).near_pairs(
            sizes, core_ends_word
        )
        # Each block is sorted by descending frequency, then by word, so a word's first neighbour is its best match.
        edges = np.sort(np.append(left << 32 | right, right << 32 | left))
        word_indices, counts = run_length_encode(edges >> 32)
        words = rows.take(word_indices)
        best = rows.take(edges[sizes_to_offsets(counts)[:-1]] & 0xFFFFFFFF)
        yield pa.record_batch(
            {
                "word": words["word"],
                "n": words["n"],
                "n_near": counts,
                "form": best["word"],
                "form_n": best["n"],
            }
        )


def find_near_words(vocabulary: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Return each distinct ``word`` with ``n``, ``n_near`` and its most frequent neighbour (``form``, ``form_n``).

    The vocabulary is scanned several times. ``block_words`` bounds the work per word and does not affect the result.
    """
    blocks = (
        _assign_blocks(vocabulary, block_words)
        .repartition(_blocking_key())
        .withColumn("block", _blocking_key())
    )
    core = F.expr(
        "substring(word, start + 1, stop - start + length(word) - length)"
    ).alias("core")
    # Spark sorts fastest on a numeric prefix. This one orders by width first and is almost always unique per block.
    sort_prefix = F.shiftleft(F.col("block.width").cast("long"), 32) + F.hash("block")
    ordered = blocks.sortWithinPartitions(
        sort_prefix, "block", F.desc("n"), "word"
    ).select("block.*", core, "word", "n")
    matches = union_all(
        [
            vocabulary.select("word", "n"),
            map_batches(ordered, _search_blocks, _NEIGHBOURS_SCHEMA),
        ]
    )
    best = F.min(
        F.when(F.isnotnull("form"), F.struct(-F.col("form_n"), "form", "form_n"))
    ).alias("best")
    totals = matches.groupBy("word", "n").agg(
        F.zeroifnull(F.sum("n_near")).alias("n_near"), best
    )
    return totals.select("word", "n", "n_near", "best.form", "best.form_n")


def _resolve_form_roots(word_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``form`` that itself has a form. Pointer jumping doubles the hops in each iteration."""
    edges = word_forms.filter("form IS NOT NULL")
    forms = edges.select("form").distinct()
    roots = materialize(
        edges.selectExpr("word AS form", "form AS root", "true AS moved").join(
            forms, "form", "semi"
        )
    )
    while not roots.filter("moved").isEmpty():
        joined = roots.join(
            roots.selectExpr("form AS root", "root AS further"), "root", "left"
        )
        roots = materialize(
            joined.selectExpr(
                "form", "coalesce(further, root) AS root", "isnotnull(further) AS moved"
            )
        )
    return roots.drop("moved")


def group_variants(
    counts: DataFrame, form_ratio: float = FORM_RATIO, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Map each ``word``, with frequency ``n``, to its canonical spelling.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point, and ``n_near`` is a
    word's neighbour count. ``form`` is its most frequent neighbour, with ties broken by code point order, provided that
    the neighbour's frequency ``form_n`` is at least ``form_ratio`` times ``n``; otherwise both are null. ``root`` is
    the last word in the chain of forms and identifies the group.

    Null words, empty words and rows without a positive count are dropped. Counts for duplicate words are summed.
    Other columns are ignored.
    """
    if form_ratio <= 1:
        raise ValueError(
            "The ratio must exceed 1, or two words could be each other's form."
        )
    valid_counts = counts.filter("word != '' AND n > 0")
    vocabulary = materialize_table(
        valid_counts.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    )
    meets_ratio = F.col("form_n") >= form_ratio * F.col("n")
    form_cols = {name: F.when(meets_ratio, F.col(name)) for name in ("form", "form_n")}
    word_forms = materialize_table(
        find_near_words(vocabulary, block_words).withColumns(form_cols)
    )
    # Most words have no form. Exclude them from the join to avoid skew on the null key.
    variants = word_forms.filter("form IS NOT NULL").join(
        broadcast_if_small(_resolve_form_roots(word_forms)), "form", "left"
    )
    return union_all([variants, word_forms.filter("form IS NULL")]).select(
        "word",
        "form",
        F.coalesce("root", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_spelling_variants(docs: DataFrame) -> DataFrame:
    """Run :func:`group_variants` on the words in ``text`` that have at least seven letters and occur at least twice."""
    return group_variants(count_words(extract_word_occurrences(docs)))
