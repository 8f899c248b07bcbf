"""Tests for spelling variant detection against a brute-force pairwise reference."""

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from featuretable.llm import spelling
from featuretable.llm.position_index import PositionIndex
from featuretable.llm.spelling import (
    group_variants,
    find_spelling_variants,
    extract_word_occurrences,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

WORD_COUNTS_SCHEMA = "word string, n long"


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and shorter in (
        longer[:i] + longer[i + 1 :] for i in range(len(longer))
    )


def reference_tokenize(text):
    words = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [re.sub("[A-Z]", lambda match: match[0].lower(), word) for word in words]


def reference_vocabulary(words):
    return {word: n for word, n in Counter(words).items() if len(word) >= 7 and n >= 2}


def reference_variants(counts):
    neighbors = {word: [] for word in counts}
    for first, second in combinations(counts, 2):
        if is_one_edit_apart(first, second):
            neighbors[first].append(second)
            neighbors[second].append(first)
    top_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    ]


@given(
    st.lists(
        st.sets(st.text("abé😀", min_size=3, max_size=4), min_size=1, max_size=90),
        min_size=1,
        max_size=3,
    )
)
def test_index_finds_each_one_edit_pair_once_per_block(blocks):
    blocks = [sorted(block) for block in blocks]
    strings = [
        (block_id, string) for block_id, block in enumerate(blocks) for string in block
    ]
    index = PositionIndex(pa.array([string for _, string in strings]), 3)
    first, second = index.near_pairs(
        np.array([len(block) for block in blocks]), np.ones(len(blocks), bool)
    )
    assert sorted(map(sorted, zip(first.tolist(), second.tolist()))) == [
        [a, b]
        for (a, (left_block, left)), (b, (right_block, right)) in combinations(
            enumerate(strings), 2
        )
        if left_block == right_block
        and min(len(left), len(right)) == 3
        and is_one_edit_apart(left, right)
    ]


@pytest.mark.parametrize("block_words", [3, 2048])
def test_dense_vocabulary_variants_match_reference(spark, small_batches, block_words):
    rng = random.Random(1)
    words = [
        "".join(letters)
        for size in range(1, 9)
        for letters in product("aÿ", repeat=size)
    ]
    words += ["".join(rng.choices("aÿc", k=rng.randint(4, 7))) for _ in range(400)]
    counts = {word: 2 * 10 ** rng.randint(0, 6) for word in words}
    assert_rows_equal(
        group_variants(
            make_df(spark, WORD_COUNTS_SCHEMA, counts.items()), block_words=block_words
        ),
        reference_variants(counts),
    )


def test_block_size_is_bounded_for_words_with_long_common_prefix(spark):
    words = [
        ("internationalization" + "".join(suffix), 2)
        for suffix in product("abcdef", repeat=4)
    ]
    assignments = spelling._assign_blocks(make_df(spark, WORD_COUNTS_SCHEMA, words), 50)
    assert (
        max(
            row["count"]
            for row in assignments.groupBy(spelling._blocking_key()).count().collect()
        )
        <= 50
    )
    assert assignments.count() <= 12 * len(words)


def test_handles_ties_ratio_boundary_and_long_chains(spark):
    chain = [("b" * step + "a" * (9 - step), 2 * 10**step) for step in range(10)]
    others = [
        ("xolour", 2),
        ("colour", 20),
        ("dolour", 20),
        ("meter", 3),
        ("metter", 29),
        ("metre", 900),
    ]
    variants = {
        row.word: row
        for row in group_variants(
            make_df(spark, WORD_COUNTS_SCHEMA, chain + others)
        ).collect()
    }
    assert {variants[word].root for word, _ in chain} == {"b" * 9}
    assert tuple(variants["xolour"]) == ("xolour", "colour", "colour", 2, 2, 20)
    assert tuple(variants["meter"]) == ("meter", None, "meter", 3, 1, None)


def test_handles_edge_case_counts(spark):
    rows = [
        (None, 5),
        ("", 50),
        ("cat", None),
        ("cut", 0),
        ("cot", 1),
        ("coat", 4),
        ("coat", 6),
    ]
    counts = with_conflicting_columns(
        make_df(spark, WORD_COUNTS_SCHEMA, rows), "form", "root", "length"
    )
    assert_rows_equal(
        group_variants(counts),
        [("cot", "coat", "coat", 1, 1, 10), ("coat", None, "coat", 10, 1, None)],
    )
    with pytest.raises(ValueError, match="ratio"):
        group_variants(counts, form_ratio=1)


def test_lowercases_only_ascii_letters(spark):
    docs = make_df(
        spark,
        "word string, text string",
        [("old", "ÉCOLIERS2Straße×N short ĀbcdefghĀ PLAINLY")],
    )
    assert_rows_equal(
        extract_word_occurrences(docs),
        [("Écoliers",), ("straße×n",), ("bcdefgh",), ("plainly",)],
    )


def test_handles_edge_case_documents(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, ("x" * 5_000 + " ") * 19),
        (2, "x" * 5_001 + "," + "X" * 5_001),
    ]
    expected = reference_variants(
        reference_vocabulary(
            word for _, text in rows for word in reference_tokenize(text)
        )
    )
    assert ("x" * 5_001, "x" * 5_000, "x" * 5_000, 2, 1, 20) in expected
    assert_rows_equal(find_spelling_variants(make_documents_df(spark, rows)), expected)
    assert find_spelling_variants(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("characters", [1, 5, 2**18])
def test_word_extraction_is_invariant_to_passage_size(spark, monkeypatch, characters):
    monkeypatch.setattr(spelling, "_PASSAGE_CHARACTERS", characters)
    # Synthetic text alternating characters of one and two UTF-16 code units, which can overflow the regex engine's stack.
    rows = [*EDGE_CASE_DOCUMENTS, (1, "😀a" * 200_000 + "Überlänge\nAFTERWARDS")]
    expected = Counter(
        (doc_id, word)
        for doc_id, text in rows
        for word in reference_tokenize(text)
        if len(word) >= 7
    )
    counts_df = (
        extract_word_occurrences(make_documents_df(spark, rows))
        .groupBy("doc_id", "word")
        .count()
    )
    assert {
        (doc_id, word): count for doc_id, word, count in counts_df.collect()
    } == expected
