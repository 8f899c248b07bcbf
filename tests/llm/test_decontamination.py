"""Tests for winnowing-based decontamination against a brute-force sliding window search."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest

from featuretable.llm import decontamination, queries
from featuretable.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    winnow,
)
from featuretable.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    normalize_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        make_df(spark, "item_id long, text string", items).coalesce(1)
    )


def reference_contamination(text, items, window):
    words = normalize_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = normalize_words(item_text)
        width = min(window, len(item_words))
        windows = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in windows:
                matched_positions.update(range(start, start + width))
                item_ids.add(item_id)
    starts = sorted(matched_positions - {pos + 1 for pos in matched_positions})
    ends = sorted({pos + 1 for pos in matched_positions} - matched_positions)
    return (
        len(words),
        len(matched_positions),
        list(zip(starts, ends)),
        sorted(item_ids - {None}),
    )


def test_shared_instruction_does_not_cause_join_explosion(spark, tmp_path):
    instruction = generate_text("instruction", 30)
    items = [
        (n, f"{instruction} {generate_text(('item', n), 12)}") for n in range(40)
    ] + [(100, generate_text("apart", 12))]
    rows = [(n, f"{generate_text(n, 9)} {instruction}") for n in range(40)]
    rows += [(40, f"{items[3][1]} {items[40][1]}"), (41, None)]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_benchmark_df(spark, items)
    single_item_matches, all_item_matches = (
        decontamination._match_windows(docs_df, items_df, 10, 5).windows.count()
        for items_df in (benchmark_df.limit(1), benchmark_df)
    )
    assert all_item_matches < 1.1 * single_item_matches

    def build_expected_row(doc_id, text):
        n_words, n_matched, _, item_ids = reference_contamination(text, items, 10)
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        return doc_id, n_words, n_matched, len(item_ids), digest, n_matched > 0

    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert_rows_equal(
        queries.benchmark_overlap(spark, str(tmp_path)),
        [build_expected_row(*row) for row in rows],
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    question_words = generate_text("question", 40).split()
    items = [
        (1, " ".join(question_words)),
        (1, " ".join(question_words)),
        (10, " ".join(question_words[5:20])),
        (2, "Three little WORDS"),
        (3, "last"),
        (4, None),
        (5, "?!"),
        (None, generate_text("no id", 12)),
        (6, generate_text("twice", 11)),
        (7, " ".join(generate_text("long", 60_000).split()[-10:])),
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (
            1,
            f"{generate_text(1, 20)} {'_;'.join(question_words[3:13])} {generate_text(2, 20)}",
        ),
        (2, f"{generate_text(3, 20)} {' '.join(question_words[:9])}"),
        (3, f"{' '.join(question_words[9:18])} three little"),
        (4, f"words {' '.join(question_words)}. THREE, little words"),
    ]
    docs_df = make_documents_df(spark, rows)
    expected = [reference_contamination(text, items, 10) for _, text in rows]
    assert [overlap[1] for overlap in expected[-4:]] == [10, 0, 0, 43]
    assert_rows_equal(
        find_contamination(docs_df, make_benchmark_df(spark, items)),
        [(row[0], *overlap) for row, overlap in zip(rows, expected)],
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, items))
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [row for row, overlap in zip(rows, expected) if not overlap[1]],
    )


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (7, 1)])
def test_handles_hash_ties_and_overlaps_with_two_word_vocabulary(spark, window, gram):
    rng = random.Random(window)
    rows, items = (
        [
            (i, " ".join(rng.choices("ab", [3, 1], k=rng.randint(6, max_words))))
            for i in range(count)
        ]
        for count, max_words in ((150, 60), (12, 16))
    )
    contamination_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), window, gram
    )
    assert_rows_equal(
        contamination_df,
        [
            (doc_id, *reference_contamination(text, items, window))
            for doc_id, text in rows
        ],
    )


def test_handles_empty_inputs(spark):
    assert_rows_equal(
        find_contamination(
            make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        ),
        [(1, 2, 0, [], [])],
    )
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b")])
    ).isEmpty()


def test_winnowing_has_expected_fingerprint_density():
    positions, _ = winnow(
        Words.normalized(pa.array([generate_text(0, 20_000)])), width=10, gram_words=5
    )
    assert len(positions) / 20_000 == pytest.approx(2 / 7, abs=0.01)
