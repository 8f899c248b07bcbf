"""Tests for cross-entropy difference scoring against a pure Python reference implementation."""

import math
import random
from collections import Counter
from itertools import chain, pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from featuretable.llm import cross_entropy, queries
from featuretable.llm.arrays import sizes_to_offsets, pack_varints, unpack_varints
from featuretable.llm.cross_entropy import (
    SMOOTHING,
    UNIGRAM_WEIGHT,
    score_cross_entropy,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df, normalize_words
from tests.support import assert_rows_equal, make_df


def reference_cross_entropy(rows, is_target, min_count=2):
    doc_words = [normalize_words(text) for _, text in rows]
    target_flags = [is_target(doc_id) for doc_id, _ in rows]
    target_word_counts = Counter(
        word for words, flag in zip(doc_words, target_flags) if flag for word in words
    )
    vocabulary = {
        word for word, count in target_word_counts.items() if count >= min_count
    }
    bigrams = [
        list(
            pairwise(["", *(word if word in vocabulary else "?" for word in words), ""])
        )
        for words in doc_words
    ]
    target_size = sum(len(pairs) for pairs, flag in zip(bigrams, target_flags) if flag)

    def compute_bits_per_token(doc_index, corpus_indices):
        scale = target_size / sum(len(bigrams[i]) for i in corpus_indices)
        bigram_counts = Counter(
            chain.from_iterable(bigrams[i] for i in corpus_indices if i != doc_index)
        )
        unigram_counts = Counter(token for _, token in bigram_counts.elements())
        total = bigram_counts.total()
        loss = 0.0
        for context, token in bigrams[doc_index]:
            unigram_prob = (scale * unigram_counts[token] + 1) / (
                scale * total + len(vocabulary) + 2
            )
            bigram_prob = (
                scale * bigram_counts[context, token] + SMOOTHING * unigram_prob
            ) / (scale * unigram_counts[context] + SMOOTHING)
            loss -= math.log2(
                UNIGRAM_WEIGHT * unigram_prob + (1 - UNIGRAM_WEIGHT) * bigram_prob
            )
        return loss / len(bigrams[doc_index])

    for doc_index, (doc_id, _) in enumerate(rows):
        target_bits = compute_bits_per_token(
            doc_index, [i for i, flag in enumerate(target_flags) if flag]
        )
        background_bits = compute_bits_per_token(doc_index, range(len(rows)))
        yield doc_id, target_flags[doc_index], len(
            bigrams[doc_index]
        ), target_bits, background_bits, target_bits - background_bits


@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1))))
def test_varints_round_trip(rows):
    values = np.fromiter(chain.from_iterable(rows), np.int64)
    offsets = sizes_to_offsets([len(row) for row in rows])
    assert [
        part.tolist() for part in unpack_varints(pack_varints(values, offsets))
    ] == [list(values), list(offsets)]


def test_sharded_scores_match_reference(spark):
    rng = random.Random(0)
    topics = ["the cat sat on a mat".split(), "the fund rose by a point".split()]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *(
            (n, " ".join(rng.choices(topics[n % 2], k=rng.randint(20, 60))))
            for n in range(40)
        ),
    ]
    expected = list(
        reference_cross_entropy(
            rows, lambda doc_id: doc_id is not None and doc_id % 2 == 0
        )
    )
    for block_tokens in (5000, 10**6):
        scores_df = score_cross_entropy(
            make_documents_df(spark, rows),
            F.expr("doc_id % 2 = 0"),
            block_tokens=block_tokens,
        )
        assert_rows_equal(scores_df, expected)
    assert max(row[-1] for row in expected[-40::2]) < min(
        row[-1] for row in expected[-39::2]
    )


def test_vocabulary_includes_words_beyond_broadcast_limit(spark):
    rows = [(1, "a a a b b c c"), (2, "a b b a c d d")]
    scores_df = score_cross_entropy(
        make_documents_df(spark, rows), F.lit(True), broadcast_words=2
    )
    assert_rows_equal(scores_df, reference_cross_entropy(rows, lambda _: True))


def test_vocabulary_lookups_are_consistent_across_blocks(spark):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(200)]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((n, " ".join(rng.choices(words[: 5 * n + 5], k=40))) for n in range(40)),
    ]
    expected = list(
        reference_cross_entropy(
            rows, lambda doc_id: doc_id is not None and doc_id % 2 == 0
        )
    )
    docs_df = make_documents_df(spark, rows)
    is_target = F.expr("doc_id % 2 = 0")
    for broadcast_words in (0, 5):
        assert_rows_equal(
            score_cross_entropy(docs_df, is_target, broadcast_words, block_tokens=500),
            expected,
        )


def test_group_size_is_bounded_for_skewed_bigram(spark, monkeypatch):
    def with_group_size_check(func):
        def wrapper(requests):
            assert len(requests) <= 20
            return func(requests)

        return wrapper

    monkeypatch.setattr(cross_entropy, "MAX_SENDERS", 6)
    monkeypatch.setattr(
        cross_entropy, "_answer", with_group_size_check(cross_entropy._answer)
    )
    monkeypatch.setattr(
        cross_entropy, "_pool", with_group_size_check(cross_entropy._pool)
    )
    rng = random.Random(0)
    rows = [
        (n, "of the " + " ".join(f"w{rng.randrange(30)}" for _ in range(7)))
        for n in range(100)
    ]
    scores_df = score_cross_entropy(
        make_documents_df(spark, rows),
        F.expr("doc_id % 2 = 0"),
        broadcast_words=5,
        block_tokens=10,
    )
    assert_rows_equal(
        scores_df, reference_cross_entropy(rows, lambda doc_id: doc_id % 2 == 0)
    )


def test_vocabulary_over_one_million_words_is_not_truncated(spark):
    words = [f"w{n}" for n in range(2**20 + 10)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words)),
        (3, " ".join([*words[:50], "other"])),
    ]
    scores_df = score_cross_entropy(
        make_documents_df(spark, rows), F.expr("doc_id < 3")
    )
    assert_rows_equal(
        scores_df.filter("doc_id = 3"),
        [next(reference_cross_entropy(rows[::-1], lambda doc_id: doc_id < 3))],
    )


def test_handles_empty_target_and_empty_input(spark):
    scores_df = score_cross_entropy(
        make_documents_df(spark, [(1, "a b a"), (2, None)]), F.lit(False)
    )
    assert_rows_equal(
        scores_df.select("doc_id", "n_tokens", "score"), [(1, 4, 0.0), (2, 1, 0.0)]
    )
    assert score_cross_entropy(make_documents_df(spark, []), F.lit(True)).isEmpty()


def test_job_includes_each_positively_labeled_document_in_target_once(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("abcdef", k=30)))
        for doc_id in (1, 2, 3, 4, 5, 6, 6, None)
    ] + [(7, None)]
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, 0),
        (4, None),
        (6, 1),
        (7, 1),
        (8, 1),
        (None, 1),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    scores_df = queries.cross_entropy_scores(spark, str(tmp_path))
    assert_rows_equal(
        scores_df, reference_cross_entropy(rows, lambda doc_id: doc_id in (1, 2, 6, 7))
    )


def test_high_quality_documents_have_lower_mean_score(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labeled_scores_df = queries.cross_entropy_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    mean_score_by_quality = dict(
        labeled_scores_df.groupBy("quality").avg("score").collect()
    )
    assert mean_score_by_quality[1] < mean_score_by_quality[0]
