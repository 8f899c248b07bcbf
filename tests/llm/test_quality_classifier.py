"""Tests for the additive quality classifier: reference checks of signals and trees, and held-out accuracy."""

import math
import re
import tracemalloc
import zlib
from bisect import bisect_left
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from featuretable.llm import additive_model, queries
from featuretable.llm.additive_model import BoostingParams, fit_additive_model
from featuretable.llm.arrays import split_passages
from featuretable.llm.quality_classifier import (
    QualityClassifier,
    explain_dropped_documents,
    fit_quality_classifier,
    filter_by_quality_score,
    score_quality,
)
from featuretable.llm.text_signals import SIGNALS, compute_text_signals
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan

LABELS_SCHEMA = "doc_id long, quality int"

# Synthetic examples: plain prose is high quality; uppercase prose with exclamation marks is low quality.
EXAMPLES = [
    (
        n,
        (
            generate_text(n, 40)
            if n % 3
            else generate_text(n, 40).upper().replace(" ", "!! ")
        ),
    )
    for n in range(90)
]
EXAMPLE_LABELS = [(n, int(n % 3 > 0)) for n in range(90)]


def reference_signals(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line.strip() for line in data.split(b"\n") if line.split()]

    def count_repeated_ngrams(size):
        ngrams = [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]
        return len(ngrams) - len(set(ngrams))

    counts = {
        "texts": 1,
        "words": len(words),
        "lines": len(lines),
        "word_bytes": sum(map(len, words)),
        "letters": len(re.findall(rb"[A-Za-z\x80-\xFF]", data)),
        "capitals": len(re.findall(rb"[A-Z]", data)),
        "digits": len(re.findall(rb"\d", data)),
        "symbols": sum(map(data.count, b"#$%&*+/<=>@[\\]^_`{|}~")),
        "stops": data.count(b"."),
        "commas": sum(map(data.count, b",;:")),
        "exclamations": sum(map(data.count, b"!?")),
        "short_words": sum(len(word) <= 3 for word in words),
        "long_words": sum(len(word) >= 20 for word in words),
        "lettered_words": sum(word[:1].isalpha() or word[0] >= 0x80 for word in words),
        "capitalized_words": sum(word[:1].isupper() for word in words),
        "repeated_words": count_repeated_ngrams(1),
        "repeated_pairs": count_repeated_ngrams(2),
        "repeated_phrases": count_repeated_ngrams(5),
        "repeated_lines": len(lines) - len(set(lines)),
        "finished_lines": sum(line[-1] in b".!?\"'" for line in lines),
    }
    return [
        counts[numerator] / max(counts[denominator], 1)
        for numerator, denominator in SIGNALS.values()
    ]


def reference_score(model, signals):
    bins = [bisect_left(edges, value) for edges, value in zip(model.edges, signals)]
    contributions = (
        table[tuple(bins[feature] for feature in term)]
        for term, table in model.tables.items()
    )
    return 1 / (1 + math.exp(-model.intercept - sum(contributions)))


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_quality_classifier(
        make_documents_df(spark, EXAMPLES),
        make_df(spark, LABELS_SCHEMA, EXAMPLE_LABELS),
    )


@given(
    st.lists(
        st.lists(st.sampled_from([*"aB7é😀.,!#\n\t\r ", "a b ", "x" * 20])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_signals_match_reference(texts):
    assert compute_text_signals(pa.array(texts)) == pytest.approx(
        np.array([reference_signals(text) for text in texts])
    )


@given(st.lists(st.text("aé😀 \n", max_size=40), min_size=1), st.integers(4, 12))
def test_passages_respect_max_bytes_and_concatenate_to_original_text(texts, max_bytes):
    passages, offsets = split_passages(pa.array(texts), max_bytes)
    passages = passages.to_pylist()
    assert [
        "".join(passages[start:end]) for start, end in zip(offsets, offsets[1:])
    ] == texts
    assert all(len(passage.encode()) <= max_bytes for passage in passages)


def test_long_text_is_fully_processed_in_bounded_memory():
    texts = pa.array(["one two three four.\n" * 1_000_000 + "END"])
    tracemalloc.start()
    signals = dict(zip(SIGNALS, compute_text_signals(texts)[0]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (signals["words"], signals["capital_share"]) == (4_000_001, 3 / 15_000_003)
    assert peak < 20 * 2**20


def test_pair_tree_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    histogram = np.stack([rng.normal(size=(4, 5)), rng.uniform(size=(4, 5))])

    def compute_gain(grid, root_split, left_split, right_split):
        leaves = (
            grid[:, :root_split, :left_split],
            grid[:, :root_split, left_split:],
            grid[:, root_split:, :right_split],
            grid[:, root_split:, right_split:],
        )
        return sum(leaf[0].sum() ** 2 / (leaf[1].sum() + 1) for leaf in leaves)

    best_gain = max(
        compute_gain(grid, *splits)
        for grid in (histogram, histogram.transpose(0, 2, 1))
        for splits in product(range(6), repeat=3)
    )
    gain, updates = additive_model._fit_pair_tree(histogram, 1.0)
    assert gain == pytest.approx(best_gain)
    assert (updates * histogram[0]).sum() == pytest.approx(best_gain)


def test_model_recovers_shape_functions():
    rng = np.random.default_rng(1)
    values = rng.uniform(-3, 3, (20_000, 3))
    effects = np.column_stack(
        [2 * np.sin(2 * values[:, 0]), np.abs(values[:, 1]) - 1.5, 0 * values[:, 2]]
    )
    labels = rng.uniform(size=len(values)) < additive_model.logistic(
        effects.sum(axis=1)
    )
    model = fit_additive_model(
        values, labels.astype(float), BoostingParams(interactions=0)
    )
    assert np.abs(model.contributions(values) - effects).mean(axis=0).max() < 0.2


def test_learning_xor_requires_interaction_term():
    values = np.random.default_rng(2).normal(size=(6_000, 5))
    labels = ((values[:, 1] > 0) ^ (values[:, 3] > 0)).astype(float)
    main_effects_model, interaction_model = (
        fit_additive_model(
            values[:4_000], labels[:4_000], BoostingParams(interactions=n)
        )
        for n in (0, 1)
    )
    assert list(interaction_model.tables)[-1] == (1, 3)
    assert (
        (interaction_model.probabilities(values[4_000:]) > 0.5) == labels[4_000:]
    ).mean() > 0.97
    assert (
        (main_effects_model.probabilities(values[4_000:]) > 0.5) == labels[4_000:]
    ).mean() < 0.6


def test_edge_case_scores_match_reference_without_shuffle(spark, classifier):
    rows = EDGE_CASE_DOCUMENTS + EXAMPLES[:6]
    scored = score_quality(make_documents_df(spark, rows), classifier)
    signals = compute_text_signals(pa.array([text or "" for _, text in rows]))
    expected = [
        (doc_id, reference_score(classifier.model, values))
        for (doc_id, _), values in zip(rows, signals)
    ]
    assert_rows_equal(scored.select("doc_id", "score"), expected)
    assert "Exchange" not in get_physical_plan(scored)


def test_filter_keeps_prose_and_preserves_columns(spark, classifier):
    docs = make_documents_df(
        spark,
        [
            (1, generate_text("new", 50)),
            (2, generate_text("new", 50).upper().replace(" ", "!! ")),
        ],
    )
    assert (
        filter_by_quality_score(docs, classifier).collect()
        == docs.where("doc_id = 1").collect()
    )
    assert (
        score_quality(docs.where("doc_id = 2"), classifier).first().weakest_term
        in classifier.term_names
    )
    assert filter_by_quality_score(docs.limit(0), classifier).isEmpty()


def test_save_and_load_preserve_scores(spark, classifier, tmp_path):
    classifier.save(spark, str(tmp_path / "model.json"))
    loaded = QualityClassifier.load(spark, str(tmp_path / "model.json"))
    docs = make_documents_df(spark, EXAMPLES)
    assert (
        score_quality(docs, loaded).collect()
        == score_quality(docs, classifier).collect()
    )


def test_fit_is_invariant_to_duplicates_invalid_labels_and_partitioning(
    spark, classifier
):
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [*EXAMPLE_LABELS * 2, (0, 1), (1, None), (2, 7), (None, 0), (500, 1)],
    )
    docs = make_documents_df(
        spark, [*EXAMPLES, *EXAMPLES[:1] * 50, (None, "no id")]
    ).repartition(5)
    model = fit_quality_classifier(docs, with_conflicting_columns(labels)).model
    assert model.intercept == classifier.model.intercept
    assert all(
        np.array_equal(table, classifier.model.tables[term])
        for term, table in model.tables.items()
    )


@pytest.mark.parametrize(
    "labels, low, high",
    [([], 0.5, 0.5), ([(1, 1), (2, 1)], 0.9, 1), ([(0, 0), (3, 0)], 0, 0.1)],
)
def test_too_few_labels_give_constant_score(spark, labels, low, high):
    docs = make_documents_df(spark, [*EXAMPLES[:5], (5, None)])
    scored = score_quality(
        docs, fit_quality_classifier(docs, make_df(spark, LABELS_SCHEMA, labels))
    )
    assert all(low <= row.score <= high for row in scored.collect())


def test_sample_respects_max_examples_with_duplicate_ids(spark):
    docs = make_documents_df(spark, [(1, generate_text(n, n + 1)) for n in range(50)])
    model = fit_quality_classifier(
        docs, make_df(spark, LABELS_SCHEMA, [(1, 1)]), max_examples=5
    ).model
    assert len(model.edges[0]) == 4


def test_held_out_accuracy(spark, data_root):
    scores = queries.quality_scores(spark, str(data_root / "sf0.1")).toPandas()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(data_root / "sf0.1" / "labels.parquet")
    )
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )
    assert held_out[held_out.quality == 1].predicted.mean() > 0.99
    assert held_out[held_out.quality == 0].predicted.mean() < 0.05


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    labels = pd.read_parquet(data_dir / "labels.parquet")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.assign(
        quality=labels.quality.where(~held_out, 1 - labels.quality)
    ).to_parquet(tmp_path / "labels.parquet")
    pd.read_parquet(
        data_dir / "documents.parquet", columns=["doc_id", "text"]
    ).to_parquet(tmp_path / "documents.parquet")
    scores = queries.quality_scores(spark, str(data_dir)).collect()
    assert {row.doc_id for row in scores if row.held_out} & set(labels.doc_id) == set(
        labels.doc_id[held_out]
    )
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), scores)


def test_drop_explanations_match_mean_term_contributions_per_group(spark, classifier):
    rows = EDGE_CASE_DOCUMENTS + EXAMPLES[:12]
    model = classifier.model
    contributions_by_group = {}
    for (doc_id, _), signals in zip(
        rows, compute_text_signals(pa.array([text or "" for _, text in rows]))
    ):
        bins = [bisect_left(edges, value) for edges, value in zip(model.edges, signals)]
        contributions = [
            table[tuple(bins[feature] for feature in term)]
            for term, table in model.tables.items()
        ]
        kept_and_dropped = contributions_by_group.setdefault(
            None if doc_id is None else doc_id % 2, ([], [])
        )
        kept_and_dropped[reference_score(model, signals) < 0.3].append(contributions)
    expected = [
        (
            group,
            *map(len, kept_and_dropped),
            term,
            *(
                np.mean(subset, axis=0)[term_index] if subset else None
                for subset in kept_and_dropped
            ),
        )
        for group, kept_and_dropped in contributions_by_group.items()
        for term_index, term in enumerate(classifier.term_names)
    ]
    docs = make_documents_df(spark, rows).selectExpr("*", "pmod(doc_id, 2) AS term")
    assert_rows_equal(
        explain_dropped_documents(docs, classifier, ["term"]).selectExpr(
            "group.term AS id", "* EXCEPT (group)"
        ),
        expected,
    )
    assert (
        explain_dropped_documents(docs, classifier).first().n_kept
        == filter_by_quality_score(docs, classifier).count()
    )
    assert explain_dropped_documents(docs.limit(0), classifier).isEmpty()
