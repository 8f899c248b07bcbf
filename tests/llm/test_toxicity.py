"""Tests for the toxicity classifier. The toxic words in these texts are made up."""

import math
import random
import string
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from featuretable.llm import queries, toxicity
from featuretable.llm.char_grams import extract_char_ngrams
from featuretable.llm.toxicity import PENALTY, THRESHOLD, drop_toxic, fit_toxicity
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

TOXIC_WORDS = ("zworx", "Quyzzle", "vxjöw")


def labels(spark, rows):
    return with_conflicting_columns(make_df(spark, "doc_id long, toxic int", rows))


def features(*texts):
    return sorted(
        feature
        for _, feature_ids in extract_char_ngrams(pa.array(texts))[1]
        for feature in feature_ids.tolist()
    )


def test_ngrams_stay_within_words_and_ignore_case_and_punctuation():
    assert len(features("abcd")) == 1 + 4 + 3 + 2 + 1
    assert features("Über, GUT!") == features("gut über") == features("gut", "", "über")


def test_classifies_unseen_and_edge_case_texts(spark):
    training_rows = [
        (
            doc_id,
            generate_text(doc_id, 40)
            + f" {TOXIC_WORDS[doc_id % 3]}" * (doc_id % 4 == 0),
        )
        for doc_id in range(400)
    ]
    label_rows = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)),
        (0, 0),
        (1, None),
        (None, 1),
        (-2, 0),
        (777, 1),
    ]
    model = fit_toxicity(
        make_documents_df(spark, [*training_rows, *EDGE_CASE_DOCUMENTS]),
        labels(spark, label_rows),
        max_examples=300,
    )

    clean = [
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, generate_text(("new", doc_id), 40)) for doc_id in range(50)),
    ]
    toxic = [
        (1, f"{generate_text('a', 40)} ZWORX!"),
        (2, "quyzzles"),
        (None, generate_text("b", 5000) + " vxjöw" * 100),
    ]
    docs = make_documents_df(spark, [*clean, *toxic])
    assert_rows_equal(
        drop_toxic(docs, model), make_documents_df(spark, clean).collect()
    )
    scores = dict(docs.select("text", model.score()).collect())
    assert scores[None] == scores[""]
    assert all(0 <= score <= 1 for score in scores.values())


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.0), ([(1, 0), (2, 0)], 0.0), ([(1, 1), (2, 0)], 1 / 3)]
)
def test_score_is_constant_without_significant_features(spark, known, score):
    docs = make_documents_df(spark, [(1, "one"), (2, "two")])
    model = fit_toxicity(docs, labels(spark, known))
    assert [row[0] for row in docs.select(model.score()).collect()] == pytest.approx(
        [score] * 2, abs=0.02
    )
    assert drop_toxic(make_documents_df(spark, []), model).isEmpty()


def reference_log_count_ratios(examples):
    """Return the log-count ratio of each n-gram whose 2x2 contingency table is significant under the G-test."""
    features_by_class = [
        [set(features(text)) for text, label in examples if label == class_label]
        for class_label in (0, 1)
    ]
    class_sizes = np.array([len(class_docs) for class_docs in features_by_class])
    toxic_prior = len(features_by_class[1]) / len(examples)
    doc_freqs = [
        Counter(feature for doc_features in class_docs for feature in doc_features)
        for class_docs in features_by_class
    ]
    ratios = {}
    for feature in doc_freqs[0] | doc_freqs[1]:
        n_clean, n_toxic = present = np.array([counts[feature] for counts in doc_freqs])
        observed = np.array([present, class_sizes - present])
        expected = np.outer(observed.sum(axis=1), class_sizes) / len(examples)
        if (
            2
            * sum(
                n * math.log(n / n_expected)
                for n, n_expected in zip(observed.flat, expected.flat)
                if n
            )
            >= 10.83
        ):
            ratios[feature] = math.log(
                (n_toxic + toxic_prior)
                / class_sizes[1]
                / ((n_clean + 1 - toxic_prior) / class_sizes[0])
            )
    return ratios


def test_ratios_weights_and_scores_match_reference(spark):
    examples = [
        (
            generate_text(n, 30) + f" {TOXIC_WORDS[n % 3]}" * (n % 4 == 0),
            int(n % 4 == 0),
        )
        for n in range(120)
    ]
    docs = make_documents_df(spark, enumerate(text for text, _ in examples))
    model = fit_toxicity(docs, labels(spark, enumerate(label for _, label in examples)))
    ratios = reference_log_count_ratios(examples)
    assert dict(zip(model.features.tolist(), model.ratios)) == pytest.approx(ratios)

    def vectorize(text):
        counts = Counter(features(text))
        return [
            math.sqrt(counts[feature] * 1000 / (len(text) + 500)) * ratios[feature]
            for feature in model.features
        ]

    matrix = np.array([vectorize(text) for text, _ in examples])
    scores = 1 / (1 + np.exp(-matrix @ model.weights - model.intercept))
    assert_rows_equal(docs.select("doc_id", model.score()), enumerate(scores.tolist()))
    gradient = (
        matrix.T @ (scores - [label for _, label in examples]) + PENALTY * model.weights
    )
    assert np.abs(gradient).max() < 0.01

    filler = "harmless words " * 700_000
    texts = pa.array([filler + filler, f"{filler}{' '.join(TOXIC_WORDS)} {filler}"])
    tracemalloc.start()
    clean_score, toxic_score = model.probabilities(texts).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert clean_score < THRESHOLD < toxic_score and peak < 100 * 2**20


def test_feature_selection_keeps_all_significant_ngrams(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(3_500)]
    texts = [" ".join(rng.sample(words, len(words))) for _ in range(5)] + [
        generate_text(n, 10) for n in range(5)
    ]
    model = fit_toxicity(
        make_documents_df(spark, enumerate(texts)),
        labels(spark, [(n, int(n < 5)) for n in range(10)]),
    )
    assert len(model.features) > 2**16
    assert set(features(*words)) - set(features(*texts[5:])) <= set(
        model.features[model.vectors(pa.array(texts))[1]]
    )


def test_training_sample_excludes_only_verified_duplicates(spark):
    shared_footer_texts = [
        f"{generate_text(n, 20)} {generate_text('footer', 40)}" for n in range(30)
    ]
    original = generate_text("original", 400)
    texts = [
        *shared_footer_texts,
        original,
        original,
        *(replace_random_words(original, 1, n) for n in range(5)),
    ]
    labels_df = labels(spark, [(n, 0) for n in range(len(texts))])
    sampled_texts = [
        row.text
        for row in toxicity._sample_training_examples(
            make_documents_df(spark, enumerate(texts)), labels_df, 100
        ).collect()
    ]
    assert set(shared_footer_texts) < set(sampled_texts) and len(sampled_texts) == 31


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    labels_pdf = pd.read_parquet(data_dir / "labels.parquet")
    held_out = labels_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    labels_pdf.assign(
        toxic=labels_pdf.toxic.where(~held_out, 1 - labels_pdf.toxic)
    ).to_parquet(tmp_path / "labels.parquet")
    pd.read_parquet(
        data_dir / "documents.parquet", columns=["doc_id", "text"]
    ).to_parquet(tmp_path / "documents.parquet")
    assert_rows_equal(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, str(data_dir)).collect(),
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    scored = (
        queries.toxicity_scores(spark, data_dir).join(labels_df, "doc_id").toPandas()
    )
    assert (scored.predicted == (scored.score >= THRESHOLD)).all()
    held_out = scored[scored.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.toxic[held_out.predicted == 1].mean() > 0.95
