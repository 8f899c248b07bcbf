"""Tests for quality counts, quantile sketches and adaptive thresholds."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from featuretable.llm import queries, sketches
from featuretable.llm.quality import (
    COUNT_COLUMNS,
    RULES,
    drop_low_quality,
    fit_thresholds,
    apply_quality_rules,
    measure_quality,
    build_quality_sketches,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def brute_force(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbols, capitals = (
        len(re.findall(pattern, text)) for pattern in ("[#*$%&|<>]", "[A-Z]")
    )
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        len(lines),
        capitals,
    )


def make_corpus_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string, lang string, source string", rows)
    )


def test_counts_match_reference(spark):
    texts = [
        "a a a a a",
        "a a a a a a",
        "a b c d e\n\n \n \na b c d e\na b c d e\r\nf",
        "a b c",
        "d e",
        "<A>#|\n<A>#|",
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts)]
    counts_df = measure_quality(make_documents_df(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_rows_equal(
        counts_df, [(doc_id, *brute_force(text or "")) for doc_id, text in rows]
    )


def test_merged_sketches_estimate_quantiles_within_relative_accuracy(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 4000), np.zeros(1000))
    df = make_df(
        spark,
        "name string, part int, value double",
        [("x", n % 7, v) for n, v in enumerate([*values, None])],
    )
    merged = sketches.merge(
        sketches.build_sketch(df, ["name", "part"], "value"), ["name"]
    )
    _, count, *estimates = sketches.estimate_quantiles(
        merged, ["name"], low=0.1, middle=0.5, high=0.99
    ).first()
    assert count == len(values)
    assert estimates == pytest.approx(
        np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf"),
        rel=sketches.RELATIVE_ACCURACY,
    )


def test_thresholds_adapt_to_language_and_source(spark):
    def plain_text(seed):
        return generate_text(seed, 60)

    def markup_text(seed):
        return plain_text(seed).replace(" ", "* ")

    def long_word_text(seed):
        return plain_text(seed).replace(" ", "verwaltung ")

    def repetitive_text(n_words):
        return f"a b c d e {generate_text('filler', n_words - 10)} a b c d e"

    baselines = [
        (plain_text, "en", "news"),
        (markup_text, "en", "code"),
        (long_word_text, "de", "news"),
        (plain_text, None, None),
    ]
    cases = [
        ((make_text(seed), *group), False, [])
        for make_text, *group in baselines
        for seed in range(60)
    ]
    cases += [
        ((markup_text("odd"), "en", "news"), False, ["symbols"]),
        ((markup_text("odd"), None, None), False, ["symbols"]),
        ((long_word_text("odd"), "en", "news"), False, ["word_length"]),
        ((long_word_text("odd"), "de", "small"), False, []),
        ((generate_text("odd", 60), "de", "small"), False, ["word_length"]),
        ((generate_text("odd", 60).upper(), "rare", "small"), False, ["capitals"]),
        (
            ("\n".join(generate_text("odd", 20).split() * 3), "en", "news"),
            True,
            ["duplicate_lines"],
        ),
        ((generate_text("odd", 9), "en", "news"), True, []),
        ((generate_text("odd", 10), "en", "news"), False, []),
        ((repetitive_text(49), "en", "news"), True, []),
        ((repetitive_text(50), "en", "news"), False, []),
        ((None, "only", "nulls"), True, []),
    ]
    docs = make_corpus_df(
        spark, [(doc_id, *case[0]) for doc_id, case in enumerate(cases)]
    )
    expected = [
        (doc_id, failed, violations, not (failed or violations))
        for doc_id, (_, failed, violations) in enumerate(cases)
    ]
    assert_rows_equal(
        apply_quality_rules(measure_quality(docs)).select(
            "doc_id", "base_failed", "broken_rules", "kept"
        ),
        expected,
    )
    assert_rows_equal(
        drop_low_quality(docs),
        [row for row in docs.collect() if expected[row.doc_id][-1]],
    )


def reference_keep_flags(docs):
    """Return each document's keep flag, using exact quantiles rounded to the sketch's bucket values."""
    docs = docs.join(
        pd.DataFrame(map(brute_force, docs.text.fillna("")), columns=COUNT_COLUMNS)
    )
    keep_flags = (docs.n_words >= 10) & (5 * docs.n_repeat_words <= docs.n_words)
    non_empty = docs[docs.n_words > 0]
    gamma = 1.01 / 0.99

    def quantile(values, probability):
        value = np.quantile(values, probability, method="inverted_cdf")
        return value and gamma ** np.ceil(np.log(value) / np.log(gamma)) * 2 / (
            1 + gamma
        )

    for (lang, _), group in non_empty.groupby(["lang", "source"]):
        baseline = next(
            rows
            for rows in (group, non_empty[non_empty.lang == lang], non_empty)
            if len(rows) >= 50
        )
        for rule in RULES:
            lower, median, upper = (
                quantile(baseline[rule.part] / baseline[rule.whole], p)
                for p in (0.25, 0.5, 0.75)
            )
            margin = 3 * (
                upper
                - lower
                + quantile(np.sqrt(baseline[rule.part] + 1) / baseline[rule.whole], 0.9)
            )
            length_weight = np.sqrt(np.minimum(group.n_words / 50, 1))
            value = (
                median + (group[rule.part] / group[rule.whole] - median) * length_weight
            )
            keep_flags[group.index] &= value.between(
                lower - margin if rule.two_sided else -np.inf, upper + margin
            )
    return keep_flags


def test_verdicts_match_reference_and_every_threshold_is_learned(spark, data_root):
    data_dir = data_root / "sf0.1"
    docs_pdf = pd.read_parquet(data_dir / "documents.parquet")
    docs = queries.read_table(spark, str(data_dir), "documents")
    keep_flags = reference_keep_flags(docs_pdf)
    assert_rows_equal(
        queries.quality_verdicts(spark, str(data_dir)).select("doc_id", "kept"),
        zip(docs_pdf.doc_id, keep_flags),
    )
    assert_rows_equal(
        drop_low_quality(docs).select("doc_id"), zip(docs_pdf.doc_id[keep_flags])
    )
    thresholds = fit_thresholds(build_quality_sketches(measure_quality(docs))).collect()
    assert all(
        len({row.limits[rule.name].high for row in thresholds}) > 20 for rule in RULES
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(measure_quality(make_corpus_df(spark, []))).isEmpty()


def test_verdicts_agree_with_quality_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    verdicts = queries.quality_verdicts(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        verdicts.where("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
        .collect()
    )
    assert keep_rates[1] > 0.99
    assert keep_rates[0] < 0.1
