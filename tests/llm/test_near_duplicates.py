"""Tests for ProbMinHash, connected components and near-duplicate clustering against an all-pairs reference."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from featuretable.llm import near_duplicates, queries
from featuretable.llm.components import connected_components
from featuretable.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from featuretable.llm.probminhash import (
    Shingles,
    probability_jaccard,
    compute_signatures,
)
from featuretable.runtime import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    replace_random_words,
    normalize_words,
    generate_text,
)
from tests.support import assert_rows_equal, make_df


def weights(items):
    return {item: 1 + math.log(count) for item, count in Counter(items).items()}


def reference_probability_jaccard(x, y):
    weight_pair_counts = Counter(
        (x.get(item, 0), y.get(item, 0)) for item in x.keys() | y.keys()
    )
    return sum(
        n_shared
        / sum(
            count * max(x_j / x_i, y_j / y_i)
            for (x_j, y_j), count in weight_pair_counts.items()
        )
        for (x_i, y_i), n_shared in weight_pair_counts.items()
        if x_i and y_i
    )


def compute_shingle_weights(text):
    words = normalize_words(text)
    return weights(
        tuple(words[start : start + 5]) or text or ""
        for start in range(max(len(words) - 4, 1))
    )


def find_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def reference_near_duplicates(rows):
    shingle_weights = [compute_shingle_weights(text) for _, text in rows]
    candidate_pairs = (
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if not shingle_weights[a].keys().isdisjoint(shingle_weights[b].keys())
    )
    component_by_node = find_connected_components(
        range(len(rows)),
        (
            (a, b)
            for a, b in candidate_pairs
            if reference_probability_jaccard(shingle_weights[a], shingle_weights[b])
            > 0.8 - 1e-9
        ),
    )
    for i, (doc_id, _) in enumerate(rows):
        member_ids = {rows[member][0] for member in component_by_node[i]} - {None}
        yield doc_id, min(member_ids, default=None), len(component_by_node[i])


@given(*[st.lists(st.integers(0, 12), min_size=1, max_size=40).map(sorted)] * 2)
def test_probability_jaccard_matches_reference(left, right):
    actual = probability_jaccard(np.array(left, np.uint64), np.array(right, np.uint64))
    assert actual == pytest.approx(
        reference_probability_jaccard(weights(left), weights(right))
    )


@pytest.mark.parametrize(
    "texts",
    [
        ("a " * 50 + "b c", "a " + "b " * 50 + "d"),
        (
            generate_text(0, 30_000),
            replace_random_words(generate_text(0, 30_000), 6000, 1),
        ),
    ],
)
def test_signatures_estimate_similarity_and_are_batch_independent(texts):
    left, right = compute_signatures(Shingles.of(pa.array(texts), 1), 4096)
    assert (left == right).mean() == pytest.approx(
        reference_probability_jaccard(*(weights(text.split()) for text in texts)),
        abs=0.025,
    )
    assert (compute_signatures(Shingles.of(pa.array(texts[:1]), 1), 4096) == left).all()


def test_finds_components_of_path_and_star_graphs_across_tasks(spark):
    nodes = random.Random(0).sample(range(-(10**9), 10**9), 400)
    edges = [
        *pairwise(nodes[:150]),
        *((nodes[150], leaf) for leaf in nodes[150:300]),
        *zip(nodes[300::2], nodes[301::2]),
    ]
    components_df = connected_components(
        make_df(spark, "a long, b long", edges), links_per_task=80
    )
    assert_rows_equal(
        components_df,
        [
            (node, min(component))
            for node, component in find_connected_components(nodes, edges).items()
        ],
    )


def test_clusters_match_all_pairs_reference(spark):
    rng = random.Random(0)
    base_text = generate_text("base", 200)
    shared_passage = generate_text("passage", 100)
    variants = [
        replace_random_words(base_text, rng.randint(1, 8), i) for i in range(120)
    ]
    second_order_variants = [
        replace_random_words(text, 3, ("again", i))
        for i, text in enumerate(variants[:60])
    ]
    boilerplate_texts = [
        f"{shared_passage} {generate_text(i, rng.randint(8, 60))}" for i in range(80)
    ]
    repetitive_texts = [
        f"{generate_text('lead', 40)} {(generate_text('line', 10) + ' ') * n_repeats}"
        for n_repeats in (1, 2, 3, 5, 9, 40)
    ]
    sliding_windows = [
        " ".join(generate_text("chain", 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    threshold_texts = [
        generate_text("edge", 84),
        generate_text("edge", 104),
        generate_text("beyond", 83),
        generate_text("beyond", 104),
    ]
    short_texts = [
        "Two words",
        "two, WORDS!",
        "two other",
        "!?",
        *[generate_text("copy", 50)] * 100,
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(
            [
                *variants,
                *second_order_variants,
                *boilerplate_texts,
                *repetitive_texts,
                *sliding_windows,
                *threshold_texts,
                *short_texts,
            ]
        ),
    ]
    assert_rows_equal(
        find_near_duplicates(make_documents_df(spark, rows)),
        reference_near_duplicates(rows),
    )


@pytest.mark.parametrize("crowd", [near_duplicates.CROWD, 2])
def test_clusters_boilerplate_documents_without_verifying_all_pairs(
    spark, monkeypatch, crowd
):
    rng = random.Random(0)
    paragraphs = [generate_text(("stock", i), 30) for i in range(24)]
    paragraph_indices = [sorted(rng.sample(range(24), 12)) for _ in range(400)]
    paragraph_indices += [indices[1:] for indices in paragraph_indices[:100]]
    texts = [" ".join(paragraphs[i] for i in indices) for indices in paragraph_indices]
    shingles = [set(map(hash, compute_shingle_weights(text))) for text in texts]
    pairs = list(combinations(range(500), 2))
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]

    original_verify = near_duplicates._verify
    candidate_counts = []

    def count_and_verify(candidates_df, *args):
        distinct_pairs_df = materialize(
            candidates_df.select("node", "pivot").distinct()
        )
        candidate_counts.append(distinct_pairs_df.count())
        return original_verify(distinct_pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", count_and_verify)
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    expected = [
        (doc_id, min(component), len(component))
        for doc_id, component in find_connected_components(range(500), edges).items()
    ]
    assert_rows_equal(
        find_near_duplicates(make_documents_df(spark, enumerate(texts))), expected
    )
    assert len(edges) >= 100 and sum(candidate_counts) < 0.05 * len(pairs)


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [(1, "the same text", source) for source in ("a", "b", None, "c")]
    input_dfs = (
        make_df(spark, "doc_id long, text string, source string", ordered_rows)
        for ordered_rows in (rows, rows[::-1])
    )
    (first,), (second,) = (
        drop_near_duplicates(df.coalesce(1)).collect() for df in input_dfs
    )
    assert first == second


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(0, 200)
    other_text = generate_text(1, 200)
    expected_rows = [(1, text), (1, other_text), (4, ""), (None, "alone")]
    docs_df = make_documents_df(
        spark,
        [
            (2, replace_random_words(text, 1, 0)),
            (None, text),
            (1, text),
            (5, None),
            (None, "alone"),
            *expected_rows,
        ],
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df), make_documents_df(spark, expected_rows).collect()
    )


def test_empty_input_produces_no_clusters(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_job_matches_all_pairs_reference(spark, data_root):
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    expected = reference_near_duplicates(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )
    assert_rows_equal(
        queries.near_duplicate_classes(spark, str(data_root / "sf0.001")),
        [row[:2] for row in expected],
    )
