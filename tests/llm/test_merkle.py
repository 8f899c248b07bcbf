"""Tests for the Merkle manifest against a reference tree built level by level in pure Python."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from featuretable.llm.merkle import (
    TreeShape,
    audit_rows,
    build_manifest,
    compare_manifests,
    compute_root_from_proof,
    compute_group_roots,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def reference_leaf_hash(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, arity):
    """Return the root hash and each leaf's inclusion proof (left and right sibling hashes at each level)."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        nodes = [
            sha256_hex(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def reference_manifest(rows, arity=2):
    """Return each row with its leaf hash, subroot, root and inclusion proof."""
    languages = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows,
        key=lambda row: (row[0] is not None, row[0] or 0, reference_leaf_hash(row)),
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in languages]
    trees = [
        reference_merkle_tree([reference_leaf_hash(row) for row in group], arity)
        for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        (row, reference_leaf_hash(row), subroot, root, tuple(proof + subroot_proof))
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def make_corpus_rows(counts_by_lang):
    """Generate the given number of documents per language, with IDs whose numeric and lexicographic orders differ."""
    languages = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    return [
        (n * 37 % 1009 - 20, f"s{n % 3}", lang, n, generate_text(n, 3))
        for n, lang in enumerate(languages)
    ]


def make_edge_case_corpus_rows():
    languages = [None, "", "en", "～", "😀"]
    edge_case_rows = [
        (doc_id, None, languages[len(text or "") % 5], None, text)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    return edge_case_rows + [(7, "-", "en", 1, "same")] * 40 + [(None,) * 5]


def assert_manifest(manifest_df, rows, arity=2):
    actual = Counter(
        (*entry[:5], tuple(map(tuple, entry.proof))) for entry in manifest_df.collect()
    )
    assert actual == Counter(
        (row[0], row[2], *digests) for row, *digests in reference_manifest(rows, arity)
    )


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(2, 2), TreeShape(3, 2), TreeShape(5, 1)], ids=str
)
def test_manifest_matches_reference_for_group_sizes_near_block_boundaries(
    spark, small_tasks, shape
):
    rows = make_corpus_rows(
        {f"l{size}": size for size in (1, 2, 3, 4, 5, 8, 9, 10, 16, 17, 65, 257)}
    )
    assert_manifest(
        build_manifest(make_df(spark, SCHEMA, rows).repartition(5), shape=shape),
        rows,
        shape.arity,
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, small_tasks):
    rows = make_edge_case_corpus_rows()
    docs_df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows),
        "leaf",
        "root",
        "proof",
        "position",
        "digest",
        "payload",
    )
    manifest_df = build_manifest(docs_df, shape=TreeShape(2, 3))
    assert manifest_df.columns == ["doc_id", "lang", "leaf", "subroot", "root", "proof"]
    assert_manifest(manifest_df, rows)
    assert manifest_df.filter(
        compute_root_from_proof(F.col("leaf"), F.col("proof")) != F.col("root")
    ).isEmpty()
    assert "Python" not in get_physical_plan(manifest_df)


def test_handles_single_row_and_empty_input(spark):
    row = (1, "web", "en", 2, "hi")
    leaf = sha256_hex("1:1", "3:web", "2:en", "1:2", "2:hi")
    assert_rows_equal(
        build_manifest(make_df(spark, SCHEMA, [row])), [(1, "en", leaf, leaf, leaf, [])]
    )
    assert build_manifest(make_df(spark, SCHEMA, [])).isEmpty()


def test_audit_against_stored_manifest_reports_all_mismatch_types(spark, tmp_path):
    rows = [
        (doc_id, "web", "en", 4, f"text {doc_id}")
        for doc_id in (None, 1, 2, 3, 4, 5, 5, 6)
    ]
    build_manifest(make_df(spark, SCHEMA, rows)).write.parquet(
        str(tmp_path / "manifest")
    )
    manifest_df = spark.read.parquet(str(tmp_path / "manifest"))
    # Simulate tampering: edit document 2, drop 3, duplicate 4, add 7, and edit both 6 and its manifest entry.
    forged_row = (6, "web", "en", 4, "forged")
    tampered_rows = [
        *rows[:2],
        (2, "web", "en", 4, "edited"),
        rows[4],
        *rows[4:7],
        forged_row,
        (7, "web", "en", 3, "new"),
    ]
    tampered_manifest_df = manifest_df.withColumn(
        "leaf",
        F.when(F.col("doc_id") == 6, reference_leaf_hash(forged_row)).otherwise(
            F.col("leaf")
        ),
    )
    assert_rows_equal(
        audit_rows(
            make_df(spark, SCHEMA, tampered_rows),
            tampered_manifest_df,
            manifest_df.first().root,
        ),
        [
            (None, 1, 1, "intact"),
            (1, 1, 1, "intact"),
            (2, 1, 1, "changed"),
            (3, 0, 1, "missing"),
            (4, 2, 1, "changed"),
            (5, 2, 2, "intact"),
            (6, 1, 1, "forged"),
            (7, 1, 0, "unlisted"),
        ],
    )


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="arity"):
        TreeShape(arity=1)
    with pytest.raises(ValueError, match="root"):
        build_manifest(make_df(spark, f"{SCHEMA}, root string", []), keep=["root"])


def test_group_roots_match_reference_and_detect_missing_row(spark):
    rows = make_edge_case_corpus_rows() + make_corpus_rows({"de": 9})
    roots_df = compute_group_roots(
        with_conflicting_columns(make_df(spark, SCHEMA, rows[:-1])),
        shape=TreeShape(block_levels=3),
    )
    full_roots, truncated_roots = (
        {(entry[0][2], *entry[2:4]) for entry in reference_manifest(corpus)}
        for corpus in (rows, rows[:-1])
    )
    assert_rows_equal(roots_df, truncated_roots)
    assert {
        lang
        for lang, _ in {entry[:2] for entry in full_roots}
        - {entry[:2] for entry in truncated_roots}
    } == {"de"}
    assert compute_group_roots(make_df(spark, SCHEMA, [])).isEmpty()


def test_manifest_diff_matches_row_diff(spark):
    def make_manifest_df(rows):
        entries = (
            [
                (row[0], row[2], leaf, subroot)
                for row, leaf, subroot, *_ in reference_manifest(rows)
            ]
            if rows
            else []
        )
        return with_conflicting_columns(
            make_df(
                spark, "doc_id long, lang string, leaf string, subroot string", entries
            )
        )

    def diff_rows(old_rows, new_rows):
        removed, added = (
            Counter(row[0] for row in (Counter(left) - Counter(right)).elements())
            for left, right in [(old_rows, new_rows), (new_rows, old_rows)]
        )
        change_types = {
            (False, True): "added",
            (True, False): "removed",
            (True, True): "changed",
        }
        return [
            (
                doc_id,
                removed[doc_id],
                added[doc_id],
                change_types[doc_id in removed, doc_id in added],
            )
            for doc_id in removed | added
        ]

    original_rows = (
        make_edge_case_corpus_rows()
        + make_corpus_rows({"de": 5, "fr": 3})
        + [(2001, "s", None, 1, "moves"), (2002, "s", "en", 1, None)]
    )
    updated_rows = (
        original_rows[:20]
        + original_rows[23:-5]
        + [(2001, "s", "es", 1, "moves"), (2002, "s", "en", 1, ""), (None,) * 5]
    )
    for old_rows, new_rows in [
        (original_rows, updated_rows),
        (original_rows, original_rows),
        ([], updated_rows),
    ]:
        assert_rows_equal(
            compare_manifests(make_manifest_df(old_rows), make_manifest_df(new_rows)),
            diff_rows(old_rows, new_rows),
        )
