"""Build a Merkle manifest of a dataset: one root digest and an inclusion proof for each row.

Given a trusted root, any row can be verified from its proof alone. Each group of rows, such as a language, has its own
subroot, so two releases can also be compared group by group.

The tree is built in SQL, in aligned blocks of consecutive nodes. A block stores each level as one string of hex
digests. A parent is the hash of a fixed-width substring, and a node's siblings are the substrings on either side of it.
The block roots are the leaves of the next tier of blocks. Proofs are propagated down tier by tier, using joins with
one row per block, so per-row proofs are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretable.functions.expressions import column
from featuretable.operators.numbering import add_row_positions
from featuretable.runtime import broadcast_if_small, materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_LENGTH = 64


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: ``arity`` children per parent and ``block_levels`` levels per block. Only arity affects digests."""

    arity: int = 2
    block_levels: int = 8

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "A tree needs an arity of at least 2 and blocks of at least one level."
            )

    @property
    def block_nodes(self) -> int:
        """The number of nodes in the bottom level of a full block."""
        return self.arity**self.block_levels


def leaf_digest(*values: Column) -> Column:
    """Return the SHA-256 of the values, each encoded as ``<UTF-8 byte count>:<text>``, or as ``-`` if null."""
    texts = (value.cast("string") for value in values)
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    )
    return F.sha2(F.concat(*encoded), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from a leaf and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def _slice_nodes(level: Column, start: Column, count: Column | int) -> Column:
    """Return up to ``count`` consecutive digests of a level, beginning at node ``start``."""
    return F.substring(
        level,
        (start * _DIGEST_LENGTH + 1).cast("int"),
        (F.lit(count) * _DIGEST_LENGTH).cast("int"),
    )


def _concat_digests(digests: Column) -> Column:
    """Concatenate digests and cast to binary, so that ``substring`` can index by byte without scanning characters."""
    return F.array_join(digests, "").cast("binary")


def _hash_parent_level(level: Column, arity: int) -> Column:
    child_starts = F.sequence(
        F.lit(0), (F.length(level) / _DIGEST_LENGTH).cast("int") - 1, F.lit(arity)
    )
    return _concat_digests(
        F.transform(
            child_starts, lambda start: F.sha2(_slice_nodes(level, start, arity), 256)
        )
    )


def _build_blocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Group nodes by position into one row per ``block``, with its ``levels`` from the bottom up to the block root."""
    block = F.expr(f"position DIV {shape.block_nodes}").alias("block")
    n_blocks = F.expr(f"(group_size - 1) DIV {shape.block_nodes} + 1").alias("n_blocks")
    members = F.collect_list(F.struct("position", "digest", "payload"))
    sorted_members = F.array_sort(
        members, lambda left, right: (left["position"] - right["position"]).cast("int")
    )
    grouped = nodes.groupBy("group", block, n_blocks).agg(
        sorted_members.alias("members")
    )

    def append_parent_level(levels: Column, _: Column) -> Column:
        # A block's only node must still be hashed if other blocks have nodes on the same level.
        top_level = F.element_at(levels, -1)
        is_subroot = (F.length(top_level) == _DIGEST_LENGTH) & (F.col("n_blocks") == 1)
        return F.when(is_subroot, levels).otherwise(
            F.array_append(levels, _hash_parent_level(top_level, shape.arity))
        )

    steps = F.array_repeat(F.lit(0), shape.block_levels)
    levels = F.aggregate(
        steps, F.array(_concat_digests(F.col("members.digest"))), append_parent_level
    ).alias("levels")
    payloads = F.col("members.payload").alias("payloads")
    return materialize(grouped.select("group", "block", "n_blocks", payloads, levels))


def _get_block_roots(blocks: DataFrame) -> DataFrame:
    """Return each block's root as a node of the next tier, with the block index as its position and ``payload``."""
    digest = "string(element_at(levels, -1)) AS digest"
    return blocks.selectExpr(
        "group",
        "block AS position",
        "n_blocks AS group_size",
        "block AS payload",
        digest,
    )


def _build_tiers(nodes: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Build the blocks of each tier, from the leaves up until every group fits in a single block."""
    tiers = [_build_blocks(nodes, shape)]
    max_blocks = tiers[0].agg(F.max("n_blocks")).first()[0] or 1
    while max_blocks > 1:
        tiers.append(_build_blocks(_get_block_roots(tiers[-1]), shape))
        max_blocks = (max_blocks - 1) // shape.block_nodes + 1
    return tiers


def _get_siblings(levels: Column, index: Column, arity: int) -> Column:
    """Return the ``left`` and ``right`` siblings at each level on the path from node ``index`` to the block root."""

    def get_level_siblings(level: Column, height: Column) -> Column:
        ancestor = F.floor(index / F.pow(F.lit(arity), height))
        n_left = ancestor % arity
        left = _slice_nodes(level, ancestor - n_left, n_left)
        right = _slice_nodes(level, ancestor + 1, arity - 1 - n_left)
        return F.struct(
            left.cast("string").alias("left"), right.cast("string").alias("right")
        )

    return F.slice(F.transform(levels, get_level_siblings), 1, F.size(levels) - 1)


def _propagate_proofs(
    tiers: Sequence[DataFrame], top_nodes: DataFrame, arity: int
) -> DataFrame:
    """Extend the ``proof`` of each group's top node down to its leaves, passing ``roots`` through unchanged."""

    def attach_proof(payload: Column, index: Column) -> Column:
        digest = _slice_nodes(F.col("levels")[0], index, 1).cast("string")
        proof = F.concat(_get_siblings(F.col("levels"), index, arity), "proof")
        return F.struct(
            payload.alias("payload"), digest.alias("digest"), proof.alias("proof")
        )

    nodes = top_nodes.withColumn("payload", F.lit(0).cast("long"))
    for blocks in reversed(tiers):
        parent_proofs = nodes.select(
            "group", F.col("payload").alias("block"), "proof", "roots"
        ).hint("merge")
        joined = blocks.join(parent_proofs, ["group", "block"])
        nodes = joined.select(
            "group", "roots", F.inline(F.transform("payloads", attach_proof))
        )
    return nodes


def _build_subroot_proofs(subroots: DataFrame, shape: TreeShape) -> DataFrame:
    """Return each ``group`` with the ``proof`` from its subroot to the overall root, and both digests as ``roots``."""
    nodes = subroots.select(
        F.lit(0).alias("group"), F.col("group").alias("payload"), "digest"
    )
    tiers = _build_tiers(add_row_positions(nodes, ["payload"]), shape)
    empty_proof = F.array().cast("array<struct<left: string, right: string>>")
    root_node = _get_block_roots(tiers[-1]).select(
        "group", empty_proof.alias("proof"), F.col("digest").alias("roots")
    )
    proofs = _propagate_proofs(tiers, root_node, shape.arity)
    return proofs.selectExpr(
        "payload AS group", "proof", "struct(digest AS subroot, roots AS root) AS roots"
    )


def _build_row_tiers(
    df: DataFrame,
    fields: Sequence[str],
    key: str,
    group: str,
    payload: Column,
    shape: TreeShape,
) -> list[DataFrame]:
    leaves = df.select(
        F.struct(column(group).alias("name")).alias("group"),
        column(key).alias("key"),
        leaf_digest(*map(column, fields)).alias("digest"),
        payload.alias("payload"),
    )
    return _build_tiers(add_row_positions(leaves, ["key", "digest"], ["group"]), shape)


def build_manifest(
    df: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    key: str = "doc_id",
    group: str = "lang",
    keep: Sequence[str] = (),
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return each row's ``key``, ``group`` and ``keep`` columns with its ``leaf``, ``subroot``, ``root`` and ``proof``.

    A leaf is the :func:`leaf_digest` of the full ``fields`` values, so null and empty strings hash differently. Within
    a group, leaves are sorted by key (nulls first) and then by digest; duplicate rows each get a leaf. Each run of
    ``arity`` nodes (the last may be shorter) is replaced by the hash of its hex digests until one node remains.
    Subroots are sorted by group (nulls first) and combined into the root in the same way. A proof lists the ``left``
    and ``right`` siblings at each level.

    An empty input has no entries and no root. Other columns are ignored, regardless of their names.
    """
    passthrough_cols = list(dict.fromkeys([key, group, *keep]))
    if conflicts := {name.lower() for name in passthrough_cols} & {
        "leaf",
        "subroot",
        "root",
        "proof",
    }:
        raise ValueError(
            f"The manifest has its own columns {sorted(conflicts)}; rename those that are to be kept."
        )
    tiers = _build_row_tiers(
        df, fields, key, group, F.struct(*map(column, passthrough_cols)), shape
    )
    proofs = _propagate_proofs(
        tiers, _build_subroot_proofs(_get_block_roots(tiers[-1]), shape), shape.arity
    )
    return proofs.select("payload.*", F.col("digest").alias("leaf"), "roots.*", "proof")


def compute_group_roots(
    df: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    key: str = "doc_id",
    group: str = "lang",
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return each ``group`` with the same ``subroot`` and ``root`` as :func:`build_manifest`, without per-row proofs.

    A proof shows that a row belongs to a release, but not that a copy is complete: rows may have been removed along
    with their entries. A copy is complete if it reproduces the published root; otherwise, the subroots show which
    groups differ.
    """
    tiers = _build_row_tiers(df, fields, key, group, F.lit(0), shape)
    return _build_subroot_proofs(_get_block_roots(tiers[-1]), shape).select(
        F.col("group.name").alias(group), "roots.*"
    )


def compare_manifests(
    old: DataFrame, new: DataFrame, key: str = "doc_id", group: str = "lang"
) -> DataFrame:
    """Return each ``key`` (including null) whose rows differ between two releases, using only their full manifests.

    ``n_removed`` and ``n_added`` count the key's leaves, including duplicates. ``change`` is ``added``, ``removed``, or
    ``changed`` if both apply. A row that moves to another group counts as changed. Groups with equal subroots are not
    shuffled, and proofs are not read. Each manifest is scanned twice, so persist them first; either may be empty.
    """

    def select_signed_entries(manifest: DataFrame, sign: int) -> DataFrame:
        cols = (
            F.struct(column(group).alias("name")),
            column(key),
            "leaf",
            "subroot",
            F.lit(sign),
        )
        return manifest.select(*cols).toDF("group", "key", "leaf", "subroot", "sign")

    combined = select_signed_entries(old, -1).union(select_signed_entries(new, 1))
    subroots = combined.groupBy("group", "subroot").agg(
        (F.min("sign") == F.max("sign")).alias("is_unmatched")
    )
    candidates = combined.join(
        broadcast_if_small(subroots.filter("is_unmatched").select("group")),
        "group",
        "semi",
    )
    leaf_deltas = (
        candidates.groupBy("group", "key", "leaf")
        .agg(F.sum("sign").alias("gained"))
        .filter("gained != 0")
    )
    agg_exprs = (
        F.expr("sum(greatest(-gained, 0)) AS n_removed"),
        F.expr("sum(greatest(gained, 0)) AS n_added"),
    )
    change = F.expr(
        "CASE WHEN n_removed = 0 THEN 'added' WHEN n_added = 0 THEN 'removed' ELSE 'changed' END AS change"
    )
    return (
        leaf_deltas.groupBy("key")
        .agg(*agg_exprs)
        .select(F.col("key").alias(key), "n_removed", "n_added", change)
    )


def audit_rows(
    df: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    key: str = "doc_id",
) -> DataFrame:
    """Verify a full or partial copy of a dataset against a manifest and a trusted ``root``.

    Returns each ``key`` (including null) with its ``n_rows`` in the copy, its ``n_entries`` in the manifest and the
    first ``status`` that applies: ``forged`` (an entry's proof does not reproduce the root), ``unlisted``, ``missing``,
    ``changed`` (rows and entries differ in content or count) or ``intact``.
    """
    is_forged = ~compute_root_from_proof(F.col("leaf"), F.col("proof")).eqNullSafe(root)
    actual = df.select(
        column(key), leaf_digest(*map(column, fields)), F.lit(1), F.lit(0), F.lit(False)
    )
    expected = manifest.select(column(key), "leaf", F.lit(0), F.lit(1), is_forged)
    combined = actual.union(expected).toDF(
        "key", "leaf", "n_rows", "n_entries", "is_forged"
    )
    agg_exprs = [
        *(F.sum(name).alias(name) for name in ("n_rows", "n_entries")),
        F.max("is_forged").alias("is_forged"),
    ]
    leaf_counts = (
        combined.groupBy("key", "leaf")
        .agg(*agg_exprs)
        .withColumn("differs", F.expr("n_rows != n_entries"))
    )
    status = F.expr("""
        CASE WHEN is_forged THEN 'forged' WHEN n_entries = 0 THEN 'unlisted' WHEN n_rows = 0 THEN 'missing'
             WHEN differs THEN 'changed' ELSE 'intact' END""")
    key_counts = leaf_counts.groupBy("key").agg(
        *agg_exprs, F.max("differs").alias("differs")
    )
    return key_counts.select(
        F.col("key").alias(key), "n_rows", "n_entries", status.alias("status")
    )
