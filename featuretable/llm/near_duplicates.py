"""Near-duplicate document clustering using ProbMinHash LSH banding and exact verification.

1. Compute a signature per text and bucket texts by band hash. Exact duplicates collapse into a single node.
2. Compare each bucket member with the bucket's pivot (its most central text). Verified edges form the initial clusters.
3. A bucket is unresolved if its non-pivot members still span several clusters. An exact prefix filter on their rarest
   shingles generates the remaining candidate pairs.
4. Boilerplate texts have no rare shingles, so they are paired only within their buckets, after oversized buckets are
   split on additional registers. Pairs with enough signature agreement are also verified, and their edges merge clusters.

Bucket sizes are never capped, yet neither large groups of near duplicates nor widely shared passages cause an all-pairs
comparison. Only boilerplate texts whose mutual similarity is just below the threshold remain quadratic. With the
default bands, the false negative rate is 1 in 10,000 for a pair at the threshold (1 in 1,500 if only step 4 can find
it) and about 1 in a million for a pair at 0.85. Pairs below the threshold are never linked.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuretable.functions.expressions import column
from featuretable.llm.arrays import iter_byte_slices, make_list_array, pack, unpack
from featuretable.llm.components import connected_components
from featuretable.llm.probminhash import (
    Shingles,
    compute_band_hashes,
    probability_jaccard,
    compute_signatures,
)
from featuretable.llm.tasks import (
    SLICE_BYTES,
    Batches,
    document_key,
    map_batches,
    map_column,
    map_texts,
    make_temp_column_name,
    exclude_documents,
)
from featuretable.operators.combine import union_all
from featuretable.runtime import broadcast_if_small, materialize, materialize_table

_EPSILON = 1e-9

# The prefix filter bins texts by total weight on a log scale with this base, and tests each bin as a group.
_SIZE_STEP = 1.02

# A shingle or bucket is a hot key if it would pair a text with more than this many others.
CROWD = 32

# A sketch has one byte for each of 64 register groups, stored bit-sliced as eight 64-bit integers.
_SKETCH_GROUPS, _GROUP_REGISTERS = 64, 3
_SKETCH_DEVIATIONS = 4

# A hot bucket is split separately on this many register groups, so a similar pair likely stays together in at least one.
_BRANCHES = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    registers_per_band: int = 6

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Return each text's LSH bucket for every band."""
        signatures = compute_signatures(
            Shingles.of(texts, self.shingle_words), self.bands * self.registers_per_band
        )
        return make_list_array(
            compute_band_hashes(signatures, self.bands).view(np.int64).ravel(),
            self.bands * np.arange(len(signatures) + 1),
        )

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's sorted shingle hashes, packed as binary."""
        return pack(*Shingles.of(texts, self.shingle_words))

    @property
    def least_agreement(self) -> float:
        """High-probability lower bound on the number of matching sketch groups for two similar texts."""
        match_prob = self.threshold**_GROUP_REGISTERS
        return _SKETCH_GROUPS * match_prob - _SKETCH_DEVIATIONS * math.sqrt(
            _SKETCH_GROUPS * match_prob * (1 - match_prob)
        )


def _find_candidates(doc_buckets: DataFrame) -> DataFrame:
    """Return the texts that share ``buckets`` with another text, each with a representative document ``key``.

    ``centrality`` is the total size of a text's shared buckets.
    """
    members = doc_buckets.selectExpr(
        "key.doc_id", "key.text_hash AS node", "explode(buckets) AS bucket"
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"), (F.min("node") < F.max("node")).alias("mixed")
    )
    collisions = members.join(
        broadcast_if_small(bucket_stats.filter("mixed").drop("mixed")), "bucket"
    )
    node_buckets = collisions.groupBy("node").agg(
        F.expr("struct(min(doc_id) AS doc_id, node AS text_hash) AS key"),
        F.expr("collect_set(struct(bucket, size)) AS shared"),
    )
    centrality = (
        "aggregate(shared.size, 0L, (total, size) -> total + size) AS centrality"
    )
    return materialize(
        node_buckets.selectExpr("node", "key", "shared.bucket AS buckets", centrality)
    )


def _compute_candidate_shingles(
    docs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute shingles for the candidates only. Rescanning the documents is cheaper than storing all their shingles."""
    texts = docs.select(document_key().alias("key"), "text")
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("key")), "key", "semi"
    )
    unique_texts = candidate_texts.selectExpr(
        "key.text_hash AS node", "text"
    ).dropDuplicates(["node"])
    return materialize_table(
        unique_texts.select(
            "node", map_texts("text", config.shingles, "binary").alias("shingles")
        )
    )


def _assign_bucket_pivots(candidates: DataFrame) -> DataFrame:
    """Pick the most central text of each ``bucket`` as its ``pivot`` and pair it with every other ``node`` there."""
    members = candidates.select(
        "node", "centrality", F.explode("buckets").alias("bucket")
    )
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("pivot")
    )
    return materialize(
        members.join(broadcast_if_small(pivots), "bucket")
        .filter("node != pivot")
        .drop("centrality")
    )


def _verify(pairs: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct (``node``, ``pivot``) pairs whose exact similarity meets the threshold."""

    def filter_similar(batches: Batches) -> Batches:
        for batch in batches:
            unpacked = (
                unpack(batch[name], np.uint64)
                for name in ("shingles", "pivot_shingles")
            )
            shingle_arrays = (
                [hashes[start:end] for start, end in pairwise(offsets)]
                for hashes, offsets in unpacked
            )
            similarities = np.fromiter(map(probability_jaccard, *shingle_arrays), float)
            yield batch.select(["node", "pivot"]).filter(
                similarities >= threshold - _EPSILON
            )

    node_shingles = shingles.select("node", "shingles")
    grouped_pairs = pairs.groupBy(F.least("node", "pivot"), F.greatest("node", "pivot"))
    unique_pairs = grouped_pairs.agg(
        F.min("node").alias("node"), F.max("pivot").alias("pivot")
    ).select("node", "pivot")
    # The pivot key can be heavily skewed. Join on it last, when rows are full size, so AQE splits the skewed partitions.
    pair_shingles = unique_pairs.join(node_shingles, "node").join(
        node_shingles.toDF("pivot", "pivot_shingles"), "pivot"
    )
    return map_batches(pair_shingles, filter_similar, "node long, pivot long")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(
        broadcast_if_small(components, 64 * components.count()), "node", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "node"))


def _find_unresolved_nodes(non_pivots: DataFrame, components: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket with a node of another component and may not have been compared with it."""
    labeled = _with_component(non_pivots, components)
    buckets = labeled.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("is_open")
    )
    return (
        labeled.join(broadcast_if_small(buckets.filter("is_open")), "bucket")
        .select("node", "component")
        .distinct()
    )


def _explode_shingles(batches: Batches) -> Batches:
    for batch in batches:
        for rows in iter_byte_slices(batch["shingles"], SLICE_BYTES):
            shingles = Shingles(*unpack(batch["shingles"][rows], np.uint64))
            totals = sum(
                np.bincount(text_idx, weights, len(shingles.offsets))
                for text_idx, _, weights in shingles.weighted()
            )
            for text_idx, hashes, weights in shingles.weighted():
                node_cols = {
                    name: batch[name][rows].take(text_idx)
                    for name in ("node", "component")
                }
                shingle_cols = {
                    "shingle": hashes.view(np.int64),
                    "weight": weights,
                    "total": totals[text_idx],
                }
                yield pa.record_batch(node_cols | shingle_cols)


def _compute_prefixes(texts: DataFrame, threshold: float) -> DataFrame:
    """Return each text's prefix: the shingles that could be the rarest it shares with a similar text in another component.

    ``rest`` summarizes the suffix starting at that shingle, in ascending frequency order: the shingle ``count``, their
    ``extra`` weight above 1 each, and the ``total`` weight of the whole text.
    """
    exploded = map_batches(
        texts,
        _explode_shingles,
        "node long, component long, shingle long, weight double, total double",
    )
    frequencies = exploded.groupBy("shingle").agg(
        F.count("*").alias("frequency"),
        (F.min("component") < F.max("component")).alias("is_shared"),
    )
    window = Window.partitionBy("node").orderBy(F.desc("frequency"), "shingle")
    suffix = F.struct(
        F.row_number().over(window).alias("count"),
        F.sum(F.col("weight") - 1).over(window).alias("extra"),
        "total",
    )
    # AQE only splits skewed shingle partitions in this join if the aggregated side is materialized as a table.
    ranked = exploded.join(
        materialize_table(frequencies.filter("is_shared")), "shingle"
    ).withColumn("rest", suffix)
    prefixes = ranked.filter(
        _max_weight_fraction(F.col("rest"), F.col("rest.count")) >= threshold - _EPSILON
    )
    return materialize(prefixes.select("shingle", "node", "component", "rest"))


def _max_weight_fraction(suffix: Column, shingles: Column) -> Column:
    """Return an upper bound on the fraction of a text's weight held by the given number of shingles from ``suffix``."""
    return F.least((shingles + suffix["extra"]) / suffix["total"], F.lit(1.0))


def _find_prefix_pairs(
    texts: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return cross-component (``node``, ``pivot``) candidate pairs, and the texts with a hot shingle in their prefix.

    Any two similar texts either form a candidate pair or both appear in the second DataFrame.

    If the shared shingles make up fractions p and q of two texts' weights, their similarity is at most
    1 / (1/p + 1/q - 1). So one of the two, the pivot, has a fraction of at least 2t / (1 + t). Each text is checked
    against a per-component upper bound before it is joined to individual pivots, which avoids intra-component pairs.
    """
    prefixes = _compute_prefixes(texts, threshold)
    pivots = (
        prefixes.filter(
            _max_weight_fraction(F.col("rest"), F.col("rest.count"))
            >= 2 * threshold / (1 + threshold) - _EPSILON
        )
        .toDF("shingle", "pivot", "pivot_component", "pivot_rest")
        .withColumn("pivot_size", F.floor(F.log(_SIZE_STEP, "pivot_rest.total")))
    )
    group_cols = ["shingle", "pivot_component", "pivot_size"]
    bound_sql = "max(pivot_rest.count) AS count, max(pivot_rest.extra) AS extra, min(pivot_rest.total) AS total"
    upper_bounds = materialize_table(
        pivots.groupBy(group_cols).agg(
            F.expr(f"struct({bound_sql})").alias("pivot_rest")
        )
    )

    max_overlap = F.least("rest.count", "pivot_rest.count")
    p = _max_weight_fraction(F.col("rest"), max_overlap)
    q = _max_weight_fraction(F.col("pivot_rest"), max_overlap)
    may_be_similar = 1 / (1 / p + 1 / q - 1) >= threshold - _EPSILON
    fanout = upper_bounds.groupBy("shingle").agg(
        F.count_distinct("pivot_component").alias("components")
    )
    hot_shingles = broadcast_if_small(
        fanout.filter(F.col("components") > CROWD).select("shingle")
    )
    joined = prefixes.join(hot_shingles, "shingle", "anti").join(
        upper_bounds, "shingle"
    )
    candidates = joined.filter("component != pivot_component").filter(may_be_similar)
    pairs = (
        candidates.drop("pivot_rest")
        .join(pivots, group_cols)
        .filter(may_be_similar)
        .select("node", "pivot")
    )
    return pairs, materialize(
        prefixes.join(hot_shingles, "shingle", "semi").select("node").distinct()
    )


def _compute_sketches(shingles: pa.Array) -> pa.Array:
    def sketch_slice(rows: slice) -> np.ndarray:
        signatures = compute_signatures(
            Shingles(*unpack(shingles[rows], np.uint64)),
            _SKETCH_GROUPS * _GROUP_REGISTERS,
        )
        bits = np.unpackbits(
            compute_band_hashes(signatures, _SKETCH_GROUPS).astype(np.uint8)[:, None],
            axis=1,
        )
        return np.packbits(bits.ravel()).view(np.int64)

    bit_planes = np.concatenate(
        [sketch_slice(rows) for rows in iter_byte_slices(shingles, SLICE_BYTES)]
    )
    return make_list_array(bit_planes, 8 * np.arange(len(shingles) + 1))


def _split_buckets(members: DataFrame) -> DataFrame:
    """Repeatedly split hot buckets on register groups of their members' ``sketch`` while that reduces the pair count."""
    branch_hash = F.xxhash64("bucket", "branch")
    group_bits = F.expr(
        f"transform(sketch, bits -> getbit(bits, int(pmod(xxhash64(bucket, branch), {_SKETCH_GROUPS}))))"
    )
    members = members.withColumn("pairs_before", F.lit(math.inf))
    finalized = []
    while not (members := materialize(members)).isEmpty():
        component_sizes = members.groupBy("bucket", "pairs_before", "component").agg(
            F.count("*").cast("double").alias("n")
        )
        bucket_stats = component_sizes.groupBy("bucket", "pairs_before").agg(
            F.sum("n").alias("size"),
            F.expr("sum(n) * sum(n) - sum(n * n)").alias("pairs"),
        )
        should_split = F.expr(
            f"pairs > {CROWD} * size AND pairs * {_BRANCHES} < pairs_before"
        )
        hot_buckets = broadcast_if_small(
            bucket_stats.filter(should_split).select("bucket", "pairs")
        )
        finalized.append(members.join(hot_buckets, "bucket", "anti"))
        branched = members.join(hot_buckets, "bucket").withColumn(
            "branch", F.explode(F.lit(list(range(_BRANCHES))))
        )
        rebucketed = branched.withColumns(
            {
                "bucket": F.xxhash64(branch_hash, group_bits),
                "pairs_before": F.col("pairs"),
            }
        )
        members = rebucketed.drop("branch", "pairs")
    return union_all(finalized).select("bucket", "node", "component", "sketch")


def _find_bucket_pairs(sketches: DataFrame, non_pivots: DataFrame) -> DataFrame:
    """Return cross-component pairs of texts in ``sketches`` that share a bucket, along with both sketches."""
    members = _split_buckets(non_pivots.select("bucket", "node").join(sketches, "node"))
    pivots = members.toDF("bucket", "pivot", "pivot_component", "pivot_sketch")
    # Join to distinct components first, then to their members, to avoid generating intra-component pairs.
    joined = members.join(
        pivots.select("bucket", "pivot_component").distinct(), "bucket"
    )
    return joined.filter("component < pivot_component").join(
        pivots, ["bucket", "pivot_component"]
    )


def _find_remaining_pairs(
    texts: DataFrame, non_pivots: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the (``node``, ``pivot``) candidate pairs among the unresolved texts that pass the sketch filter."""
    sketches = texts.select("node", "component", "sketch")
    pairs, boilerplate_nodes = _find_prefix_pairs(
        texts.drop("sketch"), config.threshold
    )
    pivot_sketches = sketches.selectExpr("node AS pivot", "sketch AS pivot_sketch")
    pairs = pairs.distinct().join(sketches, "node").join(pivot_sketches, "pivot")
    if not boilerplate_nodes.isEmpty():
        pairs = union_all(
            [
                pairs,
                _find_bucket_pairs(
                    sketches.join(boilerplate_nodes, "node", "semi"), non_pivots
                ),
            ]
        )
    hamming_distance = F.bit_count(
        F.expr(" | ".join(f"(sketch[{bit}] ^ pivot_sketch[{bit}])" for bit in range(8)))
    )
    return pairs.filter(
        _SKETCH_GROUPS - hamming_distance >= config.least_agreement
    ).select("node", "pivot")


def _cluster_similar_texts(
    docs: DataFrame, doc_buckets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of each text that has a near duplicate."""
    candidates = _find_candidates(doc_buckets)
    shingles = _compute_candidate_shingles(docs, candidates, config)
    non_pivots = _assign_bucket_pivots(candidates)
    components = connected_components(_verify(non_pivots, shingles, config.threshold))
    unresolved = shingles.join(
        broadcast_if_small(_find_unresolved_nodes(non_pivots, components)), "node"
    )
    sketch = map_column(F.col("shingles"), _compute_sketches, "array<long>")
    sketched = materialize_table(unresolved.withColumn("sketch", sketch))
    new_edges = _verify(
        _find_remaining_pairs(sketched, non_pivots, config), sketched, config.threshold
    )
    return connected_components(components.union(new_edges))


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``key`` with its cluster's ``first`` key and ``size``, which are null for singletons."""
    buckets = map_texts("text", config.buckets, "array<long>")
    doc_buckets = materialize_table(
        docs.select(document_key().alias("key"), buckets.alias("buckets"))
    )
    labeled = _with_component(
        doc_buckets.selectExpr("key", "key.text_hash AS node"),
        _cluster_similar_texts(docs, doc_buckets, config),
    )
    first_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    clusters = (
        labeled.groupBy("component")
        .agg(first_key.alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return labeled.join(broadcast_if_small(clusters), "component", "left")


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster rows of ``doc_id`` and ``text`` into connected components by whole-text similarity.

    Returns one row per input row, even for null or duplicate ids: ``doc_id``, ``class_id`` (the smallest id in the
    cluster) and ``class_size``. Shingles ignore ASCII case and punctuation, and the threshold is inclusive. A text
    shorter than one shingle matches only texts with the same words, and a text with no words matches only exact
    duplicates; null is treated as empty. Texts are identified by a 64-bit hash. Other columns are ignored. Computing a
    signature takes about seven times the text's size in memory, and verifying a pair allocates several arrays the size
    of both texts' shingles.
    """
    return _assign_clusters(docs, config).selectExpr(
        "key.doc_id",
        "coalesce(first.doc_id, key.doc_id) AS class_id",
        "coalesce(size, 1L) AS class_size",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` cluster, preserving all columns.

    Ties between rows with the same id and text are broken by the smallest row hash.
    """
    duplicates = _assign_clusters(docs, config).filter("size > 1")
    key_counts = materialize(
        duplicates.groupBy(
            "key", (F.col("key") == F.col("first")).alias("is_first")
        ).count()
    )
    key_col = make_temp_column_name(docs)
    tied_keys = broadcast_if_small(
        key_counts.filter("is_first AND count > 1").select(F.col("key").alias(key_col))
    )
    row = F.struct(*map(column, docs.columns))
    ties = docs.join(tied_keys, document_key() == F.col(key_col)).groupBy(key_col)
    deduplicated = ties.agg(
        F.min_by(row, F.xxhash64(F.to_json(row))).alias("row")
    ).select("row.*")
    return exclude_documents(
        docs, key_counts.filter("NOT is_first OR count > 1").select("key")
    ).union(deduplicated)
