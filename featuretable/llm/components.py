"""Connected components for graphs of any size, computed by edge contraction in bounded-size partitions."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretable.llm.tasks import Batches, map_batches
from featuretable.runtime import materialize

EDGES_PER_TASK = 1_000_000


def _contract_edges(batches: Batches) -> Batches:
    """Label each node in a partition with the smallest node ID reachable through that partition's edges."""
    if not (batch_list := list(batches)):
        return
    nodes, edges = np.unique(
        [column.to_numpy() for column in pa.Table.from_batches(batch_list).columns],
        return_inverse=True,
    )
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
    yield pa.record_batch({"node": nodes, "component": nodes[parents]})


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in an edge list of two long columns with the smallest node ID in its ``component``.

    Edges are partitioned round-robin so that high-degree nodes do not cause skew, and each partition is contracted
    locally. Conflicting labels for the same node become the edges of a smaller graph, which is solved recursively.
    Few iterations are needed if node IDs are hashes or otherwise independent of the graph structure.
    """
    edges_df = materialize(edges_df)
    num_partitions = max(math.ceil(edges_df.count() / links_per_task), 1)
    local_labels_df = materialize(
        map_batches(
            edges_df.repartition(num_partitions),
            _contract_edges,
            "node long, component long",
        )
    )
    if num_partitions == 1:
        return local_labels_df
    min_labels_df = materialize(
        local_labels_df.groupBy("node").agg(F.min("component").alias("smallest"))
    )
    conflicts_df = (
        local_labels_df.join(min_labels_df, "node")
        .filter("component != smallest")
        .drop("node")
        .distinct()
    )
    resolved_df = connected_components(conflicts_df, links_per_task).toDF(
        "smallest", "component"
    )
    merged_df = min_labels_df.join(resolved_df, "smallest", "left")
    return materialize(
        merged_df.select("node", F.coalesce("component", "smallest").alias("component"))
    )
