"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, xxhash64

from feedsync.operators.joins import lookup_join
from feedsync.session import materialize

# Maximum number of Arrow batches a task buffers at once (one million edges by default).
_BATCHES_PER_CHUNK = 100
# Use fewer tasks as the graph shrinks, since tiny subgraphs contract slowly.
_MIN_EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edge columns ``a`` and ``b``.

    Returns ``node``, ``component`` (the component's smallest node) and ``size`` for every node
    that has an edge to another node.

    Each iteration partitions the edges by node, and every task contracts its local subgraphs to
    their roots. A node assigned several roots links those roots in the next, smaller graph. Roots
    are chosen by a reseeded hash, so the graph shrinks by a constant factor per iteration
    regardless of node ids, and even long chains converge in a logarithmic number of iterations.
    """
    mappings = []
    edges = materialize(edges.select("a", "b").filter(col("a") != col("b")))
    while (n_edges := edges.count()) or not mappings:
        roots = materialize(_contract_subgraphs(edges, n_edges, seed=len(mappings)))
        leaders = roots.groupBy("node").agg(F.min("root").alias("leader"))
        conflicts = lookup_join(roots, leaders, ["node"]).filter(
            col("root") != col("leader")
        )
        edges = materialize(
            conflicts.select("root", "leader").distinct().toDF("a", "b")
        )
        mappings.append(leaders)

    labels = mappings.pop()
    for leaders in reversed(mappings):
        joined_df = lookup_join(leaders, labels.toDF("leader", "later"), ["leader"])
        labels = joined_df.select("node", coalesce("later", "leader").alias("leader"))
    labels = materialize(labels) if mappings else labels
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(labels, components, ["leader"]).drop("leader")


def _contract_subgraphs(edges: DataFrame, n_edges: int, seed: int) -> DataFrame:
    """Return each ``node`` with its ``root`` in every subgraph that contains it."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            a, b, a_rank, b_rank = pa.Table.from_batches(chunk).columns
            endpoints = pa.concat_arrays(a.chunks + b.chunks).dictionary_encode()
            nodes = endpoints.dictionary
            codes = endpoints.indices.to_numpy()
            rank = np.empty(len(nodes), np.int64)
            rank[codes] = np.concatenate([a_rank, b_rank])
            by_rank = np.argsort(rank)
            pairs = np.argsort(by_rank)[codes].reshape(2, -1)

            # Vectorized union-find: link each root to its lowest neighbour, then compress paths.
            root = np.arange(len(nodes))
            while (pairs := root[pairs][:, root[pairs[0]] != root[pairs[1]]]).size:
                np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
                while not np.array_equal(root, root[root]):
                    root = root[root]
            yield pa.record_batch(
                {"node": nodes.take(by_rank), "root": nodes.take(by_rank[root])}
            )

    symmetric_edges = edges.select(stack(lit(2), "a", "b", "b", "a").alias("a", "b"))
    # Rebalancing co-locates a node's edges but splits high-degree nodes across tasks.
    subgraphs = symmetric_edges.hint("rebalance", "a").coalesce(
        n_edges // _MIN_EDGES_PER_TASK + 1
    )
    subgraphs = subgraphs.sortWithinPartitions("a")
    ranks = {
        f"{endpoint}_rank": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")
    }
    return subgraphs.withColumns(ranks).mapInArrow(
        contract, symmetric_edges.toDF("node", "root").schema
    )
