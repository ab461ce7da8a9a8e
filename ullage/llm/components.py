"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. No step increases the
edge count, and even a long chain converges in a logarithmic number of steps. Each task first
computes components locally within its partition, which saves most of the iterations.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ullage.llm.groups import with_group_totals
from ullage.sources.workspace import ScratchSpace

_BATCHES_PER_CHUNK = 128


def connected_components(
    edges_df: DataFrame, workspace: ScratchSpace, edges_per_task: int = 2**20
) -> DataFrame:
    """Return ``(node, root)`` for the graph given by the two-column edge list ``edges_df``.

    The root is the smallest node in the component. Roots have no output row of their own.
    """
    edges, metrics = workspace.measured(
        edges_df.toDF("node", "root").where("node != root"), "links"
    )
    num_tasks = math.ceil((metrics["rows"] + 1) / edges_per_task)
    edges = workspace.table(
        edges.coalesce(num_tasks).mapInArrow(_build_local_stars, edges.schema), "edges"
    )
    while not _is_star_forest(edges):
        edges = workspace.table(
            _small_star(workspace.table(_large_star(edges), "edges")), "edges"
        )
    return edges


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each node ``0 .. num_nodes - 1`` of a small graph to the smallest in its component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.concat_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional = edges.toDF("centre", "other").union(edges.select("root", "node"))
    neighbours = with_group_totals(
        bidirectional, ["centre"], "other", least=(F.min, "other")
    )
    larger = neighbours.where("other > centre")
    return larger.select(
        F.col("other").alias("node"), F.least("centre", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_totals(edges, ["node"], "root", least=(F.min, "root"))
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return neighbours.select(
        source.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.where("points = 1 AND edges > 1").isEmpty()
