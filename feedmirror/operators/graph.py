"""Iterative graph algorithms whose iteration count grows logarithmically with path length."""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from feedmirror.operators.joins import look_up
from feedmirror.session import materialize

_EDGES_PER_CHUNK = 500_000
_JUMPS_PER_PASS = 3


def build_edges_by_shared_value(
    df: DataFrame, node_col: str, value_col: str
) -> DataFrame:
    """Build edges connecting all nodes that share a non-null value in `value_col`.

    Each node is linked to the minimum node for its value, so a value with n nodes produces n edges, not n^2.
    """
    members = df.select(node_col, value_col).dropna()
    bounds = members.groupBy(value_col).agg(
        F.min(node_col).alias("smallest"), F.max(node_col).alias("largest")
    )
    min_nodes = bounds.filter("smallest != largest").drop("largest")
    return look_up(members.distinct(), min_nodes, [value_col]).select(
        node_col, "smallest"
    )


def connected_components(
    edges: DataFrame, links_per_chunk: int = _EDGES_PER_CHUNK
) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum node of its component.

    Roots themselves are omitted. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). Between steps, each task contracts the edges in its
    own partition, like a map-side combiner. Leaf nodes, which make up most of the graph, are pruned and
    reattached at the end, so each iteration works on a smaller graph.
    """
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    directed_edges = non_loop_edges.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    ).distinct()
    leaves_by_pass = []
    while True:
        directed_edges = materialize(
            _contract_edges_locally(directed_edges, links_per_chunk)
        )
        nodes = materialize(_summarize_out_edges(directed_edges))
        leaves_by_pass.append(nodes.filter("is_leaf").select("node", "root"))
        inner_nodes = nodes.filter("NOT is_leaf")
        (n_inner_edges,) = inner_nodes.agg(F.sum("n_roots")).first()
        if not n_inner_edges:
            return reduce(_attach_leaves, reversed(leaves_by_pass))
        inner_edges = directed_edges.join(inner_nodes, "node", "left_semi")
        # Fewer, larger partitions make local contraction more effective.
        directed_edges = (
            _small_star(_large_star(inner_edges))
            .distinct()
            .coalesce(n_inner_edges // links_per_chunk + 1)
        )


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    """Add the component root of each row's node as `root_col`. An isolated node is its own root."""
    return df.join(components.toDF(node_col, root_col), node_col, "left").withColumn(
        root_col, coalesce(root_col, node_col)
    )


def resolve_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Return each `node` with its terminal node (`end`) and the distance to it (`n_hops`).

    Expects acyclic (node, next) pairs with one pair per node. Uses pointer jumping: each iteration extends
    every path by the paths already known, which multiplies the distance covered.
    """
    paths = edges.toDF("node", "end").withColumn("n_hops", lit(1))
    while True:
        extensions = paths.selectExpr(
            "node AS end", "end AS further", "n_hops AS more_hops"
        )
        for _ in range(_JUMPS_PER_PASS):
            paths = paths.join(extensions, "end", "left").selectExpr(
                "node",
                "coalesce(further, end) AS end",
                "n_hops + coalesce(more_hops, 0) AS n_hops",
                "further IS NOT NULL AS moved",
            )
        paths = materialize(paths)
        if paths.filter("moved").isEmpty():
            return paths.drop("moved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its target and the target's neighbours."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return (
        look_up(edges, min_roots, ["root"], "left")
        .selectExpr("node", "coalesce(lowest, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its out-neighbours to the minimum of those neighbours."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    return look_up(edges, min_roots, ["node"]).selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )


def _summarize_out_edges(edges: DataFrame) -> DataFrame:
    """Return the out-degree, minimum target and leaf flag (total degree 1) of each node with outgoing edges."""
    endpoints = edges.selectExpr("stack(2, node, root, root, NULL) AS (node, root)")
    nodes = endpoints.groupBy("node").agg(
        count("root").alias("n_roots"),
        F.min("root").alias("root"),
        (count("*") == 1).alias("is_leaf"),
    )
    return nodes.filter("n_roots > 0")


def _attach_leaves(components: DataFrame, leaves: DataFrame) -> DataFrame:
    """Assign each leaf to the component of its parent node."""
    return materialize(
        components.union(
            with_component(leaves, components, "root", "final").select("node", "final")
        )
    )


def _contract_edges_locally(edges: DataFrame, links_per_chunk: int) -> DataFrame:
    """Replace each bounded chunk of edges with star graphs that preserve its connectivity."""

    def contract_partition(batches):
        def contract_chunk(chunk):
            table = pa.Table.from_batches(chunk)
            nodes = (
                pa.chunked_array([*table["node"].chunks, *table["root"].chunks])
                .unique()
                .sort()
            )
            src, dst = (
                pc.index_in(endpoints, nodes).to_numpy() for endpoints in table.columns
            )
            root = np.arange(len(nodes))
            while (root[src] != root[dst]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[src], root[dst]),
                    np.minimum(root[src], root[dst]),
                )
                while (root[root] != root).any():
                    root = root[root]
            non_roots = np.flatnonzero(root != np.arange(len(nodes)))
            return pa.record_batch(
                [nodes.take(non_roots), nodes.take(root[non_roots])],
                names=["node", "root"],
            )

        chunk, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), links_per_chunk):
                chunk.append(batch.slice(start, links_per_chunk))
                size += len(chunk[-1])
                if size >= links_per_chunk:
                    yield contract_chunk(chunk)
                    chunk, size = [], 0
        if chunk:
            yield contract_chunk(chunk)

    return edges.mapInArrow(contract_partition, edges.schema)
