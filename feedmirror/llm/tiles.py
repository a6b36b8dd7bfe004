"""Compare items that share a bucket without materializing candidate pairs, and group matches into duplicate classes.

Items are partitioned into *cells* of bounded load, with likely matches co-located. A *tile* is a single cell or a pair
of cells that share a bucket, restricted to the items that share one, so each candidate pair belongs to exactly one
tile. A small group of near-duplicates fits in one tile, while a very large group is split into many tiles of bounded
size. A task compares a tile's items in memory and emits one row per linked item: its link count and its component root.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from feedmirror.llm.arrays import merge_components
from feedmirror.operators.graph import connected_components, with_component
from feedmirror.operators.groups import top_n_per_key
from feedmirror.operators.joins import null_safe_join, look_up
from feedmirror.session import materialize

Pairs = tuple[np.ndarray, np.ndarray]

_LARGE_GROUP_CELLS = 4
_HUBS_PER_CELL = 64
_LINK_COLUMNS = ["node", "cell", "other", "n_links", "root"]


def assign_node_ids(items: DataFrame) -> DataFrame:
    """Add a unique `node` id to each item and materialize the result, so the ids stay stable after executor loss."""
    return materialize(items.withColumn("node", monotonically_increasing_id()))


def group_candidate_nodes(members: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, given rows of `node`, `bucket` and `load` (the node's fraction of a cell).

    Nodes whose largest buckets have the same minimum node id are likely matches and form a `group`. A node's `hubs` are
    the minimum node ids of its oversized buckets.
    """
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("first"), _n_cells()
    )
    by_node = look_up(members, buckets.filter("size > 1"), ["bucket"]).groupBy(
        "node", "load"
    )
    return materialize(
        by_node.agg(
            collect_list("bucket").alias("buckets"),
            collect_set(when(col("n_cells") > _LARGE_GROUP_CELLS, col("first"))).alias(
                "hubs"
            ),
            F.max(struct("size", "first"))["first"].alias("group"),
            lit(None).cast("long").alias("component"),
        )
    )


def assign_tiles(nodes: DataFrame) -> DataFrame:
    """Map each `node` to its `cell` and each `other` cell to compare, skipping pairs within a known `component`."""
    bucket_cells = (
        _assign_cells(nodes)
        .withColumn("bucket", explode("buckets"))
        .groupBy("bucket", "component", "cell")
        .agg(collect_list("node").alias("nodes"))
    )
    other_cells = bucket_cells.selectExpr(
        "bucket", "component AS other_component", "cell AS other"
    )
    component_pairs = bucket_cells.join(other_cells.drop("other").distinct(), "bucket")
    unresolved_pairs = component_pairs.filter(
        "(component = other_component) IS NOT TRUE"
    )
    return (
        null_safe_join(unresolved_pairs, other_cells, ["bucket", "other_component"])
        .filter("cell != other OR size(nodes) > 1")
        .groupBy("cell", "other")
        .agg(array_distinct(flatten(collect_list("nodes"))).alias("nodes"))
        .select(explode("nodes").alias("node"), "cell", "other")
    )


def assign_hub_tiles(nodes: DataFrame) -> DataFrame:
    """Like `assign_tiles`, but compare each cell of an oversized bucket only with itself and its most frequent hubs.

    The cost is linear in the bucket size, and this usually connects nearly all of the bucket's nodes.
    """
    with_hubs = _assign_cells(nodes.filter("size(hubs) > 0"))
    hub_counts = (
        with_hubs.select(explode("hubs").alias("node"), "cell")
        .groupBy("node", "cell")
        .count()
    )
    hubs = top_n_per_key(
        hub_counts, ["cell"], [desc("count"), col("node")], _HUBS_PER_CELL
    )
    return (
        with_hubs.select("node", "cell")
        .union(hubs.select("node", "cell"))
        .distinct()
        .selectExpr("*", "cell AS other")
    )


def with_known_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Set `component` for nodes in large connected components of `links`, so comparisons within them can be skipped."""
    with_roots = with_component(
        nodes, connected_components(links.select("node", "root")), "node", "root"
    )
    large = (
        with_roots.groupBy("root")
        .agg(_n_cells())
        .filter("n_cells > 1")
        .selectExpr("root", "root AS component")
    )
    return look_up(with_roots.drop("component"), large, ["root"], "left")


def link_within_tiles(
    members: DataFrame, find_links: Callable[[pa.Table, np.ndarray], Pairs]
) -> DataFrame:
    """Call `find_links(tile, eligible)` on each tile, where `eligible` is a boolean matrix of the pairs to compare.

    `members` holds the output of `assign_tiles` plus each node's `copies` and any columns that `find_links` needs.
    Returns the members that have a link in their tile, with their per-tile `n_links` and `root`.
    """

    def summarize_tile(tile):
        tile = tile.sort_by("node")
        node, cell, other, copies = (
            tile[name].to_numpy() for name in ("node", "cell", "other", "copies")
        )
        left, right = find_links(
            tile, (cell[:, None] == other) & (node[:, None] < node)
        )
        n_links = np.bincount(left, copies[right], len(node)) + np.bincount(
            right, copies[left], len(node)
        )
        root = node[merge_components(np.arange(len(node)), left, right)]
        return pa.table(
            [node, cell, other, n_links.astype(np.int64), root], _LINK_COLUMNS
        ).filter(n_links > 0)

    schema = ", ".join(f"{name} long" for name in _LINK_COLUMNS)
    tiles = members.withColumns(
        {"low": least("cell", "other"), "high": greatest("cell", "other")}
    )
    return materialize(
        tiles.groupBy("low", "high").applyInArrow(summarize_tile, schema)
    )


def assign_duplicate_classes(items: DataFrame, links: DataFrame) -> DataFrame:
    """Add `n_links`, `component` and `class_id` to items that each represent `copies` rows with minimum id `first_id`.

    A row links to its exact duplicates and to all rows of matching items. `class_id` is its component's minimum id.
    """
    components = connected_components(links.select("node", "root"))
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("to_others"))
    linked = with_component(
        degrees.join(items.select("node", "first_id"), "node"),
        components,
        "node",
        "component",
    )
    class_ids = linked.groupBy("component").agg(F.min("first_id").alias("class_id"))
    with_classes = items.join(
        look_up(linked.drop("first_id"), class_ids, ["component"]), "node", "left"
    )
    return with_classes.withColumns(
        {
            "n_links": col("copies") - 1 + coalesce("to_others", lit(0)),
            "component": coalesce("component", "node"),
            "class_id": coalesce("class_id", "first_id"),
        }
    ).drop("to_others")


def key_collision_matrix(keys: np.ndarray) -> np.ndarray:
    """Given keys of shape (items, hash tables), return a boolean matrix of the item pairs that collide in any table."""
    collisions = np.zeros((len(keys), len(keys)), bool)
    for table_keys in np.ascontiguousarray(keys.T):
        collisions |= table_keys[:, None] == table_keys
    return collisions


def _assign_cells(nodes: DataFrame) -> DataFrame:
    grouped = nodes.withColumn(
        "group", xxhash64(coalesce("component", "group"), isnull("component"))
    )
    cell = xxhash64("group", pmod(xxhash64("node"), "n_cells"))
    return look_up(
        grouped, grouped.groupBy("group").agg(_n_cells()), ["group"]
    ).withColumn("cell", cell)


def _n_cells() -> Column:
    """Return the number of cells needed. Loads are summed as decimals so the result is independent of row order."""
    return ceil(F.sum(col("load").cast("decimal(7, 6)"))).cast("long").alias("n_cells")
