"""Directed graph algorithms on edge DataFrames with ``source`` and ``target`` columns.

Every loop runs to convergence and saves each iteration to shared scratch storage. This keeps query
plans small at any depth, and a lost executor costs at most one iteration. Joins on potentially
high-degree nodes are salted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    every,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
)

from millrace.operators.columns import union_all
from millrace.operators.skew import (
    HotKeys,
    fan_out_join,
    find_hot_keys,
    max_group_rows,
    salted_join,
)
from millrace.scratch import LayeredScratchTable, save, save_and_count, save_partitioned

# Assumed number of incoming paths per node. A join fans each one out across all of the node's edges.
_PATHS_PER_NODE = 10


def sources(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with outgoing edges."""
    return edges.select(col("source").alias("node")).distinct()


def leaves(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with incoming edges but no outgoing edges."""
    endpoints = edges.unpivot([], ["source", "target"], "end", "node").groupBy("node")
    return (
        endpoints.agg(every(col("end") == "target").alias("is_leaf"))
        .filter("is_leaf")
        .select("node")
    )


def reverse(edges: DataFrame) -> DataFrame:
    return edges.select(col("target").alias("source"), col("source").alias("target"))


def topological_levels(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute topological levels by repeatedly removing the edges of nodes with in-degree 0.

    Returns each ``node`` with its ``depth`` (the length of the longest path ending at it), and the
    remaining edges. Those are on or downstream of a cycle, and their nodes have a null depth.
    """
    layers = LayeredScratchTable(edges.sparkSession)
    remaining, edge_count = layers.add(edges.select("source", "target").distinct())
    previous_count = None
    while edge_count not in (0, previous_count):
        previous_count = edge_count
        remaining, edge_count = layers.add(
            _filter_connected_edges(remaining, ["source"], edge_count)
        )
    endpoints = array(
        struct(col("source").alias("node"), lit(0).alias("depth")),
        struct(col("target").alias("node"), (col("layer") + 1).alias("depth")),
    )
    depths = (
        layers.read()
        .select(inline(endpoints))
        .groupBy("node")
        .agg(F.max("depth").alias("depth"))
    )
    return (
        depths.withColumn("depth", when(col("depth") < layers.size, col("depth"))),
        remaining,
    )


def nodes_on_cycles(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that is part of a cycle.

    All nodes in a cycle share a minimum ancestor and a minimum descendant, so edges whose endpoints
    differ in either are dropped. Where the two labels are equal, they identify a strongly connected component.
    """
    cycle_nodes = [edges.filter(col("source") == col("target")).select("source")]
    remaining, edge_count = _prune_dangling_edges(
        edges.filter(col("source") != col("target")).select("source", "target")
    )
    while edge_count:
        labels = _min_ancestors_and_descendants(remaining)
        hot_sources, hot_targets = (
            find_hot_keys(remaining, [key], edge_count) for key in ("source", "target")
        )
        labeled = salted_join(
            remaining,
            labels.toDF("source", "ancestor", "descendant"),
            ["source"],
            hot=hot_sources,
        )
        join_keys = ["target", "ancestor", "descendant"]
        matched = salted_join(
            labeled, labels.toDF(*join_keys), join_keys, hot=hot_targets
        )
        is_unresolved = col("ancestor") != col("descendant")
        matched, edge_count = save_and_count(matched, is_unresolved)
        cycle_nodes.append(matched.filter(~is_unresolved).select("source"))
        if edge_count:
            remaining, edge_count = _prune_dangling_edges(
                matched.filter(is_unresolved).select("source", "target")
            )
    return union_all(cycle_nodes).toDF("node").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum node in its component as ``label``. Edge direction is ignored."""
    return _min_ancestors(edges.union(reverse(edges)).distinct(), undirected=True)


def shortest_distances(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from a ``start``, with the shortest path length as ``depth``.

    Uses breadth-first search and allows cycles. Every start node reaches itself at depth 0.
    """
    adjacency, row_count = save_and_count(
        edges.select(col("source").alias("node"), "target").distinct()
    )
    layers = LayeredScratchTable(edges.sparkSession)
    hot_nodes = find_high_degree_nodes(adjacency, "node", row_count)
    frontier, row_count = layers.add(
        start_nodes.toDF("start").distinct().withColumn("node", col("start"))
    )
    while row_count:
        expanded = fan_out_join(frontier, adjacency, ["node"], hot_nodes)
        neighbors = expanded.select("start", col("target").alias("node")).distinct()
        # Force a sort-merge join: these pairs compress so well that Spark would try to broadcast millions of them.
        visited = layers.read().hint("merge")
        frontier, row_count = layers.add(
            neighbors.join(visited, ["start", "node"], "left_anti")
        )
    return layers.read().withColumnRenamed("layer", "depth")


def path_totals(edges: DataFrame) -> DataFrame:
    """Sum path weights in a DAG, where a path's weight is the product of its edges' ``weight``.

    Returns one row per ``source``, ``target`` and path ``length``. Each iteration extends the longest paths
    by all known paths, doubling the length covered. Paths are aggregated, never enumerated.
    """

    def sum_weights(paths: DataFrame) -> DataFrame:
        return paths.groupBy("source", "target", "length").agg(
            F.sum("weight").alias("weight")
        )

    layers = LayeredScratchTable(edges.sparkSession)
    new_paths, new_count = layers.add(sum_weights(edges.withColumn("length", lit(1))))
    max_length, total_count = 1, new_count
    while new_count:
        prefixes = (
            new_paths.filter(col("length") == max_length)
            .drop("length")
            .toDF("source", "via", "head_weight")
        )
        suffixes = layers.read().withColumnRenamed("source", "via")
        joined = fan_out_join(
            prefixes,
            suffixes,
            ["via"],
            find_high_degree_nodes(suffixes, "via", total_count),
        )
        path_columns = {
            "length": col("length") + max_length,
            "weight": col("head_weight") * col("weight"),
        }
        new_paths, new_count = layers.add(sum_weights(joined.withColumns(path_columns)))
        max_length = max_length * 2
        total_count = total_count + new_count
    return layers.read().drop("layer")


def aggregate_bottom_up(
    edges: DataFrame,
    facts: DataFrame,
    leaf: Column,
    below: Mapping[str, Column],
    inner: Column,
) -> DataFrame:
    """Compute a ``value`` for every non-leaf ``node`` from the values of its children.

    ``facts`` is a materialized table with at most one row per ``node``. ``leaf`` computes a leaf node's
    value from its facts. For other nodes, ``below`` defines named aggregates over the outgoing edges, each
    carrying its target's ``value``, and ``inner`` computes the value from those aggregates and the facts.
    Values must not be null. Nodes on or upstream of a cycle get no value and are omitted.

    The edges are written once, partitioned by source node height, and each iteration reads one partition.
    """
    heights = save(
        topological_levels(reverse(edges))[0]
        .filter(col("depth").isNotNull())
        .toDF("source", "_height")
    )
    partitioned = save_partitioned(salted_join(edges, heights, ["source"]), "_height")
    hot_targets = find_hot_keys(partitioned, ["target"])
    values = LayeredScratchTable(edges.sparkSession)
    aggregates = [aggregate.alias(name) for name, aggregate in below.items()]
    leaf_nodes = heights.filter(col("_height") == 0).select(col("source").alias("node"))
    values.add(
        leaf_nodes.join(facts, "node", "left").select("node", leaf.alias("value"))
    )
    for height in range(1, (heights.agg(F.max("_height")).first()[0] or 0) + 1):
        child_values = values.read().select(col("node").alias("target"), "value")
        level = salted_join(
            partitioned.filter(col("_height") == height),
            child_values,
            ["target"],
            hot=hot_targets,
        )
        nodes = level.groupBy(col("source").alias("node")).agg(*aggregates)
        values.add(
            nodes.join(facts, "node", "left").select("node", inner.alias("value"))
        )
    return values.read().filter(col("layer") > 0).drop("layer")


def find_high_degree_nodes(edges: DataFrame, node_col: str, edge_count: int) -> HotKeys:
    """Find the nodes in ``node_col`` with so many edges that a join on them must be split across tasks."""
    return find_hot_keys(
        edges,
        [node_col],
        edge_count,
        limit=max_group_rows(edges.sparkSession) // _PATHS_PER_NODE,
    )


def _filter_connected_edges(
    edges: DataFrame, endpoints: Sequence[str], edge_count: int
) -> DataFrame:
    """Keep edges with a predecessor (for ``source``) or successor (for ``target``) at each of ``endpoints``."""
    filtered = edges
    for endpoint in endpoints:
        connected_nodes = reverse(edges).select(endpoint).distinct()
        filtered = salted_join(
            filtered,
            connected_nodes,
            [endpoint],
            "left_semi",
            find_hot_keys(edges, [endpoint], edge_count),
        )
    return filtered.select("source", "target")


def _prune_dangling_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Repeatedly remove dangling edges in both directions, leaving only edges on or between cycles."""
    edges, edge_count = save_and_count(edges)
    previous_count = None
    while edge_count not in (0, previous_count):
        previous_count = edge_count
        edges, edge_count = save_and_count(
            _filter_connected_edges(edges, ["source", "target"], edge_count)
        )
    return edges, edge_count


def _min_ancestors_and_descendants(edges: DataFrame) -> DataFrame:
    """Find each node's minimum ancestor and minimum descendant in one run over the graph and its reverse."""

    def tag_nodes(df: DataFrame, is_reversed: bool) -> DataFrame:
        endpoints = (
            struct(lit(is_reversed).alias("mirrored"), col(name).alias("id")).alias(
                name
            )
            for name in df.columns
        )
        return df.select(*endpoints)

    labels = _min_ancestors(
        tag_nodes(edges, False).union(tag_nodes(reverse(edges), True))
    )
    is_reversed = col("node.mirrored")
    label = col("label.id")
    return labels.groupBy("node.id").agg(
        F.min(when(~is_reversed, label)), F.min(when(is_reversed, label))
    )


def _min_ancestors(edges: DataFrame, undirected: bool = False) -> DataFrame:
    """Label each node with its minimum ancestor, including itself.

    Uses label propagation with pointer jumping. If ``undirected``, each node also forwards its neighbors'
    labels to its label node, so whole regions merge at once and the iteration count is logarithmic in path length.
    """
    edges, edge_count = save_and_count(edges)
    hot_sources = find_hot_keys(edges, ["source"], edge_count)
    seeds = edges.select(explode(array("source", "target")).alias("node"), "source")
    labels, node_count = save_and_count(
        seeds.groupBy("node").agg(least(F.min("source"), "node").alias("label"))
    )
    changed_count = node_count
    while changed_count:
        messages = salted_join(
            edges, labels.toDF("source", "offer"), ["source"], hot=hot_sources
        )
        neighbor_labels = messages.groupBy(col("target").alias("node")).agg(
            F.min("offer").alias("offer")
        )
        hot_labels = find_hot_keys(labels, ["label"], node_count)
        candidates = [
            labels.select(
                "node", col("label").alias("offer"), col("label").alias("old")
            ),
            neighbor_labels,
            salted_join(
                labels, labels.toDF("label", "offer"), ["label"], hot=hot_labels
            ).select("node", "offer"),
        ]
        if undirected:
            candidates.append(
                neighbor_labels.join(labels, "node").select(
                    col("label").alias("node"), "offer"
                )
            )
        updated = (
            union_all(candidates)
            .groupBy("node")
            .agg(F.min("offer").alias("label"), F.min("old").alias("old"))
        )
        updated, changed_count = save_and_count(updated, col("label") != col("old"))
        labels = updated.drop("old")
    return labels
