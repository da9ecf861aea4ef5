"""Join-based graph algorithms whose iteration count is logarithmic in the longest path.

Each iteration is materialized in the shared scratch directory, so losing an executor only requires
recomputing part of one iteration.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, when, xxhash64

from sproutline.operators.joins import join_lookup
from sproutline.scratch import materialize, materialize_with_count, drop_scratch_tables


def find_roots(parents: DataFrame) -> DataFrame:
    """Add each node's ``root`` ancestor and ``depth`` to rows of ``node, parent``.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's ancestor,
    doubling the distance. A node is resolved once its ancestor has no parent or is itself resolved.
    Depths are contiguous, so if an iteration resolves no nodes, all remaining nodes are in or lead
    to a cycle. Those nodes get a null root and depth.
    """
    initial_state = parents.selectExpr(
        "*", "parent as ancestor", "1L as depth", "false as done"
    )
    current, n_unresolved = materialize_with_count(initial_state, "ancestors")
    state, resolved_dfs = current, []
    while n_unresolved:
        ancestor_lookup = state.selectExpr(
            "node as ancestor", "struct(ancestor, depth, done) as ahead"
        )
        unresolved = current.filter("not done")
        joined = join_lookup(
            unresolved, ancestor_lookup, ["ancestor"], ["node"], "left", n_unresolved
        )
        updated = joined.selectExpr(
            "node",
            "parent",
            "coalesce(ahead.ancestor, ancestor) as ancestor",
            "depth + coalesce(ahead.depth, 0) as depth",
            "coalesce(ahead.done, true) as done",
        )
        prev_n_unresolved = n_unresolved
        resolved_dfs.append(current.filter("done"))
        current, n_unresolved = materialize_with_count(
            updated, "ancestors", where="not done"
        )
        state = functools.reduce(DataFrame.unionByName, resolved_dfs, current)
        if n_unresolved == prev_n_unresolved:
            break
    return state.selectExpr(
        "node",
        "parent",
        "if(done, ancestor, null) as root",
        "if(done, depth, null) as depth",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected edges ``a, b`` with a representative node as ``component``.

    Uses randomized contraction (based on Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Each iteration merges nearby nodes, shrinking the graph by a
    constant factor regardless of topology. Once no edges remain, labels are propagated through the
    contraction mappings in reverse order. Nodes with no edge to another node are excluded.
    """
    graph, n_edges = materialize_with_count(_deduplicate_edges(edges), "edges")
    mappings = []
    while n_edges:
        mapping, n_nodes = materialize_with_count(
            _build_contraction_mapping(graph, n_edges, len(mappings)), "merges"
        )
        mappings.append((mapping, n_nodes))
        # Hash edges for salting first: relabelling one endpoint makes a star's edges identical.
        previous_graph = graph
        relabelled = graph.withColumn("edge", xxhash64("a", "b"))
        for endpoint in ("a", "b"):
            relabelled = join_lookup(
                relabelled,
                mapping.toDF(endpoint, "into"),
                [endpoint],
                ["edge"],
                n_rows=n_edges,
            )
            relabelled = relabelled.drop(endpoint).withColumnRenamed("into", endpoint)
        graph, n_edges = materialize_with_count(_deduplicate_edges(relabelled), "edges")
        drop_scratch_tables(previous_graph)

    labels = graph.toDF("node", "component")
    for mapping, n_nodes in reversed(mappings):
        target_labels = labels.toDF("into", "component")
        joined = join_lookup(
            mapping, target_labels, ["into"], ["node"], "left", n_nodes
        )
        labels = joined.select("node", coalesce("component", "into").alias("component"))
    labels = materialize(labels, "components")
    drop_scratch_tables(graph, *(mapping for mapping, _ in mappings))
    return labels


def _build_contraction_mapping(graph: DataFrame, n_edges: int, seed: int) -> DataFrame:
    """Map each ``node`` to the nearby node that it is contracted ``into``.

    Each node selects its lowest-hash neighbour, then merges into that neighbour or that neighbour's
    own selection, whichever has the lower hash. The two-hop lookup contracts a star, the most
    common topology, in a single iteration.
    """

    def hash_node(node: Column | str) -> Column:
        return xxhash64(lit(seed), node)

    adjacency = graph.selectExpr("stack(2, a, b, b, a) as (node, neighbour)")
    min_neighbours = adjacency.groupBy("node").agg(
        min_by("neighbour", hash_node("neighbour")).alias("pick")
    )
    second_hop_lookup = min_neighbours.toDF("pick", "next_pick")
    first_hop = col("pick")
    second_hop = col("next_pick")
    target = when(hash_node(first_hop) < hash_node(second_hop), first_hop).otherwise(
        second_hop
    )
    candidates = join_lookup(
        min_neighbours, second_hop_lookup, ["pick"], ["node"], n_rows=2 * n_edges
    )
    return candidates.select("node", target.alias("into"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) as a", "greatest(a, b) as b")
        .distinct()
    )
