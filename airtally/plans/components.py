"""Compute connected components by iterative, join-based graph contraction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from airtally.plans.groups import salted_join, with_group_aggregates
from airtally.plans.staging import staged


def label_connected_nodes(
    pairs: DataFrame, node_col: str, link_col: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Label the ``node_col`` values that are transitively connected by shared ``link_col`` values.

    Nodes are linked only within the same ``scope``. The result has the scope columns, ``node_col``
    and ``root``, as in ``connected_components``. Nodes that share a ``link_col`` value are each
    connected to the smallest of them, so there are never more edges than input pairs.
    """
    star_edges = with_group_aggregates(
        pairs,
        [*scope, link_col],
        F.min(node_col).alias("b"),
        count("*").alias("_nodes"),
        spread_by=[node_col],
        having=col("_nodes") > 1,
    )
    roots = connected_components(star_edges.withColumnRenamed(node_col, "a"), scope)
    return roots.withColumnRenamed("node", node_col)


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Label the endpoints ``a`` and ``b`` of undirected ``edges`` with their connected component.

    The result has the ``scope`` columns, ``node`` and ``root``, the component's representative
    node. Nodes that have only self-loops are omitted, as each is its own component.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration relabels every node to the node with the lowest hash among
    itself and its neighbours. This preserves the components and is expected to remove at least a
    quarter of the nodes, so any graph takes O(log n) iterations. The edges of high-degree nodes are
    always salted.
    """
    edges = _deduplicate_edges(edges, scope)
    label_mappings = []
    while not edges.isEmpty():
        endpoints = _relabel_endpoints(edges, scope, seed=len(label_mappings))
        label_mappings.append(
            endpoints.filter("is_first").select(*scope, "node", "root")
        )
        by_edge = endpoints.groupBy(
            *scope, least("node", "other"), greatest("node", "other")
        )
        edges = _deduplicate_edges(
            by_edge.agg(F.min("root").alias("a"), F.max("root").alias("b")), scope
        )

    if not label_mappings:
        return edges.withColumnsRenamed({"a": "node", "b": "root"})
    roots = label_mappings.pop()
    for mapping in reversed(label_mappings):
        final_roots = roots.select(
            *scope, col("node").alias("root"), col("root").alias("final")
        )
        joined = salted_join(
            mapping, final_roots, [*scope, "root"], spread_by=["node"], how="left"
        )
        roots = joined.select(*scope, "node", coalesce("final", "root").alias("root"))
    return roots


def _deduplicate_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Remove self-loops and duplicate edges, and truncate the lineage."""
    ordered = edges.select(
        *scope, least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return staged(ordered.filter(col("a") != col("b")).distinct())


def _relabel_endpoints(edges: DataFrame, scope: Sequence[str], seed: int) -> DataFrame:
    """Return all edge endpoints with their new ``root`` label. ``is_first`` marks one row per node."""

    def sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
        )

    endpoints = edges.select(
        *scope, stack(lit(2), "a", "b", "b", "a").alias("node", "other")
    )
    relabelled = with_group_aggregates(
        endpoints,
        [*scope, "node"],
        F.min(least(sort_key("node"), sort_key("other")))["node"].alias("root"),
        F.min("other").alias("first_other"),
        spread_by=["other"],
    )
    is_first = (col("other") == col("first_other")).alias("is_first")
    return staged(relabelled.select(*scope, "node", "other", "root", is_first))
