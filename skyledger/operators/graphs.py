"""Iterative graph algorithms. Every iteration is checkpointed to truncate lineage."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import salted_join, union_by_name
from skyledger.session import (
    TASK_ROWS,
    materialize,
    materialize_and_measure,
    get_int_setting,
)


def find_shortest_paths(
    initial_paths: DataFrame,
    expand: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    cost_cols: Sequence[str],
) -> DataFrame:
    """Return the minimum of each cost per key, over ``initial_paths`` and all paths reachable through ``expand``.

    Each iteration expands only the rows that improved in the previous one. The search ends when no cost improves.
    """
    min_costs = [F.min(cost).alias(cost) for cost in cost_cols]
    improved = F.expr(
        " OR ".join(
            f"NOT min({cost}) <=> min(IF(known, {cost}, NULL))" for cost in cost_cols
        )
    )
    best_paths = frontier = initial_paths
    while True:
        candidates = union_by_name(
            [
                best_paths.selectExpr(*keys, *cost_cols, "true AS known"),
                expand(frontier).select(*keys, *cost_cols),
            ]
        )
        best_paths = materialize(
            candidates.groupBy(*keys).agg(*min_costs, improved.alias("improved"))
        )
        frontier = best_paths.where("improved")
        if frontier.isEmpty():
            return best_paths.drop("improved")


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``, given the (``node``, ``parent``) edges of a forest.

    Uses pointer jumping, so the number of iterations is logarithmic in the depth.
    """
    pointers = edges.selectExpr(
        "node", "parent AS root", "1 AS depth", "false AS arrived"
    )
    while not pointers.where("NOT arrived").isEmpty():
        next_hops = pointers.selectExpr(
            "node AS root", "struct(root, depth, arrived) AS next"
        )
        updated_pointers = (
            pointers.where("NOT arrived")
            .join(next_hops, "root", "left")
            .selectExpr(
                "node",
                "coalesce(next.root, root) AS root",
                "depth + coalesce(next.depth, 0) AS depth",
                "coalesce(next.arrived, true) AS arrived",
            )
        )
        pointers = materialize(
            pointers.where("arrived").union(updated_pointers).repartition("node")
        )
    return pointers.drop("arrived")


def connected_components(initial_edges: DataFrame, node_col: str) -> DataFrame:
    """Label each node with the lowest node in its connected component, omitting that lowest node itself.

    Edges point from ``node_col`` to a lower ``component``. Each iteration redirects a node's lowest edge to that
    neighbour's lowest neighbour and moves its other edges to that neighbour. This halves path lengths, so the
    number of iterations is logarithmic in the path length, and the edge count never grows.
    """
    edges, changed_count = materialize_and_measure(initial_edges.distinct(), "count(*)")
    tasks = (
        changed_count // get_int_setting(initial_edges.sparkSession, TASK_ROWS)
        + initial_edges.sparkSession.sparkContext.defaultParallelism
    )
    while changed_count:
        min_neighbours = edges.groupBy(node_col).agg(F.min("component").alias("lowest"))
        next_hops = min_neighbours.selectExpr(
            f"{node_col} AS component", "lowest AS onward"
        )
        updated_edges = (
            salted_join(
                edges.join(min_neighbours, node_col), next_hops, ["component"], node_col
            )
            .selectExpr(
                f"IF(component = lowest, {node_col}, lowest) AS one",
                "coalesce(onward, component) AS other",
                "component != lowest OR onward IS NOT NULL AS moved",
            )
            .where("one != other")
            .groupBy(
                F.greatest("one", "other").alias(node_col),
                F.least("one", "other").alias("component"),
            )
            .agg(F.bool_or("moved").alias("moved"))
        )
        edges, changed_count = materialize_and_measure(
            updated_edges.coalesce(tasks), "count_if(moved)"
        )
    return edges.select(node_col, "component")
