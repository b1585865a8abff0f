"""Iterative graph algorithms that converge in a logarithmic number of iterations.

Each iteration runs a few joins and then checkpoints, so lineage stays short and a lost executor
costs at most one iteration. No chain or component is ever collected on a single machine.
"""

from pyspark.sql import DataFrame

from earnmark.operators.frames import aggregate, observe_metrics, with_columns
from earnmark.session import checkpoint

# Number of paths concatenated in each iteration.
STRIDE = 4


def find_cycle_leaders(edges: DataFrame) -> DataFrame:
    """Return the minimum ``name`` of each cycle, given at most one ``target`` per ``name``.

    Each node tracks a path that grows every iteration, along with the minimum name on it. Paths
    that reach a node with no outgoing edge are dropped. When two consecutive segments have the
    same minimum, the path has covered the whole cycle, so that name is the cycle's minimum.
    """
    paths = edges.selectExpr("name", "target", "name AS least_0")
    min_columns = [f"least_{i}" for i in range(STRIDE)]
    while True:
        extended = paths
        for min_column in min_columns[1:]:
            next_paths = paths.selectExpr(
                "name AS via", "target", f"least_0 AS {min_column}"
            )
            extended = (
                extended.withColumnRenamed("target", "via")
                .join(next_paths, "via")
                .drop("via")
            )
        extended = extended.selectExpr(
            "name",
            "target",
            f"least({', '.join(min_columns)}) AS least_0",
            f"if({min_columns[-2]} = {min_columns[-1]}, {min_columns[-1]}, NULL) AS leader",
        )
        paths, unresolved_count = _checkpoint_and_count(extended, "leader IS NULL")
        if not unresolved_count:
            return paths.selectExpr("leader AS name").distinct()


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each ``name`` to the final ``target`` of its chain, with the distance in ``hops``.

    The graph must be acyclic, with at most one outgoing edge per name.
    """
    paths = edges.selectExpr("name", "target", "1 AS hops")
    while True:
        next_paths = paths.selectExpr(
            "name AS target", "target AS beyond", "hops AS more_hops"
        )
        extended = paths
        for _ in range(STRIDE - 1):
            extended = extended.join(next_paths, "target", "left").selectExpr(
                "name",
                "coalesce(beyond, target) AS target",
                "hops + coalesce(more_hops, 0) AS hops",
                "beyond IS NOT NULL AS has_moved",
            )
        paths, updated_count = _checkpoint_and_count(extended, "has_moved")
        if not updated_count:
            return paths.drop("has_moved")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``name`` in ``nodes`` with its ``component``: the minimum name connected to it.

    ``edges`` has the columns ``one`` and ``other``. Each iteration links every node to the minimum
    of its smaller neighbours and contracts the resulting trees to their roots. A node that is not
    merged in one iteration is merged in the next, so the node count decreases geometrically.
    """
    labels = nodes.selectExpr("name", "name AS component")
    while True:
        canonical_edges = edges.filter("one != other").selectExpr(
            "greatest(one, other) AS one", "least(one, other) AS other"
        )
        edges, edge_count = _checkpoint_and_count(canonical_edges.distinct(), "true")
        if not edge_count:
            return labels.selectExpr("name", "component")
        roots = resolve_chains(aggregate(edges, ["one AS name"], target="min(other)"))
        edges = _relabel_with_roots(
            _relabel_with_roots(edges, "one", roots), "other", roots
        )
        labels = _relabel_with_roots(labels, "component", roots)


def _relabel_with_roots(rows: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.selectExpr(f"name AS {column}", "target"), column, "left")
    return with_columns(joined, **{column: f"coalesce(target, {column})"}).drop(
        "target"
    )


def _checkpoint_and_count(rows: DataFrame, condition: str) -> tuple[DataFrame, int]:
    observed, observation = observe_metrics(rows, matches=f"count_if({condition})")
    return checkpoint(observed), observation.get["matches"]
