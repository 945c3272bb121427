"""Connected components of a graph given as an edge list.

Each iteration contracts every node into the node with the minimum hash within two hops, then rebuilds the edges
between the contracted nodes. A star or clique collapses in one iteration. The hash changes on each iteration, so even
a long path shrinks by a constant fraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020). No component is ever collected into a single task, and every iteration is checkpointed to the shared directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from erario.operators.combine import join_lookup
from erario.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the `root` that identifies its connected component."""
    edges = checkpoint(edges.toDF("node", "other"))
    roots = None
    iteration = 0
    while roots is None or not edges.isEmpty():
        iteration += 1
        new_roots = checkpoint(_min_neighbor_roots(edges, iteration))
        roots = (
            new_roots if roots is None else replace_by_root(roots, "root", new_roots)
        )
        merged = replace_by_root(
            replace_by_root(edges, "node", new_roots), "other", new_roots
        ).filter("node != other")
        edges = checkpoint(
            merged.selectExpr(
                "least(node, other) AS node", "greatest(node, other) AS other"
            ).distinct()
        )
    return roots


def replace_by_root(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in `node_col` with their roots. An isolated node is its own root."""
    joined = join_lookup(df, roots.toDF(node_col, "_root"), [node_col])
    return joined.withColumn(node_col, coalesce("_root", node_col)).drop("_root")


def _min_neighbor_roots(edges: DataFrame, iteration: int) -> DataFrame:
    undirected = edges.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    hash_exprs = ", ".join(
        f"struct(xxhash64({iteration}, {end}) AS hash, {end} AS root)"
        for end in ("node", "other")
    )
    min_hashes = undirected.groupBy("other").agg(
        expr(f"min(least({hash_exprs})) AS least")
    )
    return (
        join_lookup(undirected, min_hashes, ["other"])
        .groupBy("node")
        .agg(F.min("least")["root"].alias("root"))
    )
