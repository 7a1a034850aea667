"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, struct, xxhash64

from kerbside.operators.salting import SaltPlan, get_rows_per_salt
from kerbside.sources.scratch import spool


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the edge list ``(a, b)`` with its ``component``, identified by one of its member nodes.

    Each iteration maps every node to the node with the lowest hash among itself and its neighbours. On average this
    shrinks any graph, including long chains, by a constant factor, so the iteration count is logarithmic. Each
    iteration is a partial aggregation and two salted joins; no adjacency list is collected into a single task.
    """
    contractions = []
    edges = spool(edges.select("a", "b").distinct())
    while (n_edges := edges.count()) or not contractions:
        ranked_nodes = [
            struct(
                xxhash64(lit(len(contractions)), endpoint).alias("rank"),
                col(endpoint).alias("node"),
            )
            for endpoint in "ab"
        ]
        mapping = (
            edges.select(
                explode(array("a", "b")).alias("node"),
                least(*ranked_nodes).alias("lower"),
            )
            .groupBy("node")
            .agg(F.min("lower")["node"].alias("component"))
        )
        contractions.append((mapping, _salts(mapping, "component", n_edges)))
        relabelled = edges
        for endpoint in "ab":
            relabelled = _salts(edges, endpoint, n_edges).join(
                relabelled, mapping.toDF(endpoint, f"new_{endpoint}"), ["a", "b"]
            )
        endpoint_exprs = "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        edges = spool(
            relabelled.filter("new_a <> new_b").selectExpr(*endpoint_exprs).distinct()
        )

    # Compose the mappings in reverse order, smallest first. A later iteration may reuse a label, but only
    # within the same component, so labels of different components never collide.
    labels, _ = contractions.pop()
    for mapping, salt_plan in reversed(contractions):
        labels = salt_plan.join(
            mapping, labels.toDF("component", "final"), ["node"], "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _salts(df: DataFrame, key: str, n_edges: int) -> SaltPlan:
    """Build a salt plan for ``key``, skipping hot key detection when all edges fit in one task."""
    return (
        SaltPlan.measure(df, [key])
        if n_edges > get_rows_per_salt(df.sparkSession)
        else SaltPlan([key])
    )
