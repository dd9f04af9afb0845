"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks the node with the smallest hash among itself and its neighbours, and the
graph is contracted to these representatives. It shrinks by a constant factor on average, so even a long chain
needs only a logarithmic number of iterations. In every second iteration a node may not pick itself, which
contracts all the leaves of a star at once. Neighbours are aggregated and never collected into a list, so a
node with millions of edges is not a bottleneck.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.operators.joins import lookup_join
from voltlake.sources.scratch import materialize, materialize_with_count, materialized


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each ``node`` the candidate ``label`` with the smallest hash."""
    a, b = (
        F.struct(
            F.xxhash64(end, F.lit(iteration)).alias("hash"), F.col(end).alias("label")
        )
        for end in "ab"
    )
    a_candidate, b_candidate = (
        (b, a) if iteration % 2 else (F.least(a, b), F.least(a, b))
    )
    candidates = edges.select(
        F.stack(F.lit(2), "a", a_candidate, "b", b_candidate).alias("node", "offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["label"].alias("label"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for end in "ab":
        edges = lookup_join(edges, labels.withColumnRenamed("node", end), [end])
        edges = edges.drop(end).withColumnRenamed("label", end)
    return _normalize_edges(edges)


@materialized
def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges ``(a, b)``, return each connected ``node`` with its component's representative ``label``."""
    edges, edge_count = materialize_with_count(_normalize_edges(edges))
    label_history = []
    while edge_count:
        label_history.append(
            materialize(_choose_representatives(edges, len(label_history)))
        )
        edges, edge_count = materialize_with_count(
            _contract_edges(edges, label_history[-1])
        )
    labels = label_history.pop() if label_history else edges.toDF("node", "label")
    for representatives in reversed(label_history):
        resolved = lookup_join(
            representatives, labels.toDF("label", "final"), ["label"]
        )
        labels = resolved.selectExpr("node", "coalesce(final, label) AS label")
    return labels


@materialized
def with_component_totals(
    df: DataFrame, node_col: str, edges: DataFrame, *aggs: Column
) -> DataFrame:
    """Add aggregates computed over each row's connected component. A node with no edges is its own component."""
    labels = connected_components(edges).toDF(node_col, "_component")
    members = materialize(
        lookup_join(df, labels, [node_col]).withColumn(
            "_component", F.coalesce("_component", node_col)
        )
    )
    return lookup_join(
        members, members.groupBy("_component").agg(*aggs), ["_component"]
    ).drop("_component")
