"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.operators.joins import lookup
from clickfold.runtime import stage_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) labels for undirected (node, neighbour) edges. Self-loops are ignored.

    A label is the id of an arbitrary node in the component. Each round merges every node into the member of its
    neighbourhood with the lowest hash under a new seed, which removes a constant fraction of the nodes. Even a long
    chain therefore takes only a logarithmic number of rounds, each on a smaller graph.
    """
    edges = _deduplicate_edges(
        edges.select("node", "neighbour").union(edges.select("neighbour", "node"))
    )
    rounds = []
    for seed in count():
        # Every node has at least one outgoing edge, so this is also an upper bound on the node count.
        edge_count = edges.count()
        if not edge_count:
            break
        representatives = _min_hash_neighbours(edges, seed)
        rounds.append((representatives, edge_count))
        edges = _deduplicate_edges(
            _relabel(
                _relabel(edges, "node", representatives, edge_count),
                "neighbour",
                representatives,
                edge_count,
            )
        )

    if not rounds:
        return edges.toDF("node", "component")
    labels, edge_count = rounds.pop()
    for representatives, round_edge_count in reversed(rounds):
        labels = _relabel(representatives, "component", labels, edge_count)
        edge_count = round_edge_count
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return stage_to_parquet(edges.filter("node <> neighbour").distinct())


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    node_hash = F.xxhash64("node", F.lit(seed))
    neighbour_hash = F.xxhash64("neighbour", F.lit(seed))
    min_hash_node = F.when(node_hash <= neighbour_hash, F.col("node")).otherwise(
        F.col("neighbour")
    )
    return edges.groupBy("node").agg(
        F.min_by(min_hash_node, F.least(node_hash, neighbour_hash)).alias("component")
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, max_label_rows: int
) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = lookup(df, labels.toDF(column, "_label"), [column], max_label_rows)
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
