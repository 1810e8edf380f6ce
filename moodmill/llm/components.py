"""Connected components of an edge list, using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from moodmill.llm.frames import join_lookup
from moodmill.workspace import Scratch


def connected_components(edge_list: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (node, root) for every linked non-root node. A root is its component's smallest node.

    `edge_list` has two columns of the same orderable type. Each iteration links nodes to their
    smallest neighbours and halves the height of the resulting trees, following Liu and Tarjan
    (2019), "Simple concurrent labeling algorithms for connected components". The edge count never
    grows, and a chain of n nodes takes about log n iterations.
    """
    edges = scratch.table(_orient_edges(edge_list))
    while not _is_star_forest(edges):
        previous = edges
        edges = scratch.table(_contract_edges(edges))
        scratch.discard(previous)
    return edges


def with_component_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``group`` column with the root of each ``node``, defaulting to the node itself."""
    joined = join_lookup(nodes, components, "node")
    return joined.withColumn("group", coalesce("root", "node")).drop("root")


def min_per_component(
    nodes: DataFrame, components: DataFrame, column: str
) -> DataFrame:
    """Replace `column` with its minimum over the component of each row's ``node``."""
    labeled = with_component_ids(nodes, components)
    minimums = labeled.groupBy("group").agg(F.min(column).alias(column))
    return join_lookup(labeled.drop(column), minimums, "group").drop("group")


def _orient_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("a", "b").filter("a != b")
    return pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        bool_or("points").alias("points"), count("*").alias("n")
    )
    return degrees.filter("points AND n > 1").isEmpty()


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Point each node at its grandparent, and move its other edges up to the parents."""
    parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
    with_parents = join_lookup(
        join_lookup(edges, parents, "node"), parents.toDF("root", "above_root"), "root"
    )
    contracted = with_parents.selectExpr(
        "IF(root = parent, node, parent)", "coalesce(above_root, root)"
    )
    return _orient_edges(contracted)
