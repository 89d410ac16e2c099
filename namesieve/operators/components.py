"""Connected components, computed by rewiring edges to minimum neighbours to form a star forest.

Each iteration applies connect, shortcut and alter steps, following Liu and Tarjan, "Simple
Concurrent Labeling Algorithms for Connected Components" (2019). Path lengths halve on every
iteration, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.operators.joins import Lookup
from namesieve.session import materialize
from namesieve.sources.folders import store_scratch


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its connected component.

    Each input edge links a ``node`` to a smaller ``root``. The minimum node of a component has no
    output row of its own.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        # A checkpoint would keep Spark's size estimate, which the joins cube on every iteration
        # until the huge number stalls query planning. Writing a table resets it to the actual size.
        edges = store_scratch(_rewire_edges(edges), "edges")
    return edges


def _rewire_edges(edges: DataFrame) -> DataFrame:
    """Run one rewiring iteration, where a node's parent is the minimum of its smaller neighbours.

    An edge to the parent is redirected to the grandparent. Any other edge is replaced by one
    between the parents of its endpoints.
    """
    parents = Lookup(edges.groupBy("node").agg(F.min("root").alias("parent")), ["node"])
    with_parents = parents.attach_each(
        edges, {"of_node": ["node"], "of_root": ["root"]}
    )
    endpoints = "if(root = of_node.parent, node, of_node.parent), coalesce(of_root.parent, root)"
    rewired = with_parents.selectExpr(
        f"greatest({endpoints}) AS node", f"least({endpoints}) AS root"
    )
    return rewired.where("node != root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr(
        "inline(array((node AS id, 1 AS points), (root AS id, 0 AS points)))"
    )
    nodes = endpoints.groupBy("id").agg(
        F.expr("max(points) = 1 AND count(*) > 1 AS unsettled")
    )
    return nodes.where("unsettled").isEmpty()
