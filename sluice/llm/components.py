"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edges stay
distributed, and every step is materialized, which also truncates the lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from sluice.llm.frames import look_up
from sluice.plans.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two non-null node columns. Direction, duplicates and self-loops are ignored.
    """
    endpoints = edges.toDF("a", "b").where("a != b")
    edges = materialize(
        endpoints.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while True:
        symmetric_edges = edges.unionByName(
            edges.selectExpr("root AS node", "node AS root")
        )
        min_neighbours = _find_min_neighbours(symmetric_edges)
        if min_neighbours.where("least < node AND degree > 1").isEmpty():
            return edges

        # Large star: link each node's larger neighbours to the minimum of it and its neighbours.
        reversed_edges = edges.selectExpr("root AS node", "node AS greater")
        joined_df = look_up(
            reversed_edges, min_neighbours, ["node"], "inner", uses="degree"
        )
        edges = materialize(
            joined_df.selectExpr("greater AS node", "least(node, least) AS root")
        )

        # Small star: link each node and its smaller neighbours to the smallest of them.
        joined_df = look_up(
            edges, _find_min_neighbours(edges), ["node"], "inner", uses="degree"
        )
        updated_edges = joined_df.selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        )
        edges = materialize(updated_edges.distinct())


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    aggregations = F.min("root").alias("least"), count("*").alias("degree")
    return materialize(edges.groupBy("node").agg(*aggregations))
