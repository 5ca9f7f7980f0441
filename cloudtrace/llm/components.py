"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudtrace.llm.tables import stored
from cloudtrace.operators.lookup import join_summary

# Tasks over which the links of one node are spread.
SPREAD = 8


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one type, a and b. Every round hangs the neighbours of each node on its smallest
    neighbour: first the larger ones, then all others, until every node hangs on its component's smallest. A node
    with many neighbours is one row of a partial aggregate, never a list. Returns node and component, for linked
    nodes only; links of a node to itself are left out.
    """
    links = links.select("a", "b").where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before:
            return links.selectExpr("a AS node", "b AS component").unionByName(
                links.selectExpr("b AS node", "b AS component").distinct()
            )
        before = state
        both = links.unionByName(links.selectExpr("b AS a", "a AS b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) AS m")
        large = join_summary(both.where("b > a"), least, "a", ["b"], parts=SPREAD).selectExpr("b AS a", "m AS b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = join_summary(large, least, "a", ["b"], parts=SPREAD).selectExpr("b AS a", "m AS b").where("a <> b")
        links = stored(small.unionByName(least.selectExpr("a", "m AS b")).distinct(), "links")
