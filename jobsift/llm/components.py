"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.storage import store


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for links (a, b) between integers.

    Each round ties every node's larger neighbours to its smallest one, then
    its smaller neighbours, until every component is a star around its
    smallest node.  Both steps are a grouped minimum and a join, so no node's
    neighbours ever meet in one place.  Nodes without a link to another node
    aren't in the result.
    """
    links = store(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_lowest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = larger.join(_lowest(larger), "a")
        links = store(
            smaller.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
            .select("x.a", "x.b").filter("a <> b").distinct(), "links")
