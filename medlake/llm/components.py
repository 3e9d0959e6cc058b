"""Connected components of a link table, by alternating star steps.

Each step links every node's neighbours to the smallest node among them, so long
chains shrink quickly while the number of links never grows.  Links stay in Spark;
each step is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.llm.text_batches import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours to its smallest neighbour."""
    around = _both_ways(links) if large else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = around.join(least, "a")
    if large:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select("a", F.col("low").alias("b")))
    return out.where("a <> b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is linked to, over any number of links).

    ``links`` has the columns ``a`` and ``b`` of one ordered type.  Nodes without a
    link to another node are not returned; null ends are ignored; repeated links,
    links both ways and links to itself do no harm.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    while True:
        found = stored(_star(_star(links, large=True), large=False), "links")
        same = [t.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first() for t in
                (found, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))]
        if same[0] == same[1]:
            return found.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                found.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        links = found
