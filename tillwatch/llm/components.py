"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of the links (``a``, ``b``).

    Each round hangs every node on its smallest neighbour, follows those chains
    to their ends in doubling steps, and goes on with the links between the
    ends.  Every table is written, so no step repeats the work before it.
    Null nodes are left out.
    """
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    open_links = scratch.keep(links.where("a <> b").select(low, high).distinct(), "links")
    found: DataFrame | None = None
    while not open_links.isEmpty():
        up = scratch.keep(open_links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component")), "up")
        moved = 1
        while moved:
            above = up.select(F.col("node").alias("component"), F.col("component").alias("top"))
            up = scratch.keep(
                up.join(above, "component", "left").select("node", F.coalesce("top", "component").alias("component"), F.col("top").isNotNull().alias("moved")),
                "up",
            )
            moved = up.where("moved").limit(1).count()
            up = up.drop("moved")
        root = up.select(F.col("node").alias("at"), F.col("component").alias("root"))
        if found is not None:
            joined = found.join(root, found["component"] == root["at"], "left").select("node", F.coalesce("root", "component").alias("component"))
            up = joined.unionByName(up)
        found = scratch.keep(up, "found")
        a = open_links.join(root, open_links["low"] == root["at"], "left").select(F.coalesce("root", "low").alias("low"), "high")
        b = a.join(root, a["high"] == root["at"], "left").select(F.coalesce("root", "high").alias("b"), F.col("low").alias("a"))
        open_links = scratch.keep(b.where("a <> b").select(low, high).distinct(), "links")
    if found is None:
        return open_links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = found.select(F.col("component").alias("node"), "component").distinct()
    return found.unionByName(roots.join(found.select("node"), "node", "left_anti"))
