"""Connected components of a stored graph, by label propagation with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges`` (``a``, ``b``).

    Each pass takes the smallest label among a node's neighbours, then follows
    labels one step further, so long chains shrink quickly.  Every pass is
    written to the shared folder; only a count of changes reaches the driver.
    """
    both = stored(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
                  "component-edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                    .select("node", F.least("node", "m").alias("component")), "component-labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = lower.select(F.col("node").alias("via"), F.col("component").alias("further"))
        new = stored(lower.join(jump, lower["component"] == jump["via"])
                     .select("node", "old", F.least("component", "further").alias("component")), "component-labels")
        labels = new.select("node", "component")
        if new.filter("component != old").isEmpty():
            return labels
