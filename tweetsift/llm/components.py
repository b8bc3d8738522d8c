"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetsift.llm.stages import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b: long).

    Returns ``node`` and ``component``, for nodes with a link only. In each
    round every node takes the smallest label among its own and its
    neighbours' and then its label's label, which halves long chains. A popular
    node's links are combined before they are shuffled.
    """
    both = stored(
        links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links"
    )
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next")
        )
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("jumped"))
        moved = stored(
            lower.join(jump, "next", "left").select(
                "node", "old", F.least("next", "jumped").alias("component")
            ),
            "labels",
        )
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
