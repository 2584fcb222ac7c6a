"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.session import shared_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id that a link names. Ids must be comparable;
    links with a null end and repeated links are harmless.

    Every id takes the smallest label among itself and its neighbours, then the label of that label, until nothing
    changes: the second step halves the way to the smallest id, so long chains take few rounds. Each round is
    checkpointed in the shared folder; only the number of changes reaches the driver."""
    shared_dir(links.sparkSession)
    ends = links.filter(f"{a} is not null and {b} is not null").select(F.col(a).alias("a"), F.col(b).alias("b"))
    edges = ends.unionAll(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")).checkpoint()
    while True:
        near = (edges.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        best = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("further"))
        after = best.join(jump, "next", "left").select(
            "id", F.least("next", "further").alias("component"), (F.least("next", "further") != F.col("component")).alias("moved")).checkpoint()
        labels = after.drop("moved")
        if after.filter("moved").isEmpty():
            return labels
