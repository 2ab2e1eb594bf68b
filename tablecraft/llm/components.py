"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every end of the links ``a``-``b``.

    Each round takes the smallest label among the neighbours, then the label
    of one's label, so long chains shorten quickly. Rounds are written under
    ``folder``; no node's neighbours are ever gathered in one place.
    """
    spark = links.sparkSession
    edges_at = f"{folder}/edges"
    links.select("a", "b").union(links.select("b", "a")).distinct().write.parquet(edges_at)
    edges = spark.read.parquet(edges_at)
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    step = 0
    while True:
        at = f"{folder}/labels-{step}"
        labels.write.parquet(at)
        labels = spark.read.parquet(at)
        if step and not labels.where("changed").limit(1).count():
            return labels.select("id", "component")
        labels = labels.select("id", "component")
        nearest = edges.join(labels, edges["b"] == labels["id"]).groupBy(F.col("a").alias("id")).agg(F.min("component").alias("nearest"))
        hooked = labels.join(nearest, "id").select("id", F.col("component").alias("old"), F.least("component", "nearest").alias("new"))
        of_label = labels.select(F.col("id").alias("new"), F.col("component").alias("further"))
        jumped = F.least("new", F.coalesce("further", "new"))
        labels = hooked.join(of_label, "new", "left").select("id", jumped.alias("component"), (jumped != F.col("old")).alias("changed"))
        step += 1
