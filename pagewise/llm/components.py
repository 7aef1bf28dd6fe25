"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.session import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each id of ``links`` (a, b), the smallest id that links lead to.

    Returns ``node`` and ``component``.  In each pass every node takes the
    smallest component among its neighbours, then the component of that
    component, so a chain of n links needs about log n passes.  Both joins
    read plain tables, so Spark can split a node with very many links.
    """
    either_way = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = materialize(links.where("a <> b").select(either_way.alias("link")).select("link.*").distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node"))
                         .agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        heard = both.join(labels, both.b == labels.node).select(
            F.col("a").alias("node"), "component", F.lit(None).cast("long").alias("before"))
        heard = materialize(
            heard.union(labels.select("node", "component", F.col("component").alias("before")))
            .groupBy("node").agg(F.min("component").alias("component"),
                                 F.max("before").alias("before")))
        if heard.where("component < before").isEmpty():
            return heard.select("node", "component")
        onward = heard.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = materialize(heard.join(onward, "component").select(
            "node", F.col("next").alias("component")))
