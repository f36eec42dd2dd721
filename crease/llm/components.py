"""Connected components of a graph of links, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """One row per linked node: id and component, the smallest id that can be reached. ``links`` has a and b.

    In each step every node joins the neighbour that a fresh random order puts first, itself included, and each
    group becomes one node. The links left shrink by a constant factor on average, so the steps grow with the
    logarithm of the graph, even for long chains. A hub's links are counted up before they are shuffled.
    """
    links = links.filter("a != b")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(F.lit(len(steps)), c).alias("h"), F.col(c).alias("v"))
        joined = both.groupBy(F.col("a").alias("id")).agg(F.min(rank("b")).alias("to"))
        joined = stored(joined.select("id", F.least(rank("id"), F.col("to"))["v"].alias("into")), "contraction")
        steps.append(joined)
        ends = links.join(joined.select(F.col("id").alias("a"), F.col("into").alias("x")), "a").join(joined.select(F.col("id").alias("b"), F.col("into").alias("y")), "b")
        links = stored(ends.filter("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("a").alias("component"))
    label = steps[-1]
    for step in reversed(steps[:-1]):
        later = label.select(F.col("id").alias("into"), F.col("into").alias("last"))
        label = step.join(later, "into", "left").select("id", F.coalesce("last", "into").alias("into"))
    label = stored(label, "labels")
    least = label.groupBy("into").agg(F.min("id").alias("component"))
    return label.join(least, "into").select("id", "component")
