"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every node passes the smallest node it is linked
    to on to its larger neighbours, then to itself and its smaller ones. Each step keeps the
    components, shortens chains to half or less, and never makes more links than it found.
    A hub's links are counted down before the shuffle, and its join can be split by Spark.
    """
    edges = materialize(_larger_first(links))
    state = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        grown = _larger_first(both.where("b > a").join(least, "a").select("b", F.col("least")))
        least = grown.groupBy("a").agg(F.min("b").alias("least"))
        joined = grown.join(least, "a")
        edges = materialize(_larger_first(joined.select("b", "least").union(least.select("a", "least"))))
        now = _state(edges)
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = now


def _larger_first(links: DataFrame) -> DataFrame:
    a, b = (F.col(f"`{c}`") for c in links.toDF("a", "b").columns)
    return links.toDF("a", "b").where("a <> b").select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
