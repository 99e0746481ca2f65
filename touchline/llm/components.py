"""Connected components of a graph given as links, by alternating star contractions in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import staged


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on its smallest one."""
    if large:
        links = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = links.join(least, "a")
    if large:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = least.select("a", F.col("least").alias("b"))
    return joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(own).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node in ``links`` (two long
    columns, the larger node first); the smallest nodes themselves are left out.

    Every round writes its links to the shared checkpoint folder; the number of rounds grows with
    the logarithm of the longest path.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links, before = staged(links.select(a.alias("a"), b.alias("b")), "links"), None
    while True:
        links = staged(_star(_star(links, large=True), large=False), "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
