"""Mixing sources to target weights.

One aggregation gives each source's size. Weights share the size of the mix among the sources; a
source's repetition rate is its target over its size. Each document is then taken ``floor(rate)``
times, and once more with a probability equal to the rest, drawn from a hash of the document, so
that the same table always gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.common import WORD, column, free_name, staged

#: A table of sources is broadcast up to this many rows and bytes, and joined by a shuffle beyond.
BROADCAST_ROWS, BROADCAST_BYTES = 100_000, 1 << 24


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, source: str, size: str, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target`` to a table with one row a source.

    Sources in code point order, null last, weigh as ``weights`` says, over and over. The targets
    add up to the size of all sources. A target stops at ``most`` times its source's size; what it
    leaves goes to the others by weight, until none is above its limit.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(column(source).asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limit, weight = column(size) * most, F.get(cycle, F.pmod(place, F.lit(len(weights))))
    rows = sizes.select("*", limit.alias("_limit"), weight.alias("_weight"))
    # Sources reach their limits in this order as the level, the share of one unit of weight, rises.
    before = Window.orderBy(F.col("_limit") / F.col("_weight"), column(source).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum(column(size)).over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    level = rest / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    rows = rows.withColumn("_level", level)
    target = F.least(F.col("_limit"), F.max("_level").over(everything) * F.col("_weight"))
    return rows.withColumn("target", target).drop("_limit", "_weight", "_level")


def mix_sources(docs: DataFrame, source: str = "source", doc_id: str = "doc_id", text: str = "text", weights: Sequence[float] = (1, 2, 3), most: float = 3.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns the rows of ``docs`` with ``size`` (words), ``source_size``, ``target`` (both of the
    document's source) and ``copies``; columns of ``docs`` with these names are replaced. Null
    sources form one source, a null text has no words, and equal rows are taken equally often. No
    document is taken more than ``most`` times, rounded up. An empty table gives an empty result.
    """
    docs = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count(column(text)))
    key = free_name(docs.columns, "key")
    sizes = docs.groupBy(column(source).alias(key)).agg(F.sum("size").alias("source_size"))
    targets = staged(source_targets(sizes, key, "source_size", weights, most), "source-targets")
    rows, held = targets.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(column(key).cast("string")) + 32), F.lit(0))).first()
    if rows <= BROADCAST_ROWS and held <= BROADCAST_BYTES:
        targets = F.broadcast(targets)
    mixed = docs.join(targets, column(source).eqNullSafe(column(key))).drop(key)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), column(doc_id), column(text)), F.lit(1 << 52)) / float(1 << 52)
    return mixed.withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")))


def repeated(mixed: DataFrame, copies: str = "copies") -> DataFrame:
    """Each row as many times as ``copies`` says; the column goes."""
    n = free_name(mixed.columns, "n")
    return mixed.where(column(copies) > 0).withColumn(n, F.explode(F.sequence(F.lit(1), column(copies).cast("int")))).drop(n, copies)
