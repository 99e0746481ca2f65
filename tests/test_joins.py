"""The broadcast guard: a dimension is broadcast only under both its row and its byte bound."""

import contextlib
import io

from pyspark.sql import functions as F

from touchline.operators.joins import sized_broadcast


def _broadcast_hinted(spark, dim, fact):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        fact.join(dim, "k").explain(extended=True)
    return "strategy=broadcast" in out.getvalue().lower()


def test_small_dimension_is_broadcast(spark):
    dim = spark.createDataFrame([(i, f"name {i}") for i in range(10)], "k int, name string")
    fact = spark.range(100).select((F.col("id") % 10).cast("int").alias("k"))
    assert _broadcast_hinted(spark, sized_broadcast(dim, max_rows=10), fact)


def test_row_bound_keeps_a_larger_dimension_shuffled(spark):
    dim = spark.createDataFrame([(i, "x") for i in range(11)], "k int, name string")
    fact = spark.range(100).select((F.col("id") % 10).cast("int").alias("k"))
    assert not _broadcast_hinted(spark, sized_broadcast(dim, max_rows=10), fact)


def test_byte_bound_counts_string_lengths(spark):
    # Ten rows of 1,000-character names: far under the row bound, over a 5,000-byte bound.
    dim = spark.createDataFrame([(i, "n" * 1000) for i in range(10)], "k int, name string")
    fact = spark.range(100).select((F.col("id") % 10).cast("int").alias("k"))
    assert not _broadcast_hinted(spark, sized_broadcast(dim, max_rows=100, max_bytes=5_000), fact)
    assert _broadcast_hinted(spark, sized_broadcast(dim, max_rows=100, max_bytes=50_000), fact)


def test_empty_dimension_is_broadcast(spark):
    dim = spark.createDataFrame([], "k int, name string")
    fact = spark.range(10).select(F.col("id").cast("int").alias("k"))
    assert _broadcast_hinted(spark, sized_broadcast(dim, max_rows=10), fact)
