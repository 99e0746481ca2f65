"""Approximate quantiles checked by brute force: every returned value is one of the group's own
values, and its rank interval lies within 0.01 of the requested quantile."""

import os

import pytest
from pyspark.sql import functions as F

from touchline.operators.analytics import player_speed_percentiles, team_shape_quantiles, with_player_key
from touchline.plans.curation_jobs import curated


def _rank_errors(values, keys, quantiles):
    """values: (keys..., v); quantiles: (keys..., name, q, answer). Rows whose answer is not a
    value of the group or whose rank interval misses the requested quantile by more than 0.01."""
    stats = quantiles.join(values, keys).groupBy(*keys, "name", "q", "answer").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("v") < F.col("answer")).cast("int")).alias("below"),
        F.sum((F.col("v") == F.col("answer")).cast("int")).alias("equal"),
    )
    low = F.col("below") / F.col("n")
    high = (F.col("below") + F.col("equal")) / F.col("n")
    return stats.where((F.col("equal") == 0) | (low > F.col("q") + 0.01) | (high < F.col("q") - 0.01))


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
def test_player_speed_percentiles_within_rank_error(spark, data_dir, store):
    folder = os.path.join(data_dir, store)
    t = curated(spark, folder)
    keys = ["opta_match_id", "team", "player_key"]
    got = player_speed_percentiles(t).cache()
    values = with_player_key(t).where(F.col("player_speed").isNotNull()).select(*keys, F.col("player_speed").alias("v"))
    long = got.select(*keys, F.explode(F.array(
        *[F.struct(F.lit(n).alias("name"), F.lit(q).alias("q"), F.col(n).alias("answer"))
          for n, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))])).alias("a")).select(*keys, "a.*")
    assert _rank_errors(values, keys, long).count() == 0
    assert got.where(~((F.col("p50") <= F.col("p90")) & (F.col("p90") <= F.col("p99")))).count() == 0
    exact = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("samples"))
    assert got.select(*keys, "samples").exceptAll(exact).count() == 0
    assert exact.exceptAll(got.select(*keys, "samples")).count() == 0


@pytest.mark.parametrize("store", ["sf0.001", "odd"])
def test_team_shape_quantiles_within_rank_error(spark, data_dir, store):
    folder = os.path.join(data_dir, store)
    t = curated(spark, folder)
    keys = ["opta_match_id", "team"]
    got = team_shape_quantiles(t).cache()
    per_frame = t.groupBy(*keys, "period", "frame_id").agg(
        (F.max("player_x") - F.min("player_x")).cast("float").alias("w"),
        (F.max("player_y") - F.min("player_y")).cast("float").alias("d"),
    ).where(F.col("w").isNotNull() & F.col("d").isNotNull())
    for column, prefix in (("w", "width"), ("d", "depth")):
        values = per_frame.select(*keys, F.col(column).alias("v"))
        long = got.select(*keys, F.explode(F.array(
            *[F.struct(F.lit(f"{prefix}_p{p}").alias("name"), F.lit(q).alias("q"), F.col(f"{prefix}_p{p}").alias("answer"))
              for p, q in ((50, 0.5), (90, 0.9))])).alias("a")).select(*keys, "a.*")
        assert _rank_errors(values, keys, long).count() == 0
