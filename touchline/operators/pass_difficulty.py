"""How likely each pass was to be completed, learned from the passes of other matches.

The model sees the ball's first steps after the pass and who stands near its line. Matches are dealt to
folds, and the passes of a fold are rated by a forest that learned from all other folds.
"""

from __future__ import annotations

from itertools import count

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import sized_broadcast
from touchline.session import cut_lineage

PASS = ("opta_match_id", "period", "team", "player_key", "frame_id")
#: Frames after the pass that the model may see.
SEEN = 5
#: Stands for a distance to somebody who isn't there.
NOBODY = 99.0
FEATURES = ("speed", "forward", "depth", "side", "mate_off", "mate_along", "foe_off", "foe_along", "mate_near", "foe_near", "margin")


def pass_features(passes: DataFrame, t: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """``FEATURES`` of each pass, from the rows of ``t`` up to five frames after it; none is ever NULL."""
    asked = passes.select("opta_match_id", "period", F.struct("team", "player_key", "frame_id").alias("by"), F.explode(F.sequence(F.lit(0), F.lit(SEEN))).alias("ahead"))
    asked = asked.withColumn("frame_id", F.col("by.frame_id") + F.col("ahead"))
    rows = t.where("ball_x is not null and ball_y is not null").join(sized_broadcast(asked, max_broadcast_rows), ["opta_match_id", "period", "frame_id"])
    ball = F.struct(F.col("ball_x").cast("double").alias("x"), F.col("ball_y").cast("double").alias("y"))
    player = F.struct("ahead", (F.col("team") == F.col("by.team")).alias("mate"), F.col("player_x").cast("double").alias("x"), F.col("player_y").cast("double").alias("y"))
    other = (F.col("team") != F.col("by.team")) | (F.col("player_key") != F.col("by.player_key"))
    seen = rows.groupBy("opta_match_id", "period", "by").agg(
        F.min_by(ball, "ahead").alias("start"), F.max_by(ball, "ahead").alias("now"), F.max("ahead").alias("last"),
        F.collect_list(F.when(other & F.col("player_x").isNotNull() & F.col("player_y").isNotNull(), player)).alias("players"))
    dx, dy = F.col("now.x") - F.col("start.x"), F.col("now.y") - F.col("start.y")
    length = F.hypot(dx, dy)
    seen = seen.withColumns({"length": length, "ux": F.when(length > 0, dx / length).otherwise(0.0), "uy": F.when(length > 0, dy / length).otherwise(0.0)})

    def placed(p: Column) -> Column:
        x, y = p["x"] - F.col("now.x"), p["y"] - F.col("now.y")
        along, off = x * F.col("ux") + y * F.col("uy"), F.abs(x * F.col("uy") - y * F.col("ux"))
        return F.struct((off / (F.greatest(along, F.lit(0.0)) + 5)).alias("off"), along.alias("along"), F.hypot(x, y).alias("near"), p["mate"].alias("mate"))

    seen = seen.withColumn("placed", F.transform(F.filter("players", lambda p: p["ahead"] == F.col("last")), placed))
    own = {"speed": F.col("length") / F.greatest("last", F.lit(1)) * 25}
    turn = F.when(F.col("by.team") == "away", -1.0).otherwise(1.0)
    own |= {"forward": F.col("ux") * turn, "depth": F.col("start.x") * turn, "side": F.abs(F.col("start.y"))}
    for who, mate in (("mate", True), ("foe", False)):
        group = F.filter("placed", lambda p: p["mate"] if mate else ~p["mate"])
        first = F.array_min(F.filter(group, lambda p: p["along"] > 0))
        own |= {f"{who}_off": first["off"], f"{who}_along": first["along"], f"{who}_near": F.array_min(F.transform(group, lambda p: p["near"]))}
    seen = seen.select("opta_match_id", "period", "by.*", *[c.alias(n) for n, c in own.items()])
    known = passes.join(seen, list(PASS), "left").fillna(NOBODY, [n for n in own if "_" in n]).fillna(0.0, [n for n in own if "_" not in n])
    return known.withColumn("margin", F.col("foe_off") - F.col("mate_off"))


def pass_difficulty(passes: DataFrame, folds: int = 5, trees: int = 60, seed: int = 11) -> DataFrame:
    """``expected`` and ``added`` for each pass with ``FEATURES`` and ``completed``.

    Where no other match has passes, nothing can be learned and ``expected`` is 0.5.
    """
    passes = passes.withColumn("label", F.col("completed").cast("double"))
    passes = cut_lineage(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(passes).select(*PASS, "completed", "label", "features"))
    matches = cut_lineage(passes.select("opta_match_id").distinct())
    if matches.count() < 2:
        rated = passes.withColumn("expected", F.lit(0.5))
    else:
        for salt in count():
            fold = F.pmod(F.xxhash64("opta_match_id", F.lit(salt)), F.lit(folds))
            used = [r[0] for r in matches.select(fold).distinct().collect()]
            if len(used) > 1:
                break
        rated, forest = None, RandomForestRegressor(numTrees=trees, maxDepth=6, minInstancesPerNode=8, seed=seed, predictionCol="expected")
        for k in sorted(used):
            part = forest.fit(passes.where(fold != k)).transform(passes.where(fold == k))
            rated = part if rated is None else rated.unionByName(part)
    expected = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("expected")))
    return rated.select(*PASS, "completed", expected.alias("expected"), (F.col("label") - expected).alias("added"))
