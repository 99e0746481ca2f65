"""Classify ball releases as pass, shot or clearance from tracking features, trained on tags.

Candidate releases come from a permissive release rule on the chunked tracks (a close touch,
then within eight consecutive frames the ball is at least 1 m away and moving at 3 m/s or
more). Features describe the release (ball speed, distance, height, frames taken) and the
ball's place relative to the attacked goal. Candidates near an analyst tag take its label; a
key hash holds out one fifth of them for evaluation, and Spark ML fits a random forest on
the rest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.features import f32
from touchline.operators import sequences as seq

LOOKAHEAD = 8
TOUCH = 0.85
LEAVING = 1.0
MIN_SPEED = 3.0
FEATURES = ("release_speed", "release_distance", "release_height", "frames_to_release", "goal_distance",
            "goal_angle", "ball_lateral", "touch_speed")


def release_candidates(rows: DataFrame) -> DataFrame:
    """Touch rows followed by a release; rows are chunked tracks with halo (see ``sequences``)."""
    rows = rows.withColumns({
        "_n_here": F.count(F.lit(1)).over(seq._range(0, 0)),
        "_n_prev": F.count(F.lit(1)).over(seq._range(-1, -1)),
    })
    d = F.col("player_ball_distance")
    clean = F.col("_n_here") == 1
    rows = rows.withColumns({
        "_link": clean & (F.col("_n_prev") == 1),
        "_band": F.coalesce(clean & (d >= f32(0.0)) & (d <= f32(TOUCH)), F.lit(False)),
        "_rel": F.coalesce(clean & (d >= f32(LEAVING)) & (F.col("ball_speed") >= f32(MIN_SPEED)), F.lit(False)),
    })
    nxt = seq._range(1, LOOKAHEAD)
    rows = rows.withColumns({
        "_gap": F.min(F.when(~F.col("_link"), F.col("frame_id"))).over(nxt),
        "_nb": F.min(F.when(F.col("_band"), F.col("frame_id"))).over(nxt),
        "_r": F.min(F.when(F.col("_rel"), F.struct(
            F.col("frame_id").alias("f"), F.col("ball_speed").alias("s"), d.alias("d"),
            F.col("ball_z").alias("z")))).over(nxt),
    })
    ok = (F.col("_band") & F.col("_own") & F.col("_r").isNotNull()
          & (F.col("_gap").isNull() | (F.col("_r.f") < F.col("_gap")))
          & (F.col("_nb").isNull() | (F.col("_nb") >= F.col("_r.f"))))
    side = F.when(F.col("team") == "home", F.lit(1.0)).otherwise(F.lit(-1.0))
    ax = F.col("ball_x").cast("double") * side
    ay = F.col("ball_y").cast("double")
    half = F.col("pitch_length").cast("double") / 2
    return rows.where(ok).select(
        *seq.TRACK, "frame_id",
        F.col("_r.s").cast("double").alias("release_speed"),
        F.col("_r.d").cast("double").alias("release_distance"),
        F.coalesce(F.col("_r.z").cast("double"), F.lit(0.0)).alias("release_height"),
        (F.col("_r.f") - F.col("frame_id")).cast("double").alias("frames_to_release"),
        F.sqrt((half - ax) * (half - ax) + ay * ay).alias("goal_distance"),
        F.atan2(F.abs(ay), half - ax).alias("goal_angle"),
        F.abs(ay).alias("ball_lateral"),
        F.coalesce(F.col("player_speed").cast("double"), F.lit(0.0)).alias("touch_speed"),
    )


def label_candidates(cands: DataFrame, tags: DataFrame) -> DataFrame:
    """The label of the nearest tag within two frames (same match, period and team)."""
    spread = tags.select("opta_match_id", "period", "team", "label", F.col("frame_id").alias("_tf"),
                         F.explode(F.sequence(F.col("frame_id") - 2, F.col("frame_id") + 2)).alias("frame_id"))
    near = cands.join(spread, ["opta_match_id", "period", "team", "frame_id"])
    best = near.groupBy(*seq.TRACK, "frame_id").agg(
        F.min(F.struct(F.abs(F.col("_tf") - F.col("frame_id")).alias("gap"), F.col("label").alias("label"))).alias("b"))
    return cands.join(best.select(*seq.TRACK, "frame_id", F.col("b.label").alias("label")), [*seq.TRACK, "frame_id"])


def train_and_evaluate(labelled: DataFrame, folds: int = 5, seed: int = 11) -> DataFrame:
    """Fit on all but one hash fold, report precision and recall per label on the held-out fold."""
    fold = F.pmod(F.xxhash64(*seq.TRACK, "frame_id"), F.lit(folds))
    data = labelled.withColumn("_fold", fold).cache()
    train, test = data.where(F.col("_fold") != 0), data.where(F.col("_fold") == 0)
    indexer = StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep").fit(data)
    model = Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=list(FEATURES), outputCol="x", handleInvalid="keep"),
        RandomForestClassifier(featuresCol="x", labelCol="y", numTrees=40, maxDepth=6, seed=seed),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels),
    ]).fit(train)
    scored = model.transform(test).select("label", "predicted")
    total = scored.count()
    per_true = scored.groupBy("label").agg(F.count(F.lit(1)).alias("support"),
                                           F.count_if(F.col("predicted") == F.col("label")).alias("correct"))
    per_pred = scored.groupBy(F.col("predicted").alias("label")).agg(F.count(F.lit(1)).alias("predicted"))
    acc = scored.agg(F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"))
    out = per_true.join(per_pred, "label", "full").crossJoin(acc)
    return out.select(
        "label",
        F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
        F.coalesce("predicted", F.lit(0)).cast("bigint").alias("predicted"),
        F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
        F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).alias("precision"),
        F.when(F.col("support") > 0, F.col("correct") / F.col("support")).alias("recall"),
        "accuracy",
        F.lit(total).cast("bigint").alias("held_out"),
    )
