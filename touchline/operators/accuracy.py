"""Detected events against analysts' tags: accuracy and threshold calibration.

A detection and a tag match when label, match, period and team agree and their frames are
at most two apart. Each side is copied to the five frames it can match and met by an exact
equi-join, so no group ever pairs all its events with all its tags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.features import f32
from touchline.operators import sequences as seq
from touchline.options import EventRule
from touchline.session import cut_lineage

TOLERANCE = 2
KEYS = ("opta_match_id", "period", "team", "label")


def clean_tags(tags: DataFrame, curated_matches: DataFrame) -> DataFrame:
    """Tags with trimmed lower-case labels, for matches with curated rows, counted once per key."""
    t = tags.select(
        "opta_match_id", F.col("period").cast("tinyint").alias("period"), F.col("frame_id").cast("int").alias("frame_id"),
        "team", "opta_player_id", F.lower(F.trim(F.col("tag"))).alias("label"),
    )
    t = t.join(curated_matches, "opta_match_id", "left_semi")
    return t.dropDuplicates(["opta_match_id", "period", "frame_id", "team", "opta_player_id", "label"])


def _spread(df: DataFrame) -> DataFrame:
    return df.select(*KEYS, F.explode(F.sequence(F.col("frame_id") - TOLERANCE, F.col("frame_id") + TOLERANCE)).alias("frame_id")).distinct()


def flag_matches(detected: DataFrame, tags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Detections and tags, each with ``matched``: a counterpart within two frames."""
    tag_near = _spread(tags).withColumn("_hit", F.lit(True))
    det_near = _spread(detected).withColumn("_hit", F.lit(True))
    d = detected.join(tag_near, [*KEYS, "frame_id"], "left").withColumn("matched", F.coalesce("_hit", F.lit(False))).drop("_hit")
    t = tags.join(det_near, [*KEYS, "frame_id"], "left").withColumn("matched", F.coalesce("_hit", F.lit(False))).drop("_hit")
    return d, t


def detection_accuracy(events: DataFrame, tags: DataFrame) -> DataFrame:
    """Per label: detected, tagged, matched on each side, precision and recall."""
    detected = events.select("opta_match_id", "period", "team", "player_key", "frame_id", F.col("event_type").alias("label"))
    d, t = flag_matches(detected, tags)
    ds = d.groupBy("label").agg(F.count(F.lit(1)).alias("detected"), F.count_if("matched").alias("matched_detected"))
    ts = t.groupBy("label").agg(F.count(F.lit(1)).alias("tagged"), F.count_if("matched").alias("matched_tags"))
    out = ds.join(ts, "label", "full")
    zero = F.lit(0).cast("bigint")
    out = out.select(
        "label",
        F.coalesce("detected", zero).alias("detected"), F.coalesce("tagged", zero).alias("tagged"),
        F.coalesce("matched_detected", zero).alias("matched_detected"), F.coalesce("matched_tags", zero).alias("matched_tags"),
    )
    return out.withColumns({
        "precision": F.when(F.col("detected") > 0, F.col("matched_detected") / F.col("detected")),
        "recall": F.when(F.col("tagged") > 0, F.col("matched_tags") / F.col("tagged")),
    })


# Calibration grid: leaving distances 0.8 to 2.0 by 0.1 and ball speeds 3.0 to 15.0 by 0.5.
LEAVING_GRID = tuple(round(0.8 + 0.1 * i, 1) for i in range(13))
SPEED_GRID = tuple(3.0 + 0.5 * j for j in range(25))


def touch_reach(rows: DataFrame, distance: str, ball_speed: str, lookahead: int, band_high: float) -> DataFrame:
    """For each touch row, the fastest reachable release speed index per leaving distance.

    ``_s{i}`` is the greatest grid speed index j such that some release candidate within the
    lookahead (consecutive frames, before any later touch) is at least ``LEAVING_GRID[i]``
    away with ball speed at least ``SPEED_GRID[j]``; -1 when none. A touch row starts an
    event under (D_i, S_j) exactly when ``_s{i} >= j``.
    """
    d = F.col(distance)
    clean = F.col("_n_here") == 1
    rows = rows.withColumns({
        "_n_here": F.count(F.lit(1)).over(seq._range(0, 0)),
        "_n_prev": F.count(F.lit(1)).over(seq._range(-1, -1)),
    })
    rows = rows.withColumns({
        "_link": clean & (F.col("_n_prev") == 1),
        "_band": F.coalesce(clean & (d >= f32(0.0)) & (d <= f32(band_high)), F.lit(False)),
        "_j": F.when(clean & F.col(ball_speed).isNotNull() & d.isNotNull(),
                     F.least(F.floor((F.col(ball_speed).cast("double") - 3.0) / 0.5), F.lit(24)).cast("int")),
    })
    k = int(lookahead)
    rows = rows.withColumns({
        "_gap": F.min(F.when(~F.col("_link"), F.col("frame_id"))).over(seq._range(1, k)),
        "_nb": F.min(F.when(F.col("_band"), F.col("frame_id"))).over(seq._range(1, k)),
        "_ahead": F.collect_list(F.struct(F.col("frame_id").alias("f"), d.alias("d"), F.col("_j").alias("j"))).over(seq._range(1, k)),
    })
    limit = F.least(F.coalesce(F.col("_gap") - 1, F.col("frame_id") + k), F.coalesce(F.col("_nb"), F.col("frame_id") + k))
    reach = {}
    for i, dist in enumerate(LEAVING_GRID):
        ok = F.filter("_ahead", lambda c: (c["f"] <= limit) & (c["d"] >= f32(dist)) & c["j"].isNotNull())
        reach[f"_s{i}"] = F.coalesce(F.array_max(F.transform(ok, lambda c: c["j"])), F.lit(-1))
    return rows.where(F.col("_band") & F.col("_own")).withColumns(reach)


def calibrate(reach: DataFrame, tags: DataFrame, labels=("pass", "shot")) -> DataFrame:
    """Per label, the grid rule with the best F1 against the tags (ties: smaller speed, then distance)."""
    cols = [f"_s{i}" for i in range(len(LEAVING_GRID))]
    # The few touches are kept: each label compares them with the tags in several ways.
    touches = cut_lineage(reach.select("opta_match_id", "period", "team", "player_key", "frame_id", *cols))
    results = []
    for label in labels:
        det = touches.withColumn("label", F.lit(label))
        lt = tags.where(F.col("label") == label)
        d, _ = flag_matches(det.select(*KEYS, "frame_id", *cols), lt)
        det_near = det.select(*KEYS, F.explode(F.sequence(F.col("frame_id") - TOLERANCE, F.col("frame_id") + TOLERANCE)).alias("frame_id"), *cols)
        tag_key = [*KEYS, "frame_id", "opta_player_id"]
        tag_reach = lt.select(*tag_key).join(det_near, [*KEYS, "frame_id"]).groupBy(*tag_key).agg(
            *[F.max(c).alias(c) for c in cols])
        tagged = lt.count()
        def hist(df, flag=None):
            base = df if flag is None else df.where(flag)
            parts = base.select(F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).alias("s")) for i, c in enumerate(cols)])))
            return parts.groupBy("i", "s").agg(F.count(F.lit(1)).alias("n"))
        grid = reach.sparkSession.createDataFrame(
            [(i, j) for i in range(len(LEAVING_GRID)) for j in range(len(SPEED_GRID))], "i int, j int")

        def covered(h, name):
            return grid.join(h, (h.i == grid.i) & (h.s >= grid.j), "left").groupBy(grid.i, grid.j).agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias(name))

        det_n = covered(hist(d), "detected")
        det_m = covered(hist(d, F.col("matched")), "matched_detected")
        tag_m = covered(hist(tag_reach), "matched_tags")
        g = det_n.join(det_m, ["i", "j"]).join(tag_m, ["i", "j"])
        p = F.when(F.col("detected") > 0, F.col("matched_detected") / F.col("detected"))
        r = F.when(F.lit(tagged) > 0, F.col("matched_tags") / F.lit(float(tagged)))
        g = g.withColumns({"precision": p, "recall": r})
        f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                    2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
        g = g.withColumn("f1", F.coalesce(f1, F.lit(0.0)))
        best = g.orderBy(F.col("f1").desc(), F.col("j").asc(), F.col("i").asc()).limit(1)
        leaving = F.element_at(F.array(*[F.lit(v) for v in LEAVING_GRID]), F.col("i") + 1)
        speed = F.element_at(F.array(*[F.lit(v) for v in SPEED_GRID]), F.col("j") + 1)
        results.append(best.select(F.lit(label).alias("label"), leaving.alias("leaving_distance_m"),
                                   speed.alias("speed_m_s"), "precision", "recall", "f1"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
