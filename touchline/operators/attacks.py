"""Passages of play: who received each pass, unbroken team attacks, and the shot threat of zones and players.

All of it starts from ``moments``: one row for each curated row that starts or ends a possession
spell or carries an event. These are few, so the windows over a match's period stay short. Frames in
which play was stopped are many; only the latest one before a moment counts, found per frame chunk.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.features import planar_distance
from touchline.operators.sequences import TRACK, runs_from_bounds

PERIOD = ("opta_match_id", "period")
#: The order of spells in a match and period.
SPELL_ORDER = ("start_frame", "distance", "team", "player_key")
AT = ("player_ball_distance", "ball_x", "ball_y", "ball_zone")


def spells_with_places(moments: DataFrame) -> DataFrame:
    """Possession spells with ``distance``, ball position and zone at their start, and ``end_zone``."""
    bounds = moments.where(F.col("_spell_start") | F.col("_spell_end"))
    spells = runs_from_bounds(bounds.select(*TRACK, "_chunk", "frame_id", F.col("_spell_start").alias("_is_start"), F.col("_spell_end").alias("_is_end")))
    first = bounds.where("_spell_start").select(*TRACK, F.col("frame_id").alias("start_frame"), F.col("player_ball_distance").alias("distance"),
                                                F.col("ball_x").alias("x"), F.col("ball_y").alias("y"), F.col("ball_zone").alias("start_zone"))
    last = bounds.where("_spell_end").select(*TRACK, F.col("frame_id").alias("end_frame"), F.col("ball_zone").alias("end_zone"))
    return spells.join(first, [*TRACK, "start_frame"]).join(last, [*TRACK, "end_frame"])


def with_last_stop(points: DataFrame, frame: str, stopped: DataFrame, chunk_frames: int) -> DataFrame:
    """Add ``last_stop``: the latest frame up to ``frame`` in which play was stopped, null if none.

    ``stopped`` has match, period and ``frame_id``. Stops are looked up inside a chunk of frames;
    earlier chunks count with one row each.
    """
    chunk = F.floor(F.col("frame_id") / F.lit(chunk_frames))
    marks = stopped.select(*PERIOD, "frame_id", F.col("frame_id").alias("stop"))
    asked = points.select(*PERIOD, F.col(frame).alias("frame_id"), F.lit(None).cast("int").alias("stop"))
    rows = marks.unionByName(asked).distinct().withColumn("chunk", chunk)
    inside = Window.partitionBy(*PERIOD, "chunk").orderBy("frame_id").rangeBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*PERIOD).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy(*PERIOD, "chunk").agg(F.max("stop").alias("stop")).withColumn("earlier", F.max("stop").over(before)).drop("stop")
    found = rows.withColumn("inside", F.max("stop").over(inside)).where("stop is null").join(chunks, [*PERIOD, "chunk"])
    found = found.select(*PERIOD, F.col("frame_id").alias(frame), F.coalesce("inside", "earlier").alias("last_stop"))
    return points.join(found, [*PERIOD, frame])


def pass_outcomes(moments: DataFrame, stopped: DataFrame, chunk_frames: int) -> DataFrame:
    """Per detected pass: the next spell's player as its receiver, unless play stopped before."""
    spells = spells_with_places(moments)
    order = F.struct(*[F.col(c) for c in SPELL_ORDER], "x", "y", "start_zone")
    first = spells.groupBy(*PERIOD, F.col("start_frame").alias("frame_id")).agg(F.min(order).alias("spell"))
    first = with_last_stop(first, "frame_id", stopped, chunk_frames).select(*PERIOD, "frame_id", F.struct("spell", "last_stop").alias("next"))
    passes = moments.where("event_type = 'pass'").select(*TRACK, "frame_id", F.col("ball_x").alias("px"), F.col("ball_y").alias("py"), F.col("ball_zone").alias("pass_zone"))
    later = Window.partitionBy(*PERIOD).orderBy(F.col("frame_id").desc()).rangeBetween(Window.unboundedPreceding, -1)
    rows = passes.unionByName(first, allowMissingColumns=True).withColumn("next", F.last("next", ignorenulls=True).over(later)).where("player_key is not null")
    reached = F.coalesce(F.col("next.last_stop") <= F.col("frame_id"), F.col("next").isNotNull())
    rows = rows.withColumn("to", F.when(reached, F.col("next.spell")))
    length = planar_distance(*[F.col(c).cast("double") for c in ("px", "py", "to.x", "to.y")])
    return rows.select(
        *PERIOD, "team", "player_key", "frame_id", F.col("to.team").alias("receiver_team"), F.col("to.player_key").alias("receiver_key"),
        F.col("to.start_frame").alias("receive_frame"),
        F.coalesce((F.col("to.team") == F.col("team")) & (F.col("to.player_key") != F.col("player_key")), F.lit(False)).alias("completed"),
        F.col("pass_zone").alias("start_zone"), F.col("to.start_zone").alias("end_zone"), length.cast("double").alias("length_m"))


def chained_spells(moments: DataFrame, stopped: DataFrame, chunk_frames: int) -> DataFrame:
    """Spells with their ``sequence_no`` and ``place`` in the period, and the ``passes`` and ``shots`` inside."""
    spells = spells_with_places(moments)
    events = moments.where(F.col("event_type").isNotNull()).select(*TRACK, "frame_id", "event_type")
    inside = spells.select(*TRACK, "start_frame", "end_frame").join(events, list(TRACK)).where("frame_id between start_frame and end_frame")
    counts = inside.groupBy(*TRACK, "start_frame").agg(F.count_if(F.col("event_type") == "pass").alias("passes"), F.count_if(F.col("event_type") == "shot").alias("shots"))
    spells = with_last_stop(spells, "start_frame", stopped, chunk_frames).join(counts, [*TRACK, "start_frame"], "left").fillna(0, ["passes", "shots"])
    walk = Window.partitionBy(*PERIOD).orderBy(*SPELL_ORDER)
    goes_on = (F.lag("team").over(walk) == F.col("team")) & (F.col("last_stop").isNull() | (F.col("last_stop") <= F.lag("start_frame").over(walk)))
    spells = spells.withColumns({"place": F.row_number().over(walk), "opens": F.when(goes_on, 0).otherwise(1)})
    return spells.withColumn("sequence_no", F.sum("opens").over(walk.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))


def attack_sequences(chained: DataFrame) -> DataFrame:
    """One row per unbroken run of spells of one team."""
    return chained.groupBy(*PERIOD, "sequence_no").agg(
        F.min("team").alias("team"), F.min("start_frame").alias("start_frame"), F.max("end_frame").alias("end_frame"),
        F.count(F.lit(1)).alias("spells"), F.size(F.collect_set("player_key")).cast("bigint").alias("players"),
        F.min_by("start_zone", "place").alias("start_zone"), F.max_by("end_zone", "place").alias("end_zone"),
        F.sum("passes").alias("passes"), F.sum("shots").alias("shots"))


def with_endings(chained: DataFrame) -> DataFrame:
    """Spells with their ``zone``, whether a ``shot`` ended them, and if not, the ``next_zone`` they ``moved`` on to."""
    line = Window.partitionBy(*PERIOD, "sequence_no").orderBy("place")
    rows = chained.withColumns({"zone": F.col("start_zone"), "shot": F.col("shots") > 0, "follows": F.lead("place").over(line).isNotNull(), "next_zone": F.lead("start_zone").over(line)})
    return rows.withColumns({"moved": ~F.col("shot") & F.col("follows"), "next_zone": F.when(~F.col("shot"), F.col("next_zone"))})


def zone_threat(ended: DataFrame) -> DataFrame:
    """Per zone, how likely a spell that starts there is to lead to a shot before the attack is lost.

    Spark counts the moves between zones; the driver solves one equation per zone of the pitch.
    """
    moves = ended.groupBy("zone", "shot", "moved", "next_zone").agg(F.count(F.lit(1)).alias("n")).collect()
    zones = sorted({r.zone for r in moves}, key=lambda z: (z is None, z))
    at = {z: i for i, z in enumerate(zones)}
    spells, shots, onward = np.zeros(len(zones)), np.zeros(len(zones)), np.zeros((len(zones), len(zones)))
    for r in moves:
        spells[at[r.zone]] += r.n
        if r.shot:
            shots[at[r.zone]] += r.n
        elif r.moved:
            onward[at[r.zone], at[r.next_zone]] += r.n
    live = shots > 0
    for _ in zones:
        live |= onward[:, live].sum(axis=1) > 0
    threat = np.zeros(len(zones))
    if live.any():
        share = onward[np.ix_(live, live)] / spells[live, None]
        threat[live] = np.clip(np.linalg.solve(np.eye(live.sum()) - share, shots[live] / spells[live]), 0, 1)
    rows = [(z, int(spells[i]), int(shots[i]), int(onward[i].sum()), float(threat[i])) for z, i in at.items()]
    return ended.sparkSession.createDataFrame(rows, "zone string, spells bigint, shots bigint, moves bigint, threat double")


def player_threat(ended: DataFrame, threats: DataFrame, names: DataFrame) -> DataFrame:
    """Per player: the threat of the zones where they took the ball over, and of where it went from them."""
    own = F.broadcast(threats.select("zone", F.col("threat").alias("received")))
    onward = F.broadcast(threats.select(F.col("zone").alias("to_zone"), F.col("threat").alias("passed_on")))
    rows = ended.join(own, ended["zone"].eqNullSafe(own["zone"])).join(onward, F.col("moved") & F.col("next_zone").eqNullSafe(F.col("to_zone")), "left")
    made = F.when(F.col("shot"), F.lit(1.0)).otherwise(F.coalesce("passed_on", F.lit(0.0)))
    sums = rows.groupBy("opta_match_id", "team", "player_key").agg(F.count(F.lit(1)).alias("spells"), F.sum("received").alias("threat_received"), F.sum(made).alias("threat_made"))
    return sums.join(names, ["opta_match_id", "team", "player_key"], "left").select(
        "opta_match_id", "team", "player_key", "player_name", "spells", "threat_received", "threat_made")
