"""Analysts' event feed aligned with tracking: the touch each tag means, and what it looked like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.features import planar_distance
from touchline.functions.ids import player_key, trim_space

#: Frames between a tag and the touch it means, at most.
TOLERANCE = 2

FRAME = ("opta_match_id", "period", "frame_id")


def tagged_frames(tags: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    """Every tag with each frame that its touch may lie in (``frame_id``; the tag's own is ``tagged_frame``)."""
    near = F.sequence(F.col("frame_id") - tolerance, F.col("frame_id") + tolerance)
    own = tags.select("tag_id", "opta_match_id", "period", "team", F.col("opta_player_id").alias("tagged_player"), F.col("frame_id").alias("tagged_frame"), near.alias("near"))
    return own.select("*", F.explode("near").alias("frame_id")).drop("near")


def sync_events(tags: DataFrame, rows: DataFrame, tolerance: int = TOLERANCE) -> DataFrame:
    """One row per tag: the touch closest to the ball, its player and ball, and the nearest opponent.

    ``rows`` are curated rows of at least the frames around the tags. Of the rows within
    ``tolerance`` frames of a tag, with its team and, if it names one, its player, the touch is the one
    nearest to the ball, then to the tagged frame, then the earlier one, then the lowest player key.
    A tag without such a row has NULLs. Each tag is copied to the few frames it may mean, so all joins
    are on equal keys.
    """
    placed = rows.where(F.col("player_ball_distance").isNotNull()).withColumn("player_key", player_key())
    seen = ("player_name", "player_x", "player_y", "pitch_zone", "player_ball_distance", "ball_speed")
    found = tagged_frames(tags, tolerance).join(placed.select(*FRAME, "team", "opta_player_id", "player_key", *seen), [*FRAME, "team"])
    found = found.where(F.col("tagged_player").isNull() | (F.col("tagged_player") == F.col("opta_player_id")))
    order = [F.col("player_ball_distance").alias("d"), F.abs(F.col("frame_id") - F.col("tagged_frame")).alias("off"), F.col("frame_id").cast("int").alias("touch_frame"), "player_key"]
    touch = found.groupBy("tag_id", "opta_match_id", "period", "team").agg(F.min(F.struct(*order, *seen)).alias("touch")).select("*", F.col("touch.touch_frame").alias("frame_id"))
    others = rows.select(*FRAME, F.col("team").alias("other"), F.col("player_x").alias("ox"), F.col("player_y").alias("oy")).where("ox is not null and oy is not null")
    apart = planar_distance(*(F.col(c).cast("double") for c in ("touch.player_x", "touch.player_y", "ox", "oy")))
    nearest = touch.join(others, list(FRAME)).where(F.col("other") != F.col("team")).groupBy("tag_id").agg(F.min(apart).alias("nearest_opponent_m"))
    label = F.lower(trim_space(F.col("tag"))).alias("label")
    touch = touch.select("tag_id", "touch.touch_frame", "touch.player_key", *[f"touch.{c}" for c in seen])
    return tags.select("tag_id", "opta_match_id", "period", label).join(touch, "tag_id", "left").join(nearest, "tag_id", "left")
