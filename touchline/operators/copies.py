"""Frames of a match completed from the other copies that landed of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.flatten import RAW_COLUMNS
from touchline.operators.joins import sized_broadcast

#: Order in which a match's other copies are asked, by format.
FORMATS = ("parquet", "jsonl", "ndjson")


def ranked_copies(candidates: DataFrame, audit: DataFrame, sources: DataFrame) -> DataFrame:
    """The readable files of every match with a chosen source, and their ``copy_rank``.

    The chosen file has rank 0. The others follow by format, then plain names before those with a ``g``.
    """
    damaged = audit.where(~F.col("is_valid")).select("path")
    chosen = sources.where(F.col("chosen_path").isNotNull()).select("opta_match_id", "chosen_path")
    files = candidates.join(damaged, "path", "left_anti").join(chosen, "opta_match_id")
    order = [F.col("path") != F.col("chosen_path"), F.array_position(F.lit(list(FORMATS)), F.col("format")), "has_g_prefix", "path"]
    rank = F.row_number().over(Window.partitionBy("opta_match_id").orderBy(*order)) - 1
    return files.select("opta_match_id", F.col("path").alias("source_path"), rank.alias("copy_rank"))


def fill_frames(frames: DataFrame, copies: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """The distinct records of every frame, all from the first of its match's copies that holds the frame.

    A frame is a period and frame number. ``is_filled`` marks records that are not from the chosen
    file. Records are dealt out by frame once; removing repeats and ranking the copies both work on
    that, so a match of any length is spread over all tasks.
    """
    records = frames.join(sized_broadcast(copies, max_broadcast_rows), "source_path")
    frame = ["opta_match_id", "period", "frameIdx"]
    records = records.select("opta_match_id", "copy_rank", "source_path", *RAW_COLUMNS).repartition(*frame).distinct()
    first = F.min("copy_rank").over(Window.partitionBy(*frame))
    kept = records.withColumn("first_copy", first).where(F.col("copy_rank") == F.col("first_copy"))
    return kept.select("opta_match_id", (F.col("copy_rank") > 0).alias("is_filled"), "source_path", *RAW_COLUMNS)
