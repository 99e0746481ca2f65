"""Analyses of the curation run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.runlog import LISTING_ORDER, logged_instant


def run_log_listing(log: DataFrame) -> DataFrame:
    """Every record in time order, then by match (NULL as -1) and task."""
    return log.select(*LISTING_ORDER).orderBy(
        logged_instant().asc(), F.coalesce(F.col("opta_match_id"), F.lit(-1)).asc(), F.col("task").asc()
    )


def slowest_tasks(log: DataFrame, match_id: int) -> DataFrame:
    """Records of one match by descending duration."""
    return (
        log.where(F.col("opta_match_id") == F.lit(int(match_id)))
        .select("opta_match_id", "task", "duration_seconds", "rows", "file_path")
        .orderBy(F.col("duration_seconds").desc())
    )


def task_duration_stats(log: DataFrame) -> DataFrame:
    """Per task: executions, and mean and maximum seconds rounded to 4 places."""
    return log.groupBy("task").agg(
        F.count(F.lit(1)).alias("executions"),
        F.round(F.avg("duration_seconds"), 4).alias("avg_seconds"),
        F.round(F.max("duration_seconds"), 4).alias("max_seconds"),
    )


def match_duration_totals(log: DataFrame) -> DataFrame:
    """Seconds per match over match-scope tasks, leaving out the match total itself."""
    return (
        log.where((F.col("task_scope") == "match") & (F.col("task") != "match_total"))
        .groupBy("opta_match_id")
        .agg(F.round(F.sum("duration_seconds"), 4).alias("total_seconds"))
    )


def run_completion(log: DataFrame) -> DataFrame:
    """Per run: mode, first and last log time, matches started and finished, and completion."""
    per_match = (
        log.where(F.col("opta_match_id").isNotNull())
        .groupBy("run_id", "opta_match_id")
        .agg(
            F.max((F.col("task") == "resolve_tracking_source").cast("int")).alias("s"),
            F.max((F.col("task") == "match_total").cast("int")).alias("f"),
        )
        .groupBy("run_id")
        .agg(
            F.sum("s").alias("started"),
            F.sum("f").alias("finished"),
            F.sum(((F.col("s") == 1) & (F.col("f") == 0)).cast("int")).alias("unfinished"),
        )
    )
    runs = log.groupBy("run_id").agg(
        F.max("run_mode").alias("run_mode"),
        F.min(logged_instant()).alias("started_at"),
        F.max(logged_instant()).alias("last_logged_at"),
        F.max((F.col("task") == "multi_match_total").cast("int")).alias("has_total"),
    )
    out = runs.join(per_match, "run_id", "left")
    return out.select(
        "run_id", "run_mode", "started_at", "last_logged_at",
        F.coalesce(F.col("started"), F.lit(0)).cast("bigint").alias("matches_started"),
        F.coalesce(F.col("finished"), F.lit(0)).cast("bigint").alias("matches_finished"),
        ((F.col("has_total") == 1)
         | ((F.col("run_mode") == "single_match") & (F.coalesce(F.col("unfinished"), F.lit(0)) == 0))).alias("completed"),
    )


def match_processing_history(log: DataFrame) -> DataFrame:
    """Per match: distinct runs, and the latest finished run's id, rows and source status."""
    m = log.where((F.col("task_scope") == "match") & F.col("opta_match_id").isNotNull())
    latest = F.struct(logged_instant().alias("ts"), F.col("run_id").alias("rid"))
    return m.groupBy("opta_match_id").agg(
        F.count_distinct("run_id").alias("runs"),
        F.max_by(F.struct(F.col("run_id").alias("r"), F.col("rows").alias("n")),
                 F.when(F.col("task") == "match_total", latest)).alias("total"),
        F.max_by(F.col("source_status"), F.when(F.col("task") == "resolve_tracking_source", latest)).alias("src"),
        F.max(F.when(F.col("task") == "match_total", 1)).alias("_has_total"),
        F.max(F.when(F.col("task") == "resolve_tracking_source", 1)).alias("_has_src"),
    ).select(
        "opta_match_id", "runs",
        F.when(F.col("_has_total") == 1, F.col("total.r")).alias("last_run_id"),
        F.when(F.col("_has_total") == 1, F.col("total.n")).alias("last_rows"),
        F.when(F.col("_has_src") == 1, F.col("src")).alias("last_source_status"),
    )
