"""Run-log jobs. Each takes (spark, store folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import runlog_stats as L
from touchline.sources.runlog import expose, query_run_log as run_sql, read_run_log
from touchline.tables import stream_path


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return expose(read_run_log(spark, f"{folder.rstrip('/')}/run_log.parquet"))


def run_log_listing(spark: SparkSession, folder: str) -> DataFrame:
    return L.run_log_listing(_log(spark, folder))


def slowest_tasks(spark: SparkSession, folder: str, match_id: int = 2599417) -> DataFrame:
    return L.slowest_tasks(_log(spark, folder), match_id)


def task_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    return L.task_duration_stats(_log(spark, folder))


def match_duration_totals(spark: SparkSession, folder: str) -> DataFrame:
    return L.match_duration_totals(_log(spark, folder))


def run_completion(spark: SparkSession, folder: str) -> DataFrame:
    return L.run_completion(_log(spark, folder))


def match_processing_history(spark: SparkSession, folder: str) -> DataFrame:
    return L.match_processing_history(_log(spark, folder))


# A typical question asked of the log: where did each run's time go, per task scope.
DEFAULT_LOG_SQL = """
SELECT run_id, task_scope, COUNT(*) AS records, ROUND(SUM(duration_seconds), 4) AS seconds
FROM performance_logs
GROUP BY run_id, task_scope
"""


def query_run_log(spark: SparkSession, folder: str, sql: str = DEFAULT_LOG_SQL) -> DataFrame:
    return run_sql(spark, read_run_log(spark, f"{folder.rstrip('/')}/run_log.parquet"), sql)


def run_log_stream_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-task statistics kept by a checkpointed stream over the log table's files."""
    from touchline.plans.curation_jobs import output_root
    from touchline.streaming.runlog_stream import stream_task_stats

    root = f"{output_root(spark)}/run_log_stream"
    return stream_task_stats(spark, stream_path(folder, "run_log"), "*", f"{root}/stats", f"{root}/checkpoint")
