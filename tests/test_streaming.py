"""Streaming curation over files landing one after another equals batch curation.

The stream is restarted from its checkpoint after each file lands, so restarts are covered.
"""

import glob
import os
import tempfile
from touchline.plans import curation_jobs, runlog_jobs
from tests.compare import assert_same_bag, spark_rows


def test_run_log_stream_restarts_without_double_counting(spark, data_dir):
    from touchline.operators.runlog_stats import task_duration_stats
    from touchline.streaming.runlog_stream import stream_task_stats

    log = spark.read.parquet(os.path.join(data_dir, "sf0.001", "run_log.parquet"))
    work = tempfile.mkdtemp(prefix="touchline-log-stream-test-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    halves = log.randomSplit([0.5, 0.5], seed=7)
    state = (f"{work}/stats", f"{work}/checkpoint")
    for part, half in enumerate(halves):
        staged = f"{work}/staged{part}"
        half.coalesce(1).write.parquet(staged)
        for i, path in enumerate(glob.glob(f"{staged}/*.parquet")):
            os.rename(path, f"{landing}/log-{part}-{i}.parquet")
        got = stream_task_stats(spark, landing, "log-*.parquet", *state)
    # A run with nothing new must leave the statistics as they are.
    got = stream_task_stats(spark, landing, "log-*.parquet", *state)
    assert_same_bag(spark_rows(got), spark_rows(task_duration_stats(log)), "run log stream")


def test_run_log_stream_reads_a_table_saved_as_several_files(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{folder}/run_log.parquet").repartition(3).write.parquet(f"{tmp_path}/run_log.parquet")
    got = runlog_jobs.run_log_stream_stats(spark, str(tmp_path))
    assert_same_bag(spark_rows(got), spark_rows(runlog_jobs.task_duration_stats(spark, folder)), "run log in several files")


def test_curation_stream_reads_a_table_saved_as_several_files(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    for table, files in (("tracking_frames", 2), ("landing_files", 1), ("match_metadata", 1)):
        spark.read.parquet(f"{folder}/{table}.parquet").repartition(files).write.parquet(f"{tmp_path}/{table}.parquet")
    got = curation_jobs.curate_stream(spark, str(tmp_path))
    assert_same_bag(spark_rows(got), spark_rows(curation_jobs.curate_frames(spark, folder)), "frames in several files")
