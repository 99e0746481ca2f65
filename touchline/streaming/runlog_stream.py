"""Per-task duration statistics maintained while run-log records keep arriving.

The log is read as a file stream; a checkpointed streaming aggregation keeps count, sum and
maximum per task in the state store, so a restart resumes from the last committed batch
without counting any record twice. Each micro-batch rewrites the small result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.runlog import LOG_SCHEMA


def stream_task_stats(spark: SparkSession, log_folder: str, file_glob: str, out: str, checkpoint: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Consume every available log file, then return the per-task statistics."""
    src = (spark.readStream.schema(LOG_SCHEMA).option("pathGlobFilter", file_glob)
           .option("maxFilesPerTrigger", files_per_batch).parquet(log_folder))
    agg = src.groupBy("task").agg(
        F.count(F.lit(1)).alias("executions"),
        F.sum("duration_seconds").alias("total"),
        F.count("duration_seconds").alias("timed"),
        F.max("duration_seconds").alias("longest"),
    )

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = (agg.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out).select(
        "task", "executions",
        F.round(F.col("total") / F.col("timed"), 4).alias("avg_seconds"),
        F.round("longest", 4).alias("max_seconds"),
    )
