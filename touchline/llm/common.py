"""What several corpus operators share: the word pattern, staged tables and free column names."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import checkpoint_dir

#: A word is a run of anything but a space or the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: What separates words.
GAP = r"[\x20\x09-\x0D]+"

#: Stands for a missing document id where ids are compared: before every other id.
NO_ID = -(1 << 63)


def scratch_folder(spark, name: str) -> str:
    """A new folder name for one run in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps restart from the written table when an executor is lost, and the shuffle
    files of the finished step are dropped as soon as it ends.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, name)
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(df.schema).parquet(path)


def free_name(taken: Iterable[str], name: str) -> str:
    """``name``, with as many underscores in front as keep it apart from ``taken`` (in any case)."""
    used = {x.lower() for x in taken}
    while name.lower() in used:
        name = "_" + name
    return name


def column(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def task_count(df: DataFrame, text: str, bytes_per_task: int) -> int:
    """Partitions that give each task about ``bytes_per_task`` bytes of ``text``, at least the
    session's number of shuffle partitions."""
    size = df.agg(F.sum(F.octet_length(column(text)))).first()[0] or 0
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // bytes_per_task))
