"""Access to the landing tables of a store folder.

A store folder holds one Parquet table per name: ``tracking_frames``, ``match_metadata``,
``landing_files``, ``run_log``, ``clip_requests`` and ``event_tags``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FRAME_RECORD_SCHEMA = (
    "source_path string, period bigint, frameIdx bigint, gameClock double, wallClock bigint, live boolean, "
    "lastTouch string, ball struct<xyz:array<double>,speed:double>, "
    "homePlayers array<struct<optaId:string,playerId:string,number:bigint,xyz:array<double>,speed:double>>, "
    "awayPlayers array<struct<optaId:string,playerId:string,number:bigint,xyz:array<double>,speed:double>>"
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_path(folder: str, name: str) -> str:
    """Where a file stream finds a table that is either one Parquet file or a folder of them.

    Streams take a plain path for a folder; a pattern also matches a single file.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


class Store:
    """The landing tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def tracking_frames(self) -> DataFrame:
        return self.spark.read.schema(FRAME_RECORD_SCHEMA).parquet(f"{self.folder.rstrip('/')}/tracking_frames.parquet")

    @property
    def match_metadata(self) -> DataFrame:
        return self.table("match_metadata")

    @property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def run_log(self) -> DataFrame:
        return self.table("run_log")

    @property
    def clip_requests(self) -> DataFrame:
        return self.table("clip_requests")

    @property
    def event_tags(self) -> DataFrame:
        return self.table("event_tags")
