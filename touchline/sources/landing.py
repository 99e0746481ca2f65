"""The landing folder: which frame files exist, which are usable, and which one each match uses.

Everything here works on the folder listing (one row per file with its size, time and the
first and last bytes), so deciding sources never opens a frame file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from touchline.functions.ids import FRAME_FILE_PATTERN, file_name, parent_folder

PARQUET_MAGIC_HEX = "50415231"  # the ASCII bytes PAR1 that open and close a Parquet file


def _folder(folder: str) -> str:
    return folder if folder.endswith("/") else folder + "/"


def discover_matches(listing: DataFrame, folder: str) -> DataFrame:
    """Candidate frame files directly inside ``folder``.

    A candidate is named ``<digits>`` or ``g<digits>`` plus ``.parquet``, ``.jsonl`` or
    ``.ndjson``; backups, other suffixes and names with an underscore are skipped.
    """
    name = file_name(F.col("path"))
    return (
        listing.where(parent_folder(F.col("path")) == F.lit(_folder(folder)))
        .where(name.rlike(FRAME_FILE_PATTERN))
        .select(
            "path",
            F.regexp_extract(name, FRAME_FILE_PATTERN, 2).cast("bigint").alias("opta_match_id"),
            name.alias("file_name"),
            F.regexp_extract(name, FRAME_FILE_PATTERN, 3).alias("format"),
            (F.regexp_extract(name, FRAME_FILE_PATTERN, 1) == "g").alias("has_g_prefix"),
            "length",
        )
    )


def parquet_footer_ok(length, head_bytes, tail_bytes):
    """True when the first and last bytes look like a complete Parquet file.

    The file must hold at least 12 bytes, start with PAR1, end with a 4-byte
    little-endian footer length followed by PAR1, and the footer must fit in the file.
    """
    tail_hex = F.hex(tail_bytes)

    def byte(i: int):
        return F.conv(F.substring(tail_hex, 2 * i + 1, 2), 16, 10).cast("bigint")

    footer_len = byte(0) + byte(1) * 256 + byte(2) * 65536 + byte(3) * 16777216
    return F.coalesce(
        (length >= 12)
        & (F.hex(head_bytes) == PARQUET_MAGIC_HEX)
        & (F.length(tail_bytes) == 8)
        & tail_hex.endswith(PARQUET_MAGIC_HEX)
        & (footer_len <= length - 12),
        F.lit(False),
    )


def audit_landing_files(candidates: DataFrame, listing: DataFrame, frames: DataFrame) -> DataFrame:
    """Validity and record count of every candidate Parquet frame file.

    Record counts come from one aggregation over the frame records' ``source_path``
    (a single-column scan with map-side partial counts).
    """
    parquet = candidates.where(F.col("format") == "parquet").join(
        listing.select("path", "head_bytes", "tail_bytes"), "path", "left"
    )
    counts = frames.groupBy(F.col("source_path").alias("path")).agg(F.count(F.lit(1)).alias("records"))
    checked = parquet.withColumn(
        "is_valid", parquet_footer_ok(F.col("length"), F.col("head_bytes"), F.col("tail_bytes"))
    )
    return checked.join(counts, "path", "left").select(
        "path",
        "opta_match_id",
        "length",
        "is_valid",
        F.when(F.col("is_valid"), F.coalesce(F.col("records"), F.lit(0)).cast("bigint")).alias("row_count"),
    )


def resolve_sources(candidates: DataFrame, listing: DataFrame) -> DataFrame:
    """One frame source per match, with the reason it was chosen.

    Per suffix only ``<id>.<suffix>`` is considered when listed, else ``g<id>.<suffix>``.
    A valid Parquet file wins (``reused_parquet``); otherwise JSONL, then NDJSON
    (``streamed_jsonl``/``streamed_ndjson``, plus ``_invalid_parquet`` when a considered
    Parquet file was damaged). A damaged Parquet file alone gives no source.
    """
    checks = listing.select(
        "path", parquet_footer_ok(F.col("length"), F.col("head_bytes"), F.col("tail_bytes")).alias("ok")
    )
    considered = (
        candidates.join(checks, "path", "left")
        .groupBy("opta_match_id", "format")
        .agg(F.min(F.struct("has_g_prefix", "path", "ok")).alias("c"))
    )
    per_match = considered.groupBy("opta_match_id").agg(
        F.max(F.when(F.col("format") == "parquet", F.col("c"))).alias("pq"),
        F.max(F.when(F.col("format") == "jsonl", F.col("c"))).alias("jl"),
        F.max(F.when(F.col("format") == "ndjson", F.col("c"))).alias("nd"),
    )
    pq_ok = F.col("pq").isNotNull() & F.col("pq.ok")
    bad_pq = F.when(F.col("pq").isNotNull(), F.lit("_invalid_parquet")).otherwise(F.lit(""))
    return per_match.select(
        "opta_match_id",
        F.when(pq_ok, F.col("pq.path"))
        .when(F.col("jl").isNotNull(), F.col("jl.path"))
        .when(F.col("nd").isNotNull(), F.col("nd.path"))
        .alias("chosen_path"),
        F.when(pq_ok, F.lit("reused_parquet"))
        .when(F.col("jl").isNotNull(), F.concat(F.lit("streamed_jsonl"), bad_pq))
        .when(F.col("nd").isNotNull(), F.concat(F.lit("streamed_ndjson"), bad_pq))
        .otherwise(F.lit("invalid_parquet_only"))
        .alias("source_status"),
    )


_REF_SUFFIX = re.compile(r"\.(parquet|jsonl|ndjson)$")


def resolve_reference(ref: str) -> int:
    """Match id a run reference names: a bare id or a frame file name with optional folder."""
    name = str(ref).rsplit("/", 1)[-1]
    name = _REF_SUFFIX.sub("", name)
    if name.startswith("g"):
        name = name[1:]
    if not re.fullmatch(r"[0-9]+", name):
        raise ValueError(f"match reference {ref!r} does not name a match id")
    return int(name)


def select_matches(spark: SparkSession, refs: list[str], candidates: DataFrame) -> DataFrame:
    """Requested matches in first-mention order, flagged when no candidate file exists.

    The references are a parameter list, so they are resolved and validated up front;
    one malformed reference fails the whole request.
    """
    first: dict[int, int] = {}
    for pos, ref in enumerate(refs):
        first.setdefault(resolve_reference(ref), pos)
    schema = StructType(
        [StructField("ref_position", IntegerType(), False), StructField("opta_match_id", LongType(), False)]
    )
    requested = spark.createDataFrame([(p, m) for m, p in first.items()], schema)
    known = candidates.select("opta_match_id").distinct().withColumn("found", F.lit(True))
    return requested.join(known, "opta_match_id", "left").select(
        "ref_position", "opta_match_id", F.coalesce(F.col("found"), F.lit(False)).alias("found")
    )


def chosen_sources(candidates: DataFrame, listing: DataFrame) -> DataFrame:
    """Matches with a usable source and that file's listing details."""
    return (
        resolve_sources(candidates, listing)
        .where(F.col("chosen_path").isNotNull())
        .join(
            listing.select(F.col("path").alias("chosen_path"), "length", "modified_at"),
            "chosen_path",
            "left",
        )
    )


REFERENCE_SCHEMA = StructType([StructField("ref", StringType(), True)])
