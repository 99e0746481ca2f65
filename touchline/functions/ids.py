"""Identifier columns: match ids from file names, numeric player ids and track keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Frame file suffixes, in the order a source is preferred when Parquet is unusable.
FRAME_SUFFIXES = ("parquet", "jsonl", "ndjson")

FRAME_FILE_PATTERN = r"^(g?)([0-9]+)\.(parquet|jsonl|ndjson)$"

UNKNOWN_PLAYER = "__unknown_player__"


def file_name(path: Column) -> Column:
    """The part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Everything up to and including the last slash of a path."""
    return F.regexp_extract(path, r"^(.*/)", 1)


def match_id_from_name(path: Column) -> Column:
    """Match id of a frame file: ``<id>`` or ``g<id>`` before a frame suffix, else NULL."""
    name = file_name(path)
    digits = F.regexp_extract(name, FRAME_FILE_PATTERN, 2)
    return F.when(digits != "", digits.try_cast("bigint"))


def digits_only_id(value: Column) -> Column:
    """A text id that is only ASCII digits as a BIGINT, anything else NULL."""
    return F.when(value.rlike(r"^[0-9]+$"), value.try_cast("bigint"))


def trim_space(value: Column) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def signed_integer_id(value: Column) -> Column:
    """A roster id after trimming: optional sign then ASCII digits, as BIGINT; else NULL."""
    trimmed = trim_space(value)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))


def player_key(
    player_id: Column | str = "player_id",
    opta_player_id: Column | str = "opta_player_id",
    player_number: Column | str = "player_number",
) -> Column:
    """Identity of a player track: string id, else numeric id, else shirt number."""
    return F.coalesce(
        F.col(player_id) if isinstance(player_id, str) else player_id,
        (F.col(opta_player_id) if isinstance(opta_player_id, str) else opta_player_id).cast("string"),
        (F.col(player_number) if isinstance(player_number, str) else player_number).cast("string"),
        F.lit(UNKNOWN_PLAYER),
    )
