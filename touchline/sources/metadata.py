"""Match metadata documents: the match dimension and the squad roster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.ids import file_name, signed_integer_id, trim_space

# Accepted metadata file names, best first; each is followed by its g-prefixed form.
METADATA_SUFFIXES = (".json", "_SecondSpectrum_Metadata.json", "_Metadata.json")

_DOC_PATTERN = r"^(g?)([0-9]+)(\.json|_SecondSpectrum_Metadata\.json|_Metadata\.json)$"


def _document_rank(name: Column) -> Column:
    suffix = F.regexp_extract(name, _DOC_PATTERN, 3)
    g = F.when(F.regexp_extract(name, _DOC_PATTERN, 1) == "g", 1).otherwise(0)
    rank = None
    for i, s in enumerate(METADATA_SUFFIXES):
        rank = F.when(suffix == s, F.lit(2 * i)) if rank is None else rank.when(suffix == s, F.lit(2 * i))
    return rank + g


def safe_date(year: Column, month: Column, day: Column) -> Column:
    """A DATE from integer parts, NULL when any part is NULL or the date is impossible."""
    y = year.cast("int")
    m = month.cast("int")
    d = day.cast("int")
    month_ok = y.between(1, 9999) & m.between(1, 12)
    first = F.make_date(F.when(month_ok, y), F.when(month_ok, m), F.lit(1))
    valid = month_ok & (d >= 1) & (d <= F.dayofmonth(F.last_day(first)))
    return F.when(valid, F.make_date(y, m, d))


def fixture_from_description(description: Column) -> Column:
    """Trimmed description up to its first colon, trimmed again; NULL when blank."""
    trimmed = trim_space(description)
    return F.when(trimmed != "", trim_space(F.substring_index(trimmed, ":", 1)))


def date_from_description(description: Column) -> Column:
    """The ``Y-M-D`` written after the first colon of a description, as a DATE."""
    pattern = r"^([+-]?[0-9]+)-([+-]?[0-9]+)-([+-]?[0-9]+)$"
    has_colon = F.instr(description, ":") > 0
    text = trim_space(F.substring(description, F.instr(description, ":") + 1, 1 << 30))
    parts = [F.regexp_extract(text, pattern, i).try_cast("int") for i in (1, 2, 3)]
    return F.when(has_colon & text.rlike(pattern), safe_date(*parts))


def chosen_documents(meta: DataFrame) -> DataFrame:
    """The one metadata document each match uses, by file-name rank."""
    name = file_name(F.col("source_path"))
    ranked = meta.withColumn("_rank", _document_rank(name)).where(F.col("_rank").isNotNull())
    ranked = ranked.withColumn("opta_match_id", F.regexp_extract(name, _DOC_PATTERN, 2).cast("bigint"))
    fields = [c for c in meta.columns]
    best = ranked.groupBy("opta_match_id").agg(F.min_by(F.struct(*fields), F.col("_rank")).alias("d"))
    return best.select("opta_match_id", *[F.col(f"d.{c}").alias(c) for c in fields])


def match_dimension(meta: DataFrame, fallback_length: float = 105.0, fallback_width: float = 68.0) -> DataFrame:
    """One row per match with a document: fixture, date and pitch size with fallbacks."""
    docs = chosen_documents(meta)
    from_parts = F.when(
        F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull(),
        safe_date(F.col("year"), F.col("month"), F.col("day")),
    )
    all_parts = F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull()
    return docs.select(
        "opta_match_id",
        F.col("source_path").alias("metadata_path"),
        fixture_from_description(F.col("description")).alias("fixture"),
        F.when(all_parts, from_parts).otherwise(date_from_description(F.col("description"))).alias("match_date"),
        F.coalesce(F.col("pitchLength").cast("float"), F.lit(fallback_length).cast("float")).alias("pitch_length"),
        F.coalesce(F.col("pitchWidth").cast("float"), F.lit(fallback_width).cast("float")).alias("pitch_width"),
    )


def build_roster(meta: DataFrame) -> DataFrame:
    """One row per numeric player id per match from the chosen document's squads.

    Home squad then away squad in array order; when an id repeats, the last entry wins.
    Names and positions are kept exactly as written.
    """
    entry = "struct<name:string,position:string,optaId:string>"
    docs = chosen_documents(meta).select(
        "opta_match_id",
        F.concat(
            F.coalesce(F.col("homePlayers"), F.array().cast(f"array<{entry}>")),
            F.coalesce(F.col("awayPlayers"), F.array().cast(f"array<{entry}>")),
        ).alias("squad"),
    )
    entries = docs.select("opta_match_id", F.posexplode("squad").alias("pos", "p")).select(
        "opta_match_id",
        "pos",
        signed_integer_id(F.col("p.optaId")).alias("opta_player_id"),
        F.col("p.name").alias("player_name"),
        F.col("p.position").alias("player_position"),
    )
    return (
        entries.where(F.col("opta_player_id").isNotNull())
        .groupBy("opta_match_id", "opta_player_id")
        .agg(F.max_by(F.struct("player_name", "player_position"), F.col("pos")).alias("e"))
        .select("opta_match_id", "opta_player_id", "e.player_name", "e.player_position")
    )
