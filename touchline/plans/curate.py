"""Curation: raw frame records of every match to the curated fact table.

One lazy plan covers all matches. Frame records are cut into frame chunks (with a small
halo), hash-partitioned once by match, period and chunk, de-duplicated there, exploded to
player rows and labelled by the track windows without another exchange. Match and roster
dimensions join last, broadcast when a count proves them small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.features import frame_bucket, min_split, planar_distance, speed_band
from touchline.functions.ids import player_key
from touchline.functions.zones import CUT_LINES, ZoneCuts, pitch_band, pitch_zone, zone_cuts
from touchline.operators import sequences as seq
from touchline.operators.flatten import check_teams, chosen_frames, distinct_players, explode_players, narrow_columns
from touchline.operators.joins import sized_broadcast
from touchline.options import CurationOptions, LandingLayout
from touchline.sources.landing import discover_matches, resolve_sources
from touchline.sources.metadata import build_roster, match_dimension


@dataclass
class LandingTables:
    """The three landing tables curation reads."""

    frames: DataFrame
    listing: DataFrame
    metadata: DataFrame


def sources_for(tables: LandingTables, layout: LandingLayout = LandingLayout()) -> DataFrame:
    """The chosen source of every match with candidate files."""
    return resolve_sources(discover_matches(tables.listing, layout.tracking_folder), tables.listing)


def _needs_windows(options: CurationOptions) -> bool:
    return options.switches.possession or options.switches.events


def _needs_distance(options: CurationOptions) -> bool:
    s = options.switches
    return s.player_ball_distance or s.possession or s.events


def player_rows(
    tables: LandingTables,
    options: CurationOptions,
    sources: DataFrame,
    teams=("home", "away"),
    spell_bounds: bool = False,
) -> DataFrame:
    """Player rows of the chosen sources with source doubles, track key and track labels.

    With ``spell_bounds`` the same window pass also marks the first and last row of each
    possession spell (``_spell_start``, ``_spell_end``) and the rows keep their ``_chunk``.
    """
    teams = check_teams(teams)
    records = chosen_frames(tables.frames, sources, teams, options.max_broadcast_rows)
    windows = _needs_windows(options)
    rules = options.rules() if options.switches.events else []
    if windows:
        halo = seq.halo_frames(options.possession_min_frames, rules, options.event_label_frames)
        count = records.count()
        records = seq.with_chunks(records, "frameIdx", options.frames_per_chunk, halo)
        records = seq.co_locate_chunks(records, count).distinct()
        rows = explode_players(records, teams, extra=("_chunk", "_own"))
    else:
        rows = distinct_players(records, teams, options.max_broadcast_rows)
    if _needs_distance(options):
        rows = rows.withColumn("_dist_d", planar_distance(F.col("_px"), F.col("_py"), F.col("_bx"), F.col("_by")))
        rows = rows.withColumn("_dist", F.col("_dist_d").cast("float"))
    if windows:
        rows = rows.withColumn("player_key", player_key(F.col("player_id"), F.col("opta_player_id"), F.col("_number")))
        rows = rows.withColumn("_ball_speed", F.col("_bspeed").cast("float"))
        radius = options.possession_radius if options.switches.possession else None
        rows = seq.label_tracks(rows, "_dist", "_ball_speed", radius, options.possession_min_frames, rules,
                                options.event_label_frames, "_poss", "_event")
        if spell_bounds and radius is not None:
            rows = seq.mark_run_bounds(rows, "_poss", "_spell_start", "_spell_end")
        rows = rows.where(F.col("_own"))
    return rows


def attach_dimensions(rows: DataFrame, tables: LandingTables, options: CurationOptions) -> DataFrame:
    """Pitch size (with fallback) with its zones' cut lines and bands, and for the denormalized model fixture, date, name and position."""
    matches = match_dimension(tables.metadata, options.fallback_pitch_length, options.fallback_pitch_width)
    dim = matches.select("opta_match_id", "pitch_length", "pitch_width", "fixture", "match_date")
    rows = rows.join(sized_broadcast(dim, options.max_broadcast_rows), "opta_match_id", "left")
    rows = rows.withColumn(
        "pitch_length", F.coalesce(F.col("pitch_length"), F.lit(options.fallback_pitch_length).cast("float"))
    ).withColumn("pitch_width", F.coalesce(F.col("pitch_width"), F.lit(options.fallback_pitch_width).cast("float")))
    lines = zone_cuts(F.col("pitch_length"), F.col("pitch_width"), options.zones)
    rows = rows.withColumns({f"_{line}": cut for line, cut in vars(lines).items()})
    cuts = ZoneCuts(**{line: F.col(f"_{line}") for line in CUT_LINES})
    rows = rows.withColumns({"_band": pitch_band(F.col("_px"), F.col("_py"), cuts), "_ball_band": pitch_band(F.col("_bx"), F.col("_by"), cuts)})
    if options.model == "denormalized":
        roster = build_roster(tables.metadata)
        rows = rows.join(sized_broadcast(roster, options.max_broadcast_rows), ["opta_match_id", "opta_player_id"], "left")
    return rows


def output_columns(options: CurationOptions) -> list[Column]:
    """The curated columns in table order for the options' model and switches."""
    s = options.switches
    n = options.names
    denorm = options.model == "denormalized"
    base = dict(zip(
        ["opta_match_id", "team", "period", "frame_id", "game_clock", "wall_clock", "live", "last_touch",
         "opta_player_id", "player_id", "player_number", "player_x", "player_y", "player_z", "player_speed",
         "ball_x", "ball_y", "ball_z", "ball_speed"],
        narrow_columns(),
    ))
    cuts = ZoneCuts(**{line: F.col(f"_{line}") for line in CUT_LINES})
    out: list[Column] = [base["opta_match_id"]]
    if denorm:
        out += [F.col("fixture"), F.col("match_date")]
    out += [base["team"], base["period"], base["frame_id"], base["game_clock"]]
    if s.min_split:
        out.append(min_split(F.col("_game_clock")).alias(n.min_split))
    out += [base["wall_clock"], base["live"], base["last_touch"], base["opta_player_id"], base["player_id"]]
    if denorm:
        out += [F.col("player_name"), F.col("player_position")]
    out += [base["player_number"], base["player_x"], base["player_y"], base["player_z"], base["player_speed"]]
    if s.speed_band:
        out.append(speed_band(F.col("_pspeed"), options.speed_bands).alias(n.player_speed_band))
    out += [base["ball_x"], base["ball_y"], base["ball_z"], base["ball_speed"]]
    out += [F.col("pitch_length").cast("float").alias("pitch_length"), F.col("pitch_width").cast("float").alias("pitch_width")]
    if s.pitch_zone:
        out.append(pitch_zone(F.col("_px"), F.col("_py"), cuts, F.col("team"), F.col("_band")).alias(n.pitch_zone))
    if s.ball_zone:
        out.append(pitch_zone(F.col("_bx"), F.col("_by"), cuts, F.col("team"), F.col("_ball_band")).alias(n.ball_zone))
    if s.frame_bucket:
        out.append(frame_bucket(F.col("frame_id"), options.frames_per_bucket).alias(n.frame_bucket))
    if s.player_ball_distance:
        out.append(F.col("_dist").alias(n.player_ball_distance))
    if s.possession:
        out.append(F.col("_poss").alias(n.has_ball_possession))
    if s.events:
        out.append(F.col("_event").alias(n.event_type))
    return out


def curate(
    tables: LandingTables,
    options: CurationOptions,
    layout: LandingLayout = LandingLayout(),
    teams=("home", "away"),
    sources: DataFrame | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The curated fact table of every match with a chosen source (or of ``sources``).

    ``keep`` names work columns to carry after the table's own columns; asking for
    ``_spell_start``/``_spell_end`` adds the spell boundary flags to the window pass. Rows stay
    partitioned by ``opta_match_id``, ``_period`` (the period as recorded) and ``_chunk``.
    """
    if sources is None:
        sources = sources_for(tables, layout)
    bounds = "_spell_start" in keep or "_spell_end" in keep
    rows = player_rows(tables, options, sources, teams, spell_bounds=bounds)
    if "_period" in keep:
        rows = rows.withColumn("_period", F.col("period"))
    rows = attach_dimensions(rows, tables, options)
    return rows.select(*output_columns(options), *[F.col(k) for k in keep])


WAREHOUSE_KEYS = ("opta_match_id", "period", "team", "frame_bucket", "pitch_zone", "ball_zone", "frame_id", "player_id")


def warehouse_order(df: DataFrame) -> list[Column]:
    """Ascending sort keys of the warehouse layout that the table carries, NULLs first."""
    return [F.col(k).asc_nulls_first() for k in WAREHOUSE_KEYS if k in df.columns]
