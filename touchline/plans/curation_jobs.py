"""Curation jobs: flattening, the curated table and its variants. Each takes (spark, store folder)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.flatten import check_teams, chosen_frames, distinct_players, narrow_columns
from touchline.operators.replay import conform_curated as conform
from touchline.options import ColumnNames, CurationOptions, LandingLayout, Switches, minimal_options, standard_options, standard_rules
from touchline.plans.curate import LandingTables, curate, sources_for, warehouse_order
from touchline.session import checkpoint_dir
from touchline.sources import frame_files
from touchline.sources.landing import resolve_reference
from touchline.tables import Store, stream_path

LAYOUT = LandingLayout()


def landing_tables(spark: SparkSession, folder: str) -> LandingTables:
    s = Store(spark, folder)
    return LandingTables(s.tracking_frames, s.landing_files, s.match_metadata)


def output_root(spark: SparkSession) -> str:
    """A new folder for one run's output under the shared checkpoint folder.

    No run meets what another one left, so a run that stopped part-way is simply started again.
    """
    return f"{checkpoint_dir(spark)}/touchline-output/{uuid.uuid4().hex}"


def curated(spark: SparkSession, folder: str, options: CurationOptions | None = None) -> DataFrame:
    """The standard curated table of every match."""
    return curate(landing_tables(spark, folder), options or standard_options(), LAYOUT)


def flatten_players(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct frame records of the chosen sources as typed player rows."""
    t = landing_tables(spark, folder)
    records = chosen_frames(t.frames, sources_for(t, LAYOUT), max_broadcast_rows=standard_options().max_broadcast_rows)
    return distinct_players(records).select(*narrow_columns())


def pitch_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Team-relative pitch and ball zone of every player row."""
    opts = CurationOptions(model="normalized", switches=Switches(min_split=False, frame_bucket=False, player_ball_distance=False,
                                                                 possession=False, speed_band=False, events=False))
    return curated(spark, folder, opts).select(
        "opta_match_id", "team", "period", "frame_id", "opta_player_id", "player_id", "pitch_zone", "ball_zone"
    )


def curate_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalized curated table with every derived column."""
    return curated(spark, folder)


def curate_frames_minimal(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized curated table with every derived column switched off."""
    return curated(spark, folder, minimal_options())


#: Normalized rows under a club's own column names, with a wider and shorter notion of possession.
TRACKED_POSSESSION = CurationOptions(
    model="normalized",
    switches=Switches(pitch_zone=False),
    names=ColumnNames(ball_zone="tracked_ball_zone", player_speed_band="speed_band",
                      player_ball_distance="distance_to_ball_m", has_ball_possession="is_in_possession"),
    possession_radius=2.5,
    possession_min_frames=2,
    event_rules=standard_rules(),
)


def curate_configured(spark: SparkSession, folder: str, options: CurationOptions = TRACKED_POSSESSION) -> DataFrame:
    """The curated table under the caller's own model, switches, column names and thresholds."""
    return curated(spark, folder, options)


def curate_files(spark: SparkSession, tracking_folder: str, metadata: DataFrame, options: CurationOptions | None = None) -> DataFrame:
    """Curate every match from the frame files in ``tracking_folder``, whatever format each landed in.

    Each match uses its readable Parquet file, else its JSON lines; a malformed line fails the run.
    """
    listing = frame_files.list_files(spark, tracking_folder)
    layout = LandingLayout(tracking_folder=frame_files.folder_name(spark, tracking_folder))
    sources = sources_for(LandingTables(None, listing, metadata), layout)
    frames = frame_files.read_frames(spark, layout.tracking_folder, sources)
    return curate(LandingTables(frames, listing, metadata), options or standard_options(), layout, sources=sources)


def curate_one_match(spark: SparkSession, folder: str, match_id: int = 2599417) -> DataFrame:
    """One match's curated rows in warehouse order, reading only its chosen source file."""
    t = landing_tables(spark, folder)
    src = sources_for(t, LAYOUT).where(F.col("opta_match_id") == F.lit(int(match_id)))
    found = src.where(F.col("chosen_path").isNotNull()).select("chosen_path").collect()
    if not found:
        raise ValueError(f"match {match_id} has no usable frame source")
    path = found[0][0]
    one = LandingTables(t.frames.where(F.col("source_path") == F.lit(path)), t.listing, t.metadata)
    sources = spark.createDataFrame([(int(match_id), path)], "opta_match_id bigint, chosen_path string")
    out = curate(one, standard_options(), LAYOUT, sources=sources)
    return out.orderBy(*warehouse_order(out))


def curate_one_side(spark: SparkSession, folder: str, side: str = "home") -> DataFrame:
    """Curated rows of one side only, reading just that side's player arrays."""
    if not isinstance(side, str) or side.strip().lower() not in ("home", "away"):
        raise ValueError(f"side must be 'home' or 'away', got {side!r}")
    teams = check_teams(side)
    return curate(landing_tables(spark, folder), standard_options().with_(teams=teams), LAYOUT, teams=teams)


def curate_selected_matches(spark: SparkSession, folder: str, refs: list[str] | None = None) -> DataFrame:
    """Curated rows of the referenced matches; fails up front naming any missing match."""
    from touchline.plans.landing_jobs import default_refs, discover_matches

    if refs is None:
        refs = default_refs(spark, folder)
    ids = sorted({resolve_reference(r) for r in refs})
    t = landing_tables(spark, folder)
    sources = sources_for(t, LAYOUT).where(F.col("opta_match_id").isin(ids))
    have = {r[0] for r in discover_matches(spark, folder).where(F.col("opta_match_id").isin(ids))
            .select("opta_match_id").distinct().collect()}
    missing = [i for i in ids if i not in have]
    if missing:
        raise ValueError(f"requested matches not found: {', '.join(str(m) for m in missing)}")
    return curate(t, standard_options(), LAYOUT, sources=sources)


def conform_curated(spark: SparkSession, folder: str) -> DataFrame:
    """A table written with all switches off, mapped onto the canonical replay layout."""
    return conform(curated(spark, folder, minimal_options()))


def curate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table kept by a checkpointed stream over the frame records."""
    from touchline.streaming.curate_stream import curate_stream as run

    s = Store(spark, folder)
    out = run(spark, stream_path(folder, "tracking_frames"), "*", s.landing_files, s.match_metadata,
              f"{output_root(spark)}/stream_chunks")
    cols = curated(spark, folder).columns
    return out.select(*[F.col(c).cast("bigint").alias(c) if c == "opta_match_id" else F.col(c) for c in cols])
