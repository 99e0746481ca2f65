"""Analysis jobs over the curated table. Each takes (spark, store folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.ids import player_key
from touchline.operators import analytics as A
from touchline.operators import sequences as seq
from touchline.operators.event_feed import sync_events, tagged_frames
from touchline.operators.flatten import chosen_frames
from touchline.operators.joins import sized_broadcast
from touchline.options import Switches, shipped_rule, standard_options
from touchline.plans.curate import LandingTables, curate, sources_for
from touchline.plans.curation_jobs import LAYOUT, curated, landing_tables
from touchline.session import cut_lineage
from touchline.tables import Store

CHUNK = standard_options().frames_per_chunk


def _keyed(t: DataFrame) -> DataFrame:
    return t.withColumn("player_key", player_key())


def possession_spells_of(t: DataFrame, chunk_frames: int = CHUNK) -> DataFrame:
    """Maximal runs of possession rows per track, stitched across frame chunks."""
    rows = _keyed(t).select(*seq.TRACK, "frame_id", F.coalesce("has_ball_possession", F.lit(False)).alias("_flag"))
    rows = seq.co_locate_chunks(seq.with_chunks(rows, "frame_id", chunk_frames, 1))
    return seq.runs_from_bounds(seq.run_bounds(rows, "_flag")).select(
        "opta_match_id", "period", "team", "player_key", "start_frame", "end_frame", "frames"
    )


def event_log_of(t: DataFrame) -> DataFrame:
    return _keyed(t.where(F.col("event_type").isNotNull())).select(
        "opta_match_id", "period", "team", "player_key", "frame_id", "event_type"
    )


def dataset_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return A.dataset_coverage(curated(spark, folder))


def nearest_distance_by_team(spark: SparkSession, folder: str) -> DataFrame:
    return A.nearest_distance_by_team(curated(spark, folder))


def team_shape(spark: SparkSession, folder: str) -> DataFrame:
    return A.team_shape(curated(spark, folder))


def centroid_distance(spark: SparkSession, folder: str) -> DataFrame:
    return A.centroid_distance(curated(spark, folder))


def ball_zone_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return A.ball_zone_occupancy(curated(spark, folder))


def player_support(spark: SparkSession, folder: str) -> DataFrame:
    return A.player_support(curated(spark, folder))


def top_support_players(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_support_players(A.player_support(curated(spark, folder)), 200)


def possession_team(spark: SparkSession, folder: str) -> DataFrame:
    return A.possession_team(curated(spark, folder))


def off_ball_support(spark: SparkSession, folder: str) -> DataFrame:
    return A.off_ball_support(curated(spark, folder))


def pitch_control(spark: SparkSession, folder: str) -> DataFrame:
    return A.pitch_control(curated(spark, folder))


def overload_counterpress(spark: SparkSession, folder: str) -> DataFrame:
    return A.overload_counterpress(curated(spark, folder))


def nearest_player(spark: SparkSession, folder: str) -> DataFrame:
    return A.nearest_player(curated(spark, folder))


def pressure_on_carrier(spark: SparkSession, folder: str) -> DataFrame:
    return A.pressure_on_carrier(curated(spark, folder))


def physical_report(spark: SparkSession, folder: str) -> DataFrame:
    return A.physical_report(curated(spark, folder))


def zone_time_by_player(spark: SparkSession, folder: str) -> DataFrame:
    return A.zone_time_by_player(curated(spark, folder))


def possession_share_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return A.possession_share_by_bucket(curated(spark, folder))


def player_speed_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.player_speed_percentiles(curated(spark, folder))


def team_shape_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.team_shape_quantiles(curated(spark, folder))


def frame_events(spark: SparkSession, folder: str) -> DataFrame:
    return A.frame_events(curated(spark, folder))


def event_counts_by_player(spark: SparkSession, folder: str) -> DataFrame:
    return A.event_counts_by_player(curated(spark, folder))


def possession_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Every possession spell: start, end and length per track."""
    return spells_from_bounds(curated_with_bounds(spark, folder))


def event_log(spark: SparkSession, folder: str) -> DataFrame:
    """Detected pass and shot starts under the standard rules."""
    return event_log_of(curated(spark, folder))


def curated_with_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table plus spell boundary flags and chunk, from the same window pass."""
    from touchline.plans.curate import curate
    from touchline.plans.curation_jobs import LAYOUT, landing_tables

    return curate(landing_tables(spark, folder), standard_options(), LAYOUT,
                  keep=("_spell_start", "_spell_end", "_chunk"))


def spells_from_bounds(t: DataFrame) -> DataFrame:
    """Spells from the boundary rows marked during curation (only those rows are shuffled)."""
    bounds = _keyed(t.where(F.col("_spell_start") | F.col("_spell_end"))).select(
        *seq.TRACK, "_chunk", "frame_id", F.col("_spell_start").alias("_is_start"), F.col("_spell_end").alias("_is_end"))
    return seq.runs_from_bounds(bounds).select(
        "opta_match_id", "period", "team", "player_key", "start_frame", "end_frame", "frames")


def match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per match: frames, rows, players, spells, passes and shots in one pass over the curated rows."""
    return A.match_summary(curated_with_bounds(spark, folder))


def persisted_events_shipped_rule(spark: SparkSession, folder: str, label_frames: int = 5) -> DataFrame:
    """Rows labelled by the production rule, each label carried over five consecutive frames."""
    options = standard_options().with_(model="normalized", event_rules=shipped_rule(), event_label_frames=label_frames, switches=Switches(possession=False))
    return _keyed(curated(spark, folder, options).where(F.col("event_type").isNotNull())).select(*seq.TRACK, "frame_id", "event_type").select(
        "opta_match_id", "period", "team", "player_key", "frame_id", "event_type")


def possession_transitions_of(t: DataFrame, chunk_frames: int = CHUNK) -> DataFrame:
    """Each track's first row and every row whose possession flag differs from the previous row.

    Rows are compared with the previous row inside a frame chunk; the first row of a chunk
    takes its predecessor from the previous non-empty chunk's last row (one row per chunk).
    """
    rows = _keyed(t).select(*seq.TRACK, "frame_id", F.coalesce("has_ball_possession", F.lit(False)).alias("flag"))
    rows = rows.withColumn("_chunk", F.floor(F.col("frame_id") / F.lit(chunk_frames)).cast("bigint"))
    rows = rows.repartition("opta_match_id", "period", "_chunk")
    w = Window.partitionBy(*seq.TRACK, "_chunk").orderBy("frame_id")
    rows = rows.withColumn("_prev", F.lag("flag").over(w)).withColumn("_first", F.row_number().over(w) == 1)
    last = rows.groupBy(*seq.TRACK, "_chunk").agg(F.max_by("flag", F.col("frame_id")).alias("_last"))
    last = last.withColumn("_before", F.lag("_last").over(Window.partitionBy(*seq.TRACK).orderBy("_chunk")))
    rows = rows.join(last.select(*seq.TRACK, "_chunk", "_before"), [*seq.TRACK, "_chunk"], "left")
    prev = F.when(F.col("_first"), F.col("_before")).otherwise(F.col("_prev"))
    return rows.where(prev.isNull() | (prev != F.col("flag"))).select(
        *seq.TRACK, "frame_id", F.col("flag").alias("has_ball_possession")
    ).select("opta_match_id", "period", "team", "player_key", "frame_id", "has_ball_possession")


def possession_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return possession_transitions_of(curated(spark, folder))


def _tags(spark: SparkSession, folder: str) -> DataFrame:
    """Clean tags of the curated matches: those with a frame in their chosen source."""
    from touchline.operators.accuracy import clean_tags

    t = landing_tables(spark, folder)
    frames = chosen_frames(t.frames, sources_for(t, LAYOUT), max_broadcast_rows=standard_options().max_broadcast_rows)
    return clean_tags(Store(spark, folder).event_tags, frames.select("opta_match_id").distinct())


def event_detection_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of detected passes and shots against analysts' tags."""
    from touchline.operators.accuracy import detection_accuracy

    # Both sides are compared with each other, so the few events are kept instead of curating twice.
    return detection_accuracy(cut_lineage(event_log_of(curated(spark, folder))), _tags(spark, folder))


def sync_event_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Each analysts' tag with the touch it means; only the frames around tags are read in full and curated."""
    t = landing_tables(spark, folder)
    tags = Store(spark, folder).event_tags
    sources = sources_for(t, LAYOUT).join(tags.select("opta_match_id").distinct(), "opta_match_id", "left_semi")
    near = tagged_frames(tags).join(sources.select("opta_match_id", F.col("chosen_path").alias("source_path")), "opta_match_id")
    near = near.select("source_path", "period", F.col("frame_id").alias("frameIdx")).distinct()
    options = standard_options()
    frames = t.frames.join(sized_broadcast(near, options.max_broadcast_rows), ["source_path", "period", "frameIdx"], "left_semi")
    # Nothing here depends on neighbouring frames, so the track labels are left out.
    options = options.with_(switches=Switches(possession=False, events=False))
    return sync_events(tags, cut_lineage(curate(LandingTables(frames, t.listing, t.metadata), options, LAYOUT, sources=sources)))


def calibrate_event_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Per label, the leaving distance and ball speed that best reproduce the tags (F1)."""
    from touchline.operators.accuracy import calibrate, touch_reach

    t = curated(spark, folder)
    rows = _keyed(t).select(*seq.TRACK, "frame_id", "player_ball_distance", "ball_speed")
    rows = seq.co_locate_chunks(seq.with_chunks(rows, "frame_id", CHUNK, 7))
    reach = touch_reach(rows, "player_ball_distance", "ball_speed", 5, 0.2)
    return calibrate(reach, _tags(spark, folder))


def formation_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Recurring formations: k-means clusters of per-bucket team shapes."""
    from touchline.operators.formations import formation_clusters as cluster

    return cluster(curated(spark, folder))


def event_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out quality of a release-type classifier trained on analysts' tags."""
    from touchline.operators.classifier import LOOKAHEAD, label_candidates, release_candidates, train_and_evaluate

    # A candidate counts only next to a tag, and its features come from few frames, so only frames around tags are read in full.
    t, options, tags = landing_tables(spark, folder), standard_options(), cut_lineage(_tags(spark, folder))
    sources, length = sources_for(t, LAYOUT), 2 * LOOKAHEAD
    blocks = F.sequence(F.floor((F.col("frame_id") - 4) / F.lit(length)), F.floor((F.col("frame_id") + LOOKAHEAD + 4) / F.lit(length)))
    near = tags.select("opta_match_id", F.col("period").cast("bigint").alias("period"), F.explode(blocks).alias("_block")).distinct()
    near = near.join(sources.select("opta_match_id", F.col("chosen_path").alias("source_path")), "opta_match_id").drop("opta_match_id")
    frames = t.frames.withColumn("_block", F.floor(F.col("frameIdx") / F.lit(length)))
    frames = frames.join(sized_broadcast(near, options.max_broadcast_rows), ["source_path", "period", "_block"], "left_semi").drop("_block")
    # Possession and event labels are not among the features.
    options = options.with_(switches=Switches(possession=False, events=False))
    rows = _keyed(curate(LandingTables(frames, t.listing, t.metadata), options, LAYOUT, sources=sources))
    rows = rows.select(*seq.TRACK, "frame_id", "player_ball_distance", "ball_speed", "ball_x", "ball_y", "ball_z", "pitch_length", "player_speed")
    rows = seq.co_locate_chunks(seq.with_chunks(rows, "frame_id", CHUNK, LOOKAHEAD + 2))
    cands = release_candidates(rows)
    return train_and_evaluate(label_candidates(cands, tags))
