"""Jobs on passes and attacks. Each takes (spark, store folder) and curates the frames once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.ids import player_key
from touchline.operators import attacks
from touchline.operators.flatten import chosen_frames
from touchline.operators.pass_difficulty import pass_difficulty as rated_passes, pass_features
from touchline.operators.pass_network import pass_network as network_of
from touchline.operators.sequences import TRACK
from touchline.operators.similar import ball_paths, similar_attacks as nearest_attacks
from touchline.options import CurationOptions, Switches, standard_options
from touchline.plans.analytics_jobs import CHUNK, curated_with_bounds
from touchline.plans.curate import sources_for
from touchline.plans.curation_jobs import LAYOUT, curated, landing_tables
from touchline.session import cut_lineage


def moments(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rows that start or end a spell or carry an event, written once for all later steps."""
    t = curated_with_bounds(spark, folder).where(F.col("_spell_start") | F.col("_spell_end") | F.col("event_type").isNotNull())
    return cut_lineage(t.withColumn("player_key", player_key()).select(*TRACK, "_chunk", "frame_id", "event_type", "_spell_start", "_spell_end", *attacks.AT))


def stopped_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Frames in which play was stopped, from the frame records' own columns."""
    t = landing_tables(spark, folder)
    records = chosen_frames(t.frames, sources_for(t, LAYOUT), max_broadcast_rows=standard_options().max_broadcast_rows)
    return records.where("not live").select("opta_match_id", F.col("period").cast("tinyint").alias("period"), F.col("frameIdx").cast("int").alias("frame_id")).distinct()


def _chained(spark: SparkSession, folder: str) -> DataFrame:
    return attacks.chained_spells(moments(spark, folder), stopped_frames(spark, folder), CHUNK)


def pass_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Who received each detected pass, and how far the ball went."""
    return attacks.pass_outcomes(moments(spark, folder), stopped_frames(spark, folder), CHUNK)


def pass_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each pass was to be completed, and what its passer added over that."""
    rows = curated(spark, folder, CurationOptions(model="normalized", switches=Switches.all_off())).withColumn("player_key", player_key())
    passes = cut_lineage(pass_outcomes(spark, folder).select(*TRACK, "frame_id", "completed"))
    return rated_passes(pass_features(passes, rows, standard_options().max_broadcast_rows))


def pass_network(spark: SparkSession, folder: str) -> DataFrame:
    """Who passed to whom in each team and match, and how central each player was."""
    return network_of(pass_outcomes(spark, folder))


def attack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken team attacks with their passes and shots."""
    return attacks.attack_sequences(_chained(spark, folder))


def similar_attacks(spark: SparkSession, folder: str) -> DataFrame:
    """For every attack, the five attacks of other matches in which the ball took the most similar path."""
    rows = curated(spark, folder, CurationOptions(model="normalized", switches=Switches.all_off()))
    return nearest_attacks(ball_paths(attack_sequences(spark, folder), rows))


def zone_threat(spark: SparkSession, folder: str) -> DataFrame:
    """How likely an attack is to reach a shot from each zone."""
    return attacks.zone_threat(attacks.with_endings(_chained(spark, folder)))


def player_threat(spark: SparkSession, folder: str) -> DataFrame:
    """How much shot threat each player took over and passed on."""
    ended = cut_lineage(attacks.with_endings(_chained(spark, folder)))
    rows = curated(spark, folder, CurationOptions(switches=Switches.all_off())).withColumn("player_key", player_key())
    names = rows.groupBy("opta_match_id", "team", "player_key").agg(F.min("player_name").alias("player_name"))
    return attacks.player_threat(ended, attacks.zone_threat(ended), names)
