"""Zones, bands, splits, ids, landing-file checks and batch packing on rows built here."""

import random

import pytest
from pyspark.sql import functions as F

from touchline.functions.features import clock_label, min_split, speed_band
from touchline.functions.ids import match_id_from_name, player_key
from touchline.functions.zones import HOME_ZONES, flip_for_away, flipped_label, pitch_zone, zone_cuts
from touchline.sources.landing import discover_matches, resolve_reference, resolve_sources


def _zone(spark, x, y, team="home", length=105.0, width=68.0):
    fx = None if x is None else float(x)
    fy = None if y is None else float(y)
    df = spark.createDataFrame([(fx, fy, team, length, width)], "x double, y double, team string, l float, w float")
    cuts = zone_cuts(F.col("l"), F.col("w"))
    return df.select(flip_for_away(pitch_zone(F.col("x"), F.col("y"), cuts), F.col("team"))).first()[0]


@pytest.mark.parametrize("x,y,zone", [
    (40, 0, "att_box_center"), (36, -20.5, "att_box_left"), (36, 21, "att_box_right"),
    (20, 0, "att_halfspace_center"), (17.5, -12, "att_wide_left"), (30, 12, "att_wide_right"),
    (0, 0, "mid_center"), (-17.5, -11.4, "mid_wide_left"), (10, 11.4, "mid_wide_right"),
    (-36, 0, "def_box_center"), (-40, -21, "def_box_left"), (-36, 20.2, "def_box_right"),
    (-30, 0, "def_center"), (-20, -12, "def_wide_left"), (-20, 12, "def_wide_right"),
    (None, 5, "def_center"), (60, 40, "att_box_right"),
])
def test_zone_cuts_and_labels(spark, x, y, zone):
    assert _zone(spark, x, y) == zone


def test_away_rows_see_zones_from_the_other_end(spark):
    assert _zone(spark, 40, -30, team="away") == "def_box_right"
    assert _zone(spark, 0, 0, team="away") == "mid_center"
    assert {flipped_label(flipped_label(z)) for z in HOME_ZONES} == set(HOME_ZONES)


def test_zone_cuts_follow_pitch_size(spark):
    assert _zone(spark, 33.5, 0, length=100.0, width=64.0) == "att_box_center"
    assert _zone(spark, 33.5, 0) == "att_halfspace_center"


def test_bands_split_and_clock(spark):
    speeds = [0.1, 0.6, 2.0, 4.0, 6.0, 7.5, None]
    df = spark.createDataFrame([(s,) for s in speeds], "s double")
    assert [r[0] for r in df.select(speed_band(F.col("s"))).collect()] == [
        "standing", "walking_low_speed", "walking_low_speed", "jogging_moderate_running",
        "high_speed_running", "sprinting", None]
    clocks = spark.createDataFrame([(10.0,), (300.0,), (320.0,), (None,)], "c double")
    assert [r[0] for r in clocks.select(min_split(F.col("c"))).collect()] == [5, 10, 10, None]
    labels = spark.createDataFrame([(75.5,), (-3.0,), (None,)], "c float").select(clock_label(F.col("c"))).collect()
    assert [r[0] for r in labels] == ["01:15.50", "00:00.00", "n/a"]


def test_ids_and_player_key(spark):
    names = ["/x/2600270.parquet", "/x/g2600270.jsonl", "/x/2600270_backup.parquet", "/x/README.txt"]
    df = spark.createDataFrame([(n,) for n in names], "p string")
    assert [r[0] for r in df.select(match_id_from_name(F.col("p"))).collect()] == [2600270, 2600270, None, None]
    keys = spark.createDataFrame([("a", 1, 2), (None, 3, 4), (None, None, 5), (None, None, None)],
                                 "player_id string, opta_player_id bigint, player_number smallint")
    assert [r[0] for r in keys.select(player_key()).collect()] == ["a", "3", "5", "__unknown_player__"]
    assert resolve_reference("/in/g2600039.parquet") == 2600039
    with pytest.raises(ValueError):
        resolve_reference("match-12")


def test_source_choice_prefers_plain_name_and_valid_parquet(spark):
    # Listing rows made up for the test: a good Parquet footer, a truncated one and JSON copies.
    good_tail = bytes([10, 0, 0, 0]) + b"PAR1"
    rows = [
        ("/t/1.parquet", 100, b"PAR1", good_tail), ("/t/g1.parquet", 100, b"PAR1", b"xxxxxxxx"),
        ("/t/2.parquet", 8, b"PAR1", b"PAR1"), ("/t/g2.jsonl", 50, b"{\"pe", b"}\n"),
        ("/t/3.parquet", 0, b"", b""), ("/t/3_backup.parquet", 100, b"PAR1", good_tail),
        ("/t/4.ndjson", 10, b"{", b"}"), ("/t/sub/5.jsonl", 10, b"{", b"}"),
    ]
    listing = spark.createDataFrame(rows, "path string, length bigint, head_bytes binary, tail_bytes binary")
    cands = discover_matches(listing, "/t/")
    got = {r[0]: (r[1], r[2]) for r in resolve_sources(cands, listing).collect()}
    assert got == {
        1: ("/t/1.parquet", "reused_parquet"),
        2: ("/t/g2.jsonl", "streamed_jsonl_invalid_parquet"),
        3: (None, "invalid_parquet_only"),
        4: ("/t/4.ndjson", "streamed_ndjson"),
    }


def _walk(sizes, target):
    batch, used, members, out = 0, 0, 0, []
    for size in sizes:
        if batch == 0 or (members > 0 and used + size > target):
            batch, used, members = batch + 1, 0, 0
        used += size
        members += 1
        out.append(batch)
    return out
