"""Frames completed from other copies, and tags aligned with tracking, on rows made up for the tests."""

import random

from pyspark.sql import functions as F

from touchline.operators.copies import fill_frames, ranked_copies
from touchline.operators.event_feed import sync_events
from touchline.tables import FRAME_RECORD_SCHEMA

LISTED = "path string, opta_match_id long, format string, has_g_prefix boolean"


def test_copies_are_asked_in_a_fixed_order(spark):
    names = ["g1.parquet", "1.parquet", "1.jsonl", "g1.jsonl", "1.ndjson", "2.jsonl", "2.parquet", "3.parquet"]
    listed = spark.createDataFrame([(n, int(n.strip("g")[0]), n.split(".")[1], n[0] == "g") for n in names], LISTED)
    audit = spark.createDataFrame([("1.parquet", False), ("g1.parquet", True), ("2.parquet", True), ("3.parquet", False)], "path string, is_valid boolean")
    chosen = spark.createDataFrame([(1, "1.jsonl"), (2, "2.parquet"), (3, None)], "opta_match_id long, chosen_path string")
    got = sorted(ranked_copies(listed, audit, chosen).collect(), key=lambda r: (r.opta_match_id, r.copy_rank))
    assert [(r.source_path, r.copy_rank) for r in got] == [("1.jsonl", 0), ("g1.parquet", 1), ("g1.jsonl", 2), ("1.ndjson", 3), ("2.parquet", 0), ("2.jsonl", 1)]


def test_every_frame_comes_whole_from_one_copy(spark):
    rng = random.Random(6)
    ranks = {"a": (1, 0), "b": (1, 1), "c": (1, 2), "x": (2, 0), "unused": None}
    rows = [(rng.choice(list(ranks)), rng.choice((1, 2)), rng.randrange(40), rng.choice((None, 1.0, 2.0)), 5, True, "home", None, [], None) for _ in range(700)]
    copies = spark.createDataFrame([(m, p, r) for p, (m, r) in ((p, x) for p, x in ranks.items() if x)], "opta_match_id long, source_path string, copy_rank int")
    got = [(r.opta_match_id, r.is_filled, r.source_path, r.period, r.frameIdx, r.gameClock) for r in fill_frames(spark.createDataFrame(rows, FRAME_RECORD_SCHEMA), copies).collect()]
    want, distinct = set(), {r[:4] for r in rows if ranks[r[0]]}
    for path, period, frame, clock in distinct:
        match, rank = ranks[path]
        if rank == min(ranks[p][1] for p, q, f, _ in distinct if (ranks[p][0], q, f) == (match, period, frame)):
            want.add((match, rank > 0, path, period, frame, clock))
    assert len(got) == len(want) and set(got) == want and any(r[1] for r in got)


def test_touches_equal_a_direct_search(spark):
    rng = random.Random(9)
    some = lambda *values: rng.choice(values)
    rows = [(some(1, 2), some(1, 2), f, team, some(7, 8, None), some("p", "q", None), n, some(0.0, 3.0, None), some(0.0, 4.0), some(0.5, 0.5, 2.0, None))
            for f in range(0, 60, 2) for team in ("home", "away") for n in range(rng.randint(0, 4))]
    schema = "opta_match_id long, period byte, frame_id int, team string, opta_player_id long, player_id string, player_number short, player_x float, player_y float, player_ball_distance float"
    table = spark.createDataFrame(rows, schema).withColumns({"player_name": F.lit("n"), "pitch_zone": F.lit("z"), "ball_speed": F.lit(1.0).cast("float")})
    tags = [(i, some(1, 2, 3), some(1, 2), rng.randrange(64), some("home", "away"), some(7, None), some(" Pass", "SHOT\t")) for i in range(200)]
    got = sync_events(spark.createDataFrame(tags, "tag_id long, opta_match_id long, period long, frame_id long, team string, opta_player_id long, tag string"), table)
    assert got.count() == len(tags)
    missing = 0
    for r in got.collect():
        _, match, period, frame, team, player, tag = tags[r.tag_id]
        near = []
        for m, p, f, side, opta, pid, number, x, y, d in rows:
            if (m, p, side) == (match, period, team) and abs(f - frame) <= 2 and d is not None and player in (None, opta):
                near.append((d, abs(f - frame), f, pid or (str(opta) if opta else str(number)), x is None, x, y))
        assert r.label == tag.strip().lower()
        missing += not near
        if not near:
            assert r.touch_frame is r.player_key is r.player_ball_distance is r.nearest_opponent_m is None
            continue
        best = min(n[:4] for n in near)
        assert (r.player_ball_distance, abs(r.touch_frame - frame), r.touch_frame, r.player_key) == best
        if r.player_x is not None:
            apart = [((x - r.player_x) ** 2 + (y - r.player_y) ** 2) ** 0.5 for m, p, f, side, *_, x, y, _ in rows if (m, p, f) == (match, period, r.touch_frame) and side != team and x is not None]
            assert r.nearest_opponent_m == min(apart, default=None)
    assert 0 < missing < len(tags)
