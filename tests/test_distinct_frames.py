"""Exact repeats of frame records are dropped, and only frames recorded more than once are moved for it."""

import os

import pytest

from touchline.operators.flatten import distinct_frames, flatten_players
from touchline.plans import curation_jobs

# Made-up records: frame 2 comes twice alike, frame 3 with two clocks, and one record without a period comes twice.
ROWS = [(9, 1, 1, 0.1, [1.0]), (9, 1, 2, 0.2, [1.0]), (9, 1, 2, 0.2, [1.0]), (9, 1, 3, 0.3, None), (9, 1, 3, 0.4, None), (9, None, 1, 0.1, [2.0]), (9, None, 1, 0.1, [2.0])]
SCHEMA = "opta_match_id long, period long, frameIdx long, gameClock double, xyz array<double>"


@pytest.mark.parametrize("max_repeated", [0, 100])
def test_repeats_are_dropped(spark, max_repeated):
    records = spark.createDataFrame(ROWS, SCHEMA)
    got = distinct_frames(records, max_repeated)
    assert got.columns == records.columns
    assert sorted(map(str, got.collect())) == sorted({str(r) for r in records.collect()})


def test_records_are_not_moved_whole_for_it(spark, data_dir):
    """Frames recorded once reach the result by a broadcast of the others' keys, without an exchange."""
    plan = curation_jobs.curate_frames_minimal(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    once = plan[plan.index("Union"):plan.index("LeftAnti")]
    assert "Aggregate" not in once and "RepartitionByExpression" not in once


def test_negative_zeros_become_plain_ones(spark):
    """Made-up frames, the second recorded twice; all values are negative zeros."""
    player = "array(named_struct('optaId', '7', 'playerId', 'p', 'number', 7L, 'xyz', array(-0D, -0D, -0D), 'speed', -0D))"
    frames = spark.createDataFrame([(1,), (2,), (2,)], "frameIdx long").selectExpr(
        "9L opta_match_id", "1L period", "*", "-0D gameClock", "1L wallClock", "true live", "'home' lastTouch",
        "named_struct('xyz', array(-0D, -0D, -0D), 'speed', -0D) ball", f"{player} homePlayers", f"{player} awayPlayers")
    rows = flatten_players(frames).select("game_clock", "player_x", "player_speed", "ball_y", "ball_speed").collect()
    assert len(rows) == 4 and {str(v) for r in rows for v in r} == {"0.0"}
