"""Completion odds of passes made up for the test: the ball heads for a team-mate or for an opponent."""

import random

from pyspark.sql import functions as F

from touchline.operators.pass_difficulty import FEATURES, pass_difficulty, pass_features


def test_odds_come_from_other_matches_and_beat_the_average(spark):
    rng = random.Random(8)
    passes, rows = [], []
    for m in range(10):
        for f in range(0, 1000, 20):
            team, other = rng.sample(("home", "away"), 2)
            kept = rng.random() < 0.5
            passes.append((m, 1, team, "a", f, kept if rng.random() < 0.9 else not kept))
            if f == 40:
                continue
            for ahead in (0, 3, 5, 6):
                for side, key, x, y in ((team, "a", 0.0, 0.0), (team, "b", 20.0, 9.0 * (not kept)), (other, "c", 20.0, 9.0 * kept)):
                    # What happens after the fifth frame must not matter.
                    rows.append((m, 1, f + ahead, side, key, x if ahead < 6 else None, y, float(ahead) if ahead < 6 else -50.0, 0.0))
    table = spark.createDataFrame(rows, "opta_match_id long, period byte, frame_id int, team string, player_key string, player_x float, player_y float, ball_x float, ball_y float")
    done = spark.createDataFrame(passes, "opta_match_id long, period byte, team string, player_key string, frame_id int, completed boolean")
    known = pass_features(done, table).cache()
    assert known.count() == len(passes) and known.dropna(subset=list(FEATURES)).count() == len(passes)
    assert {r.speed for r in known.where("frame_id != 40").collect()} == {25.0}
    rate = lambda t: {(r.opta_match_id, r.frame_id): r for r in pass_difficulty(t, folds=3, trees=15).collect()}
    rated = rate(known)
    assert len(rated) == len(passes) and all(0 <= r.expected <= 1 and r.added == r.completed - r.expected for r in rated.values())
    assert sum(r.added ** 2 for r in rated.values()) / len(rated) <= 0.8 * 0.25
    turned = rate(known.withColumn("completed", F.col("completed") != (F.col("opta_match_id") == 3)))
    assert all(abs(turned[3, f].expected - rated[3, f].expected) < 1e-12 for f in range(0, 1000, 20))
    assert {r.expected for r in rate(known.where("opta_match_id = 1")).values()} == {0.5}
    assert not rate(known.where("false"))
