"""Track labelling against a direct loop over random tracks with gaps and repeated frames.

Tracks are cut into very small chunks here so that halos and cross-chunk stitching are
exercised on every run.
"""

import random

import pytest
from pyspark.sql import functions as F

from touchline.operators import sequences as seq
from touchline.options import EventRule, shipped_rule, standard_rules
from touchline.plans.analytics_jobs import possession_spells_of, possession_transitions_of

SCHEMA = "opta_match_id bigint, period bigint, team string, player_key string, frame_id int, dist float, speed float"


def f32(x):
    import struct

    return struct.unpack("f", struct.pack("f", x))[0]


def random_tracks(seed, n_tracks=6, length=80):
    rng = random.Random(seed)
    rows = []
    for t in range(n_tracks):
        frame = rng.randint(0, 5)
        for _ in range(length):
            step = rng.choice([1] * 12 + [0, 2, 3])
            frame += step
            dist = rng.choice([None, 0.1, 0.15, 0.2, 0.8, 0.85, 1.0, 1.2, 1.5, 1.75, 1.8, 2.5, rng.uniform(0, 3)])
            speed = rng.choice([None, 1.0, 5.2, 6.0, 11.2, 12.0, rng.uniform(0, 15)])
            rows.append((1, 1, "home" if t % 2 else "away", f"p{t // 2}", frame,
                         None if dist is None else f32(dist), None if speed is None else f32(speed)))
    return rows


def brute(rows, radius, min_frames, rules, label_frames):
    """Direct reading of the rules, track by track."""
    tracks = {}
    for r in rows:
        tracks.setdefault(r[:4], []).append(r)
    poss, labels, starts_out = {}, {}, {}
    ordered = seq.rule_priority(rules)
    for key, rs in tracks.items():
        counts = {}
        for r in rs:
            counts[r[4]] = counts.get(r[4], 0) + 1
        clean = {r[4]: r for r in rs if counts[r[4]] == 1}
        cand = {f for f, r in clean.items() if r[5] is not None and r[5] <= f32(radius)}
        inrun = set()
        for f in cand:
            start = f
            while start - 1 in cand:
                start -= 1
            end = f
            while end + 1 in cand:
                end += 1
            if end - start + 1 >= min_frames:
                inrun.add(f)
        start_label = {}
        for f, r in clean.items():
            for rule in ordered:
                d = r[5]
                if d is None or not (f32(rule.band_low) <= d <= f32(rule.band_high)):
                    continue
                hit = False
                for k in range(1, rule.lookahead + 1):
                    if any(f + j not in clean for j in range(1, k + 1)):
                        break
                    g = clean[f + k]
                    if g[5] is not None and g[6] is not None and g[5] >= f32(rule.leaving_distance) and g[6] >= f32(rule.ball_speed):
                        hit = True
                        break
                    if g[5] is not None and f32(rule.band_low) <= g[5] <= f32(rule.band_high):
                        break
                if hit:
                    start_label[f] = rule.name
                    break
        lab = {}
        for s in sorted(start_label):
            f = s
            while f < s + label_frames and (f == s or f in clean):
                lab[f] = start_label[s]
                f += 1
        for r in rs:
            poss[(key, r[4])] = r[4] in inrun
            labels[(key, r[4])] = lab.get(r[4]) if counts[r[4]] == 1 else None
        starts_out.update({(key, f): v for f, v in start_label.items()})
    return poss, labels


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("label_frames", [1, 5])
def test_label_tracks_matches_direct_rules(spark, seed, label_frames):
    rows = random_tracks(seed)
    rules = [r.normalised(0.2) for r in (standard_rules() if label_frames == 1 else shipped_rule())]
    df = spark.createDataFrame(rows, SCHEMA)
    halo = seq.halo_frames(5, rules, label_frames)
    chunked = seq.co_locate_chunks(seq.with_chunks(df, "frame_id", halo + 3, halo))
    out = seq.label_tracks(chunked, "dist", "speed", 1.75, 5, rules, label_frames).where(F.col("_own"))
    got = {}
    for r in out.select(*seq.TRACK, "frame_id", "_poss", "_event").collect():
        got.setdefault((tuple(r[:4]), r[4]), set()).add((r[5], r[6]))
    poss, labels = brute(rows, 1.75, 5, rules, label_frames)
    for (key, frame), flag in poss.items():
        assert (flag, labels[(key, frame)]) in got[(key, frame)], (key, frame)


@pytest.mark.parametrize("seed", [4, 5])
def test_spells_and_transitions_stitch_across_chunks(spark, seed):
    rng = random.Random(seed)
    rows = []
    for t in range(4):
        frame = 0
        for _ in range(200):
            frame += rng.choice([1] * 10 + [2])
            rows.append((7, 1, "home", f"k{t}", frame, rng.random() < 0.7))
    df = spark.createDataFrame(rows, "opta_match_id bigint, period bigint, team string, player_id string, frame_id int, has_ball_possession boolean")
    df = df.withColumn("opta_player_id", F.lit(None).cast("bigint")).withColumn("player_number", F.lit(None).cast("short"))
    spells = {tuple(r) for r in possession_spells_of(df, chunk_frames=9).select("player_key", "start_frame", "end_frame").collect()}
    expected = set()
    for t in range(4):
        frames = sorted(r[4] for r in rows if r[3] == f"k{t}" and r[5])
        start = None
        for i, f in enumerate(frames):
            if start is None:
                start = f
            if i + 1 == len(frames) or frames[i + 1] != f + 1:
                expected.add((f"k{t}", start, f))
                start = None
    assert spells == expected
    trans = possession_transitions_of(df, chunk_frames=9).select("player_key", "frame_id", "has_ball_possession").collect()
    exp_t = set()
    for t in range(4):
        track = sorted((r[4], r[5]) for r in rows if r[3] == f"k{t}")
        prev = None
        for f, flag in track:
            if prev is None or flag != prev:
                exp_t.add((f"k{t}", f, flag))
            prev = flag
    assert {tuple(r) for r in trans} == exp_t


def test_rule_priority_prefers_faster_then_farther():
    rules = [EventRule("a", 5, 0, 0.2, 1.2, 5.2), EventRule("b", 5, 0, 0.2, 1.5, 11.2), EventRule("c", 3, 0, 0.2, 1.5, 11.2)]
    assert [r.name for r in seq.rule_priority(rules)] == ["c", "b", "a"]


def test_tasks_follow_the_number_of_records(spark):
    """However small their encoded size, many frame records are dealt to many tasks."""
    df = spark.range(10).selectExpr("id as opta_match_id", "1 as period", "0 as _chunk")
    assert seq.co_locate_chunks(df, 50 * seq.RECORDS_PER_TASK).rdd.getNumPartitions() == 50
