"""Passes, attacks and threats against a direct walk over the possession spells."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.functions.ids import player_key
from touchline.operators import attacks
from touchline.plans import attack_jobs
from touchline.plans.analytics_jobs import curated_with_bounds, event_log_of, spells_from_bounds


@pytest.fixture(scope="module")
def play(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    t = curated_with_bounds(spark, folder).withColumn("player_key", player_key()).cache()
    spells = [r.asDict() for r in spells_from_bounds(t).collect()]
    events = [r.asDict() for r in event_log_of(t).collect()]
    near = t.where(F.col("player_ball_distance") <= 3)
    at = {(r.opta_match_id, r.period, r.team, r.player_key, r.frame_id): r
          for r in near.select("opta_match_id", "period", "team", "player_key", "frame_id", *attacks.AT).collect()}
    stops = defaultdict(set)
    for r in t.where("not live").select("opta_match_id", "period", "frame_id").distinct().collect():
        stops[r[0], r[1]].add(r[2])
    line = defaultdict(list)
    for s in spells:
        s["track"] = (s["opta_match_id"], s["period"], s["team"], s["player_key"])
        s["at"] = at[*s["track"], s["start_frame"]]
        s["end_zone"] = at[*s["track"], s["end_frame"]].ball_zone
        line[s["opta_match_id"], s["period"]].append(s)
    for own in line.values():
        own.sort(key=lambda s: (s["start_frame"], s["at"].player_ball_distance, s["team"], s["player_key"]))
    moments = t.where(F.col("_spell_start") | F.col("_spell_end") | F.col("event_type").isNotNull())
    stopped = t.where("not live").select("opta_match_id", "period", "frame_id").distinct()
    return folder, moments, stopped, line, events, at, stops


def test_passes_reach_the_next_spell_unless_play_stops(spark, play):
    _, moments, stopped, line, events, at, stops = play
    want = {}
    for e in events:
        if e["event_type"] != "pass":
            continue
        period, f = (e["opta_match_id"], e["period"]), e["frame_id"]
        key = (*period, e["team"], e["player_key"], f)
        to = next((s for s in line[period] if s["start_frame"] > f), None)
        if to and any(f < x <= to["start_frame"] for x in stops[period]):
            to = None
        if to is None:
            want[key] = (None, None, None, False, at[key].ball_zone, None, None)
            continue
        done = to["team"] == e["team"] and to["player_key"] != e["player_key"]
        length = float(np.hypot(at[key].ball_x - to["at"].ball_x, at[key].ball_y - to["at"].ball_y))
        want[key] = (to["team"], to["player_key"], to["start_frame"], done, at[key].ball_zone, to["at"].ball_zone, pytest.approx(length, abs=1e-4))
    for chunk in (40, 2500):
        got = {tuple(r[:5]): tuple(r[5:]) for r in attacks.pass_outcomes(moments, stopped, chunk).collect()}
        assert got == want and want


def test_attacks_and_threats_follow_the_spells(spark, play):
    folder, moments, stopped, line, events, _, stops = play
    want, steps = {}, []
    for period, own in line.items():
        groups = []
        for s in own:
            last = groups[-1][-1] if groups else None
            if last and last["team"] == s["team"] and not any(last["start_frame"] < x <= s["start_frame"] for x in stops[period]):
                groups[-1].append(s)
            else:
                groups.append([s])
        for n, g in enumerate(groups, 1):
            inside = [[e["event_type"] for e in events if (e["opta_match_id"], e["period"], e["team"], e["player_key"]) == s["track"]
                       and s["start_frame"] <= e["frame_id"] <= s["end_frame"]] for s in g]
            flat = sum(inside, [])
            want[*period, n] = (g[0]["team"], g[0]["start_frame"], max(s["end_frame"] for s in g), len(g), len({s["player_key"] for s in g}),
                                g[0]["at"].ball_zone, g[-1]["end_zone"], flat.count("pass"), flat.count("shot"))
            for i, s in enumerate(g):
                steps.append((s["at"].ball_zone, "shot" in inside[i], g[i + 1]["at"].ball_zone if i + 1 < len(g) else None))
    chained = attacks.chained_spells(moments, stopped, 40).cache()
    assert {tuple(r[:3]): tuple(r[3:]) for r in attacks.attack_sequences(chained).collect()} == want
    # Repeating the equations from zero converges to their least solution.
    threat = defaultdict(float)
    for _ in range(3000):
        sums = defaultdict(list)
        for zone, shot, then in steps:
            sums[zone].append(1.0 if shot else threat[then] if then else 0.0)
        threat = defaultdict(float, {z: sum(v) / len(v) for z, v in sums.items()})
    found = {r.zone: r.threat for r in attacks.zone_threat(attacks.with_endings(chained)).collect()}
    assert found == pytest.approx(dict(threat), rel=1e-6, abs=1e-12) and any(found.values())
    sums = attack_jobs.player_threat(spark, folder).agg(F.sum("threat_made"), F.sum("threat_received"), F.sum("spells")).first()
    assert sums[0] == pytest.approx(sums[1]) and sums[2] == len(steps)
