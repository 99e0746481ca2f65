"""Event matching and formation clustering on rows built here."""

import os
import random

from touchline.operators.accuracy import detection_accuracy
from touchline.operators.formations import formation_clusters, team_shapes
from touchline.plans import analytics_jobs


def test_detection_accuracy_matches_direct_count(spark):
    rng = random.Random(3)
    # Detections and tags made up for the test, including a repeated frame and a mislabel.
    events = [(1, 1, rng.choice(["home", "away"]), f"p{i % 4}", rng.randint(0, 60), rng.choice(["pass", "shot"])) for i in range(40)]
    tags = [(1, 1, rng.randint(0, 60), rng.choice(["home", "away"]), 5, rng.choice(["pass", "shot", "clearance"])) for _ in range(30)]
    ev = spark.createDataFrame(events, "opta_match_id bigint, period tinyint, team string, player_key string, frame_id int, event_type string")
    tg = spark.createDataFrame(tags, "opta_match_id bigint, period tinyint, frame_id int, team string, opta_player_id bigint, label string")
    got = {r["label"]: r for r in detection_accuracy(ev, tg).collect()}
    for label in {e[5] for e in events} | {t[5] for t in tags}:
        det = [e for e in events if e[5] == label]
        tl = [t for t in tags if t[5] == label]
        md = sum(any(t[3] == e[2] and abs(t[2] - e[4]) <= 2 for t in tl) for e in det)
        mt = sum(any(t[3] == e[2] and abs(t[2] - e[4]) <= 2 for e in det) for t in tl)
        r = got[label]
        assert (r["detected"], r["tagged"], r["matched_detected"], r["matched_tags"]) == (len(det), len(tl), md, mt)


def test_formations_assign_every_team_bucket(spark):
    rng = random.Random(5)
    rows = []
    for bucket in range(6):
        for team in ("home", "away"):
            for p in range(12):
                rows.append((9, team, 1, bucket, f"{team}{p}", None, None, rng.uniform(-40, 40), rng.uniform(-30, 30)))
    t = spark.createDataFrame(rows, "opta_match_id bigint, team string, period tinyint, frame_bucket int, player_id string, "
                                    "opta_player_id bigint, player_number smallint, player_x float, player_y float")
    out = formation_clusters(t, k=3).collect()
    assert len(out) == 12
    assert all(0 <= r["formation"] < 3 and r["players"] == 12 for r in out)
    assert all(r["distance_to_centre"] >= 0 for r in out)


def test_every_player_shapes_the_formation(spark):
    # Thirteen players made up for the test; each in turn moves far away from the rest.
    spots = [(9, "home", 1, b, f"p{p}", None, None, 60.0 if b == p + 1 else 3.0 * p, 2.0 * p) for b in range(14) for p in range(13)]
    t = spark.createDataFrame(spots, "opta_match_id bigint, team string, period tinyint, frame_bucket int, player_id string, "
                                     "opta_player_id bigint, player_number smallint, player_x float, player_y float")
    shapes = {r["frame_bucket"]: list(r["features"]) for r in team_shapes(t).collect()}
    assert all(abs(sum(s) - 1) < 1e-9 for s in shapes.values())
    assert all(shapes[b] != shapes[0] for b in range(1, 14))


def test_comparing_events_with_tags_does_not_curate_again(spark, data_dir):
    for job in (analytics_jobs.event_detection_accuracy, analytics_jobs.calibrate_event_thresholds):
        plan = job(spark, os.path.join(data_dir, "odd"))._jdf.queryExecution().optimizedPlan().toString()
        assert "Window" not in plan, job.__name__
