"""Curation from landed files, saved selections and removed matches. The frame records are made up."""

import json
import os

import pytest

from tests.compare import assert_same_bag, spark_rows
from touchline.plans.curation_jobs import TRACKED_POSSESSION, curate_configured, curate_files, curated, landing_tables


def record(frame, opta_id):
    player = {"optaId": opta_id, "playerId": f"p{opta_id}", "number": 9, "xyz": [1.0, 2.0, 0.0], "speed": 3.0}
    return {"period": 1, "frameIdx": frame, "gameClock": frame / 25, "live": True, "lastTouch": "home",
            "ball": {"xyz": [1.0, 2.5, 0.0], "speed": 1.0}, "homePlayers": [player], "awayPlayers": []}


def test_every_format_lands_and_damaged_copies_fall_back(spark, data_dir, tmp_path):
    metadata = landing_tables(spark, os.path.join(data_dir, "sf0.001")).metadata
    lines = "\n".join(json.dumps(record(f, 7 if f % 2 else "7")) for f in range(6))
    (tmp_path / "g11.jsonl").write_text(lines)
    (tmp_path / "12.ndjson").write_text(lines)
    (tmp_path / "12.parquet").write_text("damaged on purpose")
    rows = curate_files(spark, str(tmp_path), metadata).where("team = 'home'").collect()
    assert sorted((r.opta_match_id, r.frame_id) for r in rows) == [(m, f) for m in (11, 12) for f in range(6)]
    assert {(r.opta_player_id, r.wall_clock, r.has_ball_possession) for r in rows} == {(7, None, True)}
    (tmp_path / "13.jsonl").write_text(lines + '\n{"period": 1, "frameIdx"')
    with pytest.raises(Exception, match="(?i)malformed"):
        curate_files(spark, str(tmp_path), metadata).collect()


def test_settings_rename_and_drop_columns_without_changing_values(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plain, own = curated(spark, folder), curate_configured(spark, folder)
    names = {"tracked_ball_zone": "ball_zone", "speed_band": "player_speed_band", "distance_to_ball_m": "player_ball_distance"}
    same = [c for c in own.columns if c != "is_in_possession"]
    assert "pitch_zone" not in own.columns and TRACKED_POSSESSION.model == "normalized"
    assert_same_bag(spark_rows(own.select(*same)), spark_rows(plain.select(*[names.get(c, c) for c in same])), "configured")
    assert own.where("is_in_possession").count() >= plain.where("has_ball_possession").count()
