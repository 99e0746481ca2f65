"""Reference SQL (DuckDB dialect) stating what the curation and analysis queries return.

The statements read the landing tables as views named after them and are written
independently of the Spark plans (row-number islands and joins instead of frame-range
windows), so the test suite can compare both on small stores.
"""

from __future__ import annotations

TRACKING_FOLDER = "/landing/tracking/2025-26/"

# Candidate frame files, their validity and each match's chosen source.
CHOSEN_SOURCES_SQL = r"""
WITH named AS (
  SELECT path, length, head_bytes, tail_bytes, regexp_extract(path, '[^/]*$') AS fname
  FROM landing_files
  WHERE regexp_extract(path, '^(.*/)', 1) = '/landing/tracking/2025-26/'
), cands AS (
  SELECT path, length, head_bytes, tail_bytes, fname,
         CAST(regexp_extract(fname, '^(g?)([0-9]+)\.(parquet|jsonl|ndjson)$', 2) AS BIGINT) AS opta_match_id,
         regexp_extract(fname, '^(g?)([0-9]+)\.(parquet|jsonl|ndjson)$', 3) AS format,
         regexp_extract(fname, '^(g?)([0-9]+)\.(parquet|jsonl|ndjson)$', 1) = 'g' AS has_g_prefix
  FROM named WHERE regexp_matches(fname, '^g?[0-9]+\.(parquet|jsonl|ndjson)$')
), checked AS (
  SELECT *, COALESCE(length >= 12 AND hex(head_bytes) = '50415231' AND octet_length(tail_bytes) = 8
      AND right(hex(tail_bytes), 8) = '50415231'
      AND CASE WHEN octet_length(tail_bytes) = 8 THEN
           (('0x' || substr(hex(tail_bytes), 1, 2))::BIGINT + 256 * ('0x' || substr(hex(tail_bytes), 3, 2))::BIGINT
           + 65536 * ('0x' || substr(hex(tail_bytes), 5, 2))::BIGINT
           + 16777216 * ('0x' || substr(hex(tail_bytes), 7, 2))::BIGINT) <= length - 12 END, false) AS ok
  FROM cands
), considered AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY opta_match_id, format ORDER BY has_g_prefix, path) AS rn FROM checked
  ) WHERE rn = 1
), per_match AS (
  SELECT opta_match_id,
    max(CASE WHEN format = 'parquet' AND ok THEN path END) AS good_pq,
    max(CASE WHEN format = 'parquet' THEN 1 ELSE 0 END) AS any_pq,
    max(CASE WHEN format = 'jsonl' THEN path END) AS jl,
    max(CASE WHEN format = 'ndjson' THEN path END) AS nd
  FROM considered GROUP BY opta_match_id
)
SELECT opta_match_id,
  COALESCE(good_pq, jl, nd) AS chosen_path,
  CASE WHEN good_pq IS NOT NULL THEN 'reused_parquet'
       WHEN jl IS NOT NULL THEN 'streamed_jsonl' || CASE WHEN any_pq = 1 THEN '_invalid_parquet' ELSE '' END
       WHEN nd IS NOT NULL THEN 'streamed_ndjson' || CASE WHEN any_pq = 1 THEN '_invalid_parquet' ELSE '' END
       ELSE 'invalid_parquet_only' END AS source_status
FROM per_match
"""

# One row per match: chosen document, fixture, date and pitch size.
MATCH_DIMENSION_SQL = r"""
WITH docs AS (
  SELECT *, regexp_extract(source_path, '[^/]*$') AS fname FROM match_metadata
), ranked AS (
  SELECT *, CAST(regexp_extract(fname, '^(g?)([0-9]+)(\.json|_SecondSpectrum_Metadata\.json|_Metadata\.json)$', 2) AS BIGINT) AS opta_match_id,
    (CASE regexp_extract(fname, '^(g?)([0-9]+)(\.json|_SecondSpectrum_Metadata\.json|_Metadata\.json)$', 3)
       WHEN '.json' THEN 0 WHEN '_SecondSpectrum_Metadata.json' THEN 2 WHEN '_Metadata.json' THEN 4 END)
    + (CASE WHEN fname LIKE 'g%' THEN 1 ELSE 0 END) AS rnk
  FROM docs WHERE regexp_matches(fname, '^g?[0-9]+(\.json|_SecondSpectrum_Metadata\.json|_Metadata\.json)$')
), chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY opta_match_id ORDER BY rnk) AS rn FROM ranked) WHERE rn = 1
), parsed AS (
  SELECT *, regexp_replace(regexp_replace(description, '^\s+', ''), '\s+$', '') AS d,
    regexp_replace(regexp_replace(substr(description, strpos(description, ':') + 1), '^\s+', ''), '\s+$', '') AS after
  FROM chosen
)
SELECT opta_match_id, source_path AS metadata_path,
  CASE WHEN d IS NULL OR d = '' THEN NULL
       ELSE regexp_replace(regexp_replace(split_part(d, ':', 1), '^\s+', ''), '\s+$', '') END AS fixture,
  CASE WHEN year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL THEN try(make_date(year, month, day))
       WHEN strpos(description, ':') > 0 AND regexp_matches(after, '^[+-]?[0-9]+-[+-]?[0-9]+-[+-]?[0-9]+$')
       THEN try(make_date(CAST(split_part(after, '-', 1) AS INT), CAST(split_part(after, '-', 2) AS INT),
                          CAST(split_part(after, '-', 3) AS INT)))
  END AS match_date,
  COALESCE(CAST(pitchLength AS FLOAT), CAST(105 AS FLOAT)) AS pitch_length,
  COALESCE(CAST(pitchWidth AS FLOAT), CAST(68 AS FLOAT)) AS pitch_width
FROM parsed
"""

ROSTER_SQL = r"""
WITH docs AS (
  SELECT m.*, d.opta_match_id FROM match_metadata m JOIN (""" + MATCH_DIMENSION_SQL + r""") d ON m.source_path = d.metadata_path
), entries AS (
  SELECT opta_match_id, 0 AS side, u.i AS pos, u.p FROM docs, (SELECT unnest(homePlayers) AS p, generate_subscripts(homePlayers, 1) AS i) u
  UNION ALL
  SELECT opta_match_id, 1 AS side, u.i AS pos, u.p FROM docs, (SELECT unnest(awayPlayers) AS p, generate_subscripts(awayPlayers, 1) AS i) u
), ids AS (
  SELECT opta_match_id, side, pos, p.name AS player_name, p.position AS player_position,
    regexp_replace(regexp_replace(p.optaId, '^\s+', ''), '\s+$', '') AS raw_id
  FROM entries
)
SELECT opta_match_id, CAST(raw_id AS BIGINT) AS opta_player_id, player_name, player_position FROM (
  SELECT *, row_number() OVER (PARTITION BY opta_match_id, CAST(raw_id AS BIGINT) ORDER BY side DESC, pos DESC) AS rn
  FROM ids WHERE regexp_matches(raw_id, '^[+-]?[0-9]+$')
) WHERE rn = 1
"""

# Typed player rows of the chosen sources (distinct records, both sides).
FLAT_SQL = r"""
WITH chosen AS (""" + CHOSEN_SOURCES_SQL + r"""), recs AS (
  SELECT DISTINCT f.* FROM tracking_frames f JOIN chosen c ON f.source_path = c.chosen_path
), sides AS (
  SELECT r.*, 'home' AS team, homePlayers AS players FROM recs r
  UNION ALL
  SELECT r.*, 'away' AS team, awayPlayers AS players FROM recs r
), exploded AS (
  SELECT s.*, UNNEST(CASE WHEN players IS NULL OR len(players) = 0 THEN [NULL] ELSE players END) AS p FROM sides s
)
SELECT
  CAST(regexp_extract(regexp_extract(source_path, '[^/]*$'), '^(g?)([0-9]+)\.', 2) AS BIGINT) AS opta_match_id,
  team, CAST(period AS TINYINT) AS period, CAST(frameIdx AS INT) AS frame_id,
  gameClock AS g_clock, CAST(wallClock AS BIGINT) AS wall_clock, live, lastTouch AS last_touch,
  CASE WHEN regexp_matches(p.optaId, '^[0-9]+$') THEN TRY_CAST(p.optaId AS BIGINT) END AS opta_player_id,
  p.playerId AS player_id, p.number AS p_number,
  p.xyz[1] AS px, p.xyz[2] AS py, p.xyz[3] AS pz, p.speed AS pspeed,
  ball.xyz[1] AS bx, ball.xyz[2] AS by_, ball.xyz[3] AS bz, ball.speed AS bspeed
FROM exploded
"""

CURATED_SQL = r"""
WITH flat AS (""" + FLAT_SQL + r"""),
dims AS (""" + MATCH_DIMENSION_SQL + r"""),
roster AS (""" + ROSTER_SQL + r"""),
base AS (
  SELECT f.*, COALESCE(d.pitch_length, CAST(105 AS FLOAT)) AS pl, COALESCE(d.pitch_width, CAST(68 AS FLOAT)) AS pw,
    d.fixture, d.match_date, r.player_name, r.player_position,
    CAST(sqrt((px - bx) * (px - bx) + (py - by_) * (py - by_)) AS FLOAT) AS dist,
    CAST(bspeed AS FLOAT) AS bsp,
    COALESCE(f.player_id, CAST(f.opta_player_id AS VARCHAR), CAST(f.p_number AS VARCHAR), '__unknown_player__') AS pkey
  FROM flat f LEFT JOIN dims d ON d.opta_match_id = f.opta_match_id
  LEFT JOIN roster r ON r.opta_match_id = f.opta_match_id AND r.opta_player_id = f.opta_player_id
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY opta_match_id, period, team, pkey, frame_id) AS n_at,
    row_number() OVER () AS rid
  FROM base
), cleanrows AS (
  SELECT rid, opta_match_id, period, team, pkey, frame_id, dist, bsp,
    frame_id - row_number() OVER (PARTITION BY opta_match_id, period, team, pkey ORDER BY frame_id) AS seg
  FROM counted WHERE n_at = 1
), candidates AS (
  SELECT rid, opta_match_id, period, team, pkey,
    frame_id - row_number() OVER (PARTITION BY opta_match_id, period, team, pkey ORDER BY frame_id) AS grp
  FROM cleanrows WHERE dist <= CAST(1.75 AS FLOAT)
), poss AS (
  SELECT rid FROM (
    SELECT rid, count(*) OVER (PARTITION BY opta_match_id, period, team, pkey, grp) AS run FROM candidates
  ) WHERE run >= 5
), look AS (
  SELECT a.rid,
    min(CASE WHEN b.dist >= CAST(1.2 AS FLOAT) AND b.bsp >= CAST(5.2 AS FLOAT) THEN b.frame_id END) AS rel_pass,
    min(CASE WHEN b.dist >= CAST(1.5 AS FLOAT) AND b.bsp >= CAST(11.2 AS FLOAT) THEN b.frame_id END) AS rel_shot,
    min(CASE WHEN b.dist >= 0 AND b.dist <= CAST(0.2 AS FLOAT) THEN b.frame_id END) AS band_next
  FROM cleanrows a JOIN cleanrows b
    ON a.opta_match_id = b.opta_match_id AND a.period = b.period AND a.team = b.team AND a.pkey = b.pkey
   AND a.seg = b.seg AND b.frame_id > a.frame_id AND b.frame_id <= a.frame_id + 5
  WHERE a.dist >= 0 AND a.dist <= CAST(0.2 AS FLOAT)
  GROUP BY a.rid
), events AS (
  SELECT rid, CASE
      WHEN rel_shot IS NOT NULL AND (band_next IS NULL OR band_next >= rel_shot) THEN 'shot'
      WHEN rel_pass IS NOT NULL AND (band_next IS NULL OR band_next >= rel_pass) THEN 'pass' END AS event_type
  FROM look
), zoned AS (
  SELECT c.*,
    CAST(-pl / 2 + CAST(16.5 AS FLOAT) AS FLOAT) AS x1, CAST(-pl / 2 + CAST(35 AS FLOAT) AS FLOAT) AS x2,
    CAST(pl / 2 - CAST(35 AS FLOAT) AS FLOAT) AS x3, CAST(pl / 2 - CAST(16.5 AS FLOAT) AS FLOAT) AS x4,
    CAST(-pw / 2 + CAST(13.84 AS FLOAT) AS FLOAT) AS y1, CAST(-pw / CAST(6 AS FLOAT) AS FLOAT) AS y2,
    CAST(pw / CAST(6 AS FLOAT) AS FLOAT) AS y3, CAST(pw / 2 - CAST(13.84 AS FLOAT) AS FLOAT) AS y4
  FROM counted c
), labelled AS (
  SELECT z.*,
    CASE WHEN px IS NULL OR py IS NULL THEN 'def_center'
      WHEN px >= x4 THEN CASE WHEN py < y1 THEN 'att_box_left' WHEN py > y4 THEN 'att_box_right' ELSE 'att_box_center' END
      WHEN px >= x3 THEN CASE WHEN py < y2 THEN 'att_wide_left' WHEN py > y3 THEN 'att_wide_right' ELSE 'att_halfspace_center' END
      WHEN px >= x2 THEN CASE WHEN py < y2 THEN 'mid_wide_left' WHEN py > y3 THEN 'mid_wide_right' ELSE 'mid_center' END
      WHEN px <= x1 THEN CASE WHEN py < y1 THEN 'def_box_left' WHEN py > y4 THEN 'def_box_right' ELSE 'def_box_center' END
      ELSE CASE WHEN py < y2 THEN 'def_wide_left' WHEN py > y3 THEN 'def_wide_right' ELSE 'def_center' END END AS pz0,
    CASE WHEN bx IS NULL OR by_ IS NULL THEN 'def_center'
      WHEN bx >= x4 THEN CASE WHEN by_ < y1 THEN 'att_box_left' WHEN by_ > y4 THEN 'att_box_right' ELSE 'att_box_center' END
      WHEN bx >= x3 THEN CASE WHEN by_ < y2 THEN 'att_wide_left' WHEN by_ > y3 THEN 'att_wide_right' ELSE 'att_halfspace_center' END
      WHEN bx >= x2 THEN CASE WHEN by_ < y2 THEN 'mid_wide_left' WHEN by_ > y3 THEN 'mid_wide_right' ELSE 'mid_center' END
      WHEN bx <= x1 THEN CASE WHEN by_ < y1 THEN 'def_box_left' WHEN by_ > y4 THEN 'def_box_right' ELSE 'def_box_center' END
      ELSE CASE WHEN by_ < y2 THEN 'def_wide_left' WHEN by_ > y3 THEN 'def_wide_right' ELSE 'def_center' END END AS bz0
  FROM zoned z
)
SELECT opta_match_id, fixture, match_date, team, period, frame_id, CAST(g_clock AS FLOAT) AS game_clock,
  CAST(5 * (floor(g_clock / 300) + 1) AS SMALLINT) AS min_split, wall_clock, live, last_touch, opta_player_id,
  player_id, player_name, player_position, CAST(p_number AS SMALLINT) AS player_number,
  CAST(px AS FLOAT) AS player_x, CAST(py AS FLOAT) AS player_y, CAST(pz AS FLOAT) AS player_z,
  CAST(pspeed AS FLOAT) AS player_speed,
  CASE WHEN pspeed IS NULL THEN NULL WHEN pspeed <= 0.2 THEN 'standing' WHEN pspeed <= 2 THEN 'walking_low_speed'
       WHEN pspeed <= 4 THEN 'jogging_moderate_running' WHEN pspeed <= 5.5 THEN 'running'
       WHEN pspeed <= 7 THEN 'high_speed_running' ELSE 'sprinting' END AS player_speed_band,
  CAST(bx AS FLOAT) AS ball_x, CAST(by_ AS FLOAT) AS ball_y, CAST(bz AS FLOAT) AS ball_z, bsp AS ball_speed,
  pl AS pitch_length, pw AS pitch_width,
  CASE WHEN team = 'away' THEN replace(replace(replace(replace(replace(replace(pz0, 'att_', '#A#'), 'def_', 'att_'), '#A#', 'def_'),
       '_left', '#L#'), '_right', '_left'), '#L#', '_right') ELSE pz0 END AS pitch_zone,
  CASE WHEN team = 'away' THEN replace(replace(replace(replace(replace(replace(bz0, 'att_', '#A#'), 'def_', 'att_'), '#A#', 'def_'),
       '_left', '#L#'), '_right', '_left'), '#L#', '_right') ELSE bz0 END AS ball_zone,
  CAST(floor(frame_id / 500) AS INT) AS frame_bucket, dist AS player_ball_distance,
  rid IN (SELECT rid FROM poss) AS has_ball_possession,
  e.event_type
FROM labelled l LEFT JOIN events e USING (rid)
"""


def _over_curated(body: str) -> str:
    return "WITH curated AS (" + CURATED_SQL + ")\n" + body


NEAREST_DISTANCE_BY_TEAM_SQL = _over_curated("""
SELECT opta_match_id, max(fixture) AS fixture, max(match_date) AS match_date, team, period, frame_id,
       min(player_ball_distance) AS nearest_player_to_ball_m
FROM curated GROUP BY opta_match_id, team, period, frame_id
""")

DATASET_COVERAGE_SQL = _over_curated("""
SELECT count(*) AS rows, min(opta_match_id) AS min_match, max(opta_match_id) AS max_match FROM curated
""")

TEAM_SHAPE_SQL = _over_curated("""
SELECT opta_match_id, max(fixture) AS fixture, max(match_date) AS match_date, team, period, frame_bucket,
  CAST(max(player_x) - min(player_x) AS FLOAT) AS team_width_m, CAST(max(player_y) - min(player_y) AS FLOAT) AS team_depth_m,
  avg(player_x) AS team_centroid_x_m, avg(player_y) AS team_centroid_y_m
FROM curated GROUP BY opta_match_id, team, period, frame_bucket
""")

POSSESSION_TEAM_SQL = _over_curated("""
SELECT opta_match_id, max(fixture) AS fixture, max(match_date) AS match_date, period, frame_id,
  max(CASE WHEN last_touch IN ('home', 'away') THEN last_touch END) AS possession_team
FROM curated GROUP BY opta_match_id, period, frame_id
""")

PLAYER_SUPPORT_SQL = _over_curated("""
SELECT opta_match_id, max(fixture) AS fixture, max(match_date) AS match_date, player_name, player_position,
  avg(player_ball_distance) AS avg_distance_to_ball_m, avg(player_speed) AS avg_player_speed_mps,
  count(*) FILTER (WHERE player_ball_distance <= 5) AS frames_within_5m,
  count(*) FILTER (WHERE player_ball_distance <= 10) AS frames_within_10m
FROM curated GROUP BY opta_match_id, player_name, player_position
""")

BALL_ZONE_OCCUPANCY_SQL = _over_curated("""
SELECT opta_match_id, max(fixture) AS fixture, max(match_date) AS match_date, team, ball_zone,
  count(*) AS player_rows, avg(player_ball_distance) AS avg_player_ball_distance_m,
  count(*) FILTER (WHERE has_ball_possession) AS players_in_possession_radius
FROM curated GROUP BY opta_match_id, team, ball_zone
""")

EVENT_LOG_SQL = _over_curated("""
SELECT opta_match_id, period, team,
  COALESCE(player_id, CAST(opta_player_id AS VARCHAR), CAST(player_number AS VARCHAR), '__unknown_player__') AS player_key,
  frame_id, event_type
FROM curated WHERE event_type IS NOT NULL
""")

CURATE_FRAMES_MINIMAL_SQL = _over_curated("""
SELECT opta_match_id, team, period, frame_id, game_clock, wall_clock, live, last_touch, opta_player_id, player_id,
  player_number, player_x, player_y, player_z, player_speed, ball_x, ball_y, ball_z, ball_speed, pitch_length, pitch_width
FROM curated
""")


PLAYER_KEY_SQL = "COALESCE(player_id, CAST(opta_player_id AS VARCHAR), CAST(player_number AS VARCHAR), '__unknown_player__')"

CANDIDATES_SQL = r"""
WITH named AS (
  SELECT path, length, regexp_extract(path, '[^/]*$') AS file_name FROM landing_files
  WHERE regexp_extract(path, '^(.*/)', 1) = '/landing/tracking/2025-26/'
)
SELECT path, CAST(regexp_extract(file_name, '^(g?)([0-9]+)\.(parquet|jsonl|ndjson)$', 2) AS BIGINT) AS opta_match_id,
  file_name, regexp_extract(file_name, '^(g?)([0-9]+)\.(parquet|jsonl|ndjson)$', 3) AS format,
  starts_with(file_name, 'g') AS has_g_prefix, length
FROM named WHERE regexp_matches(file_name, '^g?[0-9]+\.(parquet|jsonl|ndjson)$')
"""

AUDIT_SQL = r"""
WITH c AS (""" + CANDIDATES_SQL + r"""), l AS (SELECT * FROM landing_files),
counts AS (SELECT source_path, count(*) AS n FROM tracking_frames GROUP BY source_path),
v AS (
  SELECT c.path, c.opta_match_id, c.length,
    COALESCE(c.length >= 12 AND hex(l.head_bytes) = '50415231' AND octet_length(l.tail_bytes) = 8
      AND right(hex(l.tail_bytes), 8) = '50415231'
      AND CASE WHEN octet_length(l.tail_bytes) = 8 THEN
        (('0x' || substr(hex(l.tail_bytes), 1, 2))::BIGINT + 256 * ('0x' || substr(hex(l.tail_bytes), 3, 2))::BIGINT
         + 65536 * ('0x' || substr(hex(l.tail_bytes), 5, 2))::BIGINT
         + 16777216 * ('0x' || substr(hex(l.tail_bytes), 7, 2))::BIGINT) <= c.length - 12 END, false) AS is_valid
  FROM c JOIN l ON c.path = l.path WHERE c.format = 'parquet'
)
SELECT v.path, v.opta_match_id, v.length, v.is_valid,
  CASE WHEN v.is_valid THEN COALESCE(counts.n, 0) END AS row_count
FROM v LEFT JOIN counts ON counts.source_path = v.path
"""

FILL_FRAMES_SQL = "WITH c AS (" + CANDIDATES_SQL + "), a AS (" + AUDIT_SQL + "), s AS (" + CHOSEN_SOURCES_SQL + """),
records AS (
  SELECT DISTINCT c.opta_match_id, c.path <> s.chosen_path AS is_filled, c.format, c.has_g_prefix, f.*
  FROM tracking_frames f JOIN c ON c.path = f.source_path JOIN s ON s.opta_match_id = c.opta_match_id AND s.chosen_path IS NOT NULL
  WHERE c.path NOT IN (SELECT path FROM a WHERE NOT is_valid)
)
SELECT * EXCLUDE (format, has_g_prefix) FROM records r WHERE NOT EXISTS (
  SELECT 1 FROM records e WHERE e.opta_match_id = r.opta_match_id AND e.period = r.period AND e.frameIdx = r.frameIdx
    AND (e.is_filled, CASE e.format WHEN 'parquet' THEN 0 WHEN 'jsonl' THEN 1 ELSE 2 END, e.has_g_prefix, e.source_path)
      < (r.is_filled, CASE r.format WHEN 'parquet' THEN 0 WHEN 'jsonl' THEN 1 ELSE 2 END, r.has_g_prefix, r.source_path))
"""

SYNC_EVENTS_SQL = _over_curated("""
, keyed AS (
  SELECT *, COALESCE(player_id, CAST(opta_player_id AS VARCHAR), CAST(player_number AS VARCHAR), '__unknown_player__') AS player_key FROM curated
), near AS (
  SELECT t.tag_id, k.*, row_number() OVER (PARTITION BY t.tag_id
    ORDER BY k.player_ball_distance, abs(k.frame_id - t.frame_id), k.frame_id, k.player_key) AS place
  FROM event_tags t JOIN keyed k ON k.opta_match_id = t.opta_match_id AND k.period = t.period AND k.team = t.team
    AND k.frame_id BETWEEN t.frame_id - 2 AND t.frame_id + 2 AND k.player_ball_distance IS NOT NULL
    AND (t.opta_player_id IS NULL OR t.opta_player_id = k.opta_player_id)
), touch AS (
  SELECT n.*, (SELECT min(sqrt(power(CAST(o.player_x AS DOUBLE) - CAST(n.player_x AS DOUBLE), 2) + power(CAST(o.player_y AS DOUBLE) - CAST(n.player_y AS DOUBLE), 2)))
    FROM curated o WHERE o.opta_match_id = n.opta_match_id AND o.period = n.period AND o.frame_id = n.frame_id AND o.team <> n.team) AS nearest_opponent_m
  FROM near n WHERE place = 1
)
SELECT t.tag_id, t.opta_match_id, t.period, lower(trim(t.tag, ' ' || chr(9) || chr(10) || chr(13))) AS label, k.frame_id AS touch_frame, k.player_key, k.player_name,
  k.player_x, k.player_y, k.pitch_zone, k.player_ball_distance, k.ball_speed, k.nearest_opponent_m
FROM event_tags t LEFT JOIN touch k USING (tag_id)
""")

FRAME_QUALITY_SQL = r"""
WITH d AS (SELECT source_path, period, frameIdx, count(*) AS copies FROM (SELECT DISTINCT * FROM tracking_frames) GROUP BY ALL),
f AS (
  SELECT source_path, period, frameIdx, count(*) AS distinct_records FROM (SELECT DISTINCT * FROM tracking_frames)
  GROUP BY source_path, period, frameIdx
),
per_period AS (
  SELECT source_path, period, max(frameIdx) - min(frameIdx) + 1 - count(*) AS missing,
    count(*) FILTER (WHERE distinct_records >= 2) AS clashes, count(*) AS frames
  FROM f GROUP BY source_path, period
),
rec AS (
  SELECT source_path,
    count(*) AS records,
    sum(CASE WHEN ball.xyz IS NULL OR len(ball.xyz) < 2 THEN 1 ELSE 0 END) AS null_ball,
    sum((CASE WHEN homePlayers IS NULL OR len(homePlayers) = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN awayPlayers IS NULL OR len(awayPlayers) = 0 THEN 1 ELSE 0 END)) AS empty_sides,
    sum(COALESCE(len(list_filter(homePlayers, lambda p: p IS NULL OR p.optaId IS NULL OR NOT regexp_matches(p.optaId, '^[0-9]+$'))), 0)
      + COALESCE(len(list_filter(awayPlayers, lambda p: p IS NULL OR p.optaId IS NULL OR NOT regexp_matches(p.optaId, '^[0-9]+$'))), 0)) AS bad_player_ids,
    sum(COALESCE(len(list_filter(homePlayers, lambda p: p IS NULL OR p.xyz IS NULL OR len(p.xyz) < 2)), 0)
      + COALESCE(len(list_filter(awayPlayers, lambda p: p IS NULL OR p.xyz IS NULL OR len(p.xyz) < 2)), 0)) AS bad_positions
  FROM tracking_frames GROUP BY source_path
),
dist AS (SELECT source_path, count(*) AS distinct_records FROM (SELECT DISTINCT * FROM tracking_frames) GROUP BY source_path)
SELECT rec.source_path, rec.records, rec.records - dist.distinct_records AS repeated_records,
  p.frames AS distinct_frames, p.missing AS missing_frames, p.clashes AS repeated_frame_ids,
  rec.null_ball, rec.empty_sides, rec.bad_player_ids, rec.bad_positions
FROM rec JOIN dist USING (source_path)
JOIN (SELECT source_path, sum(frames) AS frames, sum(missing) AS missing, sum(clashes) AS clashes FROM per_period GROUP BY 1) p
USING (source_path)
"""

RUN_LOG_LISTING_SQL = """
SELECT logged_at_utc, run_id, run_mode, opta_match_id, task_scope, task, duration_seconds, duration_text, rows, status,
  source_status, file_path, source_file_path, output_file_path, batch_index, match_count, match_ids_csv, teams, save
FROM run_log ORDER BY CAST(logged_at_utc AS TIMESTAMPTZ), COALESCE(opta_match_id, -1), task
"""

TASK_DURATION_STATS_SQL = """
SELECT task, count(*) AS executions, round(avg(duration_seconds), 4) AS avg_seconds,
  round(max(duration_seconds), 4) AS max_seconds
FROM run_log GROUP BY task
"""

MATCH_DURATION_TOTALS_SQL = """
SELECT opta_match_id, round(sum(duration_seconds), 4) AS total_seconds
FROM run_log WHERE task_scope = 'match' AND task <> 'match_total' GROUP BY opta_match_id
"""

SLOWEST_TASKS_SQL = """
SELECT opta_match_id, task, duration_seconds, rows, file_path FROM run_log
WHERE opta_match_id = 2599417 ORDER BY duration_seconds DESC
"""

RUN_COMPLETION_SQL = """
WITH pm AS (
  SELECT run_id, opta_match_id, bool_or(task = 'resolve_tracking_source') AS s, bool_or(task = 'match_total') AS f
  FROM run_log WHERE opta_match_id IS NOT NULL GROUP BY run_id, opta_match_id
), pr AS (
  SELECT run_id, count(*) FILTER (WHERE s) AS started, count(*) FILTER (WHERE f) AS finished,
    count(*) FILTER (WHERE s AND NOT f) AS unfinished FROM pm GROUP BY run_id
), runs AS (
  SELECT run_id, max(run_mode) AS run_mode, min(CAST(logged_at_utc AS TIMESTAMPTZ)) AS started_at,
    max(CAST(logged_at_utc AS TIMESTAMPTZ)) AS last_logged_at, bool_or(task = 'multi_match_total') AS has_total
  FROM run_log GROUP BY run_id
)
SELECT runs.run_id, run_mode, started_at, last_logged_at, COALESCE(started, 0) AS matches_started,
  COALESCE(finished, 0) AS matches_finished,
  has_total OR (run_mode = 'single_match' AND COALESCE(unfinished, 0) = 0) AS completed
FROM runs LEFT JOIN pr USING (run_id)
"""

MATCH_PROCESSING_HISTORY_SQL = """
WITH m AS (SELECT *, CAST(logged_at_utc AS TIMESTAMPTZ) AS ts FROM run_log WHERE task_scope = 'match' AND opta_match_id IS NOT NULL),
tot AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY opta_match_id ORDER BY ts DESC, run_id DESC) AS rn
        FROM m WHERE task = 'match_total') WHERE rn = 1),
src AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY opta_match_id ORDER BY ts DESC, run_id DESC) AS rn
        FROM m WHERE task = 'resolve_tracking_source') WHERE rn = 1),
runs AS (SELECT opta_match_id, count(DISTINCT run_id) AS runs FROM m GROUP BY opta_match_id)
SELECT runs.opta_match_id, runs.runs, tot.run_id AS last_run_id, tot.rows AS last_rows, src.source_status AS last_source_status
FROM runs LEFT JOIN tot USING (opta_match_id) LEFT JOIN src USING (opta_match_id)
"""

CENTROID_DISTANCE_SQL = _over_curated("""
SELECT opta_match_id, max(fixture) AS fixture, max(match_date) AS match_date, period, frame_id,
  sqrt(power(avg(player_x) FILTER (WHERE team = 'home') - avg(player_x) FILTER (WHERE team = 'away'), 2)
     + power(avg(player_y) FILTER (WHERE team = 'home') - avg(player_y) FILTER (WHERE team = 'away'), 2)) AS centroid_distance_m
FROM curated GROUP BY opta_match_id, period, frame_id
HAVING avg(player_x) FILTER (WHERE team = 'home') IS NOT NULL AND avg(player_y) FILTER (WHERE team = 'home') IS NOT NULL
   AND avg(player_x) FILTER (WHERE team = 'away') IS NOT NULL AND avg(player_y) FILTER (WHERE team = 'away') IS NOT NULL
""")

OFF_BALL_SUPPORT_SQL = _over_curated("""
, pt AS (SELECT opta_match_id, period, frame_id, max(CASE WHEN last_touch IN ('home', 'away') THEN last_touch END) AS side
         FROM curated GROUP BY ALL)
SELECT c.opta_match_id, max(fixture) AS fixture, max(match_date) AS match_date, c.team, player_name, player_position,
  count(*) AS off_ball_frames, avg(player_speed) AS avg_off_ball_speed_mps, avg(player_ball_distance) AS avg_distance_to_ball_m,
  avg(abs(player_y - ball_y)) AS avg_lane_offset_m,
  count(*) FILTER (WHERE abs(player_y - ball_y) <= 8) AS same_lane_frames,
  count(*) FILTER (WHERE abs(player_y - ball_y) > 8 AND abs(player_y - ball_y) <= 18) AS adjacent_lane_frames
FROM curated c JOIN pt ON c.opta_match_id = pt.opta_match_id AND c.period = pt.period AND c.frame_id = pt.frame_id
WHERE c.team = pt.side AND NOT c.has_ball_possession AND c.player_name IS NOT NULL
GROUP BY c.opta_match_id, c.team, player_name, player_position
""")

PITCH_CONTROL_SQL = _over_curated("""
, frames AS (SELECT opta_match_id, period, frame_id, max(fixture) AS fixture, max(match_date) AS match_date,
    max(pitch_length) AS L, max(pitch_width) AS W FROM curated GROUP BY ALL),
grid AS (SELECT fx, fy FROM (VALUES (-0.4), (-0.2), (0.0), (0.2), (0.4)) a(fx), (VALUES (-0.3), (0.0), (0.3)) b(fy)),
pts AS (SELECT f.*, fx, fy, fx * CAST(L AS DOUBLE) / 2 AS px, fy * CAST(W AS DOUBLE) / 2 AS py FROM frames f, grid),
d AS (
  SELECT p.opta_match_id, p.period, p.frame_id, p.fx, p.fy,
    min(sqrt(power(CAST(c.player_x AS DOUBLE) - p.px, 2) + power(CAST(c.player_y AS DOUBLE) - p.py, 2))) FILTER (WHERE c.team = 'home') AS h,
    min(sqrt(power(CAST(c.player_x AS DOUBLE) - p.px, 2) + power(CAST(c.player_y AS DOUBLE) - p.py, 2))) FILTER (WHERE c.team = 'away') AS a
  FROM pts p JOIN curated c ON c.opta_match_id = p.opta_match_id AND c.period = p.period AND c.frame_id = p.frame_id
   AND c.player_x IS NOT NULL AND c.player_y IS NOT NULL
  GROUP BY ALL
)
SELECT f.opta_match_id, f.fixture, f.match_date, f.period, f.frame_id,
  COALESCE(count(*) FILTER (WHERE h < a), 0) AS home_controlled_cells,
  COALESCE(count(*) FILTER (WHERE a < h), 0) AS away_controlled_cells,
  avg(h - a) AS avg_home_advantage_m
FROM frames f LEFT JOIN d ON d.opta_match_id = f.opta_match_id AND d.period = f.period AND d.frame_id = f.frame_id
GROUP BY f.opta_match_id, f.fixture, f.match_date, f.period, f.frame_id
""")

OVERLOAD_COUNTERPRESS_SQL = _over_curated("""
, g AS (
  SELECT opta_match_id, period, frame_id, team, max(fixture) AS fixture, max(match_date) AS match_date,
    max(last_touch) AS last,
    count(*) FILTER (WHERE player_ball_distance <= 10) AS near,
    count(*) FILTER (WHERE player_ball_distance > 10 AND player_ball_distance <= 25) AS ring,
    CAST(max(player_x) - min(player_x) AS FLOAT) AS width, CAST(max(player_y) - min(player_y) AS FLOAT) AS depth,
    avg(player_speed) AS speed
  FROM curated GROUP BY opta_match_id, period, frame_id, team
)
SELECT p.opta_match_id, p.fixture, p.match_date, p.period, p.frame_id, p.team AS possession_team,
  p.near AS support_near_ball, p.ring AS support_second_ring, d.near AS counterpress_near_ball, d.ring AS defending_second_ring,
  p.near - d.near AS overload_delta_10m, p.width AS possession_team_width_m, p.depth AS possession_team_depth_m,
  d.width AS defending_team_width_m, d.depth AS defending_team_depth_m,
  p.speed AS possession_avg_speed_mps, d.speed AS defending_avg_speed_mps
FROM g p JOIN g d ON p.opta_match_id = d.opta_match_id AND p.period = d.period AND p.frame_id = d.frame_id AND p.team <> d.team
WHERE p.team = p.last
""")

NEAREST_PLAYER_SQL = _over_curated(f"""
SELECT opta_match_id, period, frame_id, team, player_key, player_name, distance_m FROM (
  SELECT *, {PLAYER_KEY_SQL} AS player_key, player_ball_distance AS distance_m,
    row_number() OVER (PARTITION BY opta_match_id, period, frame_id
                       ORDER BY player_ball_distance, team NULLS LAST, player_number NULLS LAST, player_id NULLS LAST) AS rn
  FROM curated WHERE player_ball_distance IS NOT NULL
) WHERE rn = 1
""")

PHYSICAL_REPORT_SQL = _over_curated(f"""
SELECT opta_match_id, team, {PLAYER_KEY_SQL} AS player_key, player_speed_band, count(*) AS frames,
  sum(CAST(player_speed AS DOUBLE) * 0.04) AS distance_m
FROM curated GROUP BY ALL
""")

ZONE_TIME_BY_PLAYER_SQL = _over_curated(f"""
SELECT opta_match_id, team, {PLAYER_KEY_SQL} AS player_key, pitch_zone, count(*) AS frames, CAST(count(*) * 0.04 AS DOUBLE) AS seconds
FROM curated GROUP BY ALL
""")

POSSESSION_SHARE_BY_BUCKET_SQL = _over_curated("""
, f AS (SELECT opta_match_id, period, frame_id, max(frame_bucket) AS frame_bucket, bool_or(live) AS live,
          max(CASE WHEN last_touch IN ('home', 'away') THEN last_touch END) AS side FROM curated GROUP BY ALL)
SELECT opta_match_id, period, frame_bucket, count(*) FILTER (WHERE live) AS live_frames,
  count(*) FILTER (WHERE live AND side = 'home') AS home_frames, count(*) FILTER (WHERE live AND side = 'away') AS away_frames,
  CASE WHEN count(*) FILTER (WHERE live AND side IN ('home', 'away')) > 0
       THEN count(*) FILTER (WHERE live AND side = 'home') / count(*) FILTER (WHERE live AND side IN ('home', 'away')) END AS home_share
FROM f GROUP BY opta_match_id, period, frame_bucket
""")

POSSESSION_SPELLS_SQL = _over_curated(f"""
, p AS (SELECT opta_match_id, period, team, {PLAYER_KEY_SQL} AS player_key, frame_id FROM curated WHERE has_ball_possession),
g AS (SELECT *, frame_id - row_number() OVER (PARTITION BY opta_match_id, period, team, player_key ORDER BY frame_id) AS grp FROM p)
SELECT opta_match_id, period, team, player_key, min(frame_id) AS start_frame, max(frame_id) AS end_frame, count(*) AS frames
FROM g GROUP BY opta_match_id, period, team, player_key, grp
""")

MATCH_SUMMARY_SQL = _over_curated(f"""
, p AS (SELECT opta_match_id, period, team, {PLAYER_KEY_SQL} AS player_key, frame_id FROM curated WHERE has_ball_possession),
g AS (SELECT *, frame_id - row_number() OVER (PARTITION BY opta_match_id, period, team, player_key ORDER BY frame_id) AS grp FROM p),
spells AS (SELECT opta_match_id, count(DISTINCT (period, team, player_key, grp)) AS spells FROM g GROUP BY 1)
SELECT c.opta_match_id, max(fixture) AS fixture, max(match_date) AS match_date,
  count(DISTINCT (period, frame_id)) AS frames, count(*) AS player_rows, count(DISTINCT opta_player_id) AS players,
  COALESCE(max(s.spells), 0) AS spells,
  count(*) FILTER (WHERE event_type = 'pass') AS passes, count(*) FILTER (WHERE event_type = 'shot') AS shots
FROM curated c LEFT JOIN spells s USING (opta_match_id) GROUP BY c.opta_match_id
""")

EVENT_COUNTS_BY_PLAYER_SQL = _over_curated(f"""
SELECT opta_match_id, team, {PLAYER_KEY_SQL} AS player_key, event_type, max(player_name) AS player_name, count(*) AS events
FROM curated WHERE event_type IS NOT NULL GROUP BY opta_match_id, team, player_key, event_type
""")

PRESSURE_ON_CARRIER_SQL = _over_curated(f"""
, placed AS (SELECT * FROM curated WHERE player_x IS NOT NULL AND player_y IS NOT NULL),
car AS (SELECT row_number() OVER () AS cid, * FROM placed WHERE has_ball_possession)
SELECT any_value(car.opta_match_id) AS opta_match_id, any_value(car.period) AS period, any_value(car.team) AS team,
  any_value({PLAYER_KEY_SQL.replace('player_id', 'car.player_id').replace('opta_car.player_id', 'car.opta_player_id').replace('player_number', 'car.player_number')}) AS player_key,
  any_value(car.frame_id) AS frame_id,
  min(sqrt(power(CAST(o.player_x AS DOUBLE) - CAST(car.player_x AS DOUBLE), 2) + power(CAST(o.player_y AS DOUBLE) - CAST(car.player_y AS DOUBLE), 2))) AS nearest_opponent_m,
  count(o.player_x) FILTER (WHERE sqrt(power(CAST(o.player_x AS DOUBLE) - CAST(car.player_x AS DOUBLE), 2) + power(CAST(o.player_y AS DOUBLE) - CAST(car.player_y AS DOUBLE), 2)) <= 5) AS opponents_within_5m
FROM car LEFT JOIN placed o ON o.opta_match_id = car.opta_match_id AND o.period = car.period AND o.frame_id = car.frame_id AND o.team <> car.team
GROUP BY car.cid
""")

_FOCUS_SQL = r"""COALESCE(CASE
    WHEN focus_value IS NULL THEN false
    WHEN focus_field = 'opta_player_id' THEN opta_player_id = TRY_CAST(regexp_replace(regexp_replace(focus_value, '^\s+', ''), '\s+$', '') AS BIGINT)
    WHEN focus_field = 'player_id' THEN player_id = focus_value
    WHEN focus_field = 'player_name' THEN lower(regexp_replace(regexp_replace(player_name, '^\s+', ''), '\s+$', ''))
                                        = lower(regexp_replace(regexp_replace(focus_value, '^\s+', ''), '\s+$', ''))
    ELSE false END, false)"""

_SLICED_CTE = r"""
WITH curated AS (""" + CURATED_SQL + r"""),
sliced0 AS (
  SELECT r.request_id, r.frame_step, r.focus_field, r.focus_value, c.*
  FROM curated c JOIN clip_requests r ON c.opta_match_id = r.opta_match_id AND c.period = r.period
  WHERE (CASE WHEN r.clock_start IS NOT NULL OR r.clock_end IS NOT NULL
              THEN COALESCE((r.clock_start IS NULL OR c.game_clock >= r.clock_start)
                            AND (r.clock_end IS NULL OR c.game_clock <= r.clock_end), false)
              ELSE c.frame_id >= COALESCE(r.frame_start, 0)
               AND c.frame_id <= COALESCE(r.frame_end, COALESCE(r.frame_start, 0) + r.max_frames * r.frame_step - 1) END)
    AND (NOT r.only_live OR COALESCE(c.live, false))
),
sliced AS (
  SELECT * FROM (SELECT *, dense_rank() OVER (PARTITION BY request_id ORDER BY frame_id) AS dr FROM sliced0)
  WHERE (dr - 1) % greatest(frame_step, 1) = 0
),
clip AS (
  SELECT *, COALESCE(player_id, CAST(opta_player_id AS VARCHAR), CAST(player_number AS VARCHAR), '__unknown_player__') AS player_key,
    """ + _FOCUS_SQL + r""" AS is_focus
  FROM sliced
)
"""

CLIP_ROWS_SQL = _SLICED_CTE + """
SELECT request_id, opta_match_id, period, frame_id, team, player_key, is_focus FROM clip
"""

CLIP_SUMMARY_SQL = _SLICED_CTE + """
, g AS (
  SELECT request_id, count(DISTINCT frame_id) AS frames,
    (list(pitch_length ORDER BY frame_id, team NULLS FIRST, player_number NULLS FIRST, player_id NULLS FIRST)
       FILTER (WHERE pitch_length IS NOT NULL))[1] AS pl,
    (list(pitch_width ORDER BY frame_id, team NULLS FIRST, player_number NULLS FIRST, player_id NULLS FIRST)
       FILTER (WHERE pitch_width IS NOT NULL))[1] AS pw,
    list_sort(list_distinct(list(pitch_zone) FILTER (WHERE pitch_zone IS NOT NULL))) AS zones,
    list_sort(list_distinct(list(player_name) FILTER (WHERE player_name IS NOT NULL))) AS players
  FROM clip GROUP BY request_id
)
SELECT r.request_id, COALESCE(g.frames, 0) AS frames, CAST(COALESCE(g.pl, 105) AS FLOAT) AS pitch_length,
  CAST(COALESCE(g.pw, 68) AS FLOAT) AS pitch_width, COALESCE(g.zones, []) AS zones, COALESCE(g.players, []) AS players
FROM clip_requests r LEFT JOIN g USING (request_id)
"""

_REFERENCE_RANKED = """(
  SELECT *, COALESCE(player_name, player_id, CAST(opta_player_id AS VARCHAR)) AS label,
    player_ball_distance AS distance_to_ball,
    row_number() OVER (PARTITION BY request_id, frame_id ORDER BY is_focus DESC,
      CASE WHEN is_focus THEN 0 ELSE player_ball_distance END,
      team NULLS FIRST, player_number NULLS FIRST, player_id NULLS FIRST) AS rn
  FROM clip WHERE is_focus OR player_ball_distance IS NOT NULL
)"""

REFERENCE_PLAYER_SQL = _SLICED_CTE + """
SELECT request_id, frame_id, team, player_key, label, distance_to_ball, has_ball_possession, is_focus
FROM """ + _REFERENCE_RANKED + """ WHERE rn = 1
"""

_SNAPSHOT_ORDER = ("team NULLS FIRST, player_number NULLS FIRST, player_id NULLS FIRST, player_key NULLS FIRST, "
                   "player_x NULLS FIRST, player_y NULLS FIRST, has_ball_possession NULLS FIRST, event_type NULLS FIRST")

FRAME_SNAPSHOTS_SQL = _SLICED_CTE + f"""
, h AS (
  SELECT request_id, frame_id,
    (list({{'gc': game_clock, 'wc': wall_clock, 'live': live, 'lt': last_touch, 'bx': ball_x, 'by': ball_y,
            'bz': ball_z, 'bs': ball_speed}} ORDER BY {_SNAPSHOT_ORDER}))[1] AS hd,
    list({{'player_key': player_key, 'number': player_number, 'x': COALESCE(player_x, CAST(0 AS FLOAT)),
           'y': COALESCE(player_y, CAST(0 AS FLOAT)), 'has_ball_possession': COALESCE(has_ball_possession, false),
           'event_type': event_type}} ORDER BY {_SNAPSHOT_ORDER}) FILTER (WHERE team = 'home') AS home,
    list({{'player_key': player_key, 'number': player_number, 'x': COALESCE(player_x, CAST(0 AS FLOAT)),
           'y': COALESCE(player_y, CAST(0 AS FLOAT)), 'has_ball_possession': COALESCE(has_ball_possession, false),
           'event_type': event_type}} ORDER BY {_SNAPSHOT_ORDER}) FILTER (WHERE team = 'away') AS away
  FROM clip GROUP BY request_id, frame_id
)
SELECT request_id, frame_id, hd.gc AS game_clock,
  CASE WHEN hd.gc IS NULL THEN 'n/a' ELSE printf('%02d:%05.2f', CAST(floor(greatest(CAST(hd.gc AS DOUBLE), 0) / 60) AS BIGINT),
       greatest(CAST(hd.gc AS DOUBLE), 0) - floor(greatest(CAST(hd.gc AS DOUBLE), 0) / 60) * 60) END AS clock_label,
  hd.wc AS wall_clock, hd.live AS live, hd.lt AS last_touch, hd.bx AS ball_x, hd.by AS ball_y, hd.bz AS ball_z,
  hd.bs AS ball_speed, COALESCE(home, []) AS home, COALESCE(away, []) AS away
FROM h
"""

PLAYBACK_TIMELINE_SQL = "WITH RECURSIVE snaps AS (" + FRAME_SNAPSHOTS_SQL + """),
ordered AS (SELECT request_id, frame_id, game_clock, wall_clock,
                   row_number() OVER (PARTITION BY request_id ORDER BY frame_id) - 1 AS idx FROM snaps),
src AS (SELECT request_id, bool_and(game_clock IS NOT NULL) AS gc_ok, bool_and(wall_clock IS NOT NULL) AS wc_ok
        FROM ordered GROUP BY request_id),
vals AS (SELECT o.request_id, o.frame_id, o.idx, gc_ok OR wc_ok AS adjust,
           CASE WHEN gc_ok THEN CAST(o.game_clock AS DOUBLE) WHEN wc_ok THEN CAST(o.wall_clock AS DOUBLE) / CAST(1000 AS DOUBLE)
                ELSE CAST(o.idx AS DOUBLE) / CAST(25 AS DOUBLE) END AS v
         FROM ordered o JOIN src USING (request_id)),
rel AS (SELECT vals.*, CASE WHEN adjust THEN greatest(v - f.v0, CAST(0 AS DOUBLE)) ELSE v END AS r
        FROM vals JOIN (SELECT request_id, v AS v0 FROM vals WHERE idx = 0) f USING (request_id)),
walk AS (
  SELECT request_id, idx, frame_id, r AS t FROM rel WHERE idx = 0
  UNION ALL
  SELECT rel.request_id, rel.idx, rel.frame_id,
    CASE WHEN rel.adjust AND rel.r <= walk.t THEN walk.t + CAST(1 AS DOUBLE) / CAST(25 AS DOUBLE) ELSE rel.r END
  FROM walk JOIN rel ON rel.request_id = walk.request_id AND rel.idx = walk.idx + 1
)
SELECT request_id, frame_id, t AS time_s FROM walk
"""

# Last eight snapshots of the ball (known x and y only) and last eight positions of the followed
# player, both oldest first, by self-joins on the running snapshot index.
POSITION_TRAILS_SQL = "WITH snaps AS (" + FRAME_SNAPSHOTS_SQL + "), ref AS (" + _SLICED_CTE + """
  SELECT request_id, frame_id, player_key, COALESCE(player_x, CAST(0 AS FLOAT)) AS x,
         COALESCE(player_y, CAST(0 AS FLOAT)) AS y
  FROM """ + _REFERENCE_RANKED + """ WHERE rn = 1),
ball AS (SELECT request_id, frame_id, ball_x, ball_y,
                row_number() OVER (PARTITION BY request_id ORDER BY frame_id) AS i FROM snaps),
ball_trail AS (
  SELECT a.request_id, a.frame_id,
    list({'x': b.ball_x, 'y': b.ball_y} ORDER BY b.i) FILTER (WHERE b.ball_x IS NOT NULL AND b.ball_y IS NOT NULL) AS trail
  FROM ball a JOIN ball b ON b.request_id = a.request_id AND b.i BETWEEN a.i - 7 AND a.i
  GROUP BY a.request_id, a.frame_id
),
refi AS (SELECT *, row_number() OVER (PARTITION BY request_id, player_key ORDER BY frame_id) AS i FROM ref),
ref_trail AS (
  SELECT a.request_id, a.frame_id, list({'x': b.x, 'y': b.y} ORDER BY b.i) AS trail
  FROM refi a JOIN refi b ON b.request_id = a.request_id AND b.player_key = a.player_key AND b.i BETWEEN a.i - 7 AND a.i
  GROUP BY a.request_id, a.frame_id
)
SELECT t.request_id, t.frame_id, COALESCE(t.trail, []) AS ball_trail, COALESCE(r.trail, []) AS reference_trail
FROM ball_trail t LEFT JOIN ref_trail r USING (request_id, frame_id)
"""

# Ticks k / 50 up to the last playback time; each tick uses the first snapshot pair whose later
# time is not before it (or holds the last snapshot), and players match the next snapshot's same
# side by key, its last entry winning.
RESAMPLE_POSITIONS_SQL = "WITH snaps AS (" + FRAME_SNAPSHOTS_SQL + "), tl AS (" + PLAYBACK_TIMELINE_SQL + """),
s AS (
  SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY frame_id) - 1 AS i, time_s,
    CAST(ball_x AS DOUBLE) AS bx, CAST(ball_y AS DOUBLE) AS by, home, away
  FROM snaps JOIN tl USING (request_id, frame_id)
),
lastp AS (SELECT request_id, max(i) AS n, max(time_s) AS tmax FROM s GROUP BY request_id),
ticks AS (SELECT request_id, n, unnest(range(CAST(floor(50 * tmax) AS BIGINT) + 1)) AS k FROM lastp),
pairs AS (SELECT a.request_id, a.i, a.time_s AS ta, b.time_s AS tb
          FROM s a JOIN s b ON b.request_id = a.request_id AND b.i = a.i + 1),
choice AS (
  SELECT t.request_id, t.k, CAST(t.k AS DOUBLE) / 50 AS t, any_value(t.n) AS n, min(p.i) AS i
  FROM ticks t LEFT JOIN pairs p ON p.request_id = t.request_id AND CAST(t.k AS DOUBLE) / 50 <= p.tb
  GROUP BY t.request_id, t.k
),
sel AS (
  SELECT c.request_id, c.k, c.t, COALESCE(c.i, c.n) AS ai, CASE WHEN c.i IS NULL THEN c.n ELSE c.i + 1 END AS bi,
    CASE WHEN c.i IS NULL THEN CAST(0 AS DOUBLE)
         ELSE greatest(CAST(0 AS DOUBLE), least(CAST(1 AS DOUBLE), (c.t - p.ta) / greatest(p.tb - p.ta, 0.0001))) END AS alpha
  FROM choice c LEFT JOIN pairs p ON p.request_id = c.request_id AND p.i = c.i
),
side AS (
  SELECT request_id, i, 'home' AS team, unnest(home) AS p, unnest(range(len(home))) AS pos FROM s
  UNION ALL
  SELECT request_id, i, 'away' AS team, unnest(away) AS p, unnest(range(len(away))) AS pos FROM s
),
nxt AS (
  SELECT request_id, i, team, p.player_key AS player_key, CAST(p.x AS DOUBLE) AS x, CAST(p.y AS DOUBLE) AS y FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, i, team, p.player_key ORDER BY pos DESC) AS rn FROM side
  ) WHERE rn = 1
),
moved AS (
  SELECT sel.request_id, sel.k, sel.t, a.team, a.p.player_key AS player_key,
    CASE WHEN b.player_key IS NULL THEN CAST(a.p.x AS DOUBLE) ELSE CAST(a.p.x AS DOUBLE) + sel.alpha * (b.x - CAST(a.p.x AS DOUBLE)) END AS x,
    CASE WHEN b.player_key IS NULL THEN CAST(a.p.y AS DOUBLE) ELSE CAST(a.p.y AS DOUBLE) + sel.alpha * (b.y - CAST(a.p.y AS DOUBLE)) END AS y,
    sa.bx + sel.alpha * (COALESCE(sb.bx, sa.bx) - sa.bx) AS ball_x,
    sa.by + sel.alpha * (COALESCE(sb.by, sa.by) - sa.by) AS ball_y
  FROM sel
  JOIN s sa ON sa.request_id = sel.request_id AND sa.i = sel.ai
  JOIN s sb ON sb.request_id = sel.request_id AND sb.i = sel.bi
  JOIN side a ON a.request_id = sel.request_id AND a.i = sel.ai
  LEFT JOIN nxt b ON b.request_id = sel.request_id AND b.i = sel.bi AND b.team = a.team AND b.player_key = a.p.player_key
)
SELECT request_id, CAST(k AS INT) AS tick, t AS time_s, team, player_key, x, y, ball_x, ball_y,
  sqrt(power(x - ball_x, 2) + power(y - ball_y, 2)) AS distance_to_ball
FROM moved
"""

FLATTEN_PLAYERS_SQL = "WITH flat AS (" + FLAT_SQL + r""")
SELECT opta_match_id, team, period, frame_id, CAST(g_clock AS FLOAT) AS game_clock, wall_clock, live, last_touch,
  opta_player_id, player_id, CAST(p_number AS SMALLINT) AS player_number, CAST(px AS FLOAT) AS player_x,
  CAST(py AS FLOAT) AS player_y, CAST(pz AS FLOAT) AS player_z, CAST(pspeed AS FLOAT) AS player_speed,
  CAST(bx AS FLOAT) AS ball_x, CAST(by_ AS FLOAT) AS ball_y, CAST(bz AS FLOAT) AS ball_z, CAST(bspeed AS FLOAT) AS ball_speed
FROM flat
"""

PITCH_ZONES_SQL = _over_curated("""
SELECT opta_match_id, team, period, frame_id, opta_player_id, player_id, pitch_zone, ball_zone FROM curated
""")

CURATE_ONE_MATCH_SQL = _over_curated("""
SELECT * FROM curated WHERE opta_match_id = 2599417
ORDER BY opta_match_id, period, team, frame_bucket, pitch_zone, ball_zone, frame_id, player_id NULLS FIRST
""")

CURATE_ONE_SIDE_SQL = _over_curated("""
SELECT * FROM curated WHERE team = 'home'
""")

CURATE_SELECTED_MATCHES_SQL = _over_curated("""
, lowest AS (SELECT DISTINCT opta_match_id FROM (""" + CANDIDATES_SQL + """) ORDER BY opta_match_id LIMIT 2)
SELECT * FROM curated WHERE opta_match_id IN (SELECT opta_match_id FROM lowest)
""")

ZONE_RECTANGLES_SQL = r"""
WITH dims AS (""" + MATCH_DIMENSION_SQL + r"""), chosen AS (""" + CHOSEN_SOURCES_SQL + r"""),
pitches AS (
  SELECT opta_match_id, pitch_length AS L, pitch_width AS W FROM dims
  UNION ALL
  SELECT opta_match_id, CAST(105 AS FLOAT), CAST(68 AS FLOAT) FROM chosen
  WHERE chosen_path IS NOT NULL AND opta_match_id NOT IN (SELECT opta_match_id FROM dims)
),
cuts AS (
  SELECT opta_match_id, -CAST(L AS DOUBLE) / 2 AS xmin, CAST(L AS DOUBLE) / 2 AS xmax,
    -CAST(W AS DOUBLE) / 2 AS ymin, CAST(W AS DOUBLE) / 2 AS ymax,
    CAST(CAST(-L / 2 + CAST(16.5 AS FLOAT) AS FLOAT) AS DOUBLE) AS x1, CAST(CAST(-L / 2 + CAST(35 AS FLOAT) AS FLOAT) AS DOUBLE) AS x2,
    CAST(CAST(L / 2 - CAST(35 AS FLOAT) AS FLOAT) AS DOUBLE) AS x3, CAST(CAST(L / 2 - CAST(16.5 AS FLOAT) AS FLOAT) AS DOUBLE) AS x4,
    CAST(CAST(-W / 2 + CAST(13.84 AS FLOAT) AS FLOAT) AS DOUBLE) AS y1, CAST(CAST(-W / CAST(6 AS FLOAT) AS FLOAT) AS DOUBLE) AS y2,
    CAST(CAST(W / CAST(6 AS FLOAT) AS FLOAT) AS DOUBLE) AS y3, CAST(CAST(W / 2 - CAST(13.84 AS FLOAT) AS FLOAT) AS DOUBLE) AS y4
  FROM pitches
)
SELECT opta_match_id, zone, x0, x1, y0, y1 FROM (
  SELECT opta_match_id, 'def_box_left' AS zone, xmin AS x0, x1 AS x1, ymin AS y0, y1 AS y1 FROM cuts
  UNION ALL SELECT opta_match_id, 'def_box_center', xmin, x1, y1, y4 FROM cuts
  UNION ALL SELECT opta_match_id, 'def_box_right', xmin, x1, y4, ymax FROM cuts
  UNION ALL SELECT opta_match_id, 'def_wide_left', x1, x2, ymin, y2 FROM cuts
  UNION ALL SELECT opta_match_id, 'def_center', x1, x2, y2, y3 FROM cuts
  UNION ALL SELECT opta_match_id, 'def_wide_right', x1, x2, y3, ymax FROM cuts
  UNION ALL SELECT opta_match_id, 'mid_wide_left', x2, x3, ymin, y1 FROM cuts
  UNION ALL SELECT opta_match_id, 'mid_halfspace_left', x2, x3, y1, y2 FROM cuts
  UNION ALL SELECT opta_match_id, 'mid_center', x2, x3, y2, y3 FROM cuts
  UNION ALL SELECT opta_match_id, 'mid_halfspace_right', x2, x3, y3, y4 FROM cuts
  UNION ALL SELECT opta_match_id, 'mid_wide_right', x2, x3, y4, ymax FROM cuts
  UNION ALL SELECT opta_match_id, 'att_wide_left', x3, x4, ymin, y1 FROM cuts
  UNION ALL SELECT opta_match_id, 'att_halfspace_left', x3, x4, y1, y2 FROM cuts
  UNION ALL SELECT opta_match_id, 'att_halfspace_center', x3, x4, y2, y3 FROM cuts
  UNION ALL SELECT opta_match_id, 'att_halfspace_right', x3, x4, y3, y4 FROM cuts
  UNION ALL SELECT opta_match_id, 'att_wide_right', x3, x4, y4, ymax FROM cuts
  UNION ALL SELECT opta_match_id, 'att_box_left', x4, xmax, ymin, y1 FROM cuts
  UNION ALL SELECT opta_match_id, 'att_box_center', x4, xmax, y1, y4 FROM cuts
  UNION ALL SELECT opta_match_id, 'att_box_right', x4, xmax, y4, ymax FROM cuts
)
"""

FRAME_EVENTS_SQL = _over_curated(f"""
SELECT opta_match_id, period, frame_id, CAST(count(*) AS INT) AS event_count,
  list({{'team': team, 'player_key': {PLAYER_KEY_SQL}, 'event_type': event_type}}
       ORDER BY team NULLS FIRST, {PLAYER_KEY_SQL} NULLS FIRST, event_type NULLS FIRST) AS events
FROM curated WHERE event_type IS NOT NULL GROUP BY opta_match_id, period, frame_id
""")

TOP_SUPPORT_PLAYERS_SQL = "WITH support AS (" + PLAYER_SUPPORT_SQL + """)
SELECT * FROM support ORDER BY match_date NULLS LAST, fixture NULLS LAST, avg_distance_to_ball_m NULLS LAST,
  opta_match_id NULLS LAST, player_name NULLS LAST, player_position NULLS LAST LIMIT 200
"""

POSSESSION_TRANSITIONS_SQL = _over_curated(f"""
, t AS (SELECT opta_match_id, period, team, {PLAYER_KEY_SQL} AS player_key, frame_id,
          COALESCE(has_ball_possession, false) AS flag FROM curated),
l AS (SELECT *, lag(flag) OVER (PARTITION BY opta_match_id, period, team, player_key ORDER BY frame_id, flag) AS prev FROM t)
SELECT opta_match_id, period, team, player_key, frame_id, flag AS has_ball_possession FROM l
WHERE prev IS NULL OR prev <> flag
""")

PERSISTED_SHIPPED_RULE_SQL = _over_curated(f"""
, t AS (SELECT opta_match_id, period, team, {PLAYER_KEY_SQL} AS pkey, frame_id, player_ball_distance AS d,
          ball_speed AS s FROM curated),
counted AS (SELECT *, count(*) OVER (PARTITION BY opta_match_id, period, team, pkey, frame_id) AS n FROM t),
clean AS (SELECT *, frame_id - row_number() OVER (PARTITION BY opta_match_id, period, team, pkey ORDER BY frame_id) AS seg
          FROM counted WHERE n = 1),
look AS (
  SELECT a.opta_match_id, a.period, a.team, a.pkey, a.seg, a.frame_id,
    min(CASE WHEN b.d >= CAST(1.5 AS FLOAT) AND b.s >= CAST(5.2 AS FLOAT) THEN b.frame_id END) AS rel,
    min(CASE WHEN b.d >= CAST(0.8 AS FLOAT) AND b.d <= CAST(0.85 AS FLOAT) THEN b.frame_id END) AS band
  FROM clean a JOIN clean b ON a.opta_match_id = b.opta_match_id AND a.period = b.period AND a.team = b.team
    AND a.pkey = b.pkey AND a.seg = b.seg AND b.frame_id > a.frame_id AND b.frame_id <= a.frame_id + 8
  WHERE a.d >= CAST(0.8 AS FLOAT) AND a.d <= CAST(0.85 AS FLOAT)
  GROUP BY ALL
),
starts AS (SELECT * FROM look WHERE rel IS NOT NULL AND (band IS NULL OR band >= rel))
SELECT DISTINCT c.opta_match_id, c.period, c.team, c.pkey AS player_key, c.frame_id, 'pass/shot/clearance' AS event_type
FROM clean c JOIN starts s ON c.opta_match_id = s.opta_match_id AND c.period = s.period AND c.team = s.team
  AND c.pkey = s.pkey AND c.seg = s.seg AND c.frame_id >= s.frame_id AND c.frame_id <= s.frame_id + 4
""")

EVENT_DETECTION_ACCURACY_SQL = "WITH ev AS (" + EVENT_LOG_SQL + """),
tags AS (SELECT DISTINCT opta_match_id, CAST(period AS TINYINT) AS period, CAST(frame_id AS INT) AS frame_id, team,
           opta_player_id, lower(trim(tag)) AS label FROM event_tags
         WHERE opta_match_id IN (SELECT DISTINCT opta_match_id FROM ev UNION SELECT DISTINCT opta_match_id FROM (""" + CURATED_SQL + """))),
d AS (SELECT e.*, EXISTS (SELECT 1 FROM tags t WHERE t.label = e.event_type AND t.opta_match_id = e.opta_match_id
        AND t.period = e.period AND t.team = e.team AND abs(t.frame_id - e.frame_id) <= 2) AS m FROM ev e),
tg AS (SELECT t.*, EXISTS (SELECT 1 FROM ev e WHERE t.label = e.event_type AND t.opta_match_id = e.opta_match_id
        AND t.period = e.period AND t.team = e.team AND abs(t.frame_id - e.frame_id) <= 2) AS m FROM tags t),
ds AS (SELECT event_type AS label, count(*) AS detected, count(*) FILTER (WHERE m) AS md FROM d GROUP BY 1),
ts AS (SELECT label, count(*) AS tagged, count(*) FILTER (WHERE m) AS mt FROM tg GROUP BY 1)
SELECT COALESCE(ds.label, ts.label) AS label, COALESCE(detected, 0) AS detected, COALESCE(tagged, 0) AS tagged,
  COALESCE(md, 0) AS matched_detected, COALESCE(mt, 0) AS matched_tags,
  CASE WHEN COALESCE(detected, 0) > 0 THEN md / detected END AS precision,
  CASE WHEN COALESCE(tagged, 0) > 0 THEN mt / tagged END AS recall
FROM ds FULL OUTER JOIN ts ON ds.label = ts.label
"""

PLAN_BATCHES_SQL = "WITH RECURSIVE chosen AS (" + CHOSEN_SOURCES_SQL + """),
sized AS (SELECT c.opta_match_id, l.length, row_number() OVER (ORDER BY c.opta_match_id) AS idx
          FROM chosen c JOIN landing_files l ON l.path = c.chosen_path WHERE c.chosen_path IS NOT NULL),
walk AS (
  SELECT idx, opta_match_id, length, 1 AS batch_index, length AS used FROM sized WHERE idx = 1
  UNION ALL
  SELECT s.idx, s.opta_match_id, s.length,
    CASE WHEN w.used + s.length > 300000000 THEN w.batch_index + 1 ELSE w.batch_index END,
    CASE WHEN w.used + s.length > 300000000 THEN s.length ELSE w.used + s.length END
  FROM walk w JOIN sized s ON s.idx = w.idx + 1
)
SELECT opta_match_id, CAST(batch_index AS INT) AS batch_index, length / 1000000.0 AS size_mb FROM walk
"""



def all_oracles() -> dict[str, str]:
    """Query name to reference SQL."""
    out = {
        "curate_frames": CURATED_SQL,
        "curate_frames_minimal": CURATE_FRAMES_MINIMAL_SQL,
        "dataset_coverage": DATASET_COVERAGE_SQL,
        "nearest_distance_by_team": NEAREST_DISTANCE_BY_TEAM_SQL,
        "team_shape": TEAM_SHAPE_SQL,
        "possession_team": POSSESSION_TEAM_SQL,
        "player_support": PLAYER_SUPPORT_SQL,
        "ball_zone_occupancy": BALL_ZONE_OCCUPANCY_SQL,
        "event_log": EVENT_LOG_SQL,
        "centroid_distance": CENTROID_DISTANCE_SQL,
        "off_ball_support": OFF_BALL_SUPPORT_SQL,
        "pitch_control": PITCH_CONTROL_SQL,
        "overload_counterpress": OVERLOAD_COUNTERPRESS_SQL,
        "nearest_player": NEAREST_PLAYER_SQL,
        "physical_report": PHYSICAL_REPORT_SQL,
        "zone_time_by_player": ZONE_TIME_BY_PLAYER_SQL,
        "possession_share_by_bucket": POSSESSION_SHARE_BY_BUCKET_SQL,
        "possession_spells": POSSESSION_SPELLS_SQL,
        "match_summary": MATCH_SUMMARY_SQL,
        "event_counts_by_player": EVENT_COUNTS_BY_PLAYER_SQL,
        "pressure_on_carrier": PRESSURE_ON_CARRIER_SQL,
        "run_log_listing": RUN_LOG_LISTING_SQL,
        "task_duration_stats": TASK_DURATION_STATS_SQL,
        "run_log_stream_stats": TASK_DURATION_STATS_SQL,
        "match_duration_totals": MATCH_DURATION_TOTALS_SQL,
        "slowest_tasks": SLOWEST_TASKS_SQL,
        "run_completion": RUN_COMPLETION_SQL,
        "match_processing_history": MATCH_PROCESSING_HISTORY_SQL,
        "flatten_players": FLATTEN_PLAYERS_SQL,
        "pitch_zones": PITCH_ZONES_SQL,
        "curate_one_match": CURATE_ONE_MATCH_SQL,
        "curate_one_side": CURATE_ONE_SIDE_SQL,
        "curate_selected_matches": CURATE_SELECTED_MATCHES_SQL,
        "frame_events": FRAME_EVENTS_SQL,
        "top_support_players": TOP_SUPPORT_PLAYERS_SQL,
        "possession_transitions": POSSESSION_TRANSITIONS_SQL,
        "persisted_events_shipped_rule": PERSISTED_SHIPPED_RULE_SQL,
        "event_detection_accuracy": EVENT_DETECTION_ACCURACY_SQL,
        "sync_event_feed": SYNC_EVENTS_SQL,
    }
    return out
