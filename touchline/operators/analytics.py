"""Spatial and physical analyses over the curated fact table.

Every grouping includes ``opta_match_id``, so matches that share a fixture label (or have
none) never merge. Frame-level results group by (match, period, frame), which spreads
even a very long feed evenly over tasks; per-frame results are combined by a second
aggregation rather than a self-join wherever the semantics allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.features import planar_distance
from touchline.functions.ids import player_key

FRAME = ("opta_match_id", "period", "frame_id")


def _label_cols() -> list[Column]:
    return [F.max("fixture").alias("fixture"), F.max("match_date").alias("match_date")]


def dataset_coverage(t: DataFrame) -> DataFrame:
    """Row count and lowest and highest match id."""
    return t.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("opta_match_id").alias("min_match"),
        F.max("opta_match_id").alias("max_match"),
    )


def nearest_distance_by_team(t: DataFrame) -> DataFrame:
    """Least ball distance over each team's rows of each frame."""
    return t.groupBy("opta_match_id", "team", "period", "frame_id").agg(
        *_label_cols(), F.min("player_ball_distance").alias("nearest_player_to_ball_m")
    ).select("opta_match_id", "fixture", "match_date", "team", "period", "frame_id", "nearest_player_to_ball_m")


def team_shape(t: DataFrame) -> DataFrame:
    """Per team, period and frame bucket: x range (width), y range (depth) and centroid."""
    return t.groupBy("opta_match_id", "team", "period", "frame_bucket").agg(
        *_label_cols(),
        (F.max("player_x") - F.min("player_x")).cast("float").alias("team_width_m"),
        (F.max("player_y") - F.min("player_y")).cast("float").alias("team_depth_m"),
        F.avg("player_x").alias("team_centroid_x_m"),
        F.avg("player_y").alias("team_centroid_y_m"),
    ).select("opta_match_id", "fixture", "match_date", "team", "period", "frame_bucket",
             "team_width_m", "team_depth_m", "team_centroid_x_m", "team_centroid_y_m")


def centroid_distance(t: DataFrame) -> DataFrame:
    """Distance between the home and away centroids of every frame that has both."""
    home = F.col("team") == "home"
    away = F.col("team") == "away"
    g = t.groupBy(*FRAME).agg(
        *_label_cols(),
        F.avg(F.when(home, F.col("player_x"))).alias("hx"),
        F.avg(F.when(home, F.col("player_y"))).alias("hy"),
        F.avg(F.when(away, F.col("player_x"))).alias("ax"),
        F.avg(F.when(away, F.col("player_y"))).alias("ay"),
    )
    return g.where(
        F.col("hx").isNotNull() & F.col("hy").isNotNull() & F.col("ax").isNotNull() & F.col("ay").isNotNull()
    ).select("opta_match_id", "fixture", "match_date", "period", "frame_id",
             planar_distance(F.col("hx"), F.col("hy"), F.col("ax"), F.col("ay")).alias("centroid_distance_m"))


def ball_zone_occupancy(t: DataFrame) -> DataFrame:
    """Per team and (team-relative) ball zone: rows, mean ball distance and rows in possession."""
    return t.groupBy("opta_match_id", "team", "ball_zone").agg(
        *_label_cols(),
        F.count(F.lit(1)).alias("player_rows"),
        F.avg("player_ball_distance").alias("avg_player_ball_distance_m"),
        F.count_if(F.col("has_ball_possession")).alias("players_in_possession_radius"),
    ).select("opta_match_id", "fixture", "match_date", "team", "ball_zone", "player_rows",
             "avg_player_ball_distance_m", "players_in_possession_radius")


def player_support(t: DataFrame) -> DataFrame:
    """Per name and position in each match: mean distance and speed, frames within 5 m and 10 m."""
    d = F.col("player_ball_distance")
    return t.groupBy("opta_match_id", "player_name", "player_position").agg(
        *_label_cols(),
        F.avg(d).alias("avg_distance_to_ball_m"),
        F.avg("player_speed").alias("avg_player_speed_mps"),
        F.count_if(d <= 5).alias("frames_within_5m"),
        F.count_if(d <= 10).alias("frames_within_10m"),
    ).select("opta_match_id", "fixture", "match_date", "player_name", "player_position",
             "avg_distance_to_ball_m", "avg_player_speed_mps", "frames_within_5m", "frames_within_10m")


def top_support_players(support: DataFrame, n: int = 200) -> DataFrame:
    """The first ``n`` player_support rows by date, fixture and closeness to the ball."""
    return support.orderBy(
        F.col("match_date").asc_nulls_last(), F.col("fixture").asc_nulls_last(),
        F.col("avg_distance_to_ball_m").asc_nulls_last(), F.col("opta_match_id").asc_nulls_last(),
        F.col("player_name").asc_nulls_last(), F.col("player_position").asc_nulls_last(),
    ).limit(n)


def _possession_side() -> Column:
    return F.max(F.when(F.col("last_touch").isin("home", "away"), F.col("last_touch")))


def possession_team(t: DataFrame) -> DataFrame:
    """Per frame, the side that last touched the ball (``home``/``away``), else NULL."""
    return t.groupBy(*FRAME).agg(*_label_cols(), _possession_side().alias("possession_team")).select(
        "opta_match_id", "fixture", "match_date", "period", "frame_id", "possession_team"
    )


def off_ball_support(t: DataFrame) -> DataFrame:
    """Named players of the side in possession who lack the ball: speed, distance and lanes.

    The frame's possessing side is a window over the frame (no self-join).
    """
    frame = Window.partitionBy(*FRAME)
    lane = F.abs(F.col("player_y") - F.col("ball_y"))
    rows = t.withColumn("_side", _possession_side().over(frame)).where(
        (F.col("team") == F.col("_side")) & ~F.col("has_ball_possession") & F.col("player_name").isNotNull()
    )
    return rows.groupBy("opta_match_id", "team", "player_name", "player_position").agg(
        *_label_cols(),
        F.count(F.lit(1)).alias("off_ball_frames"),
        F.avg("player_speed").alias("avg_off_ball_speed_mps"),
        F.avg("player_ball_distance").alias("avg_distance_to_ball_m"),
        F.avg(lane).alias("avg_lane_offset_m"),
        F.count_if(lane <= 8).alias("same_lane_frames"),
        F.count_if((lane > 8) & (lane <= 18)).alias("adjacent_lane_frames"),
    ).select("opta_match_id", "fixture", "match_date", "team", "player_name", "player_position",
             "off_ball_frames", "avg_off_ball_speed_mps", "avg_distance_to_ball_m", "avg_lane_offset_m",
             "same_lane_frames", "adjacent_lane_frames")


# Pitch-control grid: fractions of the half-length and half-width of 15 central points.
GRID_FX = (-0.4, -0.2, 0.0, 0.2, 0.4)
GRID_FY = (-0.3, 0.0, 0.3)


def pitch_control(t: DataFrame) -> DataFrame:
    """Per frame, grid points each side reaches first and the mean home-minus-away gap.

    Each team's least distance to each of the 15 points is one aggregate column, so a frame
    needs a single grouping of its rows, with no cross join against the grid. The grid follows
    the pitch size, which all rows of a match share.
    """
    x = F.col("player_x").cast("double")
    y = F.col("player_y").cast("double")
    aggs = []
    for i, fx in enumerate(GRID_FX):
        for j, fy in enumerate(GRID_FY):
            px = F.lit(fx) * F.col("pitch_length").cast("double") / 2
            py = F.lit(fy) * F.col("pitch_width").cast("double") / 2
            dist = planar_distance(x, y, px, py)
            for side in ("home", "away"):
                aggs.append(F.min(F.when((F.col("team") == side) & x.isNotNull() & y.isNotNull(), dist)).alias(f"{side}_{i}_{j}"))
    g = t.groupBy(*FRAME).agg(*_label_cols(), *aggs)
    home_wins = [F.when(F.col(f"home_{i}_{j}") < F.col(f"away_{i}_{j}"), 1).otherwise(0) for i in range(5) for j in range(3)]
    away_wins = [F.when(F.col(f"away_{i}_{j}") < F.col(f"home_{i}_{j}"), 1).otherwise(0) for i in range(5) for j in range(3)]
    gaps = [F.col(f"home_{i}_{j}") - F.col(f"away_{i}_{j}") for i in range(5) for j in range(3)]
    gap_sum = sum((F.coalesce(gp, F.lit(0.0)) for gp in gaps), F.lit(0.0))
    gap_n = sum((F.when(gp.isNotNull(), 1).otherwise(0) for gp in gaps), F.lit(0))
    return g.select(
        "opta_match_id", "fixture", "match_date", "period", "frame_id",
        sum(home_wins, F.lit(0)).cast("bigint").alias("home_controlled_cells"),
        sum(away_wins, F.lit(0)).cast("bigint").alias("away_controlled_cells"),
        F.when(gap_n > 0, gap_sum / gap_n).alias("avg_home_advantage_m"),
    )


def overload_counterpress(t: DataFrame) -> DataFrame:
    """The possessing side against the other side of the frame: rings, overload, extents, speed.

    Each frame is grouped once, with separate aggregates for its two sides.
    """
    d = F.col("player_ball_distance")

    def measured(side: str) -> Column:
        own = lambda c: F.when(F.col("team") == side, c)
        extent = lambda c: (F.max(own(F.col(c))) - F.min(own(F.col(c)))).cast("float")
        return F.struct(
            F.lit(side).alias("team"), F.count_if(F.col("team") == side).alias("rows"), F.max(own(F.col("last_touch"))).alias("last"),
            F.count_if(own(d <= 10)).alias("near"), F.count_if(own((d > 10) & (d <= 25))).alias("ring"),
            extent("player_x").alias("width"), extent("player_y").alias("depth"), F.avg(own(F.col("player_speed"))).alias("speed"),
        ).alias(side)

    sides = F.array(F.struct(F.col("home").alias("p"), F.col("away").alias("d")), F.struct(F.col("away").alias("p"), F.col("home").alias("d")))
    pairs = F.filter(sides, lambda s: (s["p"]["team"] == s["p"]["last"]) & (s["d"]["rows"] > 0))
    frames = t.groupBy(*FRAME).agg(*_label_cols(), measured("home"), measured("away"))
    return frames.select(*FRAME, "fixture", "match_date", F.inline(pairs)).select(
        "opta_match_id", "fixture", "match_date", "period", "frame_id", F.col("p.team").alias("possession_team"),
        F.col("p.near").alias("support_near_ball"), F.col("p.ring").alias("support_second_ring"),
        F.col("d.near").alias("counterpress_near_ball"), F.col("d.ring").alias("defending_second_ring"),
        (F.col("p.near") - F.col("d.near")).alias("overload_delta_10m"),
        F.col("p.width").alias("possession_team_width_m"), F.col("p.depth").alias("possession_team_depth_m"),
        F.col("d.width").alias("defending_team_width_m"), F.col("d.depth").alias("defending_team_depth_m"),
        F.col("p.speed").alias("possession_avg_speed_mps"), F.col("d.speed").alias("defending_avg_speed_mps"),
    )


def with_player_key(t: DataFrame) -> DataFrame:
    return t.withColumn("player_key", player_key())


def nearest_player(t: DataFrame) -> DataFrame:
    """Per frame, the closest player to the ball; ties by team, shirt number, then id (NULLs last)."""
    best = F.min(
        F.when(
            F.col("player_ball_distance").isNotNull(),
            F.struct(
                F.col("player_ball_distance").alias("d"),
                F.col("team").isNull().alias("tn"), F.col("team").alias("t"),
                F.col("player_number").isNull().alias("nn"), F.col("player_number").alias("n"),
                F.col("player_id").isNull().alias("pn"), F.col("player_id").alias("p"),
                F.col("player_key").alias("k"), F.col("player_name").alias("name"),
            ),
        )
    )
    g = with_player_key(t).groupBy(*FRAME).agg(best.alias("b")).where(F.col("b").isNotNull())
    return g.select(*FRAME, F.col("b.t").alias("team"), F.col("b.k").alias("player_key"),
                    F.col("b.name").alias("player_name"), F.col("b.d").alias("distance_m"))


def pressure_on_carrier(t: DataFrame) -> DataFrame:
    """For each possession row: nearest opponent and opponents within 5 m.

    Positions of a frame are gathered once per frame (a squad-sized list), then each
    carrier row scans the other side's entries of that short list.
    """
    placed = t.where(F.col("player_x").isNotNull() & F.col("player_y").isNotNull())
    points = placed.groupBy(*FRAME).agg(
        F.collect_list(F.struct(
            F.col("team").alias("team"),
            F.col("player_x").cast("double").alias("x"),
            F.col("player_y").cast("double").alias("y"),
        )).alias("pts")
    )
    carriers = with_player_key(placed.where(F.col("has_ball_possession")))
    joined = carriers.select(*FRAME, "team", "player_key", "player_x", "player_y").join(points, list(FRAME), "left")
    cx = F.col("player_x").cast("double")
    cy = F.col("player_y").cast("double")
    opponents = F.filter(F.coalesce(F.col("pts"), F.array()), lambda p: ~p["team"].eqNullSafe(F.col("team")))
    dists = F.transform(opponents, lambda p: F.sqrt((p["x"] - cx) * (p["x"] - cx) + (p["y"] - cy) * (p["y"] - cy)))
    return joined.select(
        "opta_match_id", "period", "team", "player_key", "frame_id",
        F.array_min(dists).alias("nearest_opponent_m"),
        F.size(F.filter(dists, lambda v: v <= 5)).cast("bigint").alias("opponents_within_5m"),
    )


def physical_report(t: DataFrame) -> DataFrame:
    """Per player and match: frames and distance (speed x 0.04 s) in each speed band."""
    return with_player_key(t).groupBy("opta_match_id", "team", "player_key", "player_speed_band").agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum(F.col("player_speed").cast("double") * F.lit(0.04)).alias("distance_m"),
    )


def zone_time_by_player(t: DataFrame) -> DataFrame:
    """Per player and match: frames and seconds in each team-relative pitch zone."""
    return with_player_key(t).groupBy("opta_match_id", "team", "player_key", "pitch_zone").agg(
        F.count(F.lit(1)).alias("frames")
    ).withColumn("seconds", F.col("frames") * F.lit(0.04))


def possession_share_by_bucket(t: DataFrame) -> DataFrame:
    """Share of live frames each side last touched, per match, period and frame bucket."""
    frames = t.groupBy(*FRAME).agg(
        F.max("frame_bucket").alias("frame_bucket"),
        F.max(F.col("live").cast("int")).alias("live"),
        _possession_side().alias("side"),
    )
    live = F.col("live") == 1
    g = frames.groupBy("opta_match_id", "period", "frame_bucket").agg(
        F.count_if(live).alias("live_frames"),
        F.count_if(live & (F.col("side") == "home")).alias("home_frames"),
        F.count_if(live & (F.col("side") == "away")).alias("away_frames"),
    )
    total = F.col("home_frames") + F.col("away_frames")
    return g.withColumn("home_share", F.when(total > 0, F.col("home_frames") / total))


def player_speed_percentiles(t: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile speed per player and match.

    ``percentile_approx`` keeps a mergeable sketch per group, so a long track never has to
    sit in one task; with the default accuracy the rank error is at most 1/10000.
    """
    s = F.col("player_speed")
    q = F.percentile_approx(s, [0.5, 0.9, 0.99], accuracy)
    return with_player_key(t.where(s.isNotNull())).groupBy("opta_match_id", "team", "player_key").agg(
        F.count(s).alias("samples"), q.alias("q")
    ).select("opta_match_id", "team", "player_key", "samples",
             F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def team_shape_quantiles(t: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of per-frame width and depth per match and team."""
    per_frame = t.groupBy("opta_match_id", "team", "period", "frame_id").agg(
        (F.max("player_x") - F.min("player_x")).cast("float").alias("w"),
        (F.max("player_y") - F.min("player_y")).cast("float").alias("d"),
    ).where(F.col("w").isNotNull() & F.col("d").isNotNull())
    return per_frame.groupBy("opta_match_id", "team").agg(
        F.count(F.lit(1)).alias("frames"),
        F.percentile_approx("w", [0.5, 0.9], accuracy).alias("wq"),
        F.percentile_approx("d", [0.5, 0.9], accuracy).alias("dq"),
    ).select("opta_match_id", "team", "frames",
             F.col("wq")[0].alias("width_p50"), F.col("wq")[1].alias("width_p90"),
             F.col("dq")[0].alias("depth_p50"), F.col("dq")[1].alias("depth_p90"))


def frame_events(t: DataFrame) -> DataFrame:
    """Per frame with labelled rows: the (team, player, event) list, sorted, and its length."""
    ev = with_player_key(t.where(F.col("event_type").isNotNull()))
    g = ev.groupBy(*FRAME).agg(
        F.sort_array(F.collect_list(F.struct("team", "player_key", "event_type"))).alias("events")
    )
    return g.select(*FRAME, F.size("events").cast("int").alias("event_count"), "events")


def match_summary(t: DataFrame) -> DataFrame:
    """One row per match from a curated table that carries ``_spell_start`` flags.

    Frames, rows, players, spells and events are all counted in one pass over the curated rows.
    """
    count = lambda c, name: F.count_if(c).cast("bigint").alias(name)
    return t.groupBy("opta_match_id").agg(
        *_label_cols(),
        F.count_distinct("period", "frame_id").alias("frames"),
        F.count(F.lit(1)).alias("player_rows"),
        F.count_distinct("opta_player_id").alias("players"),
        count(F.col("_spell_start"), "spells"),
        count(F.col("event_type") == "pass", "passes"),
        count(F.col("event_type") == "shot", "shots"),
    )


def event_counts_by_player(t: DataFrame) -> DataFrame:
    """Detected events per player, event type and match, with the player's rostered name."""
    ev = with_player_key(t.where(F.col("event_type").isNotNull()))
    return ev.groupBy("opta_match_id", "team", "player_key", "event_type").agg(
        F.max("player_name").alias("player_name"), F.count(F.lit(1)).alias("events")
    ).select("opta_match_id", "team", "player_key", "event_type", "player_name", "events")
