"""Nested frame records to one row per player per frame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.ids import digits_only_id, match_id_from_name

RAW_COLUMNS = (
    "period", "frameIdx", "gameClock", "wallClock", "live", "lastTouch", "ball", "homePlayers", "awayPlayers",
)

PLAYER_STRUCT = "struct<optaId:string,playerId:string,number:bigint,xyz:array<double>,speed:double>"

# Columns of the flattened player rows, with their output types.
FLAT_TYPES = (
    ("opta_match_id", "bigint"),
    ("team", "string"),
    ("period", "tinyint"),
    ("frame_id", "int"),
    ("game_clock", "float"),
    ("wall_clock", "bigint"),
    ("live", "boolean"),
    ("last_touch", "string"),
    ("opta_player_id", "bigint"),
    ("player_id", "string"),
    ("player_number", "smallint"),
    ("player_x", "float"),
    ("player_y", "float"),
    ("player_z", "float"),
    ("player_speed", "float"),
    ("ball_x", "float"),
    ("ball_y", "float"),
    ("ball_z", "float"),
    ("ball_speed", "float"),
)


def check_teams(teams) -> tuple[str, ...]:
    """Validate a side selection: a non-empty subset of home and away."""
    if isinstance(teams, str):
        teams = (teams,)
    chosen = tuple(t.strip().lower() if isinstance(t, str) else t for t in (teams or ()))
    if not chosen or any(t not in ("home", "away") for t in chosen):
        raise ValueError(f"teams must be 'home', 'away' or both, got {teams!r}")
    return tuple(t for t in ("home", "away") if t in chosen)


def chosen_frames(frames: DataFrame, sources: DataFrame, teams=("home", "away"), max_broadcast_rows: int | None = None) -> DataFrame:
    """Frame records of each match's chosen source file only, with the match id.

    ``sources`` has one row per match (``chosen_path``); it is broadcast when its row
    count is within ``max_broadcast_rows``, otherwise joined by a shuffle.
    Only the wanted sides' player arrays are read.
    """
    teams = check_teams(teams)
    keep = [c for c in RAW_COLUMNS if not (c == "homePlayers" and "home" not in teams)
            and not (c == "awayPlayers" and "away" not in teams)]
    paths = sources.where(F.col("chosen_path").isNotNull()).select(F.col("chosen_path").alias("source_path"))
    if max_broadcast_rows is not None:
        from touchline.operators.joins import sized_broadcast
        paths = sized_broadcast(paths, max_broadcast_rows)
    picked = frames.select("source_path", *keep).join(paths, "source_path", "left_semi")
    return picked.withColumn("opta_match_id", match_id_from_name(F.col("source_path")))


def split_repeated(records: DataFrame, frame: tuple[str, ...], max_repeated: int = 2_000_000) -> tuple[DataFrame, DataFrame]:
    """Records whose ``frame`` (key columns) was recorded once, and all others.

    Only the others can repeat one another, so only they need to be moved and compared. Beyond
    ``max_repeated`` such frames all records count as others.
    """
    keyed = records.withColumn("_frame", F.xxhash64(*frame))
    repeated = keyed.groupBy("_frame").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_frame").cache()
    if repeated.count() > max_repeated:
        repeated.unpersist()
        return records.where("false"), records
    repeated = F.broadcast(repeated)
    return keyed.join(repeated, "_frame", "left_anti").drop("_frame"), keyed.join(repeated, "_frame", "left_semi").drop("_frame")


def distinct_frames(records: DataFrame, max_repeated: int = 2_000_000) -> DataFrame:
    """Frame records without exact repeats."""
    once, others = split_repeated(records, ("opta_match_id", "period", "frameIdx"), max_repeated)
    return once.unionByName(others.distinct())


def _xyz(arr: Column, i: int) -> Column:
    return F.get(arr, i)


def explode_players(frames: DataFrame, teams=("home", "away"), extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per player entry, keeping source doubles (``_``-prefixed) for derived columns.

    An empty or NULL side still yields one row with NULL player fields. ``extra`` columns
    of the frame rows are carried through.
    """
    teams = check_teams(teams)
    sides = [F.struct(F.lit(t).alias("team"), F.col(f"{t}Players").cast(f"array<{PLAYER_STRUCT}>").alias("players")) for t in teams]
    base = frames.select(
        "opta_match_id", "period", "frameIdx", "gameClock", "wallClock", "live", "lastTouch", "ball",
        *extra, F.inline(F.array(*sides)),
    )
    rows = base.select(
        "*", F.explode_outer("players").alias("p")
    ).drop("players")
    return rows.select(
        "opta_match_id",
        "team",
        "period",
        "frameIdx",
        *extra,
        F.col("frameIdx").cast("int").alias("frame_id"),
        F.col("gameClock").alias("_game_clock"),
        F.col("wallClock").alias("wall_clock"),
        "live",
        F.col("lastTouch").alias("last_touch"),
        digits_only_id(F.col("p.optaId")).alias("opta_player_id"),
        F.col("p.playerId").alias("player_id"),
        F.col("p.number").alias("_number"),
        _xyz(F.col("p.xyz"), 0).alias("_px"),
        _xyz(F.col("p.xyz"), 1).alias("_py"),
        _xyz(F.col("p.xyz"), 2).alias("_pz"),
        F.col("p.speed").alias("_pspeed"),
        _xyz(F.col("ball.xyz"), 0).alias("_bx"),
        _xyz(F.col("ball.xyz"), 1).alias("_by"),
        _xyz(F.col("ball.xyz"), 2).alias("_bz"),
        F.col("ball.speed").alias("_bspeed"),
    )


def distinct_players(records: DataFrame, teams=("home", "away"), max_repeated: int = 2_000_000) -> DataFrame:
    """Player rows of the distinct frame records, with every negative zero as plain zero."""
    rows = explode_players(distinct_frames(records, max_repeated), teams)
    # Records that were compared have plain zeros already; adding zero gives them to all others.
    return rows.withColumns({c: F.col(c) + F.lit(0.0) for c in ("_game_clock", "_px", "_py", "_pz", "_pspeed", "_bx", "_by", "_bz", "_bspeed")})


def narrow_columns() -> list[Column]:
    """Typed output columns of the flattened rows, from the source doubles."""
    return [
        F.col("opta_match_id").cast("bigint").alias("opta_match_id"),
        F.col("team"),
        F.col("period").cast("tinyint").alias("period"),
        F.col("frame_id"),
        F.col("_game_clock").cast("float").alias("game_clock"),
        F.col("wall_clock").cast("bigint").alias("wall_clock"),
        F.col("live"),
        F.col("last_touch"),
        F.col("opta_player_id"),
        F.col("player_id"),
        F.col("_number").cast("smallint").alias("player_number"),
        F.col("_px").cast("float").alias("player_x"),
        F.col("_py").cast("float").alias("player_y"),
        F.col("_pz").cast("float").alias("player_z"),
        F.col("_pspeed").cast("float").alias("player_speed"),
        F.col("_bx").cast("float").alias("ball_x"),
        F.col("_by").cast("float").alias("ball_y"),
        F.col("_bz").cast("float").alias("ball_z"),
        F.col("_bspeed").cast("float").alias("ball_speed"),
    ]


def flatten_players(frames: DataFrame, teams=("home", "away")) -> DataFrame:
    """Distinct frame records to typed player rows (19 columns)."""
    return distinct_players(frames, teams).select(*narrow_columns())
