"""Sequence operators over player tracks: possession runs, release events and label carry-over.

A track is the rows of one (match, period, team, player key) in frame order. A frame id held
by two or more rows of a track is a gap: those rows are never candidates, touches or releases.

Every rule here looks a bounded number of frames back or ahead, so tracks are cut into
chunks of ``chunk_frames`` frames, each chunk carrying a halo of neighbouring frames. One
task then works on one chunk of one match and period, however long the feed, and the
window frames are frame-id ranges of fixed width. Only rows owned by the chunk (``_own``)
are kept afterwards. Possession spells, which can be arbitrarily long, are stitched across
chunks from at most two boundary rows per chunk.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.features import f32
from touchline.options import EventRule

TRACK = ("opta_match_id", "period", "team", "player_key")
CHUNKED_TRACK = TRACK + ("_chunk",)


def with_chunks(df: DataFrame, frame_col: str, chunk_frames: int, halo: int) -> DataFrame:
    """Assign rows to frame chunks, copying rows within ``halo`` frames of an edge to the neighbour.

    Adds ``_chunk`` and ``_own`` (False on halo copies).
    """
    if not 0 <= halo < chunk_frames:
        raise ValueError("halo must be smaller than the chunk")
    frame = F.col(frame_col)
    chunk = F.floor(frame / F.lit(chunk_frames)).cast("bigint")
    offset = frame - chunk * F.lit(chunk_frames)
    copies = F.array(
        F.struct(chunk.alias("_chunk"), F.lit(True).alias("_own")),
        F.when(offset < halo, F.struct((chunk - 1).alias("_chunk"), F.lit(False).alias("_own"))),
        F.when(offset >= chunk_frames - halo, F.struct((chunk + 1).alias("_chunk"), F.lit(False).alias("_own"))),
    )
    return df.select("*", F.inline(F.filter(copies, lambda c: c.isNotNull())))


#: Frame records that one task labels, about. Each becomes some twenty player rows there.
RECORDS_PER_TASK = 10_000


def co_locate_chunks(df: DataFrame, records: int | None = None) -> DataFrame:
    """Hash-partition by match, period and chunk; this one exchange serves every track window.

    Frame records are small until their players are taken apart, so their size says little about the
    memory a task needs. With their number, ``records``, tasks get about ``RECORDS_PER_TASK`` each.
    """
    keys = ("opta_match_id", "period", "_chunk")
    if records is None:
        return df.repartition(*keys)
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-records // RECORDS_PER_TASK)), *keys)


def _range(lo: int, hi: int):
    return Window.partitionBy(*CHUNKED_TRACK).orderBy("frame_id").rangeBetween(lo, hi)


def rule_priority(rules: list[EventRule]) -> list[EventRule]:
    """Higher ball speed first, then longer leaving distance, shorter lookahead, declaration order."""
    order = sorted(range(len(rules)), key=lambda i: (-rules[i].ball_speed, -rules[i].leaving_distance, rules[i].lookahead, i))
    return [rules[i] for i in order]


def label_tracks(
    rows: DataFrame,
    distance: str,
    ball_speed: str,
    radius: float | None,
    min_frames: int,
    rules: list[EventRule],
    label_frames: int,
    poss_out: str = "_poss",
    event_out: str = "_event",
) -> DataFrame:
    """Possession flags and event labels together, from neighbouring rows of each track.

    What the rules ask of a row is packed into one integer, and windows only fetch that integer
    from the few rows before and after. They share one sort of the chunked tracks, without an
    exchange; their number grows with the frames that the rules look back or ahead.
    """
    d, speed, frame = F.col(distance), F.col(ball_speed), F.col("frame_id")
    m, p = max(1, int(min_frames)), max(1, int(label_frames))
    track = Window.partitionBy(*CHUNKED_TRACK).orderBy("frame_id")
    rows = rows.withColumns({
        "_prev": F.lag("frame_id", 1).over(track),
        "_prev2": F.lag("frame_id", 2).over(track),
        "_next": F.lead("frame_id", 1).over(track),
    })
    clean = ~F.col("_prev").eqNullSafe(frame) & ~F.col("_next").eqNullSafe(frame)
    linked = clean & F.col("_prev").eqNullSafe(frame - 1) & ~F.col("_prev2").eqNullSafe(F.col("_prev"))
    ordered = rule_priority(rules)
    facts = {"link": linked}
    if radius is not None:
        facts["near"] = clean & (d <= f32(radius))
    for i, rule in enumerate(ordered):
        touch = F.coalesce(clean & (d >= f32(rule.band_low)) & (d <= f32(rule.band_high)), F.lit(False))
        facts[f"touch{i}"] = touch
        # The next frame of a track either shows the ball gone, or leaves that open.
        facts[f"gone{i}"] = linked & (d >= f32(rule.leaving_distance)) & (speed >= f32(rule.ball_speed))
        facts[f"open{i}"] = linked & ~touch
    place = {name: 1 << k for k, name in enumerate(facts)}
    packed = reduce(lambda a, b: a + b, [F.when(fact, F.lit(place[n]).cast("bigint")).otherwise(F.lit(0)) for n, fact in facts.items()])
    rows = rows.withColumn("_facts", packed)
    ahead = max([m - 1 if radius is not None else 0, *[max(1, int(r.lookahead)) for r in ordered]])
    behind = m - 1 if radius is not None else 0
    rows = rows.withColumns(
        {f"_a{j}": F.lead("_facts", j, 0).over(track) for j in range(1, ahead + 1)}
        | {f"_b{j}": F.lag("_facts", j, 0).over(track) for j in range(1, behind + 1)}
    )

    def holds(j: int, *names: str) -> Column:
        """Whether the row ``j`` rows on (before, if negative) has all of these facts."""
        mask = sum(place[n] for n in names)
        held = F.col("_facts" if j == 0 else f"_a{j}" if j > 0 else f"_b{-j}")
        return held.bitwiseAND(F.lit(mask).cast("bigint")) == mask

    out = {}
    if radius is not None:
        after = before = F.lit(0)
        for j in range(m - 1, 0, -1):
            after = F.when(holds(j, "link", "near"), after + 1).otherwise(0)
            before = F.when(holds(1 - j, "link") & holds(-j, "near"), before + 1).otherwise(0)
        out[poss_out] = holds(0, "near") & (after + before + 1 >= m)
    label = F.lit(None).cast("string")
    for i, rule in reversed(list(enumerate(ordered))):
        leaves = F.lit(False)
        for j in range(max(1, int(rule.lookahead)), 0, -1):
            leaves = holds(j, f"gone{i}") | (holds(j, f"open{i}") & leaves)
        label = F.when(holds(0, f"touch{i}") & leaves, F.lit(rule.name)).otherwise(label)
    out[event_out] = label
    rows = rows.withColumns(out)
    if ordered and p > 1:
        # A label lasts while frames follow one another, until a newer one starts.
        rows = rows.withColumns({f"_c{j}": F.lag(F.struct(F.col(event_out).alias("label"), holds(0, "link").alias("link")), j).over(track) for j in range(1, p)})
        carried = F.lit(None).cast("string")
        for j in range(p - 1, 0, -1):
            link = holds(0, "link") if j == 1 else F.col(f"_c{j - 1}.link")
            carried = F.when(link, F.coalesce(F.col(f"_c{j}.label"), carried))
        rows = rows.withColumn(event_out, F.coalesce(F.col(event_out), carried))
    return rows.drop("_prev", "_prev2", "_next", "_facts")


def mark_run_bounds(rows: DataFrame, flag: str, start_out: str, end_out: str) -> DataFrame:
    """First and last rows of runs of consecutive flagged frames, in one more window level."""
    f = F.col(flag).cast("int")
    rows = rows.withColumns({
        "_prev_flag": F.max(f).over(_range(-1, -1)),
        "_next_flag": F.max(f).over(_range(1, 1)),
    })
    return rows.withColumns({
        start_out: F.col(flag) & (F.coalesce(F.col("_prev_flag"), F.lit(0)) == 0),
        end_out: F.col(flag) & (F.coalesce(F.col("_next_flag"), F.lit(0)) == 0),
    })


def halo_frames(min_frames: int, rules: list[EventRule], label_frames: int) -> int:
    look = max([max(1, int(r.lookahead)) for r in rules] or [1])
    return max(int(min_frames), look, int(label_frames)) + 2


def run_bounds(rows: DataFrame, flag: str) -> DataFrame:
    """Own boundary rows of runs of consecutive flagged frames: ``_is_start``, ``_is_end``."""
    f = F.col(flag).cast("int")
    rows = rows.withColumn("_prev_flag", F.max(f).over(_range(-1, -1))).withColumn(
        "_next_flag", F.max(f).over(_range(1, 1))
    )
    return (
        rows.withColumn("_is_start", F.col(flag) & (F.coalesce(F.col("_prev_flag"), F.lit(0)) == 0))
        .withColumn("_is_end", F.col(flag) & (F.coalesce(F.col("_next_flag"), F.lit(0)) == 0))
        .where(F.col("_own") & (F.col("_is_start") | F.col("_is_end")))
        .select(*CHUNKED_TRACK, "frame_id", "_is_start", "_is_end")
    )


def runs_from_bounds(bounds: DataFrame) -> DataFrame:
    """Pair run starts with their ends: within a chunk directly, across chunks by stitching.

    A run that crosses chunk edges leaves one open start and one dangling end; only those
    few rows (at most two per chunk) meet in a per-track window.
    """
    in_chunk = Window.partitionBy(*CHUNKED_TRACK).orderBy("frame_id")
    b = bounds.withColumn("_next", F.lead("frame_id").over(in_chunk)).withColumn(
        "_prev", F.lag("frame_id").over(in_chunk)
    )
    complete = b.where(F.col("_is_start") & (F.col("_is_end") | F.col("_next").isNotNull())).select(
        *TRACK,
        F.col("frame_id").alias("start_frame"),
        F.when(F.col("_is_end"), F.col("frame_id")).otherwise(F.col("_next")).alias("end_frame"),
    )
    loose = b.where(
        (F.col("_is_start") & ~F.col("_is_end") & F.col("_next").isNull())
        | (F.col("_is_end") & ~F.col("_is_start") & F.col("_prev").isNull())
    )
    across = Window.partitionBy(*TRACK).orderBy("frame_id")
    stitched = (
        loose.withColumn("_end", F.lead("frame_id").over(across))
        .where(F.col("_is_start"))
        .select(*TRACK, F.col("frame_id").alias("start_frame"), F.col("_end").alias("end_frame"))
    )
    return complete.unionByName(stitched).withColumn(
        "frames", (F.col("end_frame") - F.col("start_frame") + 1).cast("bigint")
    )
