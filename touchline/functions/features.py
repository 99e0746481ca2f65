"""Per-row derived columns of the curated table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.options import SpeedBands


def frame_bucket(frame_id: Column, frames_per_bucket: int) -> Column:
    """Fixed-size frame bucket: floor(frame_id / size)."""
    return F.floor(frame_id / F.lit(frames_per_bucket)).cast("int")


def min_split(game_clock: Column) -> Column:
    """Five-minute split label: 5 * (floor(clock / 300) + 1), so 300 s gives 10."""
    return (F.lit(5) * (F.floor(game_clock / F.lit(300.0)) + F.lit(1))).cast("smallint")


def planar_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Euclidean distance in x and y (height ignored), in double precision."""
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)


def speed_band(speed: Column, bands: SpeedBands = SpeedBands()) -> Column:
    """Band of a speed: the first inclusive upper bound wins; NULL stays NULL."""
    expr = None
    for label, upper in bands.labelled():
        cond = speed <= F.lit(float(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(speed.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit("sprinting")))


def clock_label(game_clock: Column) -> Column:
    """``MM:SS.ss`` of a clock in seconds, clamped at zero; ``n/a`` for NULL."""
    seconds = F.greatest(game_clock.cast("double"), F.lit(0.0))
    minutes = F.floor(seconds / F.lit(60.0)).cast("long")
    rest = seconds - minutes.cast("double") * F.lit(60.0)
    return F.when(game_clock.isNull(), F.lit("n/a")).otherwise(F.format_string("%02d:%05.2f", minutes, rest))


def f32(value: float) -> Column:
    """A literal in single precision, for comparisons against FLOAT columns."""
    return F.lit(float(value)).cast("float")
