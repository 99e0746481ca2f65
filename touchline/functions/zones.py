"""Pitch-zone classification and the away-side relabelling.

Coordinates are metres from the centre spot, x along the length and y across it; the
home side attacks +x. The classifier reaches 15 zones; the away side sees them with
attack and defence, left and right swapped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.options import ZoneGeometry


def _f32(value) -> Column:
    col = value if isinstance(value, Column) else F.lit(float(value))
    return col.cast("float")


@dataclass(frozen=True)
class ZoneCuts:
    """The eight cut lines of one pitch size, as single-precision columns."""

    x1: Column
    x2: Column
    x3: Column
    x4: Column
    y1: Column
    y2: Column
    y3: Column
    y4: Column


CUT_LINES = tuple(ZoneCuts.__dataclass_fields__)


def zone_cuts(length: Column, width: Column, geometry: ZoneGeometry = ZoneGeometry()) -> ZoneCuts:
    """Cut lines for a pitch of ``length`` by ``width``, evaluated in single precision.

    Each operand is a float; the float sum or quotient is formed exactly in double and
    rounded once to float, which is what single-precision arithmetic gives.
    """
    half_l = _f32(length) * F.lit(0.5)
    half_w = _f32(width) * F.lit(0.5)
    return ZoneCuts(
        x1=_f32(-half_l + _f32(geometry.box_depth)),
        x2=_f32(-half_l + _f32(geometry.channel_depth)),
        x3=_f32(half_l - _f32(geometry.channel_depth)),
        x4=_f32(half_l - _f32(geometry.box_depth)),
        y1=_f32(-half_w + _f32(geometry.side_inset)),
        y2=_f32(-_f32(width) / _f32(geometry.center_divisor)),
        y3=_f32(_f32(width) / _f32(geometry.center_divisor)),
        y4=_f32(half_w - _f32(geometry.side_inset)),
    )


# The 15 labels the classifier can produce, from the left, centre and right of each band of x.
HOME_ZONES = (
    "att_box_left", "att_box_center", "att_box_right",
    "att_wide_left", "att_halfspace_center", "att_wide_right",
    "mid_wide_left", "mid_center", "mid_wide_right",
    "def_box_left", "def_box_center", "def_box_right",
    "def_wide_left", "def_center", "def_wide_right",
)


def flipped_label(label: str) -> str:
    """The label of a zone seen from the other end: attack and defence, left and right swap."""
    parts = label.split("_")
    swap = {"att": "def", "def": "att", "left": "right", "right": "left"}
    return "_".join(swap.get(p, p) for p in parts)


def pitch_band(x: Column, y: Column, cuts: ZoneCuts) -> Column:
    """First label in ``HOME_ZONES`` of the matching band of x, the first that matches; -1 where a coordinate is NULL."""
    return (F.when(x.isNull() | y.isNull(), F.lit(-1)).when(x >= cuts.x4, F.lit(0)).when(x >= cuts.x3, F.lit(3))
            .when(x >= cuts.x2, F.lit(6)).when(x <= cuts.x1, F.lit(9)).otherwise(F.lit(12)))


def pitch_zone(x: Column, y: Column, cuts: ZoneCuts, team: Column | None = None, band: Column | None = None) -> Column:
    """Zone of a position, seen from the home side or from the side that ``team`` names.

    A NULL coordinate gives ``def_center``; positions off the pitch still get a zone. Labels are looked up
    by number, and rows may bring their ``pitch_band`` along: with all labels and cut lines in branches of one
    expression, the code that Spark generates for the curated columns gets too long for the JVM to compile.
    """
    band = pitch_band(x, y, cuts) if band is None else band
    box = (band == 0) | (band == 9)
    low, high = F.when(box, cuts.y1).otherwise(cuts.y2), F.when(box, cuts.y4).otherwise(cuts.y3)
    side = F.when(y < low, F.lit(0)).when(y > high, F.lit(2)).otherwise(F.lit(1))
    number, labels = F.when(band < 0, F.lit(HOME_ZONES.index("def_center"))).otherwise(band + side), HOME_ZONES
    if team is not None:
        labels += tuple(map(flipped_label, HOME_ZONES))
        number += F.when(team == "away", F.lit(len(HOME_ZONES))).otherwise(F.lit(0))
    return F.get(F.array(*map(F.lit, labels)), number)


def flip_for_away(zone: Column, team: Column) -> Column:
    """Relabel a home-view zone on away rows; labels outside the table pass through."""
    pairs = []
    for label in HOME_ZONES:
        pairs += [F.lit(label), F.lit(flipped_label(label))]
    table = F.create_map(*pairs)
    return F.when(team == "away", F.coalesce(F.try_element_at(table, zone), zone)).otherwise(zone)


# Display rectangles: per x band, the y splits and the zone names drawn there.
_RECT_BANDS = (
    ("xMin", "x1", (("def_box_left", "yMin", "y1"), ("def_box_center", "y1", "y4"), ("def_box_right", "y4", "yMax"))),
    ("x1", "x2", (("def_wide_left", "yMin", "y2"), ("def_center", "y2", "y3"), ("def_wide_right", "y3", "yMax"))),
    ("x2", "x3", (
        ("mid_wide_left", "yMin", "y1"), ("mid_halfspace_left", "y1", "y2"), ("mid_center", "y2", "y3"),
        ("mid_halfspace_right", "y3", "y4"), ("mid_wide_right", "y4", "yMax"),
    )),
    ("x3", "x4", (
        ("att_wide_left", "yMin", "y1"), ("att_halfspace_left", "y1", "y2"), ("att_halfspace_center", "y2", "y3"),
        ("att_halfspace_right", "y3", "y4"), ("att_wide_right", "y4", "yMax"),
    )),
    ("x4", "xMax", (("att_box_left", "yMin", "y1"), ("att_box_center", "y1", "y4"), ("att_box_right", "y4", "yMax"))),
)


def zone_rectangles(length: Column, width: Column, geometry: ZoneGeometry = ZoneGeometry()) -> Column:
    """Array of the 19 display rectangles (zone, x0, x1, y0, y1) of one pitch size.

    These are for drawing; they include half-space strips the classifier never returns.
    """
    cuts = zone_cuts(length, width, geometry)
    lengths = _f32(length).cast("double")
    widths = _f32(width).cast("double")
    bounds = {
        "xMin": -lengths / 2, "xMax": lengths / 2, "yMin": -widths / 2, "yMax": widths / 2,
        "x1": cuts.x1.cast("double"), "x2": cuts.x2.cast("double"),
        "x3": cuts.x3.cast("double"), "x4": cuts.x4.cast("double"),
        "y1": cuts.y1.cast("double"), "y2": cuts.y2.cast("double"),
        "y3": cuts.y3.cast("double"), "y4": cuts.y4.cast("double"),
    }
    rects = []
    for x_lo, x_hi, splits in _RECT_BANDS:
        for name, y_lo, y_hi in splits:
            rects.append(
                F.struct(
                    F.lit(name).alias("zone"),
                    bounds[x_lo].alias("x0"),
                    bounds[x_hi].alias("x1"),
                    bounds[y_lo].alias("y0"),
                    bounds[y_hi].alias("y1"),
                )
            )
    return F.array(*rects)
