"""Search by example: the attacks of other matches in which the ball took the most similar path.

The distance between two paths obeys the triangle inequality, so the search is exact without comparing
all pairs. Every path belongs to the nearest of some pivot paths. A first search in the cells around an
attack bounds how far its neighbours can be; a second one visits only those cells that may hold nearer ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import cut_lineage

ATTACK = ("opta_match_id", "period", "sequence_no")
POINTS = 11
#: Cells that the first search visits, and the most paths of either side in one comparison.
FIRST_CELLS, BLOCK = 3, 4000
_IDS = "opta_match_id bigint, period tinyint, sequence_no int"
_FOUND = f"{_IDS}, similar_match_id bigint, similar_period tinyint, similar_sequence_no int, distance_m double"
SIMILAR = ("similar_match_id", "similar_period", "similar_sequence_no")


def ball_paths(attacks: DataFrame, t: DataFrame) -> DataFrame:
    """``path`` of each attack: x and y at eleven evenly spread positions, turned so that all attacks run the same way.

    Attacks without any ball position are left out.
    """
    frame = ("opta_match_id", "period", "frame_id")
    ball = t.where("ball_x is not null and ball_y is not null").groupBy(*frame).agg(F.min(F.struct("ball_x", "ball_y")).alias("ball"))
    during = attacks.select(*ATTACK, "team", F.explode(F.sequence("start_frame", "end_frame")).alias("frame_id")).join(ball, list(frame))
    whole = Window.partitionBy(*ATTACK)
    placed = during.withColumns({"place": F.row_number().over(whole.orderBy("frame_id")) - 1, "last": F.count(F.lit(1)).over(whole) - 1})
    points = F.filter(F.sequence(F.lit(0), F.lit(POINTS - 1)), lambda k: F.floor(k * F.col("last") / (POINTS - 1)) == F.col("place"))
    side = F.when(F.col("team") == "away", -1.0).otherwise(1.0)
    rows = placed.select(*ATTACK, F.explode(points).alias("k"), (F.col("ball.ball_x") * side).alias("x"), (F.col("ball.ball_y") * side).alias("y"))
    path = F.sort_array(F.collect_list(F.struct("k", "x", "y")))
    return rows.groupBy(*ATTACK).agg(F.flatten(F.transform(path, lambda p: F.array(p["x"], p["y"]))).alias("path"))


def _points(paths: Iterable) -> np.ndarray:
    return np.array(list(paths), dtype=np.float64).reshape(-1, POINTS, 2)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Mean distance between points of equal place, for every path of ``a`` and of ``b``."""
    total = np.zeros((len(a), len(b)))
    for k in range(POINTS):
        total += np.hypot(a[:, k, None, 0] - b[None, :, k, 0], a[:, k, None, 1] - b[None, :, k, 1])
    return total / POINTS


def _search(queries: DataFrame, members: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest members from other matches, for each query in each block of the cells it visits.

    Crowded cells are cut into blocks on both sides, so a comparison never holds more than a few thousand paths.
    """
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held):
            targets, match = _points(held["path"]), held["opta_match_id"].to_numpy()
            for start in range(0, len(asked), 256):
                part = asked.iloc[start:start + 256]
                apart = _distances(_points(part["path"]), targets)
                apart[part["opta_match_id"].to_numpy()[:, None] == match[None, :]] = np.inf
                near = np.argpartition(apart, min(count, len(held)) - 1, axis=1)[:, :count]
                row = np.repeat(np.arange(len(part)), near.shape[1])
                pairs = pd.concat([part[[*ATTACK]].iloc[row].reset_index(drop=True),
                                   held[[*ATTACK]].iloc[near.ravel()].reset_index(drop=True).set_axis(SIMILAR, axis=1)], axis=1)
                found.append(pairs.assign(distance_m=apart[row, near.ravel()]))
        out = pd.concat(found) if found else pd.DataFrame(columns=[*ATTACK, *SIMILAR, "distance_m"])
        return out[out["distance_m"] < np.inf]

    sizes = cut_lineage(blocks(members, "held").join(blocks(queries, "asked"), "cell"))
    draw = lambda n: F.pmod(F.xxhash64(*ATTACK), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    held = members.join(sizes, "cell").withColumn("h", draw("held")).withColumn("a", every("asked")).drop("held", "asked")
    held = held.toDF(*held.columns)  # new columns, as both sides come from the same paths
    asked = queries.join(sizes, "cell").withColumn("a", draw("asked")).withColumn("h", every("held")).drop("held", "asked")
    return asked.groupBy("cell", "h", "a").cogroup(held.groupBy("cell", "h", "a")).applyInPandas(compare, _FOUND)


def similar_attacks(paths: DataFrame, count: int = 5) -> DataFrame:
    """Each attack's ``count`` nearest attacks of other matches, rank 1 the nearest; fewer only where fewer exist.

    The number of pivots is the square root of the number of paths, so cells and pivots grow alike.
    """
    paths = cut_lineage(paths)
    pivots = _points(r[0] for r in paths.orderBy(F.xxhash64(*ATTACK), *ATTACK).limit(math.isqrt(paths.count())).select("path").collect())

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            apart = _distances(_points(rows["path"]), pivots)
            order = np.argsort(apart, axis=1, kind="stable")[:, :FIRST_CELLS]
            yield rows.assign(cell=order[:, 0], reach=apart[np.arange(len(rows)), order[:, 0]], first=list(order))

    schema = f"{_IDS}, path array<double>, cell int, reach double, first array<int>"
    settled = cut_lineage(paths.select(*ATTACK, "path").mapInPandas(settle, schema))
    members = settled.select(*ATTACK, "path", "cell")
    radius = np.full(len(pivots), -np.inf)
    for r in settled.groupBy("cell").agg(F.max("reach").alias("reach")).collect():
        radius[r.cell] = r.reach
    near = cut_lineage(_search(settled.select(*ATTACK, "path", F.explode("first").alias("cell")), members, count))
    bound = near.groupBy(*ATTACK).agg(F.get(F.sort_array(F.collect_list("distance_m")), F.lit(count - 1)).alias("bound"))

    def further(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            apart = _distances(_points(rows["path"]), pivots)
            limit = rows["bound"].fillna(np.inf).to_numpy(float)[:, None] + 1e-9
            visit = (apart - radius <= limit) & (apart - apart.min(axis=1, keepdims=True) <= 2 * limit)
            for i, first in enumerate(rows["first"]):
                visit[i, first] = False
            row, cell = np.nonzero(visit)
            yield rows[[*ATTACK, "path"]].iloc[row].assign(cell=cell)

    rest = settled.join(bound, list(ATTACK), "left").select(*ATTACK, "path", "first", "bound")
    rest = cut_lineage(rest.mapInPandas(further, f"{_IDS}, path array<double>, cell int"))
    found = near.unionByName(_search(rest, members, count))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(*ATTACK).orderBy("distance_m", *SIMILAR)))
    return ranked.where(F.col("rank") <= count).select(*ATTACK, "rank", *SIMILAR, "distance_m")
