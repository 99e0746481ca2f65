"""Recurring team formations: k-means over per-bucket team shapes.

A shape says how a team's players spread around their centroid in a frame bucket: the share of
their positions in each cell of a grid. Every placed row counts, however many players a side
used, and shapes compare across matches and shirt numbers. Spark ML's k-means then runs
distributed over the shapes.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.ids import player_key

# Cell edges in metres from the centroid, along and across the pitch; the outer cells are open.
DEPTHS, WIDTHS = (-20.0, -10.0, 0.0, 10.0, 20.0), (-15.0, -5.0, 5.0, 15.0)
GROUP = ("opta_match_id", "team", "period", "frame_bucket")


def team_shapes(t: DataFrame) -> DataFrame:
    """One shape vector per team and frame bucket with at least one placed player."""
    placed = t.where(F.col("player_x").isNotNull() & F.col("player_y").isNotNull()).withColumn("player_key", player_key())
    bucket = Window.partitionBy(*GROUP)
    x, y = F.col("player_x") - F.avg("player_x").over(bucket), F.col("player_y") - F.avg("player_y").over(bucket)
    band = lambda v, edges: sum(((v >= e).cast("int") for e in edges), F.lit(0))
    cells = placed.select(*GROUP, "player_key", (band(x, DEPTHS) * (len(WIDTHS) + 1) + band(y, WIDTHS)).alias("cell"))
    shares = [F.count_if(F.col("cell") == k) / F.count(F.lit(1)) for k in range((len(DEPTHS) + 1) * (len(WIDTHS) + 1))]
    return cells.groupBy(*GROUP).agg(F.size(F.collect_set("player_key")).alias("players"), array_to_vector(F.array(*shares)).alias("features"))


def formation_clusters(t: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Each team bucket's formation cluster and distance to its centre."""
    shapes = team_shapes(t).cache()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="formation").fit(shapes)
    centres = model.clusterCenters()
    out = model.transform(shapes)
    centre_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    feats = F.col("_f")
    out = out.withColumn("_f", vector_to_array("features"))
    centre = F.element_at(centre_col, F.col("formation") + 1)
    dist = F.sqrt(F.aggregate(F.zip_with(feats, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v))
    return out.select(*GROUP, "players", F.col("formation").cast("int").alias("formation"), dist.alias("distance_to_centre"))
