"""Who passes to whom in each team, and how much of the play runs through each player."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import cut_lineage

TEAM = ("opta_match_id", "team")
#: Share of play that follows the passes; the rest starts anew with any player of the team.
FOLLOWED = 0.85
#: After so many steps the influences still move by less than 0.85 ** 200, about 1e-14.
STEPS = 200


def _influence(passes: pd.DataFrame) -> pd.DataFrame:
    """The influences of one team's players. Work and memory grow with the pairs of players that passed."""
    codes, players = pd.factorize(pd.concat([passes["player_key"], passes["receiver_key"]]))
    giver, taker = codes[:len(passes)], codes[len(passes):]
    n, weight = len(players), passes["passes"].to_numpy(float)
    made = np.bincount(giver, weight, n)
    share = weight / made[giver]
    influence = np.full(n, 1 / n)
    for _ in range(STEPS):
        arrived = np.bincount(taker, influence[giver] * share, n) + influence[made == 0].sum() / n
        influence = (1 - FOLLOWED) / n + FOLLOWED * arrived
    return pd.DataFrame({"opta_match_id": passes["opta_match_id"].iloc[0], "team": passes["team"].iloc[0], "player_key": players, "influence": influence})


def pass_network(outcomes: DataFrame) -> DataFrame:
    """One row per player who made or received a completed pass, from the rows of ``pass_outcomes``.

    Passes are counted per pair of players first, so a team's group holds at most the pairs of its squad.
    """
    pairs = cut_lineage(outcomes.where("completed").groupBy(*TEAM, "player_key", "receiver_key").agg(F.count(F.lit(1)).alias("passes")))
    entry = F.struct((-F.col("passes")).alias("passes"), F.col("receiver_key").alias("player_key"))
    made = pairs.groupBy(*TEAM, "player_key").agg(F.sum("passes").alias("passes_made"), F.sort_array(F.collect_list(entry)).alias("receivers"))
    made = made.withColumn("receivers", F.transform("receivers", lambda r: F.struct(r["player_key"].alias("player_key"), (-r["passes"]).alias("passes"))))
    received = pairs.groupBy(*TEAM, F.col("receiver_key").alias("player_key")).agg(F.sum("passes").alias("passes_received"))
    influence = pairs.groupBy(*TEAM).applyInPandas(_influence, "opta_match_id bigint, team string, player_key string, influence double")
    none = F.array().cast("array<struct<player_key: string, passes: bigint>>")
    return influence.join(made, [*TEAM, "player_key"], "left").join(received, [*TEAM, "player_key"], "left").select(
        *TEAM, "player_key", F.coalesce("passes_made", F.lit(0)).cast("bigint").alias("passes_made"),
        F.coalesce("passes_received", F.lit(0)).cast("bigint").alias("passes_received"), F.coalesce("receivers", none).alias("receivers"), "influence")
