"""How many goals a player adds to a match, allowing for everyone else on the pitch.

Players who always appear with good team-mates share their results. A ridge
regression of the goal margin on both line-ups tells them apart as far as the
matches allow, and leaves players seen rarely near zero.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutbook.plans.sheets import SQUAD_SIZE, clean_lines
from scoutbook.sources.tables import read_table

#: Weight of the squared impacts beside half the mean squared error.
PENALTY = 0.15


def fit_impacts(match: np.ndarray, player: np.ndarray, side: np.ndarray, margin: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """One impact per player number, from one entry per appearance.

    ``side`` is 1 at home and -1 away; ``margin`` has one value per match number.
    Solved by conjugate gradients on the appearances themselves, so memory grows
    with these and not with pairs of players.
    """
    matches, players = len(margin), int(player.max()) + 1

    def to_players(errors: np.ndarray) -> np.ndarray:
        return np.bincount(player, side * (errors - errors.mean())[match], players) / matches

    def curvature(impacts: np.ndarray) -> np.ndarray:
        return to_players(np.bincount(match, side * impacts[player], matches)) + 2 * penalty * impacts

    impacts = np.zeros(players)
    rest = to_players(margin)
    step, size = rest.copy(), rest @ rest
    enough = 1e-24 * size
    for _ in range(10_000):
        if size <= enough:
            break
        bent = curvature(step)
        length = size / (step @ bent)
        impacts += length * step
        rest -= length * bent
        size, before = rest @ rest, size
        step = rest + size / before * step
    return impacts


def _impacts_of_season(seen: pd.DataFrame) -> pd.DataFrame:
    seen = seen.sort_values(["match_id", "team", "player"])
    names = seen.groupby(["team", "player"], sort=True)
    match, first = np.unique(seen["match_id"].to_numpy(), return_index=True)
    of_match = np.searchsorted(match, seen["match_id"].to_numpy())
    margin = seen["margin"].to_numpy(float)[first]
    impacts = fit_impacts(of_match, names.ngroup().to_numpy(), seen["side"].to_numpy(float), margin)
    found = names.size().rename("matches").reset_index()
    return found.assign(league=seen["league"].iloc[0], season=seen["season"].iloc[0], impact=impacts)


def adjusted_impacts(sheets: DataFrame, results: DataFrame) -> DataFrame:
    """Goals per match that each player adds to their team's margin, per league season.

    Counts appearances in matches with both goal counts. A league season is
    fitted in one task; its size is that of its fixture list. A player
    listed on both sides of a match counts for the home side.
    """
    lines = clean_lines(sheets, results, how="inner", of_match=["home_goals", "away_goals"])
    lines = lines.withColumn("margin", F.col("home_goals") - F.col("away_goals")).where("played = 1 AND player IS NOT NULL AND margin IS NOT NULL")
    side = F.when(F.col("row_no") < SQUAD_SIZE, 1).otherwise(-1)
    seen = lines.groupBy("league", "season", "match_id", "team", "player", "margin").agg(F.max(side).alias("side"))
    schema = "league string, season string, team string, player string, matches bigint, impact double"
    return seen.groupBy("league", "season").applyInPandas(_impacts_of_season, schema)


def run_player_adjusted_impact(spark: SparkSession, folder: str) -> DataFrame:
    return adjusted_impacts(read_table(spark, folder, "match_sheets"), read_table(spark, folder, "match_results"))
