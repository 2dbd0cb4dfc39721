"""Attack and defence of every team, and what they say about the rest of a season.

Goals are taken as Poisson counts: a side's expected goals are the rate of its
ground times its attack times the opponent's defence. Matches are first summed
per pair of teams, so the factors of a league season are fitted on a table that
grows with its teams, not with its matches.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutbook.functions.text import norm_name
from scoutbook.plans.matches import current_matches
from scoutbook.sources.tables import read_table

#: Goals scored and conceded that every team is credited with as an average one.
PRIOR_GOALS = 5.0

#: Places of the table that Poisson numbers are looked up in.
PLACES = 2**12


def _matches(results: DataFrame) -> DataFrame:
    columns = ["league", "season", "match_date", "home_team", "away_team", "home_goals", "away_goals"]
    return current_matches(results, columns).withColumns({c: norm_name(c) for c in ("home_team", "away_team")})


def _readable() -> Column:
    return F.coalesce((F.col("home_goals") >= 0) & (F.col("away_goals") >= 0), F.lit(False))


def fit_strengths(home: np.ndarray, away: np.ndarray, matches: np.ndarray, home_goals: np.ndarray, away_goals: np.ndarray, teams: int):
    """Attack and defence per team, and the goal rates at home and away.

    One entry per pair of ``home`` and ``away`` team numbers, with the sums over
    its ``matches``. Each factor is solved with the others held still, in turn,
    until none moves.
    """

    def total(at_home: np.ndarray, at_away: np.ndarray) -> np.ndarray:
        return np.bincount(home, at_home, teams) + np.bincount(away, at_away, teams)

    scored, conceded = total(home_goals, away_goals) + PRIOR_GOALS, total(away_goals, home_goals) + PRIOR_GOALS
    attack, defence = np.ones(teams), np.ones(teams)
    home_rate, away_rate = home_goals.sum() / matches.sum(), away_goals.sum() / matches.sum()
    for _ in range(100_000):
        before = np.concatenate([attack, defence, [home_rate, away_rate]])
        attack = scored / (total(home_rate * matches * defence[away], away_rate * matches * defence[home]) + PRIOR_GOALS)
        defence = conceded / (total(away_rate * matches * attack[away], home_rate * matches * attack[home]) + PRIOR_GOALS)
        home_rate = home_goals.sum() / (matches * attack[home] * defence[away]).sum()
        away_rate = away_goals.sum() / (matches * attack[away] * defence[home]).sum()
        if np.abs(np.concatenate([attack, defence, [home_rate, away_rate]]) - before).max() < 1e-13:
            break
    return attack, defence, home_rate, away_rate


def _numbered(pairs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    teams, numbers = np.unique(pd.concat([pairs["home_team"], pairs["away_team"]]).to_numpy(str), return_inverse=True)
    return teams, numbers[: len(pairs)], numbers[len(pairs) :]


def _strengths_of_season(pairs: pd.DataFrame) -> pd.DataFrame:
    pairs = pairs.sort_values(["home_team", "away_team"])
    teams, home, away = _numbered(pairs)
    matches, home_goals, away_goals = (pairs[c].to_numpy(float) for c in ("matches", "home_goals", "away_goals"))
    attack, defence, home_rate, away_rate = fit_strengths(home, away, matches, home_goals, away_goals, len(teams))
    itself = home == away

    def total(at_home: np.ndarray, at_away: np.ndarray) -> np.ndarray:
        return np.rint(np.bincount(home, at_home, len(teams)) + np.bincount(away, at_away, len(teams))).astype(np.int64)

    return pd.DataFrame({
        "league": pairs["league"].iloc[0],
        "season": pairs["season"].iloc[0],
        "team": teams,
        "matches": total(matches, np.where(itself, 0, matches)),
        "goals_for": total(home_goals, away_goals),
        "goals_against": total(away_goals, home_goals),
        "attack": attack,
        "defence": defence,
        "home_rate": home_rate,
        "away_rate": away_rate,
    })


def team_strengths(results: DataFrame) -> DataFrame:
    """Attack and defence per team of every league season, 1 on average.

    They allow for the opponents met and for home advantage. Matches without
    two non-negative goal counts are left out.
    """
    pairs = _matches(results).where(_readable()).groupBy("league", "season", "home_team", "away_team").agg(
        F.count("*").alias("matches"), F.sum("home_goals").alias("home_goals"), F.sum("away_goals").alias("away_goals")
    )
    schema = (
        "league string, season string, team string, matches bigint, goals_for bigint, goals_against bigint, "
        "attack double, defence double, home_rate double, away_rate double"
    )
    return pairs.groupBy("league", "season").applyInPandas(_strengths_of_season, schema)


def poisson_numbers(random: np.random.Generator, mean: float, size: int) -> np.ndarray:
    """``size`` Poisson numbers, looked up in a table of equally likely places.

    Each number has as many places as its chance fills completely. The places
    left over are drawn apart from what the chances have left, so that every
    number keeps its exact chance.
    """
    if mean <= 0:
        return np.zeros(size, dtype=np.int32)
    numbers = np.arange(int(mean + 12 * np.sqrt(mean)) + 30, dtype=np.int32)
    chances = np.exp(numbers * np.log(mean) - mean - np.cumsum(np.log(np.maximum(numbers, 1))))
    share = chances / chances.sum() * PLACES
    places = np.floor(share).astype(np.int64)
    table = np.concatenate([np.repeat(numbers, places), np.full(PLACES - places.sum(), -1, dtype=np.int32)])
    drawn = random.integers(0, 2**64, size // 4 + 1, dtype=np.uint64).view(np.uint16)[:size]  # four numbers in each
    found = table.take(drawn % PLACES)
    left = np.flatnonzero(found < 0)
    rest = np.cumsum(share - places)
    found[left] = np.searchsorted(rest[:-1], random.random(len(left)) * rest[-1], side="right")
    return found


def _outlook_of_season(runs: int):
    """Plays the remaining matches of one league season ``runs`` times."""

    def play(pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.sort_values(["home_team", "away_team"])
        teams, home, away = _numbered(pairs)
        played = pairs["matches"].to_numpy() > 0
        if not played.any():
            return pd.DataFrame(columns=["league", "season", "team", "points", "remaining", "title", "top_four"])
        sums = {c: pairs[c].to_numpy(float) for c in ("matches", "home_goals", "away_goals", "home_points", "away_points", "remaining")}
        fitted = fit_strengths(home[played], away[played], *(sums[c][played] for c in ("matches", "home_goals", "away_goals")), len(teams))
        attack, defence, home_rate, away_rate = fitted
        seen = np.bincount(np.concatenate([home[played], away[played]]), minlength=len(teams)) > 0
        attack, defence = np.where(seen, attack, 1.0), np.where(seen, defence, 1.0)

        def total(at_home: np.ndarray, at_away: np.ndarray) -> np.ndarray:
            return np.rint(np.bincount(home, at_home, len(teams)) + np.bincount(away, at_away, len(teams))).astype(np.int64)

        so_far = total(sums["home_points"], sums["away_points"])
        scored = total(sums["home_goals"], sums["away_goals"])
        lead_so_far = scored - total(sums["away_goals"], sums["home_goals"])
        points, leads, goals = (np.repeat(x[:, None], runs, axis=1) for x in (so_far, lead_so_far, scored))
        league, season = pairs["league"].iloc[0], pairs["season"].iloc[0]
        random = np.random.default_rng(zlib.crc32(f"{league}\n{season}".encode()))
        for i in np.flatnonzero(sums["remaining"]):
            h, a = home[i], away[i]
            for _ in range(int(sums["remaining"][i])):
                at_home = poisson_numbers(random, home_rate * attack[h] * defence[a], runs)
                at_away = poisson_numbers(random, away_rate * attack[a] * defence[h], runs)
                lead = at_home - at_away
                for team, own, more in ((h, at_home, lead), (a, at_away, -lead)):
                    points[team] += 3 * (more > 0).view(np.int8) + (more == 0)
                    leads[team] += more
                    goals[team] += own
        # the sort keeps the order of names where all else is equal
        table = np.lexsort((-goals, -leads, -points), axis=0)
        left, itself = sums["remaining"], home == away
        return pd.DataFrame({
            "league": league,
            "season": season,
            "team": teams,
            "points": so_far,
            "remaining": total(left, np.where(itself, 0, left)),
            "title": np.bincount(table[0], minlength=len(teams)) / runs,
            "top_four": np.bincount(table[:4].ravel(), minlength=len(teams)) / runs,
        })

    return play


def season_outlook(results: DataFrame, runs: int = 20_000) -> DataFrame:
    """Chances of the title and of the top four from the middle of each league season.

    The middle is the first kick-off time by which half of the matches have
    begun. Later results are not used: those matches are played ``runs`` times
    with the team strengths until then, which puts chances within about 0.01.
    The random numbers depend on league and season only.
    """
    matches = _matches(results).withColumn("kick_off", F.unix_micros("match_date"))
    middle = matches.groupBy("league", "season").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY kick_off)").cast("long").alias("middle")
    )
    past = F.col("kick_off") <= F.col("middle")
    counted = past & _readable()
    lead = F.col("home_goals") - F.col("away_goals")
    pairs = matches.join(middle, ["league", "season"]).groupBy("league", "season", "home_team", "away_team").agg(
        F.count_if(counted).alias("matches"),
        F.count_if(~past).alias("remaining"),
        *[F.coalesce(F.sum(F.when(counted, value)), F.lit(0)).alias(name) for name, value in (
            ("home_goals", F.col("home_goals")),
            ("away_goals", F.col("away_goals")),
            ("home_points", F.when(lead > 0, 3).when(lead == 0, 1).otherwise(0)),
            ("away_points", F.when(lead < 0, 3).when(lead == 0, 1).otherwise(0)),
        )],
    )
    schema = "league string, season string, team string, points bigint, remaining bigint, title double, top_four double"
    return pairs.groupBy("league", "season").applyInPandas(_outlook_of_season(runs), schema)


def run_team_strengths(spark: SparkSession, folder: str) -> DataFrame:
    return team_strengths(read_table(spark, folder, "match_results"))


def run_season_outlook(spark: SparkSession, folder: str) -> DataFrame:
    return season_outlook(read_table(spark, folder, "match_results"))
