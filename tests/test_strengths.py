"""Team strengths against the equations that define them; season outlooks against exact chances."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoutbook.plans import strengths as S
from scoutbook.plans.matches import team_match_facts
from scoutbook.sources.tables import MATCH_RESULTS, read_table


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_strengths_solve_their_equations(spark, request, scale):
    results = read_table(spark, request.getfixturevalue(scale), "match_results")
    found = {(r.league, r.season, r.team): r for r in S.team_strengths(results).collect()}
    expected = defaultdict(lambda: np.zeros(5))  # scored, conceded, expected of both, matches
    for m in team_match_facts(results).where("side = 'home' AND goals_for >= 0 AND goals_against >= 0").join(
        team_match_facts(results).where("side = 'away'").selectExpr("match_id", "team AS guest"), "match_id"
    ).collect():
        h, a = found[m.league, m.season, m.team], found[m.league, m.season, m.guest]
        at_home, at_away = h.home_rate * h.attack * a.defence, h.away_rate * a.attack * h.defence
        expected[m.league, m.season, m.team] += [m.goals_for, m.goals_against, at_home, at_away, 1]
        expected[m.league, m.season, m.guest] += [m.goals_against, m.goals_for, at_away, at_home, m.guest != m.team]
    assert set(expected) == set(found)
    for key, (scored, conceded, to_score, to_concede, matches) in expected.items():
        r = found[key]
        assert (r.goals_for, r.goals_against, r.matches) == (scored, conceded, matches)
        assert scored + 5 == pytest.approx(to_score + 5 * r.attack, abs=1e-6)
        assert conceded + 5 == pytest.approx(to_concede + 5 * r.defence, abs=1e-6)


def test_outlook_equals_exact_chances(spark):
    # a made-up season: two matches played, then the same two teams meet once more
    rows = [(1, 1, "a", "b", 1, 0), (2, 2, "b", "a", 2, 1), (3, 3, "a", "b", 9, 9)]
    made = spark.createDataFrame(rows, "match_id long, day int, home_team string, away_team string, home_goals int, away_goals int")
    made = made.withColumns({"league": F.lit("L"), "season": F.lit("S"), "match_date": F.timestamp_seconds(F.col("day") * 86400)})
    made = made.withColumn("received_at", F.col("match_date"))
    results = made.select(*[F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in MATCH_RESULTS])
    found = {r.team: r for r in S.season_outlook(results).collect()}
    fitted = {r.team: r for r in S.team_strengths(results.where("match_id < 3")).collect()}
    a, b = fitted["a"], fitted["b"]
    goals = np.arange(40)
    factorial = np.cumprod(np.maximum(goals, 1).astype(float))

    def chances(mean: float) -> np.ndarray:
        return np.exp(-mean) * mean**goals / factorial

    both = np.outer(chances(a.home_rate * a.attack * b.defence), chances(a.away_rate * b.attack * a.defence))
    title = both[goals[:, None] >= goals].sum()  # level on everything, "a" is first by name
    assert found["a"].title == pytest.approx(title, abs=0.02)
    assert found["a"].title + found["b"].title == pytest.approx(1.0)
    assert (found["a"].points, found["b"].points, found["a"].remaining, found["b"].top_four) == (3, 3, 1, 1.0)


def test_outlook_repeats_itself(spark, small):
    results = read_table(spark, small, "match_results")
    once, again = (sorted(map(tuple, S.season_outlook(r, 500).collect())) for r in (results, results.repartition(13)))
    assert once == again and once


@pytest.mark.parametrize("mean", [0.0, 0.3, 1.4, 40.0])
def test_looked_up_numbers_are_poisson(mean):
    found = S.poisson_numbers(np.random.default_rng(7), mean, 1_000_001)
    assert len(found) == 1_000_001 and found.min() >= 0
    assert found.mean() == pytest.approx(mean, abs=0.03)
    assert found.var() == pytest.approx(mean, rel=0.01)
    assert (found == 0).mean() == pytest.approx(np.exp(-mean), abs=0.002)
