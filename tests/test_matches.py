"""Team tables from the results feed, checked against independent SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scoutbook.plans import matches as M
from scoutbook.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_rows, expected


def test_points_law(spark, small):
    facts = M.team_match_facts(read_table(spark, small, "match_results"))
    per_match = facts.groupBy("match_id").agg(F.sum("ht_points").alias("p"), F.count("ht_points").alias("n"))
    bad = per_match.where((F.col("n") == 2) & ~F.col("p").isin(2, 3)).count()
    assert bad == 0


def test_result_survives_repartition(spark, small):
    df = read_table(spark, small, "match_results")
    a = M.season_team_report(df).collect()
    b = M.season_team_report(df.repartition(17)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_one_sided_team_counts_both_sides(spark):
    # made-up feed rows: team "x" only plays at home, "y" only away
    rows = [
        (1, "L", "2001/02", "x", "y", 0, 0, "D", 10, 8, 5, 4, 1, 2, 1, 0, 1),
        (2, "L", "2001/02", "x", "z", 2, 0, "H", 10, 8, 5, 4, 1, 2, 1, 0, 1),
    ]
    schema = ("match_id long, league string, season string, home_team string, away_team string, "
              "home_goals int, away_goals int, half_time_result string, home_shots int, away_shots int, "
              "home_on_target int, away_on_target int, home_fouls int, away_fouls int, home_yellows int, "
              "away_yellows int, received_at_s int")
    df = (spark.createDataFrame(rows, schema)
          .withColumn("received_at", F.timestamp_seconds("received_at_s")).drop("received_at_s")
          .withColumn("match_date", F.timestamp_seconds(F.lit(0)))
          .withColumn("full_time_result", F.lit("D"))
          .withColumn("home_reds", F.lit(0)).withColumn("away_reds", F.lit(0)))
    cs = {r.team: r.clean_sheets for r in M.team_clean_sheets(df).collect()}
    assert cs == {"x": 2, "y": 1}
    fpc = {r.team: r.fouls_per_card for r in M.team_fouls_per_card(df).collect()}
    assert fpc["y"] is None and fpc["z"] is None and fpc["x"] == 1.0


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_current_matches(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = M.current_matches(read_table(spark, folder, "match_results"))
    assert_same_rows(got, duck_rows(folder, expected("current_match_results")))
