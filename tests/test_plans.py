"""Physical plans: what the jobs scan, shuffle and evaluate."""

from __future__ import annotations

import re

import pytest

from scoutbook.plans import matches as M
from scoutbook.plans.player_names import unmatched_candidates
from scoutbook.sources.tables import read_table


def plan(df) -> str:
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


TEAM_TABLES = [
    M.team_shot_accuracy, M.team_fouls_per_card, M.team_clean_sheets, M.half_time_standings,
    M.season_team_report, M.full_time_standings, M.team_match_facts,
]


@pytest.mark.parametrize("job", TEAM_TABLES, ids=[j.__name__ for j in TEAM_TABLES])
def test_team_tables_scan_once_without_joins_or_python(spark, small, job):
    text = plan(job(read_table(spark, small, "match_results")))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
    assert not re.search(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin|NestedLoopJoin|CartesianProduct)", text)
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_standings_read_only_the_half_time_columns(spark, small):
    text = plan(M.half_time_standings(read_table(spark, small, "match_results")))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("home_goals", "home_shots", "home_fouls", "full_time_result", "match_date"):
        assert unused not in schema


def test_hot_key_collapses_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from scoutbook.operators.versions import latest_by

    # made-up versions: key 0 holds a third of all rows
    n = 30000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"),
        F.col("id").alias("t"),
        F.concat(F.lit("v"), F.col("id").cast("string")).alias("v"),
    ).repartition(6)
    latest = latest_by(df, ["k"], "t")
    text = plan(latest)
    # the partial aggregate sits below the exchange
    tree = text.split("\n\n")[0]
    lines = [line.strip(" +-:") for line in tree.splitlines()]
    exchange = next(i for i, line in enumerate(lines) if line.startswith("Exchange"))
    assert any("Aggregate" in line for line in lines[exchange + 1:])
    rows = {r.k: (r.t, r.v) for r in latest.collect()}
    assert rows[0] == (n - 3, f"v{n - 3}")
    assert len(rows) == 1 + (n - n // 3)


def _sheets_and_results(spark, folder):
    return read_table(spark, folder, "match_sheets"), read_table(spark, folder, "match_results")


def test_names_are_worked_out_once_and_lose_accents_after_equal_ones_are_merged(spark, small):
    text = plan(unmatched_candidates(read_table(spark, small, "match_sheets"), read_table(spark, small, "squad_profiles")))
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", text, re.M)) == 2  # one for players, one for profiles
    assert "isnotnull(lower" not in text and "isnotnull(pythonUDF" not in text
