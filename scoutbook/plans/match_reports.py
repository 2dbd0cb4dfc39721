"""Reports that hold matches against earlier matches, earlier tables and the sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutbook.functions.text import norm_name
from scoutbook.plans.matches import TEAM_KEY, current_matches
from scoutbook.plans.sheets import LINES_PER_SHEET, SQUAD_SIZE, first_loads
from scoutbook.sources.tables import read_table

FORM_MATCHES = 5


def _points(scored: Column, conceded: Column) -> Column:
    """3 for a win, 1 for a draw, 0 for a defeat; null without both goal counts."""
    return F.when(scored > conceded, 3).when(scored == conceded, 1).when(scored < conceded, 0)


def match_previews(results: DataFrame) -> DataFrame:
    """Form, rest days and earlier meetings of both teams, as known before kick-off.

    Results are gathered per team and kick-off time first. A match then looks
    only at earlier times, so matches that kick off together never see each
    other.
    """
    columns = ["league", "season", "match_date", "home_team", "away_team", "home_goals", "away_goals"]
    matches = current_matches(results, columns).withColumns({c: norm_name(c) for c in ("home_team", "away_team")})
    matches = matches.where(~F.col("home_team").eqNullSafe(F.col("away_team")))
    home_goals, away_goals = F.col("home_goals"), F.col("away_goals")

    def side(name: str, points: Column) -> Column:
        return F.struct(F.lit(name).alias("side"), F.col(f"{name}_team").alias("team"), points.alias("points"))

    both = F.array(side("home", _points(home_goals, away_goals)), side("away", _points(away_goals, home_goals)))
    known = F.col("points").isNotNull()
    of_day = matches.select("league", "match_date", "match_id", F.inline(both)).groupBy("league", "team", "match_date").agg(
        F.array_sort(F.collect_list(F.when(known, F.struct("match_id", "points")))).alias("played"),
        F.collect_list(F.struct("match_id", "side")).alias("fixtures"),
    )
    team = Window.partitionBy("league", "team")
    with_result = F.size("played") > 0
    recent = Window.partitionBy("league", "team", "any").orderBy("match_date").rowsBetween(1 - FORM_MATCHES, 0)
    before = team.orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.slice(F.reverse(F.flatten(F.collect_list("played").over(recent))), 1, FORM_MATCHES)
    states = of_day.withColumn("any", with_result).withColumn("state", F.when(F.col("any"), F.struct("match_date", latest.alias("form"))))
    seen = states.withColumn("last", F.last("state", ignorenulls=True).over(before))
    form = F.coalesce(F.aggregate("last.form", F.lit(0), lambda total, match: total + match.points), F.lit(0))
    rest = F.floor((F.unix_micros("match_date") - F.unix_micros("last.match_date")) / 86_400_000_000).cast("int")
    of_side = seen.select(form.alias("form"), rest.alias("rest"), F.inline("fixtures")).groupBy("match_id").agg(
        *[F.max(F.when(F.col("side") == s, F.col(c))).alias(f"{s}_{c}") for c in ("form", "rest") for s in ("home", "away")]
    )

    first, second = F.least("home_team", "away_team"), F.greatest("home_team", "away_team")
    winner = F.when(home_goals > away_goals, F.col("home_team")).when(home_goals < away_goals, F.col("away_team"))
    earlier = Window.partitionBy("league", "first", "second").orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    meetings = matches.select("league", "match_date", "match_id", first.alias("first"), second.alias("second"), "home_goals", "away_goals", winner.alias("winner"))
    meetings = meetings.groupBy("league", "first", "second", "match_date").agg(
        F.collect_list("match_id").alias("ids"),
        F.count_if(home_goals.isNotNull() & away_goals.isNotNull()).alias("n"),
        F.count_if(F.col("winner") == F.col("first")).alias("by_first"),
        F.count_if(F.col("winner") == F.col("second")).alias("by_second"),
    )
    sums = [F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("n", "by_first", "by_second")]
    met = meetings.select("first", "ids", *sums).select("first", "n", "by_first", "by_second", F.explode("ids").alias("match_id"))
    home_first = F.col("home_team") == F.col("first")
    return matches.join(of_side, "match_id").join(met, "match_id").select(
        "match_id", "league", "season", "match_date", "home_team", "away_team", "home_form", "away_form",
        F.col("home_rest").alias("home_rest_days"),
        F.col("away_rest").alias("away_rest_days"),
        F.col("n").alias("meetings"),
        F.when(home_first, F.col("by_first")).otherwise(F.col("by_second")).alias("home_won"),
        F.when(home_first, F.col("by_second")).otherwise(F.col("by_first")).alias("away_won"),
    )


def standings_corrections(results: DataFrame, published_after_days: int = 7) -> DataFrame:
    """Teams whose final table entry changed after the table was published.

    The published table knows the rows received up to ``published_after_days``
    after the last match of the league season. Both versions of a match come
    from one aggregation, and both tables from one aggregation per team.
    """
    fields = ["league", "season", "match_date", "home_team", "away_team", "home_goals", "away_goals"]
    rows = results.select("match_id", "received_at", *fields)
    ends = rows.groupBy("league", "season").agg(F.max("match_date").alias("end"))
    in_time = F.col("received_at") <= F.col("end") + F.make_dt_interval(days=F.lit(published_after_days))
    version = F.struct(*fields)
    versions = rows.join(ends, ["league", "season"]).groupBy("match_id").agg(
        F.max_by(version, F.when(in_time, F.col("received_at"))).alias("old"), F.max_by(version, "received_at").alias("new")
    )

    def sides(table: str) -> list[Column]:
        match = F.col(table)
        found = []
        for own, other in (("home", "away"), ("away", "home")):
            scored, conceded = match[f"{own}_goals"], match[f"{other}_goals"]
            found.append(F.struct(
                F.lit(table).alias("table"), match.league.alias("league"), match.season.alias("season"),
                norm_name(match[f"{own}_team"]).alias("team"), scored.alias("scored"), (scored - conceded).alias("diff"),
                _points(scored, conceded).alias("points"), F.struct(match.home_goals, match.away_goals).alias("goals"),
            ))
        return found

    counted = versions.select("match_id", F.inline(F.array(*sides("old"), *sides("new")))).where("points IS NOT NULL")
    tables, figures = ("old", "new"), ("points", "diff", "scored")

    def of(table: str, value: str) -> Column:
        return F.when(F.col("table") == table, F.col(value))

    per_match = counted.groupBy(*TEAM_KEY, "match_id").agg(
        *[F.sum(of(t, c)).alias(f"{t}_{c}") for t in tables for c in figures], *[F.max(of(t, "goals")).alias(f"{t}_goals") for t in tables]
    )
    teams = per_match.groupBy(*TEAM_KEY).agg(
        *[F.sum(f"{t}_{c}").alias(f"{t}_{c}") for t in tables for c in figures],
        F.count_if(~F.col("old_goals").eqNullSafe(F.col("new_goals"))).alias("changed_matches"),
    )
    for t in tables:
        order = [*[F.desc_nulls_last(f"{t}_{c}") for c in figures], F.asc("team")]
        place = F.row_number().over(Window.partitionBy("league", "season").orderBy(*order))
        teams = teams.withColumn(f"{t}_rank", F.when(F.col(f"{t}_points").isNotNull(), place))
    same = [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in ("points", "diff", "rank")]
    return teams.where(~(same[0] & same[1] & same[2])).select(
        *TEAM_KEY, "old_points", "new_points", F.col("old_diff").alias("old_goal_diff"), F.col("new_diff").alias("new_goal_diff"),
        "old_rank", "new_rank", "changed_matches",
    )


def sheet_reconciliation(sheets: DataFrame, results: DataFrame) -> DataFrame:
    """Every match of the feed or the sheets: what each side has, and whether the teams agree.

    All names on a squad's lines equal one team exactly when the smallest and
    the largest of them do, so no list of names is gathered.
    """
    lines = first_loads(sheets, ["match_id", "sheet_file", "row_no", "team", "loaded_at"]).withColumn("team", norm_name("team"))
    squads = {"home": F.col("row_no").between(0, SQUAD_SIZE - 1), "away": F.col("row_no").between(SQUAD_SIZE, LINES_PER_SHEET - 1)}
    found = []
    for squad, own in squads.items():
        name = F.when(own & (F.col("team") != ""), F.col("team"))
        found += [F.count_if(own).alias(f"{squad}_lines"), F.min(name).alias(f"{squad}_min"), F.max(name).alias(f"{squad}_max")]
    # files are counted through sums per file, which stay small beside the lines
    per_file = lines.groupBy("match_id", "sheet_file").agg(*found)
    per_match = per_file.groupBy("match_id").agg(
        F.count("*").alias("sheets"),
        *[f(f"{s}_{c}").alias(f"{s}_{c}") for s in squads for c, f in (("lines", F.sum), ("min", F.min), ("max", F.max))],
    )
    matches = current_matches(results, ["league", "season", "match_date", "home_team", "away_team"]).withColumn("in_results", F.lit(True))

    def agrees(squad: str) -> Column:
        team = norm_name(f"{squad}_team")
        return ((F.col(f"{squad}_min") == team) & (F.col(f"{squad}_max") == team)).alias(f"{squad}_agrees")

    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("sheets", "home_lines", "away_lines")]
    return matches.join(per_match, "match_id", "full").select(
        "match_id", F.coalesce("in_results", F.lit(False)).alias("in_results"), "league", "season", "match_date",
        *counts, agrees("home"), agrees("away"),
    )


def run_match_previews(spark: SparkSession, folder: str) -> DataFrame:
    return match_previews(read_table(spark, folder, "match_results"))


def run_standings_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return standings_corrections(read_table(spark, folder, "match_results"))


def run_sheet_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return sheet_reconciliation(read_table(spark, folder, "match_sheets"), read_table(spark, folder, "match_results"))
