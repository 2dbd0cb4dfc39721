"""Team tables from a results feed.

The feed delivers one row per match version: copies, later corrections and
late arrivals. Every table here starts from the *current* matches (the latest
version of each match), unfolds each match into one row per side, and
aggregates those side rows once per (league, season, team). One scan, one
deduplicating aggregation, one reshaping projection and one grouped
aggregation serve every table; no table is built by joining per-side
aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutbook.functions.numbers import round_ratio
from scoutbook.functions.text import norm_name, utrim
from scoutbook.operators.ranking import top_k_per_group, with_rank
from scoutbook.operators.versions import latest_by
from scoutbook.sources.tables import MATCH_RESULTS, read_table

TEAM_KEY = ["league", "season", "team"]

COUNT_COLUMNS = [
    "home_goals", "away_goals", "home_shots", "away_shots", "home_on_target", "away_on_target",
    "home_fouls", "away_fouls", "home_yellows", "away_yellows", "home_reds", "away_reds",
]

#: Validity rules of a match row, in report order.
RULES = ["missing_score", "negative_count", "on_target_above_shots", "bad_half_time", "same_team", "late"]

#: Days after kick-off beyond which a delivered row counts as late.
LATE_AFTER_DAYS = 7


#: Columns the team tables read; the rest of a row is never carried.
SIDE_COLUMNS = [
    "match_id", "league", "season", "match_date", "home_team", "away_team", "half_time_result",
    "full_time_result", *COUNT_COLUMNS, "received_at",
]


def current_matches(results: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The latest version of every match (greatest ``received_at``).

    ``columns`` limits the carried columns (``match_id`` and ``received_at``
    are always kept): pruning before the deduplication keeps unused columns
    out of the scan and the shuffle.
    """
    if columns is not None:
        keep = ["match_id", *[c for c in columns if c not in ("match_id", "received_at")], "received_at"]
        results = results.select(*keep)
    return latest_by(results, ["match_id"], "received_at")


def half_time_code(c: Column | str = "half_time_result") -> Column:
    """Half-time result trimmed and upper-cased."""
    return F.upper(utrim(c))


def half_time_points(code: Column, side: str) -> Column:
    """3 for the side leading at the break, 1 each on a draw, 0 behind; else null."""
    lead = "H" if side == "home" else "A"
    trail = "A" if side == "home" else "H"
    return (
        F.when(code == lead, F.lit(3))
        .when(code == "D", F.lit(1))
        .when(code == trail, F.lit(0))
    )


def side_rows(matches: DataFrame) -> DataFrame:
    """Two rows per match, one per side, with that side's own figures.

    Team names are trimmed of Unicode white space and lower-cased. Built with
    ``inline`` over a two-element array: a narrow projection, no shuffle.
    Figures whose columns ``matches`` does not carry are null, so each table
    can read only the columns it uses.
    """
    present = set(matches.columns)

    def col(name: str) -> Column:
        return F.col(name) if name in present else F.lit(None).cast(MATCH_RESULTS[name].dataType)

    code = half_time_code(col("half_time_result"))
    full_time = half_time_code(col("full_time_result"))

    def side(s: str, o: str) -> Column:
        return F.struct(
            F.lit(s).alias("side"),
            norm_name(f"{s}_team").alias("team"),
            norm_name(f"{o}_team").alias("opponent"),
            col(f"{s}_goals").alias("goals_for"),
            col(f"{o}_goals").alias("goals_against"),
            col(f"{s}_shots").alias("shots"),
            col(f"{s}_on_target").alias("on_target"),
            col(f"{s}_fouls").alias("fouls"),
            col(f"{s}_yellows").alias("yellows"),
            col(f"{s}_reds").alias("reds"),
            half_time_points(code, s).alias("ht_points"),
            half_time_points(full_time, s).alias("ft_points"),
        )

    return matches.select(
        "match_id", "league", "season", col("match_date").alias("match_date"),
        F.inline(F.array(side("home", "away"), side("away", "home"))),
    )


def team_match_facts(results: DataFrame) -> DataFrame:
    """One row per current match and side."""
    return side_rows(current_matches(results, SIDE_COLUMNS)).select(
        "match_id", "side", "league", "season", "match_date", "team", "opponent",
        "goals_for", "goals_against", "shots", "on_target", "fouls", "yellows", "reds", "ht_points",
    )


def _sides(results: DataFrame, *figures: str) -> DataFrame:
    """Side rows of the current matches, carrying only the named source columns."""
    base = ["league", "season", "home_team", "away_team"]
    return side_rows(current_matches(results, base + list(figures)))


_SHOTS = ("home_shots", "away_shots", "home_on_target", "away_on_target")
_CARDS = ("home_fouls", "away_fouls", "home_yellows", "away_yellows")
_GOALS = ("home_goals", "away_goals")
_HALF_TIME = ("half_time_result",)


def _is_home() -> Column:
    return F.col("side") == "home"


def _team_aggregates(sides: DataFrame) -> DataFrame:
    """Every per-team sum the tables need, in one grouped aggregation."""
    home, away = _is_home(), ~_is_home()
    return sides.groupBy(*TEAM_KEY).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(home).alias("home_matches"),
        F.count_if(away & F.col("team").eqNullSafe(F.col("opponent"))).alias("against_itself"),
        F.sum(F.when(home, F.col("on_target"))).alias("home_on_target"),
        F.sum(F.when(home, F.col("shots"))).alias("home_shots"),
        F.sum(F.when(away, F.col("on_target"))).alias("away_on_target"),
        F.sum(F.when(away, F.col("shots"))).alias("away_shots"),
        F.sum(F.coalesce(F.col("fouls"), F.lit(0))).cast("bigint").alias("fouls"),
        F.sum(F.coalesce(F.col("yellows"), F.lit(0))).cast("bigint").alias("yellows"),
        F.count_if(F.col("goals_against") == 0).alias("clean_sheets"),
        F.sum(F.coalesce(F.col("ht_points"), F.lit(0))).cast("bigint").alias("ht_points"),
    )


def _accuracy(on_target: str, shots: str) -> Column:
    return round_ratio(F.col(on_target) * 100, F.col(shots), 2)


def team_shot_accuracy(results: DataFrame) -> DataFrame:
    """100 × shots on target / shots per team season, home and away apart."""
    agg = _team_aggregates(_sides(results, *_SHOTS))
    return agg.select(
        *TEAM_KEY,
        _accuracy("home_on_target", "home_shots").alias("home_accuracy"),
        _accuracy("away_on_target", "away_shots").alias("away_accuracy"),
    )


def team_fouls_per_card(results: DataFrame) -> DataFrame:
    """Own fouls per own yellow card per team season, both sides together."""
    agg = _team_aggregates(_sides(results, *_CARDS))
    return agg.select(*TEAM_KEY, "fouls", "yellows", round_ratio("fouls", "yellows", 2).alias("fouls_per_card"))


def team_clean_sheets(results: DataFrame) -> DataFrame:
    """Matches without conceding per team season; teams without one are absent."""
    agg = _team_aggregates(_sides(results, *_GOALS))
    return agg.where(F.col("clean_sheets") > 0).select(*TEAM_KEY, "clean_sheets")


def half_time_table(results: DataFrame) -> DataFrame:
    """Full half-time league table: points and rank of every team season."""
    agg = _team_aggregates(_sides(results, *_HALF_TIME))
    ranked = with_rank(agg, ["league", "season"], [F.col("ht_points").desc(), F.col("team").asc()])
    return ranked.select(*TEAM_KEY, F.col("ht_points").alias("points"), F.col("rank").cast("int"))


def half_time_standings(results: DataFrame, k: int = 4) -> DataFrame:
    """Top ``k`` of each league-season table on half-time results."""
    agg = _team_aggregates(_sides(results, *_HALF_TIME))
    top = top_k_per_group(agg, ["league", "season"], [F.col("ht_points").desc(), F.col("team").asc()], k)
    return top.select("league", "season", F.col("rank").cast("int"), "team", F.col("ht_points").alias("points"))


def season_team_report(results: DataFrame) -> DataFrame:
    """All team tables side by side, one row per team season."""
    agg = _team_aggregates(_sides(results, *_SHOTS, *_CARDS, *_GOALS, *_HALF_TIME))
    ranked = with_rank(agg, ["league", "season"], [F.col("ht_points").desc(), F.col("team").asc()], "ht_rank")
    return ranked.select(
        *TEAM_KEY,
        "matches",
        _accuracy("home_on_target", "home_shots").alias("home_accuracy"),
        _accuracy("away_on_target", "away_shots").alias("away_accuracy"),
        round_ratio("fouls", "yellows", 2).alias("fouls_per_card"),
        "clean_sheets",
        "ht_points",
        F.col("ht_rank").cast("int"),
    )


def team_totals_by_level(results: DataFrame) -> DataFrame:
    """The team figures totalled per team, per league season, per league and overall.

    Sums per team season are taken first, so only these few rows are totalled
    at each level. A match counts once wherever both of its sides meet.
    """
    agg = _team_aggregates(_sides(results, *_SHOTS, *_CARDS, *_GOALS, *_HALF_TIME))
    sums = [c for c in agg.columns if c not in TEAM_KEY]
    keys = [F.col(c) for c in TEAM_KEY]
    league, season, team = keys
    totals = agg.groupingSets([[league, team], [league, season], [league], []], *keys).agg(
        F.grouping("league").alias("_no_league"),
        F.grouping("season").alias("_no_season"),
        F.grouping("team").alias("_no_team"),
        *[F.sum(c).alias(c) for c in sums],
    )
    of_team = F.col("_no_team") == 0
    level = F.when(of_team, "team").when(F.col("_no_season") == 0, "league_season").when(F.col("_no_league") == 0, "league")
    return totals.select(
        F.coalesce(level, F.lit("all")).alias("level"),
        *TEAM_KEY,
        F.when(of_team, F.col("matches") - F.col("against_itself")).otherwise(F.col("home_matches")).alias("matches"),
        _accuracy("home_on_target", "home_shots").alias("home_accuracy"),
        _accuracy("away_on_target", "away_shots").alias("away_accuracy"),
        round_ratio("fouls", "yellows", 2).alias("fouls_per_card"),
        "clean_sheets",
        "ht_points",
    )


def season_progress(results: DataFrame) -> DataFrame:
    """Running points, goal difference and table position of each team, match by match.

    A team's position after its n-th match is among all teams after their own
    n-th match. Matches without both goal counts are left out.
    """
    sides = _sides(results, "match_date", *_GOALS).where("goals_for IS NOT NULL AND goals_against IS NOT NULL")
    played = Window.partitionBy(*TEAM_KEY).orderBy("match_date", "match_id", F.col("side").desc())
    so_far = played.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    diff = F.col("goals_for") - F.col("goals_against")
    points = F.when(diff > 0, 3).when(diff == 0, 1).otherwise(0)
    running = sides.select(
        *TEAM_KEY,
        F.row_number().over(played).alias("match_no"),
        "match_id",
        F.sum(points).over(so_far).alias("points"),
        F.sum("goals_for").over(so_far).alias("goals_for"),
        F.sum(diff).over(so_far).alias("goal_diff"),
    )
    order = [F.col("points").desc(), F.col("goal_diff").desc(), F.col("goals_for").desc(), F.col("team").asc()]
    table = Window.partitionBy("league", "season", "match_no").orderBy(*order)
    return running.withColumn("position", F.row_number().over(table))


def full_time_standings(results: DataFrame) -> DataFrame:
    """League table on full-time results, every team of each league-season.

    Points are 3 for a win, 1 for a draw and 0 for a loss, from the full-time
    result trimmed and upper-cased; matches without a readable result count
    in no column but goals. Ranked by points, goal difference and goals
    scored (all descending), then team name.
    """
    sides = _sides(results, *_GOALS, "full_time_result")
    pts = F.col("ft_points")
    agg = sides.groupBy(*TEAM_KEY).agg(
        F.count(pts).alias("played"),
        F.count_if(pts == 3).alias("won"),
        F.count_if(pts == 1).alias("drawn"),
        F.count_if(pts == 0).alias("lost"),
        F.coalesce(F.sum("goals_for"), F.lit(0)).cast("bigint").alias("goals_for"),
        F.coalesce(F.sum("goals_against"), F.lit(0)).cast("bigint").alias("goals_against"),
        F.coalesce(F.sum(pts), F.lit(0)).cast("bigint").alias("points"),
    ).withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
    ranked = with_rank(
        agg,
        ["league", "season"],
        [F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(), F.col("team").asc()],
    )
    return ranked.select(
        *TEAM_KEY, F.col("rank").cast("int"), "played", "won", "drawn", "lost",
        "goals_for", "goals_against", "goal_difference", "points",
    )


def rule_checks(late_after_days: int = LATE_AFTER_DAYS) -> dict[str, Column]:
    """Each validity rule as a predicate that is true when a row breaks it."""
    counts = [F.col(c) for c in COUNT_COLUMNS]
    code = half_time_code()
    return {
        "missing_score": F.col("home_goals").isNull() | F.col("away_goals").isNull(),
        "negative_count": F.coalesce(F.greatest(*[F.coalesce(c < 0, F.lit(False)) for c in counts]), F.lit(False)),
        "on_target_above_shots": F.coalesce(F.col("home_on_target") > F.col("home_shots"), F.lit(False))
        | F.coalesce(F.col("away_on_target") > F.col("away_shots"), F.lit(False)),
        "bad_half_time": F.coalesce(~code.isin("H", "D", "A"), F.lit(False)),
        "same_team": F.coalesce(norm_name("home_team") == norm_name("away_team"), F.lit(False)),
        "late": F.coalesce(
            # an exact duration, independent of the session's time zone
            F.col("received_at") > F.col("match_date") + F.make_dt_interval(days=F.lit(late_after_days)),
            F.lit(False),
        ),
    }


def validity(late_after_days: int = LATE_AFTER_DAYS) -> Column:
    """True when a match row breaks none of the quarantine rules.

    Lateness is reported but does not make a row invalid.
    """
    checks = rule_checks(late_after_days)
    broken = [checks[r] for r in RULES if r != "late"]
    return ~F.greatest(*broken)


def current_with_validity(results: DataFrame) -> DataFrame:
    """Current matches with their 21 columns and the ``valid`` flag."""
    return current_matches(results).select(*MATCH_RESULTS.fieldNames(), validity().alias("valid"))


def validation_report(results: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per league-season and rule: current matches breaking it and their versions.

    ``versions`` counts the distinct ``received_at`` values delivered for those
    matches; a time that several of them share counts once. One aggregation per
    match picks the current version and gathers its few delivery times, so no
    join is needed.
    """
    per_match = results.groupBy("match_id").agg(
        F.max_by(
            F.struct(*[c for c in MATCH_RESULTS.fieldNames() if c != "match_id"]), F.col("received_at")
        ).alias("_v"),
        F.collect_set("received_at").alias("_times"),
    )
    current = per_match.select("match_id", "_v.*", "_times")
    checks = rule_checks(late_after_days)
    broken = F.filter(
        F.array(*[F.when(checks[r], F.lit(r)) for r in RULES]), lambda x: x.isNotNull()
    )
    flagged = current.select("league", "season", "match_id", "_times", F.explode(broken).alias("rule"))
    timed = flagged.select("league", "season", "rule", "match_id", F.explode("_times").alias("_time"))
    return timed.groupBy("league", "season", "rule").agg(
        F.count_distinct("match_id").alias("matches"), F.count_distinct("_time").alias("versions")
    )


# ---------------------------------------------------------------- jobs


def _results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "match_results")


def run_team_match_facts(spark: SparkSession, folder: str) -> DataFrame:
    return team_match_facts(_results(spark, folder))


def run_team_shot_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return team_shot_accuracy(_results(spark, folder))


def run_team_fouls_per_card(spark: SparkSession, folder: str) -> DataFrame:
    return team_fouls_per_card(_results(spark, folder))


def run_team_clean_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return team_clean_sheets(_results(spark, folder))


def run_half_time_standings(spark: SparkSession, folder: str) -> DataFrame:
    return half_time_standings(_results(spark, folder))


def run_season_team_report(spark: SparkSession, folder: str) -> DataFrame:
    return season_team_report(_results(spark, folder))


def run_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return validation_report(_results(spark, folder))


def run_team_totals_by_level(spark: SparkSession, folder: str) -> DataFrame:
    return team_totals_by_level(read_table(spark, folder, "match_results"))


def run_season_progress(spark: SparkSession, folder: str) -> DataFrame:
    return season_progress(read_table(spark, folder, "match_results"))


def run_half_time_table(spark: SparkSession, folder: str) -> DataFrame:
    return half_time_table(_results(spark, folder))


def run_full_time_standings(spark: SparkSession, folder: str) -> DataFrame:
    return full_time_standings(_results(spark, folder))
