"""Chances of home win, draw and away win, learned from the matches played before."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutbook.functions.text import norm_name
from scoutbook.plans.matches import current_matches
from scoutbook.plans.models import keep_model
from scoutbook.sources.tables import read_table

OUTCOMES = ("home_win", "draw", "away_win")

#: Drawn matches added to every team's record, so that a new team counts as average.
ASSUMED_MATCHES = 10

_RECORD = ["strength", "attack", "defence"]
FEATURES = [f"{side}_{figure}" for side in ("home", "away") for figure in _RECORD]


def last_learned_kick_off(matches: DataFrame) -> int | None:
    """Earliest kick-off (``at``) with at least 80% of matches on or before it; None without matches.

    The running total goes over different kick-off times, which the calendar
    bounds, not over matches.
    """
    times = matches.groupBy("at").agg(F.count("*").alias("n"))
    running = times.select("at", F.sum("n").over(Window.orderBy("at")).alias("seen"), F.sum("n").over(Window.partitionBy()).alias("all"))
    return running.where("5 * seen >= 4 * all").agg(F.min("at")).first()[0]


def with_team_records(matches: DataFrame) -> DataFrame:
    """Adds each side's record over its earlier matches: goal difference, goals for and goals against.

    ``matches`` has match_id, league, home_team, away_team, at, home_goals and
    away_goals. Matches without goals count in no record.
    """

    def side(own: str, other: str):
        return F.struct(
            F.lit(own).alias("side"),
            norm_name(f"{own}_team").alias("team"),
            F.col(f"{own}_goals").alias("scored"),
            F.col(f"{other}_goals").alias("conceded"),
        )

    sides = matches.select("match_id", "league", "at", F.inline(F.array(side("home", "away"), side("away", "home"))))
    earlier = Window.partitionBy("league", "team").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    played = F.count(F.col("scored") + F.col("conceded")).over(earlier) + ASSUMED_MATCHES

    def mean(total):
        return F.coalesce(F.sum(total).over(earlier), F.lit(0)) / played

    goals = F.col("scored") - F.col("conceded")
    # three goals for two teams are about the average of a match
    above = {"attack": F.col("scored") - 1.5, "defence": F.col("conceded") - 1.5}
    records = sides.select("match_id", "side", mean(goals).alias("strength"), *[mean(v).alias(k) for k, v in above.items()])
    both = records.groupBy("match_id").agg(
        *[F.max(F.when(F.col("side") == s, F.col(f))).alias(f"{s}_{f}") for s in ("home", "away") for f in _RECORD]
    )
    return matches.join(both, "match_id")


def fit_outcomes(spark: SparkSession, described: DataFrame) -> PipelineModel:
    """A multinomial logistic model of the outcome, from matches with goals and team records.

    One average match of each outcome is added, so no outcome is impossible
    and the model exists even without matches.
    """
    lead = F.col("home_goals") - F.col("away_goals")
    label = F.when(lead > 0, 0.0).when(lead == 0, 1.0).otherwise(2.0).alias("label")
    assumed = spark.range(len(OUTCOMES)).select(F.col("id").cast("double").alias("label"), *[F.lit(0.0).alias(f) for f in FEATURES])
    model = LogisticRegression(family="multinomial", regParam=0.001, maxIter=50)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), model]).fit(
        described.select(label, *FEATURES).union(assumed)
    )


def forecast_matches(results: DataFrame, keep_at: str | None = None) -> DataFrame:
    """Forecast of the latest fifth of matches from those before it.

    Nothing that happened in the forecast matches is used, not even for later
    ones among them. The fitted model is kept at ``keep_at``, or under the
    storage root.
    """
    spark = results.sparkSession
    fields = ["league", "season", "match_date", "home_team", "away_team", "home_goals", "away_goals"]
    matches = current_matches(results, fields).withColumn("at", F.unix_micros("match_date"))
    learned = F.col("at") <= F.lit(last_learned_kick_off(matches)).cast("long")
    known = learned & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    for goals in ("home_goals", "away_goals"):
        matches = matches.withColumn(f"_{goals}", F.when(known, F.col(goals)))
    matches = matches.drop("home_goals", "away_goals").withColumnsRenamed({"_home_goals": "home_goals", "_away_goals": "away_goals"})
    described = with_team_records(matches)
    model = fit_outcomes(spark, described.where("home_goals IS NOT NULL"))
    keep_model(spark, model, "match_forecast", keep_at)
    chances = vector_to_array("probability")
    return model.transform(described.where(~learned)).select(
        "match_id", "league", "season", "match_date", *[chances[i].alias(name) for i, name in enumerate(OUTCOMES)]
    )


def run_match_forecast(spark: SparkSession, folder: str, keep_at: str | None = None) -> DataFrame:
    return forecast_matches(read_table(spark, folder, "match_results"), keep_at)
