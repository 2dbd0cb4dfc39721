"""Influence rankings straight from a folder of sheet files, without a results feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutbook.functions.sheets import played_flag, whole_accuracy, whole_minutes
from scoutbook.functions.text import norm_name
from scoutbook.plans.sheets import LINES_PER_SHEET, SQUAD_SIZE, load_sheet_folder, player_sums, rank_influence
from scoutbook.sources.storage import publish


def squad_ranking(lines: DataFrame, k: int = 30) -> DataFrame:
    """Top ``k`` players by influence per folder and team, from typed sheet lines.

    A squad's team is the name found most often on its lines, the smallest of
    those found equally often. It is found beside the lines, which are gone
    through once.
    """
    lines = lines.where(F.col("row_no").between(0, LINES_PER_SHEET - 1)).select(
        "sheet_file",
        (F.col("row_no") < SQUAD_SIZE).alias("home"),
        F.regexp_extract("sheet_file", "^(.*)/", 1).alias("league"),
        F.lit("").alias("season"),
        norm_name("team").alias("name"),
        norm_name("player").alias("player"),
        whole_minutes("minutes_text").alias("minutes"),
        "passes",
        whole_accuracy("accuracy_text").alias("accuracy"),
        "recoveries",
    )
    squad = ["sheet_file", "home"]
    lines = lines.repartition(*squad).withColumn("n", -F.count("*").over(Window.partitionBy(*squad, "name")))
    found = F.min(F.when(F.col("name").isNotNull(), F.struct("n", "name"))).over(Window.partitionBy(*squad))
    appearances = lines.withColumn("team", found["name"]).where("player IS NOT NULL").withColumn("played", played_flag("minutes"))
    ranked = rank_influence(player_sums(appearances), k)
    return ranked.withColumnRenamed("league", "folder").drop("season")


def report_squads(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Reads every sheet file under ``folder`` and writes the ranking to ``target``."""
    return publish(squad_ranking(load_sheet_folder(spark, folder)), target)
