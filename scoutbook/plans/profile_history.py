"""Every version of a player's profile with the time it held.

All reads are kept in a table of their own. A read that arrives late finds its
place there, and the history of its player is told anew from all reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutbook.operators.versions import latest_by
from scoutbook.sources.storage import new_run_dir, publish
from scoutbook.sources.tables import PLAYER_PROFILES, read_table
from scoutbook.streaming.versions import CurrentTable

TEXTS = ["name", "club", "position_text", "height_text", "weight_text", "debut_text", "sport_debut_text", "goals_text"]


def profile_versions(reads: DataFrame) -> DataFrame:
    """One row per player and version: the longest run of reads that agree in all texts."""
    reads = latest_by(reads.select("player_id", "scraped_at", *TEXTS), ["player_id", "scraped_at"], "scraped_at")
    by_time = Window.partitionBy("player_id").orderBy("scraped_at")
    texts = F.struct(*TEXTS)
    starts = F.lag("scraped_at").over(by_time).isNull() | ~texts.eqNullSafe(F.lag(texts).over(by_time))
    numbered = reads.withColumn("starts", starts).withColumn("version", F.count_if("starts").over(by_time).cast("int"))
    versions = numbered.groupBy("player_id", "version").agg(
        F.min("scraped_at").alias("valid_from"), F.count("*").alias("reads"), F.first(texts).alias("texts")
    )
    next_start = F.lead("valid_from").over(Window.partitionBy("player_id").orderBy("version"))
    return versions.select("player_id", "version", "valid_from", next_start.alias("valid_to"), "reads", "texts.*")


def add_reads(profiles: DataFrame, state: str, batch_id: int) -> DataFrame:
    """Adds a delivery of reads to those under ``state`` and writes the history of all.

    Deliveries are numbered from 0. They may come in any order and overlap.
    """
    spark = profiles.sparkSession
    reads = CurrentTable(spark, f"{state}/reads", PLAYER_PROFILES, ["player_id", "scraped_at"], "scraped_at", spread=["player_id"])
    reads.upsert(profiles, batch_id)
    return publish(profile_versions(reads.read()), f"{state}/history/after={batch_id}")


def run_player_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    return add_reads(read_table(spark, folder, "squad_profiles"), new_run_dir(spark, "profile-history"), 0)
