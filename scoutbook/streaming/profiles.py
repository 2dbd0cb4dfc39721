"""The current profile of every player, kept as scrapes stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoutbook.sources.storage import new_run_dir
from scoutbook.sources.tables import PLAYER_PROFILES
from scoutbook.streaming.sources import stream_files
from scoutbook.streaming.versions import CurrentTable, start_upserts


def _table(spark: SparkSession, state: str) -> CurrentTable:
    return CurrentTable(spark, f"{state}/profiles", PLAYER_PROFILES, ["player_id"], "scraped_at")


def stream_latest_profiles(stream: DataFrame, state: str):
    """Start the upsert stream; the table is ``latest_profiles_table(spark, state)``."""
    return start_upserts(stream, _table(stream.sparkSession, state).upsert, f"{state}/checkpoint")


def latest_profiles_table(spark: SparkSession, state: str) -> DataFrame:
    return _table(spark, state).read()


def run_player_profiles_stream_latest(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "player_profiles_stream_latest")
    stream = stream_files(spark, folder, PLAYER_PROFILES, "player_profiles.parquet")
    stream_latest_profiles(stream, run).awaitTermination()
    return latest_profiles_table(spark, run)
