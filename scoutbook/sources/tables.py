"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema avoids an inference pass over the data and
makes a drifted file fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MATCH_RESULTS = _schema(
    ("match_id", _L), ("league", _S), ("season", _S), ("match_date", _TS),
    ("home_team", _S), ("away_team", _S), ("home_goals", _I), ("away_goals", _I),
    ("full_time_result", _S), ("half_time_result", _S),
    ("home_shots", _I), ("away_shots", _I), ("home_on_target", _I), ("away_on_target", _I),
    ("home_fouls", _I), ("away_fouls", _I), ("home_yellows", _I), ("away_yellows", _I),
    ("home_reds", _I), ("away_reds", _I), ("received_at", _TS),
)

MATCH_SHEETS = _schema(
    ("match_id", _L), ("sheet_file", _S), ("row_no", _I), ("team", _S),
    ("shirt_number", _I), ("role", _S), ("player", _S), ("minutes_text", _S),
    ("passes", _I), ("accuracy_text", _S), ("recoveries", _I), ("loaded_at", _TS),
)

SHEET_LINES = _schema(("file_name", _S), ("line_no", _I), ("line", _S))

PLAYER_PROFILES = _schema(
    ("player_id", _L), ("name", _S), ("club", _S), ("position_text", _S),
    ("height_text", _S), ("weight_text", _S), ("debut_text", _S),
    ("sport_debut_text", _S), ("goals_text", _S), ("scraped_at", _TS),
)

POSITION_ALIASES = _schema(("alias", _S), ("position", _S))

# The figures of a driver career, in file order; all delivered as text.
CAREER_FIGURES = (
    "races", "seasons", "avg_grid", "avg_finish", "avg_gain", "win_pct", "pole_pct",
    "podium_pct", "fastest_lap_pct", "dnf_pct", "wins", "poles", "podiums",
    "fastest_laps", "dnfs", "laps", "laps_led", "debut", "retired", "champion",
    "best_car", "best_car_pct", "points_per_race", "mate_wins", "mate_losses",
    "mate_pct", "titles", "points",
)

DRIVER_CAREERS = _schema(("driver_id", _L), ("name", _S), *[(f, _S) for f in CAREER_FIGURES])

SCHEMAS: dict[str, T.StructType] = {
    "match_results": MATCH_RESULTS,
    "match_sheets": MATCH_SHEETS,
    "sheet_lines": SHEET_LINES,
    "player_profiles": PLAYER_PROFILES,
    "squad_profiles": PLAYER_PROFILES,
    "position_aliases": POSITION_ALIASES,
    "driver_careers": DRIVER_CAREERS,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a table folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one parquet table of a folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
