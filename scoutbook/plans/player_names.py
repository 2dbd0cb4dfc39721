"""Players on match sheets whose profile is filed under a slightly different name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scoutbook.functions.text import WHITESPACE, norm_name
from scoutbook.sources.tables import read_table


@F.pandas_udf(StringType())
def without_accents(names: pd.Series) -> pd.Series:
    """Names without the combining marks of their canonical decomposition: ``ñ`` becomes ``n``."""
    return names.map(
        lambda name: "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M"),
        na_action="ignore",
    )


def _names(table: DataFrame, column: str, name: str) -> DataFrame:
    """The different names of a column, trimmed and in lower case, without null ones.

    Nulls are left out first and the result is declared free of them. Else the
    planner adds null checks that work every name out a second time.
    """
    present = table.where(F.col(column).isNotNull())
    return present.select(F.coalesce(norm_name(column), F.lit("")).alias(name)).distinct()


def _with_variants(names: DataFrame) -> DataFrame:
    """Adds ``plain``, the form to compare, and one row for each ``variant`` of it.

    Variants are hashes of the form itself and of the form less any one
    character. Two names that differ by one insertion, deletion or replacement
    always have one in common, wherever they differ.
    """
    name = names.columns[0]
    plain = without_accents(F.regexp_replace(name, f"{WHITESPACE}+", " "))
    # never null, as in _names: a null check would remove the accents before equal names are merged
    plain = names.withColumn("plain", F.coalesce(plain, F.lit("")))
    less_one = F.transform(
        F.sequence(F.lit(0), F.char_length("plain")),
        lambda i: F.xxhash64(F.concat(F.substring("plain", F.lit(1), i - 1), F.substring("plain", i + 1, F.char_length("plain")))),
    )
    return plain.withColumn("variant", F.explode(F.array_distinct(less_one)))


def unmatched_candidates(sheets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profile names that nearly equal the name of a sheet player without a profile.

    One row per player and profile name that differ by accents, blanks and at
    most one character; ``distance`` counts that character. A player without
    any such name has one row with nulls.
    """
    players, names = _names(sheets, "player", "player"), _names(profiles, "name", "profile_name")
    unmatched = players.join(names, players["player"] == names["profile_name"], "left_anti")
    left = _with_variants(unmatched).withColumnRenamed("plain", "wanted")
    near = left.join(_with_variants(names), "variant").withColumn("distance", F.levenshtein("wanted", "plain", 1))
    near = near.where("distance >= 0").select("player", "profile_name", "distance").distinct()
    return unmatched.join(near, "player", "left")


def run_unmatched_player_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_candidates(read_table(spark, folder, "match_sheets"), read_table(spark, folder, "squad_profiles"))
