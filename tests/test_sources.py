"""CSV readers and declared-schema table reads: exact round trips."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from scoutbook.sources.csv import csv_delimited, csv_inferred, csv_strings, csv_typed
from scoutbook.sources.sheet_files import read_sheet_lines
from scoutbook.sources.tables import MATCH_RESULTS, POSITION_ALIASES, read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_csv_round_trips(spark, small):
    results = read_table(spark, small, "match_results").select(
        "match_id", "league", "home_team", "home_goals", "home_shots"
    ).where(F.col("home_goals").isNotNull() & F.col("home_shots").isNotNull())
    path = tempfile.mkdtemp(prefix="csv-") + "/results"
    results.write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    inferred = csv_inferred(spark, path)
    assert dict(inferred.dtypes)["home_goals"] == "int"
    assert _rows(inferred.select(*results.columns)) == _rows(results)
    texts = csv_strings(spark, path)
    assert all(t == "string" for _, t in texts.dtypes)
    typed = csv_typed(spark, path, results.schema)
    assert _rows(typed) == _rows(results)


def test_semicolon_csv(spark, small):
    aliases = read_table(spark, small, "position_aliases")
    path = tempfile.mkdtemp(prefix="csv-") + "/aliases"
    aliases.write.options(header=True, sep=";", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    back = csv_delimited(spark, path, sep=";")
    assert back.columns == POSITION_ALIASES.fieldNames()
    assert _rows(back) == _rows(aliases)


def test_declared_schema(spark, small):
    df = read_table(spark, small, "match_results")
    assert df.schema == MATCH_RESULTS
    assert df.count() > 0


@pytest.mark.parametrize("folder", ["sheets", "./sheets/", "other/../sheets", "{absolute}/sheets", "file:{absolute}/sheets"])
def test_sheet_names_are_relative_to_any_spelling_of_the_folder(spark, tmp_path, folder):
    working = spark.sparkContext._jvm.java.lang.System.getProperty("user.dir")
    for name in ("x.csv", "2020/sheets/x.csv", "a b+c.csv"):
        file = tmp_path / "sheets" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("head\n")
    (tmp_path / "other").mkdir()
    folder = folder.format(absolute=tmp_path) if "{" in folder else f"{os.path.relpath(tmp_path, working)}/{folder}"
    assert sorted(r.file_name for r in read_sheet_lines(spark, folder).collect()) == ["2020/sheets/x.csv", "a b+c.csv", "x.csv"]
