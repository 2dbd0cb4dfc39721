"""Previews, corrections and sheet reconciliation against independent SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scoutbook.plans import match_reports as R
from scoutbook.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_rows, expected


@pytest.mark.parametrize("scale", ["small", "odd"])
@pytest.mark.parametrize(
    "name,job",
    [
        ("match_previews", R.run_match_previews),
        ("standings_corrections", R.run_standings_corrections),
        ("match_sheet_reconciliation", R.run_sheet_reconciliation),
    ],
)
def test_against_sql(spark, request, scale, name, job):
    folder = request.getfixturevalue(scale)
    assert_same_rows(job(spark, folder), duck_rows(folder, expected(name)))


def test_no_corrections_without_late_rows(spark, small):
    results = read_table(spark, small, "match_results")
    at_once = results.dropDuplicates(["match_id"]).withColumn("received_at", F.col("match_date"))
    assert R.standings_corrections(at_once).count() == 0
