"""Player and team reports over several tables, checked against SQL."""

from __future__ import annotations

import pytest

from scoutbook.plans import matches, player_names


def test_candidates_for_null_and_blank_names(spark):
    # made-up names
    sheets = spark.createDataFrame([(None,), (None,), ("",), ("  ",), ("Ana  Muñoz",), ("ANA  MUÑOZ ",), ("Eva",), ("Rosalía",)], "player string")
    profiles = spark.createDataFrame([(None,), ("ana munoz",), ("Ev",), ("Ev",), ("x",)], "name string")
    got = {tuple(r) for r in player_names.unmatched_candidates(sheets, profiles).collect()}
    assert got == {("", "x", 1), ("ana  muñoz", "ana munoz", 0), ("eva", "ev", 1), ("rosalía", None, None)}
    nobody = sheets.where("player IS NULL")
    assert player_names.unmatched_candidates(nobody, profiles).collect() == []
    assert player_names.unmatched_candidates(sheets, profiles.where("name IS NULL")).count() == 4
