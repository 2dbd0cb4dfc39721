"""CSV deliveries become typed tables that other jobs can read."""

from __future__ import annotations

import pytest
from scoutbook.plans.deliveries import import_delivery
from scoutbook.sources.tables import PLAYER_PROFILES

# made up for the test: texts that a careless reader would change
LINES = [
    ";".join(PLAYER_PROFILES.names),
    '7;"Ana; ""la"" Ñu\nsegunda línea"; C\\D ;"";1,85 m;72 kg;;"2005 (Club\tX)";12;2020-01-02T03:04:05.000007Z',
    '7;"Ana; ""la"" Ñu\nsegunda línea"; C\\D ;"";1,85 m;72 kg;;"2005 (Club\tX)";12;2020-01-02T03:04:05.000007Z',
]


def _deliver(folder, lines):
    folder.mkdir()
    (folder / "a.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (folder / "b.csv").write_text("\n".join([lines[0], "8;Eva;;;;;;;;2021-01-01T00:00:00.000000Z"]) + "\n", encoding="utf-8")
    return {"player_profiles": str(folder)}


def test_unfit_value_stops_the_import(spark, tmp_path):
    lines = [*LINES, "nine;Eva;;;;;;;;"]
    with pytest.raises(Exception, match="(?i)malformed"):
        import_delivery(spark, _deliver(tmp_path / "csv", lines), str(tmp_path / "tables"))
