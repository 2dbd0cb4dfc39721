"""Squad rankings from folders of sheet files. Names and figures are made up."""

from __future__ import annotations
from scoutbook.plans.squads import report_squads

HEADER = "Equipo;x;y;Nombre jugador;Tiempo en juego;Pases;% efectividad;Pelotas recuperadas \n"


def test_folders_stay_apart(spark, tmp_path):
    for folder, minutes in (("", 10), ("one", 20), ("one/two", 30)):
        (tmp_path / "in" / folder).mkdir(parents=True, exist_ok=True)
        # the first squad has two spellings of its team, and one line without it
        lines = [f" Reds;;; Ann ;{minutes};5;50;1\n", "reds;;;Bo;7;5;50;1\n", ";;;Cy;8;5;50;1\n", "Blues;;;Di;9;5;50;1\n", "reds;;;;9;5;50;1\n"]
        (tmp_path / "in" / folder / "a.csv").write_text(HEADER + "".join(lines))
    found = [
        sorted(tuple(r) for r in report_squads(spark, folder, str(tmp_path / f"out{i}")).collect())
        for i, folder in enumerate([str(tmp_path / "in"), str(tmp_path / "in" / "one" / ".." / "..") + "/in"])
    ]
    assert found[0] == found[1]
    assert {(r[0], r[1]) for r in found[0]} == {("", "reds"), ("one", "reds"), ("one/two", "reds")}
    assert {r[0]: r[5] for r in found[0] if r[3] == "ann"} == {"": 10, "one": 20, "one/two": 30}
    assert len(found[0]) == 12
