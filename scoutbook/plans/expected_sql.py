"""Statements in DuckDB SQL that state what a job returns.

Each ``.sql`` file beside this module is named for what it computes and reads
the raw tables as views under their own names. The tests run them and compare
the Spark jobs with their rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def expected_sql(name: str) -> str:
    """The statement ``name`` (file ``name.sql`` beside this module)."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
