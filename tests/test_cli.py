"""The command line runs a named job and writes its result."""

from __future__ import annotations

import tempfile

import pytest

from scoutbook.__main__ import main, resolve
from scoutbook.plans import matches as M
from scoutbook.sources.tables import read_table


def test_cli_writes_the_job_result(spark, small):
    out = tempfile.mkdtemp(prefix="cli-") + "/standings"
    main(["plans.matches.run_half_time_standings", small, "--out", out])
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    want = sorted(map(tuple, M.half_time_standings(read_table(spark, small, "match_results")).collect()))
    assert got == want


def test_cli_rejects_other_names():
    with pytest.raises(SystemExit):
        resolve("plans.matches.current_matches")
    with pytest.raises(SystemExit):
        resolve("os.path.run_join")
