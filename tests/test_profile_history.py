"""Profile versions against a plain walk through the reads, in one delivery and in several."""

from __future__ import annotations

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from scoutbook.plans import profile_history as H
from scoutbook.sources.tables import read_table


def _walked(profiles):
    reads = sorted({(r.player_id, r.scraped_at, tuple(r[c] for c in H.TEXTS)) for r in profiles.collect()}, key=lambda r: r[:2])
    found = []
    for player, of_player in groupby(reads, key=lambda r: r[0]):
        runs = [list(run) for _, run in groupby(of_player, key=lambda r: r[2])]
        ends = [run[0][1] for run in runs[1:]] + [None]
        found += [(player, i + 1, run[0][1], end, len(run), *run[0][2]) for i, (run, end) in enumerate(zip(runs, ends))]
    return found


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_late_reads_find_their_place(spark, request, scale, tmp_path):
    profiles = read_table(spark, request.getfixturevalue(scale), "squad_profiles")
    part = F.pmod(F.xxhash64("player_id", "scraped_at"), F.lit(3))
    for batch in range(3):
        history = H.add_reads(profiles.where((part == batch) | (part == 0)), str(tmp_path), batch)
    by_version = lambda r: r[:2]
    assert sorted(map(tuple, history.collect()), key=by_version) == _walked(profiles)
