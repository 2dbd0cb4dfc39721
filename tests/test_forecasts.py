"""Match forecasts: which matches, from what, and how good."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from scoutbook.plans.forecasts import OUTCOMES, forecast_matches
from scoutbook.plans.matches import current_matches
from scoutbook.sources.tables import read_table


def _outcome(row):
    if row.home_goals is None or row.away_goals is None:
        return None
    return 0 if row.home_goals > row.away_goals else 1 if row.home_goals == row.away_goals else 2


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_latest_fifth_is_forecast_well(spark, request, tmp_path, scale):
    results = read_table(spark, request.getfixturevalue(scale), "match_results")
    matches = sorted(current_matches(results).collect(), key=lambda r: r.match_date)
    cutoff = matches[-(-4 * len(matches) // 5) - 1].match_date
    found = {r.match_id: r for r in forecast_matches(results, str(tmp_path / "model")).collect()}
    assert set(found) == {r.match_id for r in matches if r.match_date > cutoff}
    assert all(abs(sum(r[o] for o in OUTCOMES) - 1) < 1e-9 and min(r[o] for o in OUTCOMES) >= 0 for r in found.values())

    learned = Counter(_outcome(r) for r in matches if r.match_date <= cutoff and _outcome(r) is not None)
    seen = [(r.match_id, _outcome(r)) for r in matches if r.match_date > cutoff and _outcome(r) is not None]
    loss = -sum(math.log(found[m][OUTCOMES[o]]) for m, o in seen) / len(seen)
    shares = -sum(math.log(learned[o] / learned.total()) for _, o in seen) / len(seen)
    assert loss < shares + 0.01
    PipelineModel.load(str(tmp_path / "model"))

    # nothing that happened after the cutoff may matter
    late = F.col("match_date") > F.lit(cutoff)
    changed = results.withColumn("home_goals", F.when(late, 9).otherwise(F.col("home_goals")))
    again = {r.match_id: r for r in forecast_matches(changed).collect()}
    assert all(abs(again[m][o] - found[m][o]) < 1e-9 for m in found for o in OUTCOMES)


def test_no_matches(spark, tiny):
    assert forecast_matches(read_table(spark, tiny, "match_results").limit(0)).collect() == []
