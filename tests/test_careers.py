"""Typed driver careers, audits and statistics, checked against SQL."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoutbook.plans import careers as C
from scoutbook.sources.tables import read_table


def _c(sp, f):
    return read_table(sp, f, "driver_careers")


CASES = [
    ("load_driver_careers", lambda sp, f: C.typed_careers(_c(sp, f))),
    ("driver_null_audit", lambda sp, f: C.null_audit(_c(sp, f))),
    ("driver_column_info", lambda sp, f: C.typed_column_info(_c(sp, f))),
    ("describe_driver_features", lambda sp, f: C.describe_features(_c(sp, f))),
    ("champion_correlations", lambda sp, f: C.champion_correlations(_c(sp, f))),
    ("driver_correlation_matrix", lambda sp, f: C.figure_correlation_matrix(_c(sp, f))),
    ("driver_features_long", lambda sp, f: C.features_long(_c(sp, f))),
    ("debut_cohorts", lambda sp, f: C.debut_cohorts(_c(sp, f))),
    ("drivers_named", lambda sp, f: C.drivers_named(_c(sp, f))),
    ("driver_cohort_counts", lambda sp, f: C.cohort_counts(_c(sp, f))),
    ("driver_name_index", lambda sp, f: C.name_index(_c(sp, f))),
]


def test_approx_quantiles_rank_error(spark, small):
    careers = _c(spark, small)
    approx = C.feature_quantiles_approx(careers).collect()
    pdf = C.rescaled_features(C.typed_careers(careers)).toPandas()
    assert len(approx) == 36
    for r in approx:
        values = np.sort(pdf[r.feature].dropna().to_numpy())
        n = len(values)
        lo = np.searchsorted(values, r.value, "left")
        hi = np.searchsorted(values, r.value, "right")
        target = r.p * n
        # some position holding this value lies within 0.01 n of p n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_random_split_share_and_stability(spark, small):
    careers = _c(spark, small)
    a = C.random_split(careers)
    b = C.random_split(careers.repartition(7))
    ra = {r.driver_id: r.part for r in a.collect()}
    rb = {r.driver_id: r.part for r in b.collect()}
    assert ra == rb
    n = len(ra)
    share = sum(1 for p in ra.values() if p == "test") / n
    assert abs(share - 0.1) <= 3 * math.sqrt(0.09 / n)
    all_train = C.random_split(careers, weights=(1.0, 0.0))
    assert all_train.where(F.col("part") != "train").count() == 0


def test_correlation_matrix_symmetric(spark, small):
    m = {(r.a, r.b): r.r for r in C.figure_correlation_matrix(_c(spark, small)).collect()}
    assert len(m) == 28 * 28
    for (a, b), r in m.items():
        other = m[(b, a)]
        assert (r is None and other is None) or abs(r - other) < 1e-12
        if a == b:
            assert r in (None, 1.0)
