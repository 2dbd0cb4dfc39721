"""Standardization, principal components and similarity against NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from scoutbook.plans import similarity as Si
from scoutbook.plans.careers import SIMILARITY_FEATURES
from scoutbook.sources.tables import read_table


@pytest.fixture(scope="module")
def careers(spark, small):
    return read_table(spark, small, "driver_careers").cache()


@pytest.fixture(scope="module")
def numpy_model(careers):
    pdf = Si.complete_drivers(careers).toPandas().sort_values("driver_id").reset_index(drop=True)
    X = pdf[list(SIMILARITY_FEATURES)].to_numpy(float)
    sd = X.std(axis=0)
    Z = np.where(sd > 0, (X - X.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    cov = Z.T @ Z / len(Z)
    w, V = np.linalg.eigh(cov)
    order = np.argsort(w)[::-1]
    w, V = w[order], V[:, order]
    for c in range(V.shape[1]):
        j = np.argmax(np.abs(V[:, c]))
        if V[j, c] < 0:
            V[:, c] = -V[:, c]
    return pdf, Z, w, V, Z @ V


def test_standardize(careers, numpy_model):
    pdf, Z, *_ = numpy_model
    got = Si.standardized(careers).toPandas().sort_values("driver_id").reset_index(drop=True)
    assert list(got["driver_id"]) == list(pdf["driver_id"])
    assert np.allclose(got[list(SIMILARITY_FEATURES)].to_numpy(float), Z, atol=1e-9)


def test_variance(careers, numpy_model):
    _, _, w, _, _ = numpy_model
    rows = Si.pca_variance(careers).orderBy("component").collect()
    assert np.allclose([r.eigenvalue for r in rows], w, atol=1e-8)
    assert abs(rows[-1].cumulative - 1.0) < 1e-9


def test_scores(careers, numpy_model):
    pdf, _, _, _, P = numpy_model
    scores, _ = Si.pca_scores(careers)
    got = scores.toPandas().sort_values("driver_id").reset_index(drop=True)
    pcs = [f"pc{i + 1}" for i in range(12)]
    assert np.allclose(got[pcs].to_numpy(float), P, atol=1e-7)


def _top(ids, sims, target, k=10):
    pairs = [(-s, i) for i, s in zip(ids, sims) if i != target and not np.isnan(s)]
    pairs.sort()
    return [(i, -s) for s, i in pairs[:k]]


def test_similar_drivers(careers, numpy_model):
    pdf, _, _, _, P = numpy_model
    ids = pdf["driver_id"].to_list()
    target = min(ids)
    t = P[ids.index(target)]
    sims = [100 * np.corrcoef(t, p)[0, 1] for p in P]
    want = _top(ids, sims, target)
    got = [(r.driver_id, r.similarity) for r in Si.similar_drivers(careers).orderBy("rank").collect()]
    assert [g[0] for g in got] == [w[0] for w in want]
    assert np.allclose([g[1] for g in got], [w[1] for w in want], atol=1e-7)


def test_similar_drivers_cosine(careers, numpy_model):
    pdf, Z, _, _, P = numpy_model
    ids = pdf["driver_id"].to_list()
    target = min(ids)
    t = Z[ids.index(target)]
    sims = [100 * (t @ z) / (np.linalg.norm(t) * np.linalg.norm(z)) for z in Z]
    want = _top(ids, sims, target)
    got = [(r.driver_id, r.similarity) for r in Si.similar_drivers_cosine(careers).orderBy("rank").collect()]
    assert [g[0] for g in got] == [w[0] for w in want]
    assert np.allclose([g[1] for g in got], [w[1] for w in want], atol=1e-7)
    # the cosine of z-scores equals that of the component scores
    tp = P[ids.index(target)]
    sims_p = [100 * (tp @ p) / (np.linalg.norm(tp) * np.linalg.norm(p)) for p in P]
    assert np.allclose(sims, sims_p, atol=1e-7)


def test_batch_matches_single(careers, numpy_model):
    pdf, _, _, _, P = numpy_model
    ids = pdf["driver_id"].to_list()
    names = pdf["name"].to_list()
    batch = Si.similar_drivers_batch(careers).collect()
    targets = sorted({i for i, n in zip(ids, names) if "Mar" in n})
    assert sorted({r.target_id for r in batch}) == targets
    for target in targets[:5]:
        t = P[ids.index(target)]
        sims = [100 * np.corrcoef(t, p)[0, 1] for p in P]
        want = _top(ids, sims, target)
        got = sorted((r.rank, r.driver_id) for r in batch if r.target_id == target)
        assert [g[1] for g in got] == [w[0] for w in want]


def test_batch_chunks_agree(careers):
    profiles = Si.pc_profiles(careers)
    targets = profiles.where("name like '%Mar%'").select("driver_id")
    one = Si.similar_to_many(profiles, targets, 10, block=100000).collect()
    many = Si.similar_to_many(profiles, targets, 10, block=700).collect()
    key = lambda r: (r.target_id, r.rank)
    assert [(r.target_id, r.rank, r.driver_id) for r in sorted(one, key=key)] == [
        (r.target_id, r.rank, r.driver_id) for r in sorted(many, key=key)
    ]


def _made_up_profiles(spark):
    # sixty tight groups of directions, one of them with 700 equal profiles
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(60, 12))
    units = np.concatenate([np.repeat(centres, 40, axis=0) + rng.normal(size=(2400, 12)) * 0.05, np.repeat(centres[:1], 700, axis=0)])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    rows = [(i, f"n{i}", u.tolist()) for i, u in enumerate(units)] + [(9_999, "flat", None)]
    return units, spark.createDataFrame(rows, "driver_id bigint, name string, unit array<double>")


def test_index_finds_the_same_as_all_pairs(spark):
    units, profiles = _made_up_profiles(spark)
    targets = profiles.where("driver_id % 7 = 0 OR driver_id = 9999")
    got = {}
    for r in Si.similar_to_many(profiles, targets, 10, block=100).orderBy("target_id", "rank").collect():
        got.setdefault(r.target_id, []).append(r.similarity)
    assert sorted(got) == [i for i in range(len(units)) if i % 7 == 0]
    for target, similarities in got.items():
        others = np.delete(units @ units[target], target)
        assert np.allclose(similarities, 100 * np.sort(others)[::-1][:10], atol=1e-9)


def test_index_rules_most_drivers_out(spark):
    units, profiles = _made_up_profiles(spark)
    rows, index = Si.index_profiles(profiles)
    wanted = rows.where("driver_id < 2400").selectExpr("driver_id AS target_id", "unit AS target_unit")
    visited = Si.nearest_cells(index, wanted, 10)
    first = Si._search_cells(rows, index, visited, 10, 2_000)
    rest = Si.remaining_cells(index, visited, first, 10)
    compared = sum(int(index.sizes[c]) for visits in (visited, rest) for r in visits.collect() for c in r.cells)
    assert compared < 0.25 * 2400 * len(units)


def _spread_out_units(n):
    # no groups, but some directions vary much more than others
    units = np.random.default_rng(5).normal(size=(n, 12)) * 0.7 ** np.arange(12)
    return units / np.linalg.norm(units, axis=1, keepdims=True)


def _cells_of(units, pivots):
    angles = Si._angles(units, pivots)
    cell, radii = angles.argmin(axis=1), np.zeros(len(pivots))
    np.maximum.at(radii, cell, angles.min(axis=1))
    return cell, Si.Cells(pivots, radii, np.bincount(cell, minlength=len(pivots)))


def test_no_member_of_a_cell_undercuts_its_least_angle():
    units = _spread_out_units(3_000)
    close = units[:20] + np.geomspace(1e-12, 1e-1, 20)[:, None] * units[20:40]  # pivots next to others
    close = np.concatenate([close / np.linalg.norm(close, axis=1, keepdims=True), -units[:5]])
    units = np.concatenate([units, close])
    cell, index = _cells_of(units, np.concatenate([units[:60], close]))
    least = index.least_angles(units)[:, cell]
    assert (least <= Si._angles(units, units)).all()


def test_few_cells_are_left_among_profiles_without_groups():
    units = _spread_out_units(10_000)
    _, index = _cells_of(units, units[:100])
    targets = units[-200:]
    reach = np.arccos(np.sort(targets @ units.T, axis=1)[:, -11])
    left = (index.least_angles(targets) <= reach[:, None]).sum(axis=1).mean()
    assert left < 25


def test_later_cells_send_only_drivers_that_can_be_among_the_best():
    targets = pd.DataFrame({"target_id": [1, 2, 3], "target_unit": [[1.0, 0.0]] * 3, "least": [-np.inf, 80.0, 100.0]})
    units = [[1.0, 0.0], [0.8, 0.6], [0.6, 0.8], [1.0, 0.0], [0.0, 1.0]]
    drivers = pd.DataFrame({"driver_id": [14, 13, 12, 11, 3], "unit": units})
    found = Si._best_of_blocks(3)(targets, drivers)
    got = {t: f["driver_id"].to_list() for t, f in found.groupby("target_id")}
    assert got == {1: [11, 14, 13], 2: [11, 14, 13], 3: [11, 14]}  # equals of the least one stay
    assert Si._best_of_blocks(3)(targets.assign(least=101.0), drivers).empty


def test_index_of_no_profiles(spark):
    _, profiles = _made_up_profiles(spark)
    assert Si.similar_to_many(profiles.where("unit IS NULL"), profiles, 10).collect() == []
