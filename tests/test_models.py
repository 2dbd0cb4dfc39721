"""Models of driver careers: invariants, closed forms and brute-force checks."""

from __future__ import annotations

import math

import numpy as np
import pytest

from scoutbook.plans import careers as C
from scoutbook.plans import models as Mo
from scoutbook.sources.tables import read_table


@pytest.fixture(scope="module")
def careers(spark, small):
    return read_table(spark, small, "driver_careers").cache()


@pytest.fixture(scope="module")
def prospects(careers):
    return Mo.champion_prospects(careers)


def test_prospects_score_the_scoring_cohort(careers, prospects):
    rows = prospects.scored.collect()
    _, score = Mo.cohorts(careers)
    assert sorted(r.driver_id for r in rows) == sorted(r.driver_id for r in score.collect())
    for r in rows:
        assert 0.0 <= r.probability <= 1.0
        assert r.prediction == (1 if r.probability > 0.5 else 0)
    train, _ = Mo.cohorts(careers)
    counts = {r.champion: r["count"] for r in train.groupBy("champion").count().collect()}
    majority = max(counts, key=counts.get)
    acc = sum(r.prediction == r.champion for r in rows) / len(rows)
    base = sum(r.champion == majority for r in rows) / len(rows)
    assert acc >= base - 0.05


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y != 1]
    total = 0.0
    for p in pos:
        for n in neg:
            total += 1.0 if p > n else 0.5 if p == n else 0.0
    return total / (len(pos) * len(neg))


def test_evaluation_matches_brute_force(prospects):
    rows = prospects.scored.collect()
    ev = Mo.evaluate_scores(prospects.scored).first()
    assert ev.rows == len(rows)
    hits = sum(r.prediction == r.champion for r in rows)
    assert ev.accuracy == round(100 * hits / len(rows) + 1e-12, 2)
    assert abs(ev.error - (1 - ev.accuracy / 100)) < 1e-12
    auc = _brute_auc([r.probability for r in rows], [r.champion for r in rows])
    assert abs(ev.auc - auc) < 1e-9


def test_glm_matches_closed_form(careers):
    got = {r.term: r.estimate for r in Mo.glm_coefficients(careers).collect()}
    pdf = C.usable(C.typed_careers(careers)).toPandas()
    X = pdf[list(C.PERFORMANCE_FEATURES)].to_numpy(float)
    y = pdf["champion"].to_numpy(float)
    n = len(y)
    sx, sy = X.std(axis=0), y.std()
    U = (X - X.mean(axis=0)) / sx
    t = (y - y.mean()) / sy
    c = np.linalg.solve(U.T @ U / n + (0.3 / sy) * np.eye(X.shape[1]), U.T @ t / n)
    b = c * sy / sx
    intercept = y.mean() - (b * X.mean(axis=0)).sum()
    assert abs(got["intercept"] - intercept) < 1e-6
    for f, bj in zip(C.PERFORMANCE_FEATURES, b):
        assert abs(got[f] - bj) < 1e-6


def test_glm_residuals(careers):
    rows = Mo.glm_residuals(careers).collect()
    assert rows
    for r in rows:
        assert abs(r.residual - (r.champion - r.fitted)) < 1e-12


def test_glm_diagnostics_shape(careers):
    rows = Mo.glm_diagnostics(careers).collect()
    assert {r.term for r in rows} == {"intercept", *C.PERFORMANCE_FEATURES}
    assert all(r.deviance <= r.null_deviance + 1e-9 for r in rows)


def test_glm_errors_match_the_estimator_row_by_row(careers):
    got = {r.term: r for r in Mo.glm_diagnostics(careers).collect()}
    pdf = C.usable(C.typed_careers(careers)).toPandas()
    X, y = pdf[list(C.PERFORMANCE_FEATURES)].to_numpy(float), pdf["champion"].to_numpy(float)
    n, k = X.shape
    # every estimate is a weighted sum of the labels, so its variance is that of the weights
    centred = X - X.mean(axis=0)
    slopes = np.linalg.solve(centred.T @ centred / n + np.diag(X.var(axis=0)) * 0.3 / y.std(), centred.T / n)
    weights = np.vstack([slopes, 1 / n - X.mean(axis=0) @ slopes])
    estimates = weights @ y
    residual = y - X @ estimates[:k] - estimates[k]
    errors = np.sqrt((residual @ residual) / (n - k - 1) * (weights**2).sum(axis=1))
    # tail of Student's t by summing its density
    grid = np.linspace(0, 1, 200_001)[:-1] + 0.5 / 200_000
    df = n - k - 1
    for term, estimate, error in zip([*C.PERFORMANCE_FEATURES, "intercept"], estimates, errors):
        t = estimate / error
        assert got[term].std_error == pytest.approx(error, rel=1e-6)
        assert got[term].t_value == pytest.approx(t, rel=1e-5)
        scale = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
        inner = scale * abs(t) * np.mean((1 + (grid * t) ** 2 / df) ** (-(df + 1) / 2))
        assert got[term].p_value == pytest.approx(max(0.0, 1 - 2 * inner), abs=1e-6)


def test_forest_tuning_grid(careers):
    run = Mo.tune_forest(careers)
    rows = run.table.collect()
    assert len(rows) == 12 and sum(r.best for r in rows) == 1
    best = [r for r in rows if r.best][0]
    assert all(0.0 <= r.mean_auc <= 1.0 for r in rows)
    assert best.mean_auc == max(r.mean_auc for r in rows)
    assert run.best_model is not None


def test_regression_tuning_and_predictions(careers):
    run = Mo.tune_regression(careers)
    rows = run.table.collect()
    assert len(rows) == 12 and sum(r.best for r in rows) == 1
    assert all(r.rmse >= 0 for r in rows)
    assert [r for r in rows if r.best][0].rmse == min(r.rmse for r in rows)
    preds = Mo.regression_predictions(careers).collect()
    _, score = Mo.cohorts(careers)
    n = score.count()
    share = len(preds) / n
    assert abs(share - 0.1) <= 3 * math.sqrt(0.09 / n)
    train = run.model.transform(run.test)  # same model scores the same rows
    assert train.count() == len(preds)


def test_label_index_law(careers):
    rows = {r.champion: r for r in Mo.label_index(careers).collect()}
    if rows[0].drivers > rows[1].drivers:
        assert rows[0].label == 0.0 and rows[1].label == 1.0


def test_feature_vectors(careers):
    rows = Mo.feature_vectors(careers).collect()
    assert all(len(r.features) == 5 and r.label in (0.0, 1.0) for r in rows)
    assert len(rows) == C.usable(C.typed_careers(careers)).count()


def test_clusters_nearest_centre(careers):
    run = Mo.cluster_drivers(careers)
    centres = np.array(run.model.clusterCenters())
    pdf = run.assigned.select("cluster", *C.CLUSTER_FEATURES).toPandas()
    X = pdf[list(C.CLUSTER_FEATURES)].to_numpy(float)
    d = ((X[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(X)), pdf["cluster"].to_numpy()]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    assert pdf["cluster"].nunique() <= 8


def test_silhouette_matches_brute_force(careers):
    run = Mo.cluster_drivers(careers)
    pdf = run.assigned.select("cluster", *C.CLUSTER_FEATURES).toPandas()
    X = pdf[list(C.CLUSTER_FEATURES)].to_numpy(float)
    lab = pdf["cluster"].to_numpy()
    D = ((X[:, None, :] - X[None, :, :]) ** 2).sum(axis=2)
    s = []
    for i in range(len(X)):
        same = lab == lab[i]
        if same.sum() == 1:
            s.append(0.0)
            continue
        a = D[i, same].sum() / (same.sum() - 1)
        b = min(D[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    got = Mo.cluster_silhouette(careers).first().silhouette
    assert abs(got - np.mean(s)) <= 1e-9 * max(1.0, abs(np.mean(s)))


def test_models_do_not_depend_on_the_partitions(spark, careers):
    train, score = Mo.cohorts(careers)
    found = []
    for parts in (3, 8):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        shuffled = train.repartition(parts, "name")
        scored = Mo.score_forest(Mo.fit_forest(shuffled), score).collect()
        found.append(sorted((r.driver_id, round(r.probability, 9)) for r in scored))
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert found[0] == found[1]


def test_jobs_share_one_clustering(spark, careers, monkeypatch):
    first = Mo.cluster_drivers(careers)
    monkeypatch.setattr(Mo.KMeans, "fit", lambda *_: pytest.fail("fitted again"))
    again = Mo.cluster_drivers(careers.repartition(5))
    assert np.array_equal(first.model.clusterCenters(), again.model.clusterCenters())
    assert Mo.cluster_profile(careers).count() == Mo.driver_clusters(careers).select("cluster").distinct().count()
    with pytest.raises(pytest.fail.Exception):
        Mo.cluster_drivers(careers, iterations=3)


def test_clustering_report_matches_all_pairs(careers):
    pdf = Mo.cluster_drivers(careers).assigned.select("driver_id", "cluster", *C.CLUSTER_FEATURES).toPandas()
    x, own = pdf[list(C.CLUSTER_FEATURES)].to_numpy(float), pdf["cluster"].to_numpy()
    squares = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    got = {r.driver_id: r for r in Mo.clustering_report(careers).collect()}
    assert len(got) == len(pdf)
    for i, driver in enumerate(pdf["driver_id"]):
        row, mates = got[driver], (own == own[i]).sum() - 1
        other = {int(c): squares[i, own == c].mean() for c in set(own) if c != own[i]}
        near = min(other, key=lambda c: (other[c], c))
        a = squares[i, own == own[i]].sum() / mates if mates else None
        want = (other[near] - a) / max(a, other[near]) if mates else 0.0
        assert (row.cluster, row.next_cluster) == (own[i], near) and abs(row.silhouette - want) < 1e-9
    mean = sum(r.silhouette for r in got.values()) / len(got)
    assert abs(mean - Mo.cluster_silhouette(careers).first().silhouette) < 1e-9


def test_kept_model_scores_the_same(spark, careers, prospects):
    from pyspark.ml import PipelineModel

    path = Mo.keep_model(spark, prospects.model, "forest-test")
    again = Mo.score_forest(PipelineModel.load(path), Mo.cohorts(careers)[1])
    a = sorted((r.driver_id, r.probability) for r in prospects.scored.collect())
    b = sorted((r.driver_id, r.probability) for r in again.collect())
    assert a == b


def test_kept_model_scores_all_drivers(spark, small, careers, tmp_path):
    kept = str(tmp_path / "forest")
    scored = {r.driver_id: r.probability for r in Mo.run_champion_prospects(spark, small, kept).collect()}
    every = {r.driver_id: r for r in Mo.run_champion_model_rescore(spark, small, kept).collect()}
    known = C.typed_careers(careers).dropna(subset=list(C.PERFORMANCE_FEATURES))
    assert set(every) == {r.driver_id for r in known.select("driver_id").collect()}
    assert {d: every[d].probability for d in scored} == scored
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in every.values())
    fitted, loaded = Mo.run_champion_forest_evaluation(spark, small), Mo.run_champion_forest_evaluation(spark, small, kept)
    assert fitted.first() == loaded.first()


def test_cluster_profile_matches_assignment(careers):
    run = Mo.cluster_drivers(careers)
    pdf = run.assigned.select("cluster", "champion", *C.CLUSTER_FEATURES).toPandas()
    got = {r.cluster: r for r in Mo.cluster_profile(careers).collect()}
    assert sum(r.drivers for r in got.values()) == len(pdf)
    for cluster, grp in pdf.groupby("cluster"):
        r = got[int(cluster)]
        assert r.drivers == len(grp) and r.champions == int((grp["champion"] == 1).sum())
        for f in C.CLUSTER_FEATURES:
            assert abs(r[f"mean_{f}"] - grp[f].mean()) < 1e-9 * max(1.0, abs(grp[f].mean()))
