"""Models of driver careers with Spark ML.

A champion classifier (random forest) trained on drivers outside the
2004-2020 debut cohort and scored inside it, its evaluation and its
cross-validated tuning; a penalised Gaussian linear model of the champion
flag with its diagnostics; an elastic-net regression tuned by a
train/validation split; and a k-means clustering of performance profiles.

Training sets are persisted around repeated fits. Only model-sized values
(coefficients, centres, metrics) are brought to the driver.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator, RegressionEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scoutbook.functions.numbers import round_ratio
from scoutbook.plans.careers import (
    CLUSTER_FEATURES,
    COHORT_YEARS,
    PERFORMANCE_FEATURES,
    cohort,
    typed_careers,
    usable,
)
from scoutbook.operators.splits import hash_split
from scoutbook.sources.storage import new_run_dir, publish, read_parquet_or_empty, storage_root, write_table
from scoutbook.sources.tables import read_table

SEED = 20240607
FOREST_TREES, FOREST_DEPTH = 20, 2
FOREST_GRID = [(d, b, t) for d in (2, 4, 6) for b in (20, 60) for t in (5, 20)]
REGRESSION_GRID = [(r, i, e) for r in (0.1, 0.01) for i in (False, True) for e in (0.0, 0.5, 1.0)]
GLM_PENALTY = 0.3
SPLIT_SEED = 12345
TRAINING_PARTS = 32
KMEANS_K, KMEANS_SEED, KMEANS_ITER = 8, 123, 10

# Label metadata: a binary nominal label, so models know both classes exist
# even when a training set holds only one of them.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}


def labelled(df: DataFrame, label: str = "champion") -> DataFrame:
    """Add ``label``: champion as a double with champion = 1 the positive class."""
    return df.withColumn("label", F.col(label).cast("double").alias("label", metadata=_BINARY_LABEL))


def assembler(features=PERFORMANCE_FEATURES, out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error")


def cohorts(careers: DataFrame, years=COHORT_YEARS) -> tuple[DataFrame, DataFrame]:
    """Usable drivers of the training cohort and of the scoring cohort."""
    u = labelled(usable(typed_careers(careers))).withColumn("cohort", cohort("debut", years))
    return u.where(F.col("cohort") == "train"), u.where(F.col("cohort") == "score")


# ------------------------------------------------------------ champion forest


@dataclass
class ForestRun:
    model: PipelineModel
    scored: DataFrame


def in_fixed_order(drivers: DataFrame) -> DataFrame:
    """The drivers in parts and an order that depend on their ids alone.

    Spark's random draws go by partition and position, so models fitted on this
    are the same however a cluster has split the table.
    """
    return drivers.repartition(TRAINING_PARTS, "driver_id").sortWithinPartitions("driver_id")


def fingerprint(data: DataFrame, settings: object) -> str:
    """A name for the rows of ``data``, in whatever order, together with the settings of a fit."""
    row = F.xxhash64(*data.columns)
    found = data.agg(F.count("*"), F.sum(row.cast("decimal(38,0)")), F.bit_xor(row)).first()
    return hashlib.sha256(repr((tuple(found), data.columns, settings)).encode()).hexdigest()[:32]


def fit_once(name: str, data: DataFrame, settings: object, fit: Callable[[], Model], load: Callable[[str], Model]) -> Model:
    """The model that an earlier run kept for the same data and settings, or else a new one, then kept.

    So all jobs that report on a model speak of the same one. Of models kept at
    the same moment all later runs take the first by name. A note beside the
    model is written last, so a half-written model is never found.
    """
    spark = data.sparkSession
    folder = f"{storage_root(spark)}/{name}/{fingerprint(data, settings)}"

    def kept() -> str | None:
        return read_parquet_or_empty(spark, f"{folder}/kept", "path string").agg(F.min("path")).first()[0]

    if kept() is None:
        path = keep_model(spark, fit(), name, f"{folder}/{uuid.uuid4().hex}")
        spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(f"{folder}/kept")
    return load(kept())


def fit_forest(train: DataFrame, trees: int = FOREST_TREES, depth: int = FOREST_DEPTH, seed: int = SEED) -> PipelineModel:
    """Feature assembly and a random forest, fitted on training drivers only."""
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed
    )
    return Pipeline(stages=[assembler(), forest]).fit(in_fixed_order(train))


def score_forest(model: PipelineModel, drivers: DataFrame) -> DataFrame:
    """Probability of champion = 1 and the prediction ``probability > 0.5``."""
    p = F.coalesce(F.try_element_at(vector_to_array(F.col("probability")), F.lit(2)), F.lit(0.0))
    scored = model.transform(drivers).withColumn("probability", p)
    return scored.select(
        "driver_id", "name", "champion", "probability",
        (F.col("probability") > 0.5).cast("int").alias("prediction"),
    )


def champion_prospects(careers: DataFrame) -> ForestRun:
    train, score = cohorts(careers)
    known = train.select("driver_id", *PERFORMANCE_FEATURES, "label")
    settings = (FOREST_TREES, FOREST_DEPTH, SEED)
    model = fit_once("champion_forest", known, settings, lambda: fit_forest(train), PipelineModel.load)
    return ForestRun(model, score_forest(model, score))


def rescore_drivers(model: PipelineModel, careers: DataFrame) -> DataFrame:
    """Scores by a kept forest for every driver with all of its features, whatever debut and title."""
    known = typed_careers(careers).dropna(subset=list(PERFORMANCE_FEATURES))
    return score_forest(model, known)


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Rows, accuracy (percent, 2 places), error and exact ROC AUC of scored drivers."""
    stats = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction") == F.col("champion")).alias("_hits"),
        F.count_if(F.col("champion") == 1).alias("_pos"),
        F.count_if(F.col("champion") != 1).alias("_neg"),
    )
    first = stats.first()
    auc = None
    if first["_pos"] > 0 and first["_neg"] > 0:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", labelCol="_label", metricName="areaUnderROC", numBins=0
        )
        auc = evaluator.evaluate(scored.withColumn("_label", (F.col("champion") == 1).cast("double")))
    accuracy = round_ratio(F.col("_hits") * 100, F.col("rows"), 2)
    return stats.select(
        "rows",
        accuracy.alias("accuracy"),
        (F.lit(1.0) - accuracy / 100.0).alias("error"),
        F.lit(auc).cast("double").alias("auc"),
    )


@dataclass
class ForestTuning:
    table: DataFrame
    best_model: object


def _fits_at_once(spark: SparkSession, grid_size: int, parallelism: int | None) -> int:
    """Concurrent model fits: the cluster's default parallelism, at most the grid size."""
    if parallelism:
        return parallelism
    return max(1, min(grid_size, spark.sparkContext.defaultParallelism))


def grid_scores(estimator, grid: list[dict], evaluator, splits: list[tuple[DataFrame, DataFrame]], at_once: int) -> list[float]:
    """Mean score of each setting of ``grid`` over the (training, held-out) ``splits``.

    ``at_once`` fits run side by side, each thread with Spark properties of its
    own.
    """
    spark = splits[0][0].sparkSession

    def score(setting: dict, train: DataFrame, held_out: DataFrame) -> float:
        return evaluator.evaluate(estimator.copy(setting).fit(train).transform(held_out))

    with ThreadPoolExecutor(at_once) as pool:
        waiting = [[pool.submit(inheritable_thread_target(spark)(score), s, *split) for split in splits] for s in grid]
        return [sum(w.result() for w in of_setting) / len(splits) for of_setting in waiting]


def tune_forest(careers: DataFrame, folds: int = 3, seed: int = SEED, parallelism: int | None = None) -> ForestTuning:
    """Cross-validate the forest grid by mean held-out AUC; refit the best on all training drivers.

    The grid's fits are independent Spark jobs and run ``parallelism`` at a
    time (by default as many as the cluster has cores, up to the grid size).
    """
    spark = careers.sparkSession
    train, _ = cohorts(careers)
    fold = F.pmod(F.xxhash64("driver_id", F.lit(seed)), F.lit(folds)).alias("fold")
    data = assembler().transform(train).select("features", "label", fold).persist()
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", seed=seed)
    grid = [
        {forest.maxDepth: d, forest.maxBins: b, forest.numTrees: t} for d, b, t in FOREST_GRID
    ]
    held_out = [(data.where(F.col("fold") != k), data.where(F.col("fold") == k)) for k in range(folds)]
    evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0)
    metrics = grid_scores(forest, grid, evaluator, held_out, _fits_at_once(spark, len(grid), parallelism))
    # highest mean AUC; ties go to the smaller depth, bins and trees (grid order)
    best = max(range(len(grid)), key=lambda i: (metrics[i], -i))
    rows = [
        (d, b, t, float(m), i == best) for i, ((d, b, t), m) in enumerate(zip(FOREST_GRID, metrics))
    ]
    best_model = forest.copy(grid[best]).fit(data)
    data.unpersist()
    table = spark.createDataFrame(
        rows, "max_depth int, max_bins int, num_trees int, mean_auc double, best boolean"
    )
    return ForestTuning(table, best_model)


# ------------------------------------------------------------ penalised GLM


def fit_glm(careers: DataFrame, features=PERFORMANCE_FEATURES, penalty: float = GLM_PENALTY):
    """Gaussian GLM with identity link and an L2 penalty, on all usable drivers."""
    data = assembler(features).transform(labelled(usable(typed_careers(careers))))
    glm = GeneralizedLinearRegression(
        family="gaussian", link="identity", regParam=penalty, maxIter=10,
        featuresCol="features", labelCol="label",
    )
    return glm.fit(data), data


def glm_coefficients(careers: DataFrame, features=PERFORMANCE_FEATURES) -> DataFrame:
    model, data = fit_glm(careers, features)
    rows = [("intercept", float(model.intercept))] + [
        (f, float(c)) for f, c in zip(features, model.coefficients.toArray())
    ]
    return data.sparkSession.createDataFrame(rows, "term string, estimate double")


def penalised_errors(data: DataFrame, features: Sequence[str], penalty: float, dispersion: float) -> np.ndarray:
    """Standard errors of the penalised estimates: one per feature, then the intercept.

    The slopes are ``(S + P)^-1 s``, with S the covariance of the features, s
    that with the label and P the penalty on their scale. They are linear in
    the label, so their covariance is ``dispersion / n (S + P)^-1 S (S + P)^-1``.
    The summary of Spark's model leaves out the last two factors, which makes
    errors too large under a penalty.
    """
    pairs = [(i, j) for i in range(len(features)) for j in range(i + 1)]
    row = data.agg(
        F.count("*").alias("n"),
        F.stddev_pop("label").alias("sy"),
        *[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
        *[F.covar_pop(features[i], features[j]).alias(f"s{i}_{j}") for i, j in pairs],
    ).first()
    if not row.sy:  # equal labels are met exactly
        return np.zeros(len(features) + 1)
    S = np.zeros((len(features),) * 2)
    for i, j in pairs:
        S[i, j] = S[j, i] = row[f"s{i}_{j}"]
    solve = np.linalg.pinv(S + np.diag(np.diag(S)) * penalty / row.sy, hermitian=True)
    slopes = dispersion / row.n * solve @ S @ solve
    means = np.array([row[f"m{i}"] for i in range(len(features))])
    return np.sqrt([*np.diag(slopes), dispersion / row.n + means @ slopes @ means])


def glm_diagnostics(careers: DataFrame, features=PERFORMANCE_FEATURES, penalty: float = GLM_PENALTY) -> DataFrame:
    """Per term: estimate, standard error, t and p value; plus model-level fit statistics.

    Errors are those of the penalised estimates (``penalised_errors``) and tell
    their spread, not how far the penalty draws them towards 0. A term without
    spread has no t and p value.
    """
    model, data = fit_glm(careers, features, penalty)
    s = model.summary
    terms = list(features) + ["intercept"]
    estimates = [float(c) for c in model.coefficients.toArray()] + [float(model.intercept)]
    errors = penalised_errors(data, features, penalty, float(s.dispersion))
    jvm = data.sparkSession.sparkContext._jvm
    student = jvm.org.apache.commons.math3.distribution.TDistribution(float(s.residualDegreeOfFreedom))
    rows = []
    for term, estimate, error in zip(terms, estimates, errors.tolist()):
        t = estimate / error if error > 0 else None
        p = None if t is None else 2.0 * student.cumulativeProbability(-abs(t))
        rows.append((
            term, estimate, error, t, p, float(s.dispersion), float(s.nullDeviance),
            int(s.residualDegreeOfFreedomNull), float(s.deviance), int(s.residualDegreeOfFreedom), float(s.aic),
        ))
    return data.sparkSession.createDataFrame(
        rows,
        "term string, estimate double, std_error double, t_value double, p_value double, dispersion double, "
        "null_deviance double, df_null bigint, deviance double, df_residual bigint, aic double",
    )


def glm_residuals(careers: DataFrame, features=PERFORMANCE_FEATURES) -> DataFrame:
    model, data = fit_glm(careers, features)
    fitted = model.transform(data).withColumn("fitted", F.col("prediction"))
    return fitted.select(
        "driver_id", "champion", "fitted", (F.col("champion") - F.col("fitted")).alias("residual")
    )


# ------------------------------------------------------------ tuned linear regression


@dataclass
class RegressionTuning:
    table: DataFrame
    model: object
    test: DataFrame


def tune_regression(careers: DataFrame, seed: int = SPLIT_SEED, ratio: float = 0.8, parallelism: int | None = None) -> RegressionTuning:
    """Elastic-net grid chosen by validation RMSE within the scoring cohort.

    The cohort is split 90/10 by a hash of the driver id and the seed; the
    tuner holds out a random 20% of the 90% part, and refits the best setting
    on the whole 90% part.
    """
    spark = careers.sparkSession
    _, score = cohorts(careers)
    parts = hash_split(assembler().transform(score), "driver_id", (0.9, 0.1), seed)
    train = parts.where(F.col("part") == "train").persist()
    test = parts.where(F.col("part") == "test")
    lr = LinearRegression(featuresCol="features", labelCol="label", maxIter=10)
    grid = [{lr.regParam: r, lr.fitIntercept: i, lr.elasticNetParam: e} for r, i, e in REGRESSION_GRID]
    inner = hash_split(train.drop("part"), "driver_id", (ratio, 1 - ratio), seed + 1)
    held_out = [(inner.where("part = 'train'"), inner.where("part <> 'train'"))]
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="label")
    metrics = grid_scores(lr, grid, evaluator, held_out, _fits_at_once(spark, len(grid), parallelism))
    best = min(range(len(grid)), key=lambda i: (metrics[i], i))
    model = lr.copy(grid[best]).fit(train)
    train.unpersist()
    rows = [(r, i, e, float(m), k == best) for k, ((r, i, e), m) in enumerate(zip(REGRESSION_GRID, metrics))]
    table = spark.createDataFrame(rows, "reg_param double, fit_intercept boolean, elastic_net double, rmse double, best boolean")
    return RegressionTuning(table, model, test)


def regression_predictions(careers: DataFrame) -> DataFrame:
    run = tune_regression(careers)
    return run.model.transform(run.test).select("driver_id", "champion", F.col("prediction").cast("double"))


# ------------------------------------------------------------ labels and vectors


def label_index(careers: DataFrame) -> DataFrame:
    """Champion values indexed by frequency (most frequent 0.0), as a model label."""
    t = typed_careers(careers).where(F.col("champion").isNotNull())
    t = t.withColumn("_champion_text", F.col("champion").cast("string"))
    indexer = StringIndexer(
        inputCol="_champion_text", outputCol="label", stringOrderType="frequencyDesc"
    ).fit(t)
    counts = t.groupBy("champion", "_champion_text").agg(F.count(F.lit(1)).alias("drivers"))
    return indexer.transform(counts).select("champion", "drivers", "label")


def feature_vectors(careers: DataFrame) -> DataFrame:
    """The five performance features as a model-ready vector, with the label."""
    u = labelled(usable(typed_careers(careers)))
    v = assembler().transform(u)
    return v.select("driver_id", vector_to_array("features").alias("features"), F.col("label").cast("double"))


# ------------------------------------------------------------ clustering


@dataclass
class Clustering:
    model: KMeansModel
    assigned: DataFrame


def cluster_drivers(careers: DataFrame, k: int = KMEANS_K, seed: int = KMEANS_SEED, iterations: int = KMEANS_ITER) -> Clustering:
    """k-means on the ten unscaled performance features, random start from the data."""
    t = typed_careers(careers)
    cond = F.lit(True)
    for f in CLUSTER_FEATURES:
        cond = cond & F.col(f).isNotNull()
    known = t.where(cond)
    data = assembler(CLUSTER_FEATURES).transform(known)
    km = KMeans(k=k, seed=seed, initMode="random", maxIter=iterations, featuresCol="features",
                predictionCol="cluster", distanceMeasure="euclidean")
    settings = (k, seed, iterations)
    features = known.select("driver_id", *CLUSTER_FEATURES)
    model = fit_once("driver_kmeans", features, settings, lambda: km.fit(in_fixed_order(data)), KMeansModel.load)
    return Clustering(model, model.transform(data))


def driver_clusters(careers: DataFrame) -> DataFrame:
    c = cluster_drivers(careers)
    return c.assigned.select(
        "driver_id", "name", "champion", "podium_pct", "best_car_pct", F.col("cluster").cast("int")
    )


def cluster_centroids(careers: DataFrame) -> DataFrame:
    c = cluster_drivers(careers)
    rows = [
        (i, f, float(v))
        for i, centre in enumerate(c.model.clusterCenters())
        for f, v in zip(CLUSTER_FEATURES, centre)
    ]
    return careers.sparkSession.createDataFrame(rows, "cluster int, feature string, value double")


def cluster_profile(careers: DataFrame) -> DataFrame:
    """Per cluster: drivers, champions and the mean of each clustering feature."""
    c = cluster_drivers(careers)
    return c.assigned.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("drivers"),
        F.count_if(F.col("champion") == 1).alias("champions"),
        *[F.avg(f).alias(f"mean_{f}") for f in CLUSTER_FEATURES],
    )


def clustering_report(careers: DataFrame) -> DataFrame:
    """How well each driver fits its cluster, and which other cluster is nearest.

    Distances are mean squared ones to the members of a cluster, the driver
    left out. They follow from each cluster's mean and spread, so drivers are
    not compared in pairs. ``silhouette`` is 0 for a driver alone in its
    cluster, or if there is no other one.
    """
    assigned = cluster_drivers(careers).assigned.withColumn("cluster", F.col("cluster").cast("int"))

    def square_to(means: Row) -> Column:
        return reduce(Column.__add__, [(F.col(f) - F.lit(means[f])) ** 2 for f in CLUSTER_FEATURES])

    # one row per cluster
    sizes = assigned.groupBy("cluster").agg(F.count("*").alias("size"), *[F.avg(f).alias(f) for f in CLUSTER_FEATURES]).collect()
    near = F.coalesce(*[F.when(F.col("cluster") == c["cluster"], square_to(c)) for c in sizes], F.lit(0.0))
    spreads = {r["cluster"]: r["spread"] for r in assigned.groupBy("cluster").agg(F.avg(near).alias("spread")).collect()}
    own, others = F.lit(None).cast("double"), []
    for c in sizes:
        mean_square = square_to(c) + F.lit(spreads[c["cluster"]])
        here = F.col("cluster") == c["cluster"]
        if c["size"] > 1:
            own = F.when(here, mean_square * c["size"] / (c["size"] - 1)).otherwise(own)
        others.append(F.when(~here, F.struct(mean_square.alias("distance"), F.lit(c["cluster"]).alias("cluster"))))
    best = F.array_min(F.filter(F.array(*others), lambda o: o.isNotNull())) if others else F.lit(None)
    measured = assigned.select("driver_id", "name", "cluster", own.alias("own"), best.alias("next"))
    larger = F.greatest("own", "next.distance")
    fits = (F.col("next.distance") - F.col("own")) / larger
    alone = F.col("own").isNull() | F.col("next").isNull() | (larger == 0)
    silhouette = F.when(alone, 0.0).otherwise(fits).alias("silhouette")
    return measured.select("driver_id", "name", "cluster", F.col("next.cluster").alias("next_cluster"), silhouette)


def cluster_silhouette(careers: DataFrame) -> DataFrame:
    """Mean silhouette of the assignment under squared Euclidean distance."""
    c = cluster_drivers(careers)
    ev = ClusteringEvaluator(featuresCol="features", predictionCol="cluster", distanceMeasure="squaredEuclidean")
    value = ev.evaluate(c.assigned)
    return careers.sparkSession.createDataFrame([(float(value),)], "silhouette double")


# ------------------------------------------------------------ jobs


def _careers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "driver_careers")


def keep_model(spark: SparkSession, model, name: str, path: str | None = None) -> str:
    """Save a fitted model at ``path``, or in a new folder of the shared storage; return its path.

    Fails if something is at ``path`` already.
    """
    path = path or f"{new_run_dir(spark, name)}/model"
    model.write().save(path)
    return path


def run_champion_prospects(spark, folder, keep_at: str | None = None):
    """Champion scores of the scoring cohort; with ``keep_at`` the fitted model is also saved there."""
    run = champion_prospects(_careers(spark, folder))
    if keep_at:
        keep_model(spark, run.model, "champion_forest", keep_at)
    return run.scored


def run_champion_model_rescore(spark, folder, kept: str):
    """Champion scores of all drivers by the model that an earlier run kept at ``kept``."""
    return rescore_drivers(PipelineModel.load(kept), _careers(spark, folder))


def run_champion_forest_evaluation(spark, folder, kept: str | None = None):
    """Evaluation of the model kept at ``kept``, or else of the one that gives the champion prospects."""
    careers = _careers(spark, folder)
    if kept is None:
        return evaluate_scores(champion_prospects(careers).scored)
    return evaluate_scores(score_forest(PipelineModel.load(kept), cohorts(careers)[1]))


def run_champion_forest_tuning(spark, folder):
    run = tune_forest(_careers(spark, folder))
    keep_model(spark, run.best_model, "champion_forest_tuned")
    return run.table


def run_champion_glm(spark, folder):
    return glm_coefficients(_careers(spark, folder))


def run_champion_glm_diagnostics(spark, folder):
    return glm_diagnostics(_careers(spark, folder))


def run_champion_glm_residuals(spark, folder):
    return glm_residuals(_careers(spark, folder))


def run_champion_regression_tuning(spark, folder):
    run = tune_regression(_careers(spark, folder))
    keep_model(spark, run.model, "champion_regression_tuned")
    return run.table


def run_champion_linear_regression(spark, folder):
    return regression_predictions(_careers(spark, folder))


def run_champion_label_index(spark, folder):
    return label_index(_careers(spark, folder))


def run_driver_feature_vectors(spark, folder):
    return feature_vectors(_careers(spark, folder))


def run_driver_clusters(spark, folder):
    return driver_clusters(_careers(spark, folder))


def run_driver_cluster_centroids(spark, folder):
    return cluster_centroids(_careers(spark, folder))


def run_driver_cluster_profile(spark, folder):
    return cluster_profile(_careers(spark, folder))


def run_driver_clustering_report(spark, folder):
    """The report per driver; the clusters' centres and the mean silhouette are written beside the model's folder."""
    careers, out = _careers(spark, folder), new_run_dir(spark, "driver_clustering_report")
    report = publish(clustering_report(careers), f"{out}/drivers")
    write_table(cluster_centroids(careers), f"{out}/centres")
    write_table(report.agg(F.avg("silhouette").alias("silhouette")), f"{out}/mean_silhouette")
    return report


def run_driver_cluster_silhouette(spark, folder):
    return cluster_silhouette(_careers(spark, folder))
