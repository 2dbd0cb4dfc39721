"""Driver similarity: standardized profiles, principal components, top-k search.

The standardizer and the principal components are fitted with one aggregation
and Spark ML's PCA (a distributed covariance, decomposed on the driver as a
12 × 12 matrix); scores are then plain column expressions. Search finds the
most similar drivers exactly:

* one target: its 12 scores are read once and every driver's similarity is a
  column expression, followed by a distributed top-k;
* many targets: an index of cells around pivots rules out most drivers by the
  least angle to any member of a cell. The cells left are compared in tasks of their own, which
  keep only the best ``k`` candidates per target, so no pair table is built.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutbook.operators.ranking import top_k, top_k_per_group
from scoutbook.sources.storage import new_run_dir, publish, storage_root
from scoutbook.plans.careers import SIMILARITY_FEATURES, rescaled_features, typed_careers
from scoutbook.sources.tables import read_table


def complete_drivers(careers: DataFrame) -> DataFrame:
    """Drivers with all twelve rescaled features present."""
    r = rescaled_features(typed_careers(careers))
    cond = F.lit(True)
    for f in SIMILARITY_FEATURES:
        cond = cond & F.col(f).isNotNull()
    return r.where(cond)


@dataclass
class Standardizer:
    """Population mean and deviation of each feature (a fitted scaler)."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def columns(self) -> list[Column]:
        out = []
        for f, m, s in zip(self.features, self.means, self.stds):
            z = (F.col(f) - F.lit(m)) / F.lit(s) if s and s > 0 else F.lit(0.0)
            out.append(z.cast("double").alias(f))
        return out


def fit_standardizer(df: DataFrame, features: Sequence[str] = SIMILARITY_FEATURES) -> Standardizer:
    row = df.agg(
        *[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(features)],
    ).first()
    k = len(features)
    return Standardizer(
        tuple(features),
        tuple(float(row[f"m{i}"] or 0.0) for i in range(k)),
        tuple(float(row[f"s{i}"] or 0.0) for i in range(k)),
    )


def standardized(careers: DataFrame) -> DataFrame:
    """z-scores (population deviation) of the twelve features of complete drivers."""
    drivers = complete_drivers(careers)
    scaler = fit_standardizer(drivers)
    return drivers.select("driver_id", "name", *scaler.columns())


def stored_z(careers: DataFrame) -> DataFrame:
    """The z-scores written once to the shared checkpoint folder.

    The components are fitted in two passes and every score and profile reads
    all twelve z-scores; reading them stored keeps the text parsing to a
    single pass and the plans that follow small, and cuts the lineage so a
    lost executor does not replay the parsing.
    """
    storage_root(careers.sparkSession)
    return standardized(careers).checkpoint(eager=True)


@dataclass
class Components:
    """Principal axes (columns of ``loadings``) and their variances, largest first."""

    loadings: np.ndarray
    variances: np.ndarray

    def scores(self, features: Sequence[str] = SIMILARITY_FEATURES) -> list[Column]:
        """pc1, pc2, ...: dot products of the z-scores with each principal axis."""
        out = []
        for k in range(self.loadings.shape[1]):
            expr = None
            for j, f in enumerate(features):
                term = F.col(f) * F.lit(float(self.loadings[j, k]))
                expr = term if expr is None else expr + term
            out.append(expr.alias(f"pc{k + 1}"))
        return out


def dot_arrays(a: Column, b: Column) -> Column:
    """Sum of element-wise products of two arrays, left to right."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def fit_components(z: DataFrame, features: Sequence[str] = SIMILARITY_FEATURES) -> Components:
    """All principal components of the z-scores, each signed so its largest loading is positive.

    Spark's PCA decomposes the sample covariance; the z-scores have mean 0,
    and the variance along each axis is rescaled to the population divisor.
    """
    k = len(features)
    vec = VectorAssembler(inputCols=list(features), outputCol="_z").transform(z)
    model = PCA(k=k, inputCol="_z", outputCol="_pc").fit(vec)
    v = model.pc.toArray().copy()
    for c in range(v.shape[1]):
        j = int(np.argmax(np.abs(v[:, c])))
        if v[j, c] < 0:
            v[:, c] = -v[:, c]
    share = np.asarray(model.explainedVariance.toArray())
    # total population variance of z = sum of the columns' population variances
    row = z.agg(*[F.var_pop(f).alias(f) for f in features]).first()
    total = float(sum((row[f] or 0.0) for f in features))
    return Components(v, share * total)


def pca_scores(careers: DataFrame) -> tuple[DataFrame, Components]:
    """Scores on all components, as column expressions over the stored z-scores."""
    z = stored_z(careers)
    comps = fit_components(z)
    return z.select("driver_id", "name", *comps.scores()), comps


def pca_variance(careers: DataFrame) -> DataFrame:
    """Eigenvalue, explained share and cumulative share of each component."""
    comps = fit_components(stored_z(careers))
    lam = comps.variances
    total = float(lam.sum())
    rows = []
    cum = 0.0
    for i, v in enumerate(lam):
        share = float(v / total) if total > 0 else None
        cum = cum + (share or 0.0)
        rows.append((i + 1, float(v), share, cum if total > 0 else None))
    return careers.sparkSession.createDataFrame(
        rows, "component int, eigenvalue double, explained double, cumulative double"
    )


# ------------------------------------------------------------ search


def unit_profile(values: Column, size: int, centre: bool) -> Column:
    """An array profile scaled to unit length, centred across its own elements
    first when ``centre`` (Pearson correlation); null when it is all zero
    after centring."""
    # The mean and the norm are spread with array_repeat and combined with
    # zip_with: an outer expression used inside a lambda would be evaluated
    # again for every element.
    if centre:
        mean = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v) / float(size)
        values = F.zip_with(values, F.array_repeat(mean, size), lambda v, m: v - m)
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v * v))
    return F.when(norm > 0, F.zip_with(values, F.array_repeat(norm, size), lambda v, n: v / n))


def similar_to(profiles: DataFrame, target_id: int, k: int = 10) -> DataFrame:
    """The ``k`` drivers most similar to one target, as 100 × the cosine of unit profiles.

    ``profiles`` holds driver_id, name and a ``unit`` array (see ``unit_profile``).
    """
    t = profiles.where(F.col("driver_id") == target_id).select("unit").first()
    if t is None or t["unit"] is None:
        return profiles.sparkSession.createDataFrame([], "rank int, driver_id bigint, name string, similarity double")
    target_unit = F.array(*[F.lit(float(x)) for x in t["unit"]])
    sim = (F.lit(100.0) * dot_arrays(F.col("unit"), target_unit)).alias("similarity")
    candidates = profiles.where((F.col("driver_id") != target_id) & F.col("unit").isNotNull()).select(
        "driver_id", "name", sim
    )
    best = top_k(candidates, [F.col("similarity").desc(), F.col("driver_id").asc()], k)
    return best.select(F.col("rank").cast("int"), "driver_id", "name", "similarity")


_FOUND = "target_id bigint, driver_id bigint, similarity double"


def _best_of_blocks(k: int):
    """Compares a block of targets with a block of drivers; keeps the best ``k`` per target.

    Drivers less similar than the target's ``least`` are left out, and only
    targets with any others are sorted.
    """

    def compare(targets: pd.DataFrame, drivers: pd.DataFrame) -> pd.DataFrame:
        if targets.empty or drivers.empty:
            return pd.DataFrame({"target_id": [], "driver_id": [], "similarity": []})
        drivers = drivers.sort_values("driver_id")
        ids, wanted = drivers["driver_id"].to_numpy(), targets["target_id"].to_numpy()
        units, of_targets = np.stack(drivers["unit"].to_numpy()), np.stack(targets["target_unit"].to_numpy())
        similarity = np.zeros((len(wanted), len(ids)))
        for j in range(units.shape[1]):  # a fixed order of summation, for reproducible values
            similarity += of_targets[:, j : j + 1] * units[:, j]
        similarity = np.where(wanted[:, None] == ids, -np.inf, similarity * 100.0)
        least = targets["least"].to_numpy(float)
        hit = (similarity >= least[:, None]).any(axis=1)
        similarity, wanted, least = similarity[hit], wanted[hit], least[hit]
        # a stable sort leaves the smaller id first among equals
        best = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
        found = pd.DataFrame({
            "target_id": np.repeat(wanted, best.shape[1]),
            "driver_id": ids[best].ravel(),
            "similarity": np.take_along_axis(similarity, best, axis=1).ravel(),
        })
        return found[(found["similarity"] > -np.inf) & (found["similarity"] >= np.repeat(least, best.shape[1]))]

    return compare


#: Most cells of an index, and the slack for rounded angles.
MOST_CELLS, SLACK = 1_024, 1e-6


@dataclass
class Cells:
    """Cells of unit profiles around pivots.

    ``radii`` is the widest angle between a cell's pivot and its members. By
    the triangle inequality no member of a cell is nearer to a profile than the
    profile's angle to the pivot less the radius. Nor is one nearer than the
    plane halfway between that pivot and the profile's own, as members lie
    beyond it. The second bound stays sharp when a few far members widen a cell.
    """

    pivots: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray

    def least_angles(self, units: np.ndarray) -> np.ndarray:
        """For each profile and cell, an angle that no member of the cell undercuts."""
        gaps = np.sqrt(np.maximum(2.0 - 2.0 * self.pivots @ self.pivots.T, 0.0))
        gaps[gaps < 1e-3] = np.inf  # rounding could misplace the plane between pivots so close
        least = np.empty((len(units), len(self.pivots)))
        for i in range(0, len(units), 1_000):  # in parts, to save memory
            cosines = units[i : i + 1_000] @ self.pivots.T
            beyond = (cosines.max(axis=1, keepdims=True) - cosines) / gaps[cosines.argmax(axis=1)]
            to_plane = np.arcsin(np.minimum(beyond, 0.99))  # near 1 an arcsine magnifies rounding
            to_member = np.arccos(np.clip(cosines, -1.0, 1.0)) - self.radii
            least[i : i + 1_000] = np.maximum(to_plane, to_member) - SLACK
        return least


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1.0, 1.0))


def index_profiles(profiles: DataFrame) -> tuple[DataFrame, Cells]:
    """Puts every profile into the cell of its nearest pivot.

    Returns the stored profiles (driver_id, unit, cell) and the cells.

    Pivots are profiles picked by a hash of their id, about as many as the
    square root of all profiles, ``MOST_CELLS`` at most.
    """
    spark = profiles.sparkSession
    usable = profiles.where(F.col("unit").isNotNull()).select("driver_id", "unit")
    cells = min(MOST_CELLS, max(1, round(usable.count() ** 0.5)))
    picked = usable.orderBy(F.xxhash64("driver_id"), "driver_id").limit(cells).collect()
    pivots = np.unique([r.unit for r in picked], axis=0) if picked else np.zeros((1, 1))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                angles = _angles(np.stack(batch["unit"].to_numpy()), pivots)
                yield batch.assign(cell=angles.argmin(axis=1), angle=angles.min(axis=1))

    schema = "driver_id bigint, unit array<double>, cell int, angle double"
    rows = publish(usable.mapInPandas(placed, schema), new_run_dir(spark, "profile-index"))
    radii, sizes = np.zeros(len(pivots)), np.zeros(len(pivots), dtype=np.int64)
    for r in rows.groupBy("cell").agg(F.max("angle").alias("radius"), F.count("*").alias("n")).collect():
        radii[r.cell], sizes[r.cell] = r.radius, r.n
    return rows.drop("angle"), Cells(pivots, radii, sizes)


#: ``least`` is the similarity below which a driver is not among the target's best.
_VISITS = "target_id bigint, target_unit array<double>, cells array<int>, least double"


def nearest_cells(index: Cells, targets: DataFrame, k: int) -> DataFrame:
    """For each target the cells that may be nearest, enough to hold ``k`` other drivers."""

    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                order = index.least_angles(np.stack(batch["target_unit"].to_numpy())).argsort(axis=1)
                enough = (index.sizes[order].cumsum(axis=1) <= k).sum(axis=1) + 1
                yield batch.assign(cells=[o[:n] for o, n in zip(order, enough)], least=-np.inf)

    return targets.mapInPandas(chosen, _VISITS)


def remaining_cells(index: Cells, visited: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """The unvisited cells that may hold a driver as similar as the ``k``-th found so far."""
    kth = found.groupBy("target_id").agg(F.when(F.count("*") >= k, F.min("similarity")).alias("kth"))

    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                least = batch["kth"].astype(float).fillna(-np.inf)
                reach = np.arccos(np.clip(least.to_numpy() / 100.0, -1.0, 1.0))
                near = index.least_angles(np.stack(batch["target_unit"].to_numpy())) <= reach[:, None]
                near &= index.sizes > 0
                left = [np.setdiff1d(np.flatnonzero(n), seen) for n, seen in zip(near, batch["cells"])]
                yield batch[["target_id", "target_unit"]].assign(cells=left, least=least)

    return visited.join(kth, "target_id", "left").mapInPandas(chosen, _VISITS)


def _search_cells(rows: DataFrame, index: Cells, visits: DataFrame, k: int, block: int) -> DataFrame:
    """The best ``k`` drivers per target within the cells that it visits.

    A cell with more than ``block`` drivers, or as many visitors, is compared
    in parts, each pair of parts in a task of its own.
    """
    visits = visits.select("target_id", "target_unit", "least", F.explode("cells").alias("cell"))
    crowds = [
        (r.cell, -(-int(index.sizes[r.cell]) // block), -(-r["count"] // block))
        for r in visits.groupBy("cell").count().collect()  # MOST_CELLS rows at most
    ]
    parts = F.broadcast(visits.sparkSession.createDataFrame(crowds, "cell int, driver_parts int, target_parts int"))

    def dealt(side: DataFrame, key: str, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64(key), F.col(f"{own}_parts")).cast("int").alias(f"of_{own}")
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)).alias(f"of_{other}")
        return side.join(parts, "cell").select(*side.columns, part, every)

    pair = ["cell", "of_target", "of_driver"]
    wanted = dealt(visits, "target_id", "target", "driver").groupBy(*pair)
    drivers = dealt(rows, "driver_id", "driver", "target").groupBy(*pair)
    found = wanted.cogroup(drivers).applyInPandas(_best_of_blocks(k), _FOUND)
    return top_k_per_group(found, ["target_id"], [F.col("similarity").desc(), F.col("driver_id").asc()], k)


def similar_to_many(profiles: DataFrame, targets: DataFrame, k: int = 10, block: int = 2_000) -> DataFrame:
    """For each target, its ``k`` most similar other drivers.

    ``targets`` holds ``driver_id`` values. Each target is first compared with
    the cells of an index that lie nearest to it. The ``k``-th best
    found there rules out every cell that cannot hold a better one, and only
    the others are searched as well, so the result is exact.
    """
    folder = new_run_dir(profiles.sparkSession, "similar-to-many")
    rows, index = index_profiles(profiles)
    wanted = rows.join(targets.select("driver_id").distinct(), "driver_id", "left_semi")
    wanted = wanted.select(F.col("driver_id").alias("target_id"), F.col("unit").alias("target_unit"))
    visited = publish(nearest_cells(index, wanted, k), f"{folder}/nearest")
    first = publish(_search_cells(rows, index, visited, k, block).drop("rank"), f"{folder}/first")
    rest = publish(remaining_cells(index, visited, first, k), f"{folder}/remaining")
    found = first.unionByName(_search_cells(rows, index, rest, k, block).drop("rank"))
    best = top_k_per_group(found, ["target_id"], [F.col("similarity").desc(), F.col("driver_id").asc()], k)
    return best.select("target_id", F.col("rank").cast("int"), "driver_id", "similarity")


def pc_profiles(careers: DataFrame) -> DataFrame:
    """Unit profiles for Pearson similarity: centred component scores."""
    z = stored_z(careers)
    comps = fit_components(z)
    k = len(SIMILARITY_FEATURES)
    pcs = z.select("driver_id", "name", F.array(*comps.scores()).alias("_pcs"))
    return pcs.select("driver_id", "name", unit_profile(F.col("_pcs"), k, centre=True).alias("unit"))


def z_profiles(careers: DataFrame) -> DataFrame:
    """Unit profiles for cosine similarity: the z-scores themselves."""
    z = stored_z(careers)
    values = F.array(*[F.col(f) for f in SIMILARITY_FEATURES])
    k = len(SIMILARITY_FEATURES)
    return z.select("driver_id", "name", unit_profile(values, k, centre=False).alias("unit"))


def default_target(careers: DataFrame) -> int:
    """The smallest driver id among complete drivers."""
    return complete_drivers(careers).agg(F.min("driver_id")).first()[0]


def similar_drivers(careers: DataFrame, target: int | None = None, k: int = 10) -> DataFrame:
    """Top ``k`` by Pearson correlation of principal-component scores, × 100."""
    target = default_target(careers) if target is None else target
    return similar_to(pc_profiles(careers), target, k)


def similar_drivers_cosine(careers: DataFrame, target: int | None = None, k: int = 10) -> DataFrame:
    """Top ``k`` by cosine of standardized profiles, × 100 (sign-free)."""
    target = default_target(careers) if target is None else target
    return similar_to(z_profiles(careers), target, k)


def similar_drivers_batch(careers: DataFrame, needle: str = "Mar", k: int = 10) -> DataFrame:
    """Top ``k`` similar drivers for every complete driver whose name contains ``needle``."""
    profiles = pc_profiles(careers)
    targets = profiles.where(F.col("name").contains(needle)).select("driver_id")
    return similar_to_many(profiles, targets, k)


# ------------------------------------------------------------ jobs


def _careers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "driver_careers")


def run_standardize_driver_features(spark, folder):
    return standardized(_careers(spark, folder)).drop("name")


def run_driver_pca_scores(spark, folder):
    return pca_scores(_careers(spark, folder))[0].drop("name")


def run_driver_pca_variance(spark, folder):
    return pca_variance(_careers(spark, folder))


def run_similar_drivers(spark, folder):
    return similar_drivers(_careers(spark, folder))


def run_similar_drivers_cosine(spark, folder):
    return similar_drivers_cosine(_careers(spark, folder))


def run_similar_drivers_batch(spark, folder):
    return similar_drivers_batch(_careers(spark, folder))
