"""Pearson correlations over pairwise-complete rows.

Each task folds its rows into small matrices of sums with NumPy: for every
pair of columns, the count of rows where both are present and the sums of
each column, of their squares and of their product over those rows. Spark
sums those partial matrices by pair, and ``r`` follows from the totals. The
shuffle carries one small row per column pair per task, whatever the row
count. Values are first shifted by each column's minimum, an actual value of
the column, so a constant column has exactly zero variance and the sums
stay well conditioned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MOMENTS = ["n", "sa", "sb", "saa", "sbb", "sab"]

_PAIR_SCHEMA = T.StructType(
    [T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType())]
    + [T.StructField(m, T.DoubleType()) for m in _MOMENTS]
)


def pearson_from_moments(n: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """r from the pair count and centred sums; null below two pairs or without variance."""
    r = sxy / F.sqrt(sxx * syy)
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), r)


def _partial_moments(k: int, target: int | None):
    """Per task: pair moments of all pairs, or of each column with ``target``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = k if target is None else 1
        acc = {m: np.zeros((k, width)) for m in _MOMENTS}
        seen = False
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            m = (~np.isnan(x)).astype("float64")
            x0 = np.where(m > 0, x, 0.0)
            if target is None:
                mb, xb = m, x0
            else:
                mb, xb = m[:, [target]], x0[:, [target]]
            acc["n"] += m.T @ mb
            acc["sa"] += x0.T @ mb  # sum of column a over rows where a and b are present
            acc["sb"] += m.T @ xb  # sum of column b over the same rows
            acc["saa"] += (x0 * x0).T @ mb
            acc["sbb"] += m.T @ (xb * xb)
            acc["sab"] += x0.T @ xb
            seen = True
        if not seen:
            return
        ii, jj = np.meshgrid(np.arange(k), np.arange(width), indexing="ij")
        if target is not None:
            jj = np.full_like(jj, target)
        out = {"i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32")}
        out.update({name: acc[name].ravel() for name in _MOMENTS})
        yield pd.DataFrame(out)

    return run


def _pair_r(df: DataFrame, cols: Sequence[str], target: int | None) -> DataFrame:
    """(i, j, r) for the requested pairs of ``cols``."""
    k = len(cols)
    values = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    shifts = values.agg(*[F.min(f"c{i}").alias(f"c{i}") for i in range(k)]).first()
    shifted = values.select(
        *[(F.col(f"c{i}") - F.lit(shifts[i] if shifts[i] is not None else 0.0)).alias(f"c{i}") for i in range(k)]
    )
    parts = shifted.mapInPandas(_partial_moments(k, target), _PAIR_SCHEMA)
    tot = parts.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in _MOMENTS])
    n = F.col("n")
    sxx = F.col("saa") - F.col("sa") * F.col("sa") / n
    syy = F.col("sbb") - F.col("sb") * F.col("sb") / n
    sxy = F.col("sab") - F.col("sa") * F.col("sb") / n
    # a column constant over the pair's rows can leave rounding dust in its
    # centred sum of squares; treat dust below 1e-12 of the raw sum as zero.
    sxx = F.when(sxx > F.col("saa") * 1e-12, sxx).otherwise(F.lit(0.0))
    syy = F.when(syy > F.col("sbb") * 1e-12, syy).otherwise(F.lit(0.0))
    r = pearson_from_moments(n, sxx, syy, sxy)
    r = F.when(F.col("i") == F.col("j"), F.when(r.isNotNull(), F.lit(1.0))).otherwise(r)
    return tot.select("i", "j", r.alias("r"))


def correlations_with(df: DataFrame, target: str, cols: Sequence[str], name_col: str = "column") -> DataFrame:
    """r of every column with ``target`` over rows where both are present."""
    cols = list(cols)
    all_cols = cols if target in cols else cols + [target]
    t = all_cols.index(target)
    names = F.array(*[F.lit(c) for c in all_cols])
    spark = df.sparkSession
    wanted = spark.range(len(cols)).select(F.col("id").cast("int").alias("i"))
    r = _pair_r(df, all_cols, t)
    return wanted.join(r, "i", "left").select(names[F.col("i")].alias(name_col), "r")


def correlation_matrix(df: DataFrame, cols: Sequence[str], a_col: str = "a", b_col: str = "b") -> DataFrame:
    """r for every ordered pair of ``cols`` (diagonal included), pairwise complete."""
    cols = list(cols)
    k = len(cols)
    names = F.array(*[F.lit(c) for c in cols])
    spark = df.sparkSession
    pairs = spark.range(k * k).select(
        (F.col("id") / k).cast("int").alias("i"), (F.col("id") % k).cast("int").alias("j")
    )
    return pairs.join(_pair_r(df, cols, None), ["i", "j"], "left").select(
        names[F.col("i")].alias(a_col), names[F.col("j")].alias(b_col), "r"
    )
