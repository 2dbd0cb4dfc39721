"""Reproducible random splits decided by the row's key and a seed alone.

``DataFrame.randomSplit`` draws per partition, so the same seed splits the
same rows differently when the data is partitioned differently. Hashing the
key with the seed gives every row the same draw wherever it lives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = 1 << 53


def hash_uniform(key: Column | str, seed: int) -> Column:
    """A number in [0, 1) drawn from the key and the seed."""
    key = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(key, F.lit(seed).cast("bigint"))
    return F.pmod(h, F.lit(_MANTISSA)).cast("double") / float(_MANTISSA)


def hash_split(
    df: DataFrame,
    key: str,
    weights: Sequence[float],
    seed: int,
    names: Sequence[str] = ("train", "test"),
    part_col: str = "part",
) -> DataFrame:
    """Label each row with the part it falls in; weights are normalized."""
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    u = hash_uniform(key, seed)
    bounds = []
    acc = 0.0
    for w in weights:
        acc += w / total
        bounds.append(acc)
    expr = None
    for bound, name in zip(bounds[:-1], names[:-1]):
        expr = (F.when(u < bound, F.lit(name)) if expr is None else expr.when(u < bound, F.lit(name)))
    last = F.lit(names[len(weights) - 1])
    expr = last if expr is None else expr.otherwise(last)
    return df.withColumn(part_col, expr)
