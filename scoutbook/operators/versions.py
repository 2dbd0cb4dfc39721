"""Keep one version of each key: the latest or the earliest by a timestamp.

Feeds deliver copies and corrections of the same record. Both operators are a
single ``groupBy(key)`` with ``max_by``/``min_by`` over the row, which Spark
runs as a partial aggregation before the shuffle: copies of a record collapse
on the map side, so even a key holding a large share of all rows leaves one
row per input partition. Rows tied on the timestamp must be identical (the
feeds promise this), so the pick among them does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: str, agg) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(agg(F.struct(*rest), F.col(order)).alias("_v"))
    return picked.select(*keys, *[F.col("_v")[c].alias(c) for c in rest])


def latest_by(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value."""
    return _pick(df, keys, order, F.max_by)


def earliest_by(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the smallest ``order`` value."""
    return _pick(df, keys, order, F.min_by)
