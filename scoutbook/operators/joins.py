"""Joins against listed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_by_list(df: DataFrame, key: str, values: Sequence[str], ordinal: str = "ordinal") -> DataFrame:
    """Exactly the listed keys, in list order, numbered from 1.

    Keys absent from ``df`` get nulls; keys of ``df`` not in the list are
    dropped. ``df`` must hold at most one row per key.
    """
    spark = df.sparkSession
    wanted = spark.range(1).select(
        F.posexplode(F.array(*[F.lit(v) for v in values])).alias("_pos", key)
    ).select((F.col("_pos") + 1).cast("int").alias(ordinal), key)
    return wanted.join(df, key, "left").orderBy(ordinal)
