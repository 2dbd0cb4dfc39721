"""Ranks and top-k.

``top_k_per_group`` is a ``row_number`` window followed by a filter, which
Spark plans with a partial ``WindowGroupLimit`` before the shuffle, so each
input partition sends at most ``k`` rows per group. ``global_index`` numbers
all rows of a table in a total order without funnelling them through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def with_rank(df: DataFrame, group: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add the 1-based position of each row in its group by ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table by ``order``, numbered from 1.

    Planned as a distributed take-ordered: each partition keeps its own ``k``
    best rows and only those reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w))


def top_k_distinct(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` distinct rows by ``order``, numbered from 1.

    Copies collapse in each task before the shuffle, and only the first ``k``
    rows of each task take part in the final order.
    """
    return top_k(df.distinct(), order, k, rank_col)


def global_index(df: DataFrame, order: Sequence[Column], index_col: str = "index") -> DataFrame:
    """Number every row 0, 1, 2, ... in the total order ``order``.

    The table is range-partitioned and sorted by ``order``; each partition's
    row count is gathered (one small row per partition) to give its offset,
    and rows are numbered inside their partition. No step holds more than one
    partition, unlike a window without ``partitionBy``. The sorted table is
    checkpointed so the counts and the numbering see the same partitions.
    """
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    spark = df.sparkSession
    from scoutbook.sources.storage import storage_root

    storage_root(spark)
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset", "_first")
    numbered = sorted_df.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(
        index_col, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint")
    ).drop("_pid", "_mid", "_offset", "_first")
