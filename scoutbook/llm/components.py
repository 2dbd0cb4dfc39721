"""Connected components of links, and the batch helpers that produce links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutbook.sources.storage import new_run_dir, publish


def runs_of_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cuts sorted batches into one table for each run of equal ``key`` values."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if not len(keys):
            continue
        if held and held[0].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        starts = [0, *edges.tolist()]
        for start, end in zip(starts, [*edges.tolist(), len(keys)]):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def smallest_reachable(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``ids`` the smallest id reachable by the links ``left``-``right`` (positions in ``ids``)."""
    roots = ids.copy()
    while True:
        before = roots.copy()
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
        if np.array_equal(before, roots):
            return roots


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every id in ``links`` (a, b): id, component (the smallest id reachable).

    Alternates two steps (Kiveris et al. 2014). Each id tells its larger
    neighbours, then its smaller ones, the smallest id it knows, and they link
    to that instead. Every step's links are written to the shared folder. The
    number of rounds grows with the logarithm of the longest path.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    step = 0

    def store(df: DataFrame) -> DataFrame:
        nonlocal step
        step += 1
        return publish(df, f"{folder}/{step}")

    def relink(edges: DataFrame, to_larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if to_larger else edges
        least = store(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
        told = both.join(least, "a")
        if to_larger:
            told = told.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            own = least.select("a", F.col("least").alias("b"))
            told = told.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)
        return store(told.where("a <> b").distinct())

    # every link points from the larger to the smaller id
    edges = store(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        # done when every id links to one id only, and that one links to none
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        edges = relink(relink(edges, to_larger=True), to_larger=False)
    roots = edges.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
