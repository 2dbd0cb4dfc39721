"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation is learned that turns vectors into balanced bits with little loss
(ITQ, Gong et al. 2011). Vectors of a small angle differ in few bits, so some
part of their codes is likely equal. Each part is the key of one table; vectors
that meet in a table are compared by the cosine of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from scoutbook.llm.components import connected_components, runs_of_key, smallest_reachable
from scoutbook.llm.corpus import read_corpus
from scoutbook.operators.ranking import top_k_per_group
from scoutbook.sources.storage import new_run_dir, publish

BITS = 64
TABLES = 6
BLOCK = 1_000  # vectors compared with each other at once


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, by a power of two first so that no square overflows."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors, -exponent)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def learn_rotation(sample: np.ndarray, steps: int = 30, seed: int = 7) -> np.ndarray:
    """A projection to at most 64 dimensions whose signs are the code of a vector.

    Starts from the principal axes in random orientation, then alternates
    between the nearest corners of the cube and the rotation that best reaches
    them.
    """
    unit = unit_rows(sample)
    _, axes = np.linalg.eigh(unit.T @ unit)
    axes = axes[:, ::-1][:, :BITS]
    projected = unit @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))
    for _ in range(steps):
        u, _, v = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = u @ v
    return axes @ rotation


def table_keys(codes: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Part of each code (rows of bits) that is its key in each table."""
    parts = np.array_split(np.arange(codes.shape[1]), tables)
    return np.stack([codes[:, p] @ (1 << np.arange(len(p))) for p in parts], axis=1)


def _compare(ids, copies, keys, vectors, table: int, own: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector of one block, or between two, and the smallest id it reaches.

    ``own`` marks the first block. A link counts in the first table where both
    vectors meet, so once over all tables.
    """
    first, second = np.flatnonzero(own), np.flatnonzero(~own)
    if len(second):
        i, j = np.nonzero(vectors[first] @ vectors[second].T >= least)
        i, j = first[i], second[j]
    else:
        i, j = np.nonzero(np.triu(vectors @ vectors.T >= least, 1))
    roots = smallest_reachable(ids, i, j)
    new = ~(keys[i, :table] == keys[j, :table]).any(axis=1)
    i, j = i[new], j[new]
    links = np.bincount(i, copies[j], minlength=len(ids)) + np.bincount(j, copies[i], minlength=len(ids))
    return links.astype(np.int64), roots


def vector_duplicates(vectors: DataFrame, least: float = 0.98, sample: int = 10_000) -> DataFrame:
    """Links between vectors (vec_id, embedding, label) of equal label with a cosine of ``least`` or more.

    One row per vector: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable) and kept (it is its own). Vectors
    that are null, zero or hold null or non-finite components, and vectors
    without label, link with nothing. Vectors of different lengths are never
    linked; each length has a rotation of its own. These are learned from about
    ``sample`` vectors in all, drawn by a hash of the id; all vectors are in the
    tables. Equal vectors count as one class until the end, and a row that is
    repeated counts as one more of them.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "vector-duplicates")
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    sound = F.expr(
        "label IS NOT NULL AND v IS NOT NULL AND exists(v, x -> x <> 0D)"
        " AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    )
    sound = F.coalesce(sound, F.lit(False))
    # only vectors of one label and length meet; others have no kind, and ids spread them over all tasks
    rows = rows.select(
        "vec_id",
        F.when(sound, F.struct("label", F.size("v").alias("size"))).alias("kind"),
        F.when(sound, F.col("v")).alias("v"),
        F.when(sound, F.xxhash64("v")).otherwise(F.xxhash64("vec_id")).alias("h1"),
        F.xxhash64(F.lit(1), "v").alias("h2"),
    )
    usable = rows.where("kind IS NOT NULL")
    sizes = [r.size for r in usable.select("kind.size").distinct().collect()]
    by_hash = [F.xxhash64("vec_id", F.lit("rotation")), F.col("vec_id")]
    drawn = top_k_per_group(usable.select("kind.size", "vec_id", "v"), ["size"], by_hash, max(1, sample // max(1, len(sizes))))
    samples: dict[int, list] = {}
    for row in drawn.select("size", "v").collect():
        samples.setdefault(row.size, []).append(row.v)
    rotations = {size: learn_rotation(np.array(of_size)) for size, of_size in samples.items()}
    classes = usable.groupBy("kind", "h1", "h2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v")
    )

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("v")).to_numpy()
            for size in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == size)))
                v = unit_rows(np.array(part.column("v").to_pylist()))
                keys = table_keys((v @ rotations[size] > 0).astype(np.int64))
                unit = pa.array([x.tobytes() for x in v], pa.binary())
                columns = [part.column(c) for c in ("kind", "h1", "h2", "id", "copies")]
                yield pa.RecordBatch.from_arrays([*columns, unit, pa.array(keys.tolist())], names=coded_schema.names)

    coded_schema = classes.drop("v").schema.add("unit", "binary").add("keys", ArrayType(LongType()))
    classes = publish(classes.mapInArrow(coded, coded_schema), f"{folder}/classes")

    met = classes.select("id", "kind", F.posexplode("keys").alias("table", "key"))
    # a table entry with many vectors is compared block by block
    crowds = met.groupBy("kind", "table", "key").agg(F.count("*").alias("n")).where("n > 1")
    crowds = publish(crowds.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")), f"{folder}/crowds")
    seats = met.join(crowds, ["kind", "table", "key"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    pairs = seats.select(
        "id", "table", "kind", "key", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).select(
        "id",
        "table",
        (F.col("block") <= F.col("other")).alias("own"),
        F.xxhash64("kind", "table", "key", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
    )
    data = classes.select("id", "copies", "unit", "keys")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs_of_key(batches, "task"):
            if group.num_rows < 2:
                continue
            ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
            unit = np.frombuffer(b"".join(group["unit"].to_pylist())).reshape(len(ids), -1)
            keys = np.array(group["keys"].to_pylist())
            own = group["own"].to_numpy()
            links, roots = _compare(ids, copies, keys, unit, group["table"][0].as_py(), own, least)
            found = (links > 0) | (roots != ids)
            yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (ids, roots, links)], names=["a", "b", "links"])

    tasks = pairs.join(data, "id").repartition("task").sortWithinPartitions("task")
    found = publish(tasks.mapInArrow(compared, "a long, b long, links long"), f"{folder}/links")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    # a class of several equal vectors is linked in itself
    solved = (
        classes.select("id", "kind", "h1", "h2", "copies")
        .join(counts, "id", "left")
        .join(connected_components(found.select("a", "b")), "id", "left")
        .select("kind", "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    solved = publish(solved, f"{folder}/solved")
    component = F.coalesce("component", "vec_id")
    return (
        rows.select("vec_id", "kind", "h1", "h2")
        .join(solved, ["kind", "h1", "h2"], "left")
        .select(
            "vec_id",
            F.coalesce("links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            (component == F.col("vec_id")).alias("kept"),
        )
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors among all embeddings of a table folder."""
    return vector_duplicates(read_corpus(spark, folder, "embeddings", "vec_id", "embedding", "label"))
