"""Exact duplicates, found through an extendible-hash index on shared files.

Texts are equal when they are identical after lower-casing A-Z. The index holds
one entry for each different text: its hash key, its SHA-256, the id that stays
and the number of copies. Entries lie in bucket files, each owned by one task.
A directory maps the leading bits of a key to a bucket. Where a bucket holds
too many entries it splits in two by the next bit, and the directory doubles
when it has no bit left to tell them apart.

Every batch of rows merges its own copies first, so a text that makes up much
of the corpus reaches its bucket as one row from each batch. The bucket's owner
then compares the bytes of texts with equal keys: copies become one entry, and
different texts that share a key form a chain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutbook.llm.corpus import ascii_lower, read_corpus
from scoutbook.sources.storage import new_run_dir, publish

MAX_DEPTH = 16


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text in UTF-8, as lower-case hex."""
    return F.sha2(ascii_lower(text).cast("binary"), 256)


def split_buckets(entries_by_prefix: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[int]:
    """The directory of an extendible-hash index.

    ``entries_by_prefix`` counts entries by the leading ``max_depth`` bits of
    their key. Returns a bucket number for each value of the leading bits that
    the directory uses; its length is a power of two. Buckets over ``capacity``
    split until they fit or all ``max_depth`` bits are used; then they grow.
    """
    counts = np.zeros(1 << max_depth, np.int64)
    counts[list(entries_by_prefix)] = list(entries_by_prefix.values())
    before = np.concatenate([[0], np.cumsum(counts)])
    depth, buckets, waiting = 0, [], [(0, 0)]  # (bits used, their value)
    while waiting:
        used, value = waiting.pop()
        first, end = (v << (max_depth - used) for v in (value, value + 1))
        if before[end] - before[first] > capacity and used < max_depth:
            waiting += [(used + 1, 2 * value), (used + 1, 2 * value + 1)]
            depth = max(depth, used + 1)
        else:
            buckets.append((used, value))
    directory = [0] * (1 << depth)
    for number, (used, value) in enumerate(sorted(buckets, key=lambda b: b[1] << (max_depth - b[0]))):
        first = value << (depth - used)
        directory[first : first + (1 << (depth - used))] = [number] * (1 << (depth - used))
    return directory


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges the copies within each batch (key, normal, id) into the largest id and a count."""
    for batch in batches:
        by_id = pc.sort_indices(batch.column("id"), sort_keys=[("", "descending")])  # nulls come last
        place = np.empty(len(batch), np.int64)
        place[by_id.to_numpy()] = np.arange(len(batch))
        rows = pa.table({"key": batch.column("key"), "normal": batch.column("normal"), "place": place})
        found = rows.group_by(["key", "normal"]).aggregate([("place", "min"), ("place", "count")]).combine_chunks()
        ids = batch.column("id").take(by_id.take(found["place_min"].combine_chunks()))
        merged = pa.table({"key": found["key"], "normal": found["normal"], "id": ids, "copies": found["place_count"]})
        yield from merged.to_batches()


def build_index(documents: DataFrame, capacity: int = 1_000, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes the index of ``documents`` to the shared folder and returns it.

    One row per different text: bucket, key, chain (place among entries with
    the same key), text_sha256, keep_id (largest id) and group_size. Null text
    counts as empty; null ids lose to any other.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("id"), ascii_lower(F.col(text)).alias("normal"))
    texts = texts.select(F.xxhash64("normal").alias("key"), "normal", "id")
    prefix = F.shiftrightunsigned("key", 64 - MAX_DEPTH)
    counted = texts.select("key").distinct().groupBy(prefix.alias("prefix")).count().collect()  # 2 ** MAX_DEPTH rows at most
    directory = split_buckets({r["prefix"]: r["count"] for r in counted}, capacity)
    depth = len(directory).bit_length() - 1
    numbers = spark.createDataFrame(list(enumerate(directory)), "slot long, bucket int")
    slot = F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")
    merged = texts.mapInArrow(_merged, texts.select("*").schema.add("copies", "long"))
    # one owner per bucket: the grouping below keeps this partitioning
    owned = merged.withColumn("slot", slot).join(F.broadcast(numbers), "slot").repartition("bucket")
    entries = owned.groupBy("bucket", "key", "normal").agg(F.max("id").alias("keep_id"), F.sum("copies").alias("group_size"))
    chained = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    entries = (
        entries.withColumn("text_sha256", F.sha2(F.col("normal").cast("binary"), 256))
        .drop("normal")
        .withColumn("chain", F.row_number().over(chained))
        .select("bucket", "key", "chain", "text_sha256", "keep_id", "group_size")
    )
    return publish(entries, new_run_dir(spark, "exact-index"))


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``documents``: its id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest id stays. Rows that repeat that id
    all stay, and all rows count in ``group_size``. A row without an id stays
    only if no equal text has one.
    """
    index = build_index(documents, id_column=id_column, text=text).select("key", "text_sha256", "keep_id", "group_size")
    normal = ascii_lower(F.col(text))
    rows = documents.select(F.col(id_column).alias("id"), F.xxhash64(normal).alias("key"), text_digest(F.col(text)).alias("text_sha256"))
    # the key finds the chain, the digest the entry within it
    return rows.join(index, ["key", "text_sha256"]).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``documents`` that ``exact_duplicates`` keeps, with all their columns."""
    kept = build_index(documents, id_column=id_column, text=text).select(
        F.col("text_sha256").alias("_kept_sha256"), F.col("keep_id").alias("_kept_id")
    )
    same = (text_digest(documents[text]) == kept["_kept_sha256"]) & documents[id_column].eqNullSafe(kept["_kept_id"])
    return documents.join(kept, same, "left_semi")


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents of a table folder."""
    return exact_duplicates(read_corpus(spark, folder, "documents", "doc_id", "text"))
