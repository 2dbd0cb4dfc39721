"""Near-duplicate texts by consistent weighted sampling.

A text is its five-word shingles, weighted by TF-IDF: how often a shingle
occurs in the text, times the mean inverse document frequency of its words.
Improved consistent weighted sampling (Ioffe 2010) draws a signature in which
two texts agree in each place with the probability of their weighted Jaccard
similarity. Texts that agree in a whole band of places become candidates, and
candidates are verified by the similarity itself.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from scoutbook.llm.components import connected_components, runs_of_key, smallest_reachable
from scoutbook.llm.corpus import read_corpus
from scoutbook.sources.storage import new_run_dir, publish

WORD = re.compile(r"\w+")
SHINGLE = 5
SIMILAR = 0.8
BANDS, PLACES = 10, 3
SLOTS = 1 << 18  # counters of document frequency; words share them by hash
SEGMENT = 1 << 12
BLOCK = 500  # texts compared with each other at once


class _WordHashes(dict):
    """CRC-32 of each word met so far; forgets all when it holds ``most`` words."""

    def __init__(self, most: int = 500_000):
        self.most = most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        return value


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many rows of ``texts`` (text) the words of each hash slot occur, and the number of rows.

    Each task counts its own rows first and hands on one array in segments.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, rows = _WordHashes(), np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            rows += len(batch)
            for value in batch.column("text"):
                words = set(WORD.findall((value.as_py() or "").lower()))
                slots = np.fromiter(map(hashes.__getitem__, words), np.int64, len(words)) % SLOTS
                counts[np.unique(slots)] += 1
        segments = counts.reshape(-1, SEGMENT)
        columns = [pa.array(range(len(segments)), pa.int32()), pa.array([s.tobytes() for s in segments], pa.binary())]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([rows] * len(segments))], names=["segment", "counts", "rows"])

    def added(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.int64) for c in table["counts"].to_pylist())
        columns = {"segment": table["segment"][:1], "counts": pa.array([total.tobytes()], pa.binary())}
        return pa.table(columns | {"rows": pa.array([sum(table["rows"].to_pylist())])})

    schema = "segment int, counts binary, rows long"
    parts = texts.select("text").mapInArrow(counted, schema).groupBy("segment").applyInArrow(added, schema)
    found = sorted(parts.collect())  # SLOTS counters in all
    if not found:
        return np.zeros(SLOTS, np.int64), 0
    return np.concatenate([np.frombuffer(r.counts, np.int64) for r in found]), found[0].rows


class Shingler:
    """Shingles of a text as hashes, with their TF-IDF weights."""

    def __init__(self, frequencies: np.ndarray, rows: int):
        self._rarity = (1 + np.log((rows + 1) / (frequencies + 1))).astype(np.float32)
        self._hashes = _WordHashes()

    def words(self, text: str | None) -> np.ndarray:
        found = WORD.findall((text or "").lower())
        return np.fromiter(map(self._hashes.__getitem__, found), np.uint64, len(found))

    def shingles(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Different shingles, how often each occurs, and its rarity; a shorter text is one shingle."""
        size = min(SHINGLE, len(words))
        if not size:
            return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.float32)
        n = len(words) - size + 1
        rarity = self._rarity[(words % np.uint64(SLOTS)).astype(np.int64)]
        key, weight = np.zeros(n, np.uint64), np.zeros(n, np.float32)
        for k in range(size):
            key = (key + words[k : k + n] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
            weight += rarity[k : k + n]
        key, first, times = np.unique(key, return_index=True, return_counts=True)
        return key, times, weight[first] / size


class WeightedSampler:
    """Signatures by improved consistent weighted sampling.

    For a shingle of weight w the method draws r and c from Gamma(2, 1) and b
    from [0, 1), takes t = floor(ln w / r + b) and keeps the shingle with the
    smallest ln c - r (t + 1 - b). Here the draws come from tables that the
    shingle's hash looks up, anew for each place. Weights are rounded to steps
    of a factor of the square root of 2. The smallest value itself identifies
    shingle and t, so it is the signature.
    """

    LEVELS = 64

    def __init__(self, places: int = BANDS * PLACES, seed: int = 11):
        random = np.random.default_rng(seed)
        r, b = random.gamma(2, 1, 1 << 12), random.random(1 << 12)
        levels = np.log(2) * np.arange(self.LEVELS)[:, None] / 2
        self._log_c = np.log(random.gamma(2, 1, 1 << 16)).astype(np.float32)
        self._shift = (r * (np.floor(levels / r + b) + 1 - b)).astype(np.float32).ravel()
        self._seeds = random.integers(1 << 62, size=places, dtype=np.uint64) | np.uint64(1)

    def signatures(self, keys: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row per text; ``starts`` says where the shingles of each begin. No text may be empty."""
        level = np.clip(np.rint(2 * np.log2(weights)), 0, self.LEVELS - 1).astype(np.int64) << 12
        places = []
        for seed in self._seeds:
            drawn = (keys ^ seed) * seed
            drawn ^= drawn >> np.uint64(32)
            drawn *= np.uint64(0xD6E8FEB86659FD93)
            of_c, of_r = (drawn >> np.uint64(48)).astype(np.int64), (drawn >> np.uint64(36)).astype(np.int64) & 0xFFF
            places.append(np.minimum.reduceat(self._log_c[of_c] - self._shift[level + of_r], starts))
        return np.stack(places, axis=1)


def _signed(texts: DataFrame, frequencies) -> DataFrame:
    """id, content (a hash of all words) and band keys of each text that has words."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, sampler = Shingler(*frequencies.value), WeightedSampler()
        for batch in batches:
            for part in range(0, len(batch), 1_000):
                rows, found, contents = [], [], []
                for row, value in enumerate(batch.column("text")[part : part + 1_000], part):
                    words = shingler.words(value.as_py())
                    if len(words):
                        rows.append(row)
                        found.append(shingler.shingles(words))
                        contents.append(blake2b(words.tobytes(), digest_size=16).digest())
                if not rows:
                    continue
                sizes = np.array([len(f[0]) for f in found])
                keys, times, rarity = (np.concatenate(x) for x in zip(*found))
                places = sampler.signatures(keys, times * rarity, np.cumsum(sizes) - sizes)
                bands = places.reshape(len(rows), BANDS, PLACES).tolist()
                named = [[_band_key(n, values) for n, values in enumerate(b)] for b in bands]
                ids = batch.column("id").take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([ids, pa.array(contents), pa.array(named)], names=schema.names)

    schema = texts.select("id").schema.add("content", "binary").add("bands", ArrayType(LongType()))
    return texts.mapInArrow(signed, schema)


def _band_key(number: int, values: list[float]) -> int:
    return int.from_bytes(blake2b(repr((number, values)).encode(), digest_size=8).digest(), "little", signed=True)


def _weighed(texts: DataFrame, frequencies) -> DataFrame:
    """id and all shingles of each text, ready to compare.

    A shingle that occurs n times becomes n elements of its rarity, so the
    weighted Jaccard similarity is that of plain sets with weighted elements.
    """

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(*frequencies.value)
        for batch in batches:
            elements, weights = [], []
            for value in batch.column("text"):
                keys, times, rarity = shingler.shingles(shingler.words(value.as_py()))
                number = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                spread = (np.repeat(keys, times) + number.astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
                elements.append((spread >> np.uint64(32)).astype(np.uint32).tobytes())
                weights.append(np.repeat(rarity, times).astype(np.float16).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(elements), pa.array(weights)], names=schema.names)

    schema = texts.select("id").schema.add("elements", "binary").add("weights", "binary")
    return texts.mapInArrow(weighed, schema)


def similar_pairs(
    sets: list[np.ndarray], weights: list[np.ndarray], own: np.ndarray, least: float = SIMILAR
) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of weighted sets whose Jaccard similarity is ``least`` or more.

    ``own`` marks the first block. If there is a second one, pairs have a set of each.
    """
    one_block = own.all()
    first_block, second_block = (slice(None), slice(None)) if one_block else (own, ~own)
    sizes = [len(s) for s in sets]
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, first, column, holders = np.unique(np.concatenate(sets), return_index=True, return_inverse=True, return_counts=True)
    every = np.concatenate(weights).astype(np.float32)
    total = np.bincount(owner, every, minlength=len(sets))
    # only elements of several sets count towards an intersection
    shared = np.flatnonzero(holders > 1)
    place = np.full(len(holders), -1)
    place[shared] = np.arange(len(shared))
    place, weight = place[column], np.sqrt(every[first[shared]])
    positions = np.arange(len(sets))
    left, right = positions[first_block], positions[second_block]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(shared), 8_192):
        here = (place >= start) & (place < start + 8_192)
        table = np.zeros((len(sets), min(8_192, len(shared) - start)), np.float32)
        table[owner[here], place[here] - start] = weight[place[here]]
        common += table[first_block] @ table[second_block].T
    union = total[left][:, None] + total[right][None, :] - common
    similar = common >= (least - 1e-4) * union
    i, j = np.nonzero(np.triu(similar, 1) if one_block else similar)
    return left[i], right[j]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in runs_of_key(batches, "task"):
        ids, rows = np.unique(group["id"].to_numpy(), return_index=True)
        if len(ids) < 2:
            continue
        sets = [np.frombuffer(group["elements"][int(r)].as_py(), np.uint32) for r in rows]
        weights = [np.frombuffer(group["weights"][int(r)].as_py(), np.float16) for r in rows]
        own = group["own"].to_numpy()[rows]
        roots = smallest_reachable(ids, *similar_pairs(sets, weights, own))
        found = roots != ids
        yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(roots[found])], names=["a", "b"])


def _block_pairs(placed: DataFrame) -> DataFrame:
    """Deals the texts of each crowd (id, key, apart) into blocks, and these into pairs to compare.

    Blocks hold either texts that are apart or others. A pair has at least one
    block of texts apart; one may be paired with itself.
    """
    blocks = [F.ceil(F.count_if(which) / BLOCK).alias(name) for which, name in ((F.col("apart"), "n_apart"), (~F.col("apart"), "n_others"))]
    dealt = placed.join(placed.groupBy("key").agg(*blocks).where("n_apart > 0"), "key")
    spread = F.xxhash64("id", "key")
    block = F.when(F.col("apart"), F.pmod(spread, "n_apart")).otherwise(F.col("n_apart") + F.pmod(spread, "n_others"))
    partners = F.expr("sequence(0L, n_apart + if(apart, n_others, 0L) - 1L)")
    met = dealt.withColumn("partners", partners).select("id", "key", block.alias("mine"), F.explode("partners").alias("partner"))
    return met.select(
        "id",
        "key",
        F.least("mine", "partner").alias("block"),
        F.greatest("mine", "partner").alias("other"),
        (F.col("mine") <= F.col("partner")).alias("own"),
    )


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of texts linked by a weighted Jaccard similarity of 0.8 or more.

    One row per row of ``documents``: its id, component_id (smallest id of its
    group), group_size and kept (it is that id). Texts with the same words are
    one group in any case. Texts without words are in no group. Ids must be
    whole numbers; rows without one are left out.

    Candidates meet in crowds, one for each band key. A crowd is compared in
    blocks, each joined by the crowd's first text. What then is not linked to
    that text is dealt into blocks of its own, and these are compared with each
    other and with the rest, two blocks at a time. So no link is lost and no
    task grows however large the crowd is, and texts already linked to the first
    one are not paired again.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    frequencies = spark.sparkContext.broadcast(document_frequencies(texts))
    signed = publish(_signed(texts, frequencies), f"{folder}/signed")
    classes = signed.groupBy("content").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    classes = publish(classes, f"{folder}/classes")

    met = classes.select("id", F.explode("bands").alias("key"))
    first = F.min(F.struct(F.xxhash64("id").alias("h"), "id"))["id"]
    crowds = met.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members"), first.alias("head"))
    # many crowds hold the same texts; one of them is enough
    crowds = crowds.where("n > 1").groupBy("n", "members", "head").agg(F.min("key").alias("key"))
    crowds = publish(crowds.select("key", "head", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), f"{folder}/crowds")
    seats = met.join(crowds, "key").select("id", "key", "head", "blocks", F.pmod(F.xxhash64("id", "key"), F.col("blocks")).alias("block"))
    seats = publish(seats, f"{folder}/seats")
    # candidates grow with the corpus: a merge join at every size, never a broadcast
    candidates = texts.join(seats.select("id").distinct().hint("merge"), "id", "left_semi")
    weighed = publish(_weighed(candidates, frequencies), f"{folder}/weighed")

    def compare(places: DataFrame, name: str) -> DataFrame:
        tasks = places.select("id", "own", F.xxhash64("key", "block", "other").alias("task")).join(weighed, "id")
        links = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(_compared, "a long, b long")
        return publish(links.distinct(), f"{folder}/{name}")

    every_block = F.explode(F.expr("sequence(0L, blocks - 1L)")).alias("block")
    heads = crowds.where("blocks > 1").select(F.col("head").alias("id"), "key", every_block)
    within = seats.select("id", "key", "block").union(heads)
    links = compare(within.select("*", F.col("block").alias("other"), F.lit(True).alias("own")), "links")
    groups = connected_components(links)

    split = seats.where("blocks > 1").select("id", "key")
    group_of = publish(groups, f"{folder}/groups")
    placed = split.join(group_of, "id", "left").withColumn("group", F.coalesce("component", "id"))
    head_groups = crowds.where("blocks > 1").join(group_of.withColumnRenamed("id", "head"), "head", "left")
    head_groups = head_groups.select("key", F.coalesce("component", "head").alias("head_group"))
    placed = placed.join(head_groups, "key").select("id", "key", (F.col("group") != F.col("head_group")).alias("apart"))
    placed = publish(placed, f"{folder}/placed")
    if not placed.where("apart").isEmpty():
        more = compare(_block_pairs(placed), "more-links")
        # the groups found so far stand for their links
        joined = group_of.select("id", "component").union(more)
        group_of = publish(connected_components(joined.toDF("a", "b")), f"{folder}/all-groups")

    solved = classes.join(group_of, "id", "left").select("content", "copies", F.coalesce("component", "id").alias("component"))
    solved = publish(solved, f"{folder}/solved")
    sizes = solved.groupBy("component").agg(F.sum("copies").alias("group_size"))
    members = signed.select("id", "content").join(solved.select("content", "component"), "content").select("id", "component")
    members = publish(members, f"{folder}/members").join(publish(sizes, f"{folder}/sizes"), "component")
    wordless = texts.select("id").join(members.select("id"), "id", "left_anti")
    members = members.select("id", "component", "group_size").union(wordless.select("id", "id", F.lit(1).cast("long")))
    return members.select(
        F.col("id").alias(id_column),
        F.col("component").alias("component_id"),
        "group_size",
        (F.col("id") == F.col("component")).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all documents of a table folder."""
    return near_duplicates(read_corpus(spark, folder, "documents", "doc_id", "text"))
