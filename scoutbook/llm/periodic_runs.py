"""Runs of words that repeat periodically, such as a phrase said again and again.

A run is a longest stretch of words that equals itself when shifted by its
period. Periods are searched in octaves: P to 2P - 1 for each power of two P.
An octave cuts the document into overlapping tiles whose length grows with P,
so a tile always holds enough of a run to show its period. Every P words in a
tile lies a boundary. From there a Z-function tells how far the words agree
with those one period on, forwards and backwards. That is only worth while
where the next 2P words come again one period on. Hashes of all such stretches
show where, and tiles without such a place are never made.

Tiles are solved by themselves, on any executor. What they find are pieces of
runs, which are gathered by document and period and stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAST_LENGTH = 6  # words in a run
LEAST_REPEATS = 4  # periods in a run
TILE_WORDS = 4096  # or 8 periods, if that is more
TILE_SCHEMA = "key binary, octave int, first_word long, words binary"
PIECE_SCHEMA = "key binary, period long, start long, end long"
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def number_words(words: list[bytes]) -> np.ndarray:
    """Equal words get equal numbers, from 1 on."""
    numbers = dict(zip(dict.fromkeys(words), count(1)))
    return np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))


def join_grams(grams: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all stretches of ``2 * size`` words, from those of ``size`` words."""
    return (grams[:-size] * np.uint64(0x9E3779B97F4A7C15)) ^ (grams[size:] + (grams[:-size] >> np.uint64(29)))


def agreeing_shifts(grams: np.ndarray, octave: int) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries whose next ``2 * octave`` words come again after a period of the octave, and that period.

    ``grams`` are the hashes of all stretches of that size. In a run, such a
    stretch first comes again after exactly the smallest period, so multiples
    of a shorter period are not met.
    """
    rows = -(-len(grams) // octave)
    padded = np.zeros((rows + 1) * octave, np.uint64)
    padded[: len(grams)] = grams
    ahead = np.lib.stride_tricks.sliding_window_view(padded, 2 * octave)[::octave]
    again = ahead[:, 1:] == ahead[:, :1]
    first = again.argmax(axis=1)
    row = np.flatnonzero(again[np.arange(len(again)), first] & (first + 1 >= octave))
    return row * octave, first[row] + 1


def tiles(numbers: np.ndarray, least_repeats: int, tile_words: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Octave, first word and words of each tile that may hold part of a run."""
    octave, grams = 1, numbers.astype(np.uint64)
    while octave * least_repeats <= len(numbers):
        grams = join_grams(grams, octave)
        boundaries, _ = agreeing_shifts(grams, octave)
        if len(boundaries):
            step, overlap = max(8 * octave, tile_words), 5 * octave
            own = boundaries // step
            before = own[boundaries % step < overlap] - 1
            for tile in np.unique(np.concatenate([own, before[before >= 0]])).tolist():
                yield octave, tile * step, numbers[tile * step : (tile + 1) * step + overlap]
        octave *= 2


def agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many words ``left`` and ``right`` share from their start on."""
    size = min(len(left), len(right))
    different = left[:size] != right[:size]
    first = int(different.argmax()) if size else 0
    return first if size and different[first] else size


def solve_tile(words: np.ndarray, octave: int) -> Iterator[tuple[int, int, int]]:
    """Period, start and end of the stretches whose words equal those one period on.

    Stretches under ``3 * octave`` words are left out: a run has that many in
    every tile that is needed to stitch it.
    """
    grams, size = words.astype(np.uint64), 1
    while size <= octave:
        grams, size = join_grams(grams, size), 2 * size
    reached: dict[int, int] = {}
    for boundary, period in zip(*(found.tolist() for found in agreeing_shifts(grams, octave))):
        if reached.get(period, -1) >= boundary:
            continue
        forwards = agreement(words[boundary:], words[boundary + period :])
        if forwards < 2 * octave:  # only the hashes were equal
            continue
        backwards = agreement(words[:boundary][::-1], words[period : boundary + period][::-1])
        reached[period] = boundary + forwards
        if forwards + backwards >= 3 * octave:
            yield period, boundary - backwards, boundary + forwards


def collapse(words: list[bytes], runs: list[dict]) -> list[bytes]:
    """The words without those that only repeat: each run keeps its first period."""
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
    return [words[i] for i in np.flatnonzero(kept)]


def _stitched(pieces: DataFrame, least_length: int, least_repeats: int) -> DataFrame:
    """Runs of each key, from overlapping pieces: key, runs (by start, then period)."""
    in_order = Window.partitionBy("key", "period").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    parted = pieces.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    parted = parted.withColumn("stretch", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = parted.groupBy("key", "period", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start") + F.col("period")
    runs = whole.select("key", "start", length.alias("length"), "period")
    runs = runs.where(F.col("length") >= F.greatest(F.lit(least_length), F.col("period") * least_repeats))
    listed = F.array_sort(F.collect_list(F.struct("start", "period", "length")))
    runs = runs.groupBy("key").agg(listed.alias("runs"))
    return runs.select("key", F.transform("runs", lambda r: F.struct(r["start"], r["length"], r["period"])).cast(RUNS).alias("runs"))


def periodic_runs(
    texts: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    least_length: int = LEAST_LENGTH,
    least_repeats: int = LEAST_REPEATS,
    tile_words: int = TILE_WORDS,
) -> DataFrame:
    """Periodic runs of words in every whole text; words are parted by ASCII white space.

    A run has ``least_length`` words and ``least_repeats`` (4 or more) of its
    smallest period at least, and no neighbouring word continues it. One row
    per row of ``texts``, repeated rows and repeated or null ids too: its id,
    n_words, runs (start, length and period in words, by start, then period)
    and collapsed, the text in which each run keeps its first period only, with
    single blanks. Null counts as empty; such texts have no words and no runs.
    """
    if least_repeats < 4:
        raise ValueError("tiles show runs of four periods or more")
    content = F.coalesce(F.col(text), F.lit(""))
    # equal rows share their runs, so a key of the content serves repeated ids as well
    key = F.unhex(F.md5(F.concat(F.coalesce(F.col(id_column).cast("string"), F.lit("")), F.lit("\n"), content)))
    rows = texts.select(F.col(id_column).alias("id"), content.alias("text"), key.alias("key"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, octaves, firsts, slices = [], [], [], []
            for key, content in zip(batch.column("key"), batch.column("text")):
                numbers = number_words(content.as_py().encode().split())
                for octave, first, words in tiles(numbers, least_repeats, tile_words):
                    keys.append(key.as_py())
                    octaves.append(octave)
                    firsts.append(first)
                    slices.append(words.tobytes())
            columns = [pa.array(keys, pa.binary()), pa.array(octaves, pa.int32()), pa.array(firsts, pa.int64()), pa.array(slices, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "octave", "first_word", "words"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (key, period, first + start, first + end)
                for key, octave, first, words in zip(*(batch.column(name).to_pylist() for name in ("key", "octave", "first_word", "words")))
                for period, start, end in solve_tile(np.frombuffer(words, np.int32), octave)
            ]
            columns = zip(*found) if found else [()] * 4
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["key", "period", "start", "end"])

    dealt = rows.select("key", "text").mapInArrow(cut, TILE_SCHEMA).repartition("key", "octave", "first_word")
    runs = _stitched(dealt.mapInArrow(solve, PIECE_SCHEMA), least_length, least_repeats)
    schema = rows.select(F.col("id").alias(id_column)).schema.add("n_words", "long").add("runs", runs.schema["runs"].dataType)
    schema = schema.add("collapsed", "string")

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, texts = [], []
            for content, found in zip(batch.column("text"), batch.column("runs")):
                words = content.as_py().encode().split()
                sizes.append(len(words))
                texts.append(b" ".join(collapse(words, found.as_py()) if len(found) else words).decode())
            columns = [batch.column("id"), pa.array(sizes, pa.int64()), batch.column("runs"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    known = rows.join(runs, "key", "left").select("id", "text", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"))
    return known.mapInArrow(shorten, schema)


def run_report(texts: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """What repeats in each text: the number of runs, the longest of them, and digests of all.

    Of runs of equal length the first counts as the longest. runs_sha256 covers
    a line ``start,length,period`` for each run, collapsed_sha256 the text
    without its repetitions.
    """

    def rank(run: Column) -> Column:
        return F.struct(-run["length"], run["start"], run["period"], run["length"].alias("length"))

    found = periodic_runs(texts, id_column, text).withColumn("longest", F.array_min(F.transform("runs", rank)))
    start, period, length = F.col("longest.start"), F.col("longest.period"), F.col("longest.length")
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    return found.select(
        id_column,
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
