"""Counts the tokens of texts, huge ones in parts.

A tokenizer reads a text from left to right, so one huge document would keep a
single task busy. It is cut into overlapping chunks instead, which are encoded
anywhere, with the place of every token. Near its start a chunk may see half a
word, and near its end it cannot see what follows, so neighbouring chunks may
disagree there. But where both end a word at the same place, away from the end
of the first, the tokenizer starts afresh in both: what follows is the same as
in the whole text. The chunks are spliced at such a place. If an overlap has
none, as in one endless word, the text is cut again with wider overlaps, until
it is a single chunk at the latest.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from scoutbook.llm.corpus import read_corpus
from scoutbook.llm.packing import SEQUENCE, WordTokenizer, word_tokenizer
from scoutbook.sources.storage import new_run_dir, publish

CHUNK = 32_768  # characters between the starts of two chunks
OVERLAP = 512
UNSETTLED = 64  # characters at the end of a chunk that what follows may change; longer than any special token
WIDEN = 8
CHUNK_SCHEMA = "key binary, number long, last boolean, chunk string"
PART_SCHEMA = "key binary, edge long, place long, tokens long"


def cut_text(text: str, chunk: int, overlap: int) -> Iterator[tuple[int, bool, str]]:
    """Number of each chunk, whether it is the last one, and its text."""
    number, start = 0, 0
    while True:
        last = start + chunk + overlap >= len(text)
        yield number, last, text[start : start + chunk + overlap]
        if last:
            return
        number, start = number + 1, start + chunk


def word_ends(encoding: Encoding) -> tuple[np.ndarray, np.ndarray]:
    """Places where a word ends, and the number of tokens up to each."""
    words = np.array(encoding.word_ids)
    tokens = np.flatnonzero(np.append(words[1:] != words[:-1], True)) if len(words) else np.array([], np.int64)
    return np.array(encoding.offsets, np.int64).reshape(-1, 2)[tokens, 1], tokens + 1


def chunk_parts(encoding: Encoding, number: int, last: bool, size: int, chunk: int, overlap: int) -> list[tuple[int | None, int, int]]:
    """What a chunk says of itself and of its edges: (edge, place, tokens).

    Its tokens have no edge. For each word end in an overlap it tells how many
    of its tokens lie outside if the text is spliced there. Edge n lies between
    chunks n - 1 and n. Each edge also gets place -1, which only one side names.
    """
    places, counts = word_ends(encoding)
    parts: list[tuple[int | None, int, int]] = [(None, 0, len(encoding))]
    if number:
        left = places <= overlap
        parts += [(number, number * chunk + p, c) for p, c in zip(places[left].tolist(), counts[left].tolist())]
    if not last:
        right = (places > chunk) & (places <= size - UNSETTLED)
        parts += [(number + 1, number * chunk + p, len(encoding) - c) for p, c in zip(places[right].tolist(), counts[right].tolist())]
        parts.append((number + 1, -1, 0))
    return parts


def _encode_chunks(chunks: DataFrame, tokenizer: str, chunk: int, overlap: int) -> DataFrame:
    """Tokens of each text (key, text) as far as its chunks can be spliced: key, n_tokens (null if they can't)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("key"), batch.column("text")):
                numbers, lasts, texts = zip(*cut_text(text.as_py(), chunk, overlap))
                columns = [pa.array([key.as_py()] * len(texts)), pa.array(numbers, pa.int64()), pa.array(lasts), pa.array(texts)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "number", "last", "chunk"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = Tokenizer.from_str(tokenizer)
        for batch in batches:
            rows = []
            for key, number, last, text in zip(*(batch.column(c).to_pylist() for c in ("key", "number", "last", "chunk"))):
                found = library.encode(text, add_special_tokens=False)
                rows += [(key, *part) for part in chunk_parts(found, number, last, len(text), chunk, overlap)]
            columns = zip(*rows) if rows else [()] * 4
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["key", "edge", "place", "tokens"])

    # copies of a text have equal chunks, and one of each is enough
    dealt = chunks.mapInArrow(cut, CHUNK_SCHEMA).dropDuplicates(["key", "number"])
    parts = dealt.mapInArrow(encode, PART_SCHEMA)
    places = parts.groupBy("key", "edge", "place").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("sides"))
    # any place that both sides name will do; a chunk's own tokens have no edge
    usable = F.when((F.col("sides") == 2) | F.col("edge").isNull(), F.col("tokens"))
    edges = places.groupBy("key", "edge").agg(F.sum(F.when(F.col("edge").isNull(), usable)).alias("own"), F.min(usable).alias("outside"))
    spliced = F.count_if(F.col("outside").isNull()) == 0
    twice = F.coalesce(F.sum(F.when(F.col("edge").isNotNull(), F.col("outside"))), F.lit(0))
    return edges.groupBy("key").agg(F.when(spliced, F.sum("own") - twice).alias("n_tokens"))


def _count_huge(texts: DataFrame, tokenizer: str, chunk: int, overlap: int) -> DataFrame:
    """Tokens of each different text (key, text); overlaps widen until every text is counted."""
    folder = new_run_dir(texts.sparkSession, "token-counts")
    counted = None
    while True:
        found = publish(_encode_chunks(texts, tokenizer, max(chunk, overlap), overlap), f"{folder}/{overlap}")
        whole, open_texts = found.where("n_tokens IS NOT NULL"), found.where("n_tokens IS NULL").select("key")
        counted = whole if counted is None else counted.union(whole)
        if open_texts.isEmpty():
            return counted
        texts = texts.join(open_texts, "key", "left_semi")
        overlap *= WIDEN


def count_tokens(
    texts: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP
) -> DataFrame:
    """Tokens of every whole text, as ``tokenizers`` counts them without added special tokens.

    ``tokenizer`` is the JSON definition of a tokenizer with word ends. One row
    per row of ``texts``, repeated rows and repeated or null ids too: its id,
    n_bytes (UTF-8) and n_tokens. Null counts as empty and has no tokens. Texts
    longer than a chunk and its overlap are counted in parts.
    """
    json.loads(tokenizer)  # a broken definition fails here, not in every task
    if overlap <= UNSETTLED:
        raise ValueError(f"an overlap needs more than {UNSETTLED} characters")
    # a Python worker keeps the broadcast tokenizer, and so all words it has met, from task to task
    sent = texts.sparkSession.sparkContext.broadcast(WordTokenizer(tokenizer))
    content = F.coalesce(F.col(text), F.lit(""))
    rows = texts.select(F.col(id_column).alias("id"), content.alias("text"), F.octet_length(content).cast("long").alias("n_bytes"))
    schema = rows.select(F.col("id").alias(id_column), "n_bytes").schema.add("n_tokens", "long")
    huge = F.char_length("text") > chunk + overlap

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = sent.value
        for batch in batches:
            sizes = [len(words.encode(value.as_py())) for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(sizes, pa.int64())], names=schema.names)

    short = rows.where(~huge).mapInArrow(count, schema)
    long = rows.where(huge).withColumn("key", F.unhex(F.md5("text")))
    counted = _count_huge(long.select("key", "text"), tokenizer, chunk, overlap)
    return short.union(long.drop("text").join(counted, "key").select("id", "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed one training sequence."""
    found = count_tokens(read_corpus(spark, folder, "documents", "doc_id", "text"), word_tokenizer(tokenizers))
    return found.withColumn("over_limit", F.col("n_tokens") > SEQUENCE)
