"""Packs tokenised documents into training sequences, in document order.

Documents follow each other as one stream of ids, and windows are cut out of
it. A window shorter than a sequence leaves padding; a cut inside a document
costs context, less at the end of a sentence than in its middle. The cuts with
the least padding plus penalties come from dynamic programming: the best cost
up to a cut is the best among the cuts at most one sequence before it, and a
monotone queue keeps that minimum at hand, so the work is linear in the cuts.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from scoutbook.llm.corpus import read_corpus

SEQUENCE = 2048
END_OF_DOCUMENT = 1
SENTENCE_CUT = 1  # penalties, in tokens of padding that are worth as much
WORD_CUT = 8
WORD_CUT_EVERY = 16  # tokens between possible cuts inside a long sentence
FLUSH_TOKENS = 4_000_000


class WordTokenizer:
    """Ids of texts under a BPE tokenizer with word ends, equal to those of ``tokenizers``.

    Such a tokenizer drops white space and never joins words over it, so each
    different word is encoded once. Words of plain Latin letters and signs go
    straight to the BPE model; all others take the whole tokenizer.
    """

    PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
    PLAIN = re.compile(r"[!-;=-~À-ÖØ-öø-ÿ]+")  # without '<', which opens special tokens

    def __init__(self, definition: str, most_words: int = 1_000_000):
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(0x21, 0x100) if self.PLAIN.fullmatch(chr(c))]
        self._written = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in letters}
        self._words: dict[str, bytes] = {}
        self._most_words = most_words
        ends = [self._tokenizer.token_to_id(f"{mark}</w>") for mark in ".!?"]
        self.sentence_ends = np.array([e for e in ends if e is not None], dtype=np.uint32)

    def __reduce__(self) -> tuple:
        return WordTokenizer, (self._definition, self._most_words)

    def _word(self, word: str) -> bytes:
        if self.PLAIN.fullmatch(word):
            pieces = self.PIECES.findall(word.lower())
            if not word.isascii():  # ASCII characters stand for their own bytes
                pieces = [p.translate(self._written) for p in pieces]
            ids = [t.id for p in pieces for t in self._model.tokenize(p)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> np.ndarray:
        if len(self._words) >= self._most_words:
            self._words.clear()
        words = text.replace("\n", " ").split(" ")
        known = self._words
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return np.frombuffer(b"".join(map(known.__getitem__, words)), dtype="<u4")


def merged(*places: np.ndarray) -> np.ndarray:
    """All different places, ascending."""
    marked = np.zeros(max((int(p.max()) for p in places if len(p)), default=-1) + 1, bool)
    for some in places:
        marked[some] = True
    return np.flatnonzero(marked)


def possible_cuts(ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a window may end, ascending, and the penalty of each.

    ``ends`` are the ends of documents in the stream, ``sentence_ends`` those
    of sentences. Longer stretches get cuts at regular distances.
    """
    places = merged(ends, sentence_ends)
    before = np.concatenate([[0], places[:-1]])
    extra = np.maximum(places - before - 1, 0) // WORD_CUT_EVERY
    number = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    inside = np.repeat(before, extra) + number * WORD_CUT_EVERY
    cuts = merged(places, inside)
    penalties = np.full(len(cuts), WORD_CUT)
    penalties[np.searchsorted(cuts, sentence_ends)] = SENTENCE_CUT
    penalties[np.searchsorted(cuts, ends)] = 0
    return cuts, penalties


def best_windows(cuts: np.ndarray, penalties: np.ndarray, sequence: int = SEQUENCE) -> list[int]:
    """Ends of the windows with the least padding plus penalties; the last cut ends the last window."""
    places = [0, *cuts.tolist()]
    costs = [0, *penalties.tolist()]
    came_from = [0] * len(places)
    # queue of (cost up to a cut + its position, its number), costs ascending
    queue = deque([(0, 0)])
    for j in range(1, len(places)):
        place = places[j]
        while places[queue[0][1]] < place - sequence:
            queue.popleft()
        least, came_from[j] = queue[0]
        value = least + sequence + costs[j]  # padding is sequence - (place - start)
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    ends, j = [], len(places) - 1
    while j:
        ends.append(places[j])
        j = came_from[j]
    return ends[::-1]


def split_tail(start: int, end: int, sequence: int = SEQUENCE) -> list[int]:
    """Ends of windows for a last, short stretch: powers of two, which need no padding."""
    ends = []
    while start < end:
        start += min(sequence, 1 << ((end - start).bit_length() - 1))
        ends.append(start)
    return ends


def pack_stream(documents: list[np.ndarray], sentence_tokens: np.ndarray, sequence: int = SEQUENCE) -> dict[str, np.ndarray]:
    """Pieces of ``documents`` (ids, none empty) in their windows, in stream order.

    Each piece has its document's number, its start and length there, its
    window's number and its offset in the window.
    """
    sizes = np.array([len(d) for d in documents])
    ends = np.cumsum(sizes)
    stream = np.concatenate(documents)
    cuts, penalties = possible_cuts(ends, np.flatnonzero(np.isin(stream, sentence_tokens)) + 1)
    windows = best_windows(cuts, penalties, sequence)
    last = windows[-2] if len(windows) > 1 else 0
    windows = np.array(windows[:-1] + split_tail(last, windows[-1], sequence))
    piece_ends = merged(ends, windows)
    starts = np.concatenate([[0], piece_ends[:-1]])
    document = np.searchsorted(ends, starts, side="right")
    window = np.searchsorted(windows, starts, side="right")
    return {
        "document": document,
        "start": starts - (ends - sizes)[document],
        "length": piece_ends - starts,
        "window": window,
        "offset": starts - np.concatenate([[0], windows])[window],
    }


def pack_documents(
    documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text", sequence: int = SEQUENCE
) -> DataFrame:
    """Tokenises every whole text and packs it; null counts as empty.

    ``tokenizer`` is the JSON definition of a tokenizer with word ends. A
    document is its ids and a closing id 1. One row per piece: the document's
    id, start, length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset. The pieces of a sequence leave no gap from 0 on. A
    sequence is padded to ``sequence`` tokens unless its length is a power of
    two. Every task packs its own documents, in order.
    """
    json.loads(tokenizer)  # a broken definition fails here, not in every task
    # a Python worker keeps the broadcast tokenizer, and so all words it has met, from task to task
    sent = documents.sparkSession.sparkContext.broadcast(WordTokenizer(tokenizer))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    schema = rows.select(F.col("id").alias(id_column)).schema
    for name, kind in {"start": "long", "length": "long", "ids": "binary", "doc_tokens": "long", "sequence_id": "long", "offset": "long"}.items():
        schema = schema.add(name, kind)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = sent.value
        closing = np.array([END_OF_DOCUMENT], dtype="<u4")
        first_sequence = TaskContext.get().partitionId() << 40

        def finish(owners: pa.Array, waiting: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal first_sequence
            found = pack_stream(waiting, words.sentence_ends, sequence)
            spans = zip(found["document"].tolist(), found["start"].tolist(), found["length"].tolist())
            ids = [waiting[d][s : s + n].tobytes() for d, s, n in spans]
            sizes = np.array([len(w) for w in waiting])[found["document"]]
            numbers = found["window"] + first_sequence
            first_sequence = int(numbers[-1]) + 1
            columns = [found["start"], found["length"], ids, sizes, numbers, found["offset"]]
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            return pa.RecordBatch.from_arrays([owners.take(pa.array(found["document"])), *arrays], names=schema.names)

        for batch in batches:
            first, waiting, held = 0, [], 0
            for number, value in enumerate(batch.column("text")):
                waiting.append(np.concatenate([words.encode(value.as_py() or ""), closing]))
                held += len(waiting[-1])
                if held >= FLUSH_TOKENS:
                    yield finish(batch.column("id")[first : number + 1], waiting)
                    first, waiting, held = number + 1, [], 0
            if waiting:
                yield finish(batch.column("id")[first:], waiting)

    return rows.mapInArrow(packed, schema)


def word_tokenizer(tokenizers: str | None = None) -> str:
    """The definition of the packing tokenizer in folder ``tokenizers`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences; ids_crc32 stands for the ids of each piece."""
    pieces = pack_documents(read_corpus(spark, folder, "documents", "doc_id", "text"), word_tokenizer(tokenizers))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
