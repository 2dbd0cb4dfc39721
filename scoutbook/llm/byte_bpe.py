"""Byte-level BPE by a finite-state transducer that is built as it runs.

BPE merges are defined over a whole word, yet its tokens can be emitted while
the bytes arrive. Two facts allow that (Berglund et al. 2024):

* A sequence of tokens is the BPE encoding of its bytes exactly when each pair
  of neighbours is the encoding of the two joined.
* So every prefix of the input has one possible last token: the longest token
  ending there that fits the encoding of what comes before it.

A state of the transducer is the text since the last emitted token, together
with what of that token can still bar a token from following it. After each byte, tokens shared by all encodings that can
still continue are emitted; the wait is bounded by the longest token. States
and transitions are computed when first met (lazy determinisation) and then
looked up.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutbook.llm.corpus import read_corpus

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# the same pattern for texts of Latin-1 characters: letters, numbers and white space written out for the built-in engine
_L, _N, _S = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", r"0-9\xb2\xb3\xb9\xbc-\xbe", r"\t-\r \x85\xa0"
LATIN_SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+"

BEYOND_LATIN = re.compile(r"[^\x00-\xff]")


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: base64 and a number on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class Transducer:
    """Encodes the bytes of one word at a time; see the module's description."""

    def __init__(self, ranks: dict[bytes, int], most_states: int = 300_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.most_states = most_states
        self.longest = max(map(len, ranks), default=1)
        self._never = 1 << 60  # later than any merge
        self._starts = {token[:n] for token in ranks for n in range(1, len(token))}
        # the first merge that a piece can have with one that begins with a given byte
        self._meets: dict[tuple[bytes, int], int] = {}
        for token, rank in ranks.items():
            for n in range(1, len(token)):
                if token[:n] in ranks and token[n:] in ranks:
                    key = token[:n], token[n]
                    self._meets[key] = min(rank, self._meets.get(key, rank))
        self._edges: dict[tuple[int, int], tuple[tuple[bytes, int], ...]] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        self._clear()

    def _clear(self) -> None:
        # a state: (edge of the last emitted token, last tokens of the prefixes of the waiting text, waiting text)
        self._states: list[tuple[tuple[tuple[bytes, int], ...], tuple[int, ...], bytes]] = [((), (), b"")]
        self._numbers = {self._states[0]: 0}
        self._moves: dict[int, tuple[int, tuple[int, ...]]] = {}  # by state * 256 + byte
        self._ends: dict[int, tuple[int, ...]] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joined = [self.ranks.get(parts[i] + parts[i + 1], self._never) for i in range(len(parts) - 1)]
            at = joined.index(min(joined))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _edge(self, token: int, side: int) -> tuple[tuple[bytes, int], ...]:
        """What stands at one end of a token while it is merged: pieces, and the rank that ends each."""
        known = self._edges.get((token, side))
        if known is None:
            piece, ends, found = self.tokens[token], self._never, []
            while piece is not None:
                found.append((piece, ends))
                ends = self.ranks[piece]
                halves = self._halves(piece)
                piece = halves[side] if halves else None
            known = self._edges[token, side] = tuple(found)
        return known

    def _may_follow(self, edge: tuple[tuple[bytes, int], ...], right: int) -> bool:
        """Whether the token ``right`` may follow a token with this right edge in an encoding.

        It may not if, at some moment of merging both, the pieces on either
        side of their border have a merge of lower rank than the merges that
        would end these pieces. Of equal ranks the leftmost merge comes first.
        """
        return not edge or not any(
            self.ranks.get(a + b, self._never) < a_ends and self.ranks[a + b] <= b_ends
            for a, a_ends in edge
            for b, b_ends in self._edge(right, 0)
        )

    def _fit(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left`` in an encoding."""
        known = self._fits.get((left, right))
        if known is None:
            if len(self._fits) >= 4 * self.most_states:
                self._fits.clear()
            known = self._fits[left, right] = self._may_follow(self._edge(left, 1), right)
        return known

    def _path(self, lasts: tuple[int, ...], end: int) -> tuple[int, ...]:
        """Tokens of the first ``end`` waiting bytes, from the last tokens of their prefixes."""
        found = []
        while end:
            found.append(lasts[end - 1])
            end -= len(self.tokens[lasts[end - 1]])
        return tuple(found[::-1])

    def _settled(self, lasts: tuple[int, ...], waiting: bytes) -> int:
        """Where the encodings that may still continue part: all before it can be emitted.

        An encoding may continue from the end of the waiting text, or from a
        place where a longer token has begun.
        """
        shared = len(waiting)
        for place in range(max(0, shared - self.longest), shared):
            if waiting[place:] in self._starts:
                while shared != place:
                    if shared > place:
                        shared -= len(self.tokens[lasts[shared - 1]])
                    else:
                        place -= len(self.tokens[lasts[place - 1]])
                if not shared:
                    break
        return shared

    def _step(self, number: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The next state and the tokens emitted on the way to it."""
        edge, lasts, waiting = self._states[number]
        waiting += bytes((byte,))
        end = len(waiting)
        for start in range(max(0, end - self.longest), end):  # the longest fitting token comes first
            token = self.ranks.get(waiting[start:])
            if token is not None and (self._fit(lasts[start - 1], token) if start else self._may_follow(edge, token)):
                lasts += (token,)
                break
        out = ()
        if settled := self._settled(lasts, waiting):
            out = self._path(lasts, settled)
            edge, lasts, waiting = self._edge(out[-1], 1), lasts[settled:], waiting[settled:]
            if waiting:  # only pieces that can merge with what follows matter, so many states become one
                edge = tuple(e for e in edge if self._meets.get((e[0], waiting[0]), self._never) < e[1])
        state = (edge, lasts, waiting)
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
        move = self._moves[number << 8 | byte] = (self._numbers[state], out)
        return move

    def encode(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        if len(self._states) >= self.most_states:
            self._clear()
        ids: list[int] = []
        state, moves = 0, self._moves
        for byte in word:
            try:
                state, out = moves[state << 8 | byte]
            except KeyError:
                state, out = self._step(state, byte)
            if out:
                ids += out
        rest = self._ends.get(state)
        if rest is None:
            _, lasts, waiting = self._states[state]
            rest = self._ends[state] = self._path(lasts, len(waiting))
        ids += rest
        return ids


class _WordIds(dict):
    """Ids of each word met so far, as bytes; forgets all when it holds ``most`` words."""

    def __init__(self, transducer: Transducer, most: int = 400_000):
        self.transducer, self.most = transducer, most

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        found = self.transducer.encode(word.encode())
        ids = struct.pack(f"<{len(found)}I", *found)
        if len(word) <= 40:
            self[word] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(split)
        self._latin_split = re.compile(LATIN_SPLIT) if split == SPLIT else None
        self._words = _WordIds(Transducer(ranks))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, each match of the split pattern encoded on its own."""
        latin = self._latin_split and not BEYOND_LATIN.search(text)
        words = (self._latin_split if latin else self._split).findall(text)
        found = b"".join(map(self._words.__getitem__, words))
        return np.frombuffer(found, dtype="<u4")

    def decode_stream(self, ids: Iterable[int], at_once: int = 1) -> Iterator[str]:
        """Text as its ids arrive, ``at_once`` of them in a piece.

        A character split over pieces waits for its last byte. Bytes that are
        not UTF-8 become U+FFFD.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for tokens in batched(ids, at_once):
            if piece := decoder.decode(b"".join(map(self._tokens.__getitem__, tokens))):
                yield piece
        if piece := decoder.decode(b"", final=True):
            yield piece


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Ranks from a file anywhere Spark can read."""
    return parse_ranks(bytes(spark.read.format("binaryFile").load(path).first().content))


def bpe_round_trip(texts: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes every whole text and decodes the ids again; null counts as empty.

    One row per row of ``texts``: its id, ids (little-endian unsigned 32-bit
    integers) and decoded (bytes).
    """
    # a Python worker keeps the broadcast encoder, and so all words it has met, from task to task
    sent = texts.sparkSession.sparkContext.broadcast(ByteBpe(ranks))
    rows = texts.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    schema = rows.select(F.col("id").alias(id_column)).schema.add("ids", "binary").add("decoded", "binary")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = sent.value
        for batch in batches:
            ids = [bpe.encode(value.as_py() or "") for value in batch.column("text")]
            decoded = [b"".join(piece.encode() for piece in bpe.decode_stream(i.tolist(), 4_096)) for i in ids]
            columns = [batch.column("id"), pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(decoded, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(encoded, schema)


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Round trip of every document through the ranks in ``tokenizers`` (default: TOKENIZER_DIR)."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = parse_ranks(file.read())
    found = bpe_round_trip(read_corpus(spark, folder, "documents", "doc_id", "text"), ranks)
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
