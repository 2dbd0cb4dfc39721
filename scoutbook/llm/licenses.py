"""Licence notices in texts, also misspelt ones.

Notices are compared as words, so case, punctuation and line breaks don't
matter. A short notice may differ from its wording by a few characters. By the
pigeonhole principle, if it is cut into one more part than the errors allowed,
one part at least occurs unchanged: these parts are searched first, and only
around a hit the ``regex`` library looks for the whole notice with bounded
errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from scoutbook.llm.corpus import read_corpus

# words that must stand consecutively and unchanged, and the label they give
EXACT_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# wording of short notices, their label, and how many characters may differ
FUZZY_NOTICES = [
    ("general public license", "gpl", 2),
    ("all rights reserved", "reserved", 2),
    ("creative commons attribution", "cc-by", 3),
    ("under the mit license", "mit", 2),
    ("permission is hereby granted free of charge to any person", "mit", 5),
    ("licensed under the apache license", "apache", 3),
    ("redistribution and use in source and binary forms", "bsd", 4),
    ("mozilla public license", "mpl", 2),
    ("dedicated to the public domain", "public-domain", 3),
]

# keeps 0-9, a-z and everything beyond ASCII; all other bytes part words
_PARTING = bytes(c if c >= 0x80 or chr(c).isdigit() or "a" <= chr(c) <= "z" else 0x20 for c in range(256))


class FuzzyNotice(NamedTuple):
    label: str
    wording: bytes
    errors: int
    seeds: list[tuple[int, bytes]]  # each part with its place in the wording
    pattern: regex.Pattern


def compile_notice(wording: str, label: str, errors: int) -> FuzzyNotice:
    """Seeds and pattern of one notice."""
    text = wording.encode()
    places = [round(k * len(text) / (errors + 1)) for k in range(errors + 2)]
    seeds = [(a, text[a:b]) for a, b in zip(places, places[1:])]
    pattern = regex.compile(rb"(?b)\b(?:%b){e<=%d}\b" % (regex.escape(text, literal_spaces=True), errors))
    return FuzzyNotice(label, text, errors, seeds, pattern)


def _every(part: bytes, text: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def find_fuzzy(notice: FuzzyNotice, text: bytes) -> list[tuple[int, int, int]]:
    """Start, end and errors of each place of ``notice`` in ``text``, which has single blanks between words."""
    windows: list[list[int]] = []
    reach = notice.errors + 1
    hits = sorted(max(0, at - place - reach) for place, seed in notice.seeds for at in _every(seed, text))
    for start in hits:
        end = start + len(notice.wording) + 2 * reach + notice.errors
        if windows and start <= windows[-1][1]:
            windows[-1][1] = max(end, windows[-1][1])
        else:
            windows.append([start, end])
    return [
        (m.start(), m.end(), sum(m.fuzzy_counts))
        for start, end in windows
        for m in notice.pattern.finditer(text, start, end)
    ]


class NoticeFinder:
    """Finds all notices of a text."""

    def __init__(self) -> None:
        self.exact = [(f" {wording} ".encode(), label) for wording, label in EXACT_NOTICES.items()]
        self.fuzzy = [compile_notice(*notice) for notice in FUZZY_NOTICES]

    def find(self, text: str | None) -> tuple[int, list[dict], list[dict]]:
        """Number of words; exact places; fuzzy places, with their errors and similarity."""
        words = (text or "").encode("utf-8", "surrogatepass").lower().translate(_PARTING).split(b" ")
        words = [w for w in words if w]
        joined = b" %b " % b" ".join(words)
        exact = [
            {"label": label, "word": joined.count(b" ", 0, at)}
            for wording, label in self.exact
            for at in _every(wording, joined)
        ]
        fuzzy = [
            {
                "label": notice.label,
                "word": joined.count(b" ", 0, start) - 1,
                "words": joined.count(b" ", start, end) + 1,
                "errors": errors,
                "similarity": 1 - errors / len(notice.wording),
            }
            for notice in self.fuzzy
            for start, end, errors in find_fuzzy(notice, joined)
        ]
        return len(words), exact, fuzzy


PLACE = StructType().add("label", "string").add("word", "long")
FUZZY_PLACE = StructType([*PLACE]).add("words", "long").add("errors", "long").add("similarity", "double")


def find_notices(texts: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence notices of every whole text; null counts as empty.

    One row per row of ``texts``: its id, n_words, ``exact`` (label and first
    word of each exact place) and ``fuzzy`` (also the words covered, errors in
    characters and similarity of each place within the allowed errors).
    """
    rows = texts.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    schema = rows.select(F.col("id").alias(id_column)).schema.add("n_words", "long")
    schema = schema.add("exact", ArrayType(PLACE)).add("fuzzy", ArrayType(FUZZY_PLACE))
    place = [("label", pa.string()), ("word", pa.int64())]
    exact_type = pa.list_(pa.struct(place))
    fuzzy_type = pa.list_(pa.struct([*place, ("words", pa.int64()), ("errors", pa.int64()), ("similarity", pa.float64())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder()
        for batch in batches:
            places = [finder.find(value.as_py()) for value in batch.column("text")]
            new = [pa.array([p[k] for p in places], kind) for k, kind in enumerate((pa.int64(), exact_type, fuzzy_type))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *new], names=schema.names)

    return rows.mapInArrow(found, schema)


def document_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document.

    n_base counts the exact places, first_word and last_word are the smallest
    and largest start among them, base_labels their labels. ``labels`` also has
    those of misspelt and further notices. ``score`` is the similarity of the
    best match (1: exact, 0: no notice).
    """
    found = find_notices(read_corpus(spark, folder, "documents", "doc_id", "text"))
    starts, exact, fuzzy = F.col("exact.word"), F.col("exact.label"), F.col("fuzzy.label")

    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        listed(exact).alias("base_labels"),
        listed(F.concat(exact, fuzzy)).alias("labels"),
        F.when(F.size("exact") > 0, 1.0).otherwise(F.coalesce(F.array_max("fuzzy.similarity"), F.lit(0.0))).alias("score"),
    )
