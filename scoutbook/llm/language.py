"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of a sample of its
text. A text is parsed greedily into the longest phrases that occur in the
sample (Ziv-Merhav cross-parsing). Text of the same language needs few long
phrases, other text many short ones; phrases per letter estimate the cross
entropy, and the language with the fewest wins.

Phrases end at word boundaries, so each different word is parsed once and the
result reused.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutbook.llm.corpus import id_fold, read_corpus

WORD = regex.compile(r"\p{L}+")
UNKNOWN = "und"
FIELD = 40  # bits for one language's phrase count in a packed sum


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``text``.

    State 0 is the start; every walk along transitions spells a substring.
    """
    moves: list[dict[str, int]] = [{}]
    link, longest = [-1], [0]
    last = 0
    for letter in text:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and letter not in moves[at]:
            moves[at][letter] = new
            at = link[at]
        if at >= 0:
            target = moves[at][letter]
            if longest[target] == longest[at] + 1:
                link[new] = target
            else:
                split = len(moves)
                moves.append(dict(moves[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                link[target] = link[new] = split
                while at >= 0 and moves[at].get(letter) == target:
                    moves[at][letter] = split
                    at = link[at]
        last = new
    return moves


def count_phrases(word: str, moves: list[dict[str, int]]) -> int:
    """Phrases in the greedy parse of ``word``; an unseen letter is a phrase of its own."""
    phrases, state = 0, 0
    for letter in word:
        following = moves[state].get(letter)
        if following is None:
            phrases += state != 0
            following = moves[0].get(letter)
            if following is None:
                phrases += 1
                following = 0
        state = following
    return phrases + (state != 0)


class _Parses(dict):
    """Phrase counts of each word in all languages, packed into one integer.

    Packed counts of many words add up in a single sum. Forgets all when it
    holds ``most`` words.
    """

    def __init__(self, automata: list[list[dict[str, int]]], most: int = 400_000):
        self.automata, self.most = automata, most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        counts = [count_phrases(f" {word}", moves) for moves in self.automata]
        packed = self[word] = sum(n << (FIELD * k) for k, n in enumerate(counts))
        return packed


class LanguageModel:
    """Suffix automata by language, from one sample text each."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.automata = [suffix_automaton(samples[name]) for name in self.languages]
        self._parses = _Parses(self.automata)

    def identify(self, text: str | None) -> tuple[str, float, float | None]:
        """Language, score and phrases per letter of a text.

        The score is how much fewer phrases the winner needs than the runner-up,
        as a share (0: a tie, resolved by name; 1 with a single language). Text
        without letters, or a model without languages, gives ``und`` and 0.
        """
        words = WORD.findall((text or "").lower())
        if not words or not self.languages:
            return UNKNOWN, 0.0, None
        packed = sum(map(self._parses.__getitem__, words))
        counts = [(packed >> (FIELD * k)) & ((1 << FIELD) - 1) for k in range(len(self.languages))]
        ranked = sorted(zip(counts, self.languages))
        score = 1 - ranked[0][0] / ranked[1][0] if len(ranked) > 1 else 1.0
        return ranked[0][1], score, ranked[0][0] / sum(map(len, words))


def train_language(
    examples: DataFrame, texts_per_language: int = 300, words_per_language: int = 20_000, repeated: int = 2
) -> LanguageModel:
    """Learns each language of ``examples`` (id, text, lang); rows without text or lang are left out.

    A language is learned from at most ``texts_per_language`` texts, drawn by a
    hash of the id and read whole. Of their words, the ``words_per_language``
    found in the most texts are kept. Words found in fewer than ``repeated`` of
    these texts are left out if any others are there, as labelled text often
    quotes other languages.
    """
    known = examples.where("lang IS NOT NULL AND text IS NOT NULL")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id", F.lit("language")), "id")
    drawn = (
        known.select("id", "lang", "text")
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= texts_per_language)
    )

    def different_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                words = pa.array(sorted(set(WORD.findall(text.as_py().lower()))), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(words), pa.string()), words], names=["lang", "word"])

    counts = drawn.select("lang", "text").mapInArrow(different_words, "lang string, word string").groupBy("lang", "word").agg(F.count("*").alias("n"))
    most_common = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    counts = counts.withColumn("place", F.row_number().over(most_common)).where(F.col("place") <= words_per_language)
    found: dict[str, dict[str, int]] = {}
    for row in counts.collect():
        found.setdefault(row.lang, {})[row.word] = row.n
    samples = {}
    for lang, words in found.items():
        common = sorted(w for w, n in words.items() if n >= repeated) or sorted(words)
        samples[lang] = "".join(f" {w}" for w in common) + " "
    return LanguageModel({lang: sample for lang, sample in samples.items() if sample.strip()})


def identify_languages(texts: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``phrase_rate`` (see ``LanguageModel.identify``).

    Whole texts are read. Existing columns of these names are replaced; all
    other columns stay.
    """
    sent = texts.sparkSession.sparkContext.broadcast(model)
    added = ["lang_pred", "score", "phrase_rate"]
    rest = [c for c in texts.columns if c not in added]
    schema = texts.select(*[F.col(f"`{c}`") for c in rest]).schema
    schema = schema.add("lang_pred", "string").add("score", "double").add("phrase_rate", "double")

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.identify(t) for t in batch.column(text).to_pylist()]
            new = [pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *new], names=[*rest, *added])

    return texts.mapInArrow(identified, schema)


def labelled_languages(documents: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Documents outside the held-out fold as (id, text, lang)."""
    learn = id_fold(F.col("doc_id"), folds) != held_out
    return documents.where(learn).select(F.col("doc_id").alias("id"), "text", "lang")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score, phrase_rate.

    The model learns from the labels of four fifths of the ids; ``held_out``
    marks the documents of the other fifth.
    """
    documents = read_corpus(spark, folder, "documents", "doc_id", "text", "lang")
    model = train_language(labelled_languages(documents))
    found = identify_languages(documents.select("doc_id", "text"), model)
    held_out = (id_fold(F.col("doc_id"), 5) == 0).alias("held_out")
    return found.select("doc_id", held_out, "lang_pred", "score", "phrase_rate")
