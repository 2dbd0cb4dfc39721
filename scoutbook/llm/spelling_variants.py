"""Groups spellings that differ by one character around the usual one.

Words are arranged in a trie by how often they have the letters of each group:
the first level by the count of ``e``, the next by that of ``n``, and so on. One
inserted, deleted or replaced character adds at most one to one count and takes
at most one from another. So a depth-first search with one surplus and one
deficit to spend meets every word that is near, and few others. Those in the
leaves it reaches are compared letter by letter.

The first levels are dealt to different tasks: each takes the words of one
subtrie, and the searches that can end there. A subtrie with very many words is
split into blocks, and its searches go to each of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutbook.sources.storage import new_run_dir, publish

WORD = re.compile(r"[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 6
LEAST_COUNT = 5
USUAL = 5  # times as frequent as its variant is the usual spelling, at least
GROUPS = ["e", "n", "i", "r", "t", "a", "s", "o", "h", "l", "d", "c", "um", "gkpy", "bfvwjqxz"]  # all others are one more
SUBTRIE_WORDS = 50_000
FLUSH_WORDS = 300_000
RESIDENT = 0  # the other roles are searches, by what they have spent: nothing, the surplus, both
SEARCHES = "subtrie binary, role int, word string, n long"
FOUND = "word string, n_near long, best struct<less: bigint, word: string>"

_GROUP_OF = np.full(256, len(GROUPS), np.int64)
for _number, _letters in enumerate(GROUPS):
    _GROUP_OF[[ord(letter) for letter in _letters]] = _number


def lower_ascii(text: str) -> str:
    """Lower-cases A-Z only."""
    return text.encode().lower().decode()


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each group each word has."""
    letters = np.frombuffer("".join(words).encode("latin-1", "replace"), np.uint8)
    row = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    size = len(GROUPS) + 1
    counts = np.bincount(row * size + _GROUP_OF[letters], minlength=len(words) * size)
    return np.minimum(counts, 255).reshape(len(words), size).astype(np.uint8)


def one_edit(short: str, long: str) -> bool:
    """Whether ``long``, as long as ``short`` or one longer, differs by exactly one edit."""
    if len(short) == len(long):
        return sum(map(ne, short, long)) == 1
    at = next((i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    return short[at:] == long[at + 1 :]


class CountTrie:
    """Words by their counts from ``level`` on; a leaf finds its words by either half.

    One edit leaves the first or the last letters of a word alone.
    """

    def __init__(self, level: int):
        self.level, self.root = level, {}

    def add(self, word: str, counts: bytes) -> None:
        node = self.root
        for count in counts[self.level :]:
            node = node.setdefault(count, {})
        half = (len(word) - 1) // 2
        node.setdefault((half, word[:half], True), []).append(word)
        node.setdefault((half, word[-half:], False), []).append(word)

    def _leaves(self, counts: bytes, spent: int) -> Iterator[tuple[dict, int]]:
        """Leaves within the budget, and what was spent: the surplus goes first, then the deficit."""
        waiting = [(self.root, self.level, spent)]
        while waiting:
            node, level, spent = waiting.pop()
            while level < len(counts):
                if spent < 2 and (other := node.get(counts[level] + (-1 if spent else 1))):
                    waiting.append((other, level + 1, spent + 1))
                node = node.get(counts[level])
                if node is None:
                    break
                level += 1
            else:
                yield node, spent

    def near(self, word: str, counts: bytes, spent: int) -> Iterator[str]:
        """Near words whose first different count is the larger one; of equal counts, only later words.

        So each pair of near words is met once, from one of the two.
        """
        for leaf, used in self._leaves(counts, spent):
            half = (len(word) + (used == 1) - 1) // 2
            start, end = word[:half], word[-half:]
            for other in leaf.get((half, start, True), ()):
                if (used or other > word) and one_edit(word, other):
                    yield other
            for other in leaf.get((half, end, False), ()):
                if other[:half] != start and (used or other > word) and one_edit(word, other):
                    yield other


def count_words(texts: DataFrame, text: str = "text") -> DataFrame:
    """How often each word of Latin letters occurs in the whole texts: word (A-Z lower-cased), n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                seen.update(WORD.findall(lower_ascii(value.as_py() or "")))
                if len(seen) >= FLUSH_WORDS:
                    yield flush()
                    seen.clear()
        yield flush()

    return texts.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _searches(words: DataFrame, levels: int) -> DataFrame:
    """Each word as a resident of its subtrie, and its searches in all subtries where they can end."""
    steps = [(0, ())] + [(1, ((i, 1),)) for i in range(levels)]
    steps += [(2, ((i, 1), (j, -1))) for i in range(levels) for j in range(i + 1, levels)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top = letter_counts(batch.column("word").to_pylist())[:, :levels].astype(np.int64)
            for spent, changes in [(-1, ()), *steps]:
                moved = top.copy()
                for level, change in changes:
                    moved[:, level] += change
                possible = np.flatnonzero(((moved >= 0) & (moved <= 255)).all(axis=1))
                subtries = pa.array([row.tobytes() for row in moved[possible].astype(np.uint8)], pa.binary())
                some = batch.take(pa.array(possible))
                roles = pa.array(np.full(len(possible), spent + 1), pa.int32())
                yield pa.RecordBatch.from_arrays([subtries, roles, some.column("word"), some.column("n")], names=["subtrie", "role", "word", "n"])

    return words.select("word", "n").mapInArrow(deal, SEARCHES)


def near_words(words: DataFrame, subtrie_words: int = SUBTRIE_WORDS) -> DataFrame:
    """For each of ``words`` (word, n; no word twice) that has near words: word, n_near and best.

    Near words differ by exactly one inserted, deleted or replaced character.
    ``best`` is the most frequent of them, of equal ones the first: its negated
    n and the word. Words need three letters or more.
    """
    # more words need more levels to part them; each level also adds subtries to search
    levels, size = 2, words.count()
    while levels < len(GROUPS) and size > subtrie_words * 4**levels:
        levels += 1
    dealt = _searches(words, levels)
    sizes = dealt.where(F.col("role") == RESIDENT).groupBy("subtrie").agg(F.ceil(F.count("*") / subtrie_words).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("word"), "blocks").cast("int")
    blocks = F.when(F.col("role") == RESIDENT, F.array(own)).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = dealt.join(sizes, "subtrie").select("subtrie", F.explode(blocks).alias("block"), "role", "word", "n")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, trie, counts_of = None, CountTrie(levels), {}
        found: dict[str, list] = {}

        def note(word: str, other: str, n: int) -> None:
            best = (-n, other)
            known = found.get(word)
            if known is None:
                found[word] = [1, best]
            else:
                known[0] += 1
                known[1] = min(known[1], best)

        def flush() -> pa.RecordBatch:
            best = [{"less": less, "word": word} for _, (less, word) in found.values()]
            kinds = pa.struct([("less", pa.int64()), ("word", pa.string())])
            columns = [pa.array(found.keys(), pa.string()), pa.array([k for k, _ in found.values()], pa.int64()), pa.array(best, kinds)]
            return pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "best"])

        for batch in batches:
            listed = batch.column("word").to_pylist()
            counts = [row.tobytes() for row in letter_counts(listed)]
            places = zip(batch.column("subtrie").to_pylist(), batch.column("block").to_pylist())
            for place, role, word, n, letters in zip(places, batch.column("role").to_pylist(), listed, batch.column("n").to_pylist(), counts):
                if place != here:
                    here, trie, counts_of = place, CountTrie(levels), {}
                if role == RESIDENT:
                    trie.add(word, letters)
                    counts_of[word] = n
                    continue
                for other in trie.near(word, letters, role - 1):
                    note(word, other, counts_of[other])
                    note(other, word, n)
            if len(found) >= FLUSH_WORDS:
                yield flush()
                found.clear()
        yield flush()

    # residents come before the searches of their block
    ordered = dealt.repartition("subtrie", "block").sortWithinPartitions("subtrie", "block", "role")
    return ordered.mapInArrow(search, FOUND).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """Where the forms of words (word, form) lead in the end: word, root.

    Each round doubles the steps taken. A form is several times as frequent as
    its word, so there are no circles and few rounds.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    for step in range(64):
        reached = publish(reached, f"{folder}/roots-{step}")
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if reached.join(onward, "root", "left_semi").isEmpty():
            break
        reached = reached.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return reached


def spelling_variants(
    texts: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, usual: int = USUAL
) -> DataFrame:
    """The words of all whole texts, each with its usual spelling.

    Words are runs of Latin letters, A-Z lower-cased, with ``least_letters``
    letters and ``least_count`` occurrences at least. A word's form is the most
    frequent word that differs by one character (of equal ones the first), if
    it is ``usual`` times as frequent. One row per word: word, form, root (where
    its forms lead, itself without any), n, n_near (words that differ by one
    character) and form_n. Null texts count as empty.
    """
    if least_letters < 3 or usual < 2:
        raise ValueError("words need three letters, and usual forms twice the occurrences")
    folder = new_run_dir(texts.sparkSession, "spelling")
    words = count_words(texts, text).where((F.col("n") >= least_count) & (F.char_length("word") >= least_letters))
    words = publish(words, f"{folder}/words")
    best = F.col("best.word"), -F.col("best.less")
    known = words.join(near_words(words), "word", "left")
    known = publish(
        known.select(
            "word",
            F.when(best[1] >= usual * F.col("n"), best[0]).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(best[1] >= usual * F.col("n"), best[1]).alias("form_n"),
        ),
        f"{folder}/forms",
    )
    roots = _last_forms(known.where("form IS NOT NULL"), folder)
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
