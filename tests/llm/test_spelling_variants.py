"""Spelling variants against a comparison of all words. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from scoutbook.llm.spelling_variants import near_words, spelling_variants


def edits(word, letters):
    """All words one edit away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + c + b for a, b in cuts for c in letters} | {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}


def expected(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    letters, found, forms = {c for w in counts for c in w}, {}, {}
    for word, n in counts.items():
        near = [w for w in edits(word, letters) - {word} if w in counts]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
        found[word] = [n, len(near)]
    rows = []
    for word, (n, near) in found.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, forms[word], root, n, near, counts.get(forms[word])))
    return sorted(rows)


def made_up(source, size):
    parts = ["an", "ben", "ere", "tion", "l", "é", "ß", "he", "s", "Ka", "x"]
    words = ["".join(source.choices(parts, k=source.randrange(3, 5))) for _ in range(size)]
    return [" ".join(source.choices(words, [1 / (i + 1) for i in range(size)], k=400)) for _ in range(100)]


def test_variants_equal_a_comparison_of_all_words(docs):
    texts = made_up(random.Random(9), 3_000)
    texts += ["harbour " * 700, "harbor, harbor. " * 60, "harbo " * 20, "HARBR\nharbrr", "harbors " * 5, "harbox " * 5, None, "", "Ä" * 9]
    got = spelling_variants(docs(list(enumerate(texts))))
    assert sorted(map(tuple, got.collect())) == expected(texts)
    assert {r.word: r.root for r in got.where("form IS NOT NULL").collect()}["harbors"] == "harbour"


@pytest.mark.parametrize("subtrie_words", [3, 100, 50_000])
def test_blocks_and_levels_do_not_change_the_result(spark, subtrie_words):
    source = random.Random(10)
    words = sorted({"".join(source.choices("enirx", k=source.randrange(6, 8))) for _ in range(600)})
    got = near_words(spark.createDataFrame([(w, 5 + i % 7) for i, w in enumerate(words)], "word string, n long"), subtrie_words)
    counts = {w: 5 + i % 7 for i, w in enumerate(words)}
    near = {w: [v for v in edits(w, "enirx") - {w} if v in counts] for w in words}
    want = {w: (len(v), min((-counts[x], x) for x in v)) for w, v in near.items() if v}
    assert {r.word: (r.n_near, tuple(r.best)) for r in got.collect()} == want


def test_no_words(docs):
    assert spelling_variants(docs([])).count() == 0
    assert spelling_variants(docs([(1, None), (2, "few words only")])).count() == 0
