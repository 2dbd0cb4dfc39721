"""Periodic runs against a search through all periods. All texts are made up."""

from __future__ import annotations

import random

import pytest

from scoutbook.llm.periodic_runs import periodic_runs, run_report


def all_runs(words, least_length=6, least_repeats=4):
    """Every run, by comparing the words with themselves after each period."""
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + period
                if length >= max(least_length, least_repeats * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up(source):
    """Words from a small vocabulary with stretches that repeat."""
    words = []
    for _ in range(source.randrange(1, 6)):
        words += source.choices("abcd" if source.random() < 0.5 else "efghijklmnopq", k=source.randrange(40))
        phrase = source.choices("abxyz", k=source.choice([1, 1, 2, 3, 4, 5, 7, 8, 9, 15, 16, 17, 31, 33, 64]))
        words += (phrase * 9)[: int(len(phrase) * source.uniform(1, 8))]
    return words


@pytest.mark.parametrize("tile_words", [8, 4096])
def test_runs_equal_a_full_search(spark, docs, tile_words):
    source = random.Random(7)
    texts = [made_up(source) for _ in range(400)]
    got = periodic_runs(docs([(i, " \n".join(t)) for i, t in enumerate(texts)]), tile_words=tile_words).collect()
    assert len(got) == len(texts) and sum(len(r.runs) for r in got) > 500
    for row in got:
        words = texts[row.doc_id]
        runs = all_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_odd_texts(docs):
    # only ASCII white space parts words, so a no-break space stays inside one
    texts = [(1, None), (2, ""), (3, " \t\n"), (4, "a\u00a0b " * 6), (4, "x"), (4, "x"), (5, "ha " * 200_000), (None, "so " * 9), (6, "a\x00b\x0bc")]
    got = periodic_runs(docs(texts)).collect()
    seen = sorted((r.doc_id or 0, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in got)
    assert seen == [
        (0, 9, [(0, 9, 1)], "so"),
        (1, 0, [], ""),
        (2, 0, [], ""),
        (3, 0, [], ""),
        (4, 1, [], "x"),
        (4, 1, [], "x"),
        (4, 6, [(0, 6, 1)], "a\u00a0b"),
        (5, 200_000, [(0, 200_000, 1)], "ha"),
        (6, 2, [], "a\x00b c"),
    ]
    assert periodic_runs(docs([])).count() == 0


def test_a_run_of_the_first_word_is_found_once(docs):
    got = periodic_runs(docs([(1, "a " * 17 + "b c d e f g h i"), (2, "a b " * 19 + "c d e f g")])).orderBy("doc_id").collect()
    assert [[tuple(run) for run in row.runs] for row in got] == [[(0, 17, 1)], [(0, 38, 2)]]


def test_report_names_the_longest_run(docs):
    rows = run_report(docs([(1, "a b a b a b a b c d d d d d d d d"), (2, "no run")])).orderBy("doc_id").collect()
    first = rows[0]
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 0, 8, 2, 4000)
    assert rows[1][1:6] == (0, None, None, None, None) and len(rows[1].runs_sha256) == 64
