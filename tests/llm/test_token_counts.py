"""Token counts against the library's own. All texts are made up."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from scoutbook.llm.packing import word_tokenizer
from scoutbook.llm.token_counts import count_tokens, cut_text

PIECES = [*"etaoin 0\n\t'.,!-=", "the ", "harbour ", "we'll ", "<|endoftext|>", "é", "é", "漢字", "\U0001f600", "  \n", "I'VE ", "\x00"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_str(word_tokenizer())
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_chunks_cover_the_text():
    text = "abcdefghij"
    assert list(cut_text(text, 4, 2)) == [(0, False, "abcdef"), (1, True, "efghij")]
    assert list(cut_text("abc", 4, 2)) == [(0, True, "abc")]


@pytest.mark.parametrize("chunk", [100, 1000])
def test_spliced_counts_equal_the_library(docs, library, chunk):
    source = random.Random(8)
    texts = ["".join(source.choices(PIECES, k=source.randrange(3_000))) for _ in range(300)]
    # texts without a word end for long, so that overlaps have to widen
    texts += ["ha" * 2_000, "x" * 3_000 + " end", "the " * 500 + "漢" * 2_000 + " the" * 500, "!" * 5_000, " " * 5_000]
    got = count_tokens(docs(list(enumerate(texts))), word_tokenizer(), chunk=chunk, overlap=100).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == [(i, len(t.encode()), library(t)) for i, t in enumerate(texts)]


def test_odd_rows(docs, library):
    long = "the wind, the sea " * 5_000
    rows = [(1, None), (2, ""), (3, " \n"), (4, long), (4, long), (4, "other"), (None, long + "x"), (5, "<|endoftext|>")]
    got = count_tokens(docs(rows), word_tokenizer()).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == sorted((i or 0, library(t)) for i, t in rows)
    assert count_tokens(docs([]), word_tokenizer()).count() == 0
