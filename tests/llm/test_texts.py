"""Language, toxicity, notices, pages, archives, tokens and packing. All texts are made up."""

from __future__ import annotations

import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer

from scoutbook.llm.byte_bpe import LATIN_SPLIT, SPLIT, ByteBpe, bpe_round_trip, parse_ranks
from scoutbook.llm.language import count_phrases, identify_languages, suffix_automaton, train_language
from scoutbook.llm.licenses import NoticeFinder, find_notices
from scoutbook.llm.packing import SEQUENCE, WordTokenizer, best_windows, pack_documents, word_tokenizer
from scoutbook.llm.page_text import extract_pages, main_text
from scoutbook.llm.toxicity import score_toxicity, train_toxicity
from scoutbook.llm.warc import convert_arc, read_arc, read_warc_files

ODD_TEXTS = [None, "", "   \n\t ", "a", "é" * 9, "word " * 30_000, "x" * 50_000, "a\x00b <|endoftext|> 漢字 😀", "I'VE  two\n\n"]


def odd(docs):
    return docs(list(enumerate(ODD_TEXTS)))


def test_automaton_reads_exactly_the_substrings():
    text = "abcbcabba"
    moves = suffix_automaton(text)
    assert count_phrases("bcab", moves) == 1
    assert count_phrases("bcabcb", moves) == 2  # bcab, cb
    assert count_phrases("axa", moves) == 3


def test_languages(spark, docs):
    texts = {"en": "the ship was in the harbour and the wind from the north", "de": "das schiff lag im hafen und der wind kam aus dem norden"}
    rows = [(i, texts[lang], lang) for i in range(20) for lang in texts]
    model = train_language(spark.createDataFrame([*rows, (99, None, "fr"), (98, "x", None)], "id long, text string, lang string"))
    assert model.identify("The harbour!")[0] == "en" and model.identify("Der Hafen")[0] == "de"
    got = identify_languages(odd(docs).drop("score"), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in got] == [True, True, True] + [False] * 6
    assert all(0 <= r.score <= 1 for r in got)
    assert identify_languages(docs([]).drop("score"), model).count() == 0
    nobody = train_language(spark.createDataFrame([], "id long, text string, lang string"))
    assert nobody.identify("text")[0] == "und"


def test_signs_are_no_letters(spark, docs):
    model = train_language(spark.createDataFrame([(1, "some words", "en")], "id long, text string, lang string"))
    assert model.identify("\u00bd \u00b2 \u2460 12_")[0] == "und"


def test_languages_are_learned_from_whole_texts(spark):
    opening = "quod erat demonstrandum " * 100
    texts = {"en": "the ship was in the harbour", "de": "das schiff lag im hafen"}
    rows = [(i, opening + text, lang) for i in range(3) for lang, text in texts.items()]
    model = train_language(spark.createDataFrame(rows, "id long, text string, lang string"))
    assert model.identify("The harbour!")[0] == "en" and model.identify("Das Schiff")[0] == "de"


def test_toxicity_on_held_out_texts(spark, docs):
    source = random.Random(3)
    common = ["".join(source.choices("aeinrst", k=5)) for _ in range(60)]

    def text(toxic):
        return " ".join(source.sample(common, 20) + (source.sample(["blorg", "snarf", "gritz"], 2) if toxic else []))

    rows = [(i, text(i % 5 == 0), 1 if i % 10 == 0 else None) for i in range(600)]
    rows += [(600 + i, text(False), 0) for i in range(300)]
    model = train_toxicity(spark.createDataFrame(rows, "id long, text string, toxic int"), prior=0.15)
    scores = model.scores([text(i < 50) for i in range(100)])
    assert (scores[:50] >= 0.7).mean() > 0.9 and (scores[50:] < 0.7).mean() > 0.95
    got = score_toxicity(odd(docs), model)
    assert got.columns == ["doc_id", "text", "score"] and got.where("score BETWEEN 0 AND 1").count() == len(ODD_TEXTS)
    unlabelled = train_toxicity(spark.createDataFrame([(1, "a", None)], "id long, text string, toxic int"))
    assert unlabelled.scores(["a", None]).max() < 0.01


def test_notices(docs):
    n, exact, fuzzy = NoticeFinder().find("Some Wörds. CC-BY 4.0; all rights\nreserved. GENERAL PUBLIC LICENSE")
    assert n == 12
    assert {(e["label"], e["word"]) for e in exact} == {("cc-by", 2), ("reserved", 6), ("gpl", 9)}
    _, exact, fuzzy = NoticeFinder().find("x all rigths reserved, released under the MIT Licence")
    assert not exact and {(f["label"], f["word"], f["errors"]) for f in fuzzy} == {("reserved", 1, 2), ("mit", 5, 1)}
    assert [r.n_words for r in find_notices(odd(docs)).orderBy("doc_id").collect()][:6] == [0, 0, 0, 1, 1, 30_000]


PAGE = """<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href=/>Home</a></li><li><a href=/a>About</a></li></ul></nav><div class="cookie notice">We use cookies on this site to make it better for all.</div>
<article><h1>A  title &amp; more</h1><p>First long paragraph with quite some <b>text</b> in it, and a<br>break.<p>Short.<p>Another paragraph, again with enough text to count.</article>
<aside>Read these other articles that you may like as well, dear reader.</aside><div id="comments"><p>I disagree with all of this, and I say so at some length.</p></div>
<form><p>Sign up for our letter now and never miss any news.</p></form><footer>&copy; nobody</footer></body>"""


def test_pages(spark):
    want = "A title & more\n\nFirst long paragraph with quite some text in it, and a break.\n\nShort.\n\nAnother paragraph, again with enough text to count."
    assert main_text(PAGE) == want
    pages = spark.createDataFrame([(1, PAGE, "a"), (2, None, "b"), (3, "plain", "c"), (4, "<div <p <", "d")], "page_id long, html string, text string")
    got = extract_pages(pages).orderBy("page_id").collect()
    assert [r.text for r in got][:3] == [want, "", "plain"]


@pytest.mark.parametrize("box", ["<aside><ul>%s</ul></aside>", "<ul>%s</ul>"])
def test_boxes_do_not_end_an_article(box):
    first, second, last = "long text " * 50, "more text " * 50, "the end " * 25
    links = "".join(f"<li><a href=/{n}>Another page {n}</a></li>" for n in range(3))
    text = main_text(f"<article><p>{first}<p>{second}</p>{box % links}<p>{last}</p><p>Bye.</p></article>")
    assert [part for part in text.split("\n\n") if "page" not in part] == [first.strip(), second.strip(), last.strip(), "Bye."]


def test_quotes_open_a_value_only_after_an_equals_sign():
    first, second = "It's a long text. " * 9, "Bob's text goes on. " * 9
    page = f"<p title=Bob's>{first}</p><p>{second}<img alt=Bob's> 'quoted'</p><p title='a > b' id=\"c>\">{first}</p>"
    assert main_text(page) == "\n\n".join([first.strip(), second + "'quoted'", first.strip()])


def test_text_after_a_list_of_links_stays():
    first, last = ("long text " * 90).strip(), ("the closing paragraph " * 5).strip()
    links = "".join(f"<li><a href=/{n}>Another page {n}</a></li>" for n in range(3))
    assert main_text(f"<p>{first}</p><ul>{links}</ul><p>{last}</p>") == f"{first}\n\n{last}"


def test_empty_and_very_long_pages(spark):
    schema = "page_id long, html string"
    assert extract_pages(spark.createDataFrame([], schema)).count() == 0
    long = "word " * 400_000
    assert extract_pages(spark.createDataFrame([(1, f"<p>{long}")], schema)).first().text == long.strip()


WRAPPERS = [
    '<div class="content has-sidebar">%s</div>',
    '<div class="elementor-widget elementor-widget-text-editor">%s</div>',
    '<div class="widget"><article>%s</article></div>',
    "<form><main>%s</main></form>",
    '<main><div class="sidebar"><article>%s</article></div></main>',
]


@pytest.mark.parametrize("wrapper", WRAPPERS)
def test_names_do_not_hide_an_article(wrapper):
    article = f'<div class="entry-header"><h1>Headline</h1></div><p>{"long text " * 50}</p>'
    comments = '<div id="comments"><article><p>' + "I disagree. " * 90 + "</p></article></div>"
    teaser = "<aside><article><p>Read this other article as well, dear reader.</p></article></aside>"
    assert main_text(wrapper % article + comments + teaser) == "Headline\n\n" + ("long text " * 50).strip()


def _arc(version, records):
    about = f"{version} 0 test\nfields\n\n".encode()
    more = b"" if version == 1 else b" 200 - - 0 file"
    out = b"filedesc://file 0.0.0.0 20010203040506 text/plain%b %d\n%b" % (more, len(about), about)
    for url, block in records:
        out += b"%b 1.2.3.4 20010203040506 text/html; charset=x%b %d\n%b\n" % (url, more, len(block), block)
    return out


@pytest.mark.parametrize("version", [1, 2])
def test_archives(spark, tmp_path, version):
    headers, body = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n", bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"
    blocks = [(b"http://a/", headers + body), (b"http://b/", headers + body), (b"http://c/", headers + b"small"), (b"http://d/", headers + b"small"), (b"http://e/", b"")]
    content = _arc(version, blocks)
    assert [r.block for r in read_arc(content)] == [b for _, b in blocks]
    assert len(list(read_arc(content[:-5]))) == 5 or content.endswith(b"\n")
    files = spark.createDataFrame([("one.arc", content), ("none.arc", b"")], "path string, content binary")
    got = {r.url: r for r in read_warc_files(spark, convert_arc(files, order="url", folder=f"{tmp_path}/out")).collect()}
    assert {u: r.record_type for u, r in got.items()} == {f"http://{c}/": "revisit" if c == "b" else "response" for c in "abcde"}
    first, again = got["http://a/"], got["http://b/"]
    assert first.block == headers + body and again.block == headers
    assert again.refers_to == first.record_id and again.payload_digest == first.payload_digest
    assert first.date == "2001-02-03T04:05:06Z"


def test_bpe_equals_tiktoken(docs):
    ranks = parse_ranks((Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken").read_bytes())
    theirs = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    ours, source = ByteBpe(ranks), random.Random(4)
    letters = [*"etaoin shrdlu  \n\t'.,;!-=019éß漢😀\x00", "the", "ing", "    ", "-----"]
    for _ in range(3_000):
        text = "".join(source.choices(letters, k=source.randrange(50)))
        ids = ours.encode(text).tolist()
        assert ids == theirs.encode_ordinary(text)
        assert "".join(ours.decode_stream(ids)) == text
    for row in bpe_round_trip(odd(docs), ranks).collect():
        assert row.decoded.decode() == (ODD_TEXTS[row.doc_id] or "")


def test_latin_texts_split_alike():
    letters, source = [chr(c) for c in range(256)], random.Random(11)
    for text in [*letters, *("".join(source.choices([*letters, *" \n'stm"], k=40)) for _ in range(5_000))]:
        assert re.findall(LATIN_SPLIT, text) == regex.findall(SPLIT, text)


def test_word_tokenizer_equals_the_library():
    definition, source = word_tokenizer(), random.Random(5)
    ours, theirs = WordTokenizer(definition), Tokenizer.from_str(definition)
    letters = [*"etaoin shrdlu  \n\t'.,;!-=019éßÀ×漢😀<|>\x00", "the", "<|endoftext|>", "I'VE"]
    for _ in range(3_000):
        text = "".join(source.choices(letters, k=source.randrange(50)))
        assert ours.encode(text).tolist() == theirs.encode(text, add_special_tokens=False).ids


def test_windows_are_the_cheapest():
    source = random.Random(6)
    for _ in range(50):
        cuts = np.cumsum([source.randint(1, 6) for _ in range(12)])
        penalties = np.array([source.randint(0, 5) for _ in cuts])
        cost = {0: 0}
        for cut, penalty in zip(cuts.tolist(), penalties.tolist()):
            cost[cut] = penalty + min(c + 10 - (cut - p) for p, c in cost.items() if cut - p <= 10)
        ends = best_windows(cuts, penalties, 10)
        spent = sum(10 - (b - a) + penalties[cuts == b][0] for a, b in zip([0, *ends], ends))
        assert spent == cost[cuts[-1]]


def test_packing_places_every_id_once(docs):
    pieces = pack_documents(odd(docs), word_tokenizer()).toPandas()
    for _, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert own.length.sum() == own.doc_tokens.iloc[0]
        assert zlib.crc32(b"".join(own.ids)[-4:]) == zlib.crc32((1).to_bytes(4, "little"))
    padding = 0
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        size = int(own.length.sum())
        assert size <= SEQUENCE
        padding += 0 if size & (size - 1) == 0 else SEQUENCE - size
    assert padding < 0.02 * pieces.length.sum()
    assert pack_documents(docs([]), word_tokenizer()).count() == 0
