"""Exact, near and vector duplicates against plain definitions. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoutbook.llm.components import connected_components, runs_of_key
from scoutbook.llm.exact_duplicates import build_index, drop_exact_duplicates, exact_duplicates, split_buckets
from scoutbook.llm.near_duplicates import BLOCK, WeightedSampler, _compared, near_duplicates
from scoutbook.llm.vector_duplicates import vector_duplicates


def words(seed: int, n: int) -> list[str]:
    source = random.Random(seed)
    return ["".join(source.choices("abcdefghij", k=5)) for _ in range(n)]


def test_exact_duplicates(docs):
    rows = [(1, "Same TEXT"), (2, "same text"), (3, "same text "), (4, None), (5, ""), (6, "É"), (7, "é"), (8, "x" * 300_000), (None, "same text"), (None, "lone")]
    got = {r.doc_id: r for r in exact_duplicates(docs(rows)).where("doc_id IS NOT NULL").collect()}
    assert [got[i].keep_id for i in range(1, 9)] == [2, 2, 3, 5, 5, 6, 7, 8]
    assert got[1].group_size == 3 and not got[1].kept and got[2].kept
    assert got[2].text_sha256 == hashlib.sha256(b"same text").hexdigest()
    left = drop_exact_duplicates(docs(rows))
    assert left.columns == ["doc_id", "text", "score"]
    assert sorted(str(r.doc_id) for r in left.collect()) == ["2", "3", "5", "6", "7", "8", "None"]
    assert exact_duplicates(docs([])).count() == 0


def test_index_splits_overfull_buckets(docs):
    rows = [(i, f"text {i}") for i in range(500)]
    index = build_index(docs(rows), capacity=60)
    sizes = [r["count"] for r in index.groupBy("bucket").count().collect()]
    assert sum(sizes) == 500 and len(sizes) > 8 and max(sizes) <= 60


def test_texts_that_share_a_key_form_a_chain(docs, monkeypatch):
    # every text gets the same key, so only their bytes tell them apart
    monkeypatch.setattr(F, "xxhash64", lambda column: (F.length(column) * 0).cast("long"))
    rows = [(1, "one"), (2, "two"), (3, "ONE"), (4, "three"), (5, None), (6, "")]
    index = {r.keep_id: r for r in build_index(docs(rows), capacity=2).collect()}
    assert {i: r.group_size for i, r in index.items()} == {2: 1, 3: 2, 4: 1, 6: 2}
    assert sorted(r.chain for r in index.values()) == [1, 2, 3, 4]
    assert {r.doc_id: r.keep_id for r in exact_duplicates(docs(rows)).collect()} == {1: 3, 2: 2, 3: 3, 4: 4, 5: 6, 6: 6}


def test_exact_duplicates_equal_a_plain_grouping(docs):
    source = random.Random(5)
    rows = [(i, source.choice(["", "a", "A", "é", "É", "x y", "x  y"]) * source.randrange(40)) for i in range(3_000)]
    groups: dict[str, list[int]] = {}
    for i, text in rows:
        groups.setdefault("".join(c.lower() if c.isascii() else c for c in text), []).append(i)
    expected = {i: (max(ids), len(ids)) for ids in groups.values() for i in ids}
    got = exact_duplicates(docs(rows).repartition(7)).collect()
    assert len(got) == len(rows) and {r.doc_id: (r.keep_id, r.group_size) for r in got} == expected


def test_a_full_directory_splits_at_once():
    directory = split_buckets(dict.fromkeys(range(1 << 16), 9), capacity=1)
    assert directory == list(range(1 << 16))


def test_directory_covers_every_prefix():
    counts = {0: 50, 1: 5, 7: 5}
    directory = split_buckets(counts, capacity=10, max_depth=3)
    assert len(directory) == 8
    assert directory[0] != directory[1]  # the crowded prefix stands alone, over capacity or not
    assert split_buckets({}, 10, 3) == [0]


def test_near_duplicates(docs):
    base = words(1, 200)
    near = base[:100] + ["changed"] + base[101:]
    far = base[:60] + words(2, 140)
    rows = [(10, " ".join(base)), (4, " ".join(near)), (7, " ".join(far)), (8, None), (9, " , "), (11, "one two"), (12, "One, two!"), (None, "one two")]
    got = {r.doc_id: r for r in near_duplicates(docs(rows)).collect()}
    assert got.keys() == {4, 7, 8, 9, 10, 11, 12}
    assert {i: r.component_id for i, r in got.items()} == {4: 4, 10: 4, 7: 7, 8: 8, 9: 9, 11: 11, 12: 11}
    assert got[10].group_size == 2 and not got[10].kept and got[4].kept
    assert near_duplicates(docs([])).count() == 0


def test_near_duplicates_in_a_crowd_of_several_blocks(docs):
    base = words(3, 60)
    rows = [(i, " ".join([*base[:-1], f"end{i}"])) for i in range(BLOCK + 200)]
    got = near_duplicates(docs(rows)).collect()
    assert {(r.component_id, r.group_size) for r in got} == {(0, len(rows))}


def test_unlinked_texts_of_a_crowd_meet_two_blocks_at_a_time(docs, monkeypatch):
    size = 40

    def watched(batches):
        held = list(batches)
        most = max((group.num_rows for group in runs_of_key(iter(held), "task")), default=0)
        assert most <= 3 * size, f"{most} texts in one task"
        yield from _compared(iter(held))

    monkeypatch.setattr("scoutbook.llm.near_duplicates.BLOCK", size)
    monkeypatch.setattr("scoutbook.llm.near_duplicates._compared", watched)
    template = words(4, 140)
    texts = [template + words(100 + i, 60) for i in range(600)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(1_000 + i, " ".join([*t[:-1], "changed"])) for i, t in enumerate(texts[:100])]
    got = {r.doc_id: r.component_id for r in near_duplicates(docs(rows)).collect()}
    assert got == {i: i % 1_000 for i, _ in rows}


def test_signatures_agree_as_often_as_texts_are_similar():
    random_ = np.random.default_rng(5)
    keys = random_.integers(1 << 63, size=300, dtype=np.uint64)
    weights = random_.choice([1.0, 2.0, 4.0], size=300)
    a, b = slice(0, 200), slice(100, 300)
    both = np.concatenate([keys[a], keys[b]]), np.concatenate([weights[a], weights[b]])
    signatures = WeightedSampler(places=2_000).signatures(*both, np.array([0, 200]))
    want = weights[100:200].sum() / weights.sum()
    assert abs((signatures[0] == signatures[1]).mean() - want) < 0.05


def test_vector_duplicates_equal_brute_force(spark):
    random_ = np.random.default_rng(6)
    centres = random_.normal(size=(40, 16))
    vectors = np.concatenate([centres + random_.normal(size=centres.shape) * s for s in (0, 0.05, 0.1, 0.15)])
    rows = [(i, [float(x) for x in v], i % 3 if i < 150 else None) for i, v in enumerate(vectors)]
    rows += [(200, rows[3][1], 0), (201, None, 0), (202, [0.0] * 16, 0), (203, [float("nan")] * 16, 0), (204, [None] * 16, 0), (205, [1.0], 0)]
    got = {r.vec_id: r for r in vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(rows)
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and i < 201}
    labels = {i: label for i, _, label in rows}
    want = {i: sum(i != j and labels[i] == labels[j] and u @ v >= 0.98 for j, v in usable.items()) for i, u in usable.items()}
    found, there = sum(got[i].n_links for i in usable), sum(want.values())
    assert 0.9 * there <= found <= there and there > 20
    assert all(got[i].n_links <= n for i, n in want.items())
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in got if i not in usable)


@pytest.mark.parametrize("length", [1, 40])
def test_components_of_a_path_and_a_star(spark, length):
    links = [(i, i + 1) for i in range(100, 100 + length)] + [(7, n) for n in range(8, 30)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 101 + length)} | {i: 7 for i in range(7, 30)}


def test_vectors_of_each_length_are_compared(spark):
    rows = [(1, [1.0, 2.0], 0), (2, [2.0, 4.0], 0), (3, [1.0, 2.0, 0.0], 0), (4, [1.0, 2.0, 0.0], 0), (5, [3.0, 0.0, 1.0], 0)]
    rows += [(6, [1e200, 2e200, 0.0], 0), (7, [1.0, 2.0], None), (8, None, 0), (9, [0.0, 0.0], 0), (10, [float("nan"), 1.0], 0)]
    rows += [(5, [3.0, 0.0, 1.0], 0)]  # delivered twice
    found = vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(found) == len(rows)
    links = {r.vec_id: (r.n_links, r.component_id) for r in found}
    assert links == {1: (1, 1), 2: (1, 1), 3: (2, 3), 4: (2, 3), 5: (1, 5), 6: (2, 3), 7: (0, 7), 8: (0, 8), 9: (0, 9), 10: (0, 10)}


def test_no_vectors(spark):
    assert vector_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).collect() == []
