"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Few texts are confirmed toxic and nobody confirms the rest as clean, so the
classifier learns from positives and unlabelled text alone (non-negative
positive-unlabelled learning, Kiryo et al. 2017). With the share ``prior`` of
toxic text in the corpus, the risk of calling unlabelled text clean, minus the
part of it that toxic texts cause, estimates the risk on clean text. That
estimate may not fall below zero, which keeps the classifier from memorising
its positives.

A text is described by its distinct words. Each word counts as a whole and by
its beginnings, so inflected or compounded forms share evidence.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutbook.llm.corpus import id_fold, read_corpus

WORD = re.compile(r"[^\W\d_]+")
SLOTS = 1 << 18
BEGINNINGS = (4, 5, 6, 7)
TOXIC_AT = 0.7


def word_slots(word: str) -> list[int]:
    """Feature slots of one lower-case word: the word, and its beginnings."""
    parts = [f"{word} ", *(word[:n] for n in BEGINNINGS if n <= len(word))]
    return [zlib.crc32(p.encode()) % SLOTS for p in parts]


def _distinct_words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def text_slots(text: str | None) -> np.ndarray:
    """The distinct feature slots of a text, ascending."""
    slots = {s for w in _distinct_words(text) for s in word_slots(w)}
    return np.array(sorted(slots), dtype=np.int32)


@dataclass
class ToxicityModel:
    """A linear classifier over feature slots; ``score`` gives 0 to 1, higher for toxic text."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        evidence = [self.weights[text_slots(t)].sum() for t in texts]
        return 1 / (1 + np.exp(-np.clip(np.array(evidence, dtype=float) + self.bias, -30, 30)))


def _spread(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Row number and slot of every feature of ``rows``."""
    sizes = [len(r) for r in rows]
    return np.repeat(np.arange(len(rows)), sizes), np.concatenate([*rows, np.empty(0, np.int32)])


def fit_toxicity(
    toxic: list[np.ndarray],
    unlabelled: list[np.ndarray],
    prior: float,
    steps: int = 200,
    rate: float = 0.05,
    sparsity: float = 2e-4,
    least_toxic: int = 3,
    most_common: float = 0.2,
) -> ToxicityModel:
    """Fits the classifier on feature slots of toxic and of unlabelled texts.

    Minimises the non-negative risk under the logistic loss by Adam steps over
    all examples. Each step shrinks every weight towards zero by ``sparsity``,
    so only words with evidence keep one. Slots seen in fewer than
    ``least_toxic`` toxic examples, or in a larger share than ``most_common``
    of all, tell nothing and have none. Without toxic examples every text
    scores near zero.
    """
    weights, bias = np.zeros(SLOTS), -3.0
    if not toxic or not unlabelled:
        return ToxicityModel(weights, -30.0)
    rows, slots = _spread([*toxic, *unlabelled])
    used, compact = np.unique(slots, return_inverse=True)
    n_toxic, n = len(toxic), len(toxic) + len(unlabelled)
    telling = np.bincount(compact[rows < n_toxic], minlength=len(used)) >= least_toxic
    telling &= np.bincount(compact) <= most_common * n
    rows, compact = rows[telling[compact]], compact[telling[compact]]
    is_toxic = np.arange(n) < n_toxic
    w = np.zeros(len(used) + 1)  # the last is the bias
    w[-1] = bias
    mean, square, final = np.zeros_like(w), np.zeros_like(w), np.zeros_like(w)
    settled = max(1, steps // 4)  # the last steps still swing; their mean is the result
    for step in range(1, steps + 1):
        margin = np.bincount(rows, w[compact], minlength=n) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        clean_loss = np.logaddexp(0, margin)
        clean_risk = clean_loss[~is_toxic].mean() - prior * clean_loss[is_toxic].mean()
        # d loss(f, toxic) = p - 1, d loss(f, clean) = p
        of_clean = np.where(is_toxic, -prior * p / n_toxic, p / (n - n_toxic))
        of_toxic = np.where(is_toxic, prior * (p - 1) / n_toxic, 0)
        slope = of_toxic + of_clean if clean_risk >= 0 else -of_clean
        gradient = np.append(np.bincount(compact, slope[rows], minlength=len(used)), slope.sum())
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        size = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        w -= size * mean / (1 - 0.9**step)
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - size[:-1] * sparsity, 0)
        if step > steps - settled:
            final += w / settled
    weights[used] = final[:-1]
    return ToxicityModel(weights, float(final[-1]))


def _slots_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = [text_slots(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("toxic"), pa.array(slots, pa.list_(pa.int32()))], names=["toxic", "slots"]
        )


def train_toxicity(
    examples: DataFrame, prior: float | None = None, most_toxic: int = 2_000, most_unlabelled: int = 6_000
) -> ToxicityModel:
    """Learns from ``examples`` (id, text, toxic).

    Rows with ``toxic`` 1 are the positives; the unlabelled text is drawn from
    all rows, their labels unread. At most ``most_toxic`` and
    ``most_unlabelled`` texts are drawn, by a hash of the id, so the fit costs
    the same for any corpus. ``prior`` defaults to the share of 1 among
    labelled rows.
    """
    order = F.xxhash64("id", F.lit("toxicity"))
    counts = examples.agg(F.avg(F.col("toxic").cast("double")), F.sum("toxic"), F.count("*")).first()
    prior = prior if prior is not None else min(max(counts[0] or 0.0, 0.001), 0.5)

    def drawn(rows: DataFrame, available: int, most: int) -> list[np.ndarray]:
        # somewhat more than needed pass the hash, then the cut is exact
        share = min(1.0, 1.3 * most / max(available, 1))
        rows = rows.where(F.pmod(order, F.lit(1_000_000)) < int(1_000_000 * share) + 1)
        kept = rows.select("text", "toxic", "id").orderBy(order, "id").limit(most).select("text", "toxic")
        slots = kept.mapInArrow(_slots_of_batches, "toxic int, slots array<int>")
        return [np.asarray(r.slots, dtype=np.int32) for r in slots.select("slots").toLocalIterator()]

    toxic = drawn(examples.where("toxic = 1"), counts[1] or 0, most_toxic)
    return fit_toxicity(toxic, drawn(examples, counts[2], most_unlabelled), prior)


class _WordEvidence(dict):
    """Evidence of each word met so far; forgets all when it holds ``most`` words."""

    def __init__(self, weights: np.ndarray, most: int = 400_000):
        self.weights, self.most = weights, most

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.most:
            self.clear()
        found = self[word] = tuple(s for s in word_slots(word) if self.weights[s])
        return found


def score_toxicity(texts: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Adds ``score`` (0 to 1) to ``texts``, every whole text scored; null counts as empty.

    An existing column ``score`` is replaced. All other columns stay.
    """
    sent = texts.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.bias))
    rest = [c for c in texts.columns if c != "score"]
    schema = texts.select(*[F.col(f"`{c}`") for c in rest]).schema.add("score", "double")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = sent.value
        evidence = _WordEvidence(weights)
        for batch in batches:
            sums = [
                sum(weights[s] for s in set().union(*map(evidence.__getitem__, _distinct_words(t))))
                for t in batch.column(text).to_pylist()
            ]
            p = 1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float) + bias, -30, 30)))
            columns = [batch.column(c) for c in rest]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(p)], names=[*rest, "score"])

    return texts.mapInArrow(scored, schema)


def labelled_examples(documents: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Documents outside the held-out fold as (id, text, toxic); ``toxic`` is null where unlabelled."""
    learn = id_fold(F.col("id"), folds) != held_out
    texts = documents.select(F.col("doc_id").alias("id"), "text").where(learn)
    marks = labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic")).where(learn)
    return texts.join(marks, "id", "left")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from a score of 0.7).

    The model learns from the labels of two thirds of the ids; ``held_out``
    marks the documents of the other third.
    """
    documents = read_corpus(spark, folder, "documents", "doc_id", "text")
    model = train_toxicity(labelled_examples(documents, read_corpus(spark, folder, "labels")))
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id",
        (id_fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"),
    )
