"""Cleans a corpus and packs it for training.

The stages run one after the other, each over all that the one before it kept:
toxic documents go, then those in no language, then exact and near copies, and
what is left is packed into training sequences. Between stages the documents
are written to the shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutbook.llm.corpus import read_corpus
from scoutbook.llm.exact_duplicates import drop_exact_duplicates
from scoutbook.llm.language import UNKNOWN, identify_languages, labelled_languages, train_language
from scoutbook.llm.near_duplicates import near_duplicates
from scoutbook.llm.packing import pack_documents, word_tokenizer
from scoutbook.llm.toxicity import TOXIC_AT, labelled_examples, score_toxicity, train_toxicity
from scoutbook.sources.storage import new_run_dir, publish


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each row beside its text, so that no column of it can clash with a new one."""
    return docs.select(F.struct("*").alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scoring below 0.7; the classifier learns from the labels beside them."""
    model = train_toxicity(labelled_examples(docs, read_corpus(spark, sf_dir, "labels")))
    return score_toxicity(_whole_rows(docs), model).where(F.col("score") < TOXIC_AT).select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language; those without any letter go."""
    model = train_language(labelled_languages(docs))
    return identify_languages(_whole_rows(docs), model).where(F.col("lang_pred") != UNKNOWN).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in their training sequences."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    folder = new_run_dir(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
