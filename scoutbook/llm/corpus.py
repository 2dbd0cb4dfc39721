"""Readers and column helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutbook.sources.tables import table_path


def read_corpus(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one parquet table of ``folder``; all of them if none is named."""
    df = spark.read.parquet(table_path(folder, table))
    return df.select(*columns) if columns else df


def id_fold(id_column: Column, folds: int) -> Column:
    """A reproducible fold number from an id: CRC-32 of its decimal text, modulo ``folds``."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and nothing else; null becomes empty text.

    Texts of plain ASCII take the faster built-in lower-casing.
    """
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
