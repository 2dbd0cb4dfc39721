"""CSV scans: inferred types, another separator, or every column as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Comma (or ``sep``) separated file with a header; column types inferred.

    Inference costs an extra pass over the data; prefer ``csv_typed`` when the
    schema is known.
    """
    return spark.read.options(header=True, inferSchema=True, sep=sep).csv(path)


def csv_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Semicolon (or ``sep``) separated file with a header; types inferred."""
    return csv_inferred(spark, path, sep=sep)


def csv_strings(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Every column read as text, to be converted explicitly afterwards."""
    return spark.read.options(header=True, inferSchema=False, sep=sep).csv(path)


def csv_typed(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """File with a header read with a declared schema (no inference pass)."""
    return spark.read.options(header=True, sep=sep, enforceSchema=True).schema(schema).csv(path)


#: Text as RFC 4180 has it: quotes are doubled, blanks belong to the value, and
#: only an unquoted empty field is a missing value.
EXACT_TEXT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def csv_exact(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Files whose text may hold line breaks, quotes, separators and outer blanks.

    A header or value that does not fit ``schema`` is an error. Each file is
    read by one task, since a line break may lie inside a value.
    """
    checked = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST", "sep": sep}
    # Spark turns text equal to nullValue into null, so by default empty text too
    return spark.read.options(**EXACT_TEXT, **checked, nullValue="\0").schema(schema).csv(path)
