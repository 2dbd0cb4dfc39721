"""Scan a folder of per-match sheet files into numbered text lines.

Each sheet file is small (a header and 28 player lines), so it is read whole
and split into lines with their exact position; a CSV scan cannot number lines
within a file once the file spans several splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_sheet_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Every sheet file under ``folder`` as one row (file_name, lines).

    ``file_name`` is the path relative to ``folder``. Only the empty piece
    after a final line break is dropped, so every other line keeps its
    position in the file.
    """
    # paths come back resolved and as URIs, with blanks and other signs encoded
    context = spark.sparkContext
    named = context._jvm.org.apache.hadoop.fs.Path(folder)
    resolved = named.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(named)
    inside = resolved.toUri().getRawPath().rstrip("/") + "/"
    raw = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter=pattern
    ).select(F.regexp_replace("_metadata.file_path", r"^[\w+.-]+:(//[^/]*)?", "").alias("path"), F.col("value"))
    below = F.substr("path", F.lit(len(inside) + 1))
    rel = F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))
    lines = F.split(F.regexp_replace(F.col("value"), "\r\n", "\n"), "\n")
    lines = F.when(
        F.element_at(lines, -1) == "", F.slice(lines, 1, F.size(lines) - 1)
    ).otherwise(lines)
    return raw.select(rel.alias("file_name"), lines.alias("lines"))


def read_sheet_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Lines of every sheet file as (file_name, line_no, line); ``line_no`` counts from 0 (the header)."""
    return read_sheet_files(spark, folder, pattern).select("file_name", F.posexplode("lines").alias("line_no", "line")).select(
        "file_name", F.col("line_no").cast("int").alias("line_no"), "line"
    )
