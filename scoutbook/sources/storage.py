"""Where jobs keep their output tables and streaming checkpoints.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``. The
setting is read from the session; only a local session without it gets a
fresh temporary folder, so tests and laptop runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for job output"
        )
    # spark.checkpoint.dir cannot change in a running session; the context's
    # checkpoint folder can, and later calls find it there.
    root = tempfile.mkdtemp(prefix="scoutbook-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the storage root for one run of ``job``."""
    return f"{storage_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a DataFrame as a parquet table, replacing what is at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The parquet table at ``path``, or an empty table when nothing was written yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a parquet table at ``path`` and return the stored table."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
