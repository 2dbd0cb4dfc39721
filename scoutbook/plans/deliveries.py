"""Imports deliveries of CSV files into the typed tables that all jobs read."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutbook.sources.csv import csv_exact
from scoutbook.sources.storage import publish
from scoutbook.sources.tables import SCHEMAS, table_path

#: Field separator of each dataset's files.
SEPARATORS = {"match_results": ",", "player_profiles": ";", "driver_careers": ","}


def arrivals(table: DataFrame, dataset: str) -> DataFrame:
    """Rows, non-null values and different values of each column of ``table``.

    Values are counted per column and text first, so a frequent value leaves
    one row per task and no task holds all values of a column.
    """

    def text(field):
        # the instant itself: local times repeat when clocks go back
        value = F.unix_micros(field.name) if field.dataType.typeName() == "timestamp" else F.col(field.name)
        return value.cast("string")

    fields = [
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"), text(f).alias("value"))
        for f in table.schema
    ]
    values = table.select(F.inline(F.array(*fields))).groupBy("column", "type", "value").agg(F.count("*").alias("n"))
    return values.groupBy("column", "type").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("present"),
        F.count("value").alias("distinct_values"),
    ).select(F.lit(dataset).alias("dataset"), "column", "type", "rows", "present", "distinct_values")


def import_delivery(spark: SparkSession, deliveries: Mapping[str, str], target: str) -> DataFrame:
    """Writes a typed table for each dataset and reports what arrived in each column.

    ``deliveries`` names the folder of CSV files of each dataset. The tables
    are written to the folder ``target``, which every job then takes as its
    table folder. Rows are kept as delivered, repeats included. A file whose
    header or values don't fit the dataset's columns stops the import. A
    dataset without rows has no lines in the report.
    """
    report = None
    for dataset, files in deliveries.items():
        delivered = csv_exact(spark, files, SCHEMAS[dataset], SEPARATORS[dataset])
        arrived = arrivals(publish(delivered, table_path(target, dataset)), dataset)
        report = arrived if report is None else report.union(arrived)
    return report
