"""Intermediate tables in the cluster's shared folder, which cut lineage and outlive lost executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.session import fresh_folder

#: Rows, or elements of an array column, up to which a table of numbers is broadcast (about 16 MB).
BROADCAST_ROWS = 1_000_000


def written(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Tasks hold a whole row group when they write and when they read, so a table with rows of several MB needs few
    ``group_rows`` in each.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    writer = df.write if group_rows is None else df.write.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, elements: Column | None = None) -> DataFrame:
    """Mark a written table of a few numeric columns for broadcast if its rows are few; else Spark
    shuffles the join it stands in. ``elements`` counts a row by the length of its arrays."""
    size = table.count() if elements is None else table.agg(F.sum(elements)).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_ROWS else table
