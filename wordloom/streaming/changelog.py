"""Tables that micro-batches add to, each batch exactly once.

Every micro-batch writes its rows to its own ``batches/batch_id=<n>`` folder and overwrites that
folder if it runs again after a failure, so a retried batch never counts twice.
:class:`CountLog` holds counts per key; the current count of a key is the sum over all batches.

So that reading stays cheap for a stream that runs for months, every ``compact_every`` batches the sums
are written once as a base (``compacted/upto=<n>``) and recorded in a small marker table. Readers take
the newest recorded base and the batches after it. A base is used only once its marker is written, so a
compaction that stops midway is simply redone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER_SCHEMA = "upto long"


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of one micro-batch; a batch that runs again replaces what it wrote."""
    rows.write.mode("overwrite").parquet(f"{path}/batches/batch_id={batch_id}")


def read_written(spark: SparkSession, location: str, schema: str, **options: str) -> DataFrame:
    """The rows at a location, or none if nothing was written there yet."""
    try:
        return spark.read.schema(schema).options(**options).parquet(location)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by :func:`write_batch`, with their ``batch_id``."""
    return read_written(spark, f"{path}/batches", f"{schema}, batch_id long")


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The rows that one micro-batch wrote; no other batch is looked at."""
    return read_written(spark, f"{path}/batches/batch_id={batch_id}", schema)


class CountLog:
    """Running counts ``(keys..., n)``."""

    def __init__(self, path: str, keys: Sequence[str], schema: str, compact_every: int = 50):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.compact_every = compact_every

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Add one micro-batch's own counts."""
        write_batch(counts, self.path, batch_id)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(counts.sparkSession, batch_id)

    def _compacted_upto(self, spark: SparkSession) -> int:
        try:
            row = spark.read.schema(MARKER_SCHEMA).parquet(f"{self.path}/compactions").agg(F.max("upto")).first()
        except AnalysisException:
            return -1
        return -1 if row is None or row[0] is None else int(row[0])

    def _sums(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        base = self._compacted_upto(spark)
        log = read_batches(spark, self.path, self.schema).where(F.col("batch_id") > base)
        if upto is not None:
            log = log.where(F.col("batch_id") <= upto)
        log = log.drop("batch_id")
        if base >= 0:
            log = log.unionByName(spark.read.schema(self.schema).parquet(f"{self.path}/compacted/upto={base}"))
        return log.groupBy(*self.keys).agg(F.sum("n").alias("n"))

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Write the sums up to batch ``upto`` as a base, then record it."""
        if upto > self._compacted_upto(spark):
            self._sums(spark, upto).write.mode("overwrite").parquet(f"{self.path}/compacted/upto={upto}")
            spark.createDataFrame([(upto,)], MARKER_SCHEMA).write.mode("append").parquet(f"{self.path}/compactions")

    def current(self, spark: SparkSession) -> DataFrame:
        """The count of each key over all batches."""
        return self._sums(spark)
