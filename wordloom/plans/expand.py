"""Plan helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest array built for one row when counted rows are expanded again.
EXPAND_CHUNK = 4096


def repeat_rows(counted: DataFrame, count_col: str, order_cols: list[str] | None = None,
                chunk: int = EXPAND_CHUNK, levels: int = 3) -> DataFrame:
    """Turn rows carrying a count back into that many copies of the row.

    Occurrence-level outputs (every occurrence of the shortest word, every word
    with its anagram signature) are produced from the aggregated vocabulary, so
    only one row per distinct value crosses the network before expansion.

    A count ``n`` is cut into ``ceil(n / chunk)`` chunks of at most ``chunk``
    copies. The range of chunk numbers is split ``levels`` times into at most
    ``chunk`` pieces, so no row ever builds an array longer than ``chunk`` and a
    count of up to ``chunk ** (levels + 1)`` copies is expanded. Before the last
    split, when each row stands for at most ``chunk`` chunks, the rows are
    hash-spread over the shuffle partitions, so one hot value is expanded by
    many tasks. With ``order_cols`` the chunks are instead range-sorted on
    ``order_cols`` plus the chunk number, which spreads them as well, and the
    copies come out in that global order.
    """
    keep = [c for c in counted.columns if c != count_col]
    tasks = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = F.col(count_col).cast("long")
    ranges = counted.select(
        *keep, n.alias("_n"), F.lit(0).cast("long").alias("_lo"), F.ceil(n / chunk).cast("long").alias("_hi")
    )
    for level in range(levels, 0, -1):
        if level == 1 and not order_cols:
            # Each row now stands for at most ``chunk`` chunks: spread the rows of a
            # hot value over all tasks before the last split and the expansion.
            ranges = ranges.repartition(tasks, *keep, "_lo")
        unit = chunk ** (level - 1)
        pieces = F.sequence(F.lit(0).cast("long"), F.ceil((F.col("_hi") - F.col("_lo")) / unit).cast("long") - 1)
        ranges = ranges.select(*keep, "_n", "_lo", "_hi", F.explode(pieces).alias("_j")).select(
            *keep,
            "_n",
            (F.col("_lo") + F.col("_j") * unit).alias("_lo"),
            F.least(F.col("_hi"), F.col("_lo") + (F.col("_j") + 1) * unit).alias("_hi"),
        )
    if order_cols:
        ranges = ranges.orderBy(*order_cols, "_lo")
    size = F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_lo") * chunk).cast("int")
    return ranges.select(*keep, F.explode(F.array_repeat(F.lit(0), size)).alias("_copy")).drop("_copy")


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered from 1.

    ``row_number`` filtered to ``<= k`` lets Spark insert a partial group limit
    before the shuffle, so a hot group sends at most ``k`` rows per task.
    """
    if k <= 0:
        return df.withColumn(rank_col, F.lit(None).cast("int")).where(F.lit(False))
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
