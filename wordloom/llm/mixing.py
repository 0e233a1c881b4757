"""Mixing of document sources to target weights by hash thresholds.

Every source gets a share of all words by its weight; a source takes a document whole, none, one or
several times. Which documents stand in the last, partial round is decided by a hash of the document:
those under the source's threshold. The threshold comes from histograms of words per source and hash
bucket. One bucket of each source holds the exact threshold, and only its documents are counted again,
by the next bits of the hash. So no documents are sorted, a source of any size spreads over all tasks,
and every run takes the same documents. Everything runs as built-in Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.scratch import broadcast_if_small, written

WORD = r"[^\x20\x09-\x0D]+"
#: Each histogram splits a bucket into 2**BUCKET_BITS; after LEVELS of them a bucket holds at most a few documents.
BUCKET_BITS = 12
LEVELS = 4


def source_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """What the mix takes: ``(doc_id, size, source_size, target, taken)`` for every row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. ``size`` is the number of words, runs of
    characters other than ASCII white space; a null or empty text has none. The sources, by code point
    with null as a source of its own at the end, get ``weights`` in turn, and targets that sum to all
    words. A target stops at ``most`` times the source's words; the excess goes to the other sources by
    weight. ``taken`` is ``size`` times the number of copies, at most ``most``.
    """
    sized, plan = _planned(docs, weights, most)
    return _with_copies(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """The rows of ``docs`` as the mix takes them, each as often as it stands in the mix; all columns stay."""
    plan = _planned(docs, weights, most)[1]
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    taken = _with_copies(_sized(docs, row.alias("row")), plan).where("copies > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def _sized(docs: DataFrame, *more) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(
        "doc_id", "source", words.alias("size"), F.xxhash64("doc_id", "source", "text").alias("place"), *more
    )


def _planned(docs: DataFrame, weights: Sequence[float], most: int) -> tuple[DataFrame, DataFrame]:
    """The size and hash of each document, and per source its words, target, full rounds and threshold."""
    sized = written(_sized(docs), "mix_sizes")
    plan = written(_targets(sized, weights, most), "mix_targets")
    for level in range(LEVELS):
        plan = written(_refined(sized, plan, level), "mix_thresholds")
    return sized, plan


def _targets(sized: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """One row per source: its words, target, full rounds and the words left for the partial one.

    With the sources ordered by the level (words per weight) at which each is exhausted, the common
    level of all others is the largest one reached when the sources before are taken at their limit.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sources = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    limit = F.col("source_size") * most
    everything = Window.partitionBy()
    before = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = sources.withColumn("level", left / weight_left)
    target = F.least(limit.cast("double"), F.max("level").over(everything) * F.col("weight"))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return levels.withColumn("target", target).withColumn("rounds", rounds).select(
        "source", "source_size", "target", "rounds",
        (F.col("target") - F.col("rounds") * F.col("source_size")).alias("left"),
        F.lit(0).cast("long").alias("threshold"),
    )


def _bits(level: int):
    """The first bits of a document's hash, up to those of this level."""
    return F.shiftrightunsigned("place", 64 - BUCKET_BITS * (level + 1))


def _refined(sized: DataFrame, plan: DataFrame, level: int) -> DataFrame:
    """Move each source's threshold to the bucket of this level in which its words left run out."""
    docs = sized.join(
        broadcast_if_small(plan).select(F.col("source").alias("of"), "threshold"), F.col("source").eqNullSafe(F.col("of"))
    ).where("size > 0")
    if level:
        docs = docs.where(_bits(level - 1) == F.col("threshold"))
    histogram = docs.groupBy("of", _bits(level).alias("bucket")).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
    last = level == LEVELS - 1
    found = (
        histogram.withColumn("before", upto - F.col("words"))
        .join(plan.select(F.col("source").alias("by"), F.col("left").alias("budget")), F.col("of").eqNullSafe(F.col("by")))
        .where("before <= budget and budget < before + words")
        .select(
            "of", "before",
            # The last bucket is taken whole if that comes nearer to the target.
            (F.col("bucket") + F.when(F.lit(last) & (F.expr("before + words / 2 < budget")), 1).otherwise(0)).alias("to"),
        )
    )
    return plan.join(found, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "rounds",
        (F.col("left") - F.coalesce("before", F.lit(0))).alias("left"),
        F.coalesce("to", F.shiftleft("threshold", BUCKET_BITS)).alias("threshold"),
    )


def _with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    plan = broadcast_if_small(plan).withColumnRenamed("source", "of")
    partial = (_bits(LEVELS - 1) < F.col("threshold")).cast("long")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", F.col("rounds") + partial)
