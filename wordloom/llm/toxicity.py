"""Toxicity scores from two class-conditional Kneser-Ney language models.

One bigram model is fitted to toxic and one to ordinary texts. A text's evidence is the difference of
its two log-likelihoods, divided by its length, so long texts are not louder than short ones. Both
models discount what they saw and give the rest to how many different words a word follows in their
class, and that in turn backs off to counts shared by both classes. A rare expression, seen in one
class by chance, thereby says next to nothing.

The model keeps each word and pair whose share differs between the classes, however many they are. It is a table of weights that add up to a text's evidence: a small
one is broadcast, a large one is joined to the expressions of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordloom.llm import hashing
from wordloom.llm.scratch import BROADCAST_ROWS, broadcast_if_small, written

DISCOUNT = 0.9
#: Weight of the shared counts behind each class, in units of its own.
WORD_STRENGTH = 1.0
#: An expression is evidence if its share differs between the classes by LEAST_FACTOR and its
#: log-likelihood ratio statistic is over LEAST_CHANCE.
LEAST_FACTOR = 3.0
LEAST_CHANCE = 20.0
#: The models are fitted to about this many labelled texts at most, chosen by their hashes.
LABELLED_TEXTS = 20_000
#: One labelled text in CALIBRATION_SHARE, at most CALIBRATION_ROWS, is not counted but used to turn
#: evidence into a probability.
CALIBRATION_SHARE = 5
CALIBRATION_ROWS = 50_000


@dataclass
class ToxicityModel:
    """``weights (key, weight)`` of words and pairs by their hashes, the same as sorted arrays if they are few,
    and the points that turn evidence into a probability.

    A word weighs its log ratio (toxic to ordinary), and a pair what its own ratio adds to its second word's.
    """

    weights: DataFrame
    arrays: tuple[np.ndarray, np.ndarray] | None = None
    levels: np.ndarray | None = None
    chances: np.ndarray | None = None


def toxicity_model(labelled: DataFrame, most_broadcast: int = BROADCAST_ROWS, most_texts: int = LABELLED_TEXTS) -> ToxicityModel:
    """Fit a model to ``labelled (text, toxic)``; rows with a null in either are left out.

    Of more than ``most_texts`` rows about that many are used, the same ones in every run. Without labelled
    texts every score is near 0.5. More than ``most_broadcast`` weights are joined to the
    texts instead of broadcast.
    """
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("text is not null and toxic is not null")
    rows = rows.withColumn("place", F.xxhash64("text"))
    share = most_texts / max(rows.count(), 1)
    if share < 1:
        rows = rows.where(F.xxhash64("place") < int((2 * share - 1) * (1 << 63)))
    rows = written(rows, "labelled")
    held = F.pmod("place", F.lit(CALIBRATION_SHARE)) == 0
    model = ToxicityModel(_weights(rows.where(~held)))
    if model.weights.count() <= most_broadcast:
        few = model.weights.toPandas()
        keys = few["key"].to_numpy().astype(np.int64).view(np.uint64)
        order = np.argsort(keys)
        model.arrays = keys[order], few["weight"].to_numpy()[order]
    sample = _evidence(rows.where(held), model).orderBy("place").limit(CALIBRATION_ROWS)
    found = sample.toPandas()
    model.levels, model.chances = _calibrated(found["evidence"].to_numpy(), found["toxic"].to_numpy())
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs (doc_id, text)``: the probability that it is toxic.

    A null or empty text has no evidence, so it gets what the model gives to a text without any.
    """
    return _evidence(docs.select("doc_id", "text"), model).withColumnRenamed("evidence", "score")


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``; all columns stay."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    kept = _evidence(docs.select(others.alias("row"), "text"), model, keep_text=True).where(F.col("evidence") < limit)
    return kept.select([F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return hashing.word_hashes(*hashing.byte_view(batch.column("text")), hashing.MARKS)


def _pairs(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the second word of each pair of neighbours, and the pair's hash."""
    second = np.ones(len(words), dtype=bool)
    second[rows[:-1][rows[:-1] < len(words)]] = False
    at = np.flatnonzero(second)
    return at, hashing.mix(words[at - 1] * hashing.BASE + words[at])


def _found(keys: np.ndarray, table: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weight of each key in a sorted table, 0 for others."""
    if not len(table):
        return np.zeros(len(keys))
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, weights[at], 0)


def _weights(rows: DataFrame) -> DataFrame:
    """``(key, weight)`` of every word and pair that differs between the classes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts of each class per pair of words; one that a text repeats counts once."""
        for batch in hashing.text_slices(batches, limit=1 << 20):
            words, ends = _words(batch)
            at, pairs = _pairs(words, ends)
            row = np.repeat(np.arange(batch.num_rows), np.diff(ends))[at]
            once = np.unique(hashing.mix(pairs + row.astype(np.uint64) * hashing.BASE), return_index=True)[1]
            keys, toxic = [k[once] for k in (pairs, words[at - 1], words[at])], (np.asarray(batch.column("toxic")) == 1)[row[once]]
            order = np.argsort(keys[0], kind="stable")
            first = np.flatnonzero(np.r_[True, np.diff(keys[0][order]) != 0]) if len(order) else order
            total = np.diff(np.r_[first, len(order)])
            hits = np.add.reduceat(toxic[order].astype(np.int64), first) if len(order) else total
            yield pa.RecordBatch.from_arrays(
                [pa.array(k[order][first].view(np.int64)) for k in keys] + [pa.array(hits), pa.array(total - hits)],
                names=["pair", "one", "two", "toxic", "ordinary"],
            )

    classes = ("toxic", "ordinary")
    pairs = written(
        rows.mapInArrow(count, "pair long, one long, two long, toxic long, ordinary long")
        .groupBy("pair").agg(F.first("one").alias("one"), F.first("two").alias("two"), *[F.sum(c).alias(c) for c in classes]),
        "pairs",
    )
    kinds = {c: F.sum((F.col(c) > 0).cast("long")) for c in classes}
    before = written(
        pairs.groupBy("one").agg(*[F.sum(c).alias(f"all_{c}") for c in classes], (kinds["toxic"] + kinds["ordinary"]).alias("kinds")), "contexts"
    )
    after = written(pairs.groupBy("two").agg(*[kinds[c].alias(f"{c}_kinds") for c in classes]), "followers")

    used = {c: F.greatest(F.col(f"{c}_kinds") - DISCOUNT, F.lit(0.0)) for c in classes}
    sums = after.agg(
        F.count("*").alias("words"), *[F.sum(f"{c}_kinds").alias(c) for c in classes], *[F.sum(used[c]).alias(f"{c}_used") for c in classes]
    ).first()
    total = {c: sums[c] or 0 for c in classes}
    shared = (F.col("toxic_kinds") + F.col("ordinary_kinds") + 1) / float(max(sum(total.values()) + sums["words"], 1))
    follows = {}
    for c in classes:
        prior = WORD_STRENGTH * (total[c] + 1)
        follows[c] = (used[c] + shared * (total[c] - (sums[f"{c}_used"] or 0) + prior)) / (total[c] + prior)
    differs = _differs(F.col("toxic_kinds"), F.col("ordinary_kinds"), *[F.lit(total[c] + 1.0) for c in classes])
    words = after.select(
        "two", *[follows[c].alias(f"{c}_follows") for c in classes],
        F.when(differs, F.ln(follows["toxic"] / follows["ordinary"])).otherwise(0.0).alias("weight"),
    )

    # What is held back after a context is the same in both classes, so a pair that neither has seen
    # weighs as much as its second word.
    totals = {c: F.col(f"all_{c}") + 1.0 for c in classes}
    backoff = (DISCOUNT * F.col("kinds") + 1) / (totals["toxic"] + totals["ordinary"])
    likely = {c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / totals[c] + backoff * F.col(f"{c}_follows") for c in classes}
    telling = pairs.join(broadcast_if_small(before), "one").where(_differs(F.col("toxic"), F.col("ordinary"), *totals.values()))
    telling = telling.join(broadcast_if_small(words), "two")
    return written(
        words.where("weight <> 0").select(F.col("two").alias("key"), "weight").union(
            telling.select("pair", F.ln(likely["toxic"] / likely["ordinary"]) - F.col("weight"))
        ),
        "weights",
    )


def _differs(toxic: Column, ordinary: Column, all_toxic: Column, all_ordinary: Column) -> Column:
    """Whether an expression's share differs between the classes, by a factor and beyond chance.

    The others are pruned from the class models, so both use the shared counts for them: a rare
    expression, or a whole language that is a little more frequent in one class, is no evidence.
    Pairs are compared within the texts that have the first word.
    """
    share = (toxic + ordinary) / (all_toxic + all_ordinary)
    one, two = (toxic + 1e-9) / all_toxic, (ordinary + 1e-9) / all_ordinary
    chance = 2 * (toxic * F.ln(one / share) + ordinary * F.ln(two / share))
    return (chance > LEAST_CHANCE) & (F.abs(F.ln(one / two)) > float(np.log(LEAST_FACTOR)))


def _evidence(rows: DataFrame, model: ToxicityModel, keep_text: bool = False) -> DataFrame:
    """The rows with ``evidence``, calibrated if the model is, and without their text unless it is kept."""
    if model.arrays is None:
        return _joined_evidence(rows, model, keep_text)
    shared = rows.sparkSession.sparkContext.broadcast((model.arrays, model.levels, model.chances))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, levels, chances = shared.value
        for batch in hashing.text_slices(batches):
            words, ends = _words(batch)
            weights = _found(words, *table)
            second, pairs = _pairs(words, ends)
            weights[second] += _found(pairs, *table)
            sums = np.r_[0.0, np.cumsum(weights)]
            evidence = (sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(np.diff(ends), 1)
            if levels is not None:
                evidence = np.interp(evidence, levels, chances)
            others = [c for c in batch.schema.names if keep_text or c != "text"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], pa.array(evidence)], names=[*others, "evidence"])

    others = StructType([field for field in rows.schema if keep_text or field.name != "text"])
    return rows.mapInArrow(weigh, others.add("evidence", "double"))


def _joined_evidence(rows: DataFrame, model: ToxicityModel, keep_text: bool) -> DataFrame:
    """The same with weights that are too many for one process. Equal texts have equal evidence, so it is
    summed per text, known by two hashes."""
    levels, chances = model.levels, model.chances

    def expressions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.text_slices(batches):
            words, ends = _words(batch)
            second, pairs = _pairs(words, ends)
            row_of = np.repeat(np.arange(batch.num_rows), np.diff(ends))
            keys, row = np.r_[words, pairs], np.r_[row_of, row_of[second]]
            order = np.lexsort((keys, row))
            keys, row = keys[order], row[order]
            first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])]) if len(keys) else order
            share = np.diff(np.r_[first, len(keys)]) / np.diff(ends)[row[first]]
            texts = pa.array(row[first])
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_hash").take(texts), batch.column("text_crc").take(texts), pa.array(keys[first].view(np.int64)), pa.array(share)],
                names=["text_hash", "text_crc", "key", "share"],
            )

    def calibrate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.interp(np.asarray(batch.column("evidence")), levels, chances)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found)], names=batch.schema.names)

    text = ["text_hash", "text_crc"]
    rows = rows.withColumns({"text_hash": F.xxhash64("text"), "text_crc": F.crc32(F.encode("text", "UTF-8"))})
    found = rows.select("text", *text).where("text is not null").mapInArrow(expressions, "text_hash long, text_crc long, key long, share double")
    found = found.join(model.weights, "key").dropDuplicates([*text, "key"])
    found = found.groupBy(*text).agg(F.sum(F.col("share") * F.col("weight")).alias("evidence"))
    none = 0.0
    if levels is not None:
        found, none = found.mapInArrow(calibrate, found.schema), float(np.interp(0.0, levels, chances))
    found = rows.join(found, text, "left").withColumn("evidence", F.coalesce("evidence", F.lit(none)))
    return found.drop(*text, *[] if keep_text else ["text"])


def _calibrated(evidence: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve from evidence to the share of toxic texts that fits labelled ones best.

    Neighbours in order of evidence are pooled until their shares rise (isotonic regression).
    """
    blocks: list[list[float]] = [[-1.0, 0.0, 1.0], [1.0, 1.0, 1.0]] if not len(evidence) else []
    values, at = np.unique(evidence, return_inverse=True)
    hits, counts = np.bincount(at, toxic, len(values)), np.bincount(at, minlength=len(values))
    for value, hit, count in zip(values.tolist(), hits.tolist(), counts.tolist()):
        blocks.append([value * count, hit, count])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    means = np.array(blocks)
    return means[:, 0] / means[:, 2], (means[:, 1] + 0.01) / (means[:, 2] + 0.02)
