"""Groups of near-duplicate documents by an exact Jaccard join of their word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. Candidates
come from adaptive multi-match prefixes:

- All shingles have one global order, rare ones first. Its frequencies come from a counting sketch of
  fixed size over every shingle of every document; the order affects the cost only, not the result.
- If two sets of at least ``t`` common shingles are cut to all but the last ``t - k`` shingles of that
  order, the cuts share at least ``k``. A document whose shortest prefix (``k = 1``) would meet many
  others takes a longer one and asks for ``k`` shared shingles before a pair is compared; ``k`` is the
  one with the least estimated cost.
- Copies form one class first, and each class enters the join once. Each prefix shingle then proposes
  only pairs with one leading document. Pairs inside a component found that way are never looked at
  again, so a large group of near copies costs about one pair per document, not one per pair.
- The remaining pairs between different components are enumerated in full and compared exactly, so no
  component is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm import hashing
from wordloom.llm.components import connected_components
from wordloom.llm.scratch import broadcast_if_small, written

SKETCH_BITS = 20
SKETCH_PARTS = 64
MERGE_FAN_IN = 64
#: Each further match asked for lets a pair differ in one more place before it is dropped, so a long
#: prefix is worth its entries only for the first step.
MOST_MATCHES = 2
#: Cost of comparing two sets, in units of reading one entry of a shingle's document list.
COMPARE_COST = 20.0


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs (doc_id, text)``.

    Words are runs of characters other than ASCII white space, with A-Z lowercased; a set holds the
    distinct runs of ``width`` words, or the whole text where it has fewer. Documents link when
    ``100 * common >= percent * union``. ``component_id`` is the smallest ``doc_id`` reachable by
    links. Null and empty texts have no shingles and stand alone. Rows that repeat a ``doc_id`` count
    as one document. A row without ``doc_id`` has the component of its exact copies, or null.
    """
    docs = docs.select("doc_id", "text")
    levels = _frequency_levels(docs, width)
    prefixes = written(
        docs.mapInArrow(
            lambda batches: _prefixes(batches, width, percent, levels),
            "doc_id long, n_shingles long, set_a long, set_b long, matches int, prefix array<long>",
        ),
        "prefixes",
    )
    key = ["n_shingles", "set_a", "set_b"]
    classes = written(
        prefixes.where("n_shingles > 0").groupBy(key).agg(F.min("doc_id").alias("head")), "classes"
    )
    shared = _shared_postings(prefixes, classes)

    first = _pairs_with_leaders(shared, percent)
    links = written(_verified(docs, first, width, percent), "links")
    found = connected_components(links)
    second = _pairs_between_components(shared, found, percent)
    more = written(_verified(docs, second, width, percent), "links")

    members = prefixes.join(classes, key, "left")
    copies = members.where("doc_id <> head").select("doc_id", "head")
    component = connected_components(links.union(more).union(copies))
    return (
        members.withColumn("node", F.coalesce("head", "doc_id"))
        .join(component, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose document is the first of its group; all columns stay.

    Rows without a ``doc_id`` stay, and so do all rows of a repeated ``doc_id`` that is kept.
    """
    groups = near_duplicate_groups(docs, width, percent)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(broadcast_if_small(written(dropped, "dropped")), "doc_id", "left_anti").select(docs.columns)


def _sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    words, rows = hashing.word_hashes(*hashing.byte_view(batch.column("text")))
    return hashing.shingle_sets(words, rows, width)


def _frequency_levels(docs: DataFrame, width: int) -> np.ndarray:
    """A quarter-octave frequency level for each hash bucket, from counts over all documents.

    Each task counts into one array; the arrays are summed part by part, at most MERGE_FAN_IN at a
    time. The result has 2**SKETCH_BITS bytes for any input.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for batch in hashing.text_slices(batches):
            buckets = _sets(batch, width)[0] >> np.uint64(64 - SKETCH_BITS)
            total += np.bincount(buckets.astype(np.int64), minlength=len(total))
        task = TaskContext.get().partitionId()
        parts = [part.tobytes() for part in np.split(total, SKETCH_PARTS)]
        yield pa.RecordBatch.from_pydict({"part": range(SKETCH_PARTS), "task": [task] * SKETCH_PARTS, "counts": parts})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(counts, dtype=np.int64) for counts in rows["counts"])
        return pd.DataFrame({"part": rows["part"][:1], "task": rows["task"][:1], "counts": [total.tobytes()]})

    schema = "part long, task long, counts binary"
    sums, left = docs.select("text").mapInArrow(count, schema), docs.rdd.getNumPartitions()
    while True:
        sums = sums.withColumn("task", F.floor(F.col("task") / MERGE_FAN_IN)).groupBy("part", "task").applyInPandas(add, schema)
        left = -(-left // MERGE_FAN_IN)
        if left <= 1:
            break
    total = np.zeros((SKETCH_PARTS, (1 << SKETCH_BITS) // SKETCH_PARTS), dtype=np.int64)
    for row in sums.collect():  # SKETCH_PARTS rows of a fixed size
        total[row.part] = np.frombuffer(row.counts, dtype=np.int64)
    return np.minimum(4 * np.log2(1 + total.ravel()), 255).astype(np.uint8)


def _prefixes(
    batches: Iterator[pa.RecordBatch], width: int, percent: int, levels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Set size, set signature, required matches and prefix of each document."""
    frequency = np.exp2(np.arange(256) / 4)
    noise = float(np.median(frequency[levels]))
    extra = np.arange(MOST_MATCHES)
    for batch in hashing.text_slices(batches):
        hashes, rows = _sets(batch, width)
        level = levels[(hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)].astype(np.uint64)
        keys = (level << np.uint64(48)) | (hashes & np.uint64((1 << 48) - 1))
        sums = np.r_[np.uint64(0), np.cumsum(hashes)], np.r_[np.uint64(0), np.cumsum(hashing.mix(hashes))]
        prefixes, matches = [], []
        for start, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
            n, own = end - start, keys[start:end]
            if not n:
                prefixes.append(own)
                matches.append(1)
                continue
            own.sort()
            needed = -(-percent * n // 100)
            shortest = n - needed + 1
            most = min(MOST_MATCHES, needed)
            met = np.cumsum(np.maximum(frequency[(own[: shortest + most - 1] >> np.uint64(48)).astype(np.int64)] - noise, 1))
            cost = met[shortest - 1 :] * (1 + COMPARE_COST / (1 + extra[:most]))
            best = int(np.argmin(cost))
            matches.append(best + 1)
            prefixes.append(own[: shortest + best])
        lengths = np.r_[0, np.cumsum([len(p) for p in prefixes])]
        flat = np.concatenate(prefixes).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.diff(rows)),
                pa.array((sums[0][rows[1:]] - sums[0][rows[:-1]]).view(np.int64)),
                pa.array((sums[1][rows[1:]] - sums[1][rows[:-1]]).view(np.int64)),
                pa.array(matches, pa.int32()),
                pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(flat)),
            ],
            names=["doc_id", "n_shingles", "set_a", "set_b", "matches", "prefix"],
        )


def _shared_postings(prefixes: DataFrame, classes: DataFrame) -> DataFrame:
    """Prefix shingles that at least two classes have: one row per class, with the shingle's leader.

    The leader is the class that has the shingle earliest in its order, so it has few rare shingles
    of its own and is close to most others.
    """
    key = ["n_shingles", "set_a", "set_b", "doc_id"]
    heads = prefixes.join(classes.withColumnRenamed("head", "doc_id"), key, "left_semi")
    postings = heads.dropDuplicates(key).select(
        F.col("doc_id").alias("head"), F.col("n_shingles").alias("n"), "matches", F.posexplode("prefix").alias("at", "token")
    )
    leaders = postings.groupBy("token").agg(
        F.count("*").alias("classes"), F.min(F.struct("at", "head", "n")).alias("first")
    ).where("classes > 1").select(
        "token", F.col("first.head").alias("leader"), F.col("first.n").alias("leader_n"), F.col("first.at").alias("leader_at")
    )
    return written(postings.join(leaders, "token"), "postings")


def _possible(n: str, at: str, other_n: str, other_at: str, slack: str, percent: int) -> str:
    """Whether two sets that share a shingle at these places of their order can still be similar."""
    return (
        f"(least({n} - {at}, {other_n} - {other_at}) + {slack}) * {100 + percent} >= {percent} * ({n} + {other_n})"
        f" and 100 * least({n}, {other_n}) >= {percent} * greatest({n}, {other_n})"
    )


def _pairs_with_leaders(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs of each class with the leaders of its shingles, if they can be similar."""
    possible = _possible("n", "at", "leader_n", "leader_at", "0", percent)
    return shared.where(f"head <> leader and {possible}").select(
        F.least("head", "leader").alias("a"), F.greatest("head", "leader").alias("b")
    ).distinct()


def _pairs_between_components(shared: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Every pair of classes in different components that shares enough prefix shingles."""
    known = shared.join(found.withColumnRenamed("node", "head"), "head", "left").select(
        "token", "head", "n", "at", "matches", F.coalesce("component", "head").alias("group")
    )
    mixed = known.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("token")
    known = written(known.join(mixed, "token"), "postings")
    other = known.select("token", *[F.col(c).alias(f"other_{c}") for c in ("head", "n", "at", "matches", "group")])
    needed = "least(matches, other_matches)"
    pairs = known.join(other, "token").where(
        f"head < other_head and group <> other_group and {_possible('n', 'at', 'other_n', 'other_at', needed + ' - 1', percent)}"
    )
    return (
        pairs.groupBy(F.col("head").alias("a"), F.col("other_head").alias("b"))
        .agg(F.count("*").alias("common"), F.min(F.expr(needed)).alias("needed"))
        .where("common >= needed")
        .select("a", "b")
    )


def _verified(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.text_slices(batches):
            hashes, rows = _sets(batch, width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(hashes.view(np.int64)))],
                names=["doc_id", "shingles"],
            )

    pairs = written(pairs, "pairs")
    named = written(pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "doc_id"), "named")
    texts = docs.join(broadcast_if_small(named), "doc_id", "left_semi")
    found = written(texts.mapInArrow(sets, "doc_id long, shingles array<long>"), "sets")
    both = pairs.join(found.toDF("a", "set_a"), "a").join(found.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b").distinct()
