"""Exact nearest vectors by inner product, with a three-phase uniform threshold.

The components are dealt to PARTS groups, and each group has its own partial score of a query and a
vector; the score is the sum of the partial ones.

1. Each group names its highest partial scores per query. Their exact scores give a cutoff: as many
   vectors as asked for reach it, so no vector below it can be in the result.
2. The cutoff goes to all groups. A vector that reaches it has at least one partial score of its equal
   share. Of the vectors with such a partial score, those whose partial scores add up to the cutoff are named.
3. The exact scores of the named vectors decide.

Equal vectors are scored once, under the smallest ids that a result could need, so a vector with very
many copies costs no more than another. Queries and vectors meet block by block, so no task holds more
than one block of each, and the scores of a few queries at a time.

Partial scores are doubles, and the comparison with the cutoff leaves room for their rounding, so the
result is exact for components of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.scratch import written

PARTS = 2
#: Distinct vectors and queries in a block.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 16_384
#: Queries whose partial scores with a block of vectors are held at once.
SLICE_QUERIES = 128
#: A scaled component counts as no more than this.
LARGEST = 2**56


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``vectors (vec_id, embedding)`` that
    ``is_query`` holds for, the ``k`` other rows with the highest scores, ties to the smaller ``vec_id``.

    A component ``x`` counts as ``floor(scale * x)``, and the score is the integer inner product of two
    vectors. Vectors that are null, have no or another number of components than most, or hold null or
    non-finite components take no part. Rows that repeat a ``vec_id`` with the same vector count once. A scaled
    component beyond 2^56 counts as 2^56, and a score beyond 64 bits is given as the last number within them.
    """
    x = "cast(x as double)"
    valid = vectors.where(
        f"vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan({x}) and abs({x}) < double('infinity'))"
    )
    whole = written(
        valid.select("vec_id", F.expr(f"transform(embedding, x -> floor(greatest(least({scale} * {x}, {LARGEST}d), -{LARGEST}d)))").alias("v"), is_query.alias("asks")),
        "vectors",
    )
    largest = F.max(F.expr("greatest(array_max(v), -array_min(v))")).alias("largest")
    widths = whole.groupBy(F.size("v").alias("width")).agg(F.count("*").alias("n"), largest).orderBy(F.desc("n"), "width").first()
    # Most vectors are small enough for sums in 64 bits.
    number = "long" if not widths or widths.width * widths.largest**2 < 2**63 else "decimal(38,0)"
    whole = whole.where(F.size("v") == (widths.width if widths else 0)).select("*", F.xxhash64("v").alias("key"))
    # A query leaves itself out, so its result needs at most k + 1 ids of each distinct vector.
    place = F.dense_rank().over(Window.partitionBy("key", "v").orderBy("vec_id"))
    copies = written(whole.withColumn("place", place).where(F.col("place") <= k + 1).select("key", "v", "vec_id").distinct(), "copies")
    distinct = written(copies.groupBy("key", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("ids")), "distinct")
    asking = written(whole.where("asks").select("key", "v").distinct().join(distinct, ["key", "v"]).select("id", "v"), "asking")

    cells = _cells(distinct, asking)
    named = written(cells.applyInArrow(_highest(k + 1), "query long, id long, part int, partial double"), "highest")
    best = Window.partitionBy("query", "part").orderBy(F.desc("partial"), "id")
    first = named.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    exact = _exact(first.select("query", "id").distinct(), distinct, asking, number)
    # The cutoff is the score of the (k + 1)th row, a copy counting as one; the query itself may be among them.
    upto = F.sum("ids").over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    reached = exact.withColumn("upto", upto).where(F.col("upto") >= k + 1).groupBy("query").agg(F.max("score").alias("cutoff"))
    limits = reached.select(F.col("query").alias("id"), F.col("cutoff").cast("double"))
    asking = written(asking.join(limits, "id", "left"), "asking")

    sent = _cells(distinct, asking).applyInArrow(_sufficient, "query long, id long")
    scored = written(_exact(sent, distinct, asking, number), "scores")
    found = scored.withColumn("place", F.rank().over(Window.partitionBy("query").orderBy(F.desc("score"))))
    found = found.where(F.col("place") <= k + 1).select("query", F.col("id").alias("near"), "score")

    ids = copies.join(distinct, ["key", "v"]).select(F.col("id").alias("near"), "vec_id")
    asked = whole.where("asks").join(distinct, ["key", "v"]).select(F.col("id").alias("query"), F.col("vec_id").alias("query_id")).distinct()
    # Per distinct query k + 1 rows are enough; only then do they go to each of its copies.
    order = [F.desc("score"), "vec_id"]
    rows = found.join(ids, "near").withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
    pairs = rows.where(F.col("place") <= k + 1).join(asked, "query").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    within = F.expr(f"cast(greatest(least(score, {2**63 - 1}), -{2**63 - 1}) as long)").alias("score")
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", within)


def _cells(distinct: DataFrame, asking: DataFrame):
    """Every block of vectors beside every block of queries, ready for ``applyInArrow``."""
    blocks = max(1, -(-distinct.count() // BLOCK_VECTORS)), max(1, -(-asking.count() // BLOCK_QUERIES))

    def dealt(rows: DataFrame, own: int, others: int, names: tuple[str, str]) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(own)).cast("int").alias(names[0])
        return rows.select("id", "v", *[c for c in rows.columns if c == "cutoff"], block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(names[1]))

    left = dealt(asking, blocks[1], blocks[0], ("query_block", "vector_block"))
    right = dealt(distinct, blocks[0], blocks[1], ("vector_block", "query_block"))
    return left.groupBy("query_block", "vector_block").cogroup(right.groupBy("query_block", "vector_block"))


def _matrix(table: pa.Table) -> np.ndarray:
    values = table.column("v").combine_chunks().flatten().to_numpy()
    return values.reshape(table.num_rows, -1).astype(np.float64)


def _partials(q: np.ndarray, v: np.ndarray) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """For a few queries at a time, their partial scores with each vector in every group."""
    for start in range(0, len(q), SLICE_QUERIES):
        some = slice(start, start + SLICE_QUERIES)
        yield some, [q[some, part::PARTS] @ v[:, part::PARTS].T for part in range(PARTS)]


def _highest(count: int):
    def highest(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        rows = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0))]
        if queries.num_rows and vectors.num_rows:
            asked, ids = queries.column("id").to_numpy(), vectors.column("id").to_numpy()
            for some, partials in _partials(_matrix(queries), _matrix(vectors)):
                for part, partial in enumerate(partials):
                    top = np.argpartition(-partial, min(count, len(ids)) - 1, axis=1)[:, :count]
                    query = np.repeat(asked[some], top.shape[1])
                    rows.append((query, ids[top].ravel(), np.full(len(query), part, np.int32), np.take_along_axis(partial, top, 1).ravel()))
        return _table(["query", "id", "part", "partial"], rows)

    return highest


def _sufficient(queries: pa.Table, vectors: pa.Table) -> pa.Table:
    """Pairs that reach the cutoff: with a partial score of its equal share, and with the sum of all."""
    rows = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    if queries.num_rows and vectors.num_rows:
        asked, ids = queries.column("id").to_numpy(), vectors.column("id").to_numpy()
        cutoffs = queries.column("cutoff").to_pandas().fillna(-np.inf).to_numpy(dtype=float)
        q, v = _matrix(queries), _matrix(vectors)
        # Rounding changes a sum of products, and the cutoff, by less than this share of them.
        rounding = (q.shape[1] + 4) * 2.0**-52
        lengths = np.linalg.norm(q, axis=1) * rounding, np.linalg.norm(v, axis=1)
        for some, partials in _partials(q, v):
            least = np.where(cutoffs[some] > 0, cutoffs[some] * (1 - rounding), cutoffs[some] * (1 + rounding))[:, None]
            room = np.outer(lengths[0][some], lengths[1])
            share = np.logical_or.reduce([partial + room >= least / PARTS for partial in partials])
            query, vector = np.nonzero(share & (sum(partials) + room >= least))
            rows.append((asked[some][query], ids[vector]))
    return _table(["query", "id"], rows)


def _table(names: list[str], rows: list[tuple]) -> pa.Table:
    return pa.table({name: np.concatenate(column) for name, column in zip(names, zip(*rows))})


def _exact(pairs: DataFrame, distinct: DataFrame, asking: DataFrame, number: str) -> DataFrame:
    """The scores of pairs of distinct vectors, and how many ids stand behind each found one."""
    both = pairs.join(asking.select(F.col("id").alias("query"), F.col("v").alias("q")), "query").join(distinct.select("id", "v", "ids"), "id")
    factor = "long" if number == "long" else "decimal(18,0)"
    product = f"cast(cast(a as {factor}) * cast(b as {factor}) as {number})"
    score = F.expr(f"aggregate(zip_with(q, v, (a, b) -> {product}), cast(0 as {number}), (a, b) -> cast(a + b as {number}))")
    return both.select("query", "id", "ids", score.alias("score"))
