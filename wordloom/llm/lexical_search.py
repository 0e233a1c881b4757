"""Ranked lexical search over an index of compressed quadtrees.

The index cuts the documents into blocks. A block is a grid with a row per term and a column per
document, whose points say how much a term weighs in a document. Halving the grid both ways again and
again gives a quadtree (a K2-treap): each cell with a point in it keeps a bit per quarter that has one and
the greatest weight inside. A search follows the rows of all terms of an item at once. A range of
documents scores at most what its cells allow, so the most promising ranges are halved first, and ranges
that cannot reach the best documents found so far are never opened. Scores are exact integers, and
nothing is left out.

Terms are runs of letters and digits, where every character beyond ASCII counts as a letter and A-Z are
lowercased. They are known by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wordloom.llm import hashing
from wordloom.llm.scratch import written

#: How much a document's length counts, in percent: at 0 not at all, at 100 in proportion.
LENGTH_PERCENT = 90
#: The greatest weight in a cell is kept in one byte, rounded up to a multiple of this.
BOUND_STEP = 4096
#: Ranges of documents that are halved at a time for each item.
OPENED = 16
#: Terms of items that one pass over the index looks for.
PASS_TERMS = 1_000_000
#: Blocks in a row group of the written index; each takes a few MB.
GROUP_BLOCKS = 4

INDEX = "documents binary, terms binary, held binary, rows binary, quarters binary, bounds binary, weights binary, side int, total long"
QUARTERS = np.array([bin(b).count("1") for b in range(16)])


def lexical_index(docs: DataFrame) -> DataFrame:
    """Index ``docs (doc_id, text)``: a row per block of documents. ``write_index`` also writes it, to search it.

    Rows without an id or a term take no part; each row of a repeated id is a document of its own. A text
    is indexed in one piece, for which its task needs some 70 times the text's size. The texts are read
    twice, as a weight depends on how long documents are on average.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    size = rows.mapInArrow(_sizes, "documents long, words long").agg(F.sum("documents"), F.sum("words")).first()
    total, all_words = size[0] or 0, size[1] or 1

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.text_slices(batches):
            words, ends = _terms(batch)
            lengths = np.diff(ends)
            kept = np.flatnonzero(lengths)
            if not len(kept):
                continue
            # Python's integers, as a long document's length times all documents may pass 64 bits.
            relative = np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * n * total // all_words for n in lengths[kept].tolist()])
            terms, term = np.unique(words, return_inverse=True)
            points, times = np.unique(term * len(kept) + np.repeat(np.arange(len(kept)), lengths[kept]), return_counts=True)
            term, column = np.divmod(points, len(kept))
            held = np.bincount(term)
            # Frequent terms share the first rows, so cells of rare ones have few points and tight bounds.
            row = np.empty(len(terms), dtype=np.int64)
            row[np.argsort(-held, kind="stable")] = np.arange(len(terms))
            weights = 1_000_000_000 * times // (1000 * times + 8 * relative[column])
            columns = [np.asarray(batch.column("doc_id"))[kept], terms, held.astype(np.int32), row.astype(np.int32)]
            side, *tree = _quadtree(row[term], column, weights)
            values = [[c.tobytes()] for c in (*columns, *tree)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, values), pa.array([side], pa.int32()), pa.array([total])], names=INDEX_COLUMNS)

    return rows.mapInArrow(build, INDEX)


INDEX_COLUMNS = [column.split(" ")[0] for column in INDEX.split(", ")]


def write_index(docs: DataFrame) -> DataFrame:
    """Index ``docs``, write the index and read it back, with few of its large rows in memory at a time."""
    return written(lexical_index(docs), "lexical_index", GROUP_BLOCKS)


def search(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents of a written index for each item.

    ``items (item_id, text)`` are sets of terms. Rows with the same id make one item; those without an id
    or a term find nothing. A term weighs 1000 times the logarithm of how rare it is among the documents,
    and counts for more the more often a document has it and the shorter the document is. Equal scores
    are ranked by ``doc_id``, and documents with score 0 are no hits. Many items take several passes over
    the index.
    """
    schema = StructType([items.schema["item_id"], StructField("term", LongType())])
    terms = written(items.select("item_id", "text").where("item_id is not null").mapInArrow(_item_terms, schema).distinct(), "item_terms")
    passes = 1 + terms.count() // PASS_TERMS
    found = reduce(DataFrame.union, [
        _search_pass(index, terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), k) for i in range(passes)
    ])
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return hashing.word_hashes(*hashing.byte_view(batch.column("text")), hashing.MARKS)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in hashing.text_slices(batches):
        ends = hashing.word_ranges(*hashing.byte_view(batch.column("text")), hashing.MARKS)[2]
        yield pa.RecordBatch.from_pydict({"documents": [int(np.count_nonzero(np.diff(ends)))], "words": [int(ends[-1])]})


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in hashing.text_slices(batches):
        words, ends = _terms(batch)
        row = pa.array(np.repeat(np.arange(batch.num_rows), np.diff(ends)))
        yield pa.RecordBatch.from_arrays([batch.column("item_id").take(row), pa.array(words.view(np.int64))], names=["item_id", "term"])


def _quadtree(row: np.ndarray, column: np.ndarray, weights: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """How often the grid is halved down to single points; for its cells, from the whole grid downwards and
    each level in the order of its parents' quarters, a bit per quarter with points and the greatest weight,
    in steps; and the weights of the points, in the same order."""
    side = max(int(max(row.max(), column.max())).bit_length(), 1)
    code = np.zeros(len(row), dtype=np.int64)
    for bit in range(side):
        code |= ((row >> bit & 1) << (2 * bit + 1)) | ((column >> bit & 1) << (2 * bit))
    order = np.argsort(code)
    code, weights = code[order], weights[order].astype(np.int32)
    greatest, quarters, bounds = -(-weights // BOUND_STEP), [], []
    for _ in range(side):
        first = np.flatnonzero(np.r_[True, code[1:] >> 2 != code[:-1] >> 2])
        quarters.append(np.bitwise_or.reduceat(np.left_shift(1, code & 3), first).astype(np.uint8))
        greatest = np.maximum.reduceat(greatest, first)
        bounds.append(greatest.astype(np.uint8))
        code = code[first] >> 2
    return side, np.concatenate(quarters[::-1]), np.concatenate(bounds[::-1]), weights


def _blocks(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of ``batch``, of which only one is copied at a time."""
    return (batch.slice(row, 1).to_pylist()[0] for row in range(batch.num_rows))


def _search_pass(index: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents that each task finds for each item of ``terms (item_id, term)``."""
    context = index.sparkSession.sparkContext
    pairs = terms.toArrow()  # a bounded number, by the choice of passes
    names = pairs.column("item_id").combine_chunks().dictionary_encode()
    item, term = np.asarray(names.indices).astype(np.int64), np.asarray(pairs.column("term")).view(np.uint64)
    order = np.argsort(item, kind="stable")
    item, term = item[order], term[order]
    wanted = context.broadcast(np.unique(term))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch):
                known, held = np.frombuffer(block["terms"], np.uint64), np.frombuffer(block["held"], np.int32)
                there = np.isin(known, wanted.value, assume_unique=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(known[there].view(np.int64)), pa.array(held[there].astype(np.int64)), pa.array(np.full(there.sum(), block["total"]))],
                    names=["term", "held", "total"],
                )

    counts = index.select("terms", "held", "total").mapInArrow(count, "term long, held long, total long")
    rarity = {r.term: math.floor(1000 * math.log((2 * r.total + 2) / (2 * r.held + 1))) for r in
              counts.groupBy("term").agg(F.sum("held").alias("held"), F.first("total").alias("total")).collect()}
    weight = np.array([rarity.get(t, 0) for t in term.view(np.int64).tolist()], dtype=np.int64)
    shared = context.broadcast((item[weight > 0], term[weight > 0], weight[weight > 0], names.dictionary))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *asked, names = shared.value
        best = BestDocuments(len(names), k)
        for batch in batches:
            for block in _blocks(batch):
                search_block(block, *asked, best)
        yield pa.RecordBatch.from_arrays([names.take(pa.array(best.items)), pa.array(best.documents), pa.array(best.scores)], names=["item_id", "doc_id", "score"])

    schema = StructType([terms.schema["item_id"], StructField("doc_id", LongType()), StructField("score", LongType())])
    return index.mapInArrow(find, schema)


class BestDocuments:
    """The ``k`` best documents of each item so far, and the score that another one has to reach."""

    def __init__(self, items: int, k: int) -> None:
        self.k, self.least = k, np.ones(items, dtype=np.int64)
        self.items, self.scores, self.documents = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, items: np.ndarray, scores: np.ndarray, documents: np.ndarray) -> None:
        items, scores, documents = np.r_[self.items, items], np.r_[self.scores, scores], np.r_[self.documents, documents]
        order = np.lexsort((documents, -scores, items))
        items = items[order]
        place = np.arange(len(items)) - np.searchsorted(items, items)
        order = order[place < self.k]
        self.items, self.scores, self.documents = items[place < self.k], scores[order], documents[order]
        last = place[place < self.k] == self.k - 1
        self.least[self.items[last]] = self.scores[last]


def search_block(block: dict, item: np.ndarray, term: np.ndarray, weight: np.ndarray, best: BestDocuments) -> None:
    """Add the documents of a block that are among the best for an item. ``item, term, weight`` are all
    terms of all items, in order of items."""
    known, documents = np.frombuffer(block["terms"], np.uint64), np.frombuffer(block["documents"], np.int64)
    quarters = np.frombuffer(block["quarters"], np.uint8).astype(np.int64)
    below = QUARTERS[quarters]
    below = 1 + np.cumsum(below) - below  # the first of each cell's quarters, as cells stand in this order
    worth = np.r_[np.frombuffer(block["bounds"], np.uint8).astype(np.int64) * BOUND_STEP, np.frombuffer(block["weights"], np.int32)]
    at = np.minimum(np.searchsorted(known, term), len(known) - 1)
    there = known[at] == term
    item, weight, row = item[there], weight[there], np.frombuffer(block["rows"], np.int32)[at[there]].astype(np.int64)

    # An open range has an item, a number of halvings left, a place among ranges of its size and a bound; and
    # for each of the item's terms with a point in it, the place of the term in the lists above and its cell.
    starts = np.flatnonzero(np.r_[True, item[1:] != item[:-1]]) if len(item) else item
    terms, cells, counts = np.arange(len(item)), np.zeros(len(item), dtype=np.int64), np.diff(np.r_[starts, len(item)])
    ranges = np.array([item[starts], np.full(len(starts), block["side"]), np.zeros(len(starts)), np.full(len(starts), np.iinfo(np.int64).max)], dtype=np.int64)
    while ranges.shape[1]:
        order = np.lexsort((-ranges[3], ranges[0]))
        owners = ranges[0][order]
        chosen = np.zeros(len(order), dtype=bool)
        chosen[order[np.arange(len(order)) - np.searchsorted(owners, owners) < OPENED]] = True
        inside = np.repeat(chosen, counts)
        opened, term_of, cell_of = ranges[:, chosen], terms[inside], cells[inside]
        parent = np.repeat(np.arange(opened.shape[1]), counts[chosen])
        lower = 2 * (row[term_of] >> (opened[1][parent] - 1) & 1)
        parts = [(ranges[:, ~chosen], terms[~inside], cells[~inside], counts[~chosen])]
        for half in (0, 1):
            has = np.flatnonzero(quarters[cell_of] >> (lower + half) & 1)
            if not len(has):
                continue
            cell = below[cell_of[has]] + QUARTERS[quarters[cell_of[has]] & ((1 << (lower[has] + half)) - 1)]
            first = np.flatnonzero(np.r_[True, parent[has][1:] != parent[has][:-1]])
            halves = opened[:, parent[has][first]]
            halves = np.array([halves[0], halves[1] - 1, 2 * halves[2] + half, np.add.reduceat(weight[term_of[has]] * worth[cell], first)])
            parts.append((halves, term_of[has], cell, np.diff(np.r_[first, len(has)])))
        ranges = np.concatenate([p[0] for p in parts], axis=1)
        terms, cells, counts = (np.concatenate([p[i] for p in parts]) for i in (1, 2, 3))
        good = ranges[3] >= best.least[ranges[0]]
        single = good & (ranges[1] == 0)
        if single.any():
            best.add(ranges[0][single], ranges[3][single], documents[ranges[2][single]])
            good = ranges[3] >= best.least[ranges[0]]
        good &= ranges[1] > 0
        inside = np.repeat(good, counts)
        ranges, terms, cells, counts = ranges[:, good], terms[inside], cells[inside], counts[good]
