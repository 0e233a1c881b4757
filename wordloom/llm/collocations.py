"""Phrases whose words stand together more often than apart, from truncated suffix trees.

Every place in a text starts a suffix, cut off after the longest phrase of interest. A first pass counts
the words, which are the shortest prefixes of these suffixes. Suffixes are then partitioned vertically: all
with the same prefix go to the same group, there are as many groups as a memory budget asks for, and a
prefix too frequent for its share of a group grows by a second word. Each group builds its part of the
suffix tree on its own by sorting, and a phrase's count is the sum of the leaves below its node.

Words are runs of characters other than space and tab, with A-Z lowercased. They are known by 64-bit hashes
that include the language, and their texts come back at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm import hashing
from wordloom.llm.scratch import written

#: Characters that end a phrase.
ENDS = ".,;:!?\n\v\f\r"
NO_LANGUAGE = "und"
#: Suffixes that one group holds on average; each takes about 100 bytes while they are sorted.
GROUP_SUFFIXES = 2_000_000

BREAKS = np.zeros(256, dtype=bool)
BREAKS[[ord(c) for c in f"{ENDS} \t"]] = True
PHRASE_ENDS = np.zeros(256, dtype=bool)
PHRASE_ENDS[[ord(c) for c in ENDS]] = True


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` phrases of two and three words for each language of ``docs (text, lang)``.

    Returned are ``(lang, rank, phrase, a, l, r, n, score)``: ``a`` occurrences of the phrase, which are at
    least ``least``, ``l`` and ``r`` of its parts before and after a cut, and ``n`` words of the language.
    The score is ``a * a / (l * r)`` in millionths, rounded down, at the cut where it is lowest. A phrase is
    left out if half of its occurrences or more lie in the same longer one. Equal scores are ranked by ``a``,
    then by text.

    A null text is empty and a null language is ``und``. Phrases do not cross punctuation, line ends or texts.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang")).where("text is not null")
    counted = texts.mapInArrow(_words, "key long, lang string, word string, n long").groupBy("key", "lang", "word")
    words = written(counted.agg(F.sum("n").alias("n")), "words")
    nodes = written(_phrases(texts, words, least, group_suffixes), "phrases")
    pairs, triples = nodes.where("w3 = 0"), nodes.where("w3 <> 0")

    def word(i: int) -> DataFrame:
        known = words.where(F.col("n") >= least)
        return known.select(F.col("key").alias(f"w{i}"), F.col("word").alias(f"text{i}"), F.col("n").alias(f"n{i}"), *["lang"][: i == 1])

    longer = triples.groupBy(F.col("w2").alias("w1"), F.col("w3").alias("w2")).agg(F.max("a").alias("preceded"))
    pairs = pairs.join(longer, ["w1", "w2"], "left").where("100 * greatest(followed, coalesce(preceded, 0)) < 50 * a")
    pairs = pairs.join(word(2), "w2").join(word(1), "w1").select(
        "lang", F.concat_ws(" ", "text1", "text2").alias("phrase"), "a", F.col("n1").alias("l"), F.col("n2").alias("r")
    )
    ending = nodes.where("w3 = 0").select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("rest"))
    triples = triples.join(ending, ["w2", "w3"]).join(word(3), "w3").join(word(2), "w2").join(word(1), "w1")
    earlier = _score("n1", "rest") <= _score("before", "n3")
    triples = triples.select(
        "lang", F.concat_ws(" ", "text1", "text2", "text3").alias("phrase"), "a",
        F.when(earlier, F.col("n1")).otherwise(F.col("before")).alias("l"),
        F.when(earlier, F.col("rest")).otherwise(F.col("n3")).alias("r"),
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = pairs.union(triples).withColumn("score", _score("l", "r")).withColumn("rank", F.row_number().over(best).cast("long"))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.where(F.col("rank") <= top).join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _phrases(texts: DataFrame, words: DataFrame, least: int, group_suffixes: int) -> DataFrame:
    """``(w1, w2, w3, a, before, followed)`` of every phrase with ``least`` occurrences; ``w3`` is 0 for two
    words. ``before`` counts the first two of three words, ``followed`` the most frequent such phrase that
    two words begin."""
    spark = texts.sparkSession
    total = words.agg(F.sum("n")).first()[0] or 0
    groups = max(1 + total // group_suffixes, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    # A prefix over an eighth of a group is longer; there are fewer of these than eight for each group.
    long = words.where(F.col("n") > max(total // groups, 1) / 8).select("key").toArrow()
    extended = spark.sparkContext.broadcast(np.sort(np.asarray(long.column("key")).view(np.uint64)))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.text_slices(batches):
            keys, starts, ends, data, rows = _keys(batch)
            phrase = np.cumsum(np.r_[0, PHRASE_ENDS[data]])[starts] + np.repeat(np.arange(len(rows) - 1), np.diff(rows))
            second, third = np.zeros_like(keys), np.zeros_like(keys)
            second[:-1] = np.where(phrase[1:] == phrase[:-1], keys[1:], 0)
            third[:-2] = np.where(phrase[2:] == phrase[:-2], keys[2:], 0)
            found = np.array([keys, second, third, np.ones_like(keys)])[:, second != 0]
            if not found.shape[1]:
                continue
            found = _summed(found)
            prefix = np.where(np.isin(found[0], extended.value), found[0] * hashing.BASE + found[1], found[0])
            group = (hashing.mix(prefix) % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            found, group = found[:, order], group[order]
            first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            parts = [found[:, a:b].tobytes() for a, b in zip(first.tolist(), [*first[1:].tolist(), len(group)])]
            yield pa.RecordBatch.from_arrays([pa.array(group[first]), pa.array(parts, pa.binary())], names=["part", "suffixes"])

    def subtree(group: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_buffer(), np.uint64).reshape(4, -1) for x in group.column("suffixes")]
        w1, w2, w3, leaves = _summed(np.concatenate(parts, axis=1))
        leaves = leaves.astype(np.int64)
        first = np.flatnonzero(np.r_[True, (w1[1:] != w1[:-1]) | (w2[1:] != w2[:-1])])
        below = np.add.reduceat(leaves, first)
        two, three = below >= least, (leaves >= least) & (w3 != 0)
        followed = np.maximum.reduceat(np.where(three, leaves, 0), first)
        before = np.repeat(below, np.diff(np.r_[first, len(leaves)]))
        none = np.zeros(len(leaves), dtype=np.int64)
        columns = [
            np.r_[w1[first][two], w1[three]].view(np.int64), np.r_[w2[first][two], w2[three]].view(np.int64),
            np.r_[none[: two.sum()], w3[three].view(np.int64)], np.r_[below[two], leaves[three]],
            np.r_[none[: two.sum()], before[three]], np.r_[followed[two], none[: three.sum()]],
        ]
        return pa.Table.from_arrays([pa.array(c) for c in columns], names=["w1", "w2", "w3", "a", "before", "followed"])

    schema = "w1 long, w2 long, w3 long, a long, before long, followed long"
    return texts.mapInArrow(suffixes, "part long, suffixes binary").groupBy("part").applyInArrow(subtree, schema)


def _keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The key of every word of a batch, where it starts and ends in the lowercased bytes of all texts, these
    bytes, and the place of each text's first word."""
    data, offsets = hashing.byte_view(batch.column("text"))
    data = hashing.LOWER[data]
    starts, ends, rows = hashing.word_ranges(data, offsets, BREAKS)
    names = batch.column("lang").dictionary_encode()
    known = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in names.dictionary.to_pylist()]
    language = np.array(known, dtype=np.uint64)[np.asarray(names.indices)]
    keys = hashing.range_hashes(hashing.prefix_sums(data), starts, ends)
    return hashing.mix(keys + np.repeat(language, np.diff(rows))), starts, ends, data, rows


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language has each word, slice by slice."""
    for batch in hashing.text_slices(batches):
        keys, starts, ends, data, rows = _keys(batch)
        distinct, first, counts = np.unique(keys, return_index=True, return_counts=True)
        # Words and the gaps between them, as one array over the same bytes.
        edges = np.append(np.c_[starts, ends].ravel(), len(data)).astype(np.int64)
        parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
        text = np.searchsorted(rows, first, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(distinct.view(np.int64)), batch.column("lang").take(pa.array(text)), parts.take(pa.array(2 * first)).cast(pa.large_string()).cast(pa.string()), pa.array(counts)],
            names=["key", "lang", "word", "n"],
        )


def _summed(suffixes: np.ndarray) -> np.ndarray:
    """Columns of three words and a count, sorted by the words, each combination once with its total."""
    suffixes = suffixes[:, np.lexsort(suffixes[2::-1])]
    first = np.flatnonzero(np.r_[True, (suffixes[:3, 1:] != suffixes[:3, :-1]).any(axis=0)])
    totals = np.add.reduceat(suffixes[3], first)
    suffixes = suffixes[:, first]
    suffixes[3] = totals
    return suffixes


def _score(left: str, right: str) -> Column:
    """``1000000 * a * a / (left * right)``, rounded down. Decimals hold the products exactly."""
    return F.expr(f"(cast(a as decimal(16, 0)) * cast(a as decimal(16, 0)) * 1000000) div (cast({left} as decimal(16, 0)) * cast({right} as decimal(16, 0)))")
