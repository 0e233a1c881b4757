"""Removal of passages that repeat across documents, by sliding spans of sentences.

Every run of SPAN consecutive sentences of a document is hashed, and equal hashes meet in one global
aggregation. The first place of each repeated run keeps its words; every other place loses all words
that the run covers. Runs overlap, so a passage goes from its first repeated sentence to its last
however long it is, and a common sentence among others stays.

Not every repeated passage consists of whole sentences, and some texts have no full stops. So sentences
are cut into pieces where their own words say so, and LONG_RUN words in whole pieces are a run too. Any
4 * LONGEST_PIECE + LONG_RUN - 3 consecutive words that two places share hold a whole run of both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm import hashing
from wordloom.llm.scratch import written

SPAN = 3
#: So many words are a run, however few sentences they belong to.
LONG_RUN = 24
#: A piece has at most so many words.
LONGEST_PIECE = 7

SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?"])


def without_repeated_sentences(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """``(doc_id, n_sentences, n_removed, text)`` for every row of ``docs (doc_id, text)``.

    A sentence ends at ``.``, ``!`` or ``?`` before white space, at a line end and at the text's end;
    ``n_removed`` of them lost words. Runs are equal if their words are, whatever white space or case of
    A-Z they have. The first place is the one with the smallest ``doc_id`` (null first) and, in a
    document, the earliest. Rows equal in ``doc_id`` and text count as one document. A null text has no
    sentences and stays null.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.text_slices(batches):
            data, offsets = hashing.byte_view(batch.column("text"))
            words, rows = hashing.word_hashes(data, offsets)
            _, marks, lines = _sentence_ends(data, offsets)
            # Lines may be wrapped anew in a copy, so the text is also cut without regard to them.
            at, upto = np.concatenate([_runs(words, rows, ends, span) for ends in (marks, marks | lines)], axis=1)
            at, upto = np.divmod(np.unique(at * (len(words) + 1) + upto), len(words) + 1)
            sums = np.r_[np.uint64(0), np.cumsum(words * hashing.powers("up", len(words)))]
            keys = hashing.range_hashes(sums, at, upto)
            row_of = np.searchsorted(rows, at, side="right") - 1
            row = pa.array(row_of)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), batch.column("doc_id").take(row), batch.column("version").take(row),
                 pa.array((at - rows[row_of]).astype(np.int32)), pa.array((upto - rows[row_of]).astype(np.int32))],
                names=["run", "doc_id", "version", "at", "upto"],
            )

    found = docs.where("text is not null").mapInArrow(runs, "run long, doc_id long, version long, at int, upto int")
    place = F.struct("doc_id", "version", "at")
    repeated = written(
        found.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last").select(
            "run", F.col("first.doc_id").alias("first_id"), F.col("first.version").alias("first_version"), F.col("first.at").alias("first_at")
        ),
        "repeated_runs",
    )
    same = F.expr("doc_id <=> first_id and version = first_version and at = first_at")
    covered = found.join(repeated, "run").where(~same)
    removed = covered.groupBy(F.col("doc_id").alias("id"), F.col("version").alias("of")).agg(F.collect_set(F.struct("at", "upto")).alias("runs"))
    removed = removed.select("id", "of", F.col("runs.at").alias("starts"), F.col("runs.upto").alias("ends"))
    marked = docs.join(removed, F.expr("doc_id <=> id and version = of"), "left").select("doc_id", "text", "starts", "ends")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.text_slices(batches):
            data, offsets = hashing.byte_view(batch.column("text"))
            starts, marks, lines = _sentence_ends(data, offsets)
            rows, sentence = np.searchsorted(starts, offsets), np.r_[0, np.cumsum(marks | lines)]
            texts, counts, gone = batch.column("text").to_pylist(), np.diff(sentence[rows]), np.zeros(batch.num_rows, dtype=np.int64)
            for row, (begins, ends) in enumerate(zip(batch.column("starts"), batch.column("ends"))):
                if not begins.is_valid:
                    continue
                n = rows[row + 1] - rows[row]
                depth = np.bincount(begins.values, minlength=n + 1) - np.bincount(ends.values, minlength=n + 1)
                drop = np.cumsum(depth)[:n] > 0
                # A word goes with the white space behind it.
                first = np.flatnonzero(np.diff(drop, prepend=False))
                edges = [offsets[row], *np.r_[starts[rows[row] : rows[row + 1]], offsets[row + 1]][first], offsets[row + 1]]
                texts[row] = b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode()
                gone[row] = len(np.unique(sentence[rows[row] : rows[row + 1]][drop]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(gone), pa.array(texts, pa.string())],
                names=["doc_id", "n_sentences", "n_removed", "text"],
            )

    return marked.mapInArrow(cut, "doc_id long, n_sentences long, n_removed long, text string")


def _sentence_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first byte of each word, whether it ends a sentence by its mark or as a text's last word, and
    whether it ends a line."""
    starts, ends, rows = hashing.word_ranges(data, offsets)
    marks, lines = SENTENCE_ENDS[data[ends - 1]], np.zeros(len(starts), dtype=bool)
    marks[rows[1:][np.diff(rows) > 0] - 1] = True
    breaks = np.r_[0, np.cumsum(data == 10)]
    lines[:-1] = breaks[starts[1:]] != breaks[ends[:-1]]
    return starts, marks, lines


def _pieces(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The end of each piece: every sentence end, and the word with the least hash among any LONGEST_PIECE
    words without one. Equal words are thereby cut alike, wherever they stand."""
    keys, last = np.where(ends, np.uint64(0), words | np.uint64(1)), ends.copy()
    n = max(len(words) - LONGEST_PIECE + 1, 0)
    least, at = keys[:n].copy(), np.arange(n)
    for i in range(1, LONGEST_PIECE):
        other = keys[i : i + n]
        at = np.where(other <= least, np.arange(i, i + n), at)
        least = np.minimum(least, other)
    last[at] = True  # a window over two texts has the end of the first, or begins with the second
    return np.flatnonzero(last) + 1


def _runs(words: np.ndarray, rows: np.ndarray, ends: np.ndarray, span: int) -> np.ndarray:
    """The first word of each run and the one behind it: the shortest run from every piece on, and the
    shortest up to every sentence end, so that a repeated passage is covered to both its ends."""
    upto = _pieces(words, ends)
    begins = np.r_[0, upto[:-1]]
    sentences = np.r_[0, np.flatnonzero(ends) + 1]
    far = np.full(span, 2 * len(words) + LONG_RUN)

    whole = np.r_[sentences, far][np.searchsorted(sentences, begins) + span]
    end = np.searchsorted(upto, np.minimum(begins + LONG_RUN, whole))
    there = end < len(upto)
    onward = np.stack([begins[there], upto[end[there]]])

    stop = sentences[1:]
    whole = np.r_[np.full(span, -1), sentences][1 : len(sentences)]
    begin = np.searchsorted(begins, np.maximum(stop - LONG_RUN, whole), side="right") - 1
    there = begin >= 0
    back = np.stack([begins[begin[there]], stop[there]])

    found = np.concatenate([onward, back], axis=1)
    first, last = np.searchsorted(rows, [found[0], found[1] - 1], side="right")
    return found[:, first == last]  # within one text
