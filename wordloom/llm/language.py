"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each slot of one filter holds a bit per language, so a lookup returns all languages whose frequent
n-grams contain the asked one: the bitwise ``and`` of the n-gram's slots. Per text, the hits of each
language are counted, and the hits that the filter would give by chance are taken off. The language
with the highest share of the text's n-grams wins.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm import hashing

NGRAM = 3
#: The most frequent n-grams of each language that the filter holds.
NGRAMS_PER_LANGUAGE = 2_000
FILTER_BITS = 20
#: At most about this many labelled texts are learned from, chosen by a hash of the text.
SAMPLE_TEXTS = 50_000
UNDETERMINED = "und"

_letters: list[np.ndarray] = []


@dataclass
class LanguageFilter:
    """``slots`` has a row for each hash value and a 64-bit word for each 64 languages."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray


def language_filter(labelled: DataFrame) -> LanguageFilter:
    """Build the filter from ``labelled (text, lang)``; rows with a null in either are left out."""
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    share = SAMPLE_TEXTS / max(rows.count(), 1)
    sample = rows.where(F.xxhash64("text") < int((2 * share - 1) * (1 << 63))) if share < 1 else rows

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.text_slices(batches, limit=1 << 23):
            grams, ends = _ngrams(batch.column("text").to_pylist())
            lang = batch.column("lang").dictionary_encode()
            langs = np.repeat(lang.indices.to_numpy(), np.diff(ends))
            for i, name in enumerate(lang.dictionary.to_pylist()):
                found, counts = np.unique(grams[langs == i], return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([name] * len(found), pa.string()), "gram": found.view(np.int64), "n": counts}
                )

    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= NGRAMS_PER_LANGUAGE).select("lang", "gram").toPandas()

    languages = sorted(top["lang"].unique())
    slots = np.zeros((1 << FILTER_BITS, max(1, -(-len(languages) // 64))), dtype=np.uint64)
    filled = []
    for i, name in enumerate(languages):
        grams = top["gram"][top["lang"] == name].to_numpy().astype(np.int64).view(np.uint64)
        for places in _places(grams):
            slots[places, i // 64] |= np.uint64(1 << i % 64)
        filled.append(float(((slots[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean()))
    return LanguageFilter(languages, slots, np.array(filled) ** 2)


def identify_language(docs: DataFrame, known: LanguageFilter) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs (doc_id, text)``.

    ``score`` is the share of the text's n-grams that the language has, from 0 to 1. A text that is
    null or has no letter is ``und`` with score 0; ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = shared.value
        names = np.array([*k.languages, UNDETERMINED], dtype=object)
        for batch in hashing.text_slices(batches):
            grams, ends = _ngrams(batch.column("text").to_pylist())
            one, two = _places(grams)
            hits = k.slots[one] & k.slots[two]
            total = np.diff(ends)
            shares = np.zeros((batch.num_rows, len(k.languages) + 1))
            for i, chance in enumerate(k.chance):
                bits = np.r_[0, np.cumsum((hits[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1), dtype=np.int64)]
                found = bits[ends[1:]] - bits[ends[:-1]]
                shares[:, i] = np.clip((found - chance * total) / (np.maximum(total, 1) * (1 - chance)), 0, 1)
            best = np.where(total > 0, shares[:, :-1].argmax(axis=1) if len(k.languages) else -1, -1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(shares[np.arange(len(best)), best])],
                names=["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


def _places(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each n-gram."""
    return (grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64), (grams & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)


def _letter_kinds() -> np.ndarray:
    """For each code point 2 if it is a letter, 1 if it is a mark on one, and 0 for all others."""
    if not _letters:
        _letters.append(np.array(["ML".find(unicodedata.category(chr(c))[0]) + 1 for c in range(0x110000)], dtype=np.uint8))
    return _letters[0]


def _ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of each text and the offsets of each text's first one.

    Texts are lowercased and each run of other characters than letters is one space, with a space at
    either end, so an n-gram also tells where a word begins or ends. A text with marks but no letter has none.
    """
    texts = [f" {text.lower()} " if text else "" for text in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = np.r_[0, np.cumsum([len(text) for text in texts])]
    kinds = _letter_kinds()[codes]
    letter = kinds > 0
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    first = starts[:-1][np.diff(starts) > 0]
    kept[first] = True  # the space before the first word
    row_of = np.repeat(np.arange(len(texts)), np.diff(starts))
    lettered = np.bincount(row_of[kinds == 2], minlength=len(texts)) > 0
    row_of = row_of[kept]
    codes = np.where(letter, codes, 32)[kept].astype(np.uint64)
    if len(codes) < NGRAM:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    n = len(codes) - NGRAM + 1
    grams = np.zeros(n, dtype=np.uint64)
    for i in range(NGRAM):
        grams = grams * np.uint64(1 << 21) + codes[i : i + n]
    middle = codes[1 : 1 + n] != 32  # of three characters, so that none is between two words
    inside = (row_of[:n] == row_of[NGRAM - 1 :]) & middle & lettered[row_of[:n]]
    return hashing.mix(grams[inside]), np.searchsorted(row_of[:n][inside], np.arange(len(texts) + 1))
