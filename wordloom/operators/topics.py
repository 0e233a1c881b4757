"""Themes of a corpus, learned from the words that occur together in files."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import STOP_WORDS, ascii_words
from wordloom.operators.topic_inference import expected_logs, file_topics, fitted_prior

SHARE_SCHEMA = "path string, topic int, words string, share double"


def corpus_topics(lines: DataFrame, write: Callable[[DataFrame, str], DataFrame], topics: int = 10,
                  passes: int = 12, vocabulary_size: int = 20_000) -> DataFrame:
    """``(path, topic, words, share)``: each file's share of each topic, and the ten words that mark the topic.

    Topics are made of the ``vocabulary_size`` words that most files have, apart from stop words, words of
    one or two letters and words that only one file or more than half of all files have. A word that a file
    repeats often counts by the logarithm of its number, so that a huge file weighs little more than a long
    one, and is one short row. Files without any of these words have no rows. ``write(df, name)`` writes an
    intermediate table and reads it back.
    """
    spark = lines.sparkSession
    lowered = F.filter(F.transform(ascii_words("line"), F.lower), lambda w: (F.length(w) > 2) & ~w.isin(*STOP_WORDS))
    counts = write(lines.select("path", F.explode(lowered).alias("word")).groupBy("path", "word").agg(F.count(F.lit(1)).alias("n")), "file_words")
    files = counts.select("path").distinct().count()
    common = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")).where((F.col("files") > 1) & (F.col("files") <= files / 2))
    # At most vocabulary_size words come to the driver, as the model holds a number for each of them anyway.
    vocabulary = [row.word for row in common.orderBy(F.desc("files"), "word").limit(vocabulary_size).collect()]
    if not vocabulary:
        return spark.createDataFrame([], SHARE_SCHEMA)

    known = spark.createDataFrame(list(enumerate(vocabulary)), "id int, word string")
    weight = (F.floor(F.log2("n")) + 1).cast("double")
    texts = counts.join(F.broadcast(known), "word").groupBy("path").agg(F.collect_list(F.struct("id", weight.alias("weight"))).alias("words"))
    texts = write(texts.select("path", F.col("words.id").alias("ids"), F.col("words.weight").alias("weights")), "file_vectors")
    model, prior = fit_topics(texts, len(vocabulary), topics, passes)

    best = np.argsort(-model / model.sum(axis=0), axis=0, kind="stable")[:10]
    marks = [(topic, " ".join(vocabulary[i] for i in best[:, topic])) for topic in range(topics)]
    names = spark.createDataFrame(marks, "topic int, words string")
    shares = texts.mapInArrow(_shares(model, prior), "path string, shares array<double>").select("path", F.posexplode("shares").alias("topic", "share"))
    return shares.join(F.broadcast(names), "topic").select("path", "topic", "words", "share")


def fit_topics(texts: DataFrame, words: int, topics: int, passes: int) -> tuple[np.ndarray, np.ndarray]:
    """A topic model (latent Dirichlet allocation) of ``texts (path, ids, weights)``: the weight of each word in
    each topic, and the weight of each topic that a file starts with.

    Each pass finds the topics of every file and moves the model towards the words that they hold. The tasks
    add up their files, and Spark the tasks, so the driver gets one row per word.
    """
    model = np.random.default_rng(1).gamma(100, 0.01, (words, topics))
    prior = np.full(topics, 1 / topics)
    columns = [f"topic_{i}" for i in range(topics)]
    for done in range(passes):
        sums = texts.mapInArrow(_word_sums(model, prior, columns), ", ".join(["id int", *(f"{c} double" for c in columns)]))
        sums = sums.groupBy("id").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
        found = np.zeros((words + 2, topics))
        found[sums["id"].to_numpy()] = np.column_stack([sums[c].to_numpy() for c in columns])
        # The first passes count for much, as each one has seen all files.
        rate = (done + 2) ** -0.51
        model = (1 - rate) * model + rate * (found[:words] + 1 / topics)
        prior = fitted_prior(prior, found[words] / found[words + 1], rate)
    return model, prior


def _word_sums(model: np.ndarray, prior: np.ndarray, columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per word and topic, how often a task's files use the word for the topic. Two more ids follow the words':
    the sum of the files' expected logarithms of each topic's share, and the number of files."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances = np.exp(expected_logs(model, axis=0))
        words, topics = model.shape
        total = np.zeros((words + 2, topics))
        for batch in batches:
            found = file_topics(batch["ids"], batch["weights"], chances, prior, total[:words])
            total[words] += expected_logs(found, axis=1).sum(axis=0)
            total[words + 1] += len(found)
        total[:words] *= chances
        ids = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), *(pa.array(sums) for sums in total[ids].T.copy())], ["id", *columns])

    return add_up


def _shares(model: np.ndarray, prior: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances = np.exp(expected_logs(model, axis=0))
        for batch in batches:
            found = file_topics(batch["ids"], batch["weights"], chances, prior)
            found /= found.sum(axis=1, keepdims=True)
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays([batch["path"], pa.ListArray.from_arrays(ends, found.ravel())], ["path", "shares"])

    return shares
