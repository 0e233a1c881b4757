"""A search index of text lines, written once and asked many times.

The index is a folder with two tables. ``postings`` has a row per word occurrence, ``(word, path,
line_offset, position)``, sorted by word, so a search reads little more than the words that it asks for.
``files`` has the number of words of each path. Words are runs of ASCII letters, lowercased, also in queries.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import ascii_words
from wordloom.plans.expand import top_k_per_group


def write_search_index(lines: DataFrame, folder: str) -> None:
    """Index ``lines (path, line_offset, line)`` in a new folder. A frequent word's rows span several files."""
    words = lines.select("path", "line_offset", F.posexplode(ascii_words("line")).alias("i", "word"))
    postings = words.select(F.lower("word").alias("word"), "path", "line_offset", (F.col("i") + 1).alias("position"))
    order = ["word", "path", "line_offset"]
    postings.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{folder}/postings")
    counted = lines.sparkSession.read.parquet(f"{folder}/postings").groupBy("path").agg(F.count(F.lit(1)).alias("words"))
    counted.write.parquet(f"{folder}/files")


def _asked(spark: SparkSession, texts: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """``(query, word, i, size)`` for each word of each query, and all words."""
    split = {text: [w.lower() for w in re.findall("[a-zA-Z]+", text)] for text in texts}
    rows = [(text, word, i, len(words)) for text, words in split.items() for i, word in enumerate(words)]
    return spark.createDataFrame(rows, "query string, word string, i int, size int"), sorted({row[1] for row in rows})


def find_phrases(spark: SparkSession, folder: str, phrases: Sequence[str]) -> DataFrame:
    """``(phrase, path, line_offset, position)`` wherever a phrase's words follow one another in a line.

    Each occurrence of a word says where the phrase would begin; it does where all its words agree. A phrase
    without words is nowhere.
    """
    asked, words = _asked(spark, phrases)
    postings = spark.read.parquet(f"{folder}/postings").where(F.col("word").isin(words))
    begins = postings.join(F.broadcast(asked), "word").withColumn("position", F.col("position") - F.col("i"))
    # Counts of parts would be as many as the occurrences, so each line's words come together first.
    begins = begins.select("query", "size", "path", "line_offset", "position").repartition("path", "line_offset")
    agree = begins.groupBy("query", "size", "path", "line_offset", "position").agg(F.count(F.lit(1)).alias("n"))
    return agree.where("n = size").select(F.col("query").alias("phrase"), "path", "line_offset", "position")


def rank_files(spark: SparkSession, folder: str, queries: Sequence[str], k: int = 10) -> DataFrame:
    """``(query, position, path, score)``: the ``k`` files that match each query best.

    A query is a set of words. A word counts for more the fewer files have it, the more often the file has
    it and the shorter the file is (BM25 with the usual constants 1.2 and 0.75). Equal scores are in order of path.
    """
    asked, words = _asked(spark, queries)
    files = spark.read.parquet(f"{folder}/files")
    total, average = files.agg(F.count(F.lit(1)), F.avg("words")).first()
    postings = spark.read.parquet(f"{folder}/postings").where(F.col("word").isin(words))
    held = postings.groupBy("word", "path").agg(F.count(F.lit(1)).alias("tf"))
    spread = held.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + (total - F.col("df") + 0.5) / (F.col("df") + 0.5))
    part = rarity * 2.2 * F.col("tf") / (F.col("tf") + 1.2 * (0.25 + 0.75 * F.col("words") / F.lit(average)))
    # One row for each word asked for, so both small tables may be broadcast.
    asked = asked.select("query", "word").distinct().join(spread, "word")
    hits = held.join(F.broadcast(asked), "word").join(files, "path").groupBy("query", "path").agg(F.round(F.sum(part), 6).alias("score"))
    ranked = top_k_per_group(hits, ["query"], [F.desc("score"), F.asc("path")], k)
    return ranked.select("query", F.col("rank").cast("int").alias("position"), "path", "score")
