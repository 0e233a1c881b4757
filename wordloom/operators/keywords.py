"""Keywords: words that stand next to other important words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import STOP_WORDS, ascii_words

#: Share of a word's rank that its neighbours pass on to it.
DAMPING = 0.85


def word_links(lines: DataFrame) -> DataFrame:
    """``(word, other, n)``: how often two different lowercased words follow each other in a line, in either
    order, once the stop words are dropped. Each pair has one row, with the lesser word first."""
    kept = F.filter(F.transform(ascii_words("line"), F.lower), lambda w: ~w.isin(*STOP_WORDS))
    neighbours = F.expr("transform(slice(w, 2, size(w)), (x, i) -> struct(least(x, w[i]) as word, greatest(x, w[i]) as other))")
    pairs = lines.select(kept.alias("w")).select(F.inline(neighbours)).where("word <> other")
    return pairs.groupBy("word", "other").agg(F.count(F.lit(1)).alias("n"))


def keyword_rank(links: DataFrame, write: Callable[[DataFrame, str], DataFrame], error: float = 0.005) -> DataFrame:
    """``(word, rank)`` for every word of ``links``; ranks add up to 1.

    A word's rank is an equal share of 0.15, and 0.85 of what its neighbours pass on, each in proportion to
    its links. ``write(df, name)`` writes an intermediate table and reads it back. No rank is further than
    ``error`` of itself from the exact solution: the greatest change that one more round would make bounds
    the distance, as each round shrinks it by 0.85 at least.

    Ranks per link are computed instead of ranks. Links are symmetric, so each round can step beyond its result by
    Chebyshev's rule, which takes about a quarter of the rounds.
    """
    both = links.select(F.explode(F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other")))).alias("p"), "n")
    both = write(both.select("p.word", F.xxhash64("p.word").alias("id"), F.xxhash64("p.other").alias("other"), "n"), "links")
    words = write(both.groupBy("id", "word").agg(F.sum("n").alias("all")), "words")
    size, total = words.agg(F.count("*"), F.sum("all")).first()
    if not size:
        return words.select("word", F.lit(0.0).alias("rank"))
    weights = both.join(words.select("id", "all"), "id").select("id", "other", (DAMPING * F.col("n") / F.col("all")).alias("weight"))
    # Every round adds up the links of each word, which is quick if they lie together.
    weights = write(weights.repartition("id").sortWithinPartitions("id"), "weights")
    given = (1 - DAMPING) / size / F.col("all")
    state = words.select("id", "all", F.lit(1.0 / total).alias("value"), F.lit(1.0 / total).alias("before"))
    step = 1.0
    while True:
        passed = weights.join(state.select(F.col("id").alias("other"), "value"), "other").groupBy("id").agg(F.sum(F.col("weight") * F.col("value")).alias("passed"))
        state = write(state.join(passed, "id").withColumn("change", F.col("passed") + given - F.col("value")).drop("passed"), "ranks")
        change, least = state.agg(F.max(F.abs("change")), F.min("value")).first()
        if change / (1 - DAMPING) <= error * least:
            break
        following = step * (F.col("value") + F.col("change") - F.col("before")) + F.col("before")
        state = state.select("id", "all", following.alias("value"), F.col("value").alias("before"))
        step = 1 / (1 - DAMPING**2 * (0.5 if step == 1 else step / 4))
    return state.join(words.select("id", "word"), "id").select("word", (F.col("value") * F.col("all")).alias("rank"))
