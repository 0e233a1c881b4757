"""Planted topics are found again, and every file's shares add up."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from conftest import tables_dir
from wordloom.jobs import corpus
from wordloom.operators import topic_inference
from wordloom.operators.topics import corpus_topics

# Made up for the test: three themes of words and files that are about one of them, mostly.
THEMES = {
    "sea": "boat harbour sail anchor tide wave captain island net fish".split(),
    "kitchen": "oven flour butter recipe spoon sugar bake dough salt pan".split(),
    "money": "bank loan interest credit account market stock price fund tax".split(),
}


def test_planted_topics(spark):
    draw, rows, names = random.Random(3), [], sorted(THEMES)
    for i in range(90):
        own = names[i % 3]
        for at in range(6):
            words = [draw.choice(THEMES[own if draw.random() < 0.9 else draw.choice(names)]) for _ in range(8)]
            rows.append((f"/{own}/{i}", at, " ".join(words) + " the"))
    rows += [("/empty", 0, ""), ("/other", 0, "unheard"), ("/sea/2", 99, "boat " * 5000)]
    found = corpus_topics(spark.createDataFrame(rows, "path string, line_offset long, line string"), lambda df, name: df, topics=3)
    main = defaultdict(set)
    shares = defaultdict(float)
    for row in found.collect():
        shares[row.path] += row.share
        if row.share > 0.5:
            main[row.path.split("/")[1]].add((row.topic, row.words))
    assert len(shares) == 90 and all(abs(total - 1) < 1e-6 for total in shares.values())
    assert {theme: set(words.split()) for theme, [(_, words)] in main.items()} == {theme: set(words) for theme, words in THEMES.items()}


def test_topics_of_a_corpus(spark):
    rows = corpus.corpus_topics(spark, tables_dir("sf0.001")).collect()
    assert {row.topic for row in rows} == set(range(10))


def test_no_topics_without_shared_words(spark):
    lines = spark.createDataFrame([("/a", 0, "one word"), ("/b", 0, "another")], "path string, line_offset long, line string")
    assert corpus_topics(lines, lambda df, name: df).count() == 0


def test_files_settle_soon_under_topics_that_are_alike(monkeypatch):
    draw = np.random.default_rng(2)
    model, prior, files = draw.gamma(100, 0.01, (2000, 10)), np.full(10, 0.1), 20
    chances = np.exp(topic_inference.expected_logs(model, axis=0))
    ids = [draw.choice(2000, 300, replace=False).tolist() for _ in range(files)]
    step, rounds = topic_inference._step, []
    monkeypatch.setattr(topic_inference, "_step", lambda *args: rounds.append(1) or step(*args))
    found = topic_inference.file_topics(pa.array(ids), pa.array([[1.0] * 300] * files), chances, prior)
    b, n = chances[np.array(ids)], np.ones((files, 300))
    plain, needed = np.full((files, 10), 30.1), 0
    while needed == 0 or np.abs(following - plain).mean(axis=1).max() >= topic_inference.SETTLED:
        plain, needed = following if needed else plain, needed + 1
        following = step(plain, n, b, prior)
    assert len(rounds) < needed
    assert np.abs(step(found, n, b, prior) - found).mean(axis=1).max() < topic_inference.SETTLED
    assert np.allclose(found.sum(axis=1), 301)
