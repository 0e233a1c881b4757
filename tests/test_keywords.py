"""Keyword ranks against a dense solution, and the search index beyond its first questions."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from conftest import tables_dir
from wordloom.functions.text import STOP_WORDS
from wordloom.jobs import corpus
from wordloom.tables.search_index import find_phrases, rank_files, write_search_index


def test_keyword_ranks(spark):
    links = Counter()
    for row in corpus.lines(spark, tables_dir("sf0.001")).collect():
        words = [w for w in re.findall("[a-z]+", re.sub("[A-Z]", lambda c: c[0].lower(), re.sub("[^a-zA-Z]", " ", row.line))) if w not in STOP_WORDS]
        links.update(pair for a, b in zip(words, words[1:]) if a != b for pair in ((a, b), (b, a)))
    place = {word: i for i, word in enumerate(sorted({a for a, _ in links}))}
    matrix = np.zeros((len(place), len(place)))
    for (a, b), n in links.items():
        matrix[place[a], place[b]] = n
    exact = np.linalg.solve(np.eye(len(place)) - 0.85 * matrix / matrix.sum(axis=0), np.full(len(place), 0.15 / len(place)))
    found = dict(corpus.keyword_rank(spark, tables_dir("sf0.001")).collect())
    assert found.keys() == place.keys()
    assert all(abs(found[word] / exact[i] - 1) < 0.01 for word, i in place.items())


def test_no_keywords_without_links(spark):
    from wordloom.operators.keywords import keyword_rank, word_links

    lines = spark.createDataFrame([("word word",), ("the of",), ("",)], "line string")
    assert keyword_rank(word_links(lines), lambda df, name: df).count() == 0


def test_search_index(spark, scratch_dir):
    rows = [("/a", 0, "the The THE cat"), ("/a", 16, "cat's out, of it"), ("/b", 0, "of out of"), ("/b", 9, "..."), ("/c", 0, "")]
    folder = f"{scratch_dir}/index"
    write_search_index(spark.createDataFrame(rows, "path string, line_offset long, line string"), folder)
    found = find_phrases(spark, folder, ["the the", "Out-of", "out of", "", "s out of it", "it the"]).collect()
    assert sorted(map(tuple, found)) == sorted([
        ("the the", "/a", 0, 1), ("the the", "/a", 0, 2), ("Out-of", "/a", 16, 3), ("Out-of", "/b", 0, 2),
        ("out of", "/a", 16, 3), ("out of", "/b", 0, 2), ("s out of it", "/a", 16, 2),
    ])
    hits = rank_files(spark, folder, ["out cat", "nothing", "", "of"], k=1).collect()
    assert sorted((r.query, r.position, r.path) for r in hits) == [("of", 1, "/b"), ("out cat", 1, "/a")]
    assert find_phrases(spark, folder, []).count() == 0


def test_links_of_a_word_lie_together(spark):
    from wordloom.operators.keywords import keyword_rank, word_links

    tables = {}

    def keep(df, name):
        tables[name] = corpus._written(df, name)
        return tables[name]

    lines = spark.createDataFrame([(f"w{'abcdefghij'[i % 10]} x{'abcdefghij'[i // 10]} common",) for i in range(100)], "line string").repartition(5)
    assert keyword_rank(word_links(lines), keep).count() == 21
    ids = [row.id for row in tables["weights"].collect()]
    assert 1 + sum(a != b for a, b in zip(ids, ids[1:])) == len(set(ids)) == 21
