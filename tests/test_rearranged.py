"""Shortest edits between file versions against a table of all prefixes."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from conftest import tables_dir
from wordloom.jobs import corpus
from wordloom.operators.rearranged import common_runs


def _longest(a, b) -> int:
    above = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(above[j] + 1 if x == y else max(row[j], above[j + 1]))
        above = row
    return above[-1]


def test_common_runs_are_longest():
    draw = random.Random(5)
    for _ in range(1500):
        letters = draw.choice([1, 2, 4, 30])
        a = [draw.randrange(letters) for _ in range(draw.randrange(40))]
        b = [draw.randrange(letters) for _ in range(draw.randrange(40))]
        if draw.random() < 0.5:
            b = a[:]
            for _ in range(draw.randrange(5)):
                b.insert(draw.randrange(len(b) + 1), b.pop(draw.randrange(len(b))) if b else 0)
        pairs = sorted((i + k, j + k) for i, j, n in common_runs(np.array(a, int), np.array(b, int)) for k in range(n))
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
        assert len(pairs) == _longest(a, b), (a, b)


def test_a_few_edits_in_long_files():
    a = np.arange(2_000_000) % 1_999_993
    b = np.concatenate([a[5:700_000], a[:5], a[700_000:1_500_000], [7], a[1_500_003:]])
    assert sum(n for _, _, n in common_runs(a, b)) == len(a) - 8


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_edits_turn_each_version_into_the_next(spark, scratch_dir, scale):
    folder = tables_dir(scale)
    versions = defaultdict(dict)
    for r in corpus.corpus(spark, folder).collect():
        versions[r.path, r.loaded_at][r.line_offset] = r.line
    corpus.write_version_edits(spark, folder, scratch_dir)
    edits = defaultdict(dict)
    for r in spark.read.parquet(f"{scratch_dir}/edits").collect():
        edits[r.path, r.loaded_at][r.inserted, r.line_offset] = r.line
    expected = []
    order = sorted(versions)
    for before, key in zip(order, order[1:]):
        if before[0] != key[0]:
            continue
        old, new = ([text for _, text in sorted(versions[v].items())] for v in (before, key))
        left = [text for at, text in sorted(versions[before].items()) if (False, at) not in edits[key]]
        assert left == [text for at, text in sorted(versions[key].items()) if (True, at) not in edits[key]]
        assert all(versions[key if inserted else before][at] == text for (inserted, at), text in edits[key].items())
        kept, common = _longest(old, new), (Counter(old) & Counter(new)).total()
        expected.append((*key, kept, common - kept, len(new) - common, len(old) - common))
    assert sorted(map(tuple, corpus.moved_lines(spark, folder).collect())) == expected
