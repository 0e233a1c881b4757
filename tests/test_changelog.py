"""The count log sums all batches, across replays and compactions."""

from __future__ import annotations

import os
from collections import Counter

from wordloom.streaming.changelog import CountLog

SCHEMA = "k string, n bigint"


def test_sum_per_key_with_replays_and_compactions(spark, scratch_dir):
    log = CountLog(os.path.join(scratch_dir, "log"), ["k"], SCHEMA, compact_every=3)
    assert log.current(spark).count() == 0
    expected = Counter()
    for batch_id in range(8):
        rows = [(f"k{batch_id % 4}", batch_id * 10), (f"k{(batch_id + 1) % 4}", batch_id * 10 + 1)]
        df = spark.createDataFrame(rows, SCHEMA)
        log.add(df, batch_id)
        if batch_id in (5, 6):
            log.add(df, batch_id)  # a replayed batch replaces its own rows, also one that was compacted
        expected.update(dict(rows))
        assert dict(map(tuple, log.current(spark).collect())) == expected
    assert os.path.isdir(os.path.join(scratch_dir, "log", "compacted", "upto=6"))
