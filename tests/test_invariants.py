"""Laws between jobs, independence from partitioning, plan shapes and accuracy bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import duck_over, tables_dir
from wordloom.jobs import corpus, keyed, logs
from wordloom.operators import frequency, ranking, stats
from wordloom.sources.current import current_lines
from wordloom.tables.search_index import find_phrases, write_search_index

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def folder():
    return tables_dir(SCALE)


def total(df, col="n"):
    return df.agg(F.sum(col)).first()[0] or 0


def test_counts_sum_to_total_words(spark, folder):
    words = corpus.total_word_count(spark, folder).first()[0]
    for job in (corpus.word_count, corpus.first_letter_count, corpus.last_letter_count, corpus.reverse_word_count,
                corpus.even_odd_word_lengths, corpus.alphabetical_word_sort, corpus.total_words_per_file,
                corpus.words_per_line):
        assert total(job(spark, folder)) == words, job.__name__
    assert corpus.anagram_groups(spark, folder).count() == words


def test_vocabulary_laws(spark, folder):
    distinct = corpus.distinct_word_count(spark, folder).first()[0]
    assert corpus.alphabetical_word_sort(spark, folder).count() == distinct
    assert total(corpus.character_count(spark, folder)) == total(corpus.vowel_consonant_count(spark, folder))
    top1 = corpus.top_frequent_words(spark, folder, 1).collect()
    assert corpus.most_frequent_word(spark, folder).collect() == top1
    tokens = total(corpus.case_insensitive_word_count(spark, folder))
    assert total(corpus.word_length_count(spark, folder)) == tokens
    assert corpus.upper_case_lines(spark, folder).count() == corpus.line_count(spark, folder).first()[0]


def test_sentence_histogram_sums_to_sentence_count(spark, folder):
    pieces = total(corpus.sentence_length_histogram(spark, folder), "pieces")
    assert pieces == corpus.sentence_count(spark, folder).first()[0]


def test_keyed_validation_partitions_the_lines(spark, folder):
    current = keyed.current_readings(spark, folder).count()
    parsed = keyed.parse_reading_lines(spark, folder).count()
    rejected = keyed.reading_line_validation(spark, folder).count()
    assert parsed + rejected == current


def test_results_do_not_depend_on_partitioning(spark, folder):
    lines = current_lines(corpus.corpus(spark, folder))
    for op in (frequency.word_count, frequency.bigram_count, stats.sentence_count, ranking.anagram_sets):
        one = sorted(op(lines.coalesce(1)).collect())
        many = sorted(op(lines.repartition(13)).collect())
        assert one == many, op.__name__


def test_upper_case_matches_full_unicode_mapping(spark, folder):
    lines = current_lines(corpus.corpus(spark, tables_dir("odd"))).select("line")
    got = sorted(r[0] for r in stats.upper_case_lines(lines).collect())
    expected = sorted(r[0].upper() for r in lines.collect())
    assert got == expected


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, folder):
    for job in (corpus.word_count, corpus.longest_word_per_line, corpus.bigram_count, keyed.salary_summary_by_dept,
                logs.log_level_count, corpus.tf_idf_per_file):
        text = plan_text(job(spark, folder))
        assert "EvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_line_projection_does_not_shuffle(spark, folder):
    lines = corpus.corpus(spark, folder).select("path", "line_offset", "line")
    assert "Exchange" not in plan_text(stats.upper_case_lines(lines))
    assert "Exchange" not in plan_text(stats.words_per_line(lines))


def test_top_k_keeps_k_rows_per_task(spark, folder):
    df = corpus.top_frequent_words(spark, folder)
    df.collect()
    assert "TakeOrderedAndProject" in plan_text(df)


def test_current_lines_dedupe_by_hash_before_join(spark, folder):
    text = plan_text(corpus.word_count(spark, folder))
    assert "SortAggregate" not in text


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_distinct_counts(spark, scale):
    folder = tables_dir(scale)
    exact = corpus.distinct_word_count(spark, folder).first()[0]
    est = corpus.approx_distinct_word_count(spark, folder).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    per_file_exact = dict(
        duck_over(folder).execute(
            """WITH c AS (SELECT DISTINCT c.path, c.line_offset, c.line FROM corpus_lines c JOIN
               (SELECT path, max(loaded_at) m FROM corpus_lines GROUP BY path) v ON c.path = v.path AND c.loaded_at = v.m)
               SELECT regexp_extract(path, '([^/]*)$', 1), count(DISTINCT lower(w))
               FROM (SELECT path, unnest(regexp_extract_all(line, '[a-zA-Z]+')) AS w FROM c) GROUP BY 1"""
        ).fetchall()
    )
    got = dict(corpus.approx_distinct_words_per_file(spark, folder).collect())
    assert set(got) == set(per_file_exact)
    for f, e in per_file_exact.items():
        assert abs(got[f] - e) <= 0.05 * e, f


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_clients_per_day(spark, scale):
    folder = tables_dir(scale)
    exact = dict(
        duck_over(folder).execute(
            r"""SELECT CAST(logged_at AS DATE), count(DISTINCT ip) FROM (
                SELECT logged_at, unnest(regexp_extract_all(line, '[0-9]{1,3}(?:\.[0-9]{1,3}){3}')) AS ip
                FROM access_log_lines WHERE logged_at IS NOT NULL) GROUP BY 1"""
        ).fetchall()
    )
    got = dict(logs.approx_distinct_clients_per_day(spark, folder).collect())
    assert set(got) == set(exact)
    for d, e in exact.items():
        assert abs(got[d] - e) <= 0.05 * e


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_quantiles_are_within_rank_bounds(spark, scale):
    folder = tables_dir(scale)
    values: dict[str, list[int]] = {}
    for _, _, year, v in keyed.parse_reading_lines(spark, folder).collect():
        values.setdefault(year, []).append(v)
    for year, n, p10, p50, p90 in keyed.approx_temperature_quantiles_by_year(spark, folder).collect():
        vs = sorted(values[year])
        assert n == len(vs)
        for q, got in ((0.1, p10), (0.5, p50), (0.9, p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == got]
            assert ranks, (year, q, got)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (year, q)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_respect_the_threshold(spark, scale):
    folder = tables_dir(scale)
    counts = dict(corpus.alphabetical_word_sort(spark, folder).collect())
    w = sum(counts.values())
    got = dict(corpus.approx_top_words(spark, folder, 0.001).collect())
    for word, n in counts.items():
        if n >= 0.001 * w:
            assert word in got and abs(got[word] - n) <= 0.01 * n
        if n < 0.0005 * w:
            assert word not in got


def test_current_lines_without_broadcast(spark, folder):
    """The sort-merge form used when the latest-upload table is too big to broadcast."""
    expected = sorted(corpus.word_count(spark, folder).collect())
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = corpus.word_count(spark, folder)
        got = sorted(df.collect())
        assert "SortMergeJoin" in plan_text(df)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == expected


def _batch_jobs():
    import inspect

    found = []
    for module in (corpus, keyed, logs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                if name not in ("corpus", "lines", "measured", "app_log", "access_log", "current_readings",
                                "current_salaries", "write_parsed_and_rejected", "rejected_count", "write_requests",
                                "write_json_lines", "write_version_edits"):
                    found.append((module.__name__.rsplit(".", 1)[1], name, fn))
    return found


@pytest.mark.parametrize("module, name, fn", _batch_jobs(), ids=lambda v: v if isinstance(v, str) else "")
def test_every_batch_job_plans_without_python_or_sort_aggregates(spark, module, name, fn):
    text = plan_text(fn(spark, tables_dir("sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "SortAggregate" not in text


def test_a_hot_path_is_split_when_the_join_cannot_broadcast(spark):
    """One path holds over a third of the rows; the sort-merge join splits its partition."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.shuffle.partitions": "16",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    when = F.lit("2026-03-02 00:00:00").cast("timestamp_ntz")
    hot = spark.range(300000).select(
        F.lit("/hot/wiki.txt").alias("path"), (F.col("id") * 40).alias("line_offset"),
        F.concat(F.lit("alpha beta "), F.col("id").cast("string")).alias("line"), when.alias("loaded_at"),
        F.lit(1).cast("long").alias("load_id"),
    )
    cold = spark.range(500000).select(
        F.concat(F.lit("/cold/f"), (F.col("id") % 20000).cast("string")).alias("path"),
        (F.col("id") * 30).alias("line_offset"), F.lit("delta").alias("line"), when.alias("loaded_at"),
        F.lit(2).cast("long").alias("load_id"),
    )
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = frequency.word_count(current_lines(hot.unionByName(cold)))
        counts = dict(df.collect())
        assert "skew=true" in plan_text(df)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert counts == {"alpha": 300000, "beta": 300000, "delta": 500000}


UPLOADS = "path string, line_offset long, line string, loaded_at string, load_id long"


def test_numbers_of_replaced_uploads_do_not_matter(spark, scratch_dir):
    """A made-up run of 40 digits, too long for an exact sum, stands only in a replaced upload."""
    from wordloom.jobs import corpus

    rows = [("/a", 0, "9" * 40, "2026-01-01 00:00:00", 1), ("/a", 0, "7 and 8", "2026-01-02 00:00:00", 2)]
    df = spark.createDataFrame(rows, UPLOADS).withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
    df.write.parquet(f"{scratch_dir}/corpus_lines.parquet")
    assert int(corpus.sum_numbers(spark, scratch_dir).first()[0]) == 15
    assert corpus.average_number(spark, scratch_dir).first()[0] == 7.5
    assert int(corpus.max_number(spark, scratch_dir).first()[0]) == 8


def test_keyed_numbers_are_exact(spark):
    from wordloom.operators.keyed import aggregate_by_key, approx_quantiles_by_key

    rows = spark.createDataFrame([("a", 9223372036854775807), ("a", 5), ("a", -100)], "key string, value long")
    assert aggregate_by_key(rows, ["total"]).first().total == 9223372036854775712
    one = spark.createDataFrame([("a", 9007199254740993)], "key string, value long")
    assert approx_quantiles_by_key(one).first().p50 == 9007199254740993


@pytest.fixture
def many_partitions(spark):
    """Shuffles keep all their partitions, however small."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, old)


def test_lines_of_a_small_file_stay_together(spark, many_partitions):
    when = F.lit("2026-03-02 00:00:00").cast("timestamp_ntz").alias("loaded_at")
    path = F.concat(F.lit("/notes/"), (F.col("id") % 20).cast("string")).alias("path")
    rows = spark.range(2000).select(path, (F.col("id") * 10).alias("line_offset"), F.lit("a b").alias("line"), when)
    found = current_lines(rows.union(rows))
    assert found.count() == 2000
    assert found.select("path", F.spark_partition_id()).distinct().count() == 20


def test_a_phrase_is_counted_where_its_line_is(spark, many_partitions, tmp_path):
    rows = spark.range(50).select(F.lit("/notes/a").alias("path"), F.col("id").alias("line_offset"), F.lit("out of the one of the").alias("line"))
    write_search_index(rows, f"{tmp_path}/index")
    found = find_phrases(spark, f"{tmp_path}/index", ["of the", "out of"])
    assert found.count() == 150
    assert found.select("line_offset", F.spark_partition_id()).distinct().count() == 50
