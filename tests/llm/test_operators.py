"""Every operator against a brute-force version on small tables with odd rows, and on an empty table.

All texts are made up for the tests, including the insults, the copies and the damaged ones.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wordloom.llm import lexical_search, repeated_bytes
from wordloom.llm.collocations import collocations
from wordloom.llm.components import connected_components
from wordloom.llm.language import identify_language, language_filter
from wordloom.llm.lexical_search import lexical_index, search
from wordloom.llm.mixing import mixed, source_mix
from wordloom.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from wordloom.llm.nearest import nearest_vectors
from wordloom.llm.personal_data import KINDS, personal_spans, train_spans
from wordloom.llm.quality import apply_policy, quality_ledger, rule_ablations
from wordloom.llm.repeated_bytes import common_prefix, cut_repeated_bytes, merge_runs, without_repeated_bytes
from wordloom.llm.repeated_sentences import without_repeated_sentences
from wordloom.llm.scratch import written
from wordloom.llm.sentencepiece_fst import decode_pieces, encode_pieces
from wordloom.llm.token_files import SequenceReader, TextEncoder, read_token_digests, write_token_files
from wordloom.llm.toxicity import toxicity_model, toxicity_scores, without_toxic

#: The extra columns are named as columns that the operators make themselves.
SCHEMA = "doc_id long, text string, source string, lang string, count long, version string, row int, size int, evidence string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ba", "do", "ki", "lu", "mé"]) for _ in range(r.randint(1, 4))) + r.choice(["", "", ".", ","]) for _ in range(words))


def texts() -> list[tuple[int | None, str | None]]:
    passage = prose(99, 60)
    near = prose(7, 120).split()
    rows = [(i, prose(i, 20 + 9 * i)) for i in range(12)]
    rows += [(20 + i, " ".join([*near[:i * 9], "changed", *near[i * 9 + 1 :]])) for i in range(6)]
    rows += [(40, prose(1, 29)), (41, passage), (42, f"Before. {passage} After it all."), (43, f"{prose(5, 30)}\n{passage}")]
    rows += [(50, None), (51, ""), (52, " \n\t"), (53, "one"), (54, "One"), (55, "ab " * 300), (56, "é" * 250), (57, "\x00\U0001F600 ▁ \r\n  x")]
    rows += [(60, prose(60, 9000)), (None, prose(61, 40)), (None, None), (62, "same row twice " * 30), (62, "same row twice " * 30)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "é"][k % 4], "xx", k, "v", k, k, "e") for k, (i, t) in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def shingles(text: str | None, width: int) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_components(spark):
    r = random.Random(3)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1040)] + [(5, None)]
    parent = {x: x for link in links for x in link}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links[:-1]:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    found = {n: c for n, c in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(find(n) == c for n, c in found.items())
    assert set(found) == {x for a, b in links[:-1] if a != b for x in (a, b)}


def test_near_duplicates(docs, empty):
    width, percent = 3, 80
    rows = [(i, shingles(t, width)) for i, t in texts()]
    group = {i: i for i, _ in rows if i is not None}
    changed = True
    while changed:
        changed = False
        for a, s in rows:
            for b, t in rows:
                if a is not None and b is not None and s and 100 * len(s & t) >= percent * len(s | t) and group[b] < group[a]:
                    group[a], changed = group[b], True
    found = near_duplicate_groups(docs, width, percent).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1) for r in found) == sorted(
        (i or -1, len(s), group.get(i, -1) or -1) for i, s in rows
    )
    kept = without_near_duplicates(docs, width, percent)
    assert kept.columns == docs.columns
    assert kept.count() == sum(i is None or group[i] == i for i, _ in rows)
    assert near_duplicate_groups(empty).count() == 0


def test_repeated_bytes(docs, empty):
    data = [(t or "").encode() for _, t in texts()]
    starts = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    expected = []
    for (i, _), d in zip(texts(), data):
        gone = np.zeros(len(d), dtype=bool)
        for at in range(len(d) - 199):
            if starts[d[at : at + 200]] > 1:
                gone[at : at + 200] = True
        expected.append((i or -1, len(d), bytes(b for b, g in zip(d, gone) if not g), int(np.sum(gone & ~np.r_[False, gone[:-1]]))))
    found = [(r.doc_id or -1, r.n_bytes, bytes(r.kept), len(r.spans)) for r in without_repeated_bytes(docs).collect()]
    assert sorted(found) == sorted(expected)
    assert without_repeated_bytes(empty).count() == 0
    cut = cut_repeated_bytes(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()


def test_a_common_passage_does_not_fill_one_bucket(spark, monkeypatch):
    passage, compare = prose(98, 70), repeated_bytes._repeats
    rows = [(i, f"{prose(2000 + i, 60)}{passage}{prose(4000 + i, 60)}") for i in range(600)]

    def bounded(runs):
        held = sum(len(c) for c in runs.column("contexts").to_pylist()) // 8
        assert held < 500, f"{held} contexts in one bucket"
        return compare(runs)

    monkeypatch.setattr(repeated_bytes, "BUCKET_SUFFIXES", 100)
    monkeypatch.setattr(repeated_bytes, "_repeats", bounded)
    data = [t.encode() for _, t in rows]
    starts = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    found = without_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    for r in found:
        gone = [i for i in range(r.n_bytes - 199) if starts[data[r.doc_id][i : i + 200]] > 1]
        assert [tuple(span) for span in r.spans] == [(gone[0], gone[-1] + 200)]
    assert len(found) == 600


def test_a_common_passage_goes_back_in_few_pieces(spark, monkeypatch):
    passage, places = prose(98, 70), repeated_bytes._places
    rows = [(i, f"{prose(2000 + i, 60)}{passage}{prose(4000 + i, 60)}") for i in range(300)]

    def few(batches, known):
        for batch in places(batches, known):
            texts = len(set(batch.column("doc_id").to_pylist()))
            assert batch.num_rows < 20 * texts, f"{batch.num_rows} places for {texts} texts"
            yield batch

    monkeypatch.setattr(repeated_bytes, "BUCKET_SUFFIXES", 100)
    monkeypatch.setattr(repeated_bytes, "_places", few)
    found = without_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert all(len(r.spans) == 1 and r.spans[0].end - r.spans[0].start >= len(passage.encode()) for r in found)


def test_a_filter_reaches_the_driver_in_few_rows(spark, monkeypatch):
    anchors, rows = spark.range(50_000).select(F.xxhash64("id").alias("anchor")), []
    hashes = np.array([r.anchor for r in anchors.collect()]).view(np.uint64)
    for name in ("toArrow", "toPandas"):
        def counted(self, plain=getattr(type(anchors), name)):
            table = plain(self)
            rows.append(len(table))
            return table

        monkeypatch.setattr(type(anchors), name, counted)
    known = repeated_bytes._filter(anchors)
    assert repeated_bytes._passes(hashes, known).all() and sum(rows) < 10
    assert repeated_bytes._passes(hashes + np.uint64(1 << 50), known).mean() < 0.1


def test_merge_of_front_coded_runs():
    r = random.Random(4)
    runs = [sorted(bytes(r.choice(b"ab") for _ in range(r.randint(0, 9))) for _ in range(n)) for n in (0, 1, 7, 40, 3)]
    coded = [iter([(common_prefix(a, b), b) for a, b in zip([b"", *run], run)]) for run in runs]
    merged = list(merge_runs(coded))
    assert [text for _, _, text in merged] == sorted(sum(runs, []))
    assert [n for n, _, _ in merged[1:]] == [common_prefix(a[2], b[2]) for a, b in zip(merged, merged[1:])]


def test_repeated_sentences(docs, empty):
    found = {r.doc_id: r for r in without_repeated_sentences(docs).collect()}
    passage = prose(99, 60)
    assert found[41].text == passage and passage[50:-60] not in found[42].text
    assert found[42].text.startswith("Before. ") and found[42].text.endswith("After it all.")
    assert found[50].text is None and found[51].text == "" and found[52].text == " \n\t"
    assert all(found[i].n_removed == 0 for i in (0, 2, 3, 4, 53, 54, 57))
    assert without_repeated_sentences(empty).count() == 0


def test_repeated_short_sentences(spark):
    passage = " ".join(f"{w}!!" for w in re.findall(r"\w+", prose(70, 60)))
    rows = [(1, passage), (2, passage), (3, f"Before it. {passage} And after."), (4, "Yes. No. Yes."), (5, "Yes. No. Yes.")]
    found = {r.doc_id: r.text for r in without_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: passage, 2: "", 3: "Before it. And after.", 4: "Yes. No. Yes.", 5: ""}


def test_repeated_runs_of_sentences(spark):
    """Every run of three sentences, compared with all others."""
    r = random.Random(13)
    sentences = [" ".join(prose(500 + i, r.randint(1, 4)).replace(",", "").replace(".", "").split()) + "." for i in range(12)]
    docs = [[r.choice(sentences) for _ in range(r.randint(0, 40))] for _ in range(60)]
    places = {}
    for i, doc in enumerate(docs):
        for at in range(len(doc) - 2):
            places.setdefault(tuple(doc[at : at + 3]), []).append((i, at))
    gone = {(i, at + k) for found in places.values() for i, at in found[1:] for k in range(3)}
    table = spark.createDataFrame([(i, " ".join(doc)) for i, doc in enumerate(docs)], "doc_id long, text string")
    found = {row.doc_id: row for row in without_repeated_sentences(table.repartition(3)).collect()}
    for i, doc in enumerate(docs):
        assert found[i].text.split() == " ".join(s for at, s in enumerate(doc) if (i, at) not in gone).split()
        assert (found[i].n_sentences, found[i].n_removed) == (len(doc), sum((i, at) in gone for at in range(len(doc))))


def test_repeated_words_without_full_stops(spark):
    """Any 50 words that an earlier text has are found, at any offset and however their lines are wrapped."""
    plain = [re.sub("[.,]", "", prose(seed, 50)) for seed in range(200, 240)]
    around = [re.sub("[.,]", "", prose(seed, 40)).split() for seed in range(300, 340)]
    rows = [(i, " ".join([*a[:i], p, *a[i:]])) for i, (p, a) in enumerate(zip(plain, around))]
    rows += [(100 + i, "\n".join([*a[i:], *p.split(), *a[:i]])) for i, (p, a) in enumerate(zip(plain, reversed(around)))]
    found = {r.doc_id: r for r in without_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i].text == rows[i][1] for i in range(40))
    assert all(found[100 + i].n_removed > 0 and " ".join(found[100 + i].text.split()).find(p) < 0 for i, p in enumerate(plain))


def test_source_mix(docs, empty):
    rows = source_mix(docs).collect()
    assert sorted(r["size"] for r in rows) == sorted(len(WORD.findall(t or "")) for _, t in texts())
    total = sum(r["size"] for r in rows)
    targets = {(r.source_size, r.target) for r in rows}
    assert sum(t for _, t in targets) == pytest.approx(total) and all(t <= 3 * s + 1e-6 for s, t in targets)
    assert all(r.taken <= 3 * r["size"] for r in rows)
    again = source_mix(docs.repartition(5)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    copies = mixed(docs)
    assert copies.columns == docs.columns
    assert copies.agg(F.sum(F.regexp_count("text", F.lit(WORD.pattern)))).first()[0] == sum(r.taken for r in rows)
    assert source_mix(empty).count() == 0 and mixed(empty).count() == 0


def test_a_mix_comes_near_its_targets(spark):
    text = F.repeat(F.lit("word "), (F.col("id") % 40 + 1).cast("int"))
    big = spark.range(8000).select(F.col("id").alias("doc_id"), text.alias("text"), F.concat(F.lit("s"), F.floor(F.sqrt(F.col("id") / 2000))).alias("source"))
    mix = source_mix(big).groupBy("target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r.taken - r.target) <= 120 for r in mix)


def test_quality_ledger(docs, empty):
    expected = []
    for i, text in texts():
        words = WORD.findall(text or "")
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        counts = Counter(runs)
        again = {k + j for k, run in enumerate(runs) if counts[run] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        expected.append((i or -1, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again), failed))
    ledger = apply_policy(quality_ledger(docs)).collect()
    found = [(r.doc_id or -1, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in ledger]
    assert sorted(found) == sorted(expected)
    rules = {r.rule: r for r in rule_ablations(quality_ledger(docs)).collect()}
    assert rules["few_words"].failed == sum(r[1] < 50 for r in expected)
    assert quality_ledger(empty).count() == 0 and rule_ablations(quality_ledger(empty)).count() == 0


def test_language(spark, docs, empty):
    # Three made-up languages with their own syllables.
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"], "cc": ["été", "oui", "eau"]}
    r = random.Random(5)
    rows = [(i, lang, " ".join("".join(r.choices(s, k=2)) for _ in range(r.randint(1, 30)))) for i in range(150) for lang, s in sounds.items()]
    table = spark.createDataFrame([*rows, (0, None, "x"), (0, "aa", None)], "doc_id long, lang string, text string")
    known = language_filter(table.where("doc_id % 4 <> 2"))
    held = identify_language(table.where("doc_id % 4 = 2").withColumn("doc_id", F.xxhash64("text")), known)
    truth = table.select(F.xxhash64("text").alias("doc_id"), "lang").distinct()
    assert held.join(truth, "doc_id").where("lang <> lang_pred").count() == 0
    marks = spark.createDataFrame([(1, "\u0301 \u0301\u0301\u0301"), (2, "12 !")], "doc_id long, text string")
    assert {r.lang_pred for r in identify_language(marks, known).collect()} == {"und"}
    odd = {r.doc_id: r for r in identify_language(docs, known).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (50, 51, 52))
    assert identify_language(empty, known).count() == 0
    assert {r.lang_pred for r in identify_language(docs, language_filter(table.limit(0))).collect()} == {"und"}


def test_toxicity(spark, docs, empty):
    rows = [(i, prose(i, 80) + (" you moron idiot" * 2 if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    table = spark.createDataFrame([*rows, (1000, None, 1), (1001, "x", None)], "doc_id long, text string, toxic int")
    model = toxicity_model(table.where("doc_id % 3 <> 1"))
    held = toxicity_scores(table.where("doc_id % 3 = 1 and doc_id < 600"), model).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 5 == 0) for r in held)
    assert all(0 <= r.score < 0.7 for r in toxicity_scores(docs, model).collect())
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert toxicity_scores(empty, model).count() == 0
    assert toxicity_scores(docs, toxicity_model(table.limit(0))).count() == docs.count()


def test_rare_insults_count_among_many_words(spark):
    """An insult weighs the same however many other words are more frequent. Insult and texts are made up."""
    words = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(55_000)), lambda x: F.concat(F.lit("w"), x.cast("string"))))
    plain = spark.range(60).select(F.concat_ws(" ", F.concat(F.lit("t"), "id"), words).alias("text"), F.lit(0).alias("toxic"))
    insults = spark.range(40).select(F.concat(F.lit("a"), "id", F.lit(" zorgle")).alias("text"), F.lit(1).alias("toxic"))
    asked = spark.createDataFrame([(1, "new zorgle"), (2, "new w7")], "doc_id long, text string")
    scores = dict(toxicity_scores(asked, toxicity_model(plain.union(insults))).collect())
    assert scores[1] > 0.7 > scores[2]


def test_many_weights_are_joined(spark, docs):
    rows = [(f"{prose(i, 30)} {'you grumpf' if i % 4 == 0 else 'you all'} {prose(i + 900, 9)}", int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "text string, toxic int")
    few, many = toxicity_model(table), toxicity_model(table, most_broadcast=0)
    asked = docs.select("doc_id", "text").union(table.selectExpr("1000 + row_number() over (order by text)", "text"))
    one, two = (sorted((r.doc_id or -1, r.score) for r in toxicity_scores(asked, m).collect()) for m in (few, many))
    assert few.arrays and many.arrays is None and len({round(s, 3) for _, s in one}) > 1
    assert [i for i, _ in one] == [i for i, _ in two] and [s for _, s in one] == pytest.approx([s for _, s in two], abs=1e-6)
    assert without_toxic(docs, many).columns == docs.columns and without_toxic(docs, many).count() == without_toxic(docs, few).count()


def test_nearest_vectors(spark):
    r = np.random.default_rng(6)
    rows = [(i, v.tolist()) for i, v in enumerate(r.normal(size=(400, 8)))]
    rows += [(1000 + i, rows[20][1]) for i in range(60)]  # copies of a query's vector
    odd = [(2000, None), (2010, []), (2020, [1.0]), (2030, [float("nan")] * 8), (2040, [None] * 8), (None, [1.0] * 8), rows[0]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    whole = {i: np.floor(256 * np.array(v, dtype=np.float32).astype(float)) for i, v in rows}
    expected = set()
    for q in whole:
        if q % 10 == 0:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
            expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    found = nearest_vectors(table, F.col("vec_id") % 10 == 0)
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in found.collect()} == expected
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    few = nearest_vectors(table.where("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2


def test_nearest_vectors_with_huge_components(spark):
    r = np.random.default_rng(8)
    rows = [(i, (v * 10.0 ** r.choice([0, 0, 6, 12], 6)).tolist()) for i, v in enumerate(r.normal(size=(300, 6)))]
    rows += [(300, [1e300] * 6), (301, [-1e300] * 6)]
    whole = {i: [int(np.floor(max(-(2.0**56), min(2.0**56, 256 * x)))) for x in v] for i, v in rows}
    expected = set()
    for q in range(0, 302, 10):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank + 1, i, max(1 - 2**63, min(2**63 - 1, -s))) for rank, (s, i) in enumerate(best)}
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0)
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in found.collect()} == expected


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_files(docs, empty, scratch_dir):
    from zlib import crc32

    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    manifest = write_token_files(docs.where("doc_id is not null"), path, scratch_dir, end_id=2, sequence_tokens=64)
    start, expected = 0, []
    for i, text in sorted((r for r in texts() if r[0] is not None), key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        expected.append((i, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_digests(manifest).collect())) == expected
    reader = SequenceReader(manifest.first().file)
    assert reader.file.get_batch(0).schema.field("ids").type.list_size == 64
    assert read_token_digests(write_token_files(empty, path, scratch_dir, end_id=2)).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    with open(tokenizer_file(name), encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    r = random.Random(8)
    parts = ["a", "the", "é", "à", "б", "1", "²", "'s", "'", "_", "-", "!!", " ", "  ", "\n", "\xa0", "\x85", "\u2003", "\u3000", "€", "一", "́", "\x1c", "<|endoftext|>"]
    for _ in range(300):
        texts = ["".join(r.choices(parts, k=r.randint(0, 25))) for _ in range(3)]
        tokens, counts = encoder.encode(pa.array([texts[0], None, *texts[1:]]))
        ids = [np.frombuffer(x, encoder.dtype).tolist() for x in encoder._encode([texts[0], "", *texts[1:]])]
        assert tokens.tolist() == sum(ids, []) and counts.tolist() == [*map(len, ids)]


def test_sentencepiece(docs, empty):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        model = file.read()
    found = encode_pieces(docs, model)
    rows = found.collect()
    expected = [(i or -1, library.encode(text or "")) for i, text in texts()]
    assert sorted((r.doc_id or -1, r.ids) for r in rows) == sorted(expected)
    assert {r.doc_id for r in rows if not r.round_trip} == {57}  # its text has the mark that stands for a space
    known = docs.where("doc_id is not null and doc_id <> 57").select("doc_id", F.coalesce("text", F.lit("")))
    assert decode_pieces(found, model).where("doc_id is not null and doc_id <> 57").exceptAll(known).count() == 0
    assert encode_pieces(empty, model).count() == 0


def terms_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def test_lexical_search(spark, docs, empty):
    r = random.Random(9)
    items = [(i, " ".join(r.sample(terms_of(prose(i % 12, 60)), 12))) for i in range(20)]
    items += [(30, None), (31, ""), (32, "nowhere"), (None, "same"), (33, "SAME row"), (33, "twice same"), (34, prose(60, 9000)), (35, "ba do Ki")]
    counts = [(i, Counter(terms_of(t))) for i, t in texts() if i is not None and terms_of(t)]
    words, held = sum(c.total() for _, c in counts), Counter(term for _, c in counts for term in c)
    expected = set()
    for item in {i for i, _ in items if i is not None}:
        asked = {term for i, t in items if i == item for term in terms_of(t)}
        hits = []
        for doc, c in counts:
            length = 10 + 90 * c.total() * len(counts) // words
            rarity = {t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1))) for t in asked if t in c}
            hits.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t, w in rarity.items()), doc))
        expected |= {(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(hits)[:10]) if score}
    table = spark.createDataFrame(items, "item_id long, text string")
    index = written(lexical_index(docs), "lexical_index")
    assert {tuple(row) for row in search(index, table).collect()} == expected
    assert search(index, table.limit(0)).count() == 0
    assert search(written(lexical_index(empty), "lexical_index"), table).count() == 0


def test_a_written_index_has_few_blocks_in_a_row_group(spark, monkeypatch):
    monkeypatch.setattr(lexical_search.hashing, "SLICE_BYTES", 1000)
    monkeypatch.setattr(lexical_search.hashing.text_slices, "__defaults__", ("text", 1000))
    docs = spark.createDataFrame([(i, prose(i, 200)) for i in range(30)], "doc_id long, text string").coalesce(1)
    index = lexical_search.write_index(docs)
    files = [pq.ParquetFile(path.removeprefix("file:")).metadata for path in index.inputFiles()]
    groups = [file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)]
    assert sum(groups) == index.count() and max(groups) <= lexical_search.GROUP_BLOCKS


def test_many_items_take_several_passes(spark, docs, monkeypatch):
    items = docs.select(F.col("doc_id").cast("string").alias("item_id"), "text").where("doc_id < 50")
    index = written(lexical_index(docs), "lexical_index")
    once = sorted(search(index, items, k=3).collect())
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 200)
    assert sorted(search(index, items, k=3).collect()) == once


def test_collocations(spark, docs, empty):
    """Counts of all phrases, by listing them."""
    r = random.Random(11)
    rows = [(t, [None, "a", "und"][k % 3]) for k, (_, t) in enumerate(texts())]
    rows += [(" ".join(r.choices(["New", "york", "city", "of", "the", "É", "x,", "y.", "\t"], [9, 9, 9, 5, 5, 1, 1, 1, 1], k=r.randint(1, 60))), "en") for _ in range(60)]
    found, sizes = {}, Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words, counts = re.findall(r"[^\x20\x09]+", piece), found.setdefault(lang or "und", Counter())
            sizes[lang or "und"] += len(words)
            counts.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    expected = set()
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= 10}
        kept = []
        for p, a in frequent.items():
            if all(100 * b < 50 * a for q, b in frequent.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                score, cut = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        expected |= {(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(kept)[:40])}
    table = spark.createDataFrame(rows, "text string, lang string").withColumn("word", F.lit("w")).withColumn("n", F.lit(1))
    assert len(expected) > 40
    assert {tuple(row) for row in collocations(table.repartition(3), top=40).collect()} == expected
    assert {tuple(row) for row in collocations(table.repartition(3), top=40, group_suffixes=50).collect()} == expected
    assert collocations(empty).count() == 0


def made_up_personal_data() -> list[tuple[int, str | None]]:
    """Texts with addresses, numbers and codes that are all made up for the test."""
    r = random.Random(12)
    code = lambda: "".join(r.choices("0123456789abcdef", k=40))
    parts = [
        "a.b@c.example.com", "a@b", "@x.y", "x@y.z_q@r.s", "1.2.3.4", "256.1.1.1", "1.2.3.4.5.6.7.8", "010.0.0.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
        "+1 (555) 010-9999", "+12", "+49 30 1234567.", "12345678901234567890123", "5500000000000004", "é", "\U0001F600", "\n", "word", "v4.0",
    ]
    rows = [(i, r.choice(["", " "]).join(r.choices(parts, k=r.randint(1, 30)))) for i in range(200)]
    rows += [(300 + i, f'é {prose(i, 5)} token = "{code()}" {prose(i, 3)} order {r.randrange(10**15, 10**16)}') for i in range(40)]
    return [*rows, (400, None), (401, ""), (402, "5" * 10_000), (403, "a" * 50_000), (404, "a@b.c " * 5000), *texts()]


def test_personal_data(spark, docs, empty):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind: str, match: str) -> bool:
        digits = [int(c) for c in match if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else sum(map(int, str(2 * d))) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {
            "email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in match.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15,
        }[kind]

    rows = made_up_personal_data()
    expected = []
    for i, text in rows:
        limit = text if i != 403 else ""  # the plain pattern takes minutes on a long word
        spans = [(m.start(), k, m.end()) for k, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, limit or "") if valid(kind, m[0])]
        expected.append((i or -1, sorted(spans)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = train_spans(table)
    found = personal_spans(table, model).collect()
    assert sorted((r.doc_id or -1, [tuple(s) for s in r.base]) for r in found) == sorted(expected)
    text = dict(rows)
    for row in found:
        if row.doc_id and 300 <= row.doc_id < 340:
            assert [KINDS[s.kind] for s in row.added] == ["code"]
            assert re.fullmatch("[0-9a-f]{40}", text[row.doc_id][row.added[0].start : row.added[0].stop])
    assert train_spans(table.where("doc_id between 300 and 339")).reliability["named"][0] > 0.9
    assert personal_spans(docs, train_spans(empty)).where("size(added) > 0").count() == 0
    assert personal_spans(empty, model).count() == 0
