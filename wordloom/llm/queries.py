"""The operators bound to the tables of a folder: each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.collocations import collocations
from wordloom.llm.language import identify_language, language_filter
from wordloom.llm.lexical_search import search, write_index
from wordloom.llm.mixing import source_mix
from wordloom.llm.near_duplicates import near_duplicate_groups
from wordloom.llm.nearest import nearest_vectors
from wordloom.llm.personal_data import KINDS, personal_spans, train_spans
from wordloom.llm.quality import apply_policy, quality_ledger
from wordloom.llm.repeated_bytes import without_repeated_bytes
from wordloom.llm.repeated_sentences import without_repeated_sentences
from wordloom.llm.scratch import broadcast_if_small, written
from wordloom.llm.sentencepiece_fst import encode_pieces
from wordloom.llm.token_files import read_token_digests, write_token_files
from wordloom.llm.toxicity import toxicity_model, toxicity_scores
from wordloom.session import fresh_folder
from wordloom.sources.tables import read_table

END_TOKEN = 2
TOXIC_FROM = 0.7


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def fold(folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds; ``held_out`` marks the fourth."""
    docs = documents(spark, tables_dir)
    held_out = fold(4) == 2
    found = identify_language(docs, language_filter(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document or place has."""
    return without_repeated_sentences(documents(spark, tables_dir))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles have a Jaccard similarity of 0.9 or more."""
    return near_duplicate_groups(documents(spark, tables_dir), width=3, percent=90)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two of three folds; ``held_out`` marks the third."""
    docs = documents(spark, tables_dir)
    held_out = fold(3) == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scores = toxicity_scores(docs, toxicity_model(docs.join(broadcast_if_small(labels), "doc_id")))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into token files and read each one's place, length and checksum back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = fresh_folder(spark, "token_files")
    return read_token_digests(write_token_files(documents(spark, tables_dir), tokenizer, files, END_TOKEN))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document consists of 200-byte strings that occur again, and a digest of the rest."""
    return without_repeated_bytes(documents(spark, tables_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest vectors of every embedding whose id is divisible by 50, by exact inner product."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all sources with weights 5, 2, 1 in turn takes of each document."""
    return source_mix(documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of every document and the verdict of the standard quality policy."""
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failures"]
    return apply_policy(quality_ledger(documents(spark, tables_dir))).select("doc_id", *columns)


def piece_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text."""
    return encode_pieces(documents(spark, tables_dir), piece_model())


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best, for instance to find leaked test questions."""
    return search(write_index(documents(spark, tables_dir)), read_table(spark, tables_dir, "benchmark"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(documents(spark, tables_dir))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of what the fixed patterns find, and all spans."""
    docs = documents(spark, tables_dir)
    names = "array(" + ", ".join(f"'{kind}'" for kind in KINDS) + ")"
    listed = lambda spans: F.array_join(F.expr(f"transform({spans}, s -> concat_ws(':', {names}[s.kind], s.start, s.stop))"), ",")
    counts = [F.expr(f"size(filter(base, s -> s.kind = {i}))").cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])]
    found = personal_spans(docs, train_spans(docs))
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("array_sort(concat(base, added))").alias("spans"))
