"""From raw documents to token ids for training: each stage works on what the one before kept.

The stages drop toxic documents, keep one document of each group of near duplicates, cut out long
passages that occur more than once, mix the sources to target weights, and encode the texts as
SentencePiece ids. Each result is written as Parquet in the cluster's shared folder before the next
stage reads it, so a stage can run again on its own.

Documents without text count as empty: they are never toxic, near duplicates or cut, have no words to mix,
and get no ids. Rows that repeat an id or a text are separate documents until the second stage, which keeps one
of each text. Columns other than ``doc_id``, ``text``, ``source`` and ``n_chars`` pass through unseen, and an empty table
stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.mixing import mixed
from wordloom.llm.near_duplicates import without_near_duplicates
from wordloom.llm.queries import documents, piece_model
from wordloom.llm.repeated_bytes import cut_repeated_bytes
from wordloom.llm.scratch import broadcast_if_small, written
from wordloom.llm.sentencepiece_fst import encode_pieces
from wordloom.llm.toxicity import toxicity_model, without_toxic
from wordloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    return without_toxic(docs, toxicity_model(docs.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that links by 80% of its runs of five words."""
    return without_near_duplicates(docs, width=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every string of 200 bytes that occurs more than once out of all texts."""
    cut = cut_repeated_bytes(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in cut.columns else cut


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target; a document that the mix takes twice has two rows."""
    return mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each text."""
    return encode_pieces(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
