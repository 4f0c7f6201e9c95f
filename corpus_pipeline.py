"""Turns raw documents into token ids.

Each stage takes ``(spark, docs, tables_dir)`` and returns what is left of
``docs``, with the same columns; the last one returns token ids.  ``run``
writes each stage's result to the shared folder and reads it back, so a lost
executor never sets the work back by more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.config import run_folder
from alarmscope.llm import byte_pairs, contamination, languages, line_dedup, near_duplicates
from alarmscope.llm.tables import read_corpus_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any text in a language, and name the language that each is written in."""
    return languages.with_language(docs, docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave each longer line only in the first document that holds it."""
    rest = line_dedup.drop_repeated_lines(docs, line_dedup.index_documents(docs), counts=False)
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return near_duplicates.first_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of an evaluation item; a short answer alone does not count."""
    return contamination.without_contaminated(docs, read_corpus_table(spark, tables_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids, lang`` of every document, to mix languages by their tokens; the vocabulary lies in the folder ``TOKENIZER_DIR``."""
    entries = byte_pairs.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY))
    coded = docs.select("doc_id", "lang", byte_pairs.encode(F.col("text"), entries).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "lang")


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over the documents of ``tables_dir``."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
