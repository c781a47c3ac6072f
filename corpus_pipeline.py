"""Prepares documents for training: from raw texts to tokens, in five stages.

Each stage takes the documents that the one before it kept and returns the same columns; the
last returns tokens instead. ``run`` writes the result of each stage to the shared folder, so
a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixledger.llm import bpe, decontaminate, jobs, language, near, templates
from fixledger.llm.stored import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages or have no words."""
    return language.without_rejected(docs, language.fit(docs))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that earlier documents have, and documents of which nothing is left."""
    left = templates.drop_recurring_lines(docs).where("n_dropped = 0 or trim(text) != ''")
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return docs.join(near.near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontaminate.contaminated(docs, jobs.table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents for training, with the text that the tokens decode to."""
    return bpe.encode(docs, jobs.tokenizer_path())


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_boilerplate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of ``folder`` through all stages."""
    docs = jobs.table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus-stage")
    return docs
