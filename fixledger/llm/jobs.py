"""Corpus jobs over a folder of Parquet tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fixledger.llm import (
    bpe, decontaminate, exact, katz, language, lexical, near, negatives, neighbours, secrets, templates, webpage)

#: The tokenizer's definition in the folder that ``TOKENIZER_DIR`` names.
TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a BPE tokenizer and digest its tokens and their decoding."""
    return bpe.encoding_digest(table(spark, folder, "documents"), tokenizer_path())


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the documents that contain items of the benchmark."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest vectors of every hundredth embedding."""
    return neighbours.embedding_neighbours(table(spark, folder, "embeddings"))


def drop_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that recur across documents from all but the first."""
    return templates.drop_recurring_lines(table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share four fifths of their word pairs."""
    return near.near_duplicates(table(spark, folder, "documents"), words=2)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """List the secrets in every document, encoded ones included."""
    return secrets.secret_report(table(spark, folder, "documents"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document."""
    return language.predict_languages(table(spark, folder, "documents"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a backoff language model of the corpus."""
    return katz.corpus_scores(table(spark, folder, "documents"))


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article of every web page."""
    return webpage.main_texts(table(spark, folder, "pages"))


def group_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with the same text but for white space."""
    return exact.exact_duplicates(table(spark, folder, "documents"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the documents for each benchmark item by the terms they share."""
    return lexical.best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def mine_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Find hard negatives for every hundredth embedding."""
    return negatives.embedding_negatives(table(spark, folder, "embeddings"))
