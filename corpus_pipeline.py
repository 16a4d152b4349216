"""From raw documents to mixed, tokenized training data, in five steps.

Each step works on all that the one before kept; its result is written to the
shared checkpoint folder and read again, so a lost executor repeats one step at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ashfall.llm import language_id, mixing, near_duplicates, piece_encoding, secret_scan
from ashfall.llm.common import documents, staged


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without text or letters."""
    return language_id.keep_identified(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_first_copies(spark, docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark; every document stays."""
    return secret_scan.mask_secrets(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw blocks of text so that the sources meet their target weights; each row is a document's part in a block."""
    return mixing.mixed_texts(spark, docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids."""
    return piece_encoding.tokenize(spark, docs)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, step in STAGES:
        docs = staged(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
