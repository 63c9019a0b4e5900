"""From raw documents to packed training sequences, in five written stages.

Each stage takes the documents that the one before it kept and returns documents with
the same columns; the last returns the sequences they are packed into.  Every stage's
result is written as Parquet in the session's shared folder and read again, so a lost
executor never costs more than the stage at work.

Null and empty texts are rejected by the first stage, as texts of under 50 words are; of rows that are
equal in id and text one stays; other columns are carried along; an empty table gives an
empty result.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from treeline.llm import ngram_join, packing, quality_rules, repeated_text, toxicity
from treeline.plans.sizing import materialize

# Passages of more than 50 words that occur elsewhere are removed.
PASSAGE_WORDS = 51


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality rules keep."""
    return quality_rules.keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are not toxic, by a model of the labelled ones among them."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.keep_one_a_group(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without the long passages that occur elsewhere."""
    return repeated_text.remove_repeats(docs, words=PASSAGE_WORDS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequence and place of each document."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
