"""The text jobs over a folder of tables: each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.llm import (
    ngram_join,
    packing,
    page_text,
    phrase_fingerprints,
    piece_encoding,
    quality_rules,
    repeated_text,
    secret_scan,
    shard_tree,
    token_alignment,
    token_counts,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _piece_model() -> str:
    return _tokenizer("piece_bpe_32k.model")


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are."""
    return phrase_fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every 400-byte passage that occurs elsewhere leaves of each document."""
    return repeated_text.measure_repeats(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence, of one of several lengths, that each piece of a document goes to."""
    return packing.pack(_table(spark, folder, "documents"), _piece_model())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose word 5-grams overlap by three quarters or more."""
    return ngram_join.group_documents(_table(spark, folder, "documents"))


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as piece ids, checked to decode to the same text."""
    return piece_encoding.encode_documents(_table(spark, folder, "documents"), _piece_model())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document, and its shard once there is one more."""
    return shard_tree.assign_shards(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.extract(_table(spark, folder, "pages"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of each document, and whether they exceed a context of 4096."""
    return token_counts.token_counts(_table(spark, folder, "documents"), _piece_model())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learnt from the labels of two thirds of them."""
    return toxicity.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's word and repetition counts and the weighed verdict of the quality rules."""
    return quality_rules.judge(_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers overlap in each document, and how common those overlaps are."""
    documents = _table(spark, folder, "documents")
    aligned = token_alignment.align_documents(documents, _tokenizer("byte_bpe_50k.json"), _piece_model())
    return token_alignment.score_alignments(aligned)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, by their form or because they look random."""
    scanned = secret_scan.scan(_table(spark, folder, "documents"))
    return scanned.select("*", F.sha2("patterns", 256).alias("base_sha256")).drop("patterns")
