"""Toxicity of documents, learnt from document labels by way of their sentences.

A toxic document holds at least one toxic sentence; which one is not labelled.  Each
sentence gets a probability from its words, and a document's score is the noisy-or of
its sentences: one minus the chance that none is toxic.  Training fits the word weights
to the document labels through that formula, so the sentence probabilities come out as
a by-product and tell where the offending sentences are.

The model is fitted on a bounded sample of labelled documents (``SAMPLE_DOCUMENTS``)
and a bounded vocabulary (``VOCABULARY``); scoring reads every whole text.

Defined results: null and empty texts get the score of a text without sentences, 0;
rows are scored one by one, so repeated rows agree and other columns are ignored;
labels without a value are not used; without labels of both kinds every score is 0; an
empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCUMENTS = 12_000
VOCABULARY = 400
MIN_DOCUMENTS = 12
ROUNDS = 400
TOXIC_FROM = 0.7

SENTENCE_END = re.compile(r"[.!?\n]+")
# Beginnings of words count as features too, so that inflected forms share a weight.
STEMS = (4, 5)
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class SentenceModel:
    """Log-odds that a sentence is toxic: ``bias`` plus the weights of its words."""

    bias: float
    weights: dict[str, float]

    def sentence_odds(self, text: str) -> np.ndarray:
        """The weight of each sentence's different words and word beginnings."""
        weigh = self.weights.get
        return np.array(
            [
                sum([weigh(w, 0.0) for w in words])
                + sum([weigh(w, 0.0) for n in STEMS for w in {w[:n] + "*" for w in words if len(w) >= n}])
                for words in map(set, map(WORD.findall, SENTENCE_END.split(text.lower())))
                if words
            ]
        )

    def score(self, text: str | None) -> float:
        """The chance that at least one sentence is toxic."""
        odds = self.sentence_odds(text or "") + self.bias
        return float(-np.expm1(-np.logaddexp(0, odds).sum()))


def _sentence_features(text: Column) -> Column:
    """The different lower-case words and word beginnings of each sentence."""
    sentences = F.split(F.lower(F.coalesce(text, F.lit(""))), SENTENCE_END.pattern)
    words = F.transform(sentences, lambda s: F.regexp_extract_all(s, F.lit(r"(\p{L}+)")))
    stem = lambda w, n: F.when(F.length(w) >= n, F.concat(F.substring(w, 1, n), F.lit("*")))
    stems = lambda s: [F.transform(s, lambda w, n=n: stem(w, n)) for n in STEMS]
    return F.transform(words, lambda s: F.array_compact(F.array_distinct(F.concat(s, *stems(s)))))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> SentenceModel:
    """Fit on a sample of the labelled documents that is random but always the same."""
    chosen = (
        labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("int").alias("label"))
        .dropna()
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(SAMPLE_DOCUMENTS)
    )
    sample = (
        documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "label", _sentence_features(F.col("text")).alias("sentences"))
        .persist()
    )
    try:
        counts = (
            sample.select("label", F.explode(F.array_distinct(F.flatten("sentences"))).alias("word"))
            .groupBy("word")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic"))
        )
        total = sample.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")).first()
        if not total["n"] or total["toxic"] in (0, total["n"]):
            return SentenceModel(-np.inf, {})
        base = total["toxic"] / total["n"]
        surprise = (F.col("toxic") - base * F.col("n")) / F.sqrt(F.col("n") * base * (1 - base))
        words = [
            row["word"]
            for row in counts.filter(F.col("n") >= MIN_DOCUMENTS)
            .orderBy(F.abs(surprise).desc(), "word")
            .limit(VOCABULARY)
            .collect()
        ]
        known = F.array(*[F.lit(w) for w in words])
        bags = F.transform("sentences", lambda s: F.array_intersect(s, known))
        rows = sample.select(
            "label",
            F.size(F.filter("sentences", lambda s: F.size(s) > 0)).alias("n"),
            F.filter(bags, lambda s: F.size(s) > 0).alias("bags"),
        ).collect()
    finally:
        sample.unpersist()
    return _train(rows, words)


def _train(rows: list, words: list[str]) -> SentenceModel:
    """Gradient descent on the documents' log-likelihood; plain sentences share one term a document."""
    index = {w: i for i, w in enumerate(words)}
    label = np.array([r["label"] for r in rows], float)
    plain = np.array([r["n"] - len(r["bags"]) for r in rows], float)
    bags = [(d, bag) for d, r in enumerate(rows) for bag in r["bags"]]
    owner = np.array([d for d, _ in bags], int)
    cell_bag = np.array([i for i, (_, bag) in enumerate(bags) for _ in bag], int)
    cell_word = np.array([index[w] for _, bag in bags for w in bag], int)
    # The last parameter is the bias; the start makes a document of average length as toxic as the labels say.
    theta, first, second = np.zeros(len(words) + 1), 0.0, 0.0
    theta[-1] = np.log(max(label.mean(), 1e-3) / max(np.mean([r["n"] for r in rows]), 1))
    for step in range(1, ROUNDS + 1):
        bias = theta[-1]
        odds = bias + np.bincount(cell_bag, theta[cell_word], len(bags))
        none_toxic = plain * np.logaddexp(0, bias) + np.bincount(owner, np.logaddexp(0, odds), len(rows))
        # d log-likelihood / d none_toxic: 1 - score has log -none_toxic.
        pull = np.where(label > 0, 1 / np.expm1(np.clip(none_toxic, 1e-6, 500)), -1.0)
        chance = 1 / (1 + np.exp(-odds))
        by_bag = pull[owner] * chance
        gradient = np.append(
            np.bincount(cell_word, by_bag[cell_bag], len(words)),
            by_bag.sum() + (pull * plain).sum() / (1 + np.exp(-bias)),
        ) / len(rows)
        gradient[:-1] -= 1e-4 * theta[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        theta += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return SentenceModel(float(theta[-1]), {w: float(theta[i]) for w, i in index.items()})


def score(model: SentenceModel, text: Column) -> Column:
    """The toxicity score of a text, as a column."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return scores(text)


def offending_sentences(
    documents: DataFrame,
    model: SentenceModel,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per sentence that is toxic by itself: document, place in it, sentence and score."""
    source = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                for place, sentence in enumerate(SENTENCE_END.split(text or "")):
                    if (chance := model.score(sentence)) >= threshold:
                        found.append((doc_id, place, sentence.strip(), chance))
            yield pd.DataFrame(found, columns=["doc_id", "place", "sentence", "score"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInPandas(find, f"doc_id {kind}, place int, sentence string, score double")


def held_out(doc_id: Column) -> Column:
    """The third of the documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its score, the decision, and whether its label was held out."""
    model = fit(documents, labels.filter(~held_out(F.col("doc_id"))))
    scored = documents.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        score(model, F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``TOXIC_FROM``, with all their columns."""
    model = fit(documents, labels)
    return documents.filter(score(model, F.col("text")) < TOXIC_FROM)
