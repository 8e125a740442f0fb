"""Language identification by sparse multinomial logistic regression on character n-grams.

N-grams of one to three characters are hashed into buckets and weighted by TF-IDF.  The document
frequencies cover all labelled documents outside the held-out fold.  The weights are learned on a
bounded sample with follow-the-regularised-leader steps, whose L1 part keeps them sparse and
whose L2 part keeps them small.  A temperature, fitted on a part of the sample that the weights
never saw, turns the class scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm import ngrams
from sectorflow.llm.common import crc_fold, read_table

BUCKETS = 1 << 15
LENGTHS = (1, 2, 3)
#: Labelled documents on which the weights are learned, shared evenly between the languages.
TRAIN_ROWS = 6_000
FOLDS, HELD_FOLD = 3, 1


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def scores(self, text: str) -> np.ndarray:
        """Probability of each language."""
        at, x = tfidf(text, self.idf)
        return softmax(x @ self.weights[at] / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def ngram_counts(text: str) -> np.ndarray:
    return np.bincount(ngrams.char_ngrams(ngrams.code_points(text.lower()), LENGTHS, BUCKETS), minlength=BUCKETS)


def tfidf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets in use and their weights, scaled to length one."""
    counts = ngram_counts(text)
    at = np.flatnonzero(counts)
    x = (1 + np.log(counts[at])) * idf[at]
    return at, x / max(1e-9, np.sqrt(x @ x))


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """Number of texts that hold each n-gram bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total += ngram_counts(text.as_py()) > 0
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(BUCKETS, np.int64)
    for row in sums.collect():  # at most BUCKETS rows
        found[row.bucket] = row.n
    return found


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 3,
             alpha: float = 2.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """Sparse weights (bucket x class) of a softmax regression, one FTRL-proximal step per row."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w, seen = weights(z[at], n[at]), n[at]
            error = softmax(x @ w)
            error[labels[i]] -= 1
            g = x[:, None] * error
            n[at] = seen + g * g
            z[at] += g - (np.sqrt(n[at]) - np.sqrt(seen)) / alpha * w
    return weights(z, n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Temperature with the least log loss on rows kept out of training."""
    def loss(t: float) -> float:
        x = logits / t
        x = x - x.max(axis=1, keepdims=True)
        return float(np.mean(np.log(np.exp(x).sum(axis=1)) - x[np.arange(len(x)), labels]))
    return min(np.geomspace(0.02, 20, 121), key=loss) if len(logits) else 1.0


def train_language_model(documents: DataFrame, train_rows: int = TRAIN_ROWS) -> LanguageModel | None:
    """Model learned from (doc_id, text, lang); None if no row has text and lang."""
    known = documents.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    frequency = document_frequencies(known)
    idf = np.log((1 + sum(counts.values())) / (1 + frequency)) + 1
    share = F.create_map(*(F.lit(v) for k in languages
                           for v in (k, min(1.0, train_rows / len(languages) / counts[k]))))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [tfidf(t.as_py(), idf) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"),
                 pa.array([a.astype("<u2").tobytes() for a, _ in pairs], pa.binary()),
                 pa.array([x.astype("<f4").tobytes() for _, x in pairs], pa.binary())],
                ["doc_id", "lang", "at", "x"])

    key = documents.schema["doc_id"].dataType.simpleString()
    sample = known.where(chosen).mapInArrow(features, f"doc_id {key}, lang string, at binary, x binary").toPandas()
    sample = sample.sort_values(["doc_id", "lang"], ignore_index=True)
    rows = [(np.frombuffer(a, "<u2").astype(np.int64), np.frombuffer(x, "<f4").astype(float))
            for a, x in zip(sample["at"], sample["x"])]
    labels = np.searchsorted(languages, sample["lang"].to_numpy(str)) if len(sample) else np.empty(0, int)
    kept_out = np.arange(len(rows)) % 5 == 4
    weights = fit_ftrl([r for r, k in zip(rows, kept_out) if not k], labels[~kept_out], len(languages))
    logits = np.array([x @ weights[at] for (at, x), k in zip(rows, kept_out) if k])
    return LanguageModel(languages, idf, weights, fit_temperature(logits, labels[kept_out]))


def identify_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row, from its whole text.

    A null text, a text without any letter, and every text if there is no model get ``und`` with
    score 0.  Repeated rows stay repeated; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, best = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                if model is None or not any(map(str.isalpha, text)):
                    names.append("und")
                    best.append(0.0)
                else:
                    scores = model.scores(text)
                    names.append(model.languages[int(scores.argmax())])
                    best.append(float(scores.max()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()),
                                              pa.array(best, pa.float64())], ["doc_id", "lang_pred", "score"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(predict, f"doc_id {key}, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from training."""
    documents = read_table(spark, root, "documents")
    held_out = crc_fold(F.col("doc_id"), FOLDS, HELD_FOLD)
    model = train_language_model(documents.where(F.col("doc_id").isNotNull() & ~held_out))
    return identify_language(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
