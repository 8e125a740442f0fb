"""Text quality by supervised subword embeddings.

Words and character n-grams are hashed to rows of one table of vectors.  A document is the mean
of its vectors, and a softmax layer turns it into class probabilities.  Vectors and output layer
are learned together by stochastic gradient descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm import ngrams
from sectorflow.llm.common import crc_fold, labelled_texts, read_table
from sectorflow.llm.language import softmax

BUCKETS = 1 << 17
LENGTHS = (2, 3, 4)
DIMENSIONS = 8
EMPTY = 0
#: Labelled documents on which the vectors are learned.
TRAIN_ROWS = 6_000
FOLDS, HELD_FOLD = 4, 2
GOOD_FROM = 0.7


def subwords(text: str) -> np.ndarray:
    """Buckets of all words and character n-grams; capitals and signs count, as they mark junk.

    A text without any, such as an empty one, has a bucket of its own.
    """
    codes = ngrams.code_points(text)
    if len(codes) < min(LENGTHS) and not text.strip():
        return np.array([EMPTY])
    return np.concatenate([ngrams.words(codes, BUCKETS), ngrams.char_ngrams(codes, LENGTHS, BUCKETS)])


def fit_embeddings(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 6,
                   rate: float = 0.5) -> np.ndarray:
    """Per bucket, the score it adds to each class.

    ``rows`` holds each document's buckets and their shares.  As the output layer is linear, the
    mean vector times the layer equals the mean of each bucket's vector times the layer, so that
    product is all that scoring needs.
    """
    rng = np.random.default_rng(0)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((DIMENSIONS, 2), np.float32)
    steps, step = epochs * len(rows), 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at, share = rows[i]
            lr = rate * (1 - step / steps)
            step += 1
            mean = share @ vectors[at]
            error = softmax(mean @ output)
            error[labels[i]] -= 1
            back = output @ error
            output -= lr * np.outer(mean, error)
            # Shares are tiny in long texts; the same step for each bucket in use lets them learn.
            vectors[at] -= lr * back
    return vectors @ output


def train_quality_model(documents: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS,
                        folds: int = FOLDS, held_fold: int = HELD_FOLD) -> np.ndarray:
    """Bucket scores learned from labels.quality outside the held-out fold; zeros without labels."""
    sample = labelled_texts(documents, labels, "quality", train_rows, folds, held_fold)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            used = [np.unique(subwords(t.as_py()), return_counts=True) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"),
                 pa.array([a.astype("<u4").tobytes() for a, _ in used], pa.binary()),
                 pa.array([c.astype("<u4").tobytes() for _, c in used], pa.binary())],
                ["doc_id", "label", "at", "n"])

    key = documents.schema["doc_id"].dataType.simpleString()
    table = sample.select("doc_id", "label", "text").mapInArrow(
        features, f"doc_id {key}, label int, at binary, n binary").toPandas().sort_values("doc_id")
    rows, marks = [], []
    for at, n, label in zip(table["at"], table["n"], table["label"]):
        counts = np.frombuffer(n, "<u4").astype(np.float32)
        rows.append((np.frombuffer(at, "<u4").astype(np.int64), counts / counts.sum()))
        marks.append(int(label > 0))
    return fit_embeddings(rows, np.array(marks, int))


def mean_score(margins: np.ndarray, text: str) -> float:
    return float(1 / (1 + np.exp(-margins[subwords(text)].mean(dtype=float))))


def score_quality(documents: DataFrame, bucket_scores: np.ndarray) -> DataFrame:
    """(doc_id, score, predicted) for every row; score is the probability of good quality.

    Null and empty texts are scored as the labelled empty texts were marked.
    Repeated rows stay repeated; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast((bucket_scores[:, 1] - bucket_scores[:, 0]).astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margins = shared.value
        for batch in batches:
            scores = [mean_score(margins, t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    key = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(score, f"doc_id {key}, score double")
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a quarter of them is held out from training."""
    documents = read_table(spark, root, "documents")
    model = train_quality_model(documents, read_table(spark, root, "labels"))
    return score_quality(documents, model).select(
        "doc_id", crc_fold(F.col("doc_id"), FOLDS, HELD_FOLD).alias("held_out"), "score", "predicted")
