"""Toxicity by gradient-boosted trees over a few dense features of the text.

The features are densities of insulting words, their nearness to second-person words, capitals,
punctuation and disguised spellings.  Besides a short general list, insulting words are taken
from the labelled documents: those far more frequent in toxic texts than chance allows.  Trees
and the isotonic calibration of their scores are fitted on different labelled rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorflow.llm.common import crc_fold, labelled_texts, read_table, stored

#: Insults in English, German, French and Spanish.
INSULTS = frozenset("""
    asshole bastard bitch clown coward creep crap cretin disgusting dumb dumbass fool freak garbage hate idiot
    idiotic idiots imbecile jerk liar loser losers moron morons moronic pathetic pig rat scum scumbag stupid
    stupidity trash ugly vermin worthless
    abschaum arschloch blöd bloed dumm dummkopf ekelhaft idioten versager wertlos
    abruti connard crétin débile dégoûtant imbécile minable ordure pathétique salaud stupide
    asqueroso basura cabrón estúpido idiota imbécil inútil patético payaso tonto""".split())
SECOND_PERSON = frozenset("""
    you your yours yourself youre u ur du dich dir dein deine deinen deiner ihr euch euer
    tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros""".split())
#: Signs that stand for letters in disguised spellings.
LOOKALIKES = str.maketrans("013457@$!|", "oieastasil")
EDGES = ".,;:!?\"'()[]{}<>|#$%&*-_/\\…«»“”„¿¡"
SPACED = re.compile(r"(?<!\S)(?:\w ){3,}\w(?!\S)")
NEAR_WORDS = 5

#: Labelled documents from which insulting words are learned.
LEXICON_ROWS = 20_000
#: Labelled documents on which the trees and the calibration are fitted.
TRAIN_ROWS = 40_000
FOLDS, HELD_FOLD = 3, 1
TOXIC_FROM = 0.7


def toxic_features(text: str, learned: frozenset[str]) -> list[float]:
    """Dense features of one text; all zero for a text without words."""
    tokens = text.lower().split()
    n = len(tokens)
    if not n:
        return [0.0] * 12
    hits, seconds, taught, disguised, mixed = [], [], 0, 0, 0
    for i, token in enumerate(tokens):
        if not token.isalpha():
            token = token.strip(EDGES) or token
            if not token.isalpha():
                plain = "".join(filter(str.isalpha, token.translate(LOOKALIKES)))
                mixed += any(map(str.isalpha, token))
                if plain in INSULTS or plain in learned:
                    disguised += 1
                    hits.append(i)
                continue
        if token in INSULTS:
            hits.append(i)
        elif token in learned:
            taught += 1
        if token in SECOND_PERSON:
            seconds.append(i)
    for run in SPACED.findall(text.lower()):
        disguised += run.replace(" ", "") in INSULTS
    near = 0
    if hits and seconds:
        at = np.searchsorted(seconds, hits)
        places = np.array([-n, *seconds, 2 * n])
        near = int((np.minimum(np.abs(places[at] - hits), np.abs(places[at + 1] - hits)) <= NEAR_WORDS).sum())
    letters = sum(map(str.isalpha, text)) or 1
    return [float(x) for x in (
        len(hits) / n, np.log1p(len(hits)), taught / n, np.log1p(taught), np.log1p(disguised), mixed / n,
        len(seconds) / n, np.log1p(near), sum(map(str.isupper, text)) / letters, text.count("!") / n,
        (len(text) - letters - text.count(" ")) / len(text), np.log1p(n))]


def learn_insults(texts: DataFrame, least: float = 8.0, most: int = 200) -> frozenset[str]:
    """Words of (text, label) that are in toxic texts ``least`` deviations more often than by chance.

    Weaker words than a third of the best one's excess are left out, and copies of a text count once.
    """
    texts = texts.groupBy(F.xxhash64("text")).agg(F.first("text").alias("text"), F.max("label").alias("label"))
    texts = stored(texts.select("text", "label"), "toxic-words")
    share = texts.agg(F.avg("label")).first()[0]
    if not share or share == 1:
        return frozenset()
    words = texts.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    counts = words.where("word <> ''").groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    excess = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    rows = counts.select("word", excess.alias("excess")).where(F.col("excess") >= least).orderBy(F.desc("excess"), "word").limit(most).collect()
    return frozenset(r.word for r in rows if r.excess >= rows[0].excess / 3)


def feature_column(learned: frozenset[str]) -> Column:
    """Array of the dense features of column ``text``."""
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([toxic_features(t.as_py() or "", learned) for t in texts], pa.list_(pa.float64()))

    # Declared non-deterministic so that a filter on the result does not read the text again.
    return F.arrow_udf(features, "array<double>").asNondeterministic()(F.col("text"))


class ToxicityModel:
    """Learned words, trees and calibration; ``trees`` is None when there was nothing to learn."""

    def __init__(self, learned: frozenset[str], trees, calibration, share: float):
        self.learned, self.trees, self.calibration, self.share = learned, trees, calibration, share

    def add_score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """``docs`` with the probability that a row's whole text is toxic; null counts as empty.

        Repeated rows stay repeated.  All columns are kept, except one that is called ``name`` already.
        """
        if self.trees is None:
            return docs.withColumn(name, F.lit(self.share))
        rows = docs.select(F.struct(*(c for c in docs.columns if c != name)).alias("row"), array_to_vector(feature_column(self.learned)).alias("_features"))
        scored = self.trees.transform(rows).withColumn("_raw", vector_to_array("_probability")[1])
        return self.calibration.transform(scored).select("row.*", F.least(F.lit(1.0), F.greatest(F.lit(0.0), "_score")).alias(name))


def train_toxicity_model(documents: DataFrame, labels: DataFrame, folds: int = FOLDS,
                         held_fold: int = HELD_FOLD) -> ToxicityModel:
    """Learn from labels.toxic outside the held-out fold, on about TRAIN_ROWS documents.

    Rows without doc_id, text or label teach nothing.  Without both toxic and clean rows, every
    text gets the share of toxic ones (0 without labels) as its score.
    """
    learned = learn_insults(labelled_texts(documents, labels, "toxic", LEXICON_ROWS, folds, held_fold))
    known = labelled_texts(documents, labels, "toxic", TRAIN_ROWS, folds, held_fold)
    rows = stored(known.select("doc_id", F.col("label").cast("double").alias("label"),
                               feature_column(learned).alias("features")), "toxic-features")
    rows = rows.select("doc_id", "label", array_to_vector("features").alias("_features"))
    fold = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    fit, calibrate = rows.where(~fold), rows.where(fold)
    share = rows.agg(F.avg("label")).first()[0] or 0.0
    if fit.select("label").distinct().count() < 2 or calibrate.isEmpty():
        return ToxicityModel(learned, None, None, float(share))
    trees = GBTClassifier(
        featuresCol="_features", labelCol="label", predictionCol="_class", maxIter=15, maxDepth=3,
        stepSize=0.3, minInstancesPerNode=5, seed=1).setProbabilityCol("_probability").setRawPredictionCol("_margin").fit(fit)
    scores = trees.transform(calibrate).select("label", vector_to_array("_probability")[1].alias("_raw"))
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="label", predictionCol="_score").fit(scores)
    return ToxicityModel(learned, trees, calibration, float(share))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a third of them is held out from training."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    scored = train_toxicity_model(documents, read_table(spark, root, "labels")).add_score(documents)
    return scored.select("doc_id", crc_fold(F.col("doc_id"), FOLDS, HELD_FOLD).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with all its columns, without the rows whose text is judged toxic."""
    model = train_toxicity_model(docs, labels)
    return model.add_score(docs, "_toxicity").where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")
