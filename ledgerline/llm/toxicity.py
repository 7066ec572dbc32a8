"""Toxicity scores: gradient-boosted trees over dense text features, calibrated by isotonic regression.

Features come from the text alone: densities of a lexicon, its nearness to
second-person words, capitals, punctuation and obfuscated spellings.  The
lexicon holds a few well-known insults and the words and word beginnings that a
bounded sample of labelled texts ties to toxic ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.scratch import durable

#: Common insults in English, German, French and Spanish.
INSULTS = frozenset("""
idiot moron stupid loser scum trash pathetic worthless disgusting clown imbecile dumb jerk
trottel dummkopf arschloch abschaum versager
crétin imbécile connard débile abruti
estúpido idiota imbécil inútil basura
""".split())
#: Words that address the reader in those languages.
SECOND_PERSON = frozenset("you your yours yourself u du dich dir dein deine ihr euch tu toi te ton ta tes vous votre vos usted ustedes tú ti tus".split())
#: Signs often written for letters.
SIGNS = str.maketrans("013457@$!", "oieastasi")
PREFIX_LENGTHS = (4, 5, 6)
NEAR_WORDS = 5
#: Tasks that share the sample.
SAMPLE_PARTS = 8
FOLDS = 5
FEATURES = ("hits per word", "hits", "distinct hits", "hits near second person", "second person per word", "capitals", "punctuation", "exclamation marks", "obfuscated words", "words")

_WORD = re.compile(r"[^\W_]+")
_OBFUSCATED = re.compile(r"(?<![^\W_])[^\W\d_]+[0-9@$!*]+[^\W\d_][\w@$!*]*")
_PUNCTUATION = re.compile(r"[^\w\s]+")
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]+")


def terms(word: str) -> Iterator[str]:
    """A word and, marked by a star, its beginnings."""
    yield word
    for n in PREFIX_LENGTHS:
        if len(word) > n:
            yield f"{word[:n]}*"


class TextFeatures:
    """Dense features of a text for one lexicon of words and word beginnings."""

    def __init__(self, lexicon: frozenset[str]):
        self.whole = frozenset(x for x in lexicon if not x.endswith("*"))
        self.begins = frozenset(x[:-1] for x in lexicon if x.endswith("*"))
        self.lengths = tuple(sorted({len(x) for x in self.begins}))

    def _bad(self, word: str) -> bool:
        return word in self.whole or any(word[:n] in self.begins for n in self.lengths if len(word) > n)

    def __call__(self, text: str | None) -> list[float]:
        text = text or ""
        lower = text.lower()
        words = _WORD.findall(lower)
        n = max(1, len(words))
        distinct = set(words)
        bad = distinct & self.whole
        for k in self.lengths:
            bad.update(w for w in distinct if w[:k] in self.begins and len(w) > k)
        at = [i for i, w in enumerate(words) if w in bad] if bad else []
        addressed = distinct & SECOND_PERSON
        near = sum(any(w in addressed for w in words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in at) if addressed else 0
        masked = _OBFUSCATED.findall(lower)
        hidden = [w for x in masked if self._bad(w := x.translate(SIGNS).replace("*", ""))]
        hits = len(at) + len(hidden)
        chars = max(1, len(text))
        return [hits / n, math.log1p(hits), math.log1p(len(bad) + len(set(hidden))), near / max(1, hits), (sum(w in addressed for w in words) if addressed else 0) / n,
                sum(map(len, _CAPITALS.findall(text))) / chars, sum(map(len, _PUNCTUATION.findall(text))) / chars, text.count("!") / n, len(masked) / n, math.log1p(len(words))]


def features(text: Column, lexicon: frozenset[str]) -> Column:
    """An array of the values named by FEATURES for each whole text; null counts as empty."""

    @F.arrow_udf("array<double>")
    def extract(texts: pa.Array) -> pa.Array:
        of = TextFeatures(lexicon)
        return pa.array([of(x.as_py()) for x in texts], pa.list_(pa.float64()))

    return extract(text)


def features_as_new(text: Column, fold: Column, lexicons: list[frozenset[str]]) -> Column:
    """The same features, each text with the lexicon of its fold."""

    @F.arrow_udf("array<double>")
    def extract(texts: pa.Array, folds: pa.Array) -> pa.Array:
        of = [TextFeatures(x) for x in lexicons]
        return pa.array([of[i.as_py()](x.as_py()) for x, i in zip(texts, folds, strict=True)], pa.list_(pa.float64()))

    return extract(text, fold)


def learn_lexicons(sample: DataFrame, least_texts: int = 5) -> tuple[frozenset[str], list[frozenset[str]]]:
    """Words and word beginnings of which the sample (text, label, fold) shows that they mark toxic texts.

    The first lexicon is that of the whole sample, the others leave out one fold
    each; one pass counts for all of them.  A term counts when the share of
    toxic texts among those that hold it is, with 95 % confidence, above half
    and above three times the overall share.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, toxic = [Counter() for _ in range(FOLDS)], [Counter() for _ in range(FOLDS)]
        for batch in batches:
            for text, label, fold in zip(*batch.columns, strict=True):
                found = {t for w in set(_WORD.findall((text.as_py() or "").lower())) for t in terms(w)}
                held[fold.as_py()].update(found)
                if label.as_py():
                    toxic[fold.as_py()].update(found)
        for i, (n, k) in enumerate(zip(held, toxic, strict=True)):
            yield pa.RecordBatch.from_arrays([pa.array(list(n), pa.string()), pa.array([i] * len(n), pa.int32()), pa.array(list(n.values()), pa.int64()), pa.array([k[t] for t in n], pa.int64())],
                                             names=["term", "fold", "held", "toxic"])

    def marks(left_out: int | None) -> Column:
        n, k = (F.sum(F.when(F.col("fold") != left_out, F.col(c)).otherwise(0) if left_out is not None else F.col(c)) for c in ("held", "toxic"))
        texts, toxic = (sum(r[c] for r in sizes if r.fold != left_out) for c in ("n", "k"))
        n, z = F.greatest(n, F.lit(1)), 1.96
        p = k / n
        lowest = (p + z * z / (2 * n) - z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
        return (k >= least_texts) & (lowest > min(0.9, max(0.5, 3 * toxic / max(1, texts))))

    sizes = sample.groupBy("fold").agg(F.count("*").alias("n"), F.sum("label").alias("k")).collect()  # a row for each fold
    counts = sample.select("text", "label", "fold").mapInArrow(count, "term string, fold int, held long, toxic long")
    found = counts.groupBy("term").agg(F.array(*map(marks, (None, *range(FOLDS)))).alias("marks")).where(F.exists("marks", lambda x: x)).collect()  # of a bounded sample
    whole, *others = (frozenset(r.term for r in found if r.marks[i]) for i in range(FOLDS + 1))
    return whole, others


@dataclass(frozen=True)
class ToxicityModel:
    """base is the score of every text when the labels held only one class."""

    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    curve: IsotonicRegressionModel | None
    base: float

    def score(self, docs: DataFrame, text: str = "text", to: str = "score") -> DataFrame:
        """docs with a score from 0 to 1 in column `to`; null and empty texts are scored as texts without words."""
        if self.trees is None:
            return docs.withColumn(to, F.lit(self.base))
        kept = [F.col(f"`{c}`") for c in docs.columns if c != to]
        inner = docs.select(F.struct(*kept).alias("row"), array_to_vector(features(F.col(text), self.lexicon)).alias("features"))
        inner = self.trees.transform(inner).select("row", vector_to_array("probability")[1].alias("raw"))
        # the calibrated steps, with the order within a step kept
        score = F.col("calibrated") * 0.98 + F.col("raw") * 0.02
        return self.curve.transform(inner).select("row.*", F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)).alias(to))


def fit(docs: DataFrame, labels: DataFrame, most_texts: int = 12_000, trees: int = 20, depth: int = 3) -> ToxicityModel:
    """Fit on the texts of docs (key, text) that have a label 0 or 1 in labels (key, label).

    At most `most_texts` labels are used, chosen by a hash of the key; other
    labels and null keys are left out.  Texts are scored with the lexicon of
    the whole sample, but learnt from with that of the other folds, as if they
    were new.  The first fold is kept from the trees, for calibration.
    """
    chosen = labels.where("key is not null and label in (0, 1)").select("key", F.col("label").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("key"), "key", "label").limit(most_texts)
    texts = docs.select("key", "text").join(F.broadcast(chosen), "key")  # at most `most_texts` rows of two numbers
    sample = durable(texts.select("text", "label", F.pmod(F.xxhash64("key"), F.lit(FOLDS)).cast("int").alias("fold")).repartition(SAMPLE_PARTS))
    n, base = sample.agg(F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))).first()
    lexicon, others = learn_lexicons(sample)
    lexicon |= INSULTS
    if not 0 < base < 1:
        return ToxicityModel(lexicon, None, None, float(base))
    found = features_as_new(F.col("text"), F.col("fold"), [x | INSULTS for x in others])
    rows = durable(sample.select("label", (F.col("fold") == 0).alias("held"), array_to_vector(found).alias("features")))
    for_trees = rows.where("not held")
    if for_trees.select("label").distinct().count() < 2:
        for_trees = rows
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, minInstancesPerNode=max(1, min(20, n // 100)), seed=1).fit(for_trees)
    raw = model.transform(rows.where("held") if rows.where("held").select("label").distinct().count() == 2 else rows).select("label", vector_to_array("probability")[1].alias("raw"))
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(raw)
    return ToxicityModel(lexicon, model, curve, float(base))


def held_out(key: Column) -> Column:
    """Whether a row is kept from learning: crc32 of the key as text leaves the remainder 1 by 3."""
    return F.coalesce(F.crc32(key.cast("string")) % 3 == 1, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the labels (doc_id, toxic) of documents that are not held out."""
    learned = labels.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("key"), F.col("toxic").alias("label"))
    return fit(docs.select(F.col("doc_id").alias("key"), "text"), learned)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document; 1 is predicted from 0.7 on."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = model.score(docs).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
