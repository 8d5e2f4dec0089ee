"""Toxicity scores from boosted trees over a few dense features.

A lexicon of words and word beginnings is learned from labelled documents:
those found in far more toxic than other documents. A text is then described
by how densely its words hit the lexicon, how close hits stand to a second
person ("you"), and by its capitals, punctuation and disguised spellings.
Trees turn these features into a score, isotonic regression turns the score
into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.llm.sampling import hash_sample
from tideline.session import materialize, ship_package

#: Labelled documents that a model is fitted on at most.
SAMPLE_ROWS = 20_000
REJECT_SCORE = 0.7
#: A lexicon entry occurs in so many toxic documents at least, and its
#: logarithmic odds to stand in one rather than in another are so high.
LEAST_DOCS, LEAST_ODDS = 5, 3.0
PREFIXES = (4, 5, 6, 7, 8)
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch sie tu te toi ton ta tes vous "
                          "votre vos usted ustedes ti tú tus vosotros".split())
#: Characters written in place of letters.
DISGUISE = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
MASKED = re.compile(r"[^\W\d_][\d*@$!#.\-_]+[^\W\d_]")
FEATURES = ("hits", "weight", "strongest", "different", "near_you", "capitals", "exclaims", "punctuation", "disguised",
            "words")


def _units(word: str) -> Iterator[str]:
    yield f"={word}"
    for n in PREFIXES:
        if len(word) >= n:
            yield word[:n]


class Lexicon(dict):
    """What each raw token means: 0 for plain words, else (weight, word,
    second person, disguised). Filled as tokens are met."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __missing__(self, token: str) -> int | tuple[float, str, bool, bool]:
        if len(self) > 500_000:
            self.clear()
        word = EDGES.sub("", token)
        disguised = bool(MASKED.search(word)) and not word.replace("-", "").isalpha()
        plain = re.sub(r"[\W\d_]+", "", word.translate(DISGUISE)) if disguised else word
        weight = max((self.weights.get(u, 0.0) for u in _units(plain)), default=0.0) if plain else 0.0
        you = word in SECOND_PERSON
        self[token] = (weight, plain, you, disguised) if weight or you or disguised else 0
        return self[token]


def describe(text: str, lexicon: Lexicon) -> list[float]:
    """The values of ``FEATURES`` for one text; all 0 for an empty one."""
    found = [(i, x) for i, x in enumerate(map(lexicon.__getitem__, text.lower().split())) if x]
    n = max(1, text.count(" ") + text.count("\n"))
    hits = [(i, x) for i, x in found if x[0]]
    you = np.array([i for i, x in found if x[2]])
    near = sum(bool(len(you)) and abs(you - i).min() <= 3 for i, _ in hits)
    size = max(1, len(text))
    marks = sum(map(text.count, ".,;:!?\"'"))
    return [100 * len(hits) / n, sum(x[0] for _, x in hits) / n * 100, max((x[0] for _, x in hits), default=0.0),
            float(len({x[1] for _, x in hits})), near / n * 100,
            sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")) / size, text.count("!") / size, marks / size,
            sum(x[3] for _, x in found) / n * 100, math.log1p(n) if text else 0.0]


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Weight of each word ("=word") and word beginning that marks toxic
    texts; ``labelled``: (text, toxic)."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                words = {EDGES.sub("", w) for w in set((text or "").lower().split())}
                units[int(toxic)].update({u for w in words if w for u in _units(w)})
        every = list(units[0].keys() | units[1].keys())
        yield pa.RecordBatch.from_pydict({"unit": every, "bad": [units[1][u] for u in every],
                                          "good": [units[0][u] for u in every]})

    total = labelled.agg(F.count("*"), F.sum("toxic")).first()
    bad, good = float(total[1] or 0), float(total[0] - (total[1] or 0))
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    rows = labelled.select("text", "toxic").mapInArrow(count, "unit string, bad long, good long") \
        .groupBy("unit").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")) \
        .filter(F.col("bad") >= LEAST_DOCS).select("unit", odds.alias("odds")).filter(F.col("odds") >= LEAST_ODDS)
    return {r["unit"]: r["odds"] for r in rows.collect()}


def with_features(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``docs`` (a ``text`` column first) with a vector of its features in
    place of the text."""
    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(weights)
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                values = [describe(t or "", lexicon) for t in part.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, pa.list_(pa.float64())), *part.columns[1:]],
                    names=["features", *part.schema.names[1:]])

    schema = T.StructType([T.StructField("features", T.ArrayType(T.DoubleType())), *docs.schema.fields[1:]])
    rows = docs.mapInArrow(compute, schema)
    return rows.withColumn("features", array_to_vector("features"))


class ToxicityModel:
    """A fitted lexicon, trees and calibration."""

    def __init__(self, weights: dict[str, float], trees, calibration):
        self.weights, self.trees, self.calibration = weights, trees, calibration

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id: str = "doc_id",
            text: str = "text", label: str = "toxic") -> ToxicityModel:
        """Fit on the texts of at most ``sample_rows`` rows of ``labels``,
        chosen by a hash of the id. Three fifths teach the lexicon, one fifth
        the trees, the rest the calibration. Null labels are left out. Without
        examples of both labels there is nothing to learn, and every text
        scores 0."""
        ship_package(docs.sparkSession)
        known = labels.filter(F.col(label).isin(0, 1)).select(
            id, F.col(label).cast("int").alias("toxic"), F.xxhash64(F.col(id).cast("string")).alias("order"))
        rows = docs.select(id, F.col(text).cast("string").alias("text")) \
            .join(F.broadcast(hash_sample(known, "order", sample_rows)), id).select("text", "toxic", "order")
        rows = materialize(rows)
        part = F.pmod(F.xxhash64("order"), F.lit(5))
        weights = learn_lexicon(rows.filter(part < 3))
        rest = materialize(with_features(rows.filter(part >= 3).select("text", "toxic", part.alias("part")), weights))
        fitting, holding = rest.filter("part < 4"), rest.filter("part = 4")
        if min(fitting.agg(F.countDistinct("toxic")).first()[0], holding.agg(F.countDistinct("toxic")).first()[0]) < 2:
            return cls(weights, None, None)
        trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=8).fit(fitting)
        scored = trees.transform(holding).select("toxic", vector_to_array("probability")[1].alias("raw"))
        calibration = IsotonicRegression(labelCol="toxic", featuresCol="raw").fit(
            scored.select(F.col("toxic").cast("double"), "raw"))
        return cls(weights, trees, calibration)

    def with_scores(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """(row, score): each row of ``docs`` as a struct, and the probability
        that its text is toxic. Null texts count as empty; nothing but the
        text is looked at."""
        row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "_text"]).alias("row")
        if self.trees is None:
            return docs.select(row, F.lit(0.0).alias("score"))
        rows = with_features(docs.select(F.col(text).cast("string").alias("text"), row), self.weights)
        rows = self.trees.transform(rows).select("row", vector_to_array("probability")[1].alias("raw"))
        rows = self.calibration.transform(rows)
        # Calibration has few steps; the trees' own score orders texts inside one.
        score = 0.99 * F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)) + 0.01 * F.col("raw")
        return rows.select("row", score.alias("score"))

    def score(self, docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
        """(id, score) for every row of ``docs``."""
        ids = docs.select(F.col(id), F.col(text).alias("_text"))
        return self.with_scores(ids, "_text").select(F.col("row")[id].alias(id), "score")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` without the rows that score ``REJECT_SCORE`` or more."""
    return model.with_scores(docs, text).filter(F.col("score") < REJECT_SCORE).select("row.*")
