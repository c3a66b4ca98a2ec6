"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

A lexicon of words and word beginnings is learned from labelled texts. The features are how
densely a text uses it, how often that happens near a second-person pronoun, and rates of
capitals, punctuation and obfuscated spellings. Trees turn the features into a raw score, and
an isotonic regression on scores of trees that have not seen a text turns that into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.rows import one_row_each
from pitwall.session import materialize

#: Pronouns of address in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split())
#: Figures and signs that stand in for letters.
STAND_INS = str.maketrans("013457@$!", "oieastasi")
STEMS = (4, 5)
NEAR = 5
PUNCTUATION = ".,;:!?\"'()[]{}<>-_*~…«»“”"
OBFUSCATED = re.compile(r"[^\W\d_][\d@$!*.\-_]+[^\W\d_]|(.)\1\1")
FEATURES = ("words", "hits", "density", "weight", "strongest", "near_you", "you", "capitals", "shouting", "punctuation", "obfuscated")
KEPT_WORDS = 300_000
#: Labelled texts that a model is fitted on, at most and about.
MAX_ROWS = 40_000
#: Parts of the labelled texts, of which each is scored by what the others taught.
PARTS = 3
FIT_TASKS = 12


def count_entries(labelled: DataFrame) -> DataFrame:
    """Words and word beginnings (written ``lowe*``) of toxic texts: in how many texts of each part they occur.

    ``labelled`` has ``text``, ``toxic`` and ``part``. Column ``bad`` has a count for each part of
    the toxic texts, ``held`` one of all texts. Entries of fewer than three toxic texts are left out.
    """
    words = F.array_distinct(F.transform(F.split(F.lower("text"), r"\s+"), lambda w: F.btrim(w, F.lit(PUNCTUATION))))
    stems = [F.transform(F.filter(words, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.substr(w, F.lit(1), F.lit(n)), F.lit("*"))) for n in STEMS]
    seen = labelled.select("toxic", "part", F.explode(F.array_distinct(F.concat(words, *stems))).alias("entry")).where("length(entry) > 2")
    bad = [F.count_if((F.col("part") == i) & (F.col("toxic") == 1)).alias(f"bad_{i}") for i in range(PARTS)]
    held = [F.count_if(F.col("part") == i).alias(f"held_{i}") for i in range(PARTS)]
    counted = seen.groupBy("entry").agg(*bad, *held)
    return counted.select("entry", *[F.array(*[f"{name}_{i}" for i in range(PARTS)]).alias(name) for name in ("bad", "held")]).where("aggregate(bad, 0L, (a, b) -> a + b) >= 3")


def choose_lexicon(counted: DataFrame, sizes: dict[int, tuple[float, float]], entries: int = 2_000) -> dict[str, float]:
    """Entries typical of the toxic texts of some parts, with their log odds.

    ``sizes`` has the numbers of toxic and other texts of those parts. An entry must occur in enough
    toxic texts not to be an accident; at most ``entries`` are kept, the most telling first.
    """
    toxic, clean = (sum(size[i] for size in sizes.values()) for i in (0, 1))
    bad, held = (reduce(Column.__add__, [F.col(name)[i] for i in sizes]) for name in ("bad", "held"))
    odds = F.log((F.col("bad") + 0.5) / (toxic + 1.0)) - F.log((F.col("held") - F.col("bad") + 0.5) / (clean + 1.0))
    telling = counted.select("entry", bad.alias("bad"), held.alias("held")).where(F.col("bad") >= max(3, 0.01 * toxic)).withColumn("odds", odds).where("odds > 2.5")
    return {row.entry: row.odds for row in telling.orderBy(F.desc(F.col("odds") * F.sqrt("bad")), "entry").limit(entries).collect()}


class FeatureReader:
    """Computes the features of texts and remembers what it found out about each word."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.known: dict[str, tuple[float, bool, bool]] = {}

    def _judge(self, word: str) -> tuple[float, bool, bool]:
        """Weight in the lexicon, whether it addresses someone, and whether it is obfuscated."""
        bare = word.strip(PUNCTUATION)
        hidden = bool(OBFUSCATED.search(bare))
        forms = {bare, re.sub(r"[\W_]", "", bare.translate(STAND_INS))} if hidden else {bare}
        weight = max(max(self.lexicon.get(form, 0.0), *(self.lexicon.get(form[:n] + "*", 0.0) if len(form) > n else 0.0 for n in STEMS)) for form in forms)
        if len(self.known) >= KEPT_WORDS:
            self.known.clear()
        self.known[word] = found = (weight, bare in SECOND_PERSON, hidden)
        return found

    def features(self, text: str | None) -> list[float]:
        text = text or ""
        words = text.lower().split()
        if not words:
            return [0.0] * len(FEATURES)
        known = self.known
        hits, you, hidden = [], [], 0
        for i, word in enumerate(words):
            weight, addresses, obfuscated = known.get(word) or self._judge(word)
            if weight:
                hits.append((i, weight))
            if addresses:
                you.append(i)
            hidden += obfuscated
        size, count = len(text), len(words)
        places = np.array(you)
        near = sum(bool(len(places)) and int(np.abs(places - i).min()) <= NEAR for i, _ in hits)
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        signs = (raw < 128) & (raw > 32) & ~((raw >= 48) & (raw <= 57)) & ~((raw | 32) >= 97) | (raw > 122) & (raw < 127)
        total = sum(weight for _, weight in hits)
        return [
            math.log1p(count), math.log1p(len(hits)), 100 * len(hits) / count, 100 * total / count, max((w for _, w in hits), default=0.0), 100 * near / count,
            100 * len(you) / count, float(((raw >= 65) & (raw <= 90)).sum()) / size, (text.count("!") + text.count("?")) / size, float(signs.sum()) / size, 100 * hidden / count,
        ]


def text_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``doc_id`` and ``features`` (an array, in the order of ``FEATURES``) of every whole text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FeatureReader(lexicon)
        for batch in batches:
            rows = [reader.features(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(compute, "doc_id long, features array<double>")


@dataclass
class ToxicityModel:
    """A lexicon, trees and their calibration; without trees every text gets ``prior``."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    prior: float

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score``, the probability that a text is toxic, of every row.

        Null and empty texts are scored on features of zero, repeated rows alike. Other columns are
        not read.
        """
        features = text_features(docs, self.lexicon)
        if self.trees is None:
            return features.select("doc_id", F.lit(self.prior).alias("score"))
        raw = _raw_scores(features, self.trees)
        return self.calibration.transform(raw).select("doc_id", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("score"))


def _raw_scores(features: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    scored = trees.transform(features.withColumn("vector", array_to_vector("features")))
    return scored.withColumn("raw", vector_to_array("probability")[1]).drop("vector", "probability", "rawPrediction", "prediction")


def _drawn(count: int, max_rows: int) -> Column:
    """Whether a document is among about ``max_rows`` of ``count``, by a hash of its id."""
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000))
    return draw < 1_000_000 * min(1.0, max_rows / max(1, count))


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of about ``max_rows`` labelled documents, for ``learn``.

    The labels are drawn before the join. As they are then bounded in number, they are sent to
    the texts, and no text is shuffled. Repeated labels count once; those without an id or
    other than 0 and 1 are left out.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
    return docs.select("doc_id", "text").join(F.broadcast(known.where(_drawn(known.count(), max_rows))), "doc_id")


def learn(labelled: DataFrame, max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Fit a model on ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    About ``max_rows`` rows at most take part, chosen by a hash of their ids; rows without a label
    or text are left out, and of rows that repeat a ``doc_id`` one counts. Every text teaches the
    lexicon, the trees and the calibration: the rows are parted, and each part gets its features
    from a lexicon, and its raw scores from trees, that were learned from the others. If all
    labels of the others are alike, there is nothing to learn, and every text gets the share of
    toxic ones.
    """
    rows = labelled.where("text is not null and toxic in (0, 1) and doc_id is not null").select("doc_id", "text", F.col("toxic").cast("double").alias("toxic"))
    count = rows.count()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part")
    chosen = materialize(one_row_each(rows.where(_drawn(count, max_rows)), "doc_id").select("*", part))
    held = {row.part: (row.bad, row.n - row.bad) for row in chosen.groupBy("part").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).collect()}
    bad, clean = (sum(sizes[i] for sizes in held.values()) for i in (0, 1))
    if any(bad == sizes[0] or clean == sizes[1] for sizes in [(0, 0), *held.values()]):
        return ToxicityModel({}, None, None, bad / (bad + clean) if held else 0.0)

    counted = materialize(count_entries(chosen))

    def measured(i: int) -> DataFrame:
        own = chosen.where(F.col("part") == i)
        return text_features(own, choose_lexicon(counted, {j: size for j, size in held.items() if j != i})).join(own.select("doc_id", "toxic", "part"), "doc_id")

    # Fitting takes hundreds of short stages, and the examples are few numbers for at most about max_rows texts.
    examples = materialize(reduce(DataFrame.unionByName, map(measured, held)).coalesce(FIT_TASKS))
    booster = GBTClassifier(featuresCol="vector", labelCol="toxic", maxIter=20, maxDepth=4, stepSize=0.2, minInstancesPerNode=5, seed=7)

    def fit(some: DataFrame) -> GBTClassificationModel:
        return booster.fit(some.withColumn("vector", array_to_vector("features")))

    unseen = [_raw_scores(examples.where(F.col("part") == i), fit(examples.where(F.col("part") != i))) for i in held]
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(reduce(DataFrame.unionByName, unseen))
    return ToxicityModel(choose_lexicon(counted, held), fit(examples), calibration, bad / (bad + clean))
