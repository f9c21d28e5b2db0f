"""Text quality by co-training: one classifier reads the text, the other what is known about it.

Few documents have a label. In each round both classifiers learn from their own examples,
then each passes the unlabelled documents that it is sure of to the other one. At the end
both are calibrated on labels that neither has seen, if there are enough of both classes,
and their odds are added up.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import bound_batches, ship_package
from .storage import stored

#: Rounds of exchange, and how sure a classifier must be to pass a document on.
ROUNDS, SURE = 2, 0.98
#: One in so many labels is kept back to calibrate the classifiers.
HELD_BACK = 5
#: With fewer labels of a class on either side nothing is kept back, and the classifiers stay uncalibrated.
LEAST_OF_CLASS = 5
#: Hash buckets for sources and for languages.
SOURCES, LANGUAGES = 32, 8
VIEWS = ("content", "metadata")

#: The class of each byte: small, capital, digit, white space, punctuation, symbol, other.
BYTE_CLASS = np.full(256, 6)
for number, members in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t\n\x0b\f\r", b".,;:!?'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~")):
    BYTE_CLASS[list(members)] = number


def content_features(text: str | None) -> list[float]:
    """Shares of character classes, and how much the words repeat and vary."""
    raw = (text or "").encode()
    words = raw.split()
    n, chars = max(1, len(words)), max(1, len(raw))
    shares = np.bincount(BYTE_CLASS, np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256), 7) / chars
    repeats = sum(map(bytes.__eq__, words, words[1:])) / n
    return [*shares.tolist(), repeats, len(set(words)) / n, min(len(raw) / n, 40) / 10, float(np.log1p(len(words))) / 10]


def metadata_features(source: str | None, lang: str | None, chars: int | None) -> list[float]:
    """The document's source and language, hashed to places of their own, and its length."""
    found = [0.0] * (SOURCES + LANGUAGES + 1)
    found[zlib.crc32((source or "").encode()) % SOURCES] = 1.0
    found[SOURCES + zlib.crc32((lang or "").encode()) % LANGUAGES] = 1.0
    found[-1] = float(np.log1p(max(chars or 0, 0))) / 10
    return found


def _features(text: Column, source: Column, lang: Column) -> Column:
    """A struct with the features of both views."""
    @F.arrow_udf("struct<content:array<double>,metadata:array<double>>")
    def features(texts: pa.Array, sources: pa.Array, langs: pa.Array, chars: pa.Array) -> pa.Array:
        content = pa.array([content_features(t.as_py()) for t in texts], pa.list_(pa.float64()))
        metadata = pa.array(map(metadata_features, *(x.to_pylist() for x in (sources, langs, chars))), pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([content, metadata], VIEWS)

    return features(text, source, lang, F.length(text))


def _logit(features: Column, weights: list[float]) -> Column:
    """Log-odds of good quality: the last weight is the intercept."""
    products = F.zip_with(features, F.array(*map(F.lit, weights[:-1])), lambda x, w: x * w)
    return F.aggregate(products, F.lit(float(weights[-1])), lambda total, x: total + x)


def _fit(rows: DataFrame, features: Column, label: str) -> list[float]:
    """Weights and intercept of a logistic regression; with one class only, the sure odds of it."""
    model = LogisticRegression(featuresCol="x", labelCol="y", regParam=1e-4, maxIter=30).fit(
        rows.select(array_to_vector(features).alias("x"), F.col(label).cast("double").alias("y")))
    return [*model.coefficients.toArray().tolist(), float(np.clip(model.intercept, -20, 20))]


def train(documents: DataFrame, labels: DataFrame, text: str, source: str, lang: str, key: str, label: str) -> dict:
    """Weights of both views and of their calibration; empty without labels of both classes."""
    given = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(F.col(key).alias("key")).agg(
        F.min(label).alias("label"))
    features = documents.select(F.col(f"`{key}`").alias("key"), _features(F.col(f"`{text}`"), F.col(f"`{source}`"), F.col(f"`{lang}`")).alias("f"))
    rows = stored(features.join(given, "key", "left").select("key", "label", "f.*"), "quality-features")
    held_back = F.pmod(F.xxhash64("key"), F.lit(HELD_BACK)) == 0
    counts = rows.where("label is not null").groupBy("label", held_back.alias("held")).agg(F.count(F.lit(1)).alias("n")).collect()
    if len({r.label for r in counts}) < 2:
        return {}
    calibrated = len(counts) == 4 and min(r.n for r in counts) >= LEAST_OF_CLASS
    if not calibrated:
        held_back = F.lit(False)
    learned = {view: F.when(~held_back, F.col("label")) for view in VIEWS}
    weights = {}
    for turn in range(ROUNDS + 1):
        weights = {view: _fit(rows.withColumn("y", learned[view]).where("y is not null"), F.col(view), "y") for view in VIEWS}
        chance = {view: 1 / (1 + F.exp(-_logit(F.col(view), weights[view]))) for view in VIEWS}
        passed = {view: F.when(chance[view] >= SURE, 1).when(chance[view] <= 1 - SURE, 0) for view in VIEWS}
        for view, other in (VIEWS, VIEWS[::-1]):
            learned[view] = F.when(F.col("label").isNotNull(), F.when(~held_back, F.col("label"))).otherwise(passed[other])
    scores = {view: F.array(_logit(F.col(view), weights[view])) for view in VIEWS}
    check = rows.where((held_back if calibrated else F.lit(True)) & F.col("label").isNotNull())
    return {"views": weights, "calibration": {view: _fit(check, scores[view], "label") if calibrated else [1.0, 0.0] for view in VIEWS},
            "prior": float(check.agg(F.avg("label")).first()[0])}


def classify_quality(docs: DataFrame, labels: DataFrame, text: str = "text", source: str = "source", lang: str = "lang",
                     key: str = "doc_id", label: str = "quality", into: str = "quality_score") -> DataFrame:
    """Add the chance, from 0 to 1, that each document is of good quality.

    ``labels`` holds ``key`` and ``label`` (1 good, 0 bad; others are ignored, and of several
    labels for one key the worst counts). All labelled and unlabelled documents take part in
    the training. Null texts, sources and languages count as empty. Without labels of both
    classes every score is null. Every row is kept, repeated ones too; an existing column
    named ``into`` is replaced.
    """
    ship_package(docs.sparkSession)
    bound_batches(docs.sparkSession)
    model = train(docs, labels, text, source, lang, key, label)
    if not model:
        return docs.withColumn(into, F.lit(None).cast("double"))
    prior = float(np.log(model["prior"] / (1 - model["prior"])))
    views = "_views"
    while views in docs.columns:
        views = f"_{views}"
    odds = [_logit(F.array(_logit(F.col(views)[view], model["views"][view])), model["calibration"][view]) - prior for view in VIEWS]
    return (docs.withColumn(views, _features(F.col(f"`{text}`"), F.col(f"`{source}`"), F.col(f"`{lang}`")))
            .withColumn(into, 1 / (1 + F.exp(-(sum(odds, F.lit(prior)))))).drop(views))
