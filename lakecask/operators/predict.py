"""Learning the brewery type from the other fields of a listing (Spark ML).

Across the directory the last word of a listing's name ("Taproom", "Brewpub",
"Brewing", ...) is what carries its type; the other fields only add noise that
the model overfits. Each listing becomes that token, hashed into a sparse
vector, and a multinomial logistic regression is fitted on the executors;
nothing but the fitted model reaches the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_type


def listing_tokens() -> Column:
    """Token array describing a listing without its type: the last word of its name."""
    last = F.lower(F.element_at(F.split(F.trim(F.col("name")), " "), -1))
    return F.filter(F.array(F.concat(F.lit("name_end:"), last)), lambda t: t.isNotNull())


def type_label(col: str = "brewery_type") -> Column:
    """Training label: the type trimmed and lower-cased; null when blank."""
    return normalize_type(col)


def fit_and_predict(train: DataFrame, score: DataFrame, features: int = 1 << 12,
                    max_iter: int = 20, reg: float = 0.05) -> DataFrame:
    """Fit on ``train`` (id, tokens, label) and return (id, predicted_type) for ``score``.

    Predictions are always one of the labels seen in training.
    """
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="skip",
                            stringOrderType="frequencyDesc").fit(train)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=features)
    lr = LogisticRegression(featuresCol="features", labelCol="label_idx", family="multinomial",
                            maxIter=max_iter, regParam=reg, elasticNetParam=0.0)
    model = Pipeline(stages=[tf, lr]).fit(indexer.transform(train))
    # The label indexer is applied to training rows only: scored rows need no label.
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=indexer.labels)
    return to_label.transform(model.transform(score.drop("label"))).select("id", "predicted_type")
