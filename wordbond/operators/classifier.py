"""A collocation classifier trained on judged pairs.

Features come from a pair's counts and its score: the log of the dunning
score, of the pair count and of both word totals, pointwise mutual
information, and the pair's share of each word's total. A logistic
regression (Spark ML, trained on the executors) maps them to the
probability that judges call the pair a collocation. Every scored pair gets
a prediction; pairs judged in several decades train once per decade. Only
the labeled pairs are used for fitting, and they are picked and saved first,
since fitting reads them many times; prediction is a plain column expression
over all pairs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.functions.scores import dunning
from wordbond.operators.joins import BROADCAST_KEYS
from wordbond.session import materialize

FEATURES = ["f_score", "f_c12", "f_c1", "f_c2", "f_pmi", "f_share1", "f_share2"]


def pair_features(pairs: DataFrame) -> DataFrame:
    """``decade, ngram, c12`` with the model's feature columns, for pairs with positive word totals.

    Where the pair count is not positive, features may be null.
    """
    def d(c):
        return F.col(c).cast("double")

    return pairs.where((F.col("c1") > 0) & (F.col("c2") > 0)).select(
        "decade", "ngram", "c12",
        F.log1p(F.greatest(dunning(), F.lit(0.0))).alias("f_score"),
        F.log(d("c12")).alias("f_c12"),
        F.log(d("c1")).alias("f_c1"),
        F.log(d("c2")).alias("f_c2"),
        F.log(d("c12") * d("n") / (d("c1") * d("c2"))).alias("f_pmi"),
        (d("c12") / d("c1")).alias("f_share1"),
        (d("c12") / d("c2")).alias("f_share2"),
    )


def training_pairs(pairs: DataFrame, labeled: DataFrame) -> DataFrame:
    """The features and the ``label`` of every labeled pair.

    The n-grams are picked by a semi-join, which Spark moves below the joins that
    made ``pairs``, so that only labeled pairs get their word totals here.
    """
    labeled = materialize(labeled.select("ngram", F.col("label").cast("double").alias("label")), "labels")
    few = F.broadcast(labeled) if labeled.count() <= BROADCAST_KEYS else labeled
    judged = pairs.join(few.select("ngram"), "ngram", "left_semi")
    return pair_features(judged).where("c12 > 0").join(few, "ngram")


def train_and_predict(pairs: DataFrame, labeled: DataFrame, reg: float = 0.01) -> DataFrame:
    """``decade, ngram, probability`` for every scored pair.

    ``labeled`` holds ``ngram, label`` (boolean). The model is fitted by Spark
    ML on the labeled rows; its few coefficients (one per feature) are then
    applied as a column expression, so scoring every pair runs inside
    whole-stage code generation. Scored pairs whose pair count is not
    positive have no features (no logarithm) and get probability 0.
    """
    train = materialize(training_pairs(pairs, labeled), "training-pairs")
    if train.limit(1).count() == 0:
        raise ValueError("no scored pair has a label; the classifier needs judged pairs to train on")
    fitted = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
        ]
    ).fit(train)
    scaler, model = fitted.stages[1], fitted.stages[2]
    means, stds = scaler.mean.toArray(), scaler.std.toArray()
    weights = model.coefficients.toArray()
    margin = F.lit(float(model.intercept))
    for name, mean, std, w in zip(FEATURES, means, stds, weights):
        if std > 0:
            margin = margin + F.lit(float(w / std)) * (F.col(name) - F.lit(float(mean)))
    probability = F.when(F.col("c12") > 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).otherwise(0.0)
    return pair_features(pairs).select("decade", "ngram", probability.alias("probability"))
