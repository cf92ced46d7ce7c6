"""The smoothed Gaussian naive Bayes against MLlib's Gaussian naive Bayes at MLlib's variance floor."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from marquee.operators.bayes import SmoothedGaussianNB, bernoulli_bayes


def test_matches_mllib_gaussian(spark):
    rng = np.random.default_rng(4)
    # Made-up two-class data with an indicator column constant in one class.
    n = 400
    y = (rng.random(n) < 0.3).astype(float)
    x1 = rng.normal(loc=y * 2.0, scale=1.0)
    x2 = rng.normal(loc=5.0 - y, scale=2.0)
    x3 = np.where(y == 1, 0.0, (rng.random(n) < 0.5).astype(float))
    rows = [(float(a), float(b), float(c), float(l)) for a, b, c, l in zip(x1, x2, x3, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, label double").withColumn(
        "features", array_to_vector(F.array("a", "b", "c"))
    )
    ours = SmoothedGaussianNB(varSmoothing=1e-9).fit(df).transform(df)
    theirs = NaiveBayes(modelType="gaussian").fit(df).transform(df)
    a = ours.select(vector_to_array("probability").alias("p"), "prediction").collect()
    b = theirs.select(vector_to_array("probability").alias("p"), "prediction").collect()
    assert [r["prediction"] for r in a] == [r["prediction"] for r in b]
    assert np.allclose([r["p"] for r in a], [r["p"] for r in b], atol=1e-6)


def test_smoothing_tames_constant_indicators(spark):
    rows = [(0.0, 1.0, 0.0), (0.0, 1.2, 0.0), (1.0, 0.9, 0.0), (0.0, 3.0, 1.0), (0.0, 3.2, 1.0), (0.0, 2.9, 1.0)]
    df = spark.createDataFrame(rows, "ind double, x double, label double").withColumn("features", array_to_vector(F.array("ind", "x")))
    test = spark.createDataFrame([(1.0, 3.1)], "ind double, x double").withColumn("features", array_to_vector(F.array("ind", "x")))
    sharp = SmoothedGaussianNB(varSmoothing=1e-9).fit(df).transform(test).first()["prediction"]
    smooth = SmoothedGaussianNB(varSmoothing=0.5).fit(df).transform(test).first()["prediction"]
    # The indicator is constant (0) in class 1, so the tiny floor forces class 0; a wider floor lets x decide.
    assert sharp == 0.0 and smooth == pytest.approx(1.0)


def test_bernoulli_model_of_one_class_and_absent_flag(spark):
    rows = spark.createDataFrame([(1, "a", True), (2, None, False), (3, "b", False)], "k int, c string, y boolean")
    got = {r.k: r.probability for r in bernoulli_bayes(rows, {"f": F.lit(False)}, ["c"], F.col("y")).collect()}
    # Row 2 has no feature: flag absent in both classes, values a and b.
    yes, no = 1 / 3 * (2 / 3) * (1 / 3) * (2 / 3), 2 / 3 * (3 / 4) * (3 / 4) * (2 / 4)
    assert got[2] == pytest.approx(yes / (yes + no))
    assert [r.probability for r in bernoulli_bayes(rows.where("not y"), {}, ["c"], F.col("y")).collect()] == [0.0, 0.0]
