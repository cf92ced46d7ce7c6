"""Gaussian naive Bayes with a variance floor that can be searched like any parameter.

Per class, the model keeps the prior and the mean and population variance
of every feature; each variance is raised by ``varSmoothing`` times the
largest feature variance. MLlib's Gaussian naive Bayes fixes that factor at
1e-9, which leaves indicator columns that are constant within a class
(one-hot codes absent from a small class) with a near-zero variance that
dominates every prediction. Fitting is one grouped ``Summarizer``
aggregation (partial sums per partition); scoring is a column expression
over the feature array, so it stays in the JVM. The estimator plugs into
``Pipeline`` and ``CrossValidator``.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol, HasRawPredictionCol
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.plans.common import write_and_reload
from marquee.session import work_path


class _NBParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol, HasRawPredictionCol):
    varSmoothing = Param(
        Params._dummy(), "varSmoothing", "share of the largest feature variance added to every variance", typeConverter=TypeConverters.toFloat
    )

    def getVarSmoothing(self) -> float:
        return self.getOrDefault(self.varSmoothing)


class SmoothedGaussianNB(Estimator, _NBParams):
    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label", predictionCol: str = "prediction",
                 probabilityCol: str = "probability", rawPredictionCol: str = "rawPrediction", varSmoothing: float = 1e-9):
        super().__init__()
        self._setDefault(varSmoothing=1e-9)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "SmoothedGaussianNBModel":
        stats = (
            dataset.groupBy(F.col(self.getLabelCol()).alias("_y"))
            .agg(Summarizer.metrics("mean", "variance", "count").summary(F.col(self.getFeaturesCol())).alias("_s"))
            .collect()
        )
        rows = sorted(stats, key=lambda r: r["_y"])
        total = sum(r["_s"]["count"] for r in rows)
        classes, priors, means, variances, counts = [], [], [], [], []
        for r in rows:
            n = r["_s"]["count"]
            counts.append(n)
            classes.append(float(r["_y"]))
            priors.append(n / total)
            means.append([float(v) for v in r["_s"]["mean"]])
            # Summarizer's variance is the sample variance; the model uses the population one.
            variances.append([float(v) * (n - 1) / n if n > 1 else 0.0 for v in r["_s"]["variance"]])
        # The floor scales with the largest variance of a feature over all rows (law of total variance).
        dims = len(means[0]) if means else 0
        overall_mean = [sum(n * mu[j] for n, mu in zip(counts, means)) / total for j in range(dims)]
        overall_var = [
            sum(n * (var[j] + (mu[j] - overall_mean[j]) ** 2) for n, mu, var in zip(counts, means, variances)) / total for j in range(dims)
        ]
        floor = self.getVarSmoothing() * max(overall_var, default=0.0) or 1e-12
        variances = [[v + floor for v in vs] for vs in variances]
        model = SmoothedGaussianNBModel(classes, priors, means, variances)
        return self._copyValues(model)


class SmoothedGaussianNBModel(Model, _NBParams):
    def __init__(self, classes=None, priors=None, means=None, variances=None):
        super().__init__()
        self.classes, self.priors, self.means, self.variances = classes or [], priors or [], means or [], variances or []

    def _log_joint(self, x: Column, k: int) -> Column:
        mu = F.array(*[F.lit(v) for v in self.means[k]])
        var = F.array(*[F.lit(v) for v in self.variances[k]])
        const = math.log(self.priors[k]) - 0.5 * sum(math.log(2.0 * math.pi * v) for v in self.variances[k])
        terms = F.zip_with(F.zip_with(x, mu, lambda a, m: a - m), var, lambda d, v: d * d / v)
        return F.lit(const) - 0.5 * F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        x = vector_to_array(F.col(self.getFeaturesCol()))
        # The log joint likelihoods are computed once; everything below reads the column.
        scored = dataset.withColumn("_nb_joint", F.array(*[self._log_joint(x, k) for k in range(len(self.classes))]))
        joint = F.col("_nb_joint")
        top = F.array_max(joint)
        probs = F.transform(joint, lambda j: F.exp(j - top))
        norm = F.aggregate(probs, F.lit(0.0), lambda acc, p: acc + p)
        best = F.array_position(joint, top)
        classes = F.array(*[F.lit(c) for c in self.classes])
        # Raw scores are log posteriors, so element k ranks rows by the probability of class k.
        log_norm = top + F.log(norm)
        return (
            scored.withColumn(self.getRawPredictionCol(), array_to_vector(F.transform(joint, lambda j: j - log_norm)))
            .withColumn(self.getProbabilityCol(), array_to_vector(F.transform(probs, lambda p: p / norm)))
            .withColumn(self.getPredictionCol(), F.element_at(classes, best.cast("int")))
            .drop("_nb_joint")
        )


def bernoulli_bayes(df: DataFrame, flags: dict[str, Column], categories: list[str], positive: Column) -> DataFrame:
    """``df`` with ``probability``, that of the positive class under a Bernoulli model fitted on all its rows.

    Features are the ``flags`` and one indicator per value of each category;
    those that a row lacks count as well as those it has. Counts come from one
    pass over the rows with add-one smoothing. All work is on log odds: the sum
    over lacking features is the same for every row, so a row only adds what its
    own features change. A NULL flag or category value is a lacking feature.
    """
    known = df.withColumn("_yes", F.coalesce(positive, F.lit(False)).cast("long"))
    named = [F.when(flag, F.struct(F.lit(name).alias("feature"), F.lit("yes").alias("value"))) for name, flag in flags.items()]
    named += [F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))) for c in categories]
    held = known.select("_yes", F.explode(F.array_compact(F.array(*named))).alias("_f"))
    counts = held.groupBy("_f.feature", "_f.value").agg(F.sum("_yes").alias("yes"), F.count(F.lit(1)).alias("all"))
    # Flags are features even if no row has them.
    every = df.sparkSession.createDataFrame([(name, "yes", 0, 0) for name in flags], "feature string, value string, yes long, all long")
    counts = counts.union(every).groupBy("feature", "value").agg(F.sum("yes").alias("yes"), F.sum("all").alias("all"))
    size = known.agg(F.count(F.lit(1)).alias("n"), F.sum("_yes").alias("yes")).first()
    n, yes = size["n"], size["yes"] or 0
    if yes in (0, n):
        return df.withColumn("probability", F.lit(float(yes > 0)))
    in_yes, in_no = (F.col("yes") + 1) / F.lit(yes + 2.0), (F.col("all") - F.col("yes") + 1) / F.lit(n - yes + 2.0)
    lacking = F.log(1 - in_yes) - F.log(1 - in_no)
    folder = work_path(df.sparkSession, "bernoulli-bayes", fresh=True)
    weights = write_and_reload(counts.select("feature", "value", lacking.alias("lacking"), (F.log(in_yes) - F.log(in_no) - lacking).alias("weight")), folder)
    odds = F.lit(math.log(yes / (n - yes)) + weights.agg(F.sum("lacking")).first()[0])
    out = df
    for name, value in [*((name, F.when(flag, "yes")) for name, flag in flags.items()), *((c, F.col(c).cast("string")) for c in categories)]:
        of_name = weights.where(F.col("feature") == name).select(F.col("value").alias("_value"), F.col("weight").alias(f"_{name}"))
        out = out.join(of_name, value == F.col("_value"), "left").drop("_value")
        odds = odds + F.coalesce(F.col(f"_{name}"), F.lit(0.0))
    return out.withColumn("probability", 1 / (1 + F.exp(-odds))).select(*df.columns, "probability")
