"""Minority oversampling by interpolation between minority neighbours.

Variants choose which minority rows seed new rows and how many each seeds:

* ``smote``: every minority row, equal quotas.
* ``borderline``: minority rows in danger, whose ``m`` nearest rows of any
  class are at least half but not all majority.
* ``adasyn``: every minority row, quotas proportional to the majority share
  among its ``k`` nearest rows of any class.
* ``svm``: minority rows on or inside the margin of a linear SVM (the
  support-vector side of the boundary), equal quotas.

Each new row lies at a seeded random point on the segment from its seed to
one of the seed's ``k`` nearest minority neighbours. Neighbours are exact
(blocked k-nearest-neighbour search on standardized features); quotas sum
exactly to the class gap; large quotas are split into chunks that spread
over tasks before the rows are generated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.neighbors import exact_knn
from marquee.operators.stats import global_running_sum

VARIANTS = ("smote", "borderline", "adasyn", "svm")
_CHUNK = 10_000
_UNIT = 1_000_000


def _uniform(*cols: Column, seed: int) -> Column:
    """A reproducible number in [0, 1) from a hash of ``cols``."""
    return F.pmod(F.xxhash64(*cols, F.lit(seed)), F.lit(_UNIT)).cast("double") / _UNIT


def oversample_minority(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    minority: int = 1,
    variant: str = "smote",
    k: int = 5,
    m: int = 10,
    seed: int = 17,
) -> DataFrame:
    """``df``'s feature and label columns with ``synthetic = false``, plus new minority rows.

    The new rows (``synthetic = true``) bring the minority class up to the
    majority count. Rows with a NULL feature are kept but neither seed nor
    serve as neighbours.
    """
    if variant not in VARIANTS:
        raise ValueError(f"unknown variant {variant!r}; expected one of {VARIANTS}")
    feats = list(features)
    base = df.select(*[F.col(c).cast("double").alias(c) for c in feats], F.col(label))
    complete = F.lit(True)
    for c in feats:
        complete = complete & F.col(c).isNotNull()
    stats = base.agg(
        F.count(F.when(F.col(label) == minority, 1)).alias("n_min"),
        F.count(F.when(F.col(label) != minority, 1)).alias("n_maj"),
        *[F.avg(c).alias(f"m_{c}") for c in feats],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in feats],
    ).first()
    gap = int(stats["n_maj"]) - int(stats["n_min"])
    original = base.withColumn("synthetic", F.lit(False))
    if gap <= 0:
        return original

    def z(c: str) -> Column:
        s = stats[f"s_{c}"]
        return (F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(s) if s else F.lit(0.0)

    keyed = base.where(complete).withColumn("_key", F.xxhash64(*feats, F.col(label)))
    keyed = global_running_sum(keyed.withColumn("_one", F.lit(1)), ["_key"], "_one", "_id").drop("_one", "_key")
    keyed = keyed.withColumn("_z", F.array(*[z(c) for c in feats])).withColumn("_x", F.array(*[F.col(c) for c in feats]))
    minor = keyed.where(F.col(label) == minority)

    if variant in ("borderline", "adasyn"):
        size = m if variant == "borderline" else k
        near = exact_knn(
            minor.select(F.col("_id").alias("qid"), F.col("_z").alias("vec")),
            keyed.select(F.col("_id").alias("rid"), F.col("_z").alias("vec")),
            size,
            exclude_self=True,
        )
        classes = near.join(keyed.select(F.col("_id").alias("rid"), F.col(label).alias("_nl")), "rid")
        majority = classes.groupBy("qid").agg(F.count(F.when(F.col("_nl") != minority, 1)).alias("_maj"))
        if variant == "borderline":
            weight = F.when((F.col("_maj") * 2 >= size) & (F.col("_maj") < size), 1.0).otherwise(0.0)
        else:
            # Whole numbers, so that the running weights end exactly at their total.
            weight = F.col("_maj").cast("double")
        weighted = minor.join(majority.select(F.col("qid").alias("_id"), weight.alias("_w")), "_id", "left")
        weighted = weighted.withColumn("_w", F.coalesce(F.col("_w"), F.lit(0.0)))
    elif variant == "svm":
        train = keyed.select(array_to_vector("_z").alias("features"), (F.col(label) == minority).cast("double").alias("y"))
        svm = LinearSVC(featuresCol="features", labelCol="y", maxIter=50, regParam=0.01).fit(train)
        margins = svm.transform(minor.withColumn("features", array_to_vector("_z")))
        inside = vector_to_array("rawPrediction")[1] <= 1.0
        weighted = margins.withColumn("_w", F.when(inside, 1.0).otherwise(0.0)).drop("features", "rawPrediction", "prediction")
    else:
        weighted = minor.withColumn("_w", F.lit(1.0))

    total_w = weighted.agg(F.sum("_w")).first()[0] or 0.0
    if total_w <= 0:
        weighted, total_w = weighted.withColumn("_w", F.lit(1.0)), float(stats["n_min"])
    # Quotas: floor(gap * C_i) - floor(gap * C_{i-1}) over cumulative weights in id order sum exactly to gap.
    cum = global_running_sum(weighted, ["_id"], "_w", "_cw")
    hi = F.floor(F.lit(float(gap)) * F.col("_cw") / F.lit(float(total_w)))
    lo = F.floor(F.lit(float(gap)) * (F.col("_cw") - F.col("_w")) / F.lit(float(total_w)))
    seeds = cum.withColumn("_quota", (hi - lo).cast("long")).where(F.col("_quota") > 0)

    near_minor = exact_knn(
        seeds.select(F.col("_id").alias("qid"), F.col("_z").alias("vec")),
        minor.select(F.col("_id").alias("rid"), F.col("_z").alias("vec")),
        k,
        exclude_self=True,
    )
    neighbours = near_minor.groupBy("qid").agg(F.sort_array(F.collect_list(F.struct("rank", "rid"))).alias("_nb"))
    chunked = (
        seeds.select("_id", "_x", "_quota")
        .join(neighbours.select(F.col("qid").alias("_id"), F.col("_nb.rid").alias("_nb")), "_id")
        .select("*", F.explode(F.sequence(F.lit(0), F.ceil(F.col("_quota") / _CHUNK).cast("long") - 1)).alias("_chunk"))
        .repartition("_id", "_chunk")
    )
    made = chunked.select(
        "_id", "_x", "_nb",
        F.explode(
            F.sequence(F.col("_chunk") * _CHUNK, F.least(F.col("_quota"), (F.col("_chunk") + 1) * _CHUNK) - 1)
        ).alias("_j"),
    )
    picked = made.select(
        "_id", "_x", "_j",
        F.element_at("_nb", (F.pmod(F.xxhash64("_id", "_j", F.lit(seed)), F.size("_nb")) + 1).cast("int")).alias("_rid"),
        _uniform(F.col("_id"), F.col("_j"), seed=seed + 1).alias("_u"),
    )
    donors = minor.select(F.col("_id").alias("_rid"), F.col("_x").alias("_xn"))
    synth = picked.join(donors, "_rid").select(
        F.zip_with("_x", "_xn", lambda a, b: a + F.col("_u") * (b - a)).alias("_v")
    )
    new_rows = synth.select(
        *[F.col("_v")[i].alias(c) for i, c in enumerate(feats)],
        F.lit(minority).cast(df.schema[label].dataType).alias(label),
        F.lit(True).alias("synthetic"),
    )
    return original.unionByName(new_rows)
