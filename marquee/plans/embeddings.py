"""Classifiers, dimension reduction and batch inference on given embeddings and image features.

Every job uses the same fixed split: test rows are those whose id is
divisible by 5, training rows the rest. Vectors are float arrays; they
are widened to double arrays, or to MLlib vectors for the MLlib models.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.neighbors import exact_knn
from marquee.operators.networks import mlp_layers, score_dense
from marquee.operators.training import KernelMargins, spread
from marquee.operators.trees import BINS, Forest, bin_edges, pack_rows, quantiles
from marquee.sources.tables import read_table

TEST_MODULUS = 5
HIDDEN_UNITS = 128
SEED = 7


def labelled(spark: SparkSession, data_dir: str, table: str = "embeddings", key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows of ``table`` with a vector and a label, the vector as array<double> ``vec``, and the split flag."""
    df = read_table(spark, data_dir, table).where(F.col(vector).isNotNull() & F.col("label").isNotNull())
    return df.select(
        key, F.col("label").cast("int").alias("label"), F.col(vector).cast("array<double>").alias("vec"),
        (F.pmod(F.col(key), F.lit(TEST_MODULUS)) == 0).alias("is_test"),
    )


def labelled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(spark, data_dir, "image_features", "image_id", "features")


def with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("vec")).withColumn("label_d", F.col("label").cast("double"))


def split_accuracy(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Rows and accuracy per split of rows holding ``label`` and ``prediction``."""
    return scored.groupBy(F.when(F.col("is_test"), "test").otherwise("train").alias("split")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col(prediction).cast("int") == F.col("label")).cast("double")).alias("accuracy"),
    )


def embedding_knn_classifier(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Majority label of the k nearest training embeddings of each test embedding (ties: smaller label)."""
    rows = labelled(spark, data_dir)
    test, train = rows.where("is_test"), rows.where("not is_test")
    near = exact_knn(test.select(F.col("vec_id").alias("qid"), "vec"), train.select(F.col("vec_id").alias("rid"), "vec"), k)
    votes = near.join(train.select(F.col("vec_id").alias("rid"), F.col("label").alias("nl")), "rid").groupBy("qid", "nl").agg(
        F.count(F.lit(1)).alias("votes")
    )
    winner = votes.groupBy("qid").agg(F.max_by("nl", F.struct("votes", -F.col("nl"))).alias("prediction"))
    return test.select("vec_id", "label").join(winner.withColumnRenamed("qid", "vec_id"), "vec_id", "left").select(
        "vec_id", "label", F.col("prediction").cast("int"), (F.col("prediction") == F.col("label")).alias("correct")
    )


def embedding_pca(spark: SparkSession, data_dir: str, variance: float = 0.95) -> DataFrame:
    """Principal components of the standardized embeddings that together explain ``variance``.

    The covariance is aggregated across partitions (dimension-squared per
    task); only the small eigendecomposition runs on the driver.
    """
    df = read_table(spark, data_dir, "embeddings").where(F.col("embedding").isNotNull())
    vecs = df.select(array_to_vector(F.col("embedding").cast("array<double>")).alias("v"))
    scaled = StandardScaler(inputCol="v", outputCol="z", withMean=True, withStd=True).fit(vecs).transform(vecs)
    dim = len(df.select("embedding").first()["embedding"])
    ratios = PCA(k=dim, inputCol="z", outputCol="pc").fit(scaled).explainedVariance.toArray()
    total = float(ratios.sum()) or 1.0
    rows, cum = [], 0.0
    for i, r in enumerate(ratios, start=1):
        share = float(r) / total
        cum += share
        rows.append((i, share, cum))
        if cum >= variance - 1e-12:
            break
    return spark.createDataFrame(rows, "component int, explained_ratio double, cumulative double")


def fit_mlp(train: DataFrame, n_in: int, n_classes: int) -> MultilayerPerceptronClassificationModel:
    """A network trained on all cores, however few files the rows came from; ``train`` starts with its key column."""
    mlp = MultilayerPerceptronClassifier(
        featuresCol="features", labelCol="label_d", layers=[n_in, HIDDEN_UNITS, n_classes], maxIter=300, seed=SEED, blockSize=128
    )
    return mlp.fit(spread(train, train.columns[0]))


def _shape(rows: DataFrame) -> tuple[int, int]:
    r = rows.agg(F.max(F.size("vec")).alias("d"), F.max("label").alias("c")).first()
    return int(r["d"]), int(r["c"]) + 1


def embedding_mlp_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-hidden-layer (128 units) network head on image features: rows and accuracy per split."""
    rows = with_features(labelled_images(spark, data_dir))
    d, c = _shape(rows)
    model = fit_mlp(rows.where("not is_test"), d, c)
    return split_accuracy(model.transform(rows))


def embedding_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A decision tree and a random forest (200 trees), depth up to 30, on image features: rows and accuracy per split."""
    rows = labelled_images(spark, data_dir)
    d, c = _shape(rows)
    train = rows.where("not is_test")
    edges = bin_edges(list(train.agg(*quantiles("vec", d, BINS - 1)).first()))
    blocks = spread(rows, "image_id").select("vec", "label", "is_test").mapInArrow(partial(pack_rows, edges=edges), "block long, bins binary, y binary, test binary").persist()
    n = train.count()
    parts = [
        split_accuracy(Forest(trees, d, c, depth=30, seed=SEED).fit_predict(blocks, n)).select(F.lit(name).alias("model"), "*")
        for name, trees in (("tree", 1), ("forest", 200))
    ]
    return parts[0].unionByName(parts[1])


def embedding_svm_classifier(spark: SparkSession, data_dir: str, n_features: int = 1024) -> DataFrame:
    """One-against-rest linear SVMs on random Fourier features of an RBF kernel; the largest margin wins.

    The kernel width follows the usual default 1 / (dimension x variance of
    all feature values), computed over the training rows. All labels are
    trained together, and the features are computed in each pass: stored, they
    would take far more room than the images' own.
    """
    rows = labelled_images(spark, data_dir)
    d, _ = _shape(rows)
    var = rows.where("not is_test").select(F.explode("vec").alias("x")).agg(F.var_pop("x")).first()[0] or 1.0
    train = spread(rows.where("not is_test"), "image_id")
    labels = sorted(r.label for r in train.select("label").distinct().collect())
    model = KernelMargins(d, n_features, 1.0 / (d * var), SEED, labels).fit(train, max_iter=50, penalty=1e-3)
    return rows.where("is_test").select("image_id", "label", "vec").mapInArrow(model.predict, "image_id long, label int, prediction int")


def score_dense_network(spark: SparkSession, data_dir: str, top_k: int = 3) -> DataFrame:
    """Batch inference with a dense network over every embedding: class probabilities and the top classes.

    The network is the classifier head trained on the training split; its
    weights are unpacked into layer matrices and applied with NumPy to
    Arrow batches (sigmoid hidden layer, softmax output).
    """
    rows = with_features(labelled(spark, data_dir))
    d, c = _shape(rows)
    model = fit_mlp(rows.where("not is_test"), d, c)
    layers = mlp_layers([d, HIDDEN_UNITS, c], model.weights.toArray())
    all_rows = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vec"))
    return score_dense(all_rows, "vec", layers, top_k=top_k, keep=["vec_id"])
