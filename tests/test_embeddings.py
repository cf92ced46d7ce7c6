"""Embedding jobs against NumPy brute force and MLlib's own scoring."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array

from marquee.operators.networks import mlp_layers, score_dense
from marquee.plans import embeddings


def _load(data_dir):
    df = pd.read_parquet(f"{data_dir}/embeddings.parquet").dropna(subset=["embedding", "label"])
    x = np.stack(df["embedding"].map(lambda v: np.asarray(v, dtype=np.float64)).to_numpy())
    return df, x


def test_knn_vote_matches_brute_force(spark, sf001):
    df, x = _load(sf001)
    test = (df["vec_id"] % 5 == 0).to_numpy()
    ids, y = df["vec_id"].to_numpy(), df["label"].to_numpy()
    tr_x, tr_ids, tr_y = x[~test], ids[~test], y[~test]
    want = {}
    for q, qid in zip(x[test], ids[test]):
        d = np.sqrt(((tr_x - q) ** 2).sum(axis=1))
        nearest = np.lexsort((tr_ids, d))[:5]
        votes = Counter(tr_y[nearest].tolist())
        want[int(qid)] = min(votes, key=lambda lab: (-votes[lab], lab))
    got = {r["vec_id"]: r["prediction"] for r in embeddings.embedding_knn_classifier(spark, sf001).collect()}
    assert got == want


def test_pca_ratios_match_numpy(spark, sf001):
    _, x = _load(sf001)
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    eig = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False)))[::-1]
    ratios = eig / eig.sum()
    keep = int(np.searchsorted(np.cumsum(ratios), 0.95 - 1e-12) + 1)
    got = embeddings.embedding_pca(spark, sf001).orderBy("component").toPandas()
    assert len(got) == keep
    assert np.allclose(got["explained_ratio"], ratios[:keep], rtol=1e-6)
    assert got["cumulative"].iloc[-1] >= 0.95 - 1e-12


def test_dense_scoring_reproduces_mllib(spark, sf001):
    rows = embeddings.with_features(embeddings.labelled(spark, sf001))
    d, c = embeddings._shape(rows)
    model = embeddings.fit_mlp(rows.where("not is_test"), d, c)
    mllib = {r["vec_id"]: r["p"] for r in model.transform(rows).select("vec_id", vector_to_array("probability").alias("p")).collect()}
    layers = mlp_layers([d, embeddings.HIDDEN_UNITS, c], model.weights.toArray())
    ours = score_dense(rows, "vec", layers, top_k=3, keep=["vec_id"]).collect()
    assert len(ours) == len(mllib)
    for r in ours:
        assert np.allclose(r["probabilities"], mllib[r["vec_id"]], atol=1e-9)
        assert r["top_classes"][0]["class"] == int(np.argmax(mllib[r["vec_id"]]))


def test_classifier_outputs_have_one_row_per_split(spark, sf001):
    mlp = embeddings.embedding_mlp_classifier(spark, sf001).toPandas()
    assert sorted(mlp["split"]) == ["test", "train"]
    assert mlp["accuracy"].between(0, 1).all()
    n_test = (pd.read_parquet(f"{sf001}/image_features.parquet").dropna(subset=["label"])["image_id"] % 5 == 0).sum()
    assert int(mlp.loc[mlp.split == "test", "rows"].iloc[0]) == n_test


@pytest.mark.parametrize("gamma", [0.5])
def test_random_features_approximate_rbf_kernel(spark, gamma):
    from marquee.operators.networks import random_fourier_features
    from pyspark.sql import functions as F

    rng = np.random.default_rng(1)
    # Made-up vectors, only to compare kernel values.
    pts = rng.normal(size=(20, 4))
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(pts)], "id int, v array<double>")
    z = {r["id"]: np.array(r["f"]) for r in df.select("id", random_fourier_features(F.col("v"), 4, 4000, gamma, seed=3).alias("f")).collect()}
    approx = np.array([[z[i] @ z[j] for j in range(20)] for i in range(20)])
    exact = np.exp(-gamma * ((pts[:, None] - pts[None]) ** 2).sum(-1))
    assert np.abs(approx - exact).max() < 0.1


def test_network_trains_on_all_cores(spark, monkeypatch):
    monkeypatch.setattr(embeddings.MultilayerPerceptronClassifier, "fit", lambda _, rows: rows.rdd.getNumPartitions())
    one_file = spark.range(20_000).coalesce(1)
    assert embeddings.fit_mlp(one_file, 2, 2) == min(4, spark.sparkContext.defaultParallelism)
