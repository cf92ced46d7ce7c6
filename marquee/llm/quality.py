"""Text quality by pairwise ranking (Bradley-Terry).

A document's strength is a weighted sum of surface features of its whole text.
The weights come from pairs in which one labelled document is preferred to
another, by logistic loss on the difference of their features. The cut between
good and poor is a quantile of the learned strengths: the share of poor ones
among the labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.languages import in_fold
from marquee.sources.tables import read_table

# Labelled documents that a ranking is fitted on, at most; chosen by a hash of their ids.
FIT_ROWS = 20_000
PAIRS_PER_ROW = 20
# Score at the cut between good and poor.
THRESHOLD = 0.3

_KINDS = {
    "upper": range(65, 91), "digit": range(48, 58), "blank": [9, 11, 12, 13, 32], "stop": b".,;:'\"-()", "mark": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~", "control": [*range(9), *range(14, 32), 127], "wide": range(128, 256),
}
_KIND_OF = np.zeros((256, len(_KINDS)))
for _k, _bytes in enumerate(_KINDS.values()):
    _KIND_OF[list(_bytes), _k] = 1
_LINK = re.compile(r"https?://|www\.")


def features(text: str | None) -> np.ndarray:
    """Surface features of a whole text; all finite, also for an empty one."""
    data = (text or "").encode("utf-8", "replace")
    n = max(1, len(data))
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _KIND_OF / n
    words, lines = (text or "").split(), [x for x in (text or "").split("\n") if x.strip()]
    w, distinct = max(1, len(words)), len(set(words))
    held = max(1, sum(map(len, lines)))
    return np.r_[
        kinds, np.sqrt(kinds), np.log1p(len(data)), np.log1p(len(words)), len(data) / w / 10, distinct / w, np.log1p(len(words)) - np.log1p(distinct),
        sum(map(len, set(lines))) / held, np.log1p(held / max(1, len(lines))), len(_LINK.findall(text or "")) / w,
        max((len(x) for x in words), default=0) ** 0.5 / 10, not words,
    ].astype(float)


def fit_ranking(rows: np.ndarray, grades: np.ndarray, pairs: int = PAIRS_PER_ROW, ridge: float = 1e-3) -> dict[str, np.ndarray | float]:
    """Bradley-Terry weights of feature columns, and the strength that parts good from poor.

    Each document is paired with ``pairs`` of the other grade, drawn by a fixed
    seed. With one grade only there is nothing to prefer and all weights are 0.
    """
    middle, scale = (rows.mean(0), rows.std(0) + 1e-6) if len(rows) else (np.zeros(len(features(""))), np.ones(len(features(""))))
    z = np.clip((rows - middle) / scale, -6, 6) if len(rows) else np.zeros((0, len(middle)))
    good, poor = np.flatnonzero(grades > 0), np.flatnonzero(grades == 0)
    weights = np.zeros(len(middle))
    if not len(good) or not len(poor):
        return {"middle": middle, "scale": scale, "weights": weights, "cut": 0.0}
    rng = np.random.default_rng(11)
    better = np.r_[np.repeat(good, pairs), rng.choice(good, len(poor) * pairs)]
    worse = np.r_[rng.choice(poor, len(good) * pairs), np.repeat(poor, pairs)]
    gap = z[better] - z[worse]
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(gap @ weights, -30, 30)))
        slope = gap.T @ (1 - p) / len(gap) - ridge * weights
        bend = (gap * (p * (1 - p))[:, None]).T @ gap / len(gap) + ridge * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        step *= min(1.0, 5 / (np.abs(step).max() + 1e-12))
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    strength = np.sort(z @ weights)
    cut = (strength[len(poor) - 1] + strength[min(len(poor), len(strength) - 1)]) / 2
    return {"middle": middle, "scale": scale, "weights": weights, "cut": float(cut)}


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(t.as_py()).tolist() for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["grade"], pa.array(rows, pa.list_(pa.float64()))], ["grade", "features"])


def _score(batches: Iterable[pa.RecordBatch], model: dict) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([features(t.as_py()) for t in batch["text"]]).reshape(batch.num_rows, -1)
        strength = np.clip((rows - model["middle"]) / model["scale"], -6, 6) @ model["weights"] if batch.num_rows else np.zeros(0)
        at_cut = np.log(THRESHOLD / (1 - THRESHOLD))
        score = 1 / (1 + np.exp(-np.clip(strength - model["cut"] + at_cut, -500, 500)))
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in batch.schema.names), pa.array(score)], [*batch.schema.names, "_quality_score"])


def learn_quality(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> dict:
    """A ranking from rows with ``doc_id``, ``text`` and ``quality`` (1 good, 0 poor), at most ``fit_rows`` of them."""
    chosen = labelled.where("quality IS NOT NULL").select(F.col("quality").cast("long").alias("grade"), "text")
    rows = chosen.mapInArrow(_measure, "grade long, features array<double>").limit(fit_rows).toArrow()
    width = len(features(""))
    return fit_ranking(np.array(rows["features"].to_pylist(), float).reshape(-1, width), rows["grade"].to_numpy())


def training_rows(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Texts and grades of up to ``fit_rows`` labelled documents, chosen by a hash of the id."""
    graded = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
    some = graded.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(fit_rows)
    return docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")


def score_quality(docs: DataFrame, model: dict, out: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1; ``THRESHOLD`` and more counts as good.

    Only ``text`` is looked at; NULL scores as an empty text. A column named
    like ``out`` is replaced, all others stay as they are.
    """
    scored = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != out])
    schema = scored.withColumn("_quality_score", F.lit(0.0)).schema
    return scored.mapInArrow(partial(_score, model=model), schema).withColumnRenamed("_quality_score", out)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a ranking learned from ``labels`` finds good, with their columns."""
    scored = score_quality(docs, learn_quality(training_rows(docs, labels)), out="_score")
    return scored.where(F.col("_score") >= THRESHOLD).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~in_fold(5, 0))
    scored = score_quality(docs, learn_quality(training_rows(docs, labels)))
    return scored.select("doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
