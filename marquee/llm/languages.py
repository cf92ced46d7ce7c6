"""Languages of a text as a mixture, each with its share.

Each language is a distribution over hashed character trigrams, learned from
labelled texts. For a text, expectation-maximisation finds the shares of a set
of languages that make its trigrams likeliest. The set grows from the best
single language as long as another one raises the likelihood by more than a
penalty, so a quoted phrase does not turn a text bilingual.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import read_table

BUCKETS = 1 << 15
UNKNOWN = "und"


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of the lower-case text and their counts; what is no letter counts as one blank."""
    code = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    # Beyond ASCII everything counts as a letter but general punctuation and spaces.
    letter = ((code >= 97) & (code <= 122)) | ((code >= 0xAA) & ~((code >= 0x2000) & (code <= 0x206F)) & (code != 0x3000))
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    code = np.r_[np.uint32(32), np.where(letter, code, np.uint32(32))[keep], np.uint32(32)].astype(np.uint64)
    gram = (code[:-2] * np.uint64(0x9E3779B1) + code[1:-1] * np.uint64(0x85EBCA77) + code[2:] * np.uint64(0xC2B2AE3D)) * np.uint64(0x9E3779B97F4A7C15)
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.unique((gram >> np.uint64(49)).astype(np.int64), return_counts=True)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language over a whole partition."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
            found, times = trigrams(text.as_py())
            if lang not in totals:
                totals[lang] = np.zeros(BUCKETS, np.int64)
            totals[lang][found] += times
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "gram", "times"])


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and their log trigram distributions, from all rows with ``text`` and ``lang``.

    Only sums per language and hash bucket reach the driver: languages times ``BUCKETS`` numbers at most.
    """
    counted = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang").mapInArrow(_count, "lang string, gram long, times long")
    rows = counted.groupBy("lang", "gram").agg(F.sum("times").alias("times")).toArrow()
    names = sorted(set(rows["lang"].to_pylist()))
    counts = np.full((len(names), BUCKETS), 0.2)
    place = {name: i for i, name in enumerate(names)}
    counts[[place[x] for x in rows["lang"].to_pylist()], rows["gram"].to_numpy()] += rows["times"].to_numpy()
    return names, (counts / counts.sum(1, keepdims=True)).astype(np.float32)


def mixture(likelihood: np.ndarray, times: np.ndarray, penalty: float = 6.0, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Chosen languages and their shares, from likelihoods (language by trigram) and trigram counts."""
    total = times.sum()
    chosen = [int(np.argmax(np.log(likelihood) @ times))]
    share, best = np.ones(1), float(np.log(likelihood[chosen[0]]) @ times)
    while len(chosen) < len(likelihood):
        now = share @ likelihood[chosen]
        # The slope of the likelihood towards each language tells which to try next, and whether any can help.
        slope = (likelihood / now) @ times / total
        slope[chosen] = 0
        new = int(np.argmax(slope))
        if slope[new] <= 1:
            break
        trial, pi = [*chosen, new], np.r_[share * 0.9, 0.1]
        p = likelihood[trial]
        for _ in range(rounds):
            step = pi * (p @ (times / (pi @ p))) / total
            moved, pi = np.abs(step - pi).max(), step
            if moved < 1e-3:
                break
        value = float(np.log(pi @ p) @ times)
        if value - best <= penalty * np.log(total + 1):
            break
        chosen, share, best = trial, pi, value
    return np.array(chosen), share


def _predict(batches: Iterable[pa.RecordBatch], names: list[str], model) -> Iterator[pa.RecordBatch]:
    table = model.value
    for batch in batches:
        langs, shares, mixed = [], [], []
        for text in batch["text"]:
            text = text.as_py()
            found, times = trigrams(text) if text else ((), ())
            if not len(found) or not names or not any(map(str.isalpha, text)):
                langs.append(UNKNOWN), shares.append(0.0), mixed.append([])
                continue
            chosen, share = mixture(table[:, found].astype(np.float64), times.astype(np.float64))
            order = np.argsort(-share, kind="stable")
            langs.append(names[chosen[order[0]]])
            shares.append(float(min(1.0, share[order[0]])))
            mixed.append([{"lang": names[chosen[i]], "share": float(share[i])} for i in order])
        kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(langs, pa.string()), pa.array(shares, pa.float64()), pa.array(mixed, kind)], ["doc_id", "lang_pred", "score", "languages"])


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Languages of each whole text, learned from ``labelled`` (``text``, ``lang``).

    Takes ``doc_id`` and ``text``; other columns are ignored. One row per input
    row: ``lang_pred``, the language with the largest share; ``score``, that
    share; ``languages``, all with their shares. A text that is NULL or has no
    letter gives ``und`` with score 0, as does any text without labelled rows.
    """
    names, table = learn_languages(labelled)
    model = docs.sparkSession.sparkContext.broadcast(table)
    schema = "doc_id long, lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(partial(_predict, names=names, model=model), schema)


def in_fold(modulus: int, fold: int):
    """Whether a document's id falls into a fold of its checksum; NULL ids never do."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(modulus)) == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, docs.where(~in_fold(5, 0)))
    return found.select("doc_id", in_fold(5, 0).alias("held_out"), "lang_pred", "score", "languages")
