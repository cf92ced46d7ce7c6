"""Quality ranking on made-up texts: held-out order, the cut, and odd rows."""

import random

from marquee.llm.quality import THRESHOLD, keep_good, learn_quality, score_quality, training_rows


def texts(seed, n):
    rng = random.Random(seed)
    for i in range(n):
        words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 80))]
        poor = i % 4 == 0
        yield i, " ".join(w.upper() + "!!" if poor else w for w in words), int(not poor)


def test_held_out_rows_are_told_apart(spark):
    rows = list(texts(1, 200))
    docs = spark.createDataFrame([(i, t, "s") for i, t, _ in rows], "doc_id long, text string, grade string")
    labels = spark.createDataFrame([(i, q, 7) for i, _, q in rows] + [(5000, 1, 7), (None, 0, 7), (3, None, 7)], "doc_id long, quality int, score int")
    model = learn_quality(training_rows(docs, labels))
    new = list(texts(2, 80))
    odd = [(900, None), (901, ""), (None, "x"), (902, "ab " * 60000)]
    frame = spark.createDataFrame([(i, t, 5) for i, t in [*((i, t) for i, t, _ in new), *odd]], "doc_id long, text string, score int")
    scored = {r.doc_id: r.score for r in score_quality(frame, model).collect()}
    assert len(scored) == 84 and all(0 <= s <= 1 for s in scored.values())
    assert all((scored[i] >= THRESHOLD) == bool(q) for i, _, q in new)
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, q in rows if q}


def test_without_labels_everything_stays(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert keep_good(docs, none).count() == 2
    assert keep_good(docs.limit(0), none).count() == 0
