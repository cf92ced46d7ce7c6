"""Mixing against targets worked out step by step, and its laws on small and odd tables."""

import pytest
from pyspark.sql import functions as F

from marquee.llm.mixing import mix_documents, mixture_plan, sized_documents, source_targets, with_copies


def reshared(sizes, weights, most):
    """Targets by the rule as stated: cap, reshare what is above, repeat."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_ = [s for s in names if s not in full]
        target = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_} | {s: most * sizes[s] for s in full}
        above = {s for s in open_ if target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 500, None: 3}, {"a": 5}, {"Z": 1, "a": 1, "é": 900, "b": 40, "c": 0}, {"a": 0, None: 0}])
def test_targets_follow_the_stated_rule(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(df, (5, 2, 1), 3).collect()}
    assert got == pytest.approx(reshared(sizes, (5, 2, 1), 3))


def test_taken_words_come_near_targets_and_repeat(spark):
    rows = [(i, None if i % 50 == 0 else " ".join(["w"] * (i % 37)), ["a", "b", "c", None][i % 4] if i % 3 else "a", 9) for i in range(4000)]
    rows += [(7, "w w w", "a", 9)] * 2 + [(None, "w w", None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int").repartition(7)
    sized = sized_documents(docs)
    plan = mixture_plan(sized)
    taken = with_copies(sized, plan)
    assert taken.count() == len(rows)
    assert taken.agg(F.max("copies")).first()[0] <= 3
    by = taken.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    target = {r.source: r.target for r in plan.collect()}
    for r in by:
        assert abs(r.taken - target[r.source]) <= 40, r
    again = with_copies(sized_documents(docs.repartition(3)), mixture_plan(sized_documents(docs.repartition(3))))
    assert sorted(map(str, again.collect())) == sorted(map(str, taken.collect()))
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == taken.agg(F.sum("copies")).first()[0]


def test_long_documents_are_drawn_more_often(spark):
    # Source a is drawn in part only; over many ids the odds of long and short documents show.
    rows = spark.range(40_000).selectExpr("id doc_id", "if(id % 4 = 0, 'b', 'a') source", "if(id % 4 = 0, 200, if(id % 2 = 0, 15, 255)) size")
    taken = with_copies(rows, mixture_plan(rows, weights=(1, 3))).where("source = 'a'")
    short, long = (r.share for r in taken.groupBy("size").agg(F.avg("copies").alias("share")).orderBy("size").collect())
    assert 0.05 < short < long < 0.95
    assert long / (1 - long) / (short / (1 - short)) == pytest.approx((256 / 16) ** 0.5, rel=0.15)


def test_empty_table(spark):
    assert mix_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
