"""Removal of shared lines against a plain count of lines."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from marquee.llm import line_dedup
from marquee.llm.line_dedup import PerfectHash, without_shared_lines


def plain_removal(docs, min_chars, min_docs):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line))
    holders = defaultdict(list)
    for doc_id, text in docs:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(-1 if doc_id is None else doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        shared = lambda k: len(k) >= min_chars and len(holders[k]) >= min_docs and max(holders[k]) != (-1 if doc_id is None else doc_id)
        kept = [line for line in lines if not shared(key(line))]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("per_shard, per_slice", [(1 << 14, 1 << 15), (3, 20)])
def test_equals_a_plain_count(spark, monkeypatch, per_shard, per_slice):
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", per_shard)
    monkeypatch.setattr(line_dedup, "LOOKUPS_PER_SLICE", per_slice)
    rng = random.Random(per_shard)
    lines = ["", " ", "short", "eight ch", "EIGHT CH", "\teight ch\r", "éééééééé", "ÉÉÉÉÉÉÉÉ", "\x1ceight ch", *(f"line number {i}" for i in range(40))]
    docs = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 9)))) for i in range(80)]
    docs += [(81, "in every one\n" * 30_000 + "end"), (None, "line number 1\nline number 2"), (82, None), (83, ""), docs[5], docs[5], (5, "line number 1\nnew")]
    docs = [(i, t and t + "\nin every one") for i, t in docs]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, n_lines int, row string")
    got = without_shared_lines(table, min_chars=8, min_docs=5).collect()
    assert sorted([(r.doc_id, r.text or "", r.n_lines, r.n_dropped) for r in got], key=str) == plain_removal(docs, 8, 5)
    assert sum(r.n_dropped for r in got) > 50


def test_nothing_shared_and_empty_table(spark):
    table = spark.createDataFrame([(1, "a line of its own"), (2, None)], "doc_id int, text string")
    assert sorted(map(tuple, without_shared_lines(table, 8, 2).collect())) == [(1, "a line of its own", 1, 0), (2, None, 1, 0)]
    assert without_shared_lines(table.where("false")).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    number = PerfectHash.load(*PerfectHash.build(keys))
    assert sorted(number(keys)) == list(range(5000))
    assert len(number(keys[:0])) == 0 and len(PerfectHash.load(*PerfectHash.build(keys[:0]))(keys)) == 5000
