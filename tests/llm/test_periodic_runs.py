"""Periodic runs against a search of every period at every place."""

import hashlib
import random

import numpy as np
import pytest

from marquee.llm import periodic_runs
from marquee.llm.periodic_runs import PRIME, find_runs, run_digests, transform


def every_run(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng):
    out = []
    for _ in range(rng.randint(0, 6)):
        piece = [rng.randint(0, rng.choice([1, 3, 1000])) for _ in range(rng.choice([1, 2, 3, 5, 9, 20, 60]))]
        out += (piece * rng.randint(1, 9))[: rng.randint(1, 500)]
    return out


@pytest.mark.parametrize("longest", [1 << 15, 4])
def test_equals_a_search_of_every_period(monkeypatch, longest):
    monkeypatch.setattr(periodic_runs, "LONGEST_BLOCK", longest)
    rng = random.Random(8)
    for _ in range(40):
        texts = [repetitive(rng) for _ in range(rng.randint(1, 5))]
        assert find_runs([np.array(t, np.int64) for t in texts]) == [every_run(t) for t in texts]


@pytest.mark.parametrize("length", [4, 256, 1024, 1 << 16])
def test_transform_convolves_exactly(length):
    rng = np.random.default_rng(length)
    x = np.zeros((1, length))
    x[0, 1] = PRIME - 1
    y = rng.integers(0, PRIME, (1, length)).astype(float)
    shifted = transform(transform(x) * transform(y) % PRIME, back=True)[0] * pow(length, -1, PRIME) % PRIME
    assert (shifted == np.roll(-y[0] % PRIME, 1)).all()


def test_long_text_with_a_long_period():
    words = np.concatenate([np.arange(9), np.resize(np.random.default_rng(2).integers(20, 5000, 40_001), 170_000), [3]])
    assert find_runs([words]) == [[(9, 170_000, 40_001)]]


def test_texts_and_digests(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts = {
        1: (" na\tna na\nna na  na batman ", (1, 0, 6, 1, 6000), "0,6,1\n", "na batman"),
        2: ("é b é b é b é b c c c c c c é", (2, 8, 6, 1, 6000), "0,8,2\n8,6,1\n", "é b c é"),
        3: ("a a a a a", (0, None, None, None, None), "", "a a a a a"),
        4: ("A a A a A a A a", (1, 0, 8, 2, 4000), "0,8,2\n", "A a"),
        5: ("", (0, None, None, None, None), "", ""),
        6: (None, (0, None, None, None, None), "", ""),
    }
    rows = [(i, t[0], [i]) for i, t in texts.items()] + [(1, texts[1][0], None), (None, "x", None)]
    got = run_digests(spark.createDataFrame(rows, "doc_id long, text string, runs array<int>")).collect()
    assert len(got) == len(rows)
    for r in got:
        _, figures, runs, kept = texts.get(r.doc_id, (None, (0, None, None, None, None), "", "x"))
        assert tuple(r) == (r.doc_id, *figures, sha(runs), sha(kept))


def test_empty_table(spark):
    assert run_digests(spark.createDataFrame([], "doc_id int, text string")).count() == 0
