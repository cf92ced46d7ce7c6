"""The shingle join against brute force over small texts with edits, ties, gaps and odd rows."""

import random
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm.shingle_join import _meet, _meet_alike, _route, class_counts, least_signature, linked_sets, near_duplicate_groups, one_per_group, set_signatures
from marquee.llm.words import hashed_words, shingles, text_slices


def word_sets(texts, size):
    out = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        out.append(runs or ({tuple(words)} if words else set()))
    return out


def brute_components(rows, size, threshold):
    sets, group = word_sets([t for _, t in rows], size), list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]) - 1e-9:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = [[r[0] for r, g in zip(rows, group) if g == mine and r[0] is not None] for mine in group]
    return sorted(((r[0], len(s), min(i) if i else None) for r, s, i in zip(rows, sets, ids)), key=str)


def edited_texts(seed, groups=25):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "One two"), (904, "one  TWO"), (905, "one"), (None, "no id here at all"), (906, "no id here at all"), (906, "x y z"), (907, "x y z")]
    for g in range(groups):
        base = rng.choices(vocabulary, k=rng.choice([4, 9, 20, 60, 200, 700]))
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 40))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy) + (" " + passage if g % 3 == 0 else "")))
    return rows


def test_hashed_words_match_a_regular_expression():
    texts = ["", None, "Ab  cD\x0bé", " x\x1fy ", "a", "ab cd é", "b a"]
    got = []
    for _, data, offsets in text_slices(pa.array(texts), limit=8):
        words, bounds = hashed_words(data, offsets)
        got += [words[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    want = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    names = {}
    for hashes, words in zip(got, want, strict=True):
        assert len(hashes) == len(words)
        for h, w in zip(hashes, words):
            assert names.setdefault(h, w) == w
    assert len(names) == len({w for ws in want for w in ws})
    assert shingles(np.zeros(0, np.uint64), np.zeros(2, np.int64), 3)[0].size == 0


@pytest.mark.parametrize("threshold", [0.8, 0.9])
def test_linked_sets_always_share_a_signature(threshold):
    rng = np.random.default_rng(5)
    for n in [*range(2, 40), 77, 150, 400]:
        for _ in range(6):
            a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
            most = int(n * (1 - threshold) / (1 + threshold) + 1e-9)
            drop, add = int(rng.integers(0, most + 1)), 0
            while (n - drop) >= threshold * (n + add + 1) - 1e-9:
                add += 1
            b = np.unique(np.r_[a[rng.permutation(n)[drop:]], rng.integers(0, 2**63, add).astype(np.uint64)])
            if len(b) and not np.array_equal(a, b):
                assert np.intersect1d(set_signatures(a, threshold), set_signatures(b, threshold)).size, (n, drop, add)


def test_linked_sets_find_every_component():
    rng = np.random.default_rng(1)
    base = np.unique(rng.integers(0, 10**6, 60).astype(np.uint64))
    sets = [np.unique(np.r_[base[rng.permutation(60)[:56]], rng.integers(0, 10**6, k).astype(np.uint64)]) for k in (0, 1, 2, 3, 30, 60)]
    group = list(range(len(sets)))
    for i, j in linked_sets(sets, 0.85):
        assert len(np.intersect1d(sets[i], sets[j])) >= 0.85 * len(np.union1d(sets[i], sets[j]))
        group = [group[j] if g == group[i] else g for g in group]
    for i in range(len(sets)):
        for j in range(i):
            if len(np.intersect1d(sets[i], sets[j])) >= 0.85 * len(np.union1d(sets[i], sets[j])):
                assert group[i] == group[j]


@pytest.mark.parametrize("size,threshold,block", [(3, 0.9, 6000), (5, 0.8, 6000), (3, 0.8, 4)])
def test_groups_equal_brute_force(spark, size, threshold, block):
    rows = edited_texts(size)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, part string, block int").repartition(5)
    got = near_duplicate_groups(docs, size, threshold, block_sets=block).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, got.collect()), key=str) == brute_components(rows, size, threshold)


def links_of(texts, about, meet, parts=40):
    """All links between texts, part by part as the tasks find them."""
    batch = pa.record_batch({"text": texts})
    routed = pa.Table.from_batches(_route([batch], 3, partial(set_signatures, threshold=0.8), about, parts))
    met = [meet(routed.filter(pa.array([q == p for q in routed["part"].to_pylist()]))) for p in sorted(set(routed["part"].to_pylist()))]
    return [link for table in met for link in zip(*table.to_pydict().values())]


def joined(links):
    group = {n: n for link in links for n in link}
    for a, b in links:
        group = {n: group[b] if g == group[a] else g for n, g in group.items()}
    return sorted(list(group.values()).count(g) for g in set(group.values()))


def test_near_copies_do_not_meet_again_in_every_part():
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join([*words[:i], "other", *words[i + 1 :]]) for i in range(0, 300, 10)]
    links = links_of(texts, least_signature, _meet)
    assert joined(links) == [30]
    assert len(links) < 30 * 40 / 3


def test_a_shared_passage_alone_joins_no_texts():
    passage = [f"p{i}" for i in range(90)]
    texts = [" ".join([*passage, *(f"w{t}-{i}" for i in range(210))]) for t in range(20)]
    texts += [f"{t} end" for t in texts[:5]]
    assert joined(links_of(texts, least_signature, _meet)) == [25]
    assert joined(links_of(texts, class_counts, partial(_meet_alike, threshold=0.8))) == [2] * 5


def test_sets_that_hang_together_get_fewer_links_than_there_are_sets():
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join([*words[: 7 * t], *(f"other{t}-{i}" for i in range(20)), *words[7 * t + 20 :]]) for t in range(40)]
    links = links_of(texts, class_counts, partial(_meet_alike, threshold=0.8), parts=1)
    assert joined(links) == [40]
    assert len(links) == 39


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = edited_texts(8)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row_key string")
    kept = one_per_group(docs, 5, 0.8)
    assert kept.columns == docs.columns
    groups = {c for _, n, c in brute_components(rows, 5, 0.8) if n and c is not None}
    with_words = [r.doc_id for r in kept.collect() if (r.text or "").split()]
    # Id 906 is in two groups, as the smallest one of both.
    assert sorted(with_words) == sorted([*groups, 906])
    assert {900, 901, 902} <= {r.doc_id for r in kept.collect()}
