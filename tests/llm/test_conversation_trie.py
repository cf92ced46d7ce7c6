"""Prefix tree of conversations against one built from whole texts in memory. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from marquee.llm import conversation_trie
from marquee.llm.conversation_trie import after, joined, prefix_trie


def tree_of_texts(turns, branches):
    own = defaultdict(list)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(rows)] for c, rows in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, said in own.items():
        base, head = branches.get(c, (c, 0))
        whole = tuple(own.get(base, [])[:head] + said[head:])
        ends[whole].append(c)
        for d in range(len(whole) + 1):
            members[whole[:d]].append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        ))
    return sorted(out)


@pytest.mark.parametrize("bits", [12, 1])
def test_equals_a_tree_of_texts(spark, monkeypatch, bits):
    monkeypatch.setattr(conversation_trie, "IDS_AT_ONCE_BITS", bits)
    rng = random.Random(bits)
    turns, branches = [], {}
    for c in range(60):
        turns += [(c, t, rng.choice(["user", "bot"]), rng.choice(["hi", "bye", "é" * 9])) for t in range(rng.randint(1, 6))]
        if c % 7:
            branches[c] = (rng.choice([c - c % 10, c + 1, 999]), rng.randint(0, 5))
    # One long conversation, a copy of it that stops early, NULLs, a repeated turn and a turn of no conversation.
    turns += [(70, t, "user", f"turn {t % 50}") for t in range(400)] + [(71, t, "user", f"turn {t % 50}") for t in range(390)]
    turns += [(72, None, "user", "first"), (72, 0, None, "second"), (72, 1, "user", None), (73, 0, "user", "twice"), (73, 0, "user", "twice"), (None, 0, "user", "nobody")]
    branches[71] = (70, 200)
    table = spark.createDataFrame([(*t, 1, "x") for t in turns], "conv_id long, turn int, role string, text string, depth int, node string")
    forks = spark.createDataFrame([(c, *b) for c, b in branches.items()], "conv_id long, base_id long, head int")
    assert sorted(map(tuple, prefix_trie(table.repartition(8), forks).collect())) == tree_of_texts(turns, branches)


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(table, spark.createDataFrame([], "conv_id long, base_id long, head int")).count() == 0


def test_different_turns_with_one_fingerprint_are_noticed(spark):
    rebuilt = spark.createDataFrame([(1, 1, b"x", 1, 5), (2, 1, b"x", 2, 6)], "conv_id long, depth long, node binary, ref_conv long, ref long")
    nodes = spark.createDataFrame([(1, b"x", 5, 6)], "depth long, node binary, first_ref long, last_ref long")
    turns = spark.createDataFrame([(1, 5, "user", "a"), (2, 6, "user", "b")], "conv_id long, ref long, role string, text string")
    with pytest.raises(ValueError, match="one fingerprint"):
        conversation_trie._check_texts(rebuilt, nodes, turns)
    conversation_trie._check_texts(rebuilt, nodes, turns.withColumn("text", turns["role"]))


def test_fingerprints_compose():
    rng = random.Random(1)
    digests = [rng.getrandbits(120) for _ in range(9)]
    of = lambda part: sum(d * pow(conversation_trie.BASE, i, conversation_trie.PRIME) for i, d in enumerate(part)) % conversation_trie.PRIME
    for cut in range(10):
        assert joined(of(digests[:cut]), cut, of(digests[cut:])) == of(digests)
        assert after(of(digests), of(digests[:cut]), cut) == of(digests[cut:])
