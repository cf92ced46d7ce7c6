"""Licence phrases against a plain word search, and expressions against their meaning."""

import random
import re

import pytest

from marquee.llm.licences import BASE_PHRASES, evaluate, postfix, scan_licences, scan_text


def plain_search(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_base_phrases_match_a_plain_search(spark):
    rng = random.Random(3)
    parts = ["GNU", "General", "public", "license", "Apache", "CC", "BY", "MIT", "é", "x\x7f", "cc-by", "...", "\n", " ", "license-apache"]
    texts = [None, "", "CC BY", "by cc", "MIT License MIT license", *(" ".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300))]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    rows = scan_licences(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_search(texts[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_expressions():
    assert postfix("MIT OR Apache-2.0 AND BSD-3-Clause") == ["MIT", "Apache-2.0", "BSD-3-Clause", "AND", "OR"]
    assert evaluate("(GPL-3.0-only or MIT) and MPL-2.0") == (0.6, {"gpl-3.0-only", "mit", "mpl-2.0"})
    assert evaluate("GPL-2.0-only WITH Classpath-exception-2.0") == (pytest.approx(0.65), {"gpl-2.0-only"})
    assert [evaluate(x) for x in ("", "MIT MIT", "AND MIT", "(MIT", "MIT)", "MIT OR")] == [None] * 6


def test_identifier_tag_gives_labels():
    found = scan_text("// SPDX-License-Identifier: MIT OR GPL-2.0-only\nint main;")
    assert found[5:] == ("gpl-2.0-only,mit", 1.0)


def test_each_tag_is_read_once(monkeypatch):
    read = []
    monkeypatch.setattr("marquee.llm.licences.evaluate", lambda expression, known=evaluate: read.append(expression) or known(expression))
    found = scan_text("SPDX-License-Identifier: MIT\n" * 300 + "SPDX-License-Identifier: ISC")
    assert found[5:] == ("isc,mit", 1.0) and len(read) == 301


def test_long_expressions_count_whole():
    names = [f"gpl-{i}" for i in range(100)] + ["mit"]
    listed = " OR ".join(names)
    for expression in (listed, f"({listed})", f"{listed}. This file is free", f"({listed}) more text ("):
        found = scan_text(f"SPDX-License-Identifier: {expression}")
        assert found[5:] == (",".join(sorted(names)), 1.0)
