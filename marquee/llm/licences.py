"""Scanning texts for licences: notice phrases and identifier tags.

One Aho-Corasick automaton finds all phrases in a single pass over a text's
words. Identifier tags carry licence expressions such as
``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``; they are
put in postfix order by the shunting-yard algorithm and evaluated to one number
that says how freely the text may be used.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.tables import read_table

# Phrases whose places are counted, and the label each gives.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Further notices that give a label.
NOTICE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG_PHRASE = "spdx license identifier"
_TAG = re.compile(r"spdx-license-identifier\s*:\s*([\w.+\-() \t]+)", re.I)
# How freely a licence lets a text be used, by the first part of its name; others count 0.5.
FREEDOM = {
    "public": 1.0, "cc0": 1.0, "unlicense": 1.0, "mit": 1.0, "isc": 1.0, "bsd": 1.0, "apache": 0.95, "cc": 0.9,
    "mpl": 0.6, "epl": 0.6, "lgpl": 0.5, "gpl": 0.3, "agpl": 0.2, "all": 0.0,
}
_BINDING = {"OR": 1, "AND": 2, "WITH": 3}

# ASCII other than digits and letters parts words; A-Z count as a-z.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *NOTICE_PHRASES, TAG_PHRASE]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def freedom(licence: str) -> float:
    return FREEDOM.get(re.split(r"[-. ]", licence.lower())[0], 0.5)


def postfix(expression: str) -> list[str] | None:
    """A licence expression in postfix order, or None if it is malformed."""
    out, held, operand = [], [], False
    for token in re.findall(r"[()]|[^\s()]+", expression):
        word = token.upper()
        if word in _BINDING:
            if not operand:
                return None
            while held and held[-1] != "(" and _BINDING[held[-1]] >= _BINDING[word]:
                out.append(held.pop())
            held.append(word)
            operand = False
        elif token == "(":
            if operand:
                return None
            held.append(token)
        elif token == ")":
            while held and held[-1] != "(":
                out.append(held.pop())
            if not held or not operand:
                return None
            held.pop()
        elif operand:
            return None
        else:
            out.append(token)
            operand = True
    if not operand or "(" in held:
        return None
    return out + held[::-1]


def evaluate(expression: str) -> tuple[float, set[str]] | None:
    """Freedom under a licence expression and the licences in it; None if it is malformed.

    With OR the user picks the freer side, with AND both bind, and an exception
    added by WITH takes away half of a licence's limits.
    """
    order, stack, names = postfix(expression), [], set()
    if order is None:
        return None
    for token in order:
        if token in _BINDING:
            right, left = stack.pop(), stack.pop()
            if token == "WITH":
                names.discard(right[1])
                stack.append((1 - (1 - left[0]) / 2, left[1]))
            else:
                stack.append(((max if token == "OR" else min)(left[0], right[0]), ""))
        else:
            names.add(token.lower())
            stack.append((freedom(token), token.lower()))
    return stack[0][0], names


def valid_beginning(tokens: list[str]) -> int:
    """Length of the longest beginning that is a whole expression; a point after its last licence does not count."""
    depth, operand, complete = 0, False, 0
    for k, token in enumerate(tokens, 1):
        if token.upper() in _BINDING:
            if not operand:
                break
            operand = False
        elif token == ")":
            if not operand or not depth:
                break
            depth -= 1
        elif operand:
            break
        elif token == "(":
            depth += 1
        else:
            operand = True
        if operand and not depth and token.rstrip(".").upper() not in ("", *_BINDING):
            complete = k
    return complete


def _tagged(text: str) -> Iterator[tuple[float, set[str]]]:
    """Expressions behind identifier tags; of running text after one, its longest valid beginning counts."""
    for match in _TAG.finditer(text):
        tokens = re.findall(r"[()]|[^\s()]+", match[1])
        found = evaluate(" ".join(tokens[: valid_beginning(tokens)]).rstrip("."))
        if found:
            yield found


def scan_text(text: str | None) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Words, places of base phrases, first and last of them, base labels, all labels, and freedom (0 without a licence)."""
    words = (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()
    line = f" {b' '.join(words).decode('utf-8', 'replace')} "
    places, base, labels, values = [], set(), set(), []
    counted, at, tagged = 0, 0, False
    for end, phrase in _automaton().iter(line):
        start = end - len(phrase) - 1
        if phrase == TAG_PHRASE:
            tagged = True
            continue
        if phrase in BASE_PHRASES:
            # A longer phrase may begin before one that ended earlier.
            counted, at = (counted + line.count(" ", at, start), start) if start >= at else (line.count(" ", 0, start), start)
            places.append(counted)
            base.add(BASE_PHRASES[phrase])
        label = BASE_PHRASES.get(phrase) or NOTICE_PHRASES[phrase]
        labels.add(label)
        values.append(freedom(label))
    # All tags are read in one pass, however many the text has.
    for value, names in _tagged(text) if tagged else ():
        values.append(value)
        labels |= names
    joined = lambda names: ",".join(sorted(names))
    return len(words), len(places), min(places, default=None), max(places, default=None), joined(base), joined(labels | base), float(min(values, default=0.0))


_SCHEMA = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = [c.split()[0] for c in _SCHEMA.split(", ")]
    for batch in batches:
        rows = [scan_text(t.as_py()) for t in batch["text"]]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences found in each whole text.

    Takes ``doc_id`` and ``text``; other columns are ignored. One row per input
    row: ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the number of
    places of base phrases and their smallest and largest first word (NULL
    without any); ``base_labels`` and ``labels``, sorted and joined by commas;
    ``score``, 0 to 1, how freely all licences found together let the text be
    used. A NULL or empty text has no words and no labels.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(_scan, _SCHEMA)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences in every document."""
    return scan_licences(read_table(spark, data_dir, "documents"))
