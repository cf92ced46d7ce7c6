"""Text column helpers, all native Spark expressions (no Python UDFs)."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented capitals and the plain letter each folds to (same length, same order).
_PLAIN = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]) if c.isupper()}
ACCENTED_UPPER = "".join(c for c, plain in _PLAIN.items() if plain.isascii())
PLAIN_UPPER = "".join(plain for plain in _PLAIN.values() if plain.isascii())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_trim(c: Column | str) -> Column:
    """Trimmed and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def collapse_blanks(c: Column | str) -> Column:
    """Trims and turns every inner run of white space into one space."""
    return F.regexp_replace(F.trim(_col(c)), r"\s+", " ")


def strip_accents_upper(c: Column | str) -> Column:
    """Upper-case text with Latin accents and combining marks removed."""
    up = F.upper(_col(c))
    return F.translate(F.regexp_replace(up, "[̀-ͯ]", ""), ACCENTED_UPPER, PLAIN_UPPER)


def fold_text(c: Column | str, letters_only: bool = False) -> Column:
    """Comparable form of free text: upper-case, accents removed, blanks collapsed.

    ``letters_only`` also turns digits and punctuation into blanks before the
    blank runs are collapsed.
    """
    folded = strip_accents_upper(c)
    if letters_only:
        folded = F.regexp_replace(folded, r"[^A-Z ]", " ")
    return F.trim(F.regexp_replace(F.trim(folded), r"\s+", " "))


def letter_signature(c: Column | str) -> Column:
    """The characters of the upper-cased text without white space, sorted by code point: equal for texts of the same letters."""
    letters = F.regexp_extract_all(F.upper(_col(c)), F.lit(r"(?U)\S"), F.lit(0))
    return F.array_join(F.sort_array(letters), "")


def token_after(c: Column | str, delimiter: str = "@") -> Column:
    """Lower-cased second token, NULL without the delimiter (an email's domain)."""
    return F.lower(F.try_element_at(F.split(_col(c), delimiter, -1), F.lit(2)))


def map_values(c: Column | str, mapping: dict[str, str], default: Column | None = None) -> Column:
    """Exact lookup in a small literal map; misses give ``default`` (the input when omitted)."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    hit = F.element_at(lookup, _col(c)) if mapping else F.lit(None)
    return F.coalesce(hit, _col(c) if default is None else default)


def classify_keywords(c: Column | str, rules: Sequence[tuple[str, Iterable[str]]], default: Column | str | None = None) -> Column:
    """Ordered substring rules: the first rule with a keyword found in the text wins.

    ``rules`` is a list of ``(label, keywords)``; order is meaning, so a longer
    keyword must come before a rule holding its substring.
    """
    text = _col(c)
    out = None
    for label, words in rules:
        cond = None
        for w in words:
            hit = text.contains(w)
            cond = hit if cond is None else (cond | hit)
        if cond is None:
            continue
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    fallback = text if default is None else (F.lit(default) if isinstance(default, str) else default)
    return fallback if out is None else out.otherwise(fallback)


def strip_terms(c: Column | str, terms: Sequence[str]) -> Column:
    """Deletes each listed substring in order, trimming after each."""
    out = _col(c)
    for t in terms:
        out = F.trim(F.replace(out, F.lit(t), F.lit("")))
    return out


def coalesce_valid(cols: Sequence[Column | str], placeholders: Sequence[str] = ("", "nan", "None", "NULL")) -> Column:
    """First value that is neither NULL nor a placeholder text."""
    bad = [p.lower() for p in placeholders]
    return F.coalesce(*[F.when(~F.lower(F.trim(_col(x))).isin(bad), _col(x)) for x in cols])


def parse_amount(c: Column | str) -> Column:
    """Currency text such as ``$1.5K`` or ``2,3M`` as a number; other text becomes NULL.

    Currency signs, spaces and thousands separators are dropped; a trailing
    K or M multiplies by a thousand or a million; a lone comma is a decimal
    point.
    """
    text = F.upper(F.regexp_replace(_col(c), r"[\s$€£]", ""))
    suffix = F.regexp_extract(text, r"([KM])$", 1)
    digits = F.regexp_replace(text, r"[KM]$", "")
    digits = F.when(digits.rlike(r"^-?\d{1,3}(,\d{3})+(\.\d+)?$"), F.regexp_replace(digits, ",", "")).otherwise(
        F.regexp_replace(digits, ",", ".")
    )
    value = digits.try_cast("double")
    return F.when(suffix == "K", value * 1e3).when(suffix == "M", value * 1e6).otherwise(value)


def last_number(c: Column | str, separators: str = ",;/") -> Column:
    """The last piece of a list such as ``"12, 15 [3]"`` as an integer, footnote tags removed."""
    clean = F.regexp_replace(_col(c), r"\[[^\]]*\]|\([^)]*\)", "")
    parts = F.split(clean, "[" + re.escape(separators) + "]")
    return F.trim(F.try_element_at(F.filter(parts, lambda p: F.trim(p) != ""), F.lit(-1))).try_cast("int")
