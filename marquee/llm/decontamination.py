"""Finding benchmark questions in documents, re-parameterised ones included.

Numbers, names and units become typed placeholders, so a question keeps its
template when someone exchanges its figures; items made mostly of such slots
are compared by their own words. Windows of words are hashed and joined with the
benchmark's. Around each window found, the words that document and item hold in
the same order are counted, so an edit costs only the words it touches. Where
enough are held, the slots are compared: one benchmark value must always stand
for one value of the document, else the match is a coincidence.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import likely_rows, row_key
from marquee.plans.common import write_and_reload
from marquee.session import work_path
from marquee.sources.tables import read_table

WINDOW_WORDS = 8
# Share of an item's words that a document must hold in order, besides some that any two texts may share.
LEAST_SHARE = 0.5
CHANCE_WORDS = 3
# Benchmark windows up to this number (some 100 MB) are broadcast; more are joined by shuffle.
BROADCAST_WINDOWS = 2_000_000
# Units of measure.
UNITS = (
    "km", "m", "cm", "mm", "mile", "miles", "feet", "ft", "inch", "inches", "kg", "g", "mg", "lb", "lbs", "pound", "pounds", "ton", "tons",
    "litre", "litres", "liter", "liters", "l", "ml", "hour", "hours", "minute", "minutes", "second", "seconds", "day", "days", "week", "weeks",
    "month", "months", "year", "years", "dollar", "dollars", "euro", "euros", "cent", "cents", "percent", "degree", "degrees",
)
# What stands for a number, a name and a unit in a template; all other words are their hashes.
NUMBER, NAME, UNIT = 0, 1, 2
# ASCII that parts words. Points and commas inside numbers do not; ``^`` marks names.
_BREAK = r"(?:[\x00-\x2B\x2D\x2F\x3A-\x40\x5B-\x5D\x5F\x60\x7B-\x7F]|[.,](?!\d))+"


def marked_words(text: Column) -> Column:
    """Words in order; a capitalised word inside a sentence, where a word or comma stands before it, starts with ``^``."""
    return F.array_remove(F.split(F.regexp_replace(text, r"([\p{L}\d,;] )(\p{Lu}\p{Ll})", r"$1\^$2"), _BREAK), "")


def template_word(word: Column) -> Column:
    """Number, name or unit placeholder, or the hash of the lower-case word."""
    small = F.lower(word)
    return (
        F.when(word < ":", F.lit(NUMBER)).when(word.startswith("^"), F.lit(NAME)).when(small.isin(*UNITS), F.lit(UNIT)).otherwise(F.xxhash64(small))
    )


def own_word(word: Column) -> Column:
    """Hash of the lower-case word itself, unlike any of a template."""
    return F.xxhash64(F.ltrim(F.lower(word), F.lit("^")), F.lit(1))


def with_windows(df: DataFrame, codes: str, lengths: list[int]) -> DataFrame:
    """Adds ``<codes>_<n>``, the hashes of all runs of n elements of ``codes``, for each length n; built from shorter runs.

    Every step is a column of its own, so it is computed once.
    """
    df = df.withColumn(f"{codes}_1", F.col(codes))
    for length in lengths:
        size = 1
        while size < length:
            step = min(size, length - size)
            if f"{codes}_{size + step}" not in df.columns:
                runs = F.col(f"{codes}_{size}")
                n = F.greatest(F.size(runs) - step, F.lit(0))
                both = F.zip_with(F.slice(runs, F.lit(1), n), F.slice(runs, F.lit(step + 1), n), lambda a, b: F.xxhash64(a, b))
                df = df.withColumn(f"{codes}_{size + step}", both)
            size += step
    return df


def _is_literal(code: Column) -> Column:
    return ~code.isin(NUMBER, NAME, UNIT)


def benchmark_items(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, slots, codes, plain, length, reach): an item's words, what they are compared by, and how it is searched.

    Windows are short enough that one replaced word, or two from 15 words on,
    leave one whole; items shorter than a window must occur whole. ``plain`` items
    have too few windows with words of their own besides slots.
    """
    items = benchmark.where("item_id IS NOT NULL").select("item_id", marked_words(F.col("text")).alias("slots")).dropDuplicates(["item_id"])
    n = F.size("slots")
    length = F.when(n < window, n).when(n < window + 2, window // 2).when(n < 3 * window, window // 2 + 1).otherwise(window)
    items = items.where(n > 0).withColumn("codes", F.transform("slots", template_word)).withColumn("length", length)
    telling = F.filter(F.sequence(F.lit(1), n - F.col("length") + 1), lambda at: _is_telling(F.slice("codes", at, F.col("length"))))
    items = items.withColumn("plain", 2 * F.size(telling) < n - F.col("length") + 1)
    codes = F.when(F.col("plain"), F.transform("slots", own_word)).otherwise(F.col("codes"))
    return items.withColumn("codes", codes).withColumn("reach", F.greatest(F.lit(window), F.floor(n / 4).cast("int")))


def _is_telling(codes: Column) -> Column:
    """Whether at least half of a window are words, not slots."""
    return 2 * F.size(F.filter(codes, _is_literal)) >= F.size(codes)


def item_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, hash, item_at, length, plain) of every window that is searched for."""
    by_length = [
        with_windows(items.where(F.col("length") == n), "codes", [n]).select("*", F.posexplode(f"codes_{n}").alias("item_at", "hash")).select("item_id", "hash", "item_at", "length", "plain", "codes")
        for n in range(1, window + 1)
    ]
    rows = reduce(DataFrame.unionByName, by_length)
    return rows.where(F.col("plain") | _is_telling(F.slice("codes", F.col("item_at") + 1, F.col("length")))).drop("codes")


def _once(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)`` with ``value`` computed once, also where ``result`` uses it for each element of an array."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def held_in_order(item: Column, own: Column, first: Column, shifts: Column) -> Column:
    """Most elements of ``item`` that ``own`` holds in the same order, each ``first`` to ``first + shifts - 1`` places further on.

    The longest common subsequence within a band: one row of the table per element of ``item``, one column per shift.
    """

    def next_row(row: Column, i: Column) -> Column:
        here = F.get(item, i)
        same = lambda k: F.when(F.get(own, i + first + k) == here, 1).otherwise(0)
        best = F.transform(row, lambda n, k: F.greatest(n + same(k), F.get(row, k + 1)))
        return _once(best, lambda b: F.transform(b, lambda _, k: F.array_max(F.slice(b, F.lit(1), k + 1))))

    return F.aggregate(F.sequence(F.lit(0), F.size(item) - 1), F.array_repeat(F.lit(0), shifts), next_row, F.array_max)


def window_hits(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_key, item_id, hits): places in the item and shifts of all windows that a document shares with an item."""
    kinds = sorted((r.plain, r.length) for r in windows.select("plain", "length").distinct().collect())  # 2 x window at most
    codes = texts.where("text IS NOT NULL").select("doc_key", marked_words(F.col("text")).alias("words"))
    codes = codes.select("doc_key", F.size("words").alias("n"), *[F.transform("words", f).alias(c) for c, f, p in (("template", template_word, False), ("own", own_word, True)) if any(k[0] == p for k in kinds)])
    for name, plain in (("template", False), ("own", True)):
        if any(k[0] == plain for k in kinds):
            codes = with_windows(codes, name, [n for p, n in kinds if p == plain])
    # The windows of all kinds stand one after another; those of a kind begin at its offset.
    hashes = F.concat(*[F.col(f"{'own' if p else 'template'}_{n}") for p, n in kinds]) if kinds else F.array().cast("array<bigint>")
    offset, before = F.lit(0), F.lit(0)
    for p, n in kinds:
        offset = F.when((F.col("plain") == p) & (F.col("length") == n), before).otherwise(offset)
        before = before + F.greatest(F.col("n") - n + 1, F.lit(0))
    # The outer form spares a filter that would compute all hashes a second time.
    placed = codes.select("doc_key", "n", F.posexplode_outer(hashes).alias("at", "hash"))
    wanted = F.broadcast(windows) if windows.count() <= BROADCAST_WINDOWS else windows
    hits = placed.join(wanted, "hash").select("doc_key", "item_id", F.struct("item_at", (F.col("at") - offset - F.col("item_at")).alias("shift")).alias("hit"))
    return hits.groupBy("doc_key", "item_id").agg(F.collect_set("hit").alias("hits"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, least: float = LEAST_SHARE) -> DataFrame:
    """One row per document and benchmark item it holds.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text``; other columns
    are ignored. Returns ``doc_key`` (names a row by id and text, so repeated and
    NULL ids stay apart), ``doc_id``, ``item_id``, ``share`` of the item's words
    found in order, and ``reworded``: true if slot values differ from the item's.
    NULL or empty texts and items match nothing.
    """
    path = work_path(docs.sparkSession, "benchmark-matches", fresh=True)
    items = write_and_reload(benchmark_items(benchmark, window), f"{path}/items")
    windows = write_and_reload(item_windows(items, window), f"{path}/windows")
    texts = docs.select(row_key().alias("doc_key"), F.col("doc_id"), "text")
    hits = write_and_reload(window_hits(texts, windows), f"{path}/hits")

    both = likely_rows(texts, "doc_key", hits).join(hits, "doc_key").join(items, "item_id").withColumn("own", marked_words(F.col("text"))).drop("text")
    own_codes = F.when(F.col("plain"), F.transform("own", own_word)).otherwise(F.transform("own", template_word))
    # Shifts are searched in cells of ``reach``, each with its neighbours.
    reach = F.col("reach")
    firsts = F.array_distinct(F.transform("hits", lambda h: ((F.floor(h["shift"] / reach) - 1) * reach).cast("int")))
    place = lambda own, first: F.struct(held_in_order(F.col("codes"), own, first, 3 * reach).alias("held"), first.alias("first"))
    both = both.withColumn("best", _once(own_codes, lambda own: F.array_max(F.transform(firsts, lambda first: place(own, first))))).drop("codes")
    start = F.greatest(F.col("best.first"), F.lit(0))
    both = both.withColumn("start", start).withColumn("own", F.slice("own", F.col("start") + 1, F.size("slots") + 3 * reach))
    both = write_and_reload(both, f"{path}/compared")

    n, held = F.size("slots"), F.col("best.held")
    both = both.where(held >= F.least(n, least * n + CHANCE_WORDS))
    near = F.filter("hits", lambda h: (h["shift"] >= F.col("best.first")) & (h["shift"] < F.col("best.first") + 3 * reach))
    # A slot stands at the shift of the window whose middle is nearest.
    shift = lambda hits, i: F.array_min(F.transform(hits, lambda h: F.struct(F.abs(2 * (h["item_at"] - i) + F.col("length") - 1).alias("far"), h["shift"].alias("shift"))))["shift"]
    pair = lambda hits, item, i: F.struct(item.alias("item"), F.get("own", i + shift(hits, i) - F.col("start")).alias("doc"))
    pairs = _once(near, lambda hits: F.transform("slots", lambda item, i: pair(hits, item, i)))
    filled = F.array_distinct(F.filter(pairs, lambda p: ~_is_literal(template_word(p["item"])) & (template_word(p["item"]) == template_word(p["doc"]))))
    both = both.withColumn("filled", filled)
    values = F.array_distinct(F.transform("filled", lambda p: p["item"]))
    changed = F.exists("filled", lambda p: p["item"] != p["doc"])
    # One slot in five may disagree: edits move words, and the slots after them.
    kept = both.where(F.col("plain") | (F.size("filled") <= 1.25 * F.size(values)))
    return kept.select("doc_key", "doc_id", "item_id", (held / n).alias("share"), F.coalesce(changed, F.lit(False)).alias("reworded"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    held = benchmark_matches(docs, benchmark).select(F.col("doc_key").alias("_held_key")).distinct()
    held = write_and_reload(held, work_path(docs.sparkSession, "benchmark-held", fresh=True))
    return docs.join(held, row_key() == F.col("_held_key"), "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and benchmark item found in it."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("doc_key")
