"""Main text of web pages by consensus among the pages of a host.

Pages of one host share a template. Every page scores its containers by the
text in their paragraphs and votes for the best one, named by its path of tags
and classes without numbers. The votes are added up per host in Spark, and each
page is read again along the path that won, so a page whose comments are longer
than its article still gives the article.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.common import write_and_reload
from marquee.session import work_path
from marquee.sources.tables import read_table

# Attributes of a tag: a quote opens a value only behind an equals sign.
_ATTRIBUTES = r"(?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^<>])*+"
_PIECE = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b(?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^<>/]|/(?!>))*+/>"
    r"|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    # Fields and buttons with an end; one without is ended by the next block.
    r"|<(button|select)\b(?:(?!</?\2\b).)*+</\2\s*>"
    rf"|<(/?)([a-zA-Z][\w:-]*)({_ATTRIBUTES})>|<[!?][^>]*>|([^<]+|<)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'][^\s=/]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_NAMING = {"class", "id", "role", "hidden"}
# Elements without content, and those that do not part a line of text.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "button", "select",
    "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# A start tag on the left ends an open element on the right.
_CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
_HOLDS = {"ul", "ol", "dl", "table", "article", "section", "main", "div", "blockquote"}
# Elements and words in class, id or role that mark what is not the article.
_OUTSIDE = {"nav", "footer", "aside", "form", "dialog", "menu", "button", "select"}
_OUTSIDE_WORDS = {
    "nav", "navbar", "navigation", "menu", "sidebar", "side", "footer", "header", "masthead", "ad", "ads", "advert", "adverts", "advertisement", "adsense",
    "banner", "promo", "sponsor", "sponsored", "cookie", "cookies", "consent", "gdpr", "notice", "alert", "newsletter", "subscribe", "subscription", "share",
    "sharing", "social", "comment", "comments", "reply", "replies", "disqus", "respond", "related", "recommended", "breadcrumb", "breadcrumbs", "pagination",
    "popup", "modal", "login", "signup", "search", "skip", "toolbar", "widget", "complementary", "contentinfo",
}


# Those of them that name text which may be longer than the article.
_LONG_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "adsense", "banner", "promo", "sponsor", "sponsored", "cookie", "cookies", "consent", "gdpr", "notice",
    "alert", "newsletter", "subscribe", "subscription", "comment", "comments", "reply", "replies", "disqus", "respond", "related", "recommended", "popup", "modal",
}


def _outside_words(tag: str, names: str) -> set[str]:
    if tag in ("html", "body", "article", "main"):
        return set()
    return _OUTSIDE_WORDS.intersection(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower()))


def _without_marked(blocks: list[tuple[tuple[str, ...], str, int, tuple[int, ...]]], marks: list[set[str]]) -> list[tuple[tuple[str, ...], str, int]]:
    """Blocks outside the containers whose names mark them as not the article.

    A name may also tell of the layout around an article, so a container with most
    of the page's running text stays; one named after comments, adverts or notices
    only if it holds the page's main heading too.
    """
    held, headed, total = [0] * len(marks), [False] * len(marks), 0
    for path, line, linked, inside in blocks:
        worth = max(0, len(line) - 2 * linked)
        total += worth
        for k in inside:
            held[k] += worth
            headed[k] |= bool(path) and path[-1].split(".")[0] == "h1"
    stays = [2 * n > total and (h1 or words.isdisjoint(_LONG_WORDS)) for n, h1, words in zip(held, headed, marks)]
    return [(path, line, linked) for path, line, linked, inside in blocks if all(stays[k] for k in inside)]


def page_blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """(path of the containers, text, characters in links) of each block outside menus, adverts and the like."""
    blocks, stack, text, linked = [], [], [], 0
    outside = links = 0
    # Words that mark containers by name, and which of these containers are open.
    marks: list[set[str]] = []
    inside: list[int] = []

    def end_block() -> None:
        nonlocal linked
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            blocks.append((tuple(x[1] for x in stack if x[0] not in _INLINE), line, linked, tuple(inside)))
        text.clear()
        linked = 0

    def pop() -> None:
        nonlocal outside, links
        tag, _, out, marked = stack.pop()
        outside -= out
        if marked:
            inside.pop()
        links -= tag == "a"

    for piece in _PIECE.finditer(page):
        closing, tag, attributes, words = piece.groups()[2:]
        if words is not None:
            if not outside:
                text.append(words)
                linked += len(words) if links else 0
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _VOID:
            text.append(" ") if tag != "hr" else end_block()
            continue
        if tag not in _INLINE:
            end_block()
        # What stands in a head has no text of its own, so a head needs no end.
        if tag == "head":
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            # An inline end tag never closes the containers around it.
            if depth is not None and (tag not in _INLINE or all(x[0] in _INLINE for x in stack[depth:])):
                while len(stack) > depth:
                    pop()
            continue
        ends = set() if tag in _INLINE else _CLOSES[tag] if tag == "option" else _CLOSES.get(tag, {"p"}) | {"button", "select"}
        for i in range(len(stack) - 1, -1, -1) if ends else ():
            if stack[i][0] in ends:
                while len(stack) > i:
                    pop()
            elif stack[i][0] in _HOLDS:
                break
        found = [x for x in _ATTRIBUTE.findall(attributes) if x[0].lower() in _NAMING] if attributes.strip() else []
        names, roles = (" ".join("".join(x[1:]) for x in found if (x[0].lower() == "role") == role) for role in (False, True))
        kind = "".join(f".{c}" for x in found if x[0].lower() == "class" for c in sorted(re.sub(r"\d+", "", "".join(x[1:])).split()))
        words = _outside_words(tag, names)
        out = tag in _OUTSIDE or (tag == "header" and not any(x[0] in ("article", "main") for x in stack)) or any(x[0].lower() == "hidden" for x in found)
        out = out or bool(_outside_words(tag, roles)) or (tag in _INLINE and bool(words))
        marked = bool(words) and not out
        if marked:
            inside.append(len(marks))
            marks.append(words)
        stack.append((tag, tag + kind, out, marked))
        outside += out
        links += tag == "a"
    end_block()
    return _without_marked(blocks, marks)


def best_container(blocks: list[tuple[tuple[str, ...], str, int]]) -> tuple[str, int] | None:
    """Path and weight of the container with most running text; its paragraphs count fully, those one level deeper by half."""
    score: dict[tuple[str, ...], float] = defaultdict(float)
    for path, line, linked in blocks:
        worth = len(line) - 2 * linked
        holder = path[:-1] if path and re.split(r"\.", path[-1])[0] in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "li") else path
        score[holder] += worth
        if len(holder) > 1:
            score[holder[:-1]] += worth / 2
    if not score:
        return None
    best = max(score, key=lambda p: (score[p], -len(p), p))
    return ">".join(best), max(1, int(score[best]))


def _article_start(blocks: list[tuple[tuple[str, ...], str, int]], first: int, want: tuple[str, ...]) -> int:
    """Index of the main heading before block ``first``, where the text below ``want`` begins, or ``first`` itself.

    A heading belongs to the text if it stands in a container around it, or if
    both share one below the page's body; a site's name in a box of its own does not.
    """
    for i in range(first - 1, -1, -1):
        path = blocks[i][0]
        if path and path[-1].split(".")[0] == "h1":
            shared = next((n for n, (a, b) in enumerate(zip(path[:-1], want)) if a != b), min(len(path) - 1, len(want)))
            inner = any(x.split(".")[0] not in ("html", "body") for x in want[:shared])
            return i if inner or shared == len(path) - 1 else first
    return first


def main_text(page: str | None, winner: str | None) -> str:
    """Blocks below the winning path, or below the page's own best container if the path is not there.

    Inside an article element all of its blocks count. A main heading that stands
    before the container belongs to the text, with what follows it up to there.
    """
    blocks = page_blocks(page or "")
    own = best_container(blocks)
    for path in (winner, own and own[0]):
        if path is not None:
            want = tuple(path.split(">")) if path else ()
            articles = [i for i, x in enumerate(want) if x.split(".")[0] == "article"]
            want = want[: articles[-1] + 1] if articles else want
            inside = [i for i, (at, _, _) in enumerate(blocks) if at[: len(want)] == want]
            if inside:
                headed = any(blocks[i][0][-1:] and blocks[i][0][-1].split(".")[0] == "h1" for i in inside)
                start = inside[0] if headed else _article_start(blocks, inside[0], want)
                return "\n\n".join(blocks[i][1] for i in [*range(start, inside[0]), *inside])
    return ""


def _vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: dict[tuple[str | None, str], int] = defaultdict(int)
        for host, page in zip(batch["host"].to_pylist(), batch["html"]):
            best = best_container(page_blocks(page.as_py() or ""))
            if best:
                votes[host, best[0]] += 1
        rows = [(h, p, n) for (h, p), n in votes.items()]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64())], ["host", "path", "votes"])


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py(), path) for page, path in zip(batch["html"], batch["path"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page: blocks in page order, joined by an empty line.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. One row per
    input row with ``text`` (empty if there is none, as for NULL pages) and
    ``n_chars``, its number of characters. Pages without a host vote together.
    """
    host = F.lower(F.regexp_extract("url", r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1))
    rows = pages.select("page_id", "url", "html", F.coalesce(host, F.lit("")).alias("host"))
    votes = rows.select("host", "html").mapInArrow(_vote, "host string, path string, votes long")
    counted = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    winners = counted.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path"))
    winners = write_and_reload(winners, work_path(pages.sparkSession, "host-paths", fresh=True))
    schema = rows.select("page_id", "url").withColumns({"text": F.lit(""), "n_chars": F.lit(0).cast("long")}).schema
    return rows.join(winners, "host", "left").select("page_id", "url", "html", "path").mapInArrow(_extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
