"""The article text of web pages by composite text density.

Every element gets a density: its characters for each tag, lowered by the share that lies in links.
The element whose children's densities have the largest sum holds the article. The smallest density on
the path from it to the body is the threshold by which neighbours still belong to the article.

Elements that are hidden or named as page furniture are left out, unless they hold most of the page's
text and no article stands beside them: such an element wraps the article, and its density decides.
What readers add is left out however long it is, unless the page's heading stands in it.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.words import map_texts

#: Elements that never hold article text, whole with all they contain.
UNREAD = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "audio", "video", "textarea",
          "select", "head", "title"}
BOILERPLATE = {"nav", "footer", "aside", "form", "button", "menu", "dialog"}
#: Names that mark an element as page furniture: classes, ids and roles that are, begin or end with one of these words.
FURNITURE = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsored", "sponsor", "promo", "banner", "sidebar",
             "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer",
             "cookie", "cookies", "consent", "notice", "popup", "modal", "newsletter", "subscribe", "signup", "social", "share",
             "sharing", "related", "recommended", "search", "complementary", "contentinfo", "login", "pagination", "pager", "masthead"}
#: Names of what readers add, which is left out even where it is longer than the article.
REPLIES = {"comment", "comments", "disqus", "respond"}
#: Words that say something about an element which isn't the thing itself, as in ``has-sidebar`` or ``comments-open``.
QUALIFIERS = {"has", "with", "no", "without", "not", "is", "hide", "show", "category", "tag", "type", "format",
              "open", "closed", "enabled", "disabled", "on", "off", "free"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
#: An opening tag ends these elements, if open, as far up as the nearest of the second set.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
            "option": ({"option"}, {"select"})}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?>(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*))>"
    r"|<[/!?a-z][^>]*>"
    r"|(?P<text>[^<]+|<)", re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NAME_PARTS = re.compile(r"[-_]+|(?<=[a-z])(?=[A-Z])")
_UNSEEN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.IGNORECASE)


def _never_read(tag: str, within: list[str]) -> bool:
    return tag in UNREAD or tag in BOILERPLATE or tag == "header" and "article" not in within and "main" not in within


def _things(names: str) -> set[str]:
    """The first and last words of compound names, as far as they may name what an element is."""
    found = set()
    for name in names.split():
        parts = [x.lower() for x in _NAME_PARTS.split(name) if x]
        if parts and not QUALIFIERS & {parts[0], parts[-1]}:
            found |= {parts[0], parts[-1]}
    return found


def _marks(tag: str, rest: str) -> tuple[bool, bool]:
    """Whether an element's attributes name it as replies, and as furniture or hidden."""
    if not rest or rest.isspace() or tag in ("html", "body", "main"):
        return False, False
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(rest):
        values.setdefault(name.lower(), "".join(value))
    names = _things(" ".join(values.get(k, "") for k in ("class", "id", "role")))
    hidden = values.get("hidden", "false").lower() != "false" or bool(_UNSEEN.search(values.get("style", "")))
    return bool(names & REPLIES), tag != "article" and (hidden or bool(names & FURNITURE))


class _Page:
    """Elements of a page in page order, without page furniture."""

    def __init__(self, source: str):
        self.tags, self.parents, self.starts, self.ends, self.text = ["body"], [-1], [0], [0], []
        self.chars, self.link_chars, self.counts, self.link_counts = [0], [0], [1], [0]
        #: For each element the number after its last descendant; the elements marked as furniture and as replies.
        self.afters, self.marked, self.replies = [0], [], []
        open_nodes, names, dropped = [0], ["body"], 0

        def close(depth: int) -> None:
            nonlocal dropped
            while len(names) > depth:
                names.pop()
                node = open_nodes.pop()
                if node is None:
                    dropped -= 1
                else:
                    self.ends[node], self.afters[node] = len(self.text), len(self.tags)

        for token in _TOKEN.finditer(source):
            if (text := token["text"]) is not None:
                if not dropped:
                    self._add_text(html.unescape(text), open_nodes[-1], "a" in names)
                continue
            tag = (token["tag"] or "").lower()
            if not tag or tag in ("html", "body"):
                continue
            if not dropped and tag not in INLINE:
                self.text.append(" ")
            if token["end"]:
                if tag in names[1:]:
                    close(len(names) - 1 - names[::-1].index(tag))
                continue
            ended, stop = ENDED_BY.get(tag, ({"p"} if tag not in INLINE and tag not in VOID else set(), {"table", "button", "object"}))
            for depth in range(len(names) - 1, 0, -1):
                if names[depth] in stop:
                    break
                if names[depth] in ended:
                    close(depth)
                    break
            if tag in VOID:
                if not dropped:
                    self.counts[open_nodes[-1]] += 1
                continue
            names.append(tag)
            replies, furniture = (False, False) if dropped else _marks(tag, token["rest"])
            if dropped or _never_read(tag, names[:-1]):
                dropped += 1
                open_nodes.append(None)
                continue
            for values, value in ((self.tags, tag), (self.parents, open_nodes[-1]), (self.starts, len(self.text)),
                                  (self.ends, 0), (self.afters, 0), (self.chars, 0), (self.link_chars, 0), (self.counts, 1),
                                  (self.link_counts, int(tag == "a"))):
                values.append(value)
            if replies:
                self.replies.append(len(self.tags) - 1)
            elif furniture:
                self.marked.append(len(self.tags) - 1)
            open_nodes.append(len(self.tags) - 1)
        close(0)
        self._leave_out_furniture()

    def _leave_out(self, node: int) -> None:
        after = self.afters[node]
        self.text[self.starts[node]:self.ends[node]] = [""] * (self.ends[node] - self.starts[node])
        for values in (self.chars, self.link_chars, self.counts, self.link_counts):
            values[node:after] = [0] * (after - node)

    def _leave_out_furniture(self) -> None:
        """Empty the replies, and the marked elements that hold at most half of the other text or have an article beside them."""
        headings, done = [k for k, tag in enumerate(self.tags) if tag in ("h1", "main")], 0
        for node in self.replies:
            at = bisect_left(headings, node)
            if node >= done and not (at < len(headings) and headings[at] < self.afters[node]):
                done = self.afters[node]
                self._leave_out(node)
        before = [0, *accumulate(self.chars)]
        articles = [k for k, tag in enumerate(self.tags) if tag in ("article", "main") and before[self.afters[k]] > before[k]]
        first_end, last_start, done = min((self.afters[k] for k in articles), default=len(self.tags)), max(articles, default=0), 0
        for node in self.marked:
            after = self.afters[node]
            wraps = 2 * (before[after] - before[node]) > before[-1] and first_end > node and last_start < after
            if node >= done and not wraps:
                done = after
                self._leave_out(node)

    def _add_text(self, text: str, node: int, linked: bool) -> None:
        self.text.append(text)
        size = len("".join(text.split()))
        self.chars[node] += size
        if linked:
            self.link_chars[node] += size

    def densities(self) -> list[float]:
        """Characters for each tag, less where links make up much of an element."""
        for values in (self.chars, self.link_chars, self.counts, self.link_counts):
            for node in range(len(values) - 1, 0, -1):
                values[self.parents[node]] += values[node]
        whole = self.link_chars[0] / max(1, self.chars[0])
        found = []
        for c, lc, t, lt in zip(self.chars, self.link_chars, self.counts, self.link_counts, strict=True):
            base = math.log(c * lc / max(1, c - lc) + whole * c + math.e)
            found.append(c / max(1, t) * math.log(max(1.0, c / max(1, lc) * t / max(1, lt)) + 1) / max(1.0, math.log(base + math.e - 1)))
        return found

    def article(self) -> str:
        density = self.densities()
        sums = [0.0] * len(density)
        children: list[list[int]] = [[] for _ in density]
        for node in range(1, len(density)):
            sums[self.parents[node]] += density[node]
            children[self.parents[node]].append(node)
        best = max(range(len(sums)), key=lambda k: (sums[k], -k))
        path = [best]
        while path[-1]:
            path.append(self.parents[path[-1]])
        threshold = min(density[k] for k in path)
        for inner, outer in zip(path[:-1], path[1:], strict=True):
            beside = [k for k in children[outer] if k != inner and self.chars[k]]
            alike = sum(self.chars[k] for k in beside if density[k] >= threshold or self.tags[k] in ("h1", "h2", "h3", "p"))
            own = self.chars[outer] - sum(self.chars[k] for k in children[outer])
            if 2 * (alike + own) < sum(self.chars[k] for k in beside) + own:
                break
            best = outer
        return " ".join("".join(self.text[self.starts[best]:self.ends[best]]).split())


def main_text(source: str | None) -> str:
    """The article of an HTML page as one line of text; empty if there is none."""
    return _Page(source).article() if source else ""


def extract_main_text(df: DataFrame, source: str = "html", keys: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keys``, ``text`` and ``n_chars`` of every row; null and empty pages have an empty text.

    References are decoded, white space of any length and the bounds between blocks become one space,
    and nothing of the chosen article is cut. Damaged markup is read as far as it goes.
    """
    kinds = {k: df.schema[k].dataType.simpleString() for k in keys}

    def work(batch: pa.RecordBatch) -> dict:
        texts = [main_text(x.as_py()) for x in batch.column(0)]
        return {f"key_{i}": batch.column(i + 1) for i in range(len(keys))} | {
            "text": texts, "n_chars": np.array([len(t) for t in texts], np.int64)}

    named = df.select(F.col(source).alias("source"), *(F.col(k).alias(f"key_{i}") for i, k in enumerate(keys)))
    schema = ", ".join(f"key_{i} {kinds[k]}" for i, k in enumerate(keys)) + ", text string, n_chars bigint"
    return map_texts(named, "source", schema, work).select(
        *(F.col(f"key_{i}").alias(k) for i, k in enumerate(keys)), "text", "n_chars")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
