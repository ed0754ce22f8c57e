"""Extract the article of web pages, with the pages of each host agreeing on where it is.

Each page scores its containers by the running text in them and proposes the
best one's path of tags and classes, with numbers dropped so that pages of one
template propose the same path. Every host takes the path with most votes, and
its pages are extracted again from there. Pages that lack it keep their own choice.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnflow.llm.batches import add_columns, broadcast_up_to
from cairnflow.llm.url_filter import host_and_path
from cairnflow.session import written

# Quotes enclose a value only right after its equals sign; elsewhere they are ordinary characters.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)"""
                    r"""((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)|=)*+)>""", re.S)
ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements whose content is not markup: it ends only at their own closing tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
# Elements that are never part of an article, and words in a class, id or role that say the same.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "svg", "canvas", "template", "dialog", "object", "menu", "head"}
ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo", "nav", "navbar",
               "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "cookie", "cookies", "consent", "notice",
               "popup", "modal", "newsletter", "subscribe", "signup", "share", "sharing", "social", "comment", "comments",
               "disqus", "replies", "related", "login", "search", "toolbar"}
# Words that only describe a layout. A name of other words too, such as related-work, may be a part of the article.
LAYOUT_WORDS = {"area", "articles", "bar", "block", "body", "bottom", "box", "buttons", "container", "content", "form", "header", "inner", "item",
                "left", "links", "list", "main", "media", "outer", "page", "panel", "posts", "right", "section", "site", "slot", "stories",
                "text", "thread", "title", "top", "unit", "widget", "wrap", "wrapper"}
ARTICLES = {"article", "main"}
RICH = 80  # characters, a comma counting as 50 more, from which a block is running text
BROADCAST_HOSTS = 100_000

# End tags that HTML lets authors leave out: what an opening tag closes, and the elements whose inside it cannot leave.
CELLS, ROW_GROUPS = {"td", "th"}, {"thead", "tbody", "tfoot"}
LISTS = {"ul", "ol", "dl", "table", *CELLS, "section", "blockquote", *ARTICLES}
CLOSES = {"li": ({"li"}, LISTS), **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, LISTS)), **dict.fromkeys(CELLS, (CELLS, {"table"})),
          "tr": ({"tr", *CELLS}, {"table"}), **dict.fromkeys(ROW_GROUPS, ({"tr", *CELLS, *ROW_GROUPS}, {"table"}))}
TABLE_PARTS = {"table", "tr", *CELLS, *ROW_GROUPS}


@dataclass(eq=False, slots=True)
class Element:
    number: int
    tag: str
    path: str
    parent: Element | None
    aside: bool
    doubtful: bool = False
    score: float = 0.0


@dataclass
class Page:
    """The elements of a page, parents first, and its blocks of text, each with the element that holds it."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[tuple[Element, str]] = field(default_factory=list)

    def sums(self, values: list[tuple[Element, int]]) -> list[int]:
        """Per element the sum of ``values`` in it and below."""
        totals = [0] * len(self.elements)
        for element, value in values:
            totals[element.number] += value
        for element in reversed(self.elements[1:]):
            totals[element.parent.number] += totals[element.number]
        return totals

    def within(self, chosen: list[bool]) -> list[bool]:
        """Per element whether it or one above it is ``chosen``."""
        for element in self.elements[1:]:
            chosen[element.number] |= chosen[element.parent.number]
        return chosen

    def drop_sparse(self, running: list[int]) -> None:
        """Leave out elements with a doubtful name unless at least half of their text is ``running`` (characters per block)."""
        if any(e.doubtful for e in self.elements):
            holders = [e for e, _ in self.blocks]
            total, rich = self.sums([(e, len(t)) for e, t in self.blocks]), self.sums(list(zip(holders, running)))
            cut = self.within([e.doubtful and 2 * rich[e.number] < total[e.number] for e in self.elements])
            self.blocks = [(e, t) for e, t in self.blocks if not cut[e.number]]

    def choose(self) -> Element | None:
        """The container with most running text, widened to the article that it belongs to.

        Without an article element, it is widened until no running text lies beside it.
        """
        seen, rich = {}, []
        for element, text in self.blocks:
            holder = element.parent if element.parent and element.tag not in ("div", "section", *ARTICLES) else element
            weight = weigh(text)
            if weight >= RICH:
                rich.append((element, 1))
            for part in (1.0, 0.5):
                if holder is None:
                    break
                holder.score += part * weight
                seen[holder.number] = holder
                holder = holder.parent
        best = max(seen.values(), key=lambda e: e.score, default=None)
        outer = best
        while outer is not None:
            if outer.tag in ARTICLES:
                return outer
            outer = outer.parent
        if rich:
            held = self.sums(rich)
            while held[best.number] < len(rich):
                best = best.parent
        return best

    def text_below(self, path: str) -> str:
        inside = self.within([e.path == path for e in self.elements])
        return "\n\n".join(text for element, text in self.blocks if inside[element.number])


def weigh(text: str) -> int:
    return len(text) + 50 * text.count(",")


def _open(number: int, tag: str, attributes: str, parent: Element) -> Element:
    aside, doubtful, label = parent.aside or tag in ASIDE, False, ""
    if attributes:
        for name, *values in ATTRIBUTE.findall(attributes):
            names = "".join(values).lower().split()
            if name.lower() == "class":
                label = "." + ".".join(re.sub(r"\d+", "", v) for v in sorted(names))
            for words in (set(re.findall("[a-z]+", n)) for n in names):
                if tag not in ("html", "body", *ARTICLES) and not words.isdisjoint(ASIDE_WORDS):
                    doubtful = True
                    aside = aside or words <= ASIDE_WORDS | LAYOUT_WORDS
    # A digest of the whole path, so that deep pages need no long strings.
    path = blake2b(f"{parent.path}/{tag}{label}".encode("utf-8", "replace"), digest_size=12).hexdigest()
    return Element(number, tag, path, parent, aside, doubtful)


def read_page(html: str) -> Page:
    """Split ``html`` into blocks of text outside menus, adverts and the like. Unclosed and stray tags are tolerated."""
    top = Element(0, "", "", None, False)
    page, parts, running = Page([top]), [], []
    stack, places = [top], {}  # open elements, and where in the stack those of each tag are
    at, last, linked, in_link = 0, html.rfind(">") + 1, 0, False

    def end_block() -> None:
        nonlocal linked
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                page.blocks.append((stack[-1], text))
                running.append(len(text) if weigh(text) >= RICH and 2 * linked < len(text) else 0)
            parts.clear()
        linked = 0

    def innermost(tags) -> int:
        return max((places[t][-1] for t in tags if places.get(t)), default=0)

    def close_from(place: int) -> None:
        while len(stack) > place:
            places[stack.pop().tag].pop()

    def push(element: Element) -> None:
        page.elements.append(element)
        places.setdefault(element.tag, []).append(len(stack))
        stack.append(element)

    while m := MARKUP.search(html, at, last):
        if m.start() > at and not stack[-1].aside:
            parts.append(html[at:m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        if not m[2]:
            if m[0].startswith("<!--") and not m[0].endswith("-->"):
                at = len(html)
            continue
        tag = m[2].lower()
        if tag == "a":
            in_link = not m[1]
        if tag in RAW:
            if not m[1]:
                close = re.compile(rf"</{tag}[^>]*>", re.I).search(html, at)
                at = close.end() if close else len(html)
        elif tag in VOID:
            parts.append(" ")
            if tag == "hr":
                end_block()
        elif m[1]:
            place = innermost((tag,))
            if tag not in INLINE:
                end_block()
            # An end tag inside a table cell does not reach beyond the cell.
            if place and (tag in TABLE_PARTS or place > innermost(CELLS)):
                if tag in INLINE:
                    parts.append(" ")
                close_from(place)
        elif tag in INLINE:
            # An inline element matters only as, or inside, something left out.
            inner = _open(len(page.elements), tag, m[3], stack[-1])
            if inner.aside:
                push(inner)
        else:
            end_block()
            if stack[-1].tag == "p":
                close_from(len(stack) - 1)
            if tag in CLOSES:
                closed, borders = CLOSES[tag]
                border = innermost(borders - closed)
                if open_before := [places[t][-1] for t in closed if places.get(t) and places[t][-1] > border]:
                    close_from(min(open_before))
            push(_open(len(page.elements), tag, m[3], stack[-1]))
    if not stack[-1].aside:
        parts.append(html[at:])
    end_block()
    page.drop_sparse(running)
    return page


def extract_articles(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Add ``article``: the main text of each page, blocks apart by a blank line.

    NULL, empty and text-free pages give an empty article. Pages without a host
    vote together. Repeated pages are extracted alike; other columns pass through.
    """
    def propose():
        def best(html: str | None) -> str | None:
            chosen = read_page(html).choose() if html else None
            return chosen.path if chosen else None
        return lambda texts: [[best(t) for t in texts.to_pylist()]]

    host, _ = host_and_path(F.col(url))
    votes = add_columns(pages.select(host.alias("_host"), F.col(html).alias("_html")), "_html", propose, "_path string")
    winners = written(votes.where(F.col("_path").isNotNull()).groupBy("_host", "_path").count()
                      .groupBy("_host").agg(F.max_by("_path", F.struct("count", "_path")).alias("_path")), "article-paths")

    kept = [c for c in pages.columns if c != "article"]
    host, _ = host_and_path(pages[url])
    placed = (pages.select(*kept, host.alias("_page_host"))
              .join(broadcast_up_to(winners, BROADCAST_HOSTS), F.col("_page_host") == F.col("_host"), "left").drop("_page_host", "_host"))

    def make():
        def article(html: str, path: str | None) -> str:
            page = read_page(html)
            if path and (text := page.text_below(path)):
                return text
            own = page.choose()
            return page.text_below(own.path) if own else ""

        def extract(rows) -> list:
            return [[article(t, p) if t else "" for t, p in zip(rows.field(0).to_pylist(), rows.field(1).to_pylist())]]
        return extract
    packed = placed.withColumn("_page", F.struct(F.col(html), F.col("_path")))
    return add_columns(packed, "_page", make, "article string").select(*kept, "article")


def page_articles(pages: DataFrame) -> DataFrame:
    """Per page: the text of its article and how many code points it has."""
    return extract_articles(pages.select("page_id", "url", "html")).select(
        "page_id", "url", F.col("article").alias("text"), F.char_length("article").cast("bigint").alias("n_chars"))
