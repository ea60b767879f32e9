"""Extract the article of web pages by the layout that pages of a host share.

Every page names the smallest container that holds all of its running text.
Containers are known by their path of tags and first classes, without digits,
so pages of one template name the same path. The path that most pages of a host
name wins. Every page of the host whose headline and most running text lie under
that path is read there, so what the layout keeps outside the article, such as
comments, is left out even where no name tells it; other pages are read in the
container that they name themselves.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.llm.common import stage_small_side

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)"
    r"(?P<rest>(?>[^>\"']*(?:\"[^\"]*\"[^>\"']*|'[^']*'[^>\"']*)*)|[^>]*)>|<[!?][^>]*>",
    re.S,
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CONTAINERS = {"body", "main", "article", "section", "div", "td"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "template", "noscript", "iframe", "svg"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "nobr",     "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Blocks that do not say what their text is.
PLAIN = CONTAINERS | {"", "html"}
#: Elements that never belong to an article, and words that say so in a class, id or role.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie", "cookies",
    "consent", "notice", "popup", "modal", "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb",
    "breadcrumbs", "footer", "header", "masthead", "contentinfo", "complementary", "comment", "comments", "respond",
    "replies", "disqus", "share", "sharing", "social", "related", "recommended", "newsletter", "subscribe", "login",
    "search", "pagination",
}
#: A header named for one of these holds the article's headline.
ARTICLE_WORDS = {"article", "blog", "content", "entry", "news", "post", "story"}
#: A form with one of these wraps the page and is no form to leave out.
PAGE_START = re.compile(r"<(?:h1|main|article)\b", re.I)
#: An ``article`` or ``main`` element is taken at its word from this share of the page's text on.
MOST = 0.75
#: From this share of the page's text on, a frame or a winning path can hold the article.
HALF = 0.5


def _named_beside(tag: str, names: str) -> bool:
    """Whether class, id or role name page furniture; the text has the last word."""
    if tag in ("html", "body", "main"):
        return False
    for name in names.lower().split():
        parts = re.split("[-_]+", name)
        if parts[-1] == "header" and parts[0] in ARTICLE_WORDS:
            continue
        if parts[0] not in ("has", "with", "no") and (parts[0] in ASIDE_WORDS or parts[-1] in ASIDE_WORDS):
            return True
    return False


def _drop_named(
    pieces: list[str], boxes: list[tuple[str, str, int, int]], named: list[tuple[int, int]], articles: list[int]
) -> list[tuple[str, str, int, int]]:
    """Blank the text of elements that are furniture by name; return the containers outside them.

    An element that holds half of the page's text and a headline or article is the page's
    own frame, whatever its name, and so is one without which no text would be left.
    """
    size = [0]
    for piece in pieces:
        size.append(size[-1] + len(piece.strip()))
    frame = lambda a, b: size[b] - size[a] >= HALF * size[-1] and any(a <= k < b for k in articles)
    drop = sorted(((a, b) for a, b in named if not frame(a, b)), key=lambda r: (r[0], -r[1]))
    while drop:
        outer = [drop[0]]
        for a, b in drop[1:]:
            if b > outer[-1][1]:
                outer.append((a, b))
        if sum(size[b] - size[a] for a, b in outer) < size[-1] or not size[-1]:
            break
        largest = max(outer, key=lambda r: size[r[1]] - size[r[0]])
        drop = [r for r in drop if r != largest]
    else:
        return boxes
    for a, b in outer:
        pieces[a:b] = ["" if p != " " else p for p in pieces[a:b]]
    starts = [a for a, _ in outer]
    inside = lambda a, b: (k := bisect_right(starts, a) - 1) >= 0 and b <= outer[k][1]
    return [box for box in boxes if not inside(box[2], box[3])]


def read_page(page: str) -> tuple[list[str], list[str | None], list[tuple[str, str, int, int]]]:
    """The pieces of text outside page furniture, their blocks, and the containers around them.

    Blocks are parted by a piece of one space, which has no block (None); other
    pieces have the tag of the block around them, empty outside all elements.
    A container is (tag, path, first piece, piece after its last); the page
    itself is the last one, with an empty tag and path.
    """
    pieces: list[str] = []
    blocks: list[str | None] = []
    boxes: list[tuple[str, str, int, int]] = []
    stack: list[tuple[str, str, bool, bool, int, str]] = [("", "", False, False, 0, "")]
    named: list[tuple[int, int]] = []
    starts: list[int] = []
    at = 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            tag, path, hidden, by_name, first, _ = stack.pop()
            if by_name and first < len(pieces):
                named.append((first, len(pieces)))
            if tag in CONTAINERS and not hidden:
                boxes.append((tag, path, first, len(pieces)))

    def add(text: str) -> None:
        if text and not stack[-1][2]:
            pieces.append(html.unescape(text))
            blocks.append(stack[-1][5])

    while found := MARKUP.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag not in INLINE:
            pieces.append(" ")
            blocks.append(None)
        if found["end"]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if depth:
                close(depth)
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID or found["rest"].endswith("/") and tag not in CONTAINERS:
            continue
        if tag not in INLINE:  # a new block ends an open paragraph
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] in CONTAINERS | {"p"}), 0)
            if depth and stack[depth][0] == "p":
                close(depth)
        names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMES.finditer(found["rest"])}
        first_class = re.sub(r"\d+", "", (names.get("class") or " ").split(" ")[0])
        _, path, hidden, _, _, block = stack[-1]
        inside = any(s[0] in ("article", "main") for s in stack)
        beside = tag in ASIDE or tag == "header" and not inside
        if tag == "form":
            end = page.find("</form", at)
            beside = not PAGE_START.search(page, at, end if end >= 0 else len(page))
        hidden = beside or hidden and tag not in ("article", "main")
        path = f"{path}/{tag}.{first_class}" if tag in CONTAINERS else path
        by_name = not hidden and _named_beside(tag, " ".join(names.values()))
        if tag in ("h1", "article", "main") and not hidden and not by_name:
            starts.append(len(pieces))
        stack.append((tag, path, hidden, by_name, len(pieces), block if tag in INLINE else tag))
    add(page[at:])
    close(1)
    return pieces, blocks, [*_drop_named(pieces, boxes, named, starts), ("", "", 0, len(pieces))]


def _running_text(
    pieces: list[str], blocks: list[str | None], boxes: list[tuple[str, str, int, int]]
) -> tuple[int, int] | None:
    """First piece of the page's running text and the piece after its last.

    Single words that stand alone in a plain container are labels and do not
    count, unless the page has nothing else. Where one ``article`` or ``main``
    holds most of the text, every headline and all other such elements, only
    the text inside it counts.
    """
    found: list[tuple[int, int, int, bool]] = []
    start = 0
    for k, block in enumerate([*blocks, None]):
        if block is None:
            text = "".join(pieces[start:k]).strip()
            if text:
                label = blocks[start] in PLAIN and len(text.split(None, 1)) == 1
                found.append((start, k, len(text), label))
            start = k + 1
    if not found:
        return None
    marked = [(first, last) for tag, _, first, last in boxes if tag in ("article", "main")]
    if marked:
        first, last = max(marked, key=lambda m: m[1] - m[0])
        inside = [f for f in found if first <= f[0] and f[1] <= last]
        needed = marked + [f[:2] for f in found if blocks[f[0]] == "h1"]
        if sum(f[2] for f in inside) >= MOST * sum(f[2] for f in found) and all(first <= a and b <= last for a, b in needed):
            found = inside
    told = [f for f in found if not f[3]] or found
    return told[0][0], told[-1][1]


def _article(page: str | None, path: str | None = None) -> tuple[str | None, str]:
    """Path and text of the container at ``path``, or of the smallest one with all running text.

    The one at ``path`` counts if it holds every headline and half of the running
    text, or all of it where the page has no headline.
    """
    pieces, blocks, boxes = read_page(page or "")
    told = _running_text(pieces, blocks, boxes)
    if told is None:
        return None, ""
    there = [(first, last) for _, at, first, last in boxes if at == path]
    if there:  # containers that repeat under one path are parts of one article
        first, last = min(f for f, _ in there), max(e for _, e in there)
        size = lambda a, b: sum(len(p.strip()) for p in pieces[a:b])
        titles = [k for k in range(*told) if blocks[k] == "h1" and pieces[k].strip()]
        held = size(max(first, told[0]), min(last, told[1]))
        if all(first <= k < last for k in titles) and (held == size(*told) or titles and held >= HALF * size(*told)):
            return path, " ".join("".join(pieces[first:last]).split())
    whole = [(last - first, -k) for k, (_, _, first, last) in enumerate(boxes) if first <= told[0] and told[1] <= last]
    _, at, first, last = boxes[-min(whole)[1]]
    return at, " ".join("".join(pieces[first:last]).split())


def likely_path(page: str | None) -> str | None:
    """Path of the smallest container that holds all of the page's running text."""
    return _article(page)[0]


def text_under(page: str | None, path: str | None) -> str:
    """Text of the container at a path, or of the page's own where that one does not hold its article."""
    return _article(page, path)[1]


def host_of(url: Column) -> Column:
    """Host name without a leading ``www.``, empty when there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), "^[a-z]+://(?:www\\.)?([^/:?#]+)", 1), F.lit(""))


def extract(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Add ``text``, the article of every row's ``html``, by its host's layout.

    NULL, empty and text-free pages give an empty text; pages without a URL
    count as one host. A page whose headline or most text is not in the winning
    container falls back to its own. Texts are whole; repeated rows give equal texts.
    """
    vote = F.udf(likely_path, "string", useArrow=False)
    votes = pages.select(host_of(F.col("url")).alias("page_host"), vote("html").alias("path")).filter(F.col("path").isNotNull())
    best = F.max_by("path", F.struct("count", "path"))
    winners = votes.groupBy("page_host", "path").count().groupBy("page_host").agg(best.alias("main_path"))
    winners, _ = stage_small_side(spark, winners, "host_layouts")
    read = F.udf(text_under, "string", useArrow=False)
    return (
        pages.withColumn("page_host", host_of(F.col("url")))
        .join(winners, "page_host", "left")
        .withColumn("text", read("html", "main_path"))
        .drop("page_host", "main_path")
    )
