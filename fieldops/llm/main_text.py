"""Main text of web pages by the distribution of text over lines.

Markup is stripped into lines, one for each block element.  Parts beside the article (menus, headers
and footers of the page, sidebars, notices, adverts, forms, reader comments) leave lines of length 0,
and so does link text; scripts and styles leave nothing.  Over the line lengths runs a window of
``WINDOW`` lines: text starts where the sum surges over a threshold taken from the page's own highest
sum, reaches back over the text lines right before, and ends where the sum dives to zero.
If a page marks its article, lines outside count 0 and any text is a surge, so short paragraphs
of an article are never lost.

A part that holds the article is not beside it: if all text lies in such parts, the outermost count
as plain ones, and so does a form with most of the page's text.

Pages that are null, empty or without text give the empty string.  White space within a line
becomes one space, character references are decoded, lines are joined by newlines.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fieldops.llm.common import map_batches, read_table

WINDOW = 3
#: Characters that always are a surge, and the share of the page's highest sum that is one.
SURGE = 80
SURGE_SHARE = 0.25

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S)
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe"}
_ASIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
           "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong",
           "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose end tag is optional: which open ones a new one ends, and where to stop looking.
_SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
             "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select"})}
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Names in class, id or role that mark a part beside the article.
_BESIDE = re.compile(
    r"""ads?|ad-(?:banner|box|container|slot|unit)|advert\w*|sponsor\w*|promo\w*|banner|sidebar"""
    r"""|comments?|comment-list|comments-area|disqus|cookies?|cookie-(?:banner|consent|notice)|consent|notice"""
    r"""|newsletter|popup|modal|menu|main-menu|navbar|nav|navigation|breadcrumbs?|related|related-posts|share"""
    r"""|share-buttons|social|social-share|footer|site-(?:footer|header|navigation)|masthead|complementary"""
    r"""|contentinfo""", re.I)


@dataclass
class _Line:
    """``own`` is the length without links, ``beside`` the number of open parts beside the article."""

    text: str
    own: int
    article: bool
    beside: int


@dataclass
class _Open:
    """An open element; text of an ``inline`` part beside the article is left out of its line."""

    name: str
    beside: bool
    inline: bool
    line: int


def _is_beside(name: str, attributes: str, article: int) -> bool:
    if name in _ASIDE or name == "header" and not article:
        return True
    return name not in ("html", "body", "article", "main") and any(
        _BESIDE.fullmatch(word) for found in _NAMES.findall(attributes) for word in "".join(found).split())


def _lines(page: str) -> list[_Line]:
    """The lines of a page in order."""
    lines: list[_Line] = []
    parts: list[str] = []
    stack: list[_Open] = []
    forms: list[tuple[int, int]] = []
    count: Counter[str] = Counter()
    links = position = link = beside = muted = 0

    def close() -> None:
        nonlocal links
        text = " ".join("".join(parts).split())
        if text:
            lines.append(_Line(text, max(0, len(text) - links), count["article"] + count["main"] > 0, beside))
        parts.clear()
        links = 0

    def leave(size: int) -> None:
        nonlocal beside, muted
        while len(stack) > size:
            e = stack.pop()
            count[e.name] -= 1
            muted -= e.beside and e.inline
            beside -= e.beside and not e.inline
            if e.name == "form":
                forms.append((e.line, len(lines)))

    def find(names: set[str], stop: set[str]) -> int | None:
        """Where the innermost open element of ``names`` is, unless one of ``stop`` is further in."""
        if any(count[n] for n in names):
            for at in range(len(stack) - 1, -1, -1):
                if stack[at].name in names:
                    return at
                if stack[at].name in stop:
                    return None
        return None

    while True:
        tag = _MARKUP.search(page, position)
        text = page[position:tag.start() if tag else len(page)]
        if text and not muted:
            text = html.unescape(text)
            parts.append(text)
            links += len(text) if link else 0
        if tag is None:
            break
        position = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        closing = bool(tag[1])
        inline = name in _INLINE
        if name == "br":
            parts.append(" ")
        elif not inline:
            close()
        if name == "a":
            link = 0 if closing else 1
        if closing:
            if count[name]:
                leave(find({name}, set()))
            continue
        if not inline:
            # A paragraph ends where the next block starts.
            at = len(stack)
            while at and stack[at - 1].inline:
                at -= 1
            if at and stack[at - 1].name == "p":
                leave(at - 1)
            elif name in _SIBLINGS and (sibling := find(*_SIBLINGS[name])) is not None:
                leave(sibling)
            for e in stack[at:]:
                # An inline part with blocks inside is a block.
                muted -= e.beside and e.inline
                beside += e.beside and e.inline
                e.inline = False
        if name in _VOID:
            continue
        if name in _RAW:
            end = re.compile(rf"</{re.escape(name)}[^>]*>", re.I).search(page, position)
            position = end.end() if end else len(page)
            continue
        aside = _is_beside(name, tag[3], count["article"] + count["main"])
        if aside or not inline or count[name]:
            stack.append(_Open(name, aside, inline, len(lines)))
            count[name] += 1
            muted += aside and inline
            beside += aside and not inline
    close()
    leave(0)
    total = sum(x.own for x in lines)
    for start, end in forms:
        if 2 * sum(x.own for x in lines[start:end]) > total:
            for x in lines[start:end]:
                x.beside -= 1
    return lines


def main_text(page: str | None) -> str:
    """The article of one page."""
    lines = _lines(page or "")
    marked = any(x.article for x in lines)
    level = min((x.beside for x in lines if (x.article if marked else x.own)), default=0)
    if marked:
        lengths = [len(x.text) if x.article and x.beside <= level else 0 for x in lines]
    else:
        lengths = [x.own if x.beside <= level else 0 for x in lines]
    sums = [sum(lengths[i:i + WINDOW]) for i in range(len(lengths))]
    surge = 0 if marked else min(SURGE, SURGE_SHARE * max(sums, default=0))
    kept, inside, last = [], False, 0
    for i, (length, total) in enumerate(zip(lengths, sums)):
        if not inside and length > 0 and total > surge:
            inside, start = True, i
            while start > last and lengths[start - 1]:
                start -= 1
            kept += range(start, i)
        elif inside and total == 0:
            inside = False
        if inside:
            kept.append(i)
            last = i + 1
    return "\n".join(lines[i].text for i in kept if lengths[i] or not marked and lines[i].beside <= level)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page."""
    def run(batch):
        texts = [main_text(p) for p in batch.column("html").to_pylist()]
        return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts,
                "n_chars": [len(t) for t in texts]}

    return map_batches(pages.select("page_id", "url", "html"), run,
                       "page_id long, url string, text string, n_chars long")


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract(read_table(spark, root, "pages"))
