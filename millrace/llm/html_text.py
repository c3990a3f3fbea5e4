"""Main text of web pages by minimum-cut labelling.

A page's text blocks are scored by a small linear classifier. Blocks of one DOM
parent with the same markings form a node. A node's score is its capacity to the
content or the boilerplate terminal; nodes that follow each other, and nodes of
the same parent, are tied by edges that weaken with their distance in the DOM.
No edge leads into or out of elements that look like boilerplate: such an element
says nothing about the text beside it.
The minimum cut gives the labelling that disagrees least with both.

Elements that look like boilerplate mark all they hold, but for those around the
page's main text, such as a wrapper named after its sidebar or a form around the
whole page.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What a tag holds besides its name; quotes only count where a value begins.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+"
_TOKEN = re.compile(
    r"<!--(?:>|->|.*?(?:--!?>|\Z))|<(script|style|noscript|template|title|textarea|svg|select|iframe|object)\b" + _ATTRIBUTES + r">.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)(" + _ATTRIBUTES + r")(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|([^<]+|<)",
    re.S | re.I,
)
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Start tags that end an open element of the same kind.
_SELF_ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol pre section table ul".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = set("nav header footer aside form dialog menu button".split())
_NAMES = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|sidebar|footer|header|masthead|breadcrumbs?|comments?|replies|disqus|cookies?|consent|gdpr"
    r"|notice|alert|popup|modal|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|widget|pagination|pager|copyright|legal|toolbar|skip)(?![a-z])",
    re.I,
)
#: Words that say where an element is or what it is made of, not what it is about.
_LAYOUT = re.compile(
    r"(?:top|bottom|left|right|main|site|page|post|article|box|bar|area|block|section|list|links?|buttons?|icons?|items?|posts|wrap(?:per)?|container|inner|outer|slot|unit|form|text|title|\d+)\Z",
    re.I,
)
#: Sections of readers' comments, which can hold more text than the article.
_COMMENTS = re.compile(r"(?<![\w-])(comments?|replies|disqus)(?![a-z])", re.I)
_ATTRIBUTE = re.compile(r"(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"(?<![\w-])hidden(?![\w-])|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

#: The classifier: what a block's features add to its score; above 0 speaks for content.
IN_ARTICLE, IN_BOILERPLATE, LINKED_SHARE, PER_WORD, MOST_FOR_WORDS, SENTENCE, HEADING, BIAS = 6.0, -12.0, -5.0, 0.12, 4.0, 1.0, 1.5, -1.5
#: Links weigh less in an article, which may list its sources.
LINKED_IN_ARTICLE = -4.0
#: Strength of the ties between neighbours at DOM distance 0.
TIE = 1.5
#: A wrapper without an article holds the main text if it has this many times the text outside marked elements.
MOST_OF_PAGE = 3


def _looks_like_boilerplate(names: str, inside_article: bool) -> bool:
    """Whether classes or ids name boilerplate; inside an article only if one does so with all its words, unlike `social-history`."""
    if not _NAMES.search(names):
        return False
    if not inside_article:
        return True
    for name in re.split(r"[\s\"']+", names):
        words = [w for w in re.split(r"[^a-zA-Z0-9]+|(?<=[a-z])(?=[A-Z])", name) if w]
        named = [bool(_NAMES.fullmatch(w)) for w in words]
        if any(named) and all(n or _LAYOUT.match(w) for n, w in zip(named, words, strict=True)):
            return True
    return False


@dataclass(frozen=True)
class _Mark:
    """An element that looks like boilerplate; `wrapper` if it could as well be around the main text, by its tag."""

    number: int
    wrapper: bool
    comments: bool


@dataclass
class _Element:
    tag: str
    number: int
    articles: tuple[int, ...]
    marks: tuple[_Mark, ...]
    hidden: bool


@dataclass
class Block:
    """A block's text, the elements around it, those that are articles or look like boilerplate, and the share of its characters in links."""

    text: str
    path: tuple[int, ...]
    articles: tuple[int, ...]
    marks: tuple[_Mark, ...] = field(repr=False)
    linked: float
    heading: bool = False

    @property
    def article(self) -> bool:
        return bool(self.articles)

    @property
    def boilerplate(self) -> bool:
        return bool(self.marks)

    @property
    def plain(self) -> float:
        """Its characters outside links."""
        return len(self.text) * (1 - self.linked)

    @property
    def score(self) -> float:
        words = self.text.count(" ") + 1
        return (
            BIAS + IN_ARTICLE * self.article + IN_BOILERPLATE * self.boilerplate
            + (LINKED_IN_ARTICLE if self.article else LINKED_SHARE) * self.linked + HEADING * self.heading
            + min(MOST_FOR_WORDS, PER_WORD * words) + SENTENCE * self.text.endswith((".", "!", "?", "…", ":", "。", "\"", "”"))
        )


def text_blocks(page: str) -> Iterator[Block]:
    """The visible text blocks of a page in order, character references decoded and white space joined."""
    root = _Element("", 0, (), (), False)
    stack, number, parts, linked, link = [root], 0, [], 0, False

    def finish() -> Iterator[Block]:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text and not stack[-1].hidden:
            yield Block(text, tuple(e.number for e in stack), stack[-1].articles, stack[-1].marks, min(1.0, linked / len(text)), stack[-1].tag in _HEADINGS)
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        raw, closing, tag, attributes, text = token.groups()
        if text:
            decoded = html.unescape(text)
            parts.append(decoded)
            linked += len(decoded.strip()) if link else 0
        elif tag and (tag := tag.lower()) in _INLINE:
            if tag == "a":
                link = not closing
            elif tag == "br":
                parts.append(" ")
        elif tag:
            yield from finish()
            if closing:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
                if depth:
                    del stack[depth:]
                continue
            ends = _SELF_ENDING.get(tag, {"p"} if tag in _ENDS_PARAGRAPH else ())
            if stack[-1].tag in ends:
                stack.pop()
            if tag in _EMPTY:
                continue
            number += 1
            above = stack[-1]
            names = " ".join(_ATTRIBUTE.findall(attributes))
            articles = (*above.articles, number) if tag in ("article", "main") or "articleBody" in attributes else above.articles
            # An article's own header holds its title.
            outside = tag in _BOILERPLATE_TAGS and not (tag == "header" and above.articles)
            marked = tag not in ("html", "body", "article", "main") and _looks_like_boilerplate(names, bool(above.articles))
            mark = (_Mark(number, not outside or tag == "form", marked and bool(_COMMENTS.search(names.replace('"', " ").replace("'", " ")))),) if outside or marked else ()
            stack.append(_Element(tag, number, articles, above.marks + mark, above.hidden or bool(_HIDDEN.search(attributes))))
    yield from finish()


def lift_marks_around_main_text(blocks: list[Block]) -> None:
    """Takes the marks of elements around the page's main text off its blocks; those set inside it and on comments stay.

    The main text is the article with the most text, if that is more than all
    unmarked text outside it. Without one, it is in the wrappers that hold most
    of the page.
    """
    if not any(b.marks for b in blocks):
        return
    held: dict[int, float] = {}
    around: dict[int, tuple[_Mark, ...]] = {}
    for b in blocks:
        for number in b.articles:
            outer = around.setdefault(number, tuple(m for m in b.marks if m.number <= number))
            if len(outer) == len(b.marks) and not any(m.comments for m in outer):
                held[number] = held.get(number, 0.0) + b.plain
    lifted: set[_Mark] = set()
    main = max(held, key=lambda number: held[number], default=None)
    if main is not None and held[main] > sum(b.plain for b in blocks if not b.marks and main not in b.articles):
        lifted.update(around[main])
    else:
        lifted = _wrappers_of_main_text(blocks)
    for b in blocks if lifted else ():
        b.marks = tuple(m for m in b.marks if m not in lifted)


def _wrappers_of_main_text(blocks: list[Block]) -> set[_Mark]:
    """The marked elements, from the outermost on, that hold most of a page's text."""
    lifted: set[_Mark] = set()
    # Blocks wait at their outermost mark; when it is lifted, they move to the next or outside.
    waiting: dict[_Mark, list[tuple[float, list[_Mark]]]] = {}
    outside = 0.0
    for b in blocks:
        if b.marks:
            waiting.setdefault(b.marks[0], []).append((b.plain, list(b.marks)))
        else:
            outside += b.plain
    for mark in sorted({m for b in blocks for m in b.marks if m.wrapper and not m.comments}, key=lambda m: m.number):
        held_here = waiting.get(mark, [])
        if sum(plain for plain, left in held_here if all(m.wrapper and not m.comments for m in left)) > MOST_OF_PAGE * outside:
            lifted.add(mark)
            for plain, (_, *left) in held_here:
                if left:
                    waiting.setdefault(left[0], []).append((plain, left))
                else:
                    outside += plain
    return lifted


def main_text(page: str | None) -> str:
    """The content blocks of a page, by one line feed each; empty for a page without any."""
    blocks = list(text_blocks(page or ""))
    lift_marks_around_main_text(blocks)
    nodes: list[list[Block]] = []
    for block in blocks:
        last = nodes[-1][-1] if nodes else None
        if last and last.path[:-1] == block.path[:-1] and (last.article, last.boilerplate) == (block.article, block.boilerplate):
            nodes[-1].append(block)
        else:
            nodes.append([block])
    scores = [sum(b.score for b in node) for node in nodes]
    ties, latest = [], {}
    for i, node in enumerate(nodes):
        kind = (node[0].path[:-1], node[0].boilerplate)
        for j in {i - 1, latest.get(kind, i - 1)} - {-1}:
            if nodes[j][0].boilerplate != node[0].boilerplate:
                continue
            a, b = nodes[j][0].path, node[0].path
            same = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
            ties.append((j, i, TIE / (1 + len(a) + len(b) - 2 * same)))
        latest[kind] = i
    content = minimum_cut(scores, ties)
    return "\n".join(b.text for node, keep in zip(nodes, content, strict=True) if keep for b in node)


def minimum_cut(scores: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source, to which positive scores bind them; negative ones bind to the sink.

    Each node with a positive score sends flow to the nearest ones that still have
    room for it. What a node with flow left can reach, but not leave, is on the
    source's side for good. So the search stays near each node, however long the
    page. Without any tie worth its price, a node follows the sign of its score.
    """
    gives, takes = [max(0.0, s) for s in scores], [max(0.0, -s) for s in scores]
    room: list[dict[int, float]] = [{} for _ in scores]
    for a, b, weight in ties:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    kept = [False] * len(scores)
    for start in range(len(scores)):
        while gives[start] > 1e-9 and not kept[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                a = queue.popleft()
                if takes[a] > 1e-9:
                    end = a
                    break
                for b, left in room[a].items():
                    if left > 1e-9 and b not in came and not kept[b]:
                        came[b] = a
                        queue.append(b)
            if end is None:
                for a in came:
                    kept[a] = True
                break
            path, b = [], end
            while b != start:
                path.append((came[b], b))
                b = came[b]
            flow = min([gives[start], takes[end], *(room[a][b] for a, b in path)])
            gives[start] -= flow
            takes[end] -= flow
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
    return kept


def page_text(page: Column | str) -> Column:
    """The main text of each page; null pages are empty, and so is the text of a page without content."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py()) for x in pages], pa.string())

    return extract(page)
