"""Main-text extraction from HTML by DOM tree scoring.

A page is parsed into a tree and a list of text blocks. Each block is scored by its length and comma count,
and the score propagates to its ancestors with decaying weights. A container's score is then discounted by
its link density. The highest-scoring container and its qualifying siblings form the main content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import null_to_empty


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


_HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _HEADING_TAGS | _parse_name_set(
    "p pre li dt dd address caption figcaption summary"
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _parse_name_set(
    """article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup hr
    main menu nav ol section table tbody td tfoot th thead tr ul"""
)
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_INVISIBLE_TAGS = _parse_name_set(
    "audio button canvas iframe noscript object script select style svg template textarea title video"
)
# Maps each element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": _parse_name_set("li"),
    "tr": _parse_name_set("tr"),
    **dict.fromkeys(("dt", "dd"), _parse_name_set("dt dd")),
    **dict.fromkeys(("td", "th"), _parse_name_set("td th tr")),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS | {"p"}),
}

# Tags, roles and class/id keywords that identify boilerplate and main content.
_BOILERPLATE_TAGS = _parse_name_set("aside dialog footer form header menu nav")
_BOILERPLATE_KEYWORDS = _parse_name_set(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion disqus footer gdpr header masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply respond
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget"""
)
_HEADER_KEYWORDS = _parse_name_set("banner header masthead")
_CONTENT_KEYWORDS = _parse_name_set("article content entry main post story")

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Qualifiers such as "has-sidebar" or "tag-social" do not describe the element's own role.
_QUALIFIER_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 1.5
_MIN_SIBLING_RATIO = 0.2
_MAX_LINK_DENSITY = 0.5


@dataclass(eq=False)
class _Node:
    tag: str
    parent: _Node | None
    words: frozenset[str] = frozenset()
    block: _Node | None = None
    article: _Node | None = None
    hidden: bool = False
    in_link: bool = False
    furniture: bool = False
    holds_title: bool = False
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        has_content_keyword = (
            self.tag in _CONTENT_KEYWORDS or self.words & _CONTENT_KEYWORDS
        )
        return (
            self.points
            * (1 - self.link_density)
            * (_CONTENT_BONUS if has_content_keyword else 1)
        )

    def lineage(self) -> Iterator[_Node]:
        node = self
        while node:
            yield node
            node = node.parent


class _PageParser(HTMLParser):
    """Parses HTML into ``nodes`` (parents first) and ``blocks`` of (paragraph node, text, link character count)."""

    def __init__(self) -> None:
        super().__init__()
        self._current = _Node("", None)
        self._current.block = self._current
        self.nodes, self.blocks = [self._current], []
        self._open = Counter()
        self._pending = []
        self._linked = 0
        self._line_is_empty = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not (
            self._current.hidden and not self._current.block.hidden
        ):
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.block.tag, ()):
                self.handle_endtag(self._current.block.tag)
        if tag == "br" and not self._current.hidden:
            self._break_line()
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        parent = self._current
        names = _QUALIFIER_PATTERN.sub(
            "",
            " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            ),
        )
        node = _Node(
            tag,
            parent,
            frozenset(word.lower() for word in _NAME_TOKEN_PATTERN.findall(names)),
        )
        node.block = node if tag in _BLOCK_TAGS else parent.block
        node.article = parent.article or (node if tag == "article" else None)
        node.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        hidden_by_style = "style" in attributes and _HIDDEN_STYLE_PATTERN.search(
            attributes["style"]
        )
        node.hidden = bool(
            parent.hidden
            or tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or hidden_by_style
        )
        self.nodes.append(node)
        self._current = node
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            node = self._current
            if node.tag in _BLOCK_TAGS and not node.hidden:
                self._end_block()
            self._current = node.parent
            self._open[node.tag] -= 1
            if node.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._current.hidden:
            self._pending.append(data)
            self._line_is_empty &= data.isspace()
            self._linked += len(data.strip()) if self._current.in_link else 0

    def _break_line(self) -> None:
        """Treat a line break as whitespace. Outside paragraphs, an empty line also ends the current block."""
        if self._line_is_empty and self._current.block.tag not in _PARAGRAPH_TAGS:
            self._end_block()
        self._pending.append(" ")
        self._line_is_empty = True

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        # Unparsed input starting at a "<" is a tag or comment truncated by the end of the page.
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            super().close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            node = self._current.block
            if node.tag not in _PARAGRAPH_TAGS:
                node = _Node("p", node)
                self.nodes.append(node)
            self.blocks.append((node, text, min(self._linked, len(text))))
        self._pending, self._linked = [], 0


def main_text(html: str) -> str:
    """Return a page's main content blocks in document order, whitespace-normalized and joined by blank lines."""
    parser = _PageParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    _accumulate_node_stats(parser.nodes, parser.blocks)
    _mark_boilerplate(parser.nodes)
    blocks = [block for block in parser.blocks if not block[0].furniture]
    _accumulate_node_stats(parser.nodes, blocks)
    for node, text, _ in blocks:
        block_score = (
            min(len(text) / 25, 1) + len(text) / 100 + sum(map(text.count, ",，、،"))
        )
        for weight, ancestor in zip(_ANCESTOR_WEIGHTS, node.parent.lineage()):
            ancestor.points += weight * block_score

    best_node = max(parser.nodes, key=lambda node: node.points and node.score)
    if not best_node.score:
        return ""
    content_nodes = _select_content_nodes(best_node, parser.nodes)
    for node in parser.nodes:
        is_link_list = (
            node.tag not in _PARAGRAPH_TAGS
            and node.link_density > _MAX_LINK_DENSITY
            and not node.holds_title
        )
        if node.parent in content_nodes and not is_link_list:
            content_nodes.add(node)
    return "\n\n".join(text for node, text, _ in blocks if node in content_nodes)


def _accumulate_node_stats(
    nodes: list[_Node], blocks: list[tuple[_Node, str, int]]
) -> None:
    """Recompute each node's character counts and title flag by aggregating over its subtree."""
    for node in nodes:
        node.chars, node.link_chars, node.holds_title = 0, 0, node.tag in ("h1", "main")
    for node, text, link_chars in blocks:
        node.chars += len(text)
        node.link_chars += link_chars
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.holds_title |= node.holds_title


def _mark_boilerplate(nodes: list[_Node]) -> None:
    """Flag nodes with a boilerplate tag or keyword, along with their descendants.

    A node containing the title is exempt if it wraps most of the prose or is an article's own header.
    """
    candidates = {
        node
        for node in nodes
        if node.tag in _BOILERPLATE_TAGS or node.words & _BOILERPLATE_KEYWORDS
    }
    candidates -= {node for node in candidates if node.tag in ("html", "body")}
    # Count non-link paragraph characters under each node, excluding definite boilerplate.
    prose_chars = Counter()
    for node in reversed(nodes[1:]):
        if node.tag in _PARAGRAPH_TAGS and not prose_chars[node]:
            prose_chars[node] = node.chars - node.link_chars
        if node.holds_title or node not in candidates:
            prose_chars[node.parent] += prose_chars[node]
    for node in nodes[1:]:
        node.furniture = node.parent.furniture
        if node in candidates and not node.furniture:
            wraps_page = 2 * prose_chars[node] > prose_chars[
                nodes[0]
            ] and _HEADER_KEYWORDS.isdisjoint({node.tag, *node.words})
            node.furniture = not (node.holds_title and (wraps_page or node.article))


def _select_content_nodes(best_node: _Node, nodes: list[_Node]) -> set[_Node]:
    """Return the article element enclosing ``best_node``, or else ``best_node`` and its qualifying siblings."""
    if best_node.article:
        return {best_node.article}
    best_score = best_node.score
    while best_node.parent and best_node.parent.chars == best_node.chars:
        best_node = best_node.parent

    def is_content(node: _Node) -> bool:
        if node is best_node or node.score >= _MIN_SIBLING_RATIO * best_score:
            return True
        has_same_markup = (
            node.tag == best_node.tag
            and node.words == best_node.words
            and (node.words or node.tag == "section")
        )
        is_prose = node.tag in _HEADING_TAGS or (
            node.tag in _PARAGRAPH_TAGS
            and (node.chars > 80 or best_node.parent.tag != "body")
        )
        return (
            bool(has_same_markup or is_prose)
            and node.link_density < _MAX_LINK_DENSITY / 2
        )

    return {
        node for node in nodes if node.parent is best_node.parent and is_content(node)
    }


def extract_main_text(pages: DataFrame, html: Column | str = "html") -> DataFrame:
    """Add each page's ``main_text`` as the ``text`` column, replacing any existing column of that name.

    The text is empty for null or empty pages and for pages without main content. Malformed HTML is parsed
    on a best-effort basis, with no limit on length or nesting depth. Score ties go to the first container.
    Rows are processed independently, so duplicate rows, other columns and empty DataFrames pass through.
    """

    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in html_batch], pa.string())

    return pages.withColumn("text", F.arrow_udf(extract, "string")(null_to_empty(html)))
