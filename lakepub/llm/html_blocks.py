"""Split an HTML page into text blocks annotated with features derived from the markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

UNMARKED = "unmarked"
ARTICLE = "article"
BOILERPLATE = "boilerplate"

BLOCK_TYPE = (
    "struct<text string, tag string, zone string, chars int, link_chars int,"
    " distance int, sibling int>"
)

# HTML tags by category: inline, void, skipped (not rendered as text), and boilerplate.
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in class names, ids and roles that classify an element. State classes such as
# "has-sidebar" only describe the page and are ignored.
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog footer header"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo related"
    " replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
_ARTICLE_WORDS = set("article entry post story".split())
_MAIN_WORDS = set("content main".split())
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:\S*-)?(?:category|has|no|tag|with)-\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_ATTRIBUTE_WORD_PATTERN = re.compile(r"(?<![0-9])(?:[A-Z]?[a-z]+|[A-Z]+)")

# Content priority (``_Scope.claim``): how strongly the markup identifies an element as the article.
_NO_CLAIM, _MAIN_AREA, _ARTICLE_NAME, _ARTICLE_TAG = range(4)


class _Scope(NamedTuple):
    """An element's content classification, derived from its own markup and its ancestors'."""

    claim: int = _NO_CLAIM
    # Sequential id of the innermost element marked as boilerplate, or 0 if there is none.
    fence: int = 0
    # Inside an article's header, the scope of that article, which the header's headings inherit.
    header_of: _Scope | None = None


class _Block(NamedTuple):
    text: str
    tag: str
    scope: _Scope
    chars: int
    link_chars: int
    distance: int
    sibling: int


class _Element(NamedTuple):
    tag: str
    scope: _Scope
    shown: bool
    in_link: bool
    # The (tag, parent id, depth) and id of the nearest block element: this one or an ancestor.
    block: tuple[str, int, int]
    number: int


def extract_blocks(html: str) -> list[tuple]:
    """Return the page's non-empty text blocks in document order, as ``BLOCK_TYPE`` tuples.

    ``distance`` is the tree distance from the previous block. ``sibling`` is the index of the
    closest preceding block with the same parent, or -1 if there is none.
    """
    parser = _BlockParser()
    # HTMLParser rejects a "<![" that starts no known marked section; browsers treat it as a comment.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    title_scopes = [block.scope for block in parser.blocks if block.tag == "h1"]
    article_scopes = _select_article_scopes(parser.blocks, title_scopes)
    lacks_title = article_scopes.isdisjoint(title_scopes)

    def classify_zone(tag: str, scope: _Scope) -> str:
        if scope in article_scopes:
            return ARTICLE
        if scope.fence:
            return BOILERPLATE
        return ARTICLE if lacks_title and tag == "h1" and scope.claim else UNMARKED

    return [
        (text, tag, classify_zone(tag, scope), *rest)
        for text, tag, scope, *rest in parser.blocks
    ]


def _select_article_scopes(
    blocks: list[_Block], title_scopes: list[_Scope]
) -> set[_Scope]:
    """Select the highest-priority scopes that hold at least as much text as lower-priority ones.

    An ``<article>`` outside boilerplate that contains an ``<h1>`` is selected regardless of length.
    """
    chars_by_scope = Counter()
    for block in blocks:
        chars_by_scope[block.scope] += block.chars
    chars_by_priority = [
        chars_by_scope[_Scope(priority)] for priority in range(_ARTICLE_TAG + 1)
    ]
    titled_articles = [scope for scope in title_scopes if scope.claim == _ARTICLE_TAG]
    if _Scope(_ARTICLE_TAG) in titled_articles:
        return {_Scope(_ARTICLE_TAG)}
    # A form or "sidebar-layout" around the page's only real article is a wrapper, not boilerplate.
    wrapped_article = max(titled_articles, key=chars_by_scope.get, default=None)
    if not chars_by_priority[_ARTICLE_TAG] and chars_by_scope[wrapped_article] > sum(
        chars_by_priority
    ):
        return {wrapped_article}
    scopes = set()
    for priority in (_ARTICLE_TAG, _ARTICLE_NAME, _MAIN_AREA):
        scopes.add(_Scope(priority))
        if sum(chars_by_priority[priority:]) >= sum(
            chars_by_priority[_MAIN_AREA:priority]
        ):
            break
    return scopes


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks = []
        self._open = [_Element("", _Scope(), True, False, ("", -1, 0), 0)]
        self._open_tags = Counter()
        self._pieces, self._link_chars, self._holder = [], 0, self._open[0]
        self._elements = 0
        self._last_depth = 0
        self._least_depth = 0
        self._last_child = {}

    def handle_starttag(self, tag, attrs):
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.end_block()
            return
        is_block = tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS
        if is_block:
            if (
                self._open[-1].block[0] == "p"
                and not self._open_tags.keys() & _SKIPPED_TAGS
            ):
                self.handle_endtag("p")
            while self._open[-1].block[0] in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._open[-1].block[0])
        parent, attributes = self._open[-1], dict(attrs)
        is_visible = (
            parent.shown
            and tag not in _SKIPPED_TAGS
            and not (attrs and _is_hidden(attributes))
        )
        block, block_id = parent.block, parent.number
        self._elements += 1
        if is_block:
            if is_visible:
                self.end_block()
            block = (tag, parent.number, parent.block[2] + 1)
            block_id = self._elements
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        words = _extract_attribute_words(attributes) if attrs else set()
        scope = _resolve_scope(tag, words, parent.scope, self._elements)
        self._open.append(_Element(tag, scope, is_visible, in_link, block, block_id))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        while tag in self._open_tags:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if not self._open_tags[closed.tag]:
                del self._open_tags[closed.tag]
            if closed.shown and closed.number != self._open[-1].number:
                self.end_block()
                self._least_depth = min(self._least_depth, self._open[-1].block[2])
            if closed.tag == tag:
                return

    def handle_data(self, data):
        element = self._open[-1]
        if not element.shown:
            return
        if not data.isspace():
            if element.scope != self._holder.scope:
                self.end_block()
            self._holder = element
            self._link_chars += element.in_link * len(data.strip())
        self._pieces.append(data)

    def end_block(self):
        text = " ".join("".join(self._pieces).split())
        if text:
            tag, parent_id, depth = self._holder.block
            distance = self._last_depth + depth - 2 * min(self._least_depth, depth)
            sibling = self._last_child.get(parent_id, -1)
            self._last_child[parent_id] = len(self.blocks)
            char_counts = len(text), self._link_chars
            self.blocks.append(
                _Block(text, tag, self._holder.scope, *char_counts, distance, sibling)
            )
            self._last_depth = self._least_depth = depth
        self._pieces, self._link_chars = [], 0


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _extract_attribute_words(attributes: dict) -> set[str]:
    names = " ".join(
        filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
    )
    return (
        set(
            map(
                str.lower,
                _ATTRIBUTE_WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", names)),
            )
        )
        if names
        else set()
    )


def _resolve_scope(
    tag: str, words: set[str], parent_scope: _Scope, element_id: int
) -> _Scope:
    """Resolve an element's scope from its tag, its attribute words and ``parent_scope``."""
    if tag in ("html", "body") or (tag in _INLINE_TAGS and tag != "span"):
        return parent_scope
    if tag in _HEADING_TAGS and parent_scope.header_of:
        return parent_scope.header_of
    if tag == "main":
        return _Scope(max(parent_scope.claim, _MAIN_AREA))
    if boilerplate_markers := (words & _BOILERPLATE_WORDS) | (
        {tag} & _BOILERPLATE_TAGS
    ):
        if boilerplate_markers == {"header"} and (
            parent_scope.claim or parent_scope.header_of
        ):
            article_scope = parent_scope.header_of or parent_scope
            return (
                article_scope
                if tag in _HEADING_TAGS
                else _Scope(fence=element_id, header_of=article_scope)
            )
        return _Scope(fence=element_id)
    priority = _get_content_priority(tag, words)
    return (
        parent_scope._replace(claim=priority)
        if priority > parent_scope.claim
        else parent_scope
    )


def _get_content_priority(tag: str, words: set[str]) -> int:
    if tag == "article":
        return _ARTICLE_TAG
    # Only containers get a priority, so a keyword on one paragraph cannot exclude its siblings.
    if tag in _HEADING_TAGS or tag in ("p", "span"):
        return _NO_CLAIM
    if words & _ARTICLE_WORDS:
        return _ARTICLE_NAME
    return _MAIN_AREA if words & _MAIN_WORDS else _NO_CLAIM
