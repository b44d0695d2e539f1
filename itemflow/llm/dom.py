"""Parse HTML into a tree of block elements with runs of visible text as leaves."""

import re
from collections import defaultdict
from enum import IntEnum, IntFlag
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple


class NodeKind(IntEnum):
    (
        TEXT,
        PAGE,
        BOX,
        ARTICLE,
        PARAGRAPH,
        HEADLINE,
        HEADING,
        LIST,
        TABLE,
        HEADER,
        FURNITURE,
        FORM,
    ) = range(12)


class Hint(IntFlag):
    """Content and boilerplate signals inferred from an element's class, id or role, or from phrases in short text."""

    NONE, CONTENT, HEADER, FURNITURE, COMMENTS, STOCK_PHRASE = 0, 1, 2, 4, 8, 16


# HTML block-level tags, grouped by node kind.
_BLOCK_TAGS = {
    NodeKind.BOX: "div section center details hgroup address figure",
    NodeKind.ARTICLE: "article main",
    NodeKind.PARAGRAPH: "p pre blockquote figcaption summary",
    NodeKind.HEADLINE: "h1",
    NodeKind.HEADING: "h2 h3 h4 h5 h6",
    NodeKind.LIST: "ul ol li dl dt dd",
    NodeKind.TABLE: "table caption thead tbody tfoot tr td th",
    NodeKind.HEADER: "header",
    NodeKind.FURNITURE: "nav menu aside footer dialog",
    NodeKind.FORM: "form fieldset",
}
_KIND_OF_TAG = {tag: kind for kind, tags in _BLOCK_TAGS.items() for tag in tags.split()}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "script style title template noscript svg iframe object video audio select textarea button".split()
)
_IGNORED_TAGS = frozenset(("html", "head", "body"))
# For elements with optional end tags: start tag -> (tags it implicitly closes, containers that limit the scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}
# Keywords commonly used in class, id and role attributes.
_HINT_WORDS = {
    Hint.CONTENT: re.compile("article|content|main|post|entry|story|body|text"),
    Hint.HEADER: re.compile("head(er)?|masthead|top(bar)?"),
    Hint.FURNITURE: re.compile(
        "nav(bar|igation)?|menu|breadcrumbs?|pagination|foot(er)?|contentinfo|copyright|side(bar)?|complementary|widget"
        "|related|share|social|tags|ads?|advert.*|banner|promo|sponsor.*|cookies?|consent|notice|alert|dialog|popup"
        "|modal|overlay|gdpr|legal|disclaimer|newsletter|subscri(be|ption)|signup|login|search|toolbar|pager|aside|rail"
        "|trending|popular|recommend.*|teasers?|(top|main|sub|side)(nav|menu)|ad(box|slot|unit|sense)"
    ),
    Hint.COMMENTS: re.compile(
        "comments?(list)?|repl(y|ies)|respon(d|ses?)|discussion|feedback"
    ),
}
# Phrases typical of notices, ads, footers and comment threads.
_BOILERPLATE_PHRASES = re.compile(
    r"©|rights reserved|privacy policy|uses? cookies|our newsletter|^(advertisement|sponsored|copyright|share this)"
    r"|^(\d+ )?(comments?|repl(y|ies))$|(says|wrote):$"
)
_MAX_BOILERPLATE_CHARS = 300
_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Numeric entities this long are not valid characters and can exceed Python's digit limit for int conversion.
_OVERSIZED_ENTITY = re.compile(r"&#[0-9]{600,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Page(NamedTuple):
    """A parsed page: ``(parent, depth, kind, hint, chars, link_chars)`` nodes in document order, and each leaf's text."""

    nodes: list[tuple[int, int, int, int, int, int]]
    texts: list[str]


def parse_page(html: str) -> Page:
    """Parse HTML, tolerating malformed input: unclosed elements end with their parent; unmatched end tags are ignored."""
    builder = _TreeBuilder()
    builder.feed(_OVERSIZED_ENTITY.sub("\ufffd", html))
    builder.close()
    builder.end_run()
    return builder.page


class _OpenElement(NamedTuple):
    tag: str
    node: int
    is_unseen: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page([(0, 0, NodeKind.PAGE, Hint.NONE, 0, 0)], [])
        self._stack = [_OpenElement("", 0, False)]
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._link_chars, self._is_in_link = 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _IGNORED_TAGS:
            if tag == "hr":
                self.end_run()
            elif tag == "br":
                self._run.append(" ")
            return
        kind = _KIND_OF_TAG.get(tag)
        if kind is not None and not self._stack[-1].is_unseen:
            self._close_from(self._innermost("p"))
        if tag in _IMPLIED_END_TAGS:
            close_index, container_index = (
                max(map(self._innermost, tags)) for tags in _IMPLIED_END_TAGS[tag]
            )
            self._close_from(close_index if close_index > container_index else 0)
        hint, has_hidden_attr = (
            _parse_attributes(attrs) if attrs else (Hint.NONE, False)
        )
        _, node, is_hidden = self._stack[-1]
        is_hidden = is_hidden or has_hidden_attr or tag in _HIDDEN_TAGS
        if kind is None and Hint.FURNITURE in hint and not self._places["p"]:
            kind = NodeKind.BOX
        if kind is not None and not is_hidden:
            self.end_run()
            node = self._add_node(node, kind, hint, 0, 0)
        self._is_in_link |= tag == "a" and any(name == "href" for name, _ in attrs)
        self._places[tag].append(len(self._stack))
        self._stack.append(_OpenElement(tag, node, is_hidden))

    def handle_endtag(self, tag: str) -> None:
        stack_index = self._innermost(tag)
        self._is_in_link &= tag != "a"
        # A misnested inline end tag must not close blocks opened after its start tag.
        if tag in _KIND_OF_TAG or self._stack[stack_index].node == self._stack[-1].node:
            self._close_from(stack_index)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unseen:
            self._run.append(data)
            self._link_chars += len(data) if self._is_in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. Some versions of ``HTMLParser`` would raise an error."""
        return self.parse_bogus_comment(start)

    def end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            is_boilerplate = len(
                text
            ) <= _MAX_BOILERPLATE_CHARS and _BOILERPLATE_PHRASES.search(text.lower())
            hint = Hint.STOCK_PHRASE if is_boilerplate else Hint.NONE
            self._add_node(
                self._stack[-1].node,
                NodeKind.TEXT,
                hint,
                len(text),
                min(self._link_chars, len(text)),
            )
            self.page.texts.append(text)
        self._run, self._link_chars = [], 0

    def _add_node(
        self, parent: int, kind: NodeKind, hint: Hint, chars: int, link_chars: int
    ) -> int:
        self.page.nodes.append(
            (parent, self.page.nodes[parent][1] + 1, kind, hint, chars, link_chars)
        )
        return len(self.page.nodes) - 1

    def _innermost(self, tag: str) -> int:
        """Return the stack index of the innermost open element with this tag, or 0 if there is none."""
        stack_indices = self._places[tag]
        return stack_indices[-1] if stack_indices else 0

    def _close_from(self, stack_index: int) -> None:
        if stack_index and self._stack[stack_index - 1].node != self._stack[-1].node:
            self.end_run()
        while 0 < stack_index < len(self._stack):
            tag = self._stack.pop().tag
            self._places[tag].pop()
            self._is_in_link &= tag != "a"


def _parse_attributes(attrs: list[tuple[str, str | None]]) -> tuple[Hint, bool]:
    attr_values = " ".join(
        value
        for name, value in attrs
        if value and name in ("class", "id", "role", "itemprop")
    )
    is_hidden = any(
        name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value or "")
        for name, value in attrs
    )
    return _infer_hint(attr_values), is_hidden


@lru_cache(maxsize=4096)
def _infer_hint(attr_values: str) -> Hint:
    words = [word.lower() for word in _NAME_WORDS.findall(attr_values)]
    return Hint(
        sum(
            hint
            for hint, pattern in _HINT_WORDS.items()
            if any(map(pattern.fullmatch, words))
        )
    )
