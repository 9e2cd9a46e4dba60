"""Parse an HTML page into a tree of block elements whose leaves are blocks of visible text.

Parsing never fails and takes linear time. Missing end tags are implied, unmatched ones are ignored,
and inline elements create no node, so a link or a line break does not split its paragraph.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Content hints inferred from an element's markup. FURNITURE marks boilerplate around an article.
NO_HINT, LIKELY_MAIN, MAIN, ARTICLE, FURNITURE = range(5)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Groups of HTML element names.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_PAGE_TAGS = frozenset("body head html".split())
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

# Keywords in classes, ids and roles that indicate boilerplate or main content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adslot advert adverts advertisement advertising alert banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright "
    "dialog discussion foot footer gdpr header login masthead menu menubar modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond search share sharing side sidebar sidenav signup social sponsor sponsored subnav "
    "subscribe toolbar topbar topnav widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article articlebody entry post story".split())
_MAIN_CONTENT_KEYWORDS = _ARTICLE_KEYWORDS | {"content", "main"}

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Skip names such as "has-sidebar" or "comments-open", which describe the page, not the element.
_NAME_TOKEN_PATTERN = re.compile(
    r"\b(?:has|no|with|tag|category)[-_]\S*"
    r"|\b[a-z]++[-_](?:closed|disabled|enabled|free|open)\b"
    r"|([a-z]+)"
)
_CAMEL_CASE_PATTERN = re.compile(r"(?<=[a-z])(?=[A-Z])")
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{20,}")


@dataclass(slots=True)
class Node:
    """An element or, if ``text`` is non-empty, a text block that inherits its parent's ``tag``."""

    parent: int
    tag: str
    hint: int = NO_HINT
    text: str = ""
    link_chars: int = 0
    furniture_chars: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, with the root first and parents before children."""
    builder = _TreeBuilder()
    for text, is_end_tag, tag, attributes in _iter_tags(
        _OVERSIZED_CHAR_REF_PATTERN.sub("&#0", html)
    ):
        if text:
            builder.add_text(text)
        if is_end_tag:
            builder.end(tag)
        elif tag and tag not in _PAGE_TAGS:
            builder.start(tag, attributes)
    builder.end_block()
    return builder.nodes


def _iter_tags(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` for each tag.

    Comments and the end of the input are yielded with an empty tag name.
    """
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        slash, name, attributes = match.groups("")
        tag = name.lower()
        yield html[position : match.start()], bool(slash), tag, attributes
        position = match.end()
        if tag in _RAW_TEXT_TAGS and not slash and not _is_self_closing(attributes):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    yield html[position:], False, "", ""


def _is_self_closing(attribute_text: str) -> bool:
    """Check for a trailing slash that is not part of an unquoted value such as ``href=/a/``."""
    if not attribute_text.endswith("/"):
        return False
    last_token = attribute_text.rsplit(maxsplit=1)[-1]
    return "=" not in last_token or last_token[-2] in "\"'"


class _OpenElement(NamedTuple):
    """An open element, the index of the node that owns its text, and the flags that text inherits."""

    tag: str
    node: int
    is_hidden: bool = False
    is_link: bool = False
    is_furniture: bool = False
    in_article: bool = False


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(-1, "body")]
        self._open = [_OpenElement("", 0)]
        self._open_tags = Counter()
        self._pending: list[tuple[str, _OpenElement]] = []

    def add_text(self, text: str) -> None:
        if not self._open[-1].is_hidden:
            self._pending.append((unescape(text), self._open[-1]))

    def start(self, tag: str, attribute_text: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            while (current_tag := self.nodes[self._open[-1].node].tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.end(current_tag)
            self.end_block()
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or _is_self_closing(attribute_text):
            return
        parent = self._open[-1]
        attributes = {
            name.lower(): value
            for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        hint = _get_content_hint(tag, attributes, parent.in_article)
        if is_block:
            self.nodes.append(Node(parent.node, tag, hint))
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        self._open_tags[tag] += 1
        self._open.append(
            _OpenElement(
                tag,
                len(self.nodes) - 1 if is_block else parent.node,
                parent.is_hidden or is_hidden or tag in _SKIPPED_TAGS,
                parent.is_link or (tag == "a" and "href" in attributes),
                not is_block and (parent.is_furniture or hint == FURNITURE),
                parent.in_article or hint in (ARTICLE, MAIN),
            )
        )

    def end(self, tag: str) -> None:
        # Browsers treat an unmatched </br> or </p> as a complete element.
        if tag in ("br", "p") and not self._open_tags[tag]:
            self.start(tag, "")
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def end_block(self) -> None:
        fragments, self._pending = self._pending, []
        if fragments and (
            text := " ".join("".join(fragment for fragment, _ in fragments).split())
        ):
            parent = self._open[-1].node
            block = Node(parent, self.nodes[parent].tag, text=text)
            for fragment, element in fragments:
                block.link_chars += element.is_link and len(fragment.strip())
                block.furniture_chars += element.is_furniture and len(fragment.strip())
            self.nodes.append(block)


def _get_content_hint(tag: str, attributes: dict[str, str], in_article: bool) -> int:
    if tag == "main" or "main" in attributes.get("role", "").lower():
        return MAIN
    attribute_values = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    tokens = set(
        _NAME_TOKEN_PATTERN.findall(
            _CAMEL_CASE_PATTERN.sub("-", attribute_values).lower()
        )
    )
    boilerplate_matches = tokens & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS
    # An article's own header contains its title, so it is not boilerplate.
    if boilerplate_matches and not (
        boilerplate_matches == {"header"} and (in_article or tokens & _ARTICLE_KEYWORDS)
    ):
        return FURNITURE
    if tag == "article":
        return ARTICLE
    return LIKELY_MAIN if tokens & _MAIN_CONTENT_KEYWORDS else NO_HINT
