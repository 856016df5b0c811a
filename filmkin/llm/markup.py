"""Strip HTML markup, producing one line per block of visible text along with its container.

No visible text is removed here. Likely boilerplate is only flagged, based on tags and attributes.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# HTML tags, grouped by how the parser treats them.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article center div form header main section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address blockquote body br caption dd details dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 hr li ol p pre summary table th tr ul".split()
)
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option td th tr".split())
_CONTROL_AND_MEDIA_TAGS = set(
    "audio button canvas label object select svg template video".split()
)
# Words in a class, id or role that suggest boilerplate.
_STRONG_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment "
    "commentlist comments contentinfo cookie disqus footer gdpr masthead nav navbar newsletter "
    "pagination popup promo replies sidebar signup sponsor sponsored subscribe topbar "
    "widget".split()
)
# These also occur in topic names (e.g. "side-effects"), so they only count on their own or
# combined with layout words.
_WEAK_BOILERPLATE_WORDS = set(
    "advertising alert complementary consent cookies copyright dialog foot menu modal navigation "
    "notice related reply share sharing side social toolbar".split()
)
_LAYOUT_WORDS = set(
    "area articles bar block bottom box buttons col container content icons left links list main "
    "media page panel post posts right section site stories this top wrap wrapper".split()
)
# Names with these prefixes describe an element's topic or surroundings, not its role.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)>?
    | <[!?][^>]*>?
    | (?P<text>.[^<]*)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# Semantic zones of a page, from outermost to innermost.
PAGE, MAIN, ARTICLE = range(3)
_ZONE_BY_TAG = {"main": MAIN, "article": ARTICLE}
# Strength of the evidence that a container is boilerplate.
UNMARKED, HINTED, DECLARED = range(3)


class Container:
    """An element that groups blocks. Containers with the same tag/label path share a `kind`."""

    def __init__(
        self,
        parent: Container | None = None,
        tag: str = "",
        label: str = "",
        zone: int = PAGE,
        mark: int = UNMARKED,
    ):
        self.parent = parent
        self.tag = tag
        self.label = label
        self.mark = mark
        self.depth = parent.depth + 1 if parent else 0
        self.zone = max(zone, parent.zone) if parent else zone
        self.kind = parent.kind.setdefault((tag, label), {}) if parent else {}
        self.article = parent and parent.article or (self if zone == ARTICLE else None)


class Line(NamedTuple):
    """A block of text. `length` excludes link text, but is at least 1 inside an article element."""

    text: str
    length: int
    block: str
    container: Container


class _Scope(NamedTuple):
    """An open element and the parser state that applies to the text inside it."""

    container: Container
    name: str = ""
    block: str = ""
    is_link: bool = False
    is_hidden: bool = False


def strip_markup(page: str) -> list[Line]:
    """Return the visible lines, excluding scripts, styles, hidden elements, controls and media."""
    lines = []
    for parts in _iter_text_blocks(page):
        text = " ".join("".join(part for part, _ in parts).split())
        if not text:
            continue
        scope, length = parts[0][1], len(text)
        is_article_headline = scope.block == "h1" and scope.container.article
        if (
            any(part_scope.is_link for _, part_scope in parts)
            and not is_article_headline
        ):
            non_link_text = "".join(
                part for part, part_scope in parts if not part_scope.is_link
            )
            length = min(length, len(non_link_text)) * any(
                map(str.isalnum, non_link_text)
            )
            length = max(length, bool(scope.container.article))
        lines.append(Line(text, length, scope.block, scope.container))
    return lines


def _iter_text_blocks(page: str) -> Iterator[list[tuple[str, _Scope]]]:
    """Yield each block's unescaped (text, scope) parts. Unclosed elements end with their parent."""
    stack = [_Scope(Container())]
    open_counts = Counter()
    parts = []

    def close_element(tag: str) -> None:
        while open_counts[tag]:
            closed_tag = stack.pop().name
            open_counts[closed_tag] -= 1
            if closed_tag == tag:
                return

    for token in _MARKUP_PATTERN.finditer(
        _OVERLONG_CHARREF_PATTERN.sub("\ufffd", page)
    ):
        _, is_end_tag, tag, attributes, text = token.groups()
        if text and not stack[-1].is_hidden:
            parts.append((html.unescape(text), stack[-1]))
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCK_TAGS and parts:
            yield parts
            parts = []
        if tag in _BLOCK_TAGS and tag != "br":
            close_element("p")
        if (
            is_end_tag
            or tag in _IMPLICITLY_CLOSED_TAGS
            and tag in (stack[-1].name, stack[-1].block)
        ):
            close_element(tag)
        if not (
            is_end_tag or tag in _VOID_TAGS or attributes.endswith(('"/', "'/", " /"))
        ):
            stack.append(_open_scope(stack[-1], tag, attributes))
            open_counts[tag] += 1
    yield parts


def _open_scope(parent_scope: _Scope, tag: str, attribute_text: str) -> _Scope:
    attributes = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    }
    container = parent_scope.container
    block = parent_scope.block
    if tag in _BLOCK_TAGS and tag != "body":
        block = block if (block, tag) == ("blockquote", "p") else tag
        mark = _classify_boilerplate(tag, attributes, container.zone)
        if mark or tag in _CONTAINER_TAGS:
            zone = _ZONE_BY_TAG.get(tag) or _ZONE_BY_TAG.get(
                attributes.get("role"), PAGE
            )
            label = attributes.get("class") or attributes.get("id", "")
            container = Container(container, tag, label, zone, mark)
    is_hidden = tag not in ("html", "body") and bool(
        parent_scope.is_hidden
        or tag in _CONTROL_AND_MEDIA_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    is_link = parent_scope.is_link or tag == "a" and "href" in attributes
    return _Scope(container, tag, block, is_link, is_hidden)


def _classify_boilerplate(tag: str, attributes: dict[str, str], zone: int) -> int:
    if tag in _BOILERPLATE_TAGS or tag == "header" and zone == PAGE:
        return DECLARED
    labels = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split()
    for label in labels if tag != "main" else ():
        words = (
            set()
            if label.startswith(_MODIFIER_PREFIXES)
            else set(re.findall("[a-z]+", label))
        )
        is_weak_match = (
            words & _WEAK_BOILERPLATE_WORDS
            and not words - _WEAK_BOILERPLATE_WORDS - _LAYOUT_WORDS
        )
        if (
            is_weak_match
            or words & _STRONG_BOILERPLATE_WORDS
            or zone == PAGE
            and "header" in words
        ):
            return HINTED
    return HINTED if tag == "form" else UNMARKED
