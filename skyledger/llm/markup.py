"""Lenient parsing of possibly malformed HTML into text lines, classified by their enclosing elements."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Line classification based on markup alone. FURNITURE marks boilerplate.
FURNITURE, UNDECIDED, ARTICLE = range(3)

# Tag names, grouped by their role in HTML.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp small "
    "source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav object select svg template".split()
)
# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice pager pagination popup "
    "promo related share sidebar social sponsor sponsored subscribe".split()
)
MAX_LINK_DENSITY = 0.7

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?"""
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?|\Z", re.I) for name in RAW_TEXT_TAGS
}


class Line(NamedTuple):
    text: str
    zone: int


class _Element(NamedTuple):
    name: str = ""
    is_furniture: bool = False
    # 0 outside any landmark, 1 inside <main>, 2 inside <article>.
    landmark: int = 0
    is_prose: bool = False


def text_lines(markup: str) -> list[Line]:
    """Return each block's visible text in document order, with HTML entities decoded and whitespace collapsed.

    A line is ``ARTICLE`` if it is prose, such as a paragraph or heading, within the page's <article>, or its <main> if
    it has none. It is boilerplate (``FURNITURE``) if it is outside that landmark, is inside a menu, footer, advert,
    form or comment, or has a high link density. Other lines are ``UNDECIDED``.
    """
    blocks = list(_iter_text_blocks(markup))
    landmark = max(
        (element.landmark for _, element, _ in blocks if not element.is_furniture),
        default=0,
    )

    def classify_block(element: _Element, link_density: float) -> int:
        if element.is_furniture or element.landmark < landmark:
            return FURNITURE
        if landmark and element.is_prose:
            return ARTICLE
        return (
            FURNITURE
            if link_density > MAX_LINK_DENSITY and element.name != "h1"
            else UNDECIDED
        )

    return [
        Line(text, classify_block(element, link_density))
        for text, element, link_density in blocks
    ]


def _tokenize_html(markup: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(preceding_text, name, is_end_tag, attributes)`` for each tag. Comments have an empty name."""
    position = 0
    while tag := _MARKUP_PATTERN.search(markup, position):
        name = (tag[2] or "").lower()
        is_end_tag = bool(tag[1])
        text = markup[position : tag.start()]
        position = tag.end()
        if name in RAW_TEXT_TAGS:
            if not is_end_tag and not tag[3].endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[name].search(markup, position).end()
            name = ""
        yield text, name, is_end_tag, tag[3]
    yield markup[position:], "html", True, ""


def _iter_text_blocks(markup: str) -> Iterator[tuple[str, _Element, float]]:
    """Yield the text between block-level tags, with its enclosing element and link density."""
    stack, open_tag_counts = [_Element()], Counter()
    fragments, link_chars, in_link = [], 0, False
    for text, name, is_end_tag, attributes in _tokenize_html(markup):
        if text:
            fragments.append(html.unescape(text))
            link_chars += in_link * len(fragments[-1].strip())
        if name == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        if not name or name in INLINE_TAGS:
            continue
        if line := " ".join("".join(fragments).split()):
            yield line, stack[-1], link_chars / len(line)
        fragments, link_chars = [], 0
        if is_end_tag:
            in_link = False
            while open_tag_counts[name]:
                closed_tag = stack.pop().name
                open_tag_counts[closed_tag] -= 1
                if closed_tag == name:
                    break
        elif name not in VOID_TAGS and not attributes.endswith("/"):
            if (
                stack[-1].name == "p"
                or stack[-1].name == name
                and name in ("li", "dd", "dt", "td", "th", "option")
            ):
                open_tag_counts[stack.pop().name] -= 1
            stack.append(_make_child_element(stack[-1], name, attributes))
            open_tag_counts[name] += 1


def _make_child_element(parent: _Element, name: str, attributes: str) -> _Element:
    values = {
        key.lower(): value.strip("\"'").lower()
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    landmark = {"main": 1, "article": 2}.get(values.get("role", name), 0)
    # Ignore page-level classes such as "has-sidebar", which describe the layout rather than the element itself.
    labels = (
        " ".join(values.get(key, "") for key in ("class", "id", "role"))
        if name not in ("html", "body")
        else ""
    )
    element_labels = " ".join(
        label
        for label in labels.split()
        if not label.startswith(("has-", "no-", "with-"))
    )
    is_boilerplate = (
        parent.is_furniture
        or name in BOILERPLATE_TAGS
        or (name == "header" and not parent.landmark)
        or "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "")
        or not BOILERPLATE_KEYWORDS.isdisjoint(re.findall("[a-z]+", element_labels))
    )
    is_prose = parent.is_prose or name in PROSE_TAGS
    return _Element(
        name,
        is_boilerplate and name != "main",
        max(parent.landmark, landmark),
        is_prose,
    )
