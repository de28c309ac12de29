"""A lenient HTML parser for element lookup. Spark's XPath functions accept only valid XML.

A page is tokenized at its tags, and each element is identified by the index of its start tag. Error
recovery is similar to a browser's: an unclosed ``li`` ends at its next sibling, unmatched end tags
are ignored, and all open elements are closed at the end of the input.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from functools import cached_property
from html import unescape
from html.entities import html5
from typing import NamedTuple

# These patterns behave the same in the Python and Java regex engines.
COMMENT = r"!--(?:-?>|.*?(?:--!?>|(?!.)))"
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+))*+"""
DECLARATION = r"[!?/][^>]*+>?"
HIDDEN_ELEMENT = "|".join(
    rf"{tag}(?=[\s/>]){ATTRIBUTES}.*?(?:</{tag}(?=[\s/>])[^>]*+>?|(?!.))"
    for tag in ("script", "style")
)
# The content of these elements is treated as text up to their end tag.
TEXT_ONLY_TAGS = ("title", "textarea")

# Capture groups: tag name, tag name again if text-only, attributes, text-only content.
_ELEMENT = (
    rf"(({'|'.join(TEXT_ONLY_TAGS)})(?=[\s/>])|/?[a-z][^\s/>]*+)({ATTRIBUTES})>"
    r"(?(2)(.*?)(?=</\2[\s/>]|\Z))"
)
_TAG = re.compile(
    rf"<(?:{COMMENT}|{HIDDEN_ELEMENT}|{_ELEMENT}|/?[a-z].*|{DECLARATION})",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#\w+;?|[A-Za-z0-9]+[;=]?)")
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Element categories from the HTML standard that determine where an unclosed element ends.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LIST_TAGS = frozenset("menu ol ul".split())
_BLOCK_TAGS = frozenset(
    "address article aside blockquote dd details div dl dt fieldset figure footer form header li "
    "main nav p pre section table tbody td th thead tr".split()
).union(_HEADING_TAGS, _LIST_TAGS)
# The categories an open element is tracked under, in addition to its tag name.
_TAG_CATEGORIES = {
    **{tag: (tag, "#block") for tag in _BLOCK_TAGS},
    **{tag: (tag, "#block", "#heading") for tag in _HEADING_TAGS},
    **{tag: (tag, "#block", "#list") for tag in _LIST_TAGS},
}
# Maps a tag to the category of open element it closes and the category that bounds its scope.
_IMPLIED_END_TAGS = {
    **{tag: ("p", "#block") for tag in _BLOCK_TAGS},
    **{f"/{tag}": (tag, None) for tag in _BLOCK_TAGS},
    **{f"/{tag}": ("#heading", None) for tag in _HEADING_TAGS},
    "li": ("li", "#list"),
    "/li": ("li", "#list"),
    "a": ("a", "#block"),
}


class Selector(NamedTuple):
    """Selects elements by tag name and CSS class.

    A single class matches any element that has it. Multiple space-separated classes must match the
    element's classes exactly and in order. With no class, every element with that tag matches.
    """

    tag: str
    classes: str = ""


class Page:
    """A parsed HTML page."""

    def __init__(self, html: str | None):
        tokens = _TAG.split(html or "")
        self.tags = [tag.lower() if tag else "" for tag in tokens[1::5]]
        self._attributes = tokens[3::5]
        self._texts = [inner or tail for inner, tail in zip(tokens[4::5], tokens[5::5])]
        self._matches: dict[Selector, list[int]] = {}

    def find_all(self, selector: Selector, ancestor: int | None = None) -> list[int]:
        """Return all matching elements, optionally restricted to descendants of ``ancestor``."""
        matches = self._matches.get(selector)
        if matches is None:
            matches = self._matches[selector] = self._select(selector)
        if ancestor is None:
            return matches
        return matches[
            bisect_right(matches, ancestor) : bisect_left(matches, self._ends[ancestor])
        ]

    def find(self, selector: Selector, ancestor: int | None = None) -> int | None:
        """Return the first match from ``find_all``, or ``None`` if there is none."""
        matches = self.find_all(selector, ancestor)
        return matches[0] if matches else None

    def attribute(self, element: int, name: str) -> str:
        """Return an attribute's decoded value, or ``''`` if it is missing."""
        return _get_attribute(self._attributes[element], name)

    def fragments(self, element: int | None) -> list[str] | None:
        """Return an element's decoded text nodes, excluding comments, scripts and styles."""
        if element is None:
            return None
        text_nodes = self._texts[element : self._ends[element]]
        return [
            _decode_entities(text) if "&" in text else text
            for text in text_nodes
            if text
        ]

    def _select(self, selector: Selector) -> list[int]:
        name = selector.tag.lower()
        target_classes = selector.classes.split()
        elements = [element for element, tag in enumerate(self.tags) if tag == name]
        if not target_classes:
            return elements
        matching_attrs = set()
        for raw_attrs in {self._attributes[element] for element in elements}:
            classes = _get_attribute(raw_attrs, "class").split()
            if classes == target_classes or (
                len(target_classes) == 1 and target_classes[0] in classes
            ):
                matching_attrs.add(raw_attrs)
        return [
            element
            for element in elements
            if self._attributes[element] in matching_attrs
        ]

    @cached_property
    def _ends(self) -> list[int]:
        """For each start tag, the index of the tag that closes its element."""
        ends = [len(self.tags)] * len(self.tags)
        # Keep a stack of all open elements, plus one per category to avoid linear searches.
        stack, by_category = [], defaultdict(list)

        def close_elements(outermost: int, position: int) -> None:
            while stack and stack[-1] >= outermost:
                tag = self.tags[stack[-1]]
                ends[stack.pop()] = position
                for category in _TAG_CATEGORIES.get(tag) or (tag,):
                    by_category[category].pop()

        for position, tag in enumerate(self.tags):
            if not tag or tag in _VOID_TAGS:
                ends[position] = position
                continue
            if tag[0] == "/" or tag in _IMPLIED_END_TAGS:
                category, scope = _IMPLIED_END_TAGS.get(tag) or (tag[1:], "#block")
                targets = by_category[category]
                boundaries = by_category[scope]
                if targets and not (boundaries and boundaries[-1] > targets[-1]):
                    close_elements(targets[-1], position)
            if tag[0] != "/":
                if (
                    tag in _HEADING_TAGS
                    and stack
                    and self.tags[stack[-1]] in _HEADING_TAGS
                ):
                    close_elements(stack[-1], position)
                stack.append(position)
                for category in _TAG_CATEGORIES.get(tag) or (tag,):
                    by_category[category].append(position)
        return ends


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal references to eight significant digits.

    Eight digits already exceed the Unicode range, and Python rejects integers with thousands.
    """
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))


def _get_attribute(raw_attrs: str, name: str) -> str:
    for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(raw_attrs):
        if key.lower() == name:
            value = double_quoted or single_quoted or unquoted
            return (
                _ENTITY.sub(_decode_attribute_entity, value) if "&" in value else value
            )
    return ""


def _decode_attribute_entity(match: re.Match) -> str:
    """Decode an entity in an attribute, where ``?a=1&region=x`` must not become ``?a=1®ion=x``."""
    return (
        _decode_entities(match[0])
        if match[1][0] == "#"
        else html5.get(match[1], match[0])
    )
