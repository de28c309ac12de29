"""Expressions that read one kind of content out of a column of HTML. Null is an empty page.

Python only locates elements and hands back their text fragments. Joining, stripping and resolving
are left to native expressions, and the embedded state is found without Python.
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwright.functions.arrow import map_texts
from shelfwright.functions.markup import (
    ATTRIBUTES,
    COMMENT,
    DECLARATION,
    HIDDEN_ELEMENT,
    TEXT_ONLY_TAGS,
    Page,
    Selector,
)
from shelfwright.functions.text import WHITE_SPACE
from shelfwright.layout import SiteLayout

_TEXT_ELEMENT = "|".join(
    rf"{tag}(?=[\s/>]){ATTRIBUTES}.*?(?=</{tag}[\s/>]|\z)" for tag in TEXT_ONLY_TAGS
)
_ANY_TAG = rf"/?[a-z][^\s/>]*+{ATTRIBUTES}|{DECLARATION}"


def may_match_selector(html: Column, selector: Selector) -> Column:
    """A native test that every page with a matching element passes, and few others.

    Any entity in a class attribute might spell the class.
    """
    if not selector.classes.split():
        return html.rlike(f"<(?i:{re.escape(selector.tag)})")
    longest = re.escape(max(selector.classes.split(), key=len))
    return html.rlike(
        rf"""(?i:class)\s*+=\s*+(?:"[^"]*?|'[^']*?|[^\s>]*?)(?:{longest}|&)"""
    )


def has_tag(html: Column, tag: str) -> Column:
    """Whether a page has an element of that tag, found without Python."""
    start = rf"{re.escape(tag)}(?=[\s/>])"
    other = rf"<(?!{start})(?:{COMMENT}|{HIDDEN_ELEMENT}|{_TEXT_ELEMENT}|{_ANY_TAG})?"
    return html.rlike(rf"(?is)\A(?:[^<]++|{other})*+<{start}{ATTRIBUTES}>")


def extract_text_fragments(html: Column | str, selector: Selector) -> Column:
    """The text fragments of the first matching element, or null without one."""

    def read_fragments(text: str | None) -> list[str] | None:
        page = Page(text)
        return page.fragments(page.find(selector))

    return map_texts(html, read_fragments, "array<string>")


def directory(html: Column, layout: SiteLayout) -> Column:
    """A directory page's ``heading`` and ``links``; each is null if its element is absent.

    An item of a nested list comes once for every list around it. A page that cannot have links is
    not parsed, and its heading, if it has one, is empty.
    """

    def read_directory(text: str | None) -> tuple:
        page = Page(text)
        heading = page.fragments(page.find(layout.heading))
        block = page.find(layout.directory)
        if block is None:
            return heading, None
        return heading, [
            (page.fragments(link), page.attribute(link, "href"))
            for links in page.find_all(layout.directory_list, block)
            for item in page.find_all(layout.directory_item, links)
            if (link := page.find(layout.link, item)) is not None
        ]

    result = (
        "heading array<string>, links array<struct<name: array<string>, href: string>>"
    )
    if layout.heading.classes:
        return map_texts(
            F.when(may_match_selector(html, layout.heading), html),
            read_directory,
            result,
        )
    read = map_texts(
        F.when(may_match_selector(html, layout.directory), html), read_directory, result
    )
    unread = F.when(has_tag(html, layout.heading.tag), F.array())
    # Passing through a one-element array calls Python once, not once per mention.
    return F.transform(
        F.array(read),
        lambda page: page.withField("heading", F.coalesce(page["heading"], unread)),
    )[0]


def cards(html: Column, layout: SiteLayout) -> Column:
    """The product cards that hold a link, once for every container around them."""

    def read_cards(text: str | None) -> list[tuple]:
        page = Page(text)
        return [
            (
                page.fragments(page.find(layout.card_name, card)),
                page.fragments(page.find(layout.card_price, card)),
                href,
            )
            for card, href in _iter_card_links(page, layout)
        ]

    result = "array<struct<name: array<string>, price: array<string>, href: string>>"
    return map_texts(
        F.when(may_match_selector(html, layout.card), html), read_cards, result
    )


def anchors(html: Column | str) -> Column:
    """The stripped, non-empty link targets in page order, and whether each is a next-page link."""

    def read_anchors(text: str | None) -> list[tuple]:
        return list(_iter_anchors(Page(text)))

    return map_texts(
        html, read_anchors, "array<struct<href: string, is_next: boolean>>"
    )


def extract_result_links(html: Column | str, layout: SiteLayout) -> Column:
    """The distinct non-empty ``urls`` of a page's cards, and its first link to a ``next`` page."""

    def read_result_links(text: str | None) -> tuple:
        page = Page(text)
        urls = {href.strip() for _, href in _iter_card_links(page, layout)} - {""}
        return sorted(urls), next(
            (href for href, is_next in _iter_anchors(page) if is_next), None
        )

    return map_texts(html, read_result_links, "urls array<string>, next string")


def elements(
    html: Column | str, link: Selector, selectors: dict[str, Selector]
) -> Column:
    """Every element's tag, classes, text and first link, and the ``selectors`` it matches."""

    def read_elements(text: str | None) -> list[tuple]:
        page = Page(text)
        selected = {
            name: set(page.find_all(selector)) for name, selector in selectors.items()
        }
        return [
            (
                tag,
                page.attribute(element, "class").split(),
                page.fragments(element),
                next(
                    (page.attribute(a, "href") for a in page.find_all(link, element)),
                    None,
                ),
                [name for name in selected if element in selected[name]],
            )
            for element, tag in enumerate(page.tags)
            if tag and not tag.startswith("/")
        ]

    fields = "tag string, classes array<string>, text array<string>, href string"
    return map_texts(
        html, read_elements, f"array<struct<{fields}, selected_as array<string>>>"
    )


def find_script_containing(html: Column, marker: str) -> Column:
    """The text of the first script that contains ``marker``, or null.

    Comments, styles and other tags are matched too, so that a script quoted in them is passed over.
    """
    markup = (
        rf"(?is)<(?:{COMMENT}"
        rf"|script(?=[\s/>]){ATTRIBUTES}>(.*?)(?:</script(?=[\s/>])|\z)"
        rf"|style(?=[\s/>]){ATTRIBUTES}.*?(?:</style(?=[\s/>])|\z)"
        rf"|{_TEXT_ELEMENT}|{_ANY_TAG})"
    )
    scripts = F.regexp_extract_all(html, F.lit(markup), 1)
    first = F.get(F.filter(scripts, lambda script: script.contains(marker)), 0)
    return F.when(html.contains(marker), first)


def extract_assigned_object(script: Column, marker: str) -> Column:
    """The text from the ``{`` after ``<marker> = `` to the ``}`` of the next ``};``, or null."""
    gap = f"[{WHITE_SPACE}]*"
    capture = F.regexp_extract_all(
        script, F.lit(rf"(?s){re.escape(marker)}{gap} = {gap}(\{{.*?\}});"), 1
    )
    return F.get(capture, 0)


def _iter_card_links(page: Page, layout: SiteLayout) -> Iterator[tuple[int, str]]:
    for container in page.find_all(layout.card_container):
        for card in page.find_all(layout.card, container):
            if (link := page.find(layout.link, card)) is not None:
                yield card, page.attribute(link, "href")


def _iter_anchors(page: Page) -> Iterator[tuple[str, bool]]:
    for anchor in page.find_all(Selector("a")):
        if href := page.attribute(anchor, "href").strip():
            yield href, "next" in page.attribute(anchor, "rel").split()
