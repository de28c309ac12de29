"""Unoptimized reference page parsers that share no code with the library's extractors."""

import json
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import urljoin

STATE_MARKER = "window.__INITIAL_STATE__"


@dataclass
class Node:
    """An HTML element with its child elements and text nodes."""

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list["Node | str"] = field(default_factory=list)

    def get(self, name: str) -> str:
        return self.attributes.get(name) or ""

    def all(self, tag: str) -> list["Node"]:
        matches = []
        for child in self.children:
            if isinstance(child, Node):
                matches += [child] * (child.tag == tag) + child.all(tag)
        return matches

    def texts(self) -> list[str]:
        if self.tag in ("script", "style"):
            return []
        child_texts = (
            [child] if isinstance(child, str) else child.texts()
            for child in self.children
        )
        return [text for fragments in child_texts for text in fragments]

    def tight(self) -> str:
        return "".join(text.strip() for text in self.texts())

    def spaced(self) -> str:
        return " ".join(text.strip() for text in self.texts() if text.strip())

    def outer(self) -> str:
        return "".join(self.texts()).strip()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("")]

    def handle_starttag(self, tag, attrs):
        open_list_tags = [
            node.tag for node in self.open if node.tag in ("li", "ul", "ol")
        ]
        if tag == "li" and open_list_tags[-1:] == ["li"]:
            self.handle_endtag("li")
        node = Node(tag, dict(reversed(attrs)))
        self.open[-1].children.append(node)
        if tag not in ("br", "hr", "img", "meta"):
            self.open.append(node)

    def handle_endtag(self, tag):
        if any(node.tag == tag for node in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_html(html: str | None) -> Node:
    """Parse HTML into an element tree, dropping any truncated tag at the end of the input."""
    builder = _TreeBuilder()
    builder.feed(re.sub(r"<\Z", "&lt;", html or ""))
    if not builder.rawdata.startswith("<"):
        builder.feed(f"</{builder.cdata_elem or 'html'}>")
    return builder.open[0]


def resolve_url(base: str, href: str) -> str:
    """Resolve a link with ``urljoin``, preserving spaces as RFC 3986 resolution does."""
    return urljoin(base.replace(" ", "␠"), href.replace(" ", "␠")).replace("␠", " ")


def key_of(url: str) -> str:
    path, _, query = url.partition("#")[0].partition("?")
    params = sorted(param for param in query.split("&") if param)
    return f"{path}?{'&'.join(params)}" if params else path


def directory(
    html: str | None, base: str, block: str = "div"
) -> tuple[list[tuple], str]:
    """Return a directory page's rows and the reject reason to use if there are none."""
    root = parse_html(html)
    containers = [
        node
        for node in root.all(block)
        if block == "nav" or "mid" in node.get("class").split()
    ]
    if not root.all("h1"):
        return [], "no_heading"
    if not containers:
        return [], "no_container"
    return [
        (root.all("h1")[0].tight(), link.tight(), resolve_url(base, link.get("href")))
        for link_list in containers[0].all("ul")
        for item in link_list.all("li")
        for link in item.all("a")[:1]
    ], "no_items"


def extract_initial_state(html: str | None) -> tuple[str, str | None]:
    """Return the extraction outcome and the page's embedded state JSON, or None on failure."""
    scripts = [
        text
        for node in parse_html(html).all("script")
        if STATE_MARKER in (text := "".join(node.children))
    ]
    if not scripts:
        return "no_state_script", None
    for after_marker in (
        scripts[0][match.end() :] for match in re.finditer(STATE_MARKER, scripts[0])
    ):
        separator, brace, rest = after_marker.partition("{")
        if separator.strip() == "=" and " = " in separator and "};" in rest:
            text = brace + rest[: rest.index("};") + 1]
            try:
                json.loads(text)
            except ValueError:
                return "bad_state_json", None
            return "ok", text
    return "no_state_match", None


def leaves(html: str | None, base_url: str) -> tuple[list[tuple], str]:
    """Return a sub-category page's leaf rows and the reject reason to use if there are none."""
    outcome, text = extract_initial_state(html)
    if outcome != "ok":
        return [], outcome
    rows, items = [], json.loads(text).get("mcats")
    for item in items if isinstance(items, list) else []:
        if isinstance(item, dict):
            values = map(item.get, ("name", "brand_name", "prod-map-total", "fname"))
            *fields, file_name = (
                v if v is None or isinstance(v, str) else json.dumps(v) for v in values
            )
            rows.append(
                (
                    *fields,
                    (
                        None
                        if file_name is None
                        else resolve_url(base_url, file_name + ".html")
                    ),
                )
            )
    return rows, "no_items"


def cards(html: str | None) -> list[tuple]:
    """Return the name, price and link of each product card on a listing page."""

    def parse_card(card: Node) -> tuple:
        price_spans = (
            span
            for span in card.all("span")
            if span.get("class").split() == ["prc", "cp", "tcur"]
        )
        name = next(map(Node.outer, card.all("h3")), None)
        return (
            name,
            next(map(Node.spaced, price_spans), None),
            card.all("a")[0].get("href").strip(),
        )

    return [
        parse_card(card)
        for container in parse_html(html).all("div")
        if container.get("class").split() == ["absltdiv", "bgw"]
        for card in container.all("li")
        if "mListPrc" in card.get("class").split() and card.all("a")
    ]


def links(html: str | None, base: str) -> list[tuple[str, bool]]:
    """Return each link's resolved URL and whether it is marked ``rel="next"``."""
    return [
        (
            resolve_url(base, anchor.get("href").strip()),
            "next" in anchor.get("rel").split(),
        )
        for anchor in parse_html(html).all("a")
        if anchor.get("href").strip()
    ]
