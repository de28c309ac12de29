"""Marketplace page layout configuration. Override fields to adapt the extractors to other sites."""

from dataclasses import dataclass

from shelfwright.functions.markup import Selector


@dataclass(frozen=True)
class SiteLayout:
    """The tags, classes and JSON member names that the extractors look for."""

    link: Selector = Selector("a")

    # Directory pages: a heading that names the category, and lists of sub-category links.
    heading: Selector = Selector("h1")
    directory: Selector = Selector("div", "mid")
    directory_list: Selector = Selector("ul")
    directory_item: Selector = Selector("li")

    # Sub-category pages: a script assigns a JSON state object with an array of leaf categories.
    state_marker: str = "window.__INITIAL_STATE__"
    leaf_array: str = "mcats"
    leaf_name: str = "name"
    leaf_brand: str = "brand_name"
    leaf_total: str = "prod-map-total"
    leaf_file_name: str = "fname"

    # Listing pages: containers of product cards, each with a link, a name and a price.
    card_container: Selector = Selector("div", "absltdiv bgw")
    card: Selector = Selector("li", "mListPrc")
    card_name: Selector = Selector("h3")
    card_price: Selector = Selector("span", "prc cp tcur")


DEFAULT_LAYOUT = SiteLayout()
