"""Extract structured data from a DataFrame of HTML pages.

The ``parse_*`` operators replace the ``html`` column with its parsed content and pass the other
columns through. The ``extract_*`` operators return one row per item for each distinct page.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions import pages as content
from shelfwright.functions.json_text import is_json, parse_member_records
from shelfwright.functions.text import outer_text, spaced_text, strip, tight_text
from shelfwright.functions.urls import leaf_url, resolve_url
from shelfwright.layout import DEFAULT_LAYOUT, SiteLayout
from shelfwright.operators.shapes import unnest, with_column_no_pushdown

# The kind of page content parsed by each of the three crawl stages.
CONTENT_KINDS = ("directory", "leaves", "cards")


def parse_contents(
    pages: DataFrame,
    kinds: Sequence[str] = CONTENT_KINDS,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Parse each page into one struct per content kind, holding ``items`` or a reject ``reason``.

    The ``directory`` struct also has a ``category``. All kinds are parsed in a single round trip
    to the Python worker.
    """
    passthrough_cols = [name for name in pages.columns if name != "html"]
    leaf_fields = (
        layout.leaf_name,
        layout.leaf_brand,
        layout.leaf_total,
        layout.leaf_file_name,
    )
    parse_exprs = {
        "directory": content.directory(F.col("body"), layout),
        "leaves": parse_member_records(
            F.col("state_json"), layout.leaf_array, leaf_fields
        ),
        "cards": content.cards(F.col("body"), layout),
    }
    struct_builders = {
        "directory": _build_directory_struct,
        "leaves": _build_leaves_struct,
        "cards": _build_cards_struct,
    }
    pages = pages.withColumn("body", F.col("html"))
    if "leaves" in kinds:
        pages = parse_embedded_states(pages, layout)
    parsed_pages = pages.withColumns({kind: parse_exprs[kind] for kind in kinds})
    return parsed_pages.select(
        *passthrough_cols,
        *(struct_builders[kind](F.col(kind)).alias(kind) for kind in kinds),
    )


def parse_directories(
    pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Parse each page's ``category`` and links (``items``), or set a reject ``reason``."""
    return _parse_content_kind(pages, "directory", layout)


def parse_embedded_states(
    pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Parse each page's embedded state into ``state_json``, or set a reject ``reason``."""
    marker = layout.state_marker
    script = F.col("script")
    state = F.col("state_json")
    reason = (
        F.when(script.isNull(), "no_state_script")
        .when(state.isNull(), "no_state_match")
        .when(~is_json(state), "bad_state_json")
    )
    return (
        with_column_no_pushdown(
            pages, "script", content.find_script_containing(F.col("html"), marker)
        )
        .withColumn("state_json", content.extract_assigned_object(script, marker))
        .withColumn("reason", reason)
        .withColumn("state_json", F.when(F.col("reason").isNull(), state))
        .drop("html", "script")
    )


def parse_leaves(pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Parse the leaves in each page's embedded state into ``items``, or set a reject ``reason``."""
    return _parse_content_kind(pages, "leaves", layout)


def parse_cards(pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Parse each page's product cards into ``items``, or set a reject ``reason``."""
    return _parse_content_kind(pages, "cards", layout)


def explode_sub_categories(
    directories: DataFrame, base_url_col: str, *passthrough_cols: str
) -> DataFrame:
    """Return one row per link from ``parse_directories``, resolved against ``base_url_col``."""
    links = directories.withColumn("link", F.explode("items"))
    resolved_url = resolve_url(F.col(base_url_col), F.col("link.href"))
    return with_column_no_pushdown(links, "sub_category_url", resolved_url).select(
        *passthrough_cols,
        "category",
        F.col("link.name").alias("sub_category"),
        "sub_category_url",
    )


def explode_leaves(
    parsed_pages: DataFrame, base_url: str, *passthrough_cols: str
) -> DataFrame:
    """Return one row per leaf from ``parse_leaves``, with its URL built from ``base_url``."""
    leaves = parsed_pages.withColumn("leaf", F.explode("items"))
    url = leaf_url(base_url, F.col("leaf.file_name"))
    return with_column_no_pushdown(leaves, "sub_sub_category_url", url).select(
        *passthrough_cols,
        F.col("leaf.name").alias("sub_sub_category"),
        F.col("leaf.brand").alias("sub_sub_category_brand_name"),
        F.col("leaf.total").alias("sub_sub_category_prod_map_total"),
        "sub_sub_category_url",
    )


def explode_cards(listing_pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per product card from ``parse_cards``."""
    return unnest(listing_pages.select(*passthrough_cols, "items"), "items")


def card_urls() -> Column:
    """Return the distinct non-empty card URLs in a page's ``parse_cards`` output."""
    return F.array_distinct(F.array_remove("items.url", ""))


def extract_headings(
    pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT, id_col: str = "fetch_id"
) -> DataFrame:
    """Extract each page's first heading in all three text modes, dropping pages without one."""
    return (
        pages.withColumn("text", content.extract_text_fragments("html", layout.heading))
        .filter(F.col("text").isNotNull())
        .select(
            id_col,
            tight_text("text").alias("tight_text"),
            spaced_text("text").alias("spaced_text"),
            outer_text("text").alias("outer_text"),
        )
        .distinct()
    )


def extract_sub_categories(
    pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT, id_col: str = "fetch_id"
) -> DataFrame:
    """Extract each page's category and sub-category links, resolved against the page's ``url``."""
    pages_with_url = pages.filter(F.col("url").isNotNull()).select(
        id_col, "url", "html"
    )
    return explode_sub_categories(
        _deduplicate_parsed_pages(parse_directories(pages_with_url, layout), id_col),
        "url",
        id_col,
    )


def extract_embedded_json(
    pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT, id_col: str = "fetch_id"
) -> DataFrame:
    """Extract the state JSON from pages with a state script, reporting failures in ``outcome``."""
    pages_with_marker = pages.filter(
        F.col("html").contains(layout.state_marker)
    ).select(id_col, "html")
    states = parse_embedded_states(pages_with_marker, layout).dropDuplicates([id_col])
    outcome = F.coalesce("reason", F.lit("ok")).alias("outcome")
    return states.select(id_col, outcome, "state_json").filter(
        "outcome != 'no_state_script'"
    )


def extract_leaf_categories(
    pages: DataFrame,
    base_url: str,
    layout: SiteLayout = DEFAULT_LAYOUT,
    id_col: str = "fetch_id",
) -> DataFrame:
    """Extract the leaf categories from each page's embedded state."""
    pages_with_marker = pages.filter(
        F.col("html").contains(layout.state_marker)
    ).select(id_col, "html")
    return explode_leaves(
        _deduplicate_parsed_pages(parse_leaves(pages_with_marker, layout), id_col),
        base_url,
        id_col,
    )


def extract_listings(
    pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT, id_col: str = "fetch_id"
) -> DataFrame:
    """Extract the name, price text and URL from each page's product cards."""
    return explode_cards(
        _deduplicate_parsed_pages(
            parse_cards(pages.select(id_col, "html"), layout), id_col
        ),
        id_col,
    )


def _deduplicate_parsed_pages(parsed_pages: DataFrame, id_col: str) -> DataFrame:
    """Drop rejected pages and deduplicate on ``id_col``, after parsing to avoid shuffling HTML."""
    return parsed_pages.filter(F.col("reason").isNull()).dropDuplicates([id_col])


def _parse_content_kind(pages: DataFrame, kind: str, layout: SiteLayout) -> DataFrame:
    return parse_contents(pages, [kind], layout).select("*", f"{kind}.*").drop(kind)


def _build_directory_struct(found: Column) -> Column:
    heading, links = found["heading"], found["links"]
    items = F.transform(
        links,
        lambda link: F.struct(
            tight_text(link["name"]).alias("name"), link["href"].alias("href")
        ),
    )
    reason = F.when(heading.isNull(), "no_heading").when(links.isNull(), "no_container")
    return F.struct(
        F.when(links.isNotNull(), tight_text(heading)).alias("category"),
        F.when(heading.isNotNull(), items).alias("items"),
        reason.otherwise(_no_items_reason(links)).alias("reason"),
    )


def _build_leaves_struct(found: Column) -> Column:
    leaf_schema = "name: string, brand: string, total: string, file_name: string"
    items = found.cast(f"array<struct<{leaf_schema}>>")
    return F.struct(
        items.alias("items"),
        F.coalesce("reason", _no_items_reason(found)).alias("reason"),
    )


def _build_cards_struct(found: Column) -> Column:
    def build_listing(card: Column) -> Column:
        return F.struct(
            outer_text(card["name"]).alias("product"),
            spaced_text(card["price"]).alias("price"),
            strip(card["href"]).alias("url"),
        )

    return F.struct(
        F.transform(found, build_listing).alias("items"),
        _no_items_reason(found).alias("reason"),
    )


def _no_items_reason(items: Column) -> Column:
    return F.when(F.array_size(items) == 0, "no_items")
