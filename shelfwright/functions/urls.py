"""URL expressions that preserve case and percent-encoding and never fail on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*+:"
# Capture groups: scheme and authority, path, query and fragment.
_URL_PARTS = f"(?s)^((?:{_SCHEME})?(?://[^/?#]*)?)([^?#]*)(.*)"


def url_key(url: Column | str) -> Column:
    """Normalize a URL into a page's storage key: drop the fragment and sort query parameters."""
    defragmented = F.substring_index(url, "#", 1)
    query = F.substr(defragmented, F.instr(defragmented, "?") + 1)
    sorted_query = F.array_join(
        F.sort_array(F.array_remove(F.split(query, "&"), "")), "&"
    )
    normalized = F.concat_ws(
        "?", F.substring_index(defragmented, "?", 1), F.nullif(sorted_query, F.lit(""))
    )
    return F.when(defragmented.contains("?"), normalized).otherwise(defragmented)


def url_host(url: Column | str) -> Column:
    """Extract the authority between the first ``://`` and the path, or ``''`` if there is none."""
    return F.regexp_extract(url, "://([^/?#]*)", 1)


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve a link against a base URL per RFC 3986. A null or empty link returns the base."""
    origin = F.regexp_extract(base, _URL_PARTS, 1)
    path = F.regexp_extract(base, _URL_PARTS, 2)
    base_dir = F.when(origin.contains("//") & (path == ""), "/").otherwise(
        F.regexp_extract(path, "(?s)^.*/", 0)
    )
    merged = (
        F.when(href.rlike(f"^{_SCHEME}"), href)
        .when(
            href.startswith("//"),
            F.concat(F.regexp_extract(base, f"^{_SCHEME}", 0), href),
        )
        .when(href.startswith("/"), F.concat(origin, href))
        .otherwise(F.concat(origin, base_dir, href))
    )
    return (
        F.when(href.isNull() | (href == ""), base)
        .when(href.startswith("#"), F.concat(F.substring_index(base, "#", 1), href))
        .when(
            href.startswith("?"), F.concat(F.regexp_extract(base, "^[^?#]*", 0), href)
        )
        # Wrap in a single-element array so ``merged`` is evaluated once, not once per reference.
        .otherwise(F.transform(F.array(merged), _remove_dot_segments)[0])
    )


def leaf_url(base_url: str, file_name: Column) -> Column:
    """Return the URL of a leaf category's listing page, or null if ``file_name`` is null."""
    href = F.concat(file_name, F.lit(".html"))
    return F.when(file_name.isNotNull(), resolve_url(F.lit(base_url), href))


def _remove_dot_segments(url: Column) -> Column:
    origin, path, suffix = (
        F.regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3)
    )
    path = F.regexp_replace(path, r"^(?:\.\.?(?:/|\z))++", "")
    path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/.", acc)
            .when(segment == "/..", F.regexp_extract(acc, "(?s)^(.*)/", 1))
            .otherwise(F.concat(acc, segment))
        )

    normalized_path = F.aggregate(F.split(path, "(?=/)"), F.lit(""), apply_segment)
    has_dot_segments = url.rlike(r"(?:^|[/:])\.\.?(?:[/?#]|\z)")
    return F.when(
        has_dot_segments, F.concat(origin, normalized_path, suffix)
    ).otherwise(url)
