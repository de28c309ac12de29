"""DuckDB SQL fragments shared by the queries' reference SQL statements."""

LISTING = "category, sub_category, sub_sub_category, product, price, url"
PRODUCT = "category, sub_category, product, price, url"


def strip(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    whitespace = r"[\p{Z}\t-\r\x1c-\x1f\x85]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def slug(expr: str) -> str:
    """Return SQL that slugifies a string."""
    return f"regexp_replace(lower({strip(expr)}), '[^a-z0-9]+', '_', 'g')"


def words(expr: str) -> str:
    """Return SQL that tokenizes a string into distinct lowercase words."""
    return rf"list_distinct(regexp_extract_all(lower({expr}), '[\p{{L}}\p{{M}}\p{{Nd}}]+'))"


def url_key(url: str) -> str:
    """Return SQL that normalizes a URL by sorting query parameters and dropping the fragment."""
    return f"""(regexp_extract({url}, '^[^?#]*') || coalesce('?' || nullif(array_to_string(
        list_sort(regexp_extract_all(regexp_extract({url}, '^[^?#]*[?]([^#]*)', 1), '[^&]+')),
        '&'), ''), ''))"""


def amount(expr: str) -> str:
    """Return SQL that parses an unrounded price from a string with ASCII or Devanagari digits."""
    digits = f"translate(split_part({expr}, '/', 1), '०१२३४५६७८९', '0123456789')"
    return f"TRY_CAST(regexp_replace({digits}, '[^0-9.¹²³]', '', 'g') AS DOUBLE)"


def price(expr: str) -> str:
    """Return SQL that parses a price string and rounds it to two decimal places."""
    return f"CAST(printf('%.2f', {amount(expr)}) AS DOUBLE)"


def trim_listings(listings: str) -> str:
    """Return a subquery that trims the category, product and URL columns of ``listings``."""
    return f"""(
    SELECT * REPLACE (
        trim(category, ' ') AS category, trim(sub_category, ' ') AS sub_category,
        trim(sub_sub_category, ' ') AS sub_sub_category, trim(product, ' ') AS product,
        trim(url, ' ') AS url)
    FROM {listings})"""


def clean_listings(listings: str) -> str:
    """Return a subquery that trims listings, parses prices and drops unpriced rows."""
    return f"""(
    SELECT * FROM (SELECT * REPLACE ({price("price")} AS price) FROM {trim_listings(listings)})
    WHERE price IS NOT NULL)"""


def products(listings: str) -> str:
    """Return a subquery that cleans raw listings and aggregates them into products."""
    return f"""(
    SELECT {PRODUCT},
        coalesce(string_agg(DISTINCT sub_sub_category, ', ' ORDER BY sub_sub_category), '')
            AS sub_sub_categories,
        count(DISTINCT sub_sub_category)::INTEGER AS tags
    FROM {clean_listings(listings)} GROUP BY ALL)"""


CLEANED_LISTINGS = clean_listings("raw_listings")
OFFERS = f"(SELECT * FROM {CLEANED_LISTINGS} WHERE url <> '')"
PRODUCTS = products("raw_listings")

FETCHES = f"""(
    SELECT DISTINCT *, {url_key("url")} AS url_key, regexp_extract(url, '://([^/?#]*)', 1) AS host,
        CASE WHEN status IN (403, 429) OR lower(html) LIKE '%captcha%' THEN 'blocked'
             WHEN status IN (500, 502, 503, 504) THEN 'retryable'
             WHEN status BETWEEN 200 AND 299 THEN 'ok' ELSE 'other' END AS label
    FROM fetch_log)"""

COMPLETE_LEAVES = f"""(
    SELECT *, {url_key("sub_sub_category_url")} AS url_key FROM leaf_category_feed
    WHERE category <> '' AND sub_category <> '' AND sub_sub_category <> ''
        AND sub_sub_category_url <> '')"""

STAGED_LINES = rf"""(
    SELECT file_path, line,
        CASE WHEN NOT json_valid(body) THEN []
             WHEN json_type(body) = 'OBJECT' THEN [body::JSON]
             WHEN list_distinct(json_type(body, '$[*]')) = ['OBJECT']
                THEN json_extract(body, '$[*]')
             ELSE [] END AS records
    FROM (
        SELECT *, regexp_replace({strip("line")}, ',$', '') AS body
        FROM (SELECT file_path, unnest(regexp_split_to_array(file_text, '\r\n|\r|\n')) AS line
              FROM listing_files)))"""

STAGED_LISTINGS = f"""(
    SELECT file_path, regexp_replace(split_part(file_path, '/', -1), '[.]json$', '') AS batch,
        {", ".join(f"record ->> '{name}' AS {name}" for name in LISTING.split(", "))}
    FROM (SELECT file_path, unnest(records) AS record FROM {STAGED_LINES}))"""
