"""Brute-force reference implementations of the HTML queries, which have no SQL equivalent."""

import json
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from shelfwright.queries.inputs import BASE_URL
from shelfwright.schemas import LEAF_CATEGORIES
from tests import plain_pages as page
from tests.plain_pages import key_of


def price_of(text: str | None) -> float | None:
    amount_text = (text or "").partition("/")[0]
    try:
        return round(
            float("".join(filter(lambda c: c == "." or c.isdigit(), amount_text))), 2
        )
    except ValueError:
        return None


def slug_of(text: str) -> str:
    slug = ""
    for character in text.strip().lower():
        if character.isascii() and character.isalnum():
            slug += character
        elif not slug.endswith("_"):
            slug += "_"
    return slug


class ReferenceCrawl:
    """Load a data directory into memory and compute expected results, one method per query."""

    def __init__(self, data_dir: str):
        def read_rows(name: str) -> list[tuple]:
            records = pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
            return [tuple(record.values()) for record in records]

        self._targets = [line.strip() for (line,) in read_rows("target_urls")]
        self._groups = read_rows("sub_category_feed")
        self._leaves = read_rows("leaf_category_feed")
        self._site = read_rows("pages")
        self._leaf_files = read_rows("leaf_files")
        self._copies = sorted(
            (fetched_at, fetch_id, url, html)
            for fetch_id, url, fetched_at, status, html in set(read_rows("fetch_log"))
            if 200 <= status < 300 and "captcha" not in (html or "").lower()
        )
        latest = {
            key_of(url): (fetch_id, url, html)
            for _, fetch_id, url, html in self._copies
        }
        self._ids = {key: fetch_id for key, (fetch_id, _, _) in latest.items()}
        self._html = {key: html for key, (_, _, html) in latest.items()}
        self._links = {
            key: page.links(html, url) for key, (_, url, html) in latest.items()
        }

    def normalize_text(self):
        for _, fetch_id, _, html in self._copies:
            for heading in page.parse_html(html).all("h1")[:1]:
                yield fetch_id, heading.tight(), heading.spaced(), heading.outer()

    def extract_sub_categories(self):
        return [
            (fetch_id, *row)
            for _, fetch_id, url, html in self._copies
            for row in page.directory(html, url)[0]
        ]

    def extract_embedded_json(self):
        states = [
            (fetch_id, *page.extract_initial_state(html))
            for _, fetch_id, _, html in self._copies
        ]
        return [row for row in states if row[1] != "no_state_script"]

    def extract_leaf_categories(self):
        return [
            (fetch_id, *row)
            for _, fetch_id, _, html in self._copies
            for row in page.leaves(html, BASE_URL)[0]
        ]

    def extract_listings(self):
        return [
            (fetch_id, *card)
            for _, fetch_id, _, html in self._copies
            for card in page.cards(html)
        ]

    def extract_nav_links(self):
        pages_with_url = [row for row in self._site if row[1] is not None]
        return [
            (page_id, *row)
            for page_id, url, html in pages_with_url
            for row in page.directory(html, url, "nav")[0]
        ]

    def resolve_url(self):
        for page_id, url, html in self._site:
            hrefs = filter(
                None, (a.get("href").strip() for a in page.parse_html(html).all("a"))
            )
            if url is not None:
                yield from (
                    (page_id, href, resolved)
                    for href, (resolved, _) in zip(hrefs, page.links(html, url))
                )

    def crawl_sub_categories(self):
        return [row for _, rows in self._first_stage() for row in rows]

    def crawl_leaf_categories(self):
        return [row for _, rows in self._second_stage(self._groups) for row in rows]

    def crawl_listings(self):
        return [
            (slug_of(row[1]), *row)
            for _, rows in self._third_stage(self._leaves)
            for row in rows
        ]

    def run_leaf_batches(self):
        for path, _, text in self._leaf_files:
            batch = path.rpartition("/")[2].removesuffix(".json")
            try:
                records = json.loads(text)
            except ValueError:
                records = None
            if not isinstance(records, list) or not all(
                isinstance(leaf, dict) for leaf in records
            ):
                yield path, batch, "failed", None, None, None, None
                continue
            leaves = [tuple(map(leaf.get, LEAF_CATEGORIES.names)) for leaf in records]
            visits = list(self._third_stage(leaves))
            counts = Counter(outcome for outcome, _ in visits)
            listing_count = sum(len(rows) for _, rows in visits)
            yield path, batch, "success", len(leaves), counts["skipped"], counts[
                "no_page"
            ], listing_count

    def attach_pages(self):
        for leaf, (outcome, rows) in zip(self._leaves, self._third_stage(self._leaves)):
            has_page = outcome not in ("skipped", "no_page")
            fetch = (
                (self._ids[key_of(leaf[5])], len(rows)) if has_page else (None, None)
            )
            yield *leaf[:3], leaf[5], *fetch, outcome

    def build_catalog(self):
        products = defaultdict(set)
        for listing in (row for _, rows in self._whole_crawl()[2] for row in rows):
            category, sub_category, leaf, name, _, url = (
                text and text.strip(" ") for text in listing
            )
            if (price := price_of(listing[4])) is not None:
                products[category, sub_category, name, price, url].add(leaf)
        return [
            (*key, ", ".join(sorted(tags)), len(tags)) for key, tags in products.items()
        ]

    def crawl_funnel(self):
        for stage, visits in enumerate(self._whole_crawl(), 1):
            counts = Counter(outcome for outcome, _ in visits)
            skipped = counts["skipped"]
            no_page = counts["no_page"]
            productive = counts["productive"]
            empty = len(visits) - skipped - no_page - productive
            record_count = sum(len(rows) for _, rows in visits)
            yield stage, len(visits), skipped, no_page, empty, productive, record_count

    def page_rejects(self):
        first_stage = zip(self._targets, self._first_stage())
        second_stage = zip(
            (row[2] for row in self._groups), self._second_stage(self._groups)
        )
        return {
            (stage, key_of(url), self._ids[key_of(url)], outcome)
            for stage, visits in enumerate((first_stage, second_stage), 1)
            for url, (outcome, _) in visits
            if outcome not in ("skipped", "no_page", "productive")
        }

    def leaf_coverage(self):
        totals_by_key = defaultdict(list)
        for *_, total, url in _filter_complete_leaves(self._leaves):
            is_valid_total = (
                total and total.isascii() and total.isdigit() and len(total) <= 18
            )
            totals_by_key[key_of(url)] += [int(total)] if is_valid_total else []
        for key, totals in totals_by_key.items():
            advertised = max(totals, default=None)
            product_count = len(self._products_on(key)) if key in self._html else None
            yield (
                key,
                advertised,
                product_count,
                (
                    product_count / advertised
                    if advertised and product_count is not None
                    else None
                ),
            )

    def selector_drift(self):
        leaf_keys = {key_of(row[5]) for row in self._leaves if row[5] is not None}
        pages_by_day = defaultdict(list)
        for fetched_at, _, url, html in self._copies:
            if key_of(url) in leaf_keys:
                pages_by_day[fetched_at.date()].append(page.cards(html))
        for day, pages in pages_by_day.items():
            cards = [card for page_cards in pages for card in page_cards]
            price_texts = [price for _, price, _ in cards if price is not None]
            unnamed_count = sum(not name for name, _, _ in cards)
            unparsed_count = sum(price_of(text) is None for text in price_texts)
            yield (
                day,
                len(pages),
                pages.count([]),
                len(cards),
                unnamed_count,
                len(cards) - len(price_texts),
                unparsed_count,
            )

    def category_tree_changes(self):
        def get_names_by_key(leaves):
            trimmed = [
                (*(t.strip(" ") for t in row[:3]), key_of(row[5]))
                for row in _filter_complete_leaves(leaves)
            ]
            return {
                (category, sub_category, key): name
                for category, sub_category, name, key in sorted(trimmed, reverse=True)
            }

        old = get_names_by_key(self._leaves)
        new = get_names_by_key(self.crawl_leaf_categories())
        for leaf in old | new:
            if old.get(leaf) != new.get(leaf):
                change_type = (
                    "added"
                    if leaf not in old
                    else "missing" if leaf not in new else "renamed"
                )
                yield *leaf, old.get(leaf), new.get(leaf), change_type

    def stream_extract_listings(self):
        category_paths = defaultdict(set)
        fetch_times = defaultdict(list)
        for leaf in _filter_complete_leaves(self._leaves):
            category_paths[key_of(leaf[5])].add(leaf[:3])
        for fetched_at, _, url, html in self._copies:
            for card in page.cards(html):
                for lineage in category_paths[key_of(url)]:
                    fetch_times[lineage + card].append(fetched_at)
        return [
            (*listing, min(times), max(times)) for listing, times in fetch_times.items()
        ]

    def page_links(self):
        for source, links in self._links.items():
            targets = Counter(
                key_of(url)
                for url, _ in links
                if url.startswith(("http://", "https://"))
            )
            yield from (
                (source, target, n, target in self._html)
                for target, n in targets.items()
            )

    def follow_pagination(self):
        leaf_keys = {key_of(row[5]) for row in self._leaves if row[5] is not None}
        for start in leaf_keys & set(self._html):
            visited, key = [], start
            while key in self._html and key not in visited:
                visited.append(key)
                key = next(
                    (key_of(url) for url, is_next in self._links[key] if is_next), None
                )
            stop_reason = (
                "last_page"
                if key is None
                else "loop" if key in visited else "missing_page"
            )
            products = set().union(*map(self._products_on, visited))
            yield start, len(visited), len(self._products_on(start)), len(
                products
            ), stop_reason

    def link_depth(self):
        edges = self._edges()
        visited = {
            key: (0, key)
            for key in map(key_of, filter(None, self._targets))
            if key in self._html
        }
        while frontier := [
            (visited[src], dst)
            for src, dst in edges
            if src in visited and dst not in visited
        ]:
            visited |= {
                dst: (depth + 1, seed)
                for (depth, seed), dst in sorted(frontier, reverse=True)
            }
        return [(key, *visited.get(key, (None, None))) for key in self._html]

    def page_importance(self):
        page_index = {key: n for n, key in enumerate(self._html)}
        num_pages = len(self._html)
        adjacency = np.zeros((num_pages, num_pages))
        for source, target in self._edges():
            adjacency[page_index[target], page_index[source]] = 1
        adjacency[:, adjacency.sum(axis=0) == 0] = 1
        ranks = np.linalg.solve(
            np.eye(num_pages) - 0.85 * adjacency / adjacency.sum(axis=0),
            np.full(num_pages, 0.15),
        )
        return list(zip(page_index, ranks / num_pages))

    def _edges(self):
        return [
            (src, dst)
            for src, dst, _, stored in self.page_links()
            if stored and src != dst
        ]

    def _products_on(self, key):
        return {url for _, _, url in page.cards(self._html[key]) if url}

    def _visit(self, lineage, url, extractor):
        if not (all(lineage) and url):
            return "skipped", []
        if key_of(url) not in self._html:
            return "no_page", []
        rows, reason = extractor(self._html[key_of(url)], url)
        return "productive" if rows else reason, [(*lineage, *row) for row in rows]

    def _first_stage(self):
        return [self._visit((), url, page.directory) for url in self._targets]

    def _second_stage(self, sub_categories):
        return [
            self._visit(r[:2], r[2], lambda html, _: page.leaves(html, BASE_URL))
            for r in sub_categories
        ]

    def _third_stage(self, leaves):
        return [
            self._visit(r[:3], r[5], lambda html, _: (page.cards(html), "no_items"))
            for r in leaves
        ]

    def _whole_crawl(self):
        first_stage = self._first_stage()
        second_stage = self._second_stage(
            [row for _, rows in first_stage for row in rows]
        )
        return (
            first_stage,
            second_stage,
            self._third_stage([row for _, rows in second_stage for row in rows]),
        )


def _filter_complete_leaves(leaves):
    return [row for row in leaves if all(row[:3]) and row[5]]
