"""Generate a small crawl dataset of edge cases. All pages, names and corrupt files are synthetic.

Values are sampled from short lists so that nulls, ties, duplicates and collisions are common.
"""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfwright.queries.inputs import BASE_URL, CACHE_AS_OF
from shelfwright.schemas import LEAF_CATEGORIES, LISTINGS
from shelfwright.sources.tables import TABLES

CATEGORIES = ["Tools", "Tools", "Pipes", " Tools ", "tools", "\tTools", "", " ", None]
SUB_CATEGORIES = [
    *["Door & Window"] * 4,
    *[" Door-Window ", "(New) Taps", "दवा", "007", "7", "x" * 300, "", " ", None],
]
LEAVES = [
    "claw",
    "Zinc",
    "Steel, Forged",
    "Steel",
    " claw",
    "🔧",
    "Ａ",
    "a",
    "b",
    "",
    None,
]
WORDS = (
    "steel Steel brass pipe 10 mm heavy café valve red tap oak pin rod cap net".split()
)
PRICES = [
    *[
        "₹ 1,200 / Piece",
        "1200",
        "₹ 99.50/ 10 Kg",
        "500/-",
        "Rs. 500",
        "Rs. 500.50",
        "0",
        "1.",
    ],
    *[
        "₹ 1.5 Lakh",
        "₹ 100 - 200",
        "-45",
        "2.675",
        "0.125",
        "₹ १२३",
        "₹ 50 m²",
        "7/ 0 kg",
        ".5",
    ],
    *["3 / 2.5Sq. Ft ", "12345678.5", "Ask Price", "/ 12", ".", "", None],
]
DIRECTORIES = [f"https://a.example/trade/{number}.html" for number in range(14)]
GROUPS = [
    f"https://b.example/group/{number}.html?view=all&area=x" for number in range(16)
]
LISTING_PAGES = [f"{BASE_URL}{number}.html" for number in range(30)]
START = datetime(2025, 5, 5, tzinfo=UTC)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Return generated rows for every table, keyed by table name."""
    random = Random(seed)
    choice = random.choice

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows += random.choices(rows, k=len(rows) // 5)
        return random.sample(rows, len(rows))

    def sample_url(urls: list[str]) -> str | None:
        return choice(
            [
                *[_make_url_variant(random, choice(urls))] * 9,
                "https://gone.example/",
                "",
                " ",
                None,
            ]
        )

    def make_leaf_category() -> tuple:
        total = choice(["64", "0", "7", "1,200+", "9" * 19, "12\n", "", None])
        brand = choice(["Acme", " Acme", "Bolt, Inc", "", None])
        return *_generate_lineage(random), brand, total, sample_url(LISTING_PAGES)

    def make_raw_listing() -> tuple:
        week = choice([0, 1, 2, 4, 5])
        timestamp = START + timedelta(weeks=week, microseconds=choice([0, 1, 999_999]))
        return (
            random.randrange(12),
            timestamp.date(),
            timestamp,
            *_generate_listing(random, week),
        )

    def make_batch(batch_id: int) -> tuple:
        status = choice(
            ["success", "success", "success", "failed", "running", "Success"]
        )
        return (
            batch_id,
            date(2025, 5, 5),
            "any",
            status,
            START,
            choice([START, START, None]),
        )

    target_lines = [
        *DIRECTORIES,
        f"\t{DIRECTORIES[0]}#top\xa0",
        "",
        " \t",
        "# a note",
        "https://gone.example",
    ]
    return {
        "target_urls": add_duplicates([(line,) for line in target_lines]),
        "fetch_log": add_duplicates(_generate_fetch_log(random)),
        "sub_category_feed": add_duplicates(
            [(*_generate_lineage(random)[:2], sample_url(GROUPS)) for _ in range(40)]
        ),
        "leaf_category_feed": add_duplicates(
            [make_leaf_category() for _ in range(120)]
        ),
        "raw_listings": add_duplicates([make_raw_listing() for _ in range(900)]),
        "staging_batches": [make_batch(batch_id) for batch_id in range(2, 18)],
        "listing_files": _generate_files(
            random, LISTINGS.names, lambda: _generate_listing(random, 0)
        ),
        "leaf_files": _generate_files(
            random, LEAF_CATEGORIES.names, make_leaf_category
        ),
        "published_products": [
            (
                category,
                sub_category,
                product,
                1200.0,
                "/advert",
                choice(["claw", "Zinc, a", ""]),
                1,
            )
            for category in ("Tools", None)
            for sub_category in ("Door & Window", "door window", "Gone", "", None)
            for product in ("steel pipe", None)
        ],
        "pages": [
            (
                page_id,
                sample_url(DIRECTORIES),
                choice([_generate_directory_page(random).replace("div", "nav"), None]),
            )
            for page_id in range(20)
        ],
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to a Parquet file in ``output_dir``. Tables without rows are written empty."""
    for name, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_lineage(random: Random) -> tuple:
    return (
        random.choice(CATEGORIES),
        random.choice(SUB_CATEGORIES),
        random.choice(LEAVES),
    )


def _generate_listing(random: Random, week: int) -> tuple:
    choice = random.choice
    short_name_words = random.sample(WORDS[: choice([7, 12, 16])], choice([6, 6, 7]))
    long_name_words = random.sample(WORDS, choice([11, 13, 14]))
    name = choice(
        [
            "steel pipe",
            "STEEL PIPE",
            " ".join(short_name_words),
            "-".join(long_name_words),
            "★",
            "",
            None,
        ]
    )
    item_url = f"/item/{random.randrange(60 + 30 * week)}"
    urls = [*[item_url] * 5, *["/advert"] * 3, " /advert", "", None]
    return *_generate_lineage(random), name, choice(PRICES), choice(urls)


def _make_url_variant(random: Random, url: str) -> str:
    return random.choice(
        [url, url, f"{url}#top", url.replace("view=all&area=x", "area=x&&view=all")]
    )


def _generate_fetch_log(random: Random) -> list[tuple]:
    choice = random.choice
    page_types = [
        (DIRECTORIES, _generate_directory_page),
        (GROUPS, _generate_group_page),
        (LISTING_PAGES, _generate_listing_page),
    ]
    page_types += [
        (LISTING_PAGES, _generate_listing_page),
        (LISTING_PAGES[:1], _generate_listing_page),
        (["no url"], _generate_group_page),
    ]
    rows = []
    for fetch_id in random.sample(range(5000), 900):
        urls, render = choice(page_types)
        url = choice(urls)
        offset_seconds = choice([30, 60, 180, 900]) * random.randrange(-40, 6) - choice(
            [0, 0, 0, 86_400]
        )
        fetched_at = CACHE_AS_OF + timedelta(
            seconds=offset_seconds, microseconds=choice([0, 0, 0, 1, -1])
        )
        should_fail = url == LISTING_PAGES[0] and random.random() < 0.6
        status = choice(
            [403, 429, 503]
            if should_fail
            else [200, 200, 200, 200, 204, 301, 404, 429, 500]
        )
        baseline_html = render(Random(url))
        html = choice(
            [
                baseline_html,
                baseline_html,
                *[render(random)] * 7,
                "<p>reCAPTCHA</p>",
                "",
                None,
            ]
        )
        rows.append(
            (fetch_id, _make_url_variant(random, url), fetched_at, status, html)
        )
    return rows


def _generate_directory_page(random: Random) -> str:
    choice = random.choice

    def render_item() -> str:
        group_url = choice(GROUPS).replace("&", "&amp;")
        href = choice(
            [
                group_url,
                group_url,
                group_url.removeprefix("https:"),
                "../x/./y.html",
                "?p=2",
                "#a",
                "",
            ]
        )
        name = choice(["Door &amp; Window", " (New) <b>Taps</b>&nbsp;", "दवा", ""])
        link = choice(
            [
                *[f'<a href="{href}">{name}</a>'] * 4,
                f"<A HREF='{href}'>{name}</A>",
                "<a>All</a>",
                "-",
            ]
        )
        return f"<li>{link}{choice(['</li>', ''])}"

    lists = f"<ul>{render_item()}{render_item()}<li>More<ul>{render_item()}</ul></li></ul><ol>{render_item()}</ol>"
    heading = choice(
        [
            *["<h1>\n Pipes <b>and</b><!-- x --> Taps </h1>", "<H1>Tools</H1>"] * 3,
            "<h1></h1>",
            "",
        ]
    )
    classes = choice([*["mid", "wide mid"] * 3, "middle"])
    return f'<!-- <h1>Old</h1> -->{heading}<div class="{classes}">{lists}</div><div class=mid>{lists}'


def _generate_group_page(random: Random) -> str:
    choice = random.choice

    def make_leaf_category() -> dict:
        number = random.randrange(32)
        fields = {
            "name": choice(LEAVES),
            "fname": choice(
                [str(number), number, f"../kinds/{number}", f"{BASE_URL}{number}", None]
            ),
            "brand_name": choice(["Acme", "", None, True]),
            "prod-map-total": choice([64, "1,200+", 2.5, {"about": [1, 2]}]),
        }
        return dict(random.sample(list(fields.items()), choice([4, 4, 4, 3])))

    leaf_categories = [
        make_leaf_category(),
        make_leaf_category(),
        "no object",
        make_leaf_category(),
        None,
    ]
    state = json.dumps(
        {
            "mcats": choice([*[leaf_categories] * 9, [], None, {}]),
            "note": choice([*"abcdefghi", "};"]),
        }
    )
    equals = choice([*[" = ", "\n = \n"] * 5, "="])
    leading_script = choice(
        [*[""] * 9, "<script>use(window.__INITIAL_STATE__)</script>"]
    )
    commented_script = (
        '<!-- <script>window.__INITIAL_STATE__ = {"mcats": [{}]};</script> -->'
    )
    link = f'<a href="{choice(LISTING_PAGES[:4])}">Leaf</a>'
    return f"{link}{commented_script}{leading_script}<SCRIPT>window.__INITIAL_STATE__{equals}{state}; x = {{}};</SCRIPT>"


def _generate_listing_page(random: Random) -> str:
    choice = random.choice

    def render_card() -> str:
        name = choice(
            ["<h3> Steel <b>Pipe</b> </h3>", "<H3>Tap &#8377;</H3>", "<h3></h3>", ""]
        )
        anchor_tag = f'<a title="a > b" href=" /item/{random.randrange(40)} ">'
        link = choice([*[f"{anchor_tag}{name}</a>"] * 4, f"<a>{name}</a>", name])
        price_classes = choice(
            ["prc cp tcur", "prc cp tcur", " prc  cp tcur", "cp prc tcur"]
        )
        price = f'<span class="{price_classes}">{choice(PRICES) or ""}<span> </span><i>/ Kg</i></span>'
        card_classes = choice(["mListPrc", "top mListPrc", "mListPrc", "mlistprc"])
        return f'<li class="{card_classes}">{link}{price}<p>Seller'

    def render_container(inner_html: str = "") -> str:
        classes = choice([*["absltdiv bgw"] * 6, "bgw absltdiv"])
        return f'<div class="{classes}"><ul>{render_card()}{render_card()}{render_card()}</ul>{inner_html}</div>'

    next_link = (
        f'<a rel="nofollow next" href="{random.randrange(32)}.html#list">Next</a>'
    )
    links = f'<a rel=next href=" "></a>{choice([next_link] * 9 + [""])}<a href="tel:1">Call</a>'
    page = f"<script>'{render_container()}'</script><h1>Leaf</h1>{render_container(choice(['', render_container()]))}{links}"
    return page[: choice([*[len(page)] * 9, random.randrange(len(page))])]


def _generate_files(random: Random, columns: list[str], make_row) -> list[tuple]:
    def make_json_lines() -> list[str]:
        records = [dict(zip(columns, make_row())) for _ in range(4)]
        records[1] |= {
            columns[-2]: random.choice([1200, 12345678.5, True]),
            "debug": {columns[0]: "inner"},
        }
        del records[2][random.choice(columns)]
        return [
            json.dumps(record, ensure_ascii=random.random() < 0.5) for record in records
        ]

    def make_json_array(newline: str = "\n") -> str:
        return f"[{newline}" + f",{newline}".join(make_json_lines()) + f"{newline}]"

    contents_by_path = {
        "w1/plain.json": make_json_array(),
        "w1/_hidden.json": make_json_array("\r\n"),
        "w1/.dotted.json": make_json_array("\r"),
        "_w2/plain.json": " " + make_json_array() + "\n",
        "w2/twice.json": make_json_array() + make_json_array(),
        "w2/cut.json": make_json_array()[:-25],
        "w2/a b+c%20:दवा.json.json": "\n".join(
            [*make_json_lines(), "WARNING: worker lost", "{} {}", "{},{}"]
        ),
        "w2/_k=v.json": f"[{', '.join(make_json_lines())}]",
        "w2/mixed.json": f"[{make_json_lines()[0]}, 7]",
        "../outside": json.dumps(json.loads(make_json_array()), indent=2),
        "/rooted.json": make_json_lines()[0],
        "w3/empty.json": "",
        "w3/_empty.json": "",
        "w3/none.json": "[]",
        "w3/_SUCCESS": "",
        "w3/.none.json.crc": make_json_array(),
        "_temporary/plain.gz": make_json_array(),
    }
    return [(path, START, text) for path, text in contents_by_path.items()]
