"""Small synthetic test corpora with duplicates, shared passages and edge-case rows."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Texts = dict[int, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "ONE",
    "one two",
    " One\ttwo\x0b",
    "Ärger ärger 😀 a\xa0b",
    "ärger ärger 😀 a\xa0b",
    "la " * 300,
    "tick tock " * 90,
    "\n\nsame line here\n\nsame line here\r\nhere line same\n",
]
EDGE_CASE_ROWS = [
    (1, "x y z"),
    (1, "x y z"),
    (2, "a"),
    (2, "x y z"),
    (3, None),
    (4, ""),
    (None, "q"),
]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal or output columns."""
    names = "row rank size tokens score spans leaks removed_lines n_words shard component_id a.b"
    return docs.select("*", *(F.lit(name).alias(name) for name in names.split()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 3000) -> str:
    """Generate text with highly skewed word frequencies and about 12 words per line."""
    words = (f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))
    return "".join(
        word + ("\n" if rng.random() < 0.08 else " ") for word in words
    ).strip()


def make_near_duplicate(rng: random.Random, text: str, num_edits: int) -> str:
    """Create a near-duplicate by randomly replacing, dropping or repeating words."""
    words = text.split(" ")
    for _ in range(min(num_edits, len(words) - 1)):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[f"new{rng.randrange(400)}"], [], [words[index]] * 2]
        )
    return " ".join(words)


def generate_corpus_with_duplicates(seed: int, num_originals: int = 40) -> Texts:
    """Generate texts with exact duplicates, near-duplicate chains and clusters, and boilerplate."""
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randrange(3, 220)) for _ in range(num_originals)]
    passage, cluster_text, chain_text = (
        generate_text(rng, 45),
        generate_text(rng, 90),
        generate_text(rng, 120),
    )
    texts += [
        f"{generate_text(rng, rng.randrange(40))}\n{passage}\n{generate_text(rng, 9)}"
        for _ in range(25)
    ]
    texts += [
        make_near_duplicate(rng, cluster_text, rng.randrange(4)) for _ in range(150)
    ]
    texts += [f"{cluster_text} serial{number}" for number in range(6)]
    texts += [
        f"{passage} a{number} b{number} c{number} d{number}" for number in range(4)
    ]
    texts += [chain_text := make_near_duplicate(rng, chain_text, 1) for _ in range(25)]
    texts += [
        make_near_duplicate(rng, rng.choice(texts), rng.randrange(5)) for _ in range(50)
    ]
    texts += (
        [rng.choice(texts).upper() for _ in range(5)]
        + EDGE_CASE_TEXTS * 2
        + [generate_text(rng, 40_000)]
    )
    return dict(zip(rng.sample(range(-100, 5000), len(texts)), texts))


def create_docs_df(spark: SparkSession, texts: Texts) -> DataFrame:
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string")


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id
