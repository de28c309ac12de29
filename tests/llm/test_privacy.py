"""Test PII sanitisation against a regex and co-occurrence reference. All personal data is synthetic."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

from shelfwright.llm import privacy, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    Texts,
    collect_by_doc_id,
    create_docs_df,
    generate_text,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_entities(text: str | None) -> list[tuple]:
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            luhn_sum = sum(
                sum(divmod(int(d) * (1 + i % 2), 10))
                for i, d in enumerate(digits[::-1])
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                canonical_value = (
                    digits if kind in ("card", "phone") else match[0].lower()
                )
                spans.append((kind, *match.span(), (kind, canonical_value)))
    return sorted(spans, key=lambda span: span[1])


def find_identifying_terms(texts: Texts, threshold: float = 0.9) -> dict[int, list]:
    words = {n: list(re.finditer(r"[^\W_]+", text or "")) for n, text in texts.items()}
    spans = {n: find_entities(text) for n, text in texts.items()}
    pairs = {
        (n, span[3], word[0].lower())
        for n in texts
        for span in spans[n]
        for word in words[n]
    }
    pair_counts = Counter((entity, term) for _, entity, term in pairs)
    entity_doc_freq = Counter(
        entity for n in texts for entity in {span[3] for span in spans[n]}
    )
    term_doc_freq = Counter(
        term for n in texts for term in {word[0].lower() for word in words[n]}
    )

    def is_identifying(entity: tuple, term: str) -> bool:
        lift = (
            len(texts)
            * pair_counts[entity, term]
            / entity_doc_freq[entity]
            / term_doc_freq[term]
        )
        self_information = math.log(len(texts) / entity_doc_freq[entity])
        return (
            pair_counts[entity, term] >= 2
            and math.log(lift) > threshold * self_information
        )

    identifying_terms = {
        (n, term) for n, entity, term in pairs if is_identifying(entity, term)
    }
    return {
        n: [
            ("term", *word.span())
            for word in words[n]
            if (n, word[0].lower()) in identifying_terms
            and not any(
                word.end() > span[1] and word.start() < span[2] for span in spans[n]
            )
        ]
        for n in texts
    }


def test_detects_entities_in_random_and_very_long_text(spark):
    rng = random.Random(8)
    fragments = [
        *"0123456789..-- @+()a_é😀\n",
        "4111 1111 1111 1111",
        "a@b.co",
        "1.2.3.4",
        "+1 555 010",
    ]
    texts = {n: "".join(rng.choices(fragments, k=80)) for n in range(300)}
    boundary_cases = ["a@b.c+d@e.f", "1.2.3.256.1.1", "000000000001.2.3.4"]
    texts |= dict(enumerate(EDGE_CASE_TEXTS + boundary_cases, 300))
    expected = {
        n: [span[:3] for span in find_entities(text)] for n, text in texts.items()
    }
    texts |= {
        900: "7" * 300_000,
        901: "a@" + "b." * 50_000 + "c",
        902: "1.1.1.1 " * 20_000,
    }
    expected |= {900: [], 901: [("email", 0, 100_003)]}
    expected[902] = [("ip", start, start + 7) for start in range(0, 160_000, 8)]
    actual = collect_by_doc_id(
        privacy.sanitize(create_docs_df(spark, texts), 1.1), "spans", "text"
    )
    assert {n: [span[:3] for span in row[0]] for n, row in actual.items()} == expected
    assert actual[902][1] == "[IP] " * 20_000
    assert all(text == texts[n] for n, (spans, text) in actual.items() if not spans)


def test_identifying_terms_are_generalised_or_redacted(spark):
    rng = random.Random(3)
    texts = {n: f"the bakery at {generate_text(rng, 20)}" for n in range(60)}
    texts[100] = "Zyxor the Bakerman at z@mail.example é zyxor"
    texts[101] = "😀 Z@mail.example Bakerman Zyxor once +1 4111 1111 1111 17"
    actual = collect_by_doc_id(privacy.sanitize(create_docs_df(spark, texts)), "text")
    assert actual[100] == ("[REDACTED] the bak* at [EMAIL] é [REDACTED]",)
    assert actual[101][0].startswith("😀 [EMAIL] bak* [REDACTED] once [PHONE]")
    assert all(actual[n] == (texts[n],) for n in range(60))


def test_identifying_terms_are_redacted_at_any_distance_from_entity(spark):
    # The messages, names and addresses are synthetic.
    body = "thanks for the order " * 60
    texts = {n: f"Dear {body}" for n in range(60)}
    texts |= {n: f"Dear Zyxor {body} z@mail.example" for n in (100, 101)}
    texts |= {n: f"{body} Quillon q@post.example" for n in (102, 103)}
    texts[104] = f"Quillon {body} q@post.example"
    expected = texts | {n: f"Dear [REDACTED] {body} [EMAIL]" for n in (100, 101)}
    expected |= {n: f"{body} [REDACTED] [EMAIL]" for n in (102, 103)}
    expected[104] = f"[REDACTED] {body} [EMAIL]"
    actual = collect_by_doc_id(privacy.sanitize(create_docs_df(spark, texts)), "text")
    assert {n: text for n, (text,) in actual.items()} == expected


def test_personal_data_query_matches_reference_on_sample(
    spark, sample_dir, sample_texts
):
    def format_spans(spans: list) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end, *_ in spans)

    term_spans = find_identifying_terms(sample_texts)
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        entity_spans = find_entities(text)
        counts = [
            sum(span[0] == kind for span in entity_spans) for kind in REFERENCE_PATTERNS
        ]
        spans = sorted(entity_spans + term_spans[doc_id], key=lambda span: span[1])
        expected.append(
            (
                doc_id,
                *counts,
                sha256(format_spans(entity_spans).encode()).hexdigest(),
                format_spans(spans),
            )
        )
    assert any(term_spans.values())
    assert (
        sorted(map(tuple, queries.personal_data(spark, sample_dir).collect()))
        == expected
    )
