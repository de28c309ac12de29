"""Redacts personally identifiable information (PII) and related terms (Sánchez and Batet, 2016).

Regular expressions detect PII entities. A term's disclosure risk is its pointwise mutual
information (PMI) with an entity in the corpus, divided by the entity's information content: 1 means
the term fully identifies the entity. The implementation uses only native Spark expressions.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.llm import corpus
from shelfwright.llm.expressions import extract_substrings
from shelfwright.operators.skew import join_lookup, salted_join, with_group_size
from shelfwright.session import materialize, drop_scratch_tables

# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long inputs.
PATTERNS = {
    "email": r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
_TERM = r"[\p{L}\p{M}\p{N}]+"
_STEM_LENGTH = 3
_REDACTED = "[REDACTED]"
# Bin size, in characters, for the range join between words and mentions. Does not affect results.
_STRETCH = 200


def sanitize(
    docs: DataFrame, max_disclosure: float = 0.9, min_support: int = 2
) -> DataFrame:
    """Redact PII in ``text``, along with any terms that disclose it.

    A lowercased term co-occurs with an entity when both appear in a document, at any distance. If
    they co-occur in at least ``min_support`` documents and the disclosure risk exceeds
    ``max_disclosure``, the term is masked throughout every document that contains the entity. It is
    generalised to its prefix, or fully redacted if the prefix also exceeds the threshold. Documents
    without entities and null texts are unchanged.

    Adds a ``spans`` array, sorted by start offset and then in ``KINDS`` order. Each span has a
    ``kind``, ``start`` and ``end`` offsets in input code points, and a ``replacement``. Entities
    may overlap. See ``corpus`` for the handling of ID edge cases and other columns. Empty input
    produces empty output.
    """
    docs = corpus.documents(docs)
    texts = corpus.select_texts(docs)
    mentions = materialize(_find_mentions(texts), "mentions")
    doc_entities = mentions.select("doc_id", "entity").distinct()
    doc_entities = with_group_size(doc_entities, ["entity"], "with_entity")
    entities = materialize(
        doc_entities.filter(F.col("with_entity") >= min_support), "entities"
    )
    is_risky = partial(_is_disclosure_risk, texts.count(), max_disclosure, min_support)
    pairs = materialize(
        _find_candidate_pairs(texts, entities, min_support, is_risky), "pairs"
    )
    pair_counts = pairs.groupBy("entity", "form", "with_entity", "with_form").count()
    risky_pairs = materialize(pair_counts.filter(is_risky(F.col("count"))), "risks")
    terms_to_redact = materialize(_find_terms_to_redact(pairs, risky_pairs), "hidden")

    placeholder = F.concat(F.lit("["), F.upper("kind"), F.lit("]")).alias("replacement")
    entity_spans = mentions.select("doc_id", "kind", "start", "end", placeholder)
    doc_spans = materialize(
        _collect_document_spans(
            entity_spans.union(_find_term_spans(texts, terms_to_redact, mentions))
        ),
        "spans",
    )
    drop_scratch_tables(mentions, entities, pairs, risky_pairs, terms_to_redact)
    annotated_docs = corpus.annotate(
        docs, corpus.join_side(doc_spans, 40 + 80 * F.size("spans"))
    )
    output_spans = F.transform("spans", lambda span: span.dropFields("resume"))
    return annotated_docs.withColumns(
        {
            "text": F.when(F.isnull("spans"), F.col("text")).otherwise(
                _redacted_text()
            ),
            "spans": F.coalesce(output_spans, F.array()),
        }
    )


def _matches(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Return the ``kind``, ``value``, ``start`` and ``end`` of each pattern's leftmost matches."""
    match_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all("text", F.lit(pattern), 0).alias("value"),
            F.transform(F.split("text", pattern), lambda gap: F.length(gap)).alias(
                "gap"
            ),
        )
        for kind, pattern in patterns.items()
    ]
    exploded_match = F.posexplode(F.arrays_zip("value", "gap")).alias("number", "step")
    matches = (
        texts.select("doc_id", F.inline(F.array(*match_structs)))
        .select("doc_id", "kind", exploded_match)
        .select("doc_id", "kind", "number", "step.*")
        .filter(F.col("value").isNotNull())
    )
    cumulative_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.length("value")).over(cumulative_window)
    matches_with_end = matches.select(
        "doc_id", "kind", "value", end.cast("int").alias("end")
    )
    return matches_with_end.withColumn("start", F.col("end") - F.length("value"))


def _find_mentions(texts: DataFrame) -> DataFrame:
    """Return validated PII matches, with a hash of the kind and normalised value as ``entity``."""
    kind = F.col("kind")
    digits = F.regexp_replace("value", "[^0-9]", "")
    has_valid_octets = F.forall(
        F.split("value", r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    passes_luhn = F.call_function("luhn_check", digits)
    is_valid = (
        F.when(kind == "ip", has_valid_octets)
        .when(kind == "phone", F.length(digits).between(10, 15))
        .when(kind == "card", F.when(F.length(digits).between(14, 19), passes_luhn))
        .otherwise(True)
    )
    normalised_value = F.when(kind.isin("card", "phone"), digits).otherwise(
        F.lower("value")
    )
    valid_matches = _matches(
        texts.filter(F.col("text").rlike("[0-9@]")), PATTERNS
    ).filter(is_valid)
    return valid_matches.withColumn("entity", F.xxhash64(kind, normalised_value)).drop(
        "value"
    )


def _stem(term: Column) -> Column:
    """Generalise a term to a wildcard that represents all terms with the same prefix."""
    return F.concat(F.substring(term, 1, _STEM_LENGTH), F.lit("*"))


def _select_matching_texts(texts: DataFrame, table: DataFrame) -> DataFrame:
    """Return the texts whose ``doc_id`` appears in the materialized ``table``."""
    return texts.join(
        corpus.join_side(table.select("doc_id").distinct(), 16), "doc_id", "semi"
    )


def _extract_term_forms(texts: DataFrame) -> DataFrame:
    """Return one row per document and distinct ``form`` (a lowercased term or its stem)."""
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(_TERM), 0))
    terms = F.transform(words, lambda word: F.lower(word)).alias("terms")
    forms = F.explode_outer(F.array_union("terms", F.transform("terms", _stem))).alias(
        "form"
    )
    return texts.select("doc_id", terms).select("doc_id", forms)


def _is_disclosure_risk(
    documents: int, max_disclosure: float, min_support: int, together: Column
) -> Column:
    """Check whether a form discloses an entity.

    ``together`` is their co-occurrence count and ``documents`` is the corpus size.
    """
    information_content = F.log(F.lit(float(documents)) / F.col("with_entity"))
    pmi = information_content + F.log(together / F.col("with_form"))
    return (together >= min_support) & (
        F.try_divide(pmi, information_content) > max_disclosure
    )


def _find_candidate_pairs(
    texts: DataFrame,
    entities: DataFrame,
    min_support: int,
    is_risky: Callable[[Column], Column],
) -> DataFrame:
    """Pair each ``entity`` with every ``form`` in the same document that could disclose it.

    The co-occurrence count cannot exceed the smaller document frequency, so pairs that are safe
    even at that upper bound are pruned.
    """
    doc_freqs = (
        _extract_term_forms(texts).groupBy("form").agg(F.count("*").alias("with_form"))
    )
    doc_freqs = doc_freqs.filter(F.col("with_form") >= min_support)
    forms = join_lookup(
        _extract_term_forms(_select_matching_texts(texts, entities)),
        doc_freqs,
        ["form"],
    )
    max_cooccurrences = F.least("with_entity", "with_form")
    return salted_join(forms, entities, ["doc_id"]).filter(is_risky(max_cooccurrences))


def _find_terms_to_redact(pairs: DataFrame, risky_pairs: DataFrame) -> DataFrame:
    """Return each ``term`` that discloses an entity in its document, with its ``replacement``."""
    term = F.col("term")
    join_keys = ["entity", "form"]
    terms = pairs.filter(~F.col("form").endswith("*")).select("doc_id", *join_keys)
    risky_terms = join_lookup(terms, risky_pairs, join_keys, "semi").withColumnRenamed(
        "form", "term"
    )
    stems = join_lookup(
        risky_terms.withColumn("form", _stem(term)), risky_pairs, join_keys, "left"
    )
    is_stem_safe = (F.count("with_form") == 0) & (F.length(term) > _STEM_LENGTH)
    return stems.groupBy("doc_id", "term").agg(
        F.when(is_stem_safe, _stem(term)).otherwise(_REDACTED).alias("replacement")
    )


def _find_term_spans(
    texts: DataFrame, terms_to_redact: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Return the spans of ``terms_to_redact``, excluding any that overlap an entity mention."""
    start, end = F.col("start"), F.col("end")
    range_bin = F.explode(
        F.sequence(F.floor(start / _STRETCH), F.floor(end / _STRETCH))
    )
    words = _matches(
        _select_matching_texts(texts, terms_to_redact), {"term": _TERM}
    ).withColumn("term", F.lower("value"))
    occurrences = words.join(terms_to_redact, ["doc_id", "term"])
    binned_mentions = mentions.withColumn("stretch", range_bin).select(
        "doc_id", "stretch", start.alias("begins"), end.alias("ends")
    )
    overlapping = (
        occurrences.withColumn("stretch", range_bin)
        .join(binned_mentions, ["doc_id", "stretch"])
        .filter((end > F.col("begins")) & (start < F.col("ends")))
        .select("doc_id", "start")
    )
    non_overlapping = occurrences.join(overlapping, ["doc_id", "start"], "anti")
    return non_overlapping.select("doc_id", "kind", "start", "end", "replacement")


def _collect_document_spans(spans: DataFrame) -> DataFrame:
    """Collect each document's ``spans`` into a sorted array.

    A span's ``resume`` field is the start offset of the unredacted text that precedes it.
    """
    kind_rank = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    doc_window = Window.partitionBy("doc_id").orderBy("start", kind_rank)
    max_prev_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct("kind", "start", "end", "replacement", "resume").alias("span")
    return (
        spans.withColumn("resume", F.coalesce(max_prev_end, F.lit(0)))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", kind_rank, span)))[
                "span"
            ].alias("spans")
        )
    )


def _redacted_text() -> Column:
    text, spans = F.col("text"), F.col("spans")
    starts = F.array_append(spans["resume"], F.array_max(spans["end"]))
    gaps = extract_substrings(
        text, starts, F.array_append(spans["start"], F.length(text))
    )
    parts = F.zip_with(
        gaps, spans["replacement"], lambda gap, repl: F.concat_ws("", gap, repl)
    )
    return F.array_join(parts, "")
