"""Detects benchmark items in training documents using BM25 retrieval and overlap verification.

Items are indexed by word n-grams. Each document passage is run as a query, and block-max WAND
retrieves every item that scores high enough to be a potential leak. The index is split into
size-bounded shards that are broadcast, so the documents are never shuffled.
"""

import re
from collections.abc import Iterator
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm import arrays, bm25, corpus, wand
from shelfwright.llm.words import ngram_hashes, ngram_starts, hash_strings, split_words
from shelfwright.operators.skew import join_lookup, running_total
from shelfwright.session import materialize, drop_scratch_tables

_WORD = re.compile(r"[^\W_]+")
_ITEMS_SCHEMA = "entry string, item_id long, question_words long, words array<long>, terms array<long>"
_LEAKS_SCHEMA = (
    "doc_id long, item_id long, passage_start long, score double, "
    "question_overlap double, answer_overlap double"
)
_EPSILON = 1e-9
# Each item's index weights are normalized by the minimum score that a leak of it can have.
_THRESHOLD = 1 - _EPSILON


class LeakCriteria(NamedTuple):
    """Thresholds for classifying a passage as a leak of a benchmark item.

    Terms are n-grams of ``term_words`` words. An item has leaked if the shared terms cover at least
    ``min_overlap`` of the words in its question or answer, and at least ``min_words`` words (or all
    of a shorter item). An excerpt of ``excerpt_words`` consecutive words is also a leak, regardless
    of the overlap ratio. Retrieval has no false negatives under these criteria.
    """

    term_words: int = 3
    min_overlap: float = 0.5
    min_words: int = 10
    excerpt_words: int = 13


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split ``text`` into question and answer, using the last line or sentence as the answer."""
    pattern = r"(?s)^(.*(?:[.?!]\s|\n))(\s*\S.*)$"
    question, answer = (
        F.nullif(F.regexp_extract("text", pattern, n), F.lit("")) for n in (1, 2)
    )
    return benchmark.select(
        "item_id",
        F.coalesce(question, "text").alias("question"),
        answer.alias("answer"),
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Add a ``leaks`` array (see ``find_leaks``) and a ``contaminated`` flag to each document.

    Other columns are handled as described in ``corpus.annotate``.
    """
    docs = corpus.documents(docs)
    leaks = find_leaks(docs, items, criteria)
    leak_array = F.sort_array(F.collect_list(F.struct(*leaks.columns[1:]))).alias(
        "leaks"
    )
    leaks_by_doc = materialize(leaks.groupBy("doc_id").agg(leak_array), "leaks")
    annotated = corpus.annotate(
        docs, corpus.join_side(leaks_by_doc, 40 + 56 * F.size("leaks"))
    )
    return annotated.withColumns(
        {
            "contaminated": F.col("leaks").isNotNull(),
            "leaks": F.coalesce("leaks", F.array()),
        }
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    shard_words: int = 1 << 19,
) -> DataFrame:
    """Return the highest-scoring passage for each document and leaked benchmark item.

    ``items`` has the columns ``item_id``, ``question`` and ``answer``. Words are case-folded runs
    of letters and digits. Passages overlap by half and are twice as long as the longest item, so
    every occurrence fits within one passage. Ties go to the earliest passage.

    Null texts are treated as empty, and an empty question or answer has a null overlap. Items with
    a null id or fewer words than a term never match. Duplicate items count once, and distinct items
    that share an id are all searched. Null and duplicate document ids are handled by
    ``corpus.documents``, and other columns are ignored. If either input is empty, no rows are
    returned. ``shard_words`` does not affect the result.
    """
    texts = corpus.select_texts(corpus.documents(docs))
    entries = materialize(_tokenize_items(items, criteria.term_words), "items")
    length = F.size("terms")
    num_items, mean_length, max_length = entries.agg(
        F.count("*"), F.avg(length), F.max(length)
    ).first()
    shards = materialize(_build_index_shards(entries, shard_words), "item-shards")

    results = [docs.sparkSession.createDataFrame([], _LEAKS_SCHEMA).limit(0)]
    for (shard_id,) in shards.select("shard").distinct().collect():
        shard = shards.filter(F.col("shard") == shard_id).toArrow()
        index = _index(shard, num_items, mean_length, criteria)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
        search = partial(
            _search_shard,
            broadcast_index,
            criteria,
            max_length + criteria.term_words - 1,
        )
        results.append(
            materialize(corpus.map_chunks(texts, search, _LEAKS_SCHEMA), "leaks")
        )
        broadcast_index.destroy()
    drop_scratch_tables(entries, shards)
    details = F.struct("passage_start", "score", "question_overlap", "answer_overlap")
    best_match = F.max_by(
        details, F.struct("score", -F.col("passage_start"), details)
    ).alias("best")
    grouped_leaks = reduce(DataFrame.union, results).groupBy("doc_id", "item_id")
    return grouped_leaks.agg(best_match).select("doc_id", "item_id", "best.*")


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes, ignoring case and punctuation, and each text's offsets into them."""
    tokenized = split_words(texts)
    words = [
        _WORD.findall(token.casefold())
        for token in tokenized.vocabulary.to_numpy(False)
    ]
    word_lists = pa.array(words, pa.list_(pa.string()))
    return tokenized.replace(
        pa.ListArray.from_arrays(word_lists.offsets, hash_strings(word_lists.flatten()))
    )


def _tokenize_items(items: DataFrame, term_words: int) -> DataFrame:
    question, answer = (F.coalesce(name, F.lit("")) for name in ("question", "answer"))
    distinct_items = (
        items.filter(F.col("item_id").isNotNull())
        .select(
            F.col("item_id").cast("long"),
            question.alias("question"),
            F.concat_ws(" ", question, answer).alias("text"),
        )
        .distinct()
    )
    keyed_items = distinct_items.withColumn(
        "entry", F.sha2(F.to_json(F.struct("*")), 256)
    )
    entries = corpus.map_chunks(
        keyed_items, partial(_tokenize_item_chunk, term_words), _ITEMS_SCHEMA
    )
    return entries.filter(F.size("terms") > 0)


def _tokenize_item_chunk(
    term_words: int,
    item_ids: pa.Array,
    questions: pa.Array,
    texts: pa.Array,
    entries: pa.Array,
) -> corpus.Columns:
    hashes, offsets = _hash_words(texts)
    starts, item_indices = ngram_starts(offsets, term_words)
    term_offsets = arrays.sizes_to_offsets(
        np.bincount(item_indices, minlength=len(texts))
    )
    return [
        entries,
        item_ids,
        np.diff(_hash_words(questions)[1]),
        arrays.to_list_array(hashes.view(np.int64), offsets),
        arrays.to_list_array(
            ngram_hashes(hashes, term_words)[starts].view(np.int64), term_offsets
        ),
    ]


def _build_index_shards(entries: DataFrame, shard_words: int) -> DataFrame:
    """Add ``shard`` and ``postings`` to each entry. ``holders`` is the global document frequency."""
    term_freqs = entries.select("entry", F.explode("terms").alias("term"))
    term_freqs = term_freqs.groupBy("entry", "term").count()
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("holders"))
    postings = join_lookup(term_freqs, doc_freqs, ["term"]).groupBy("entry")
    postings = postings.agg(
        F.collect_list(F.struct("term", "count", "holders")).alias("postings")
    )
    with_totals = running_total(
        entries, [], F.substring("entry", 1, 3), "entry", F.size("words")
    )
    shard = F.floor(F.col("running") / shard_words).alias("shard")
    return with_totals.join(postings, "entry").select(
        shard, "item_id", "question_words", "words", "postings"
    )


def _index(
    shard: pa.Table, num_items: int, mean_length: float, criteria: LeakCriteria
) -> dict:
    """Build a shard's inverted index, containing its posting lists and the words of its items.

    An item's weights sum to 1 when multiplied by its entry in ``least_scores``.
    """
    postings = shard["postings"].combine_chunks()
    words = shard["words"].combine_chunks()
    terms, term_freqs, doc_freqs = (
        field.to_numpy() for field in postings.flatten().flatten()
    )
    item_indices = postings.value_parent_indices().to_numpy()
    weights = bm25.inverse_document_frequency(
        doc_freqs, num_items
    ) * bm25.term_frequency_weight(
        term_freqs, np.bincount(item_indices, term_freqs)[item_indices], mean_length
    )
    weights /= np.bincount(item_indices, weights)[item_indices]

    terms = terms.view(np.uint64)
    hashes = words.flatten().to_numpy().view(np.uint64)
    word_offsets = arrays.sizes_to_offsets(words.value_lengths().to_numpy())
    starts, ngram_items = ngram_starts(word_offsets, criteria.term_words)
    ngram_order = np.lexsort(
        (ngram_hashes(hashes, criteria.term_words)[starts], ngram_items)
    )
    term_order = np.lexsort((terms, item_indices))
    ngram_weights = np.empty(len(ngram_order))
    ngram_weights[ngram_order] = np.repeat(
        (weights / term_freqs)[term_order], term_freqs[term_order]
    )
    question_words = shard["question_words"].to_numpy()
    by_item = zip(
        np.split(ngram_weights, arrays.run_offsets(ngram_items)[1:-1]), question_words
    )
    min_scores = np.array([_score_lower_bound(*item, criteria) for item in by_item])
    return wand.build_postings(
        terms, item_indices, weights / min_scores[item_indices]
    ) | {
        "item_ids": shard["item_id"].to_numpy(),
        "least_scores": min_scores,
        "question_words": question_words,
        "words": hashes,
        "word_bounds": word_offsets,
    }


def _score_lower_bound(
    ngram_weights: np.ndarray, question_words: int, criteria: LeakCriteria
) -> float:
    """Return a lower bound on the score of any passage that ``_verify_leak`` accepts for an item.

    ``ngram_weights`` holds the item's term weights in text order. A repeated term scores once, so
    its weight is split across its occurrences. Each occurrence covers at most ``term_words`` words.
    """
    ngram_size = criteria.term_words

    def min_cover_score(num_words: float, weights: np.ndarray) -> float:
        return np.sort(weights)[: max(ceil(num_words / ngram_size - _EPSILON), 1)].sum()

    item_words = len(ngram_weights) + ngram_size - 1
    question = question_words, ngram_weights[:question_words]
    answer = (
        item_words - question_words,
        ngram_weights[max(question_words - ngram_size + 1, 0) :],
    )
    part_score = min(
        min_cover_score(criteria.min_overlap * n, w) for n, w in (question, answer) if n
    )
    overlap_score = max(
        part_score, min_cover_score(min(criteria.min_words, item_words), ngram_weights)
    )
    excerpt_terms = max(criteria.excerpt_words - ngram_size + 1, 1)
    if excerpt_terms > len(ngram_weights):
        return overlap_score
    return min(
        overlap_score, np.convolve(ngram_weights, np.ones(excerpt_terms), "valid").min()
    )


def _search_shard(
    shard: Broadcast,
    criteria: LeakCriteria,
    stride: int,
    doc_ids: pa.Array,
    texts: pa.Array,
) -> corpus.Columns:
    index = shard.value
    ids = doc_ids.to_numpy()
    leaks = []
    for text_idx, start, term_ids in _find_candidate_passages(
        index, criteria, stride, texts
    ):
        for item_idx, score in wand.retrieve(index, term_ids, _THRESHOLD):
            if overlaps := _verify_leak(
                index, item_idx, index["terms"][term_ids], criteria
            ):
                item_id = index["item_ids"][item_idx]
                score = score * index["least_scores"][item_idx]
                leaks.append(
                    (ids[text_idx], item_id, start, round(score, 9), *overlaps)
                )
    return list(zip(*leaks))


def _find_candidate_passages(
    index: dict, criteria: LeakCriteria, stride: int, texts: pa.Array
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Treat each passage as a query and run WAND's first step, vectorized over all passages.

    A query has no pivot, and is pruned, if its terms' maximum weights sum to less than the
    threshold. Yields the text index, starting word offset and term ids of each remaining passage.
    """
    hashes, offsets = _hash_words(texts)
    starts, text_indices = ngram_starts(offsets, criteria.term_words)
    ngrams = ngram_hashes(hashes, criteria.term_words)[starts]
    vocabulary = index["terms"]
    positions = np.minimum(np.searchsorted(vocabulary, ngrams), len(vocabulary) - 1)
    hits = np.flatnonzero(vocabulary[positions] == ngrams)
    starts = starts[hits]
    text_starts = offsets[text_indices[hits]]
    prev_passages = np.maximum(
        starts - (starts - text_starts) % stride - stride, text_starts
    )
    passages = np.concatenate([starts - (starts - text_starts) % stride, prev_passages])
    pairs = np.unique(passages * len(vocabulary) + np.tile(positions[hits], 2))
    passages, term_ids = np.divmod(pairs, len(vocabulary))
    query_offsets = arrays.run_offsets(passages)
    upper_bounds = np.add.reduceat(index["peaks"][term_ids], query_offsets[:-1])
    for i in np.flatnonzero(upper_bounds >= _THRESHOLD):
        start = passages[query_offsets[i]]
        text_idx = np.searchsorted(offsets, start, "right") - 1
        yield text_idx, start - offsets[text_idx], term_ids[
            query_offsets[i] : query_offsets[i + 1]
        ]


def _verify_leak(
    index: dict, item_idx: int, shared_terms: np.ndarray, criteria: LeakCriteria
) -> list | None:
    """Return the question and answer overlap ratios, or None if ``shared_terms`` is not a leak."""
    words = index["words"][slice(*index["word_bounds"][item_idx : item_idx + 2])]
    matched = np.isin(ngram_hashes(words, criteria.term_words), shared_terms)
    covered = np.convolve(matched, np.ones(criteria.term_words)) > 0
    parts = np.split(covered, [index["question_words"][item_idx]])
    overlaps = [float(part.mean()) if len(part) else None for part in parts]
    has_min_words = covered.sum() >= min(criteria.min_words, len(words))
    max_overlap = max(overlap or 0 for overlap in overlaps)
    longest_run = (
        np.diff(np.flatnonzero(~np.pad(matched, 1))).max() + criteria.term_words - 2
    )
    is_excerpt = longest_run >= criteria.excerpt_words
    return (
        overlaps
        if is_excerpt or (has_min_words and max_overlap >= criteria.min_overlap)
        else None
    )
