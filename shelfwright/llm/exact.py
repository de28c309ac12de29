"""Finds exact duplicates with an extendible hash index (Fagin et al., 1979) on shared storage.

The *directory* maps the leading bits of a text's hash key to a *bucket*, which is a key range. An
oversized bucket splits in two, and the directory doubles if the split needs another bit. Each
bucket is handled by a single task, which chains entries with the same key, compares their bytes and
writes the bucket. An index consists of the tables ``directory``, ``buckets`` and ``entries``. Texts
are written once, to ``entries``, and only those with a non-unique key are shuffled to bucket tasks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.llm import arrays, corpus
from shelfwright.llm.words import hash_strings
from shelfwright.operators.skew import join_lookup, prefilter_by_key_hash
from shelfwright.session import materialize, drop_scratch_tables, scratch_path

_ENTRIES = "key long, size long, entry_id long, doc_ids array<long>, text binary"
_BUCKETS = "bucket long, key long, entry_id long, copies long, text_sha256 string, keep_id long"
_ENTRY_OVERHEAD = 64
# Extra bits of directory depth allowed beyond what evenly filled buckets would need.
_SPARE_DEPTH = 3


def exact_duplicates(
    docs: DataFrame,
    index_path: str | None = None,
    bucket_bytes: int = 64 << 20,
    key_bits: int = 63,
) -> DataFrame:
    """Group documents whose texts are equal after ASCII lowercasing, treating null as empty.

    Returns each ``doc_id`` with its ``keep_id`` (the largest id in its group), the ``group_size``,
    a ``kept`` flag and the ``text_sha256`` of the lowercased text. The index is written to
    ``index_path`` for use by ``find_indexed``, or to scratch space by default. The path must not
    already exist. ``bucket_bytes`` and ``key_bits`` do not affect the result. Null and duplicate
    ids are handled by ``corpus.documents``, other columns are ignored, and empty input returns no
    rows.
    """
    spark = docs.sparkSession
    path = index_path or scratch_path(spark, "exact-index")
    hashed_entries = _build_entries(docs, key_bits).withColumn(
        "text_sha256", F.sha2("text", 256)
    )
    hashed_entries.write.parquet(f"{path}/entries")
    entries = _read_entries(spark, path)
    _build_bucket_directory(entries, bucket_bytes, key_bits).write.parquet(
        f"{path}/directory"
    )
    key_counts = entries.groupBy("key").count()
    shared_keys = materialize(
        key_counts.filter(F.col("count") > 1).select("key"), "shared-keys"
    )
    doc_count = F.size("doc_ids").cast("long").alias("copies")
    entries_with_counts = entries.select(
        "key", "entry_id", doc_count, "text_sha256", "text"
    )
    (
        _with_bucket(_null_unique_key_texts(entries_with_counts, shared_keys), path)
        .select("bucket", *entries_with_counts.columns)
        .repartition("bucket")
        .sortWithinPartitions("key", F.desc("entry_id"))
        .mapInArrow(_resolve_collisions, _BUCKETS)
        .write.parquet(f"{path}/buckets")
    )
    drop_scratch_tables(shared_keys)

    buckets = _read_buckets(spark, path)
    group_sizes = buckets.groupBy("keep_id").agg(F.sum("copies").alias("group_size"))
    digests = _filter_canonical_entries(buckets).select("keep_id", "text_sha256")
    resolved = _explode_doc_ids(entries, "entry_id").join(
        buckets.select("entry_id", "keep_id"), "entry_id"
    )
    is_canonical = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return join_lookup(
        resolved, group_sizes.join(digests, "keep_id"), ["keep_id"]
    ).select("doc_id", "keep_id", "group_size", is_canonical, "text_sha256")


def find_indexed(docs: DataFrame, index_path: str) -> DataFrame:
    """Return the ``doc_id`` and matching ``keep_id`` of each document whose text is indexed."""
    spark = docs.sparkSession
    key_bits = spark.read.parquet(f"{index_path}/directory").first()["key_bits"]
    canonical = _filter_canonical_entries(_read_buckets(spark, index_path)).select(
        "bucket", "entry_id", "keep_id"
    )
    texts = _read_entries(spark, index_path).select("key", "entry_id", "text")
    index_entries = texts.join(corpus.join_side(canonical, 32), "entry_id").drop(
        "entry_id"
    )
    query_entries = _with_bucket(_build_entries(docs, key_bits), index_path)
    return _explode_doc_ids(
        query_entries.join(index_entries, ["key", "bucket", "text"]), "keep_id"
    )


def _read_buckets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BUCKETS).parquet(f"{path}/buckets")


def _read_entries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_ENTRIES}, text_sha256 string").parquet(
        f"{path}/entries"
    )


def _filter_canonical_entries(buckets: DataFrame) -> DataFrame:
    return buckets.filter(F.col("entry_id") == F.col("keep_id"))


def _null_unique_key_texts(entries: DataFrame, shared_keys: DataFrame) -> DataFrame:
    """Return all entries, with ``text`` set to null where the key is unique."""
    keys = corpus.join_side(shared_keys, 16)
    colliding_entries = prefilter_by_key_hash(entries, shared_keys, "key").join(
        keys, "key", "semi"
    )
    unique_entries = entries.drop("text").join(keys, "key", "anti")
    return colliding_entries.unionByName(unique_entries, allowMissingColumns=True)


def _explode_doc_ids(entries: DataFrame, group_col: str) -> DataFrame:
    return entries.select(F.explode("doc_ids").alias("doc_id"), group_col)


def _build_entries(docs: DataFrame, key_bits: int) -> DataFrame:
    texts = corpus.select_texts(corpus.documents(docs))
    return corpus.map_chunks(texts, partial(_deduplicate_chunk, key_bits), _ENTRIES)


def _deduplicate_chunk(
    key_bits: int, doc_ids: pa.Array, texts: pa.Array
) -> corpus.Columns:
    """Emit one entry per distinct text, so a bucket task sees a large group only once per chunk."""
    encoded = pc.ascii_lower(texts).cast(pa.binary()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct_texts = encoded.dictionary
    ids = doc_ids.to_numpy()[np.lexsort((doc_ids.to_numpy(), codes))]
    offsets = arrays.sizes_to_offsets(np.bincount(codes))
    keys = (hash_strings(distinct_texts) >> np.uint64(64 - key_bits)).astype(np.int64)
    sizes = (
        pc.binary_length(distinct_texts).to_numpy().astype(np.int64) + _ENTRY_OVERHEAD
    )
    return [
        keys,
        sizes,
        ids[offsets[1:] - 1],
        arrays.to_list_array(ids, offsets),
        distinct_texts,
    ]


def _build_bucket_directory(
    entries: DataFrame, bucket_bytes: int, key_bits: int
) -> DataFrame:
    """Map each ``slot`` (the leading ``depth`` key bits) to a ``bucket``, using aggregate sizes."""
    total_bytes = entries.agg(F.sum("size")).first()[0] or 0
    capacity = min(
        bucket_bytes, total_bytes // corpus.get_shuffle_partitions(entries) + 1
    )
    max_depth = min(key_bits, (total_bytes // capacity).bit_length() + _SPARE_DEPTH)
    slot = F.shiftright("key", key_bits - max_depth).alias("slot")
    slot_totals = entries.groupBy(slot).agg(F.sum("size").alias("load")).toArrow()
    slot_sizes = np.zeros(1 << max_depth, np.int64)
    slot_sizes[slot_totals["slot"].to_numpy()] = slot_totals["load"].to_numpy()

    buckets = split_oversized_buckets(slot_sizes, capacity)
    slots = pa.table({"slot": np.arange(len(buckets)), "bucket": buckets})
    settings = {
        "depth": F.lit(len(buckets).bit_length() - 1),
        "key_bits": F.lit(key_bits),
    }
    return entries.sparkSession.createDataFrame(slots).withColumns(settings)


def split_oversized_buckets(slot_sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Build a directory from a single bucket by splitting buckets that exceed ``capacity``.

    Splitting stops at the resolution of ``slot_sizes``. A bucket's id is a 1 bit followed by the
    bit prefix of its keys.
    """
    buckets = np.ones(1, np.int64)
    while len(buckets) < len(slot_sizes):
        # A bucket shared by several slots was already within capacity when the directory doubled.
        is_oversized = slot_sizes.reshape(len(buckets), -1).sum(axis=1) > capacity
        if not is_oversized.any():
            break
        child_buckets = 2 * buckets[:, None] + [0, 1]
        buckets = np.where(
            is_oversized[:, None], child_buckets, buckets[:, None]
        ).reshape(-1)
    return buckets


def _with_bucket(entries: DataFrame, path: str) -> DataFrame:
    directory = entries.sparkSession.read.parquet(f"{path}/directory")
    depth, key_bits = directory.select("depth", "key_bits").first()
    slots = corpus.join_side(directory.select("slot", "bucket"), 24)
    return entries.withColumn("slot", F.shiftright("key", key_bits - depth)).join(
        slots, "slot"
    )


def _resolve_collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set each entry's ``keep_id`` to the id of the first entry with the same key and text.

    The input must be sorted by key, then by descending id.
    """
    current_key, chain = None, []
    for batch in batches:
        keep_ids = []
        entries = batch.select(["key", "entry_id", "text"]).to_pydict()
        for key, entry_id, text in zip(*entries.values()):
            if key != current_key:
                current_key, chain = key, []
            keep_id = next(
                (seen_id for seen_text, seen_id in chain if seen_text == text), entry_id
            )
            if keep_id == entry_id:
                chain.append((text, entry_id))
            keep_ids.append(keep_id)
        yield batch.drop_columns("text").append_column(
            "keep_id", pa.array(keep_ids, pa.int64())
        )
