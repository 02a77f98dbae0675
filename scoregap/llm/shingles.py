"""Hash word shingles and count how many of each document's shingles also occur in other documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoregap.llm.batches import (
    to_list_array,
    dictionary_encode_lists,
    map_texts,
    position_in_run,
    mark_run_starts,
    chunk_texts,
    sanitize_text,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Each hash range covers the shingles of at most about this much text. The minimum range count keeps all cores busy.
_SCREENED_BYTES = 8 * 2**20
_MIN_HASH_RANGES = 256

_COUNTS_SCHEMA = "doc_id long, n_shingles long, n_shared long"


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of each text's distinct shingles, sorted by hash and then row.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_size` words
    produces a single shingle of all its words; a text with no words produces none.
    """
    rows, codes, vocabulary = dictionary_encode_lists(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    )
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[codes]
    remaining_words = np.cumsum(np.bincount(rows))[rows] - np.arange(len(rows))
    hashes = np.zeros(len(word_hashes), np.uint64)
    for offset in range(shingle_size):
        hashes = (
            hashes ^ np.roll(word_hashes, -offset) * (remaining_words > offset)
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    is_shingle_start = (remaining_words >= shingle_size) | mark_run_starts(rows)
    rows = rows[is_shingle_start]
    hashes = hashes[is_shingle_start].view(np.int64)
    order = np.argsort(hashes, kind="stable")
    rows, hashes = rows[order], hashes[order]
    is_first = mark_run_starts(hashes, rows)
    return rows[is_first], hashes[is_first]


def shingle_set(text: Column | str, shingle_size: int) -> Column:
    """Return the sorted hashes of a text's distinct shingles."""

    def build_shingle_sets(texts: pa.Array) -> pa.ListArray:
        rows, hashes = hash_shingles(texts, shingle_size)
        return to_list_array(
            hashes[np.argsort(rows, kind="stable")],
            np.bincount(rows, minlength=len(texts)),
        )

    return map_texts(build_shingle_sets, text, "array<bigint>")


def _partition_by_hash_range(
    doc_ids: np.ndarray, texts: pa.Array, shingle_size: int, range_count: int
) -> pa.RecordBatch:
    """Group a chunk's shingles into one row per hash range, with their truncated hashes and document ids.

    Two documents are enough to show that a shingle is shared, so at most two occurrences per chunk are shuffled and
    the rest are counted locally. These partial counts and each document's shingle count are spread across the rows.
    """
    rows, hashes = hash_shingles(texts, shingle_size)
    should_shuffle = position_in_run(hashes) < 2
    local_counts = [
        doc_ids,
        *(
            np.bincount(indices, minlength=len(doc_ids))
            for indices in (rows, rows[~should_shuffle])
        ),
    ]
    rows, hashes = rows[should_shuffle], hashes[should_shuffle]
    range_ids = ((hashes >> 32) + 2**31) * range_count >> 32
    order = np.argsort(range_ids << 32 | rows)
    used_ranges, lengths = (
        np.unique(range_ids, return_counts=True)
        if len(range_ids)
        else np.zeros((2, 1), np.int64)
    )
    docs_per_range = np.bincount(
        np.arange(len(doc_ids)) % len(used_ranges), minlength=len(used_ranges)
    )
    return pa.record_batch(
        {
            "hash_range": used_ranges,
            "tags": to_list_array(hashes[order].astype(np.int32), lengths),
            "holders": to_list_array(doc_ids[rows[order]], lengths),
            "tallies": to_list_array(
                pa.StructArray.from_arrays(
                    local_counts, ["doc_id", "n_shingles", "n_shared"]
                ),
                docs_per_range,
            ),
        }
    )


def _count_range_shingles(hash_range: pa.Table) -> pa.Table:
    hashes, doc_ids = (
        pc.list_flatten(hash_range[name]).to_numpy() for name in ("tags", "holders")
    )
    order = np.argsort(hashes)
    is_first = mark_run_starts(hashes[order])
    matched_ids, shared_counts = np.unique(
        doc_ids[order[~(is_first & np.roll(is_first, -1))]], return_counts=True
    )
    matches = pa.table(
        {
            "doc_id": matched_ids,
            "n_shingles": np.zeros_like(matched_ids),
            "n_shared": shared_counts,
        }
    )
    local_counts = pc.list_flatten(hash_range["tallies"]).flatten()
    return pa.concat_tables([matches, pa.table(local_counts, matches.column_names)])


def count_shared_shingles(
    documents: DataFrame, shingle_size: int, corpus_bytes: int
) -> DataFrame:
    """Return `n_shingles` per `doc_id`, and `n_shared`, an upper bound on how many also occur in other documents.

    This is the only step that shuffles every shingle, so hashes are truncated to 32 bits. Hash collisions and
    duplicate rows can inflate `n_shared` but never lower it. The number of hash ranges scales with `corpus_bytes`.
    """
    range_count = max(corpus_bytes // _SCREENED_BYTES, _MIN_HASH_RANGES)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in (batch.columns for batch in batches):
            for chunk in chunk_texts(texts):
                yield _partition_by_hash_range(
                    doc_ids[chunk].to_numpy(), texts[chunk], shingle_size, range_count
                )

    schema = f"hash_range long, tags array<int>, holders array<long>, tallies array<struct<{_COUNTS_SCHEMA}>>"
    partitioned = documents.select("doc_id", sanitize_text("text")).mapInArrow(
        partition_shingles, schema
    )
    partial_counts = partitioned.groupBy("hash_range").applyInArrow(
        _count_range_shingles, _COUNTS_SCHEMA
    )
    return partial_counts.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), F.sum("n_shared").alias("n_shared")
    )
