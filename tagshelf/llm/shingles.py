"""Compute the shingle sets of a corpus and the corpus-wide frequency of each shingle.

Exploding to one row per shingle would produce far more data than the input text. Instead, documents are
hash-partitioned into fixed-size blocks, and shingles into the same number of buckets. Each block sends its counts to
each bucket as one packed message and receives the totals in the same order. This limits skew: a bucket receives at
most one count per block for a shingle, however frequent it is.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagshelf.llm.arrays import (
    HASH_MULTIPLIER,
    mix64,
    lengths_to_offsets,
    pack_binary,
    find_run_offsets,
    hash_spans,
    unpack_binary,
    find_word_spans,
)
from tagshelf.llm.corpus import (
    ROW_OVERHEAD_BYTES,
    checkpoint_and_clean_shuffle,
    document_key,
    null_to_empty,
)
from tagshelf.llm.signatures import PrefixFilterScheme, quantize_frequencies
from tagshelf.llm.tasks import (
    ColumnBatch,
    get_field_ddl,
    map_cogroups,
    map_groups,
    slice_batches,
)
from tagshelf.operators.joins import get_shuffle_partitions

_SHINGLE_SUMMARY_SCHEMA = (
    "rows long, size long, set_id binary, signatures array<long>, shared array<long>"
)


def shingle_documents(
    docs_df: DataFrame, width: int, scheme: PrefixFilterScheme, block_bytes: int
) -> DataFrame:
    """Return a checkpointed DataFrame that summarizes each document's shingle set.

    Each row has the ``doc`` key, the set's ``size``, a ``set_id`` (null for an empty set), and the number of input
    ``rows`` it represents.

    Set IDs sort by the number of shingles exclusive to the set, so the lowest ID in a cluster is near its center. If
    a set could match a different set, one of its rows per block also carries its ``signatures`` and its ``shared``
    (non-exclusive) shingles.
    """
    texts_df, num_blocks = _partition_into_blocks(docs_df, block_bytes)
    counts_df = map_groups(
        texts_df,
        "block",
        partial(_count_block_shingles, width=width, buckets=num_blocks),
        "block int, bucket int, keys binary, counts binary",
    )
    counts_df = counts_df.repartitionById(num_blocks, "bucket")
    totals_df = map_groups(
        counts_df, "bucket", _sum_bucket_counts, "block int, bucket int, levels binary"
    )
    totals_df = totals_df.repartitionById(num_blocks, "block")
    schema = f"{get_field_ddl(texts_df, 'doc')}, {_SHINGLE_SUMMARY_SCHEMA}"
    return checkpoint_and_clean_shuffle(
        map_cogroups(
            texts_df,
            totals_df,
            "block",
            partial(_summarise_shingle_sets, width=width, scheme=scheme),
            schema,
        )
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text. Every text must end with whitespace."""
    data, offsets = unpack_binary(pc.ascii_lower(texts))
    starts, ends = find_word_spans(data)
    word_hashes = hash_spans(data, starts, ends)
    word_offsets = np.searchsorted(starts, offsets)
    remaining_words = np.repeat(word_offsets[1:], np.diff(word_offsets)) - np.arange(
        len(word_hashes)
    )
    shingles = word_hashes
    for step in range(1, width):
        shingles = shingles * HASH_MULTIPLIER + np.roll(word_hashes, -step) * (
            remaining_words > step
        )
    shingles = mix64(shingles)
    shingles_per_text = (
        shingles[start:end][: max(end - start - width + 1, 1)]
        for start, end in pairwise(word_offsets.tolist())
    )
    return [
        sorted_hashes[find_run_offsets(sorted_hashes)[:-1]]
        for sorted_hashes in map(np.sort, shingles_per_text)
    ]


def _partition_into_blocks(
    docs_df: DataFrame, block_bytes: int
) -> tuple[DataFrame, int]:
    """Hash-partition the texts into blocks, one per partition, and return them with the block count."""
    texts_df = docs_df.select(
        document_key(),
        F.concat(null_to_empty(), F.lit(" ")).alias("text"),
        F.expr("1L AS rows"),
    )
    size_expr = F.expr(f"sum(octet_length(text) + {ROW_OVERHEAD_BYTES}L) AS bytes")
    sizes_df = texts_df.groupBy("doc").agg(size_expr, F.count("*").alias("n"))
    total_bytes, max_duplicate_bytes = sizes_df.selectExpr(
        "nvl(sum(bytes), 0)", "nvl(max(bytes - bytes div n), 0)"
    ).first()
    if max_duplicate_bytes > block_bytes:
        # Duplicate rows always hash to the same block, so pre-aggregate them before the shuffle to avoid skew.
        texts_df = texts_df.groupBy("doc", "text").agg(F.count("*").alias("rows"))
    num_blocks = max(
        total_bytes // block_bytes + 1, get_shuffle_partitions(docs_df.sparkSession)
    )
    block_id = F.pmod(F.xxhash64("doc"), F.lit(num_blocks)).cast("int")
    return (
        texts_df.withColumn("block", block_id).repartitionById(num_blocks, "block"),
        num_blocks,
    )


def _deduplicate_shingle_sets(
    block: pa.Table, width: int
) -> tuple[list[bytes], dict[bytes, np.ndarray]]:
    """Return the digest of each row's shingle set, and the distinct sets keyed by digest."""
    digests, sets_by_digest = [], {}
    for batch in slice_batches(block.to_batches(), "text", 1 << 18):
        for shingles in compute_shingle_sets(batch["text"], width):
            digests.append(xxhash.xxh3_128_digest(shingles))
            sets_by_digest.setdefault(digests[-1], shingles)
    return digests, sets_by_digest


def _count_block_shingles(block: pa.Table, width: int, buckets: int) -> ColumnBatch:
    """Count the shingles in a block's distinct sets, and pack the counts into one message per bucket.

    The high bits of a shingle's hash select the bucket, and the low bits are its key within that bucket. The few
    shingles that collide on both share a total, which can only overestimate their frequency.
    """
    shingles = np.sort(
        np.concatenate(list(_deduplicate_shingle_sets(block, width)[1].values()))
    )
    run_offsets = find_run_offsets(shingles)
    shingles = shingles[run_offsets[:-1]]
    bucket_ids = ((shingles >> np.uint64(32)).view(np.int64) * buckets) >> 32
    bucket_offsets = find_run_offsets(bucket_ids)
    return {
        "block": pa.repeat(block["block"][0], len(bucket_offsets) - 1),
        "bucket": bucket_ids[bucket_offsets[:-1]],
        "keys": pack_binary(shingles.astype(np.uint32), bucket_offsets),
        "counts": pack_binary(np.diff(run_offsets).astype(np.uint32), bucket_offsets),
    }


def _sum_bucket_counts(messages: pa.Table) -> ColumnBatch:
    keys, offsets = unpack_binary(messages["keys"], np.uint32)
    _, inverse_indices = np.unique(keys, return_inverse=True)
    levels = quantize_frequencies(
        np.bincount(inverse_indices, unpack_binary(messages["counts"], np.uint32)[0])
    )
    return {
        "block": messages["block"],
        "bucket": messages["bucket"],
        "levels": pack_binary(levels[inverse_indices], offsets),
    }


def _summarise_shingle_sets(
    block: pa.Table, totals: pa.Table, width: int, scheme: PrefixFilterScheme
) -> ColumnBatch:
    digests, sets_by_digest = _deduplicate_shingle_sets(block, width)
    _, inverse_indices = np.unique(
        np.concatenate(list(sets_by_digest.values())), return_inverse=True
    )
    levels = np.frombuffer(
        b"".join(totals.sort_by("bucket")["levels"].to_pylist()), np.uint8
    )[inverse_indices]
    set_offsets = lengths_to_offsets(
        np.array([len(shingles) for shingles in sets_by_digest.values()])
    )

    set_ids, signatures, shared_shingles = {}, {}, {}
    for (digest, shingles), set_levels in zip(
        sets_by_digest.items(), np.split(levels, set_offsets[1:-1])
    ):
        num_exclusive = len(shingles) - int(np.count_nonzero(set_levels))
        if len(shingles):
            set_ids[digest] = num_exclusive.to_bytes(4, "big") + digest
        if len(shingles) and num_exclusive <= scheme.slack(len(shingles)):
            signatures[digest] = scheme.signatures(shingles, set_levels).view(np.int64)
            shared_shingles[digest] = shingles[set_levels > 0].view(np.int64)
    return {
        "doc": block["doc"],
        "rows": block["rows"],
        "size": [len(sets_by_digest[digest]) for digest in digests],
        "set_id": [set_ids.get(digest) for digest in digests],
        "signatures": [signatures.pop(digest, None) for digest in digests],
        "shared": [shared_shingles.pop(digest, None) for digest in digests],
    }
