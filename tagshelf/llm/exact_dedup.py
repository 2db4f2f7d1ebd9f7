"""Exact deduplication using polynomial fingerprints, verified by comparing texts chunk by chunk."""

from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache, partial, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagshelf.llm.arrays import unpack_binary
from tagshelf.llm.corpus import (
    WHITE_SPACE,
    checkpoint_and_clean_shuffle,
    document_key,
    join_by_document,
    join_group_aggregates,
    null_to_empty,
    select_documents,
)
from tagshelf.llm.tasks import ColumnBatch, get_field_ddl, map_batches
from tagshelf.operators.joins import join_lookup, repartition_by_hash
from tagshelf.sources.sizes import measure_size

MERSENNE_PRIME = (1 << 61) - 1
CHUNK_BYTES = 1 << 16

# Base of the polynomial hash. Any large number works.
HASH_BASE = 1_181_783_497_276_652_981

# Powers are split into low and high halves of this many bits, so that a chunk's dot product cannot overflow int64.
_HALF_BITS = 31
_MAX_CHUNK_BYTES = 1 << 24

Normaliser = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def find_exact_duplicates(
    docs: DataFrame, carry: Mapping[str, Column] | None = None, **options
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the named ``carry`` expressions for each row.

    Texts are duplicates if they are identical after normalisation; null is treated as empty. Each group keeps the
    row whose original text has the most code points, with ties broken by smallest ID, nulls last. Identical rows
    also count as duplicates, so exactly one row per group is kept. Other columns are ignored.

    Options:
        normalise: Transforms the text column before comparison. The default removes ASCII whitespace.
        chunk_bytes: Longer texts are split into chunks of this size, which are hashed and compared in parallel.
        modulus: The prime modulus of the fingerprints. It affects performance but not the result.
    """
    carry_cols = [
        F.col(f"carried_{i}").alias(name) for i, name in enumerate(carry or {})
    ]
    return _flag_duplicates(docs, carry or {}, **options).select(
        "doc.doc_id", "keep_id", "group_size", "kept", *carry_cols
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as ``kept``, with all their columns."""
    return select_documents(
        docs, _flag_duplicates(docs, {}, **options).filter("kept").select("doc")
    ).select("row.*")


def compute_fingerprints(
    docs: DataFrame,
    normalise: Normaliser = without_white_space,
    chunk_bytes: int = CHUNK_BYTES,
    modulus: int = MERSENNE_PRIME,
) -> DataFrame:
    """Compute each ``doc``'s ``fingerprint``: its length and the sum of ``byte[i] * HASH_BASE ** i`` modulo a prime.

    Each chunk contributes its own hash multiplied by ``HASH_BASE ** offset``. Chunks can therefore be hashed
    independently and summed in any order, and the fingerprint does not depend on the chunk size.
    """
    if not (0 < chunk_bytes <= _MAX_CHUNK_BYTES and 1 < modulus <= MERSENNE_PRIME):
        raise ValueError(
            f"chunks may have up to {_MAX_CHUNK_BYTES} bytes, and the modulus up to 61 bits"
        )
    texts = docs.select(document_key(), null_to_empty().alias("text"))
    is_long = F.octet_length("text") > chunk_bytes
    short_chunks = _split_into_chunks(texts.filter(~is_long), normalise, chunk_bytes)
    long_chunks = repartition_by_hash(
        _split_into_chunks(texts.filter(is_long), normalise, chunk_bytes),
        "doc",
        "offset",
    )
    terms = map_batches(
        short_chunks.unionByName(long_chunks),
        partial(_hash_chunks, chunk_bytes=chunk_bytes, modulus=modulus),
        f"{get_field_ddl(texts, 'doc')}, length int, offset int, term long",
    )
    hash_agg = F.expr(f"bigint(sum(CAST(term AS decimal(19))) % {modulus}) AS hash")
    doc_hashes = terms.distinct().groupBy("doc", "length").agg(hash_agg)
    return doc_hashes.selectExpr("doc", "struct(length, hash) AS fingerprint")


def _flag_duplicates(
    docs: DataFrame,
    carry: Mapping[str, Column],
    normalise: Normaliser = without_white_space,
    chunk_bytes: int = CHUNK_BYTES,
    modulus: int = MERSENNE_PRIME,
) -> DataFrame:
    carry_cols = (
        column.alias(f"carried_{i}") for i, column in enumerate(carry.values())
    )
    df = docs.select(
        document_key(), F.char_length(null_to_empty()).alias("chars"), *carry_cols
    )
    df = df.join(compute_fingerprints(docs, normalise, chunk_bytes, modulus), "doc")
    df = checkpoint_and_clean_shuffle(
        df.withColumn("row_no", F.monotonically_increasing_id())
    )
    groups = _find_duplicate_groups(df)

    candidates = checkpoint_and_clean_shuffle(
        join_lookup(df, groups, ["fingerprint"]).select("doc", "fingerprint").distinct()
    )
    texts = join_by_document(
        docs.select(document_key(), null_to_empty().alias("text")), candidates
    )
    chunks = _split_into_chunks(texts, normalise, chunk_bytes)
    mismatches = _find_mismatched_offsets(chunks)
    if measure_size(mismatches).rows:
        df = _resolve_hash_collisions(
            df, chunks.join(mismatches, ["fingerprint", "offset"])
        )
        groups = _find_duplicate_groups(df)

    return join_lookup(df, groups, ["fingerprint"], "left").withColumns(
        {
            "keep_id": F.expr("nvl(keeper.doc, doc).doc_id"),
            "group_size": F.expr("nvl(group_size, 1)"),
            "kept": F.expr("keeper IS NULL OR keeper.row_no = row_no"),
        }
    )


def _find_duplicate_groups(df: DataFrame) -> DataFrame:
    canonical_row = F.expr("min(struct(-chars AS shortness, doc, row_no)) AS keeper")
    groups = df.groupBy("fingerprint").agg(
        F.count("*").alias("group_size"), canonical_row
    )
    return checkpoint_and_clean_shuffle(groups.filter("group_size > 1"))


def _find_mismatched_offsets(chunks: DataFrame) -> DataFrame:
    """Find the chunk offsets at which texts with the same fingerprint differ.

    Chunks stream through an aggregation keyed on their bytes, which emits only the distinct chunks at each offset.
    This avoids holding a whole long text or a large duplicate group in memory.
    """
    variants = chunks.select("fingerprint", "offset", "chunk").distinct()
    return checkpoint_and_clean_shuffle(
        variants.groupBy("fingerprint", "offset")
        .count()
        .filter("count > 1")
        .drop("count")
    )


def _resolve_hash_collisions(df: DataFrame, mismatched_chunks: DataFrame) -> DataFrame:
    """Disambiguate colliding fingerprints by appending each text's chunk variant ID at every mismatched offset."""
    variants = checkpoint_and_clean_shuffle(
        mismatched_chunks.selectExpr(
            "doc", "struct(fingerprint, offset, chunk) AS variant"
        )
    )
    variant_ids = join_group_aggregates(variants, "variant", F.min("doc").alias("name"))
    doc_variants = variant_ids.groupBy("doc").agg(
        F.expr("sort_array(collect_set(struct(variant.offset, name))) AS choices")
    )
    resolved = df.join(doc_variants, "doc", "left").withColumn(
        "fingerprint", F.struct("fingerprint", "choices")
    )
    return checkpoint_and_clean_shuffle(resolved.drop("choices"))


def _split_into_chunks(
    texts: DataFrame, normalise: Normaliser, chunk_bytes: int
) -> DataFrame:
    """Normalise ``text`` and explode it into rows of total ``length``, ``offset`` and ``chunk``.

    An empty text produces one chunk.
    """
    return (
        texts.withColumn("text", normalise(F.col("text")).cast("binary"))
        .withColumn("length", F.octet_length("text"))
        .withColumn(
            "offset",
            F.expr(
                f"explode_outer(sequence(0, greatest(length - 1, 0), {chunk_bytes}))"
            ),
        )
        .withColumn("chunk", F.expr(f"substring(text, offset + 1, {chunk_bytes})"))
        .drop("text")
    )


def _hash_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int, modulus: int
) -> Iterator[ColumnBatch]:
    low_bits, high_bits = _compute_split_powers(chunk_bytes, modulus)
    for batch in batches:
        data, bounds = unpack_binary(batch["chunk"])
        terms = []
        for offset, (start, end) in zip(batch["offset"].to_pylist(), pairwise(bounds)):
            chunk = data[start:end].astype(np.int64)
            chunk_hash = int(chunk @ low_bits[: end - start]) + (
                int(chunk @ high_bits[: end - start]) << _HALF_BITS
            )
            terms.append(chunk_hash * pow(HASH_BASE, offset, modulus) % modulus)
        yield {
            "doc": batch["doc"],
            "length": batch["length"],
            "offset": batch["offset"],
            "term": terms,
        }


@lru_cache(maxsize=1)
def _compute_split_powers(count: int, modulus: int) -> tuple[np.ndarray, np.ndarray]:
    powers = np.fromiter(
        accumulate(
            range(count), lambda power, _: power * HASH_BASE % modulus, initial=1
        ),
        np.int64,
    )
    return powers & ((1 << _HALF_BITS) - 1), powers >> _HALF_BITS
