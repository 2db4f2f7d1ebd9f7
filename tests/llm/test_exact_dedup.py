from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tagshelf.llm.exact_dedup import (
    HASH_BASE,
    MERSENNE_PRIME,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from tagshelf.llm.queries import exact_copy_groups
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import in_order, collect_sorted_rows

ROWS = [
    *[
        (1, "a b c"),
        (2, "abc"),
        (3, "a\tb\nc"),
        (None, "ab  c"),
        (4, "A b c"),
        (5, "c b a"),
        (6, "a bc"),
    ],
    *[(7, "é é é"), (8, "ééé   "), (9, "abc\x00")],
    *((n, generate_text(n % 9, 30) + " " * (n % 4)) for n in range(10, 70)),
    *EDGE_CASE_DOCUMENTS,
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    ranked = map(in_order, groups.values())
    return in_order(
        (row[1], group[0][1], len(group), not rank)
        for group in ranked
        for rank, row in enumerate(group)
    )


def test_duplicate_groups_match_brute_force(spark, either_join):
    long_text = generate_text("long", 300_000)
    rows = [
        *ROWS,
        (100, long_text),
        (101, long_text.replace(" ", "\r\n")),
        (102, long_text[:-1] + "?"),
        (103, "?" + long_text[1:]),
    ]
    assert collect_sorted_rows(
        find_exact_duplicates(make_documents_df(spark, rows))
    ) == brute_force_dedup(rows)


def test_fingerprint_collisions_are_resolved_by_chunk_comparison(spark):
    rows = ROWS + [(200 + n, f"{n % 32:05b} tail"[::-1]) for n in range(50)]
    assert collect_sorted_rows(
        find_exact_duplicates(make_documents_df(spark, rows), chunk_bytes=3, modulus=2)
    ) == brute_force_dedup(rows)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
def test_chunk_hashes_sum_to_polynomial_hash_of_full_text(spark, chunk_bytes):
    text = generate_text(1, 60) + "é😀"
    data = "".join(split_words(text)).encode()
    expected_hash = (
        sum(byte * pow(HASH_BASE, i, MERSENNE_PRIME) for i, byte in enumerate(data))
        % MERSENNE_PRIME
    )
    fingerprints = compute_fingerprints(
        make_documents_df(spark, [(1, text)] * 2), chunk_bytes=chunk_bytes
    )
    assert collect_sorted_rows(fingerprints, "fingerprint.*") == [
        (len(data), expected_hash)
    ]


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs = make_documents_df(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "row") == [
        (row[0], "extra") for row in brute_force_dedup(ROWS) if row[3]
    ]


def test_supports_custom_normalization(spark):
    docs = make_documents_df(spark, [(1, "Ab"), (2, "aB"), (3, "a b")])
    assert collect_sorted_rows(
        find_exact_duplicates(docs, normalise=F.lower), "doc_id", "keep_id"
    ) == [(1, 1), (2, 1), (3, 3)]


def test_empty_input_returns_no_duplicates(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_data):
    assert_matches_sql(spark, exact_copy_groups, sample_data / "sf0.01")
