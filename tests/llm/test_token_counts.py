import random
from collections import Counter
from functools import cache

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

from tagshelf.llm.queries import (
    COUNTING_VOCABULARY,
    tokens_per_line,
    resolve_vocabulary_path,
)
from tagshelf.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_field_tokens,
    count_section_tokens,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.support import in_order, collect_sorted_rows

COUNT_COLUMNS = ("doc_id", "section_no", "n_tokens", "crossing_tokens", "doc_tokens")


@pytest.fixture
def ranks():
    return resolve_vocabulary_path(COUNTING_VOCABULARY)


@cache
def other_library():
    """Load the same vocabulary as a reference Hugging Face tokenizer, which reports offsets natively."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.post_processor, tokenizer.encode_special_tokens = (
        processors.ByteLevel(trim_offsets=False),
        True,
    )
    return tokenizer


def brute_force_token_counts(doc_id, text, sections, rule):
    token_offsets = other_library().encode(text or "", add_special_tokens=False).offsets
    token_counts = Counter()
    crossing_counts = Counter()
    for token_start, token_end in token_offsets:
        overlaps = {
            n: min(token_end, end) - max(token_start, start)
            for n, (start, end) in enumerate(sections)
        }
        if candidates := [n for n, overlap in overlaps.items() if overlap > 0]:
            section_no = {
                "first": candidates[0],
                "last": candidates[-1],
                "largest": max(candidates, key=overlaps.get),
            }[rule]
            token_counts[section_no] += 1
            crossing_counts[section_no] += (
                overlaps[section_no] < token_end - token_start
            )
    return [
        (doc_id, n, token_counts[n], crossing_counts[n], len(token_offsets))
        for n in range(len(sections))
    ]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_assigns_tokens_to_sections_by_attribution_rule(spark, ranks, rule):
    rng, rows, expected = random.Random(4), [], []
    for doc_id in range(60):
        text = " ".join(
            rng.choices(
                [
                    "information",
                    "the",
                    "naïve",
                    "😀",
                    "日本語",
                    "\n\n",
                    "<|endoftext|>",
                ],
                k=12,
            )
        )
        boundaries = sorted(rng.choices(range(len(text) + 1), k=14))
        sections = [
            span for span in zip(boundaries, boundaries[1:]) if rng.random() < 0.8
        ]
        rows.append((doc_id, text, [("part", *span) for span in sections]))
        expected += brute_force_token_counts(doc_id, text, sections, rule)
    docs = spark.createDataFrame(
        rows,
        "doc_id long, text string, parts array<struct<name string, start int, end int>>",
    )
    assert (
        collect_sorted_rows(
            count_section_tokens(docs, ranks, F.col("parts"), rule), *COUNT_COLUMNS
        )
        == expected
    )


def test_sections_default_to_lines(spark, ranks):
    rows = [
        (1, "one\n\n\ntwo  \nthree\n"),
        (2, generate_text(2, 400).replace("x ", "x\n")),
        *EDGE_CASE_DOCUMENTS,
    ]
    expected = []
    for doc_id, text, *_ in rows:
        line_ends = [i + 1 for i, char in enumerate(text or "") if char == "\n"]
        expected += brute_force_token_counts(
            doc_id,
            text,
            list(zip([0, *line_ends], [*line_ends, len(text or "")])),
            "largest",
        )
    assert collect_sorted_rows(
        count_section_tokens(make_documents_df(spark, rows), ranks), *COUNT_COLUMNS
    ) == in_order(expected)


def test_encodes_long_texts_and_whitespace_runs_in_full(spark, ranks):
    long_text = generate_text("long", 200_000)
    actual = collect_sorted_rows(
        count_section_tokens(
            make_documents_df(spark, [(1, long_text), (2, " " * 1_200_000 + "a")]),
            ranks,
        ),
        "n_tokens",
    )
    assert actual == [(len(other_library().encode(long_text)),), (1_200_000,)]


def test_fields_are_concatenated_before_encoding(spark, ranks):
    docs = spark.createDataFrame(
        [(1, "inform", "ation"), (2, None, "the")],
        "doc_id long, title string, text string",
    )
    counts_df = count_field_tokens(docs, ranks, ["title", "text"], separator="")
    assert collect_sorted_rows(
        counts_df, "doc_id", "section", "n_tokens", "crossing_tokens", "doc_tokens"
    ) == [
        *[(1, "text", 0, 0, 1), (1, "title", 1, 1, 1)],
        *[(2, "text", 1, 0, 1), (2, "title", 0, 0, 1)],
    ]


def test_clips_missing_or_out_of_range_bounds_and_rejects_overlaps(spark, ranks):
    rows = [
        (1, None),
        (2, []),
        (3, [None]),
        (4, [("a", -5, 3), ("b", 3, None)]),
        (5, [("a", 0, 5), ("b", 4, 9)]),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, parts array<struct<name string, start int, end int>>"
    )
    docs = docs.withColumn("text", F.lit("one two three"))
    clipped_df = count_section_tokens(docs.filter("doc_id < 5"), ranks, F.col("parts"))
    full_text_rows = [(doc_id, 0, 13, 3) for doc_id in (1, 2, 3)]
    assert collect_sorted_rows(clipped_df, "doc_id", "start", "end", "n_tokens") == [
        *full_text_rows,
        (4, 0, 3, 1),
        (4, 3, 13, 2),
    ]
    with pytest.raises(PythonException, match="must not overlap"):
        count_section_tokens(docs, ranks, F.col("parts")).collect()


def test_empty_input_returns_no_sections(spark, ranks):
    assert count_section_tokens(make_documents_df(spark, []), ranks).isEmpty()


def test_line_token_counts_sum_to_document_total(spark, sample_data):
    totals_df = (
        tokens_per_line(spark, sample_data / "sf0.001")
        .groupBy("doc_id", "doc_tokens")
        .sum("n_tokens")
    )
    assert {
        doc_tokens == total for _, doc_tokens, total in collect_sorted_rows(totals_df)
    } == {True}
