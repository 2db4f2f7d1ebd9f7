import random
from itertools import combinations, islice

import numpy as np

from tagshelf.llm.arrays import HASH_MULTIPLIER, mix64
from tagshelf.llm.corpus import document_key
from tagshelf.llm.line_dedup import find_duplicate_chunks, remove_repeated_chunks
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.llm.test_arrays import hash_values
from tests.support import in_order, collect_sorted_rows

SHARED_PASSAGE_LINES = [generate_text(f"passage {line_no}", 9) for line_no in range(40)]


def generate_unique_lines(doc_id, count):
    return [generate_text(f"{doc_id} {line_no}", 8) for line_no in range(count)]


def find_chunk_spans(text):
    lines = text.split("\n")
    hashes = [0, *hash_values([f"{line}\n".encode() for line in lines])]
    rolling_hashes = mix64(
        np.array(
            [
                (curr * int(HASH_MULTIPLIER) + prev) % 2**64
                for prev, curr in zip(hashes, hashes[1:])
            ],
            np.uint64,
        )
    )
    boundaries = [
        i + 1
        for i in range(1, len(lines) - 2)
        if rolling_hashes[i - 1] > rolling_hashes[i] <= rolling_hashes[i + 1]
    ]
    chunks = [
        (start, lines[start:end])
        for start, end in zip([0, *boundaries], [*boundaries, len(lines)])
    ]
    return {
        (start, start + len(chunk))
        for start, chunk in chunks
        if sum(map(bool, chunk)) >= 2 and len("\n".join(chunk).encode()) >= 32
    }


def find_passage_spans(text):
    word_counts = [len(split_words(line)) for line in text.split("\n")]
    boundaries = [
        0,
        *(
            i
            for i in range(1, len(word_counts))
            if word_counts[i - 1] or word_counts[i]
        ),
        len(word_counts),
    ]
    spans = set()
    for i, boundary in enumerate(boundaries):
        forward_spans = (
            (boundary, boundaries[j]) for j in range(i + 1, len(boundaries))
        )
        backward_spans = ((boundaries[j], boundary) for j in reversed(range(i)))
        for candidates in (forward_spans, backward_spans):
            spans.update(
                islice(
                    (
                        (start, end)
                        for start, end in candidates
                        if sum(word_counts[start:end]) >= 50
                    ),
                    1,
                )
            )
    return spans


def brute_force_line_dedup(rows):
    seen, results = set(), {}
    for doc_id, text in in_order({row[:2] for row in rows}):
        lines, removed_indices, removed_chunk_count = (text or "").split("\n"), set(), 0
        for start, end in sorted(
            find_chunk_spans(text or "") | find_passage_spans(text or "")
        ):
            content = "\n".join(lines[start:end])
            if content in seen:
                removed_chunk_count += start not in removed_indices
                removed_indices.update(range(start, end))
            seen.add(content)
        cleaned_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            cleaned_text,
            removed_chunk_count,
            len(removed_indices),
        )
    return in_order(results[row[:2]] for row in rows)


def test_line_dedup_matches_brute_force(spark, either_join):
    rng = random.Random(1)
    rows = [
        (1, "\n".join(SHARED_PASSAGE_LINES)),
        (2, "\n".join(SHARED_PASSAGE_LINES)),
        (3, "\n".join(generate_unique_lines(3, 20) * 2) + "\n"),
    ]
    for doc_id in range(4, 60):
        excerpt = SHARED_PASSAGE_LINES[rng.randrange(9) :][: rng.randrange(40)]
        rows.append(
            (doc_id, "\n".join(generate_unique_lines(doc_id, doc_id % 5) + excerpt))
        )
    rows += [
        (60, "\n".join(generate_unique_lines(60, 20_000) + SHARED_PASSAGE_LINES)),
        (61, "same line again\n" * 500),
        (62, "\n" * 300),
    ]
    rows += [
        (None, "\n".join(SHARED_PASSAGE_LINES)),
        *[(63, "\n".join(["é 😀", *SHARED_PASSAGE_LINES]))] * 2,
        *EDGE_CASE_DOCUMENTS,
    ]
    mixed_lines = [
        generate_text(f"paragraph {line_no}", word_count)
        for line_no, word_count in enumerate([3, 20, 49, 50, 51, 200] * 3)
    ]
    rows += [
        (doc_id, "\n".join(rng.choices(mixed_lines, k=doc_id % 9)))
        for doc_id in range(70, 100)
    ]
    rows += [(doc_id, "\n".join(mixed_lines)) for doc_id in (100, 101)]
    docs = make_documents_df(spark, rows)
    result_df = remove_repeated_chunks(docs)
    assert result_df.columns == [*docs.columns, "removed_chunks", "removed_lines"]
    actual = collect_sorted_rows(
        result_df, "doc_id", "text", "removed_chunks", "removed_lines"
    )
    assert actual == brute_force_line_dedup(rows)
    assert [row[1] for row in actual if row[0] in (1, 2)] == [
        "\n".join(SHARED_PASSAGE_LINES),
        "",
    ]


def test_removes_duplicate_passage_at_any_offset(spark):
    rows = [
        (
            n,
            "\n".join(
                generate_unique_lines(n, n)
                + SHARED_PASSAGE_LINES
                + generate_unique_lines(-n - 1, 3)
            ),
        )
        for n in range(12)
    ]
    (_, first_text, _), *later_rows = collect_sorted_rows(
        remove_repeated_chunks(make_documents_df(spark, rows)),
        "doc_id",
        "text",
        "removed_lines",
    )
    assert first_text == rows[0][1]
    for doc_id, text, removed_lines in later_rows:
        assert removed_lines == len(SHARED_PASSAGE_LINES)
        assert [
            line for line in text.split("\n") if line not in SHARED_PASSAGE_LINES
        ] == [
            *generate_unique_lines(doc_id, doc_id),
            *generate_unique_lines(-doc_id - 1, 3),
        ]


def test_removes_single_line_passage_regardless_of_context(spark):
    paragraph = generate_text("paragraph", 50)
    short_paragraph = generate_text("shorter", 49)
    texts = [
        f"above {n}\n{paragraph}\nbetween {n}\n{short_paragraph}\nbelow {n}"
        for n in range(3)
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    assert collect_sorted_rows(
        remove_repeated_chunks(docs),
        "doc_id",
        "text",
        "removed_chunks",
        "removed_lines",
    ) == [
        (0, texts[0], 0, 0),
        *[
            (n, f"above {n}\nbetween {n}\n{short_paragraph}\nbelow {n}", 1, 1)
            for n in (1, 2)
        ],
    ]
    assert collect_sorted_rows(
        remove_repeated_chunks(docs, paragraph_words=None), "doc_id", "text"
    ) == list(enumerate(texts))


def test_removes_entire_passage_of_short_lines(spark):
    layouts = [
        [49, 1],
        [1, 49],
        [30, 30, 10],
        [5, 60, 5],
        [60, 0, 0, 60],
        [25, 24, 25, 24],
    ]
    layouts += [[50 // line_count + 1] * line_count for line_count in range(2, 9)]
    rows, expected = [], []
    for layout in [*layouts, [25, 24]]:
        passage = [
            generate_text(f"{layout} {line_no}", word_count)
            for line_no, word_count in enumerate(layout)
        ]
        for copy_index in range(4 if layout in layouts else 2):
            doc_id = len(rows)
            prefix = generate_unique_lines(doc_id, copy_index)
            suffix = generate_unique_lines(-doc_id - 1, 3 - copy_index)
            rows.append((doc_id, "\n".join(prefix + passage + suffix)))
            should_remove = copy_index and layout in layouts
            expected.append(
                (doc_id, "\n".join(prefix + suffix), len(passage))
                if should_remove
                else (*rows[-1], 0)
            )
    assert (
        collect_sorted_rows(
            remove_repeated_chunks(make_documents_df(spark, rows)),
            "doc_id",
            "text",
            "removed_lines",
        )
        == expected
    )


def test_removes_union_of_duplicate_passages_of_any_length(spark):
    rng = random.Random(2)
    line_pool = [
        generate_text(f"line {word_count}", word_count)
        for word_count in (1, 7, 16, 25, 33, 49)
    ]
    lines_per_doc = [rng.choices(line_pool, k=rng.randint(1, 12)) for _ in range(80)]
    seen, expected = set(), []
    for doc_id, lines in enumerate(lines_per_doc):
        removed_indices = set()
        for start, end in combinations(range(len(lines) + 1), 2):
            content = "\n".join(lines[start:end])
            if content in seen and len(split_words(content)) >= 50:
                removed_indices.update(range(start, end))
            seen.add(content)
        expected.append(
            (
                doc_id,
                "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_indices
                ),
            )
        )
    docs = make_documents_df(spark, list(enumerate(map("\n".join, lines_per_doc))))
    # No document has enough lines for a content-defined chunk, so only passages are removed.
    assert (
        collect_sorted_rows(
            remove_repeated_chunks(docs, min_lines=13), "doc_id", "text"
        )
        == expected
    )


def test_removes_passage_with_many_blank_lines(spark):
    passage = (
        generate_text("opening", 30) + "\n" * 100_000 + generate_text("closing", 30)
    )
    rows = [(n, f"above {n}\n{passage}\nbelow {n}") for n in (1, 2)]
    actual = collect_sorted_rows(
        remove_repeated_chunks(make_documents_df(spark, rows)),
        "doc_id",
        "removed_chunks",
        "removed_lines",
    )
    assert actual == [(1, 0, 0), (2, 1, 100_001)]


def test_removes_all_chunks_from_large_duplicate_document(spark):
    text = "\n".join(f"this is line number {line_no}" for line_no in range(200_000))
    result_df = remove_repeated_chunks(make_documents_df(spark, [(1, text), (2, text)]))
    assert collect_sorted_rows(result_df, "doc_id", "text", "removed_lines") == [
        (1, text, 0),
        (2, "", 200_000),
    ]


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    texts_df = make_documents_df(spark, [(1, "a\nb"), (2, "a\nc"), (3, "a\nc")]).select(
        document_key(), "text"
    )
    colliding_chunks_df = texts_df.selectExpr(
        "doc", "0 AS first", "1 AS last", "7L AS hash"
    )
    assert collect_sorted_rows(
        find_duplicate_chunks(texts_df, colliding_chunks_df), "doc.doc_id"
    ) == [(3,)]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_chunks(make_documents_df(spark, [])).isEmpty()
