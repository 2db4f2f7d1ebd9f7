import random
from collections import Counter

from tagshelf.llm.corpus import read_table
from tagshelf.llm.quality import METRIC_COLUMNS, drop_low_quality, evaluate_quality
from tagshelf.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import in_order, collect_sorted_rows


def brute_force_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def generate_text_with_symbols(seed):
    return generate_text(seed, 200).replace(" ", " #", 100)


def duplicate_each_word(text):
    return " ".join(f"{word} {word}" for word in split_words(text))


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(2)
    filler_text = " ".join(map(str, range(40)))
    rows = [
        (n, "".join(rng.choices(["a ", "b ", "<c>\n", "\n", "é\r\n"], k=n)))
        for n in range(80)
    ]
    rows += [
        (100, "x " * 6),
        (101, f"a b c d e {filler_text} a b c d e"),
        (102, f"a b c d e {filler_text[2:]} a b c d e"),
    ]
    rows += [
        (103, generate_text("long", 150_000) + "\nthe end\n" * 9),
        *EDGE_CASE_DOCUMENTS,
    ]
    actual = collect_sorted_rows(
        evaluate_quality(make_documents_df(spark, rows)),
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
    )
    assert [row[:-1] for row in actual] == in_order(
        brute_force_quality_metrics(*row[:2]) for row in rows
    )
    assert not any(base_failed and kept for *_, base_failed, kept in actual)
    assert [row[-2] for row in actual if row[0] in (101, 102)] == [False, True]


def test_thresholds_are_computed_per_language_and_source(spark, either_join):
    long_syllables = ("kansainvälinen", "järjestelmä", "tutkimuksessa", "mahdollisuus")
    rows = [(n, generate_text(n, 200), "en", "web") for n in range(300)]
    rows += [(n, generate_text_with_symbols(n), "en", "code") for n in range(300, 360)]
    rows += [
        (n, generate_text(n, 200, long_syllables), "fi", None) for n in range(360, 420)
    ]
    rows += [
        *[(500, generate_text_with_symbols(1), "en", "web")] * 300,
        (501, generate_text(1, 200, long_syllables), "en", "web"),
        (502, generate_text(2, 200).upper(), "en", "web"),
        (503, generate_text(3, 200), "fi", None),
        (504, generate_text(4, 200, long_syllables), "fi", "rare source"),
        (505, generate_text_with_symbols(5), "en", "rare source"),
        (506, generate_text(6, 200), None, None),
        (507, generate_text_with_symbols(7), None, None),
        (508, "too short"),
        (508, "too short"),
        (509, duplicate_each_word(generate_text(9, 100))),
        (510, duplicate_each_word(generate_text(10, 8))),
    ]
    docs = make_documents_df(spark, rows)
    assert collect_sorted_rows(
        evaluate_quality(docs).filter("NOT kept"), "doc_id", "outliers"
    ) == [
        *[(500, "symbols")] * 300,
        *[(501, "word_length"), (502, "capitals"), (503, "word_length")],
        *[(505, "symbols"), (507, "symbols"), (508, ""), (508, "")],
        *[(509, "doubled_words"), (510, "doubled_words")],
    ]
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in [*range(420), 504, 506]
    ]


def test_quality_filter_agrees_with_labels(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    labeled_df = quality_verdicts(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_rows(labeled_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert (
        confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )


def test_handles_input_with_no_passing_documents(spark):
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()
    assert collect_sorted_rows(
        evaluate_quality(make_documents_df(spark, [(1, None)]))
    ) == [(1, 0, 0, 0, 0, 0, True, False, "")]
