import math
import re
from collections import Counter

import numpy as np
import pytest

from tagshelf.llm.corpus import read_table
from tagshelf.llm.kneser_ney import (
    ALPHABET_SIZE,
    CharacterModel,
    extract_char_ngrams,
    compute_cross_entropies,
    compute_probabilities,
)
from tagshelf.llm.language_id import (
    fit_language_models,
    identify_languages,
    sample_training_data,
)
from tagshelf.llm.queries import predicted_languages
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.support import collect_sorted_rows

# Syllables for synthetic languages. The last language is excluded from training.
SYLLABLES = {
    "north": ("ka", "lo", "mi", "ne", "su", "tra"),
    "south": ("ak", "ol", "mi", "en", "us", "ñe"),
    "east": ("ка", "ло", "ми", "не"),
    "stranger": ("kl", "ta", "ro", "im", "zu"),
}
TRAINING_ROWS = [
    (n, generate_text(n, 5 + n % 60, SYLLABLES[lang]), lang, "web")
    for n, lang in enumerate([*SYLLABLES][:3] * 400)
]


def extract_ngrams(text, order):
    normalized = " " * (order - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [
        normalized[start : start + order]
        for start in range(len(normalized) - order + 1)
    ]


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
            0.1,
        ),
        0.9,
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.mark.parametrize("order", [1, 2, 5])
def test_cross_entropy_matches_recursive_reference(order):
    train_texts = [generate_text(1, 60), "Ünd, 12 more!"]
    test_texts = [generate_text(2, 8), "...", "Zzz ünd", "", "k"]
    counts = Counter(
        ngram for text in train_texts for ngram in extract_ngrams(text, order)
    )
    bits_by_text = [
        [
            -math.log2(reference_probability(counts, ngram))
            for ngram in extract_ngrams(text, order)
        ]
        for text in test_texts
    ]
    actual = compute_cross_entropies(
        [CharacterModel.fit(extract_char_ngrams(train_texts, order))],
        extract_char_ngrams(test_texts, order),
    )
    assert actual[:, 0] == pytest.approx(
        [np.mean(bits or [0]) for bits in bits_by_text], rel=1e-5
    )


@pytest.mark.parametrize("context", ["ka", " t", "qq", "qa"])
def test_probabilities_sum_to_one(context):
    model = CharacterModel.fit(extract_char_ngrams([generate_text(1, 300)], 3))
    sequences = np.column_stack(
        [
            *(np.full(ALPHABET_SIZE, ord(char)) for char in context),
            np.arange(ALPHABET_SIZE),
        ]
    )
    assert compute_probabilities(
        [model], sequences.astype(np.uint32)
    ).sum() == pytest.approx(1)


def test_identifies_unseen_texts_and_rejects_unknown_language(spark):
    models = fit_language_models(make_documents_df(spark, TRAINING_ROWS))
    rows = [
        (n, generate_text(f"new {n}", 10 + n % 50, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 200)
    ]
    rows.append(
        (
            800,
            generate_text(0, 50, SYLLABLES["east"])
            + " "
            + generate_text(0, 300_000, SYLLABLES["south"]),
            "south",
            "x",
        )
    )
    predictions = identify_languages(
        make_documents_df(spark, rows), models, reject_rate=0.05
    )
    actual = collect_sorted_rows(
        predictions, "doc_id", "lang_pred", "score", "rejected"
    )
    confusion_matrix = Counter()
    for row, (_, lang_pred, score, rejected) in zip(rows, actual, strict=True):
        assert row[2] == "stranger" or (lang_pred == row[2] and 0.9 < score <= 1)
        confusion_matrix[row[2] == "stranger", rejected] += 1
    assert (
        confusion_matrix[True, True] == 200 and 5 < confusion_matrix[False, True] < 70
    )


def test_training_sample_is_bounded_deduplicated_and_untruncated(spark, either_join):
    rows = [
        *TRAINING_ROWS,
        *TRAINING_ROWS[:1] * 500,
        (1, generate_text(1, 9000), "north", "x"),
        (2, generate_text(2, 9000), "wordy", "x"),
    ]
    sample = collect_sorted_rows(
        sample_training_data(make_documents_df(spark, rows), 20_000), "lang", "text"
    )
    assert len(set(sample)) == len(sample) and set(sample) <= {
        (row[2], row[1]) for row in rows
    }
    for language in ("north", "south", "east"):
        assert (
            4500 < sum(len(text) for lang, text in sample if lang == language) <= 5000
        )
    assert [lang for lang, _ in sample].count("wordy") == 1


def test_edge_case_rows_are_undetermined_only_without_letters(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "12 + 3 = ?", "digits", "x"),
        (2, "́", "en", "x"),
        (3, "語", None, "x"),
    ]
    docs = make_documents_df(spark, rows)
    actual = collect_sorted_rows(
        identify_languages(docs, fit_language_models(docs)),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert len(actual) == len(rows) and {row[1:] for row in actual} == {
        ("en", 1.0),
        ("und", 0.0),
    }
    assert [row[0] for row in actual if row[1] == "und"] == [
        1,
        2,
        9001,
        9002,
        9003,
        None,
    ]


def test_empty_training_set_predicts_undetermined(spark):
    models = fit_language_models(make_documents_df(spark, []))
    assert identify_languages(make_documents_df(spark, []), models).isEmpty()
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, [(1, "text")]), models)
    ) == [(1, "und", 0, None, 0, True)]


def test_accuracy_on_held_out_sample_documents(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    held_out = predicted_languages(spark, data_dir).filter("held_out")
    held_out = held_out.join(read_table(spark, data_dir, "documents"), "doc_id")
    is_correct = [
        lang == lang_pred
        for lang, lang_pred in collect_sorted_rows(held_out, "lang", "lang_pred")
    ]
    assert 150 < len(is_correct) < 250 and np.mean(is_correct) > 0.97
