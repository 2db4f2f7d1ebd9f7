from collections import Counter

import pytest

from tagshelf.llm.mixing import mix_sources, plan_mix
from tagshelf.llm.queries import TRAINING_MIX
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import in_order, collect_sorted_rows, session_settings

SOURCES = ["hot"] * 12 + ["Z", "a", "a", "b", "b", "b", "é", "～", "😀", None]
ROWS = [
    (n, generate_text(n, n % 50).replace(" ", "\n ", 2), "en", SOURCES[n % 22])
    for n in range(600)
]
ROWS += [
    (700, generate_text("long", 30_000), "en", "hot"),
    (701, "", "en", "wordless"),
    *EDGE_CASE_DOCUMENTS,
]


def count_words_by_source(pairs):
    totals = Counter()
    for source, word_count in pairs:
        totals[source] += word_count
    return totals


def compute_expected_targets(source_sizes, weights, scale, max_epochs):
    source_weights = {
        source: weights[i % len(weights)]
        for i, (source,) in enumerate(in_order(zip(source_sizes)))
    }
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in source_weights.items()
            if source not in capped_targets
        }
        words_per_weight = (
            scale * source_sizes.total() - sum(capped_targets.values())
        ) / max(sum(uncapped_weights.values()), 1)
        newly_capped = {
            name: max_epochs * source_sizes[name]
            for name in uncapped_weights
            if uncapped_weights[name] * words_per_weight
            > max_epochs * source_sizes[name]
        }
        if not newly_capped:
            return capped_targets | {
                source: weight * words_per_weight
                for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


@pytest.mark.parametrize("scale", [0.2, 1.5, 5])
def test_each_source_meets_target_word_count(spark, scale):
    source_sizes = count_words_by_source(
        (row[3], len(split_words(row[1]))) for row in ROWS
    )
    targets = compute_expected_targets(source_sizes, (3, 1, 2), scale, 2)
    plan = collect_sorted_rows(
        plan_mix(make_documents_df(spark, ROWS), (3, 1, 2), scale)
    )
    assert [row[:2] for row in plan] == in_order(
        (row[0], len(split_words(row[1]))) for row in ROWS
    )

    sampled_by_source = count_words_by_source(
        (source, sampled_words) for *_, sampled_words, source in plan
    )
    for _, doc_size, source_size, target, sampled_words, source in plan:
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_by_source[source] - target) <= 0.5
        epochs = sampled_by_source[source] // max(source_size, 1)
        assert epochs * doc_size <= sampled_words <= min(epochs + 1, 2) * doc_size
    assert set(
        Counter(row[5] for row in plan if row[1] and row[4] % row[1]).values()
    ) <= {1}


def test_plan_depends_on_seed_but_not_partitioning_or_join_strategy(spark):
    plan = collect_sorted_rows(
        plan_mix(make_documents_df(spark, ROWS), {"hot": 1}, 0.3)
    )
    assert (
        collect_sorted_rows(
            plan_mix(make_documents_df(spark, ROWS), {"hot": 1}, 0.3, seed=1)
        )
        != plan
    )
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "5",
        },
    ):
        assert (
            collect_sorted_rows(
                plan_mix(make_documents_df(spark, ROWS[::-1], 7), {"hot": 1}, 0.3)
            )
            == plan
        )


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        (n, "one two three four five", "en", source)
        for n, source in enumerate(["a", None, "c"] * 4)
    ]
    plan_df = plan_mix(
        make_documents_df(spark, rows), {"a": 2, None: 1, "absent": 9}, scale=0.5
    )
    assert count_words_by_source(collect_sorted_rows(plan_df, "source", "taken")) == {
        "a": 20,
        None: 10,
        "c": 0,
    }


def test_mix_contains_exactly_the_planned_words(spark):
    docs = make_documents_df(spark, ROWS)
    mixed_df = mix_sources(docs, **TRAINING_MIX)
    assert mixed_df.columns == docs.columns
    mixed_rows = collect_sorted_rows(mixed_df, "doc_id", "text")
    planned_counts = count_words_by_source(
        collect_sorted_rows(plan_mix(docs, **TRAINING_MIX), "doc_id", "taken")
    )
    assert (
        count_words_by_source(
            (doc_id, len(split_words(text))) for doc_id, text in mixed_rows
        )
        == +planned_counts
    )
    assert all(
        any(row[0] == doc_id and (row[1] or "").startswith(text) for row in ROWS)
        for doc_id, text in mixed_rows
    )


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(make_documents_df(spark, []), **TRAINING_MIX).isEmpty()


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        plan_mix(make_documents_df(spark, []), {"a": -1})
