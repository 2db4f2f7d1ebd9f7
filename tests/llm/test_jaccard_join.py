import random
from fractions import Fraction

import numpy as np
import pytest

from tagshelf.llm import jaccard_join as join_module
from tagshelf.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from tagshelf.llm.queries import near_copy_groups
from tagshelf.llm.signatures import PrefixFilterScheme, quantize_frequencies
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import in_order, collect_sorted_rows


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng.random(), rng.randrange(2)
        ).split()
    return " ".join(words)


def build_corpus():
    """Build sparse and dense clusters, a chain, low-vocabulary texts, boilerplate and pairs at exactly 80% or 90%."""
    rng = random.Random(7)
    numbered_words = [f"w{i}" for i in range(200)]
    texts = [
        apply_random_edits(
            generate_text(cluster, 20 + 30 * cluster), rng.randrange(4), rng
        )
        for cluster in range(8)
        for _ in range(12)
    ]
    texts += [
        apply_random_edits(generate_text("tight", 600), rng.randrange(3), rng)
        for _ in range(40)
    ]
    texts += [" ".join(numbered_words[start : start + 64]) for start in range(0, 90, 3)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 90))) for _ in range(80)]
    texts += [
        f"{generate_text('terms', 120)} {generate_text(n, n)}"
        for n in range(100, 0, -4)
    ]
    texts += [
        " ".join(numbered_words[170:][:length])
        for length in (10, 11, 12, 14, 19, 20, 22, 24)
    ]
    texts += [
        "Two Words",
        "two  WORDS",
        "two words more",
        "É one",
        "é one",
        *[generate_text("copied", 50)] * 30,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, generate_text("copied", 50)),
        *EDGE_CASE_DOCUMENTS,
    ]


def brute_force_jaccard_join(rows, width, threshold):
    tokenized = (split_words((row[1] or "").encode().lower().decode()) for row in rows)
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    neighbors = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j and left and len(left & right) >= threshold * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    result = []
    for i, row in enumerate(rows):
        component = [i]
        for member in component:
            component += set(neighbors[member]) - set(component)
        result.append(
            (
                row[0],
                len(shingle_sets[i]),
                in_order(rows[member][:1] for member in component)[0][0],
                len(neighbors[i]),
            )
        )
    return in_order(result)


def test_matches_brute_force_with_small_blocks_tiles_and_classes(spark, either_join):
    config = SimilarityConfig(
        3, 0.9, class_limits=(2, 9), block_bytes=9_000, tile_sets=7
    )
    rows = build_corpus() + [(None, generate_text("tight", 600))] * 9
    assert collect_sorted_rows(
        jaccard_join(make_documents_df(spark, rows), config)
    ) == brute_force_jaccard_join(rows, 3, Fraction("0.9"))


def test_defaults_to_five_word_shingles_and_80_percent_threshold(spark):
    assert collect_sorted_rows(
        jaccard_join(make_documents_df(spark, build_corpus()))
    ) == brute_force_jaccard_join(build_corpus(), 5, Fraction("0.8"))


def test_drop_near_duplicates_keeps_first_row_per_component(spark):
    long_text = generate_text("long", 400_000)
    rows = [row for row in build_corpus() if row[0] not in (None, 9007)]
    docs = make_documents_df(
        spark, [*rows, (20_000, long_text), (20_001, f"{long_text} and more")]
    )
    deduplicated = drop_near_duplicates(docs, SimilarityConfig(tile_sets=9))
    assert deduplicated.columns == docs.columns
    component_ids = {
        row[2] for row in brute_force_jaccard_join(rows, 5, Fraction("0.8"))
    }
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (doc_id,) for doc_id in sorted([*component_ids, 20_000])
    ]


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    tiled_dfs = []
    original_map_groups = join_module.map_groups
    monkeypatch.setattr(
        join_module,
        "map_groups",
        lambda df, *args: tiled_dfs.append(df) or original_map_groups(df, *args),
    )
    # The near-duplicates also fall into a lower set-size band than the original, where they form a second cluster.
    rows = [
        (0, generate_text("original", 165)),
        (1, f"{generate_text('original', 165)} more"),
    ]
    rows += [(n, f"{generate_text('original', 160)} copy{n}") for n in range(2, 1500)]
    assert set(
        collect_sorted_rows(
            jaccard_join(make_documents_df(spark, rows)), "component_id", "n_links"
        )
    ) == {(0, 1499)}
    assert tiled_dfs[0].isEmpty()


@pytest.mark.parametrize("threshold", ["0.3", "0.5", "0.8", "0.9", "1"])
def test_sets_at_threshold_share_a_signature(threshold):
    rng = np.random.default_rng(3)
    scheme = PrefixFilterScheme(Fraction(threshold), (4, 16, 64))
    for _ in range(400):
        size = int(rng.integers(1, 140))
        tokens = np.sort(rng.integers(0, 2**64, size, np.uint64))
        levels = quantize_frequencies(
            rng.choice(rng.choice([2, 3, 9, 40, 900], 2), size)
        )
        # Worst case: the sets differ in their rarest tokens, and in as many as the threshold allows.
        differing = np.argsort(levels, kind="stable")[: scheme.slack(size)]
        removed_per_set = np.split(
            rng.permutation(differing), [rng.integers(len(differing) + 1)]
        )
        left, right = (
            scheme.signatures(np.delete(tokens, removed), np.delete(levels, removed))
            for removed in removed_per_set
        )
        assert np.intersect1d(left, right).size


def test_frequent_token_combinations_yield_fewer_candidates_than_single_tokens():
    rng = np.random.default_rng(5)
    vocabulary = rng.integers(0, 2**64, 1000, np.uint64)
    levels = quantize_frequencies(np.full(100, 5000))
    token_sets = [
        np.sort(rng.choice(vocabulary, 100, replace=False)) for _ in range(60)
    ]

    def count_candidate_pairs(class_limits):
        signatures = [
            set(
                PrefixFilterScheme(Fraction("0.9"), class_limits).signatures(
                    tokens, levels
                )
            )
            for tokens in token_sets
        ]
        return sum(
            bool(left & right)
            for i, left in enumerate(signatures)
            for right in signatures[:i]
        )

    assert count_candidate_pairs((32, 1024)) * 3 < count_candidate_pairs(())


def test_handles_empty_input_and_empty_documents(spark):
    assert jaccard_join(make_documents_df(spark, [])).isEmpty()
    assert collect_sorted_rows(
        jaccard_join(make_documents_df(spark, [(1, None), (2, "")]))
    ) == [(1, 0, 1, 0), (2, 0, 2, 0)]


def test_query_matches_reference_sql(spark, sample_data):
    assert_matches_sql(spark, near_copy_groups, sample_data / "sf0.01")
