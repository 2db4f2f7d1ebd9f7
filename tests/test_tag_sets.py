"""Compare tag set searches with their brute-force, all-pairs definitions on edge-case catalogs."""

import random

import pytest

from tagshelf.analytics.lookalikes import (
    approx_lookalike_pairs,
    lookalike_groups,
    similar_apps,
)
from tagshelf.analytics.tags import frequent_tag_sets, tag_cooccurrence
from tagshelf.operators import bundles, pairs, set_similarity
from tagshelf.operators.set_similarity import MatchCriteria, find_matches
from tagshelf.sources.scratch import materialize
from tagshelf.sources.sizes import measure_size
from tests.support import (
    assert_matches_definition,
    collect_sorted_rows,
    make_tagged_catalog,
    write_inputs,
)


def make_edge_case_tag_sets():
    """Build duplicates, near-duplicates, overlapping chains, very large sets, and many small sets sharing a few tags."""
    rng = random.Random(3)
    unique_tags = iter(range(10**6, 10**7))
    tag_sets = [rng.sample(range(9), rng.randint(1, 8)) for _ in range(150)]
    tag_sets += [[0, 1, 2, next(unique_tags)] for _ in range(30)]
    tag_sets += [range(20, 34)] * 15
    tag_sets += [[*range(20, 33), next(unique_tags)] for _ in range(8)]
    tag_sets += [
        [*range(40, 50), next(unique_tags), next(unique_tags), next(unique_tags)]
        for _ in range(3)
    ]
    tag_sets += [
        rng.sample(range(60, 78), 17) + rng.sample(range(500, 520), rng.randrange(3))
        for _ in range(80)
    ]
    tag_sets += [range(100 + offset, 118 + offset) for offset in range(0, 60, 2)]
    tag_sets += [rng.sample(range(200, 222), rng.randint(10, 20)) for _ in range(60)]
    tag_sets += [
        rng.sample(range(300, 400), size)
        for size in (30, 33, 45, 60, 64, 65, 66, 80, 90, 95, 99)
    ]
    tag_sets += [
        range(300, 333),
        range(300, 364),
        range(300, 365),
        range(300, 400),
        range(300, 400),
        range(450),
    ]
    suffixes = rng.sample(range(1000), len(tag_sets))
    return {f"app.{suffix}": nodes for suffix, nodes in zip(suffixes, tag_sets)}


@pytest.fixture(scope="module")
def awkward_data(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"),
        **make_tagged_catalog(make_edge_case_tag_sets()),
    )


@pytest.mark.parametrize(
    "report", [similar_apps, lookalike_groups, approx_lookalike_pairs, tag_cooccurrence]
)
def test_report_matches_definition_on_edge_case_tag_sets(spark, awkward_data, report):
    assert assert_matches_definition(spark, report, awkward_data)


def test_cooccurrence_combines_array_and_tiled_pair_counts(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(pairs, "TILE_ROWS", 18)
    assert_matches_definition(spark, tag_cooccurrence, awkward_data)


def test_oversized_tag_set_does_not_affect_other_matches(spark, make_inputs):
    data = make_inputs(
        **make_tagged_catalog({"giant": range(50_000), "a": range(4), "b": range(1, 5)})
    )
    assert collect_sorted_rows(similar_apps(spark, data)) == [
        ("a", "b", 1, 3, 0.6),
        ("b", "a", 1, 3, 0.6),
    ]


@pytest.mark.parametrize(
    "report, length", [(similar_apps, 2), (similar_apps, 4), (lookalike_groups, 4)]
)
def test_longer_signatures_and_tiling_preserve_all_matches(
    spark, awkward_data, monkeypatch, report, length
):
    def generate_fixed_length_signatures(tails_df, max_length):
        signatures_df = set_similarity._generate_signatures(
            tails_df, min(length, max_length)
        )
        return signatures_df, pairs.estimate_self_join_cost(
            signatures_df, ["signature"]
        )

    monkeypatch.setattr(
        set_similarity, "_cheapest_signatures", generate_fixed_length_signatures
    )
    monkeypatch.setattr(pairs, "TILE_ROWS", 8)
    assert_matches_definition(spark, report, awkward_data)


@pytest.mark.parametrize("subsets_worth_listing", [0, 200, 10**6])
def test_frequent_tag_sets_are_independent_of_enumeration_threshold(
    spark, make_inputs, monkeypatch, subsets_worth_listing
):
    rng = random.Random(7)
    tag_sets = (
        [rng.sample(range(9), rng.randint(1, 6)) for _ in range(100)]
        + [range(20, 25)] * 11
        + [range(3000)]
    )
    data = make_inputs(
        **make_tagged_catalog(
            {f"app.{index}": nodes for index, nodes in enumerate(tag_sets)}
        )
    )
    monkeypatch.setattr(bundles, "SUBSETS_WORTH_LISTING", subsets_worth_listing)
    assert ("20,21,22,23,24", 5, 12, 12 / len(tag_sets)) in assert_matches_definition(
        spark, frequent_tag_sets, data
    )


def test_identical_tag_sets_are_deduplicated_before_search(spark, make_inputs):
    package_names = [f"copy.{index:05d}" for index in range(20_000)]
    data = make_inputs(**make_tagged_catalog(dict.fromkeys(package_names, range(12))))

    groups_df = (
        lookalike_groups(spark, data)
        .groupBy("group_name", "group_size", "direct_links")
        .count()
    )
    assert collect_sorted_rows(groups_df) == [
        (package_names[0], 20_000, 19_999, 20_000)
    ]

    match_counts_df = similar_apps(spark, data).groupBy("similar_package").count()
    assert collect_sorted_rows(match_counts_df) == [
        *((name, 19_999) for name in package_names[:5]),
        (package_names[5], 5),
    ]


def test_distinct_near_duplicates_avoid_all_pairs_comparison(spark):
    """Each of 6,000 packages lacks one of 20 common tags and has one of 300 others. All 18 million pairs match."""
    nodes_expr = (
        "array_append(array_remove(sequence(0L, 19L), id % 20), 100 + id DIV 20)"
    )
    tag_sets_df = spark.range(6_000).selectExpr(
        "string(id) AS package_name", f"explode({nodes_expr}) AS node_id"
    )
    members_df, matches_df = find_matches(tag_sets_df, MatchCriteria(0.8, min_size=12))
    assert matches_df.count() < 25 * 6_000

    pair_counts_df = pairs.enrich_pairs(
        matches_df.filter("is_counted"), members_df.groupBy("tail").count(), "tail"
    )
    assert (
        pair_counts_df.selectExpr(
            "sum(count_a * (count_b - int(tail_a = tail_b)))"
        ).first()[0]
        == 6_000 * 5_999
    )


def test_only_top_k_matches_are_materialized(
    spark, make_inputs, monkeypatch, either_join
):
    """Sixty sets share three tags, including their rarest, and differ in a fourth, so all 3,540 ordered pairs match."""
    tag_sets = {f"app.{tag}": [0, 1, 2, tag] for tag in range(100, 160)}
    tag_sets |= {
        f"filler.{tag}.{index}": [tag] for tag in range(100, 160) for index in range(60)
    }
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(set_similarity, "materialize", materialize_spy)
    monkeypatch.setattr(pairs, "materialize", materialize_spy)
    assert (
        len(
            assert_matches_definition(
                spark, similar_apps, make_inputs(**make_tagged_catalog(tag_sets))
            )
        )
        == 60 * 5
    )
    assert max(measure_size(df).rows for df in materialized_dfs) <= 60 * 6
