"""Tests that compare the generic operators with brute-force results on skewed inputs."""

import itertools
import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagshelf import Inputs
from tagshelf.operators import pairs
from tagshelf.operators.components import connected_components
from tagshelf.operators.joins import (
    get_broadcast_limit,
    fits_broadcast,
    join_with_preaggregation,
    join_lookup,
)
from tagshelf.operators.ranking import (
    with_cumulative_counts,
    histogram_median,
    histogram_percentile,
    rank_in_bands,
)
from tagshelf.operators.traffic import join_traffic_in_window
from tagshelf.operators.typos import join_within_one_edit
from tagshelf.sources.scratch import materialize
from tagshelf.sources.sizes import get_cached_size, measure_size
from tests.support import (
    make_df,
    make_tracking_row,
    in_order,
    collect_sorted_rows,
    session_settings,
)

STATIC_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and another third have a null key."""
    return spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, either_join, how):
    lookup_df = spark.range(600).selectExpr("id % 300 AS key", "id AS value")
    expected_df = skewed.join(lookup_df, "key", how)
    assert collect_sorted_rows(
        join_lookup(skewed, lookup_df, ["key"], how), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_salting_spreads_hot_and_null_keys(spark, skewed):
    lookup_df = spark.range(500).selectExpr("id AS key", "id AS value")
    with session_settings(spark, STATIC_SHUFFLE_CONF):
        assert largest_task_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
        assert (
            largest_task_share(join_lookup(skewed, lookup_df, ["key"], "left")) < 1 / 4
        )


def test_broadcast_check_uses_byte_size_not_row_count(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "700b"}):
        assert get_broadcast_limit(spark) == 4200
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(spark.range(1000))
        assert not fits_broadcast(
            spark.range(1).selectExpr("repeat('x', 5000) AS text")
        )
        assert not fits_broadcast(
            spark.range(1).selectExpr("sequence(1, 5000) AS numbers")
        )


def test_highly_compressed_file_of_long_strings_is_not_broadcast(spark):
    materialized_df = materialize(
        spark.range(2_000, numPartitions=1).selectExpr(
            "id", "repeat('long', 10000) AS category"
        )
    )
    assert not fits_broadcast(materialized_df) and not fits_broadcast(
        materialized_df.select("category")
    )
    assert fits_broadcast(materialized_df.select("id"))


def test_materialize_caches_size_on_write(spark):
    df = spark.range(3).selectExpr(
        "array(named_struct('text', repeat('x', 1000))) AS `a.b`",
        "map(id, 'y') AS pairs",
    )
    assert get_cached_size(materialize(df)) == measure_size(df)
    assert measure_size(df).rows == 3 and 3000 < measure_size(df).bytes < 3500


def test_self_join_tiles_hot_keys_and_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_ROWS", 10)
    df = spark.range(300).selectExpr("id", "if(id < 200, 0, id % 40) AS key")
    key_by_id = dict(df.collect())
    expected = [
        (a, b)
        for a, b in itertools.combinations(range(300), 2)
        if key_by_id[a] == key_by_id[b] and (a + b) % 3
    ]
    with session_settings(spark, STATIC_SHUFFLE_CONF):
        result_df = pairs.self_join_by_key(df, ["key"], "id", "(id_a + id_b) % 3 != 0")
        assert collect_sorted_rows(result_df, "id_a", "id_b") == expected
        assert largest_task_share(result_df) < 1 / 4


def test_rank_in_bands_assigns_consecutive_ranks_per_group(skewed):
    ranked_df = rank_in_bands(skewed, ["key"], F.expr("id DIV 100"), ["id"])
    rows = sorted(skewed.collect())
    group_sizes = Counter(key for _, key in rows)
    running_counts = Counter()
    expected = []
    for row_id, key in rows:
        running_counts[key] += 1
        expected.append((row_id, running_counts[key], group_sizes[key]))
    assert collect_sorted_rows(ranked_df, "id", "rank_no", "group_size") == expected


def test_histogram_quantiles_are_exact(spark):
    rng = random.Random(2)
    groups = {size: sorted(rng.choices(range(-3, 9), k=size)) for size in range(1, 31)}
    df = make_df(
        spark,
        group=[size for size in groups for _ in range(size)],
        value=sum(groups.values(), []),
    )
    histogram_df = with_cumulative_counts(
        df.groupBy("group", "value").count(), ["group"], "value"
    )
    assert collect_sorted_rows(
        histogram_df.groupBy("group").agg(
            histogram_median("value"), histogram_percentile("value", 90)
        )
    ) == [
        (size, statistics.median(values), values[math.ceil(size * 9 / 10) - 1])
        for size, values in groups.items()
    ]


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = range(400)
    star = range(1000, 1200)
    self_loop = range(2000, 2001)
    edges = [
        *itertools.pairwise(chain),
        *((star[-1], leaf) for leaf in star[:-1]),
        (self_loop[0], self_loop[0]),
    ]
    vertices, neighbours = zip(*edges)
    members = {}
    for vertex, component in connected_components(
        make_df(spark, vertex=vertices, neighbour=neighbours)
    ).collect():
        members.setdefault(component, []).append(vertex)
    assert sorted(map(sorted, members.values())) == [
        list(chain),
        list(star),
        list(self_loop),
    ]


def test_fuzzy_join_finds_all_strings_within_edit_distance_one(spark, either_join):
    alphabet = "aé🎨"
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in itertools.product(alphabet, repeat=length)
    ]

    def generate_single_edits(text):
        splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
        return {
            head + char + tail[skip:]
            for head, tail in splits
            for char in ("", *alphabet)
            for skip in (0, 1)
        }

    expected = [
        (text, variant, int(text != variant))
        for text in texts
        for variant in generate_single_edits(text) & set(texts)
    ]
    result_df = join_within_one_edit(
        make_df(spark, typed_text=[*texts, "a" * 10**6]),
        make_df(spark, known_text=texts),
    )
    assert collect_sorted_rows(
        result_df, "typed_text", "known_text", "edit_distance"
    ) == in_order(expected)


def test_only_hot_keys_are_preaggregated(spark):
    df = make_df(spark, key=[0] * 1_000 + [None] * 1_000 + [*range(1, 11)] * 2)
    with session_settings(spark, STATIC_SHUFFLE_CONF):
        joined_df = join_with_preaggregation(
            df,
            make_df(spark, key=list(range(10))),
            ["key"],
            lambda hot_df: hot_df.distinct(),
        )
        assert Counter(key for (key,) in collect_sorted_rows(joined_df)) == {
            0: 1,
            **dict.fromkeys(range(1, 10), 2),
        }


def test_long_traffic_window_preaggregates_only_hot_apps(spark, make_inputs):
    tracking_rows = [make_tracking_row("busy", 5290)] * 500 + [
        make_tracking_row("quiet", 5290, 3),
        make_tracking_row("quiet", 5290, 4),
        make_tracking_row("quiet", 5200),
    ]
    tracking_df = Inputs(spark, make_inputs(tracking=tracking_rows)).tracking
    anchors_df = make_df(spark, package_name=["busy", "quiet"], server_day=[5300, 5301])
    with session_settings(spark, STATIC_SHUFFLE_CONF):
        traffic = collect_sorted_rows(
            join_traffic_in_window(anchors_df, tracking_df, -28, 7),
            "package_name",
            "day_offset",
            "impression",
        )
    assert traffic == [("busy", -10, 500), ("quiet", -11, 3), ("quiet", -11, 4)]
