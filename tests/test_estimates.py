"""Tests that compare sketches, confidence intervals and samples with exact results."""

import bisect
import csv
import math
from collections import Counter

import numpy as np
import pytest

from tagshelf.analytics.impact import segment_rate_intervals
from tagshelf.analytics.traffic import approx_active_apps, approx_funnel_quantiles
from tagshelf.analytics.workflow import qa_sample
from tests.support import (
    make_app_row,
    query_duckdb,
    make_tracking_row,
    links,
    collect_sorted_rows,
    write_modified_copy,
)


@pytest.fixture(scope="module")
def reordered_data(messy_data, tmp_path_factory):
    reorder_queries = {
        name: f"FROM {name} t ORDER BY hash(t)"
        for name in ("apps", "tlink", "tracking")
    }
    return write_modified_copy(
        messy_data, tmp_path_factory.mktemp("reordered"), **reorder_queries
    )


def test_active_app_estimates_are_within_five_percent(spark, sample_data):
    data = str(sample_data / "sf0.1")
    exact_rows = query_duckdb(
        data,
        """SELECT server_day, count(DISTINCT app) FILTER (day = server_day),
                  count(DISTINCT app) FILTER (day > server_day - 7), count(DISTINCT app)
           FROM reporting_days
           LEFT JOIN (SELECT DISTINCT app, day FROM tracking WHERE install > 0)
               ON day BETWEEN server_day - 27 AND server_day
           GROUP BY ALL ORDER BY ALL""",
    )
    for estimated, exact in zip(
        collect_sorted_rows(approx_active_apps(spark, data)), exact_rows, strict=True
    ):
        assert estimated[0] == exact[0] and estimated[1:] == pytest.approx(
            exact[1:], rel=0.05, abs=2
        )


def test_install_is_counted_for_exactly_the_length_of_each_rolling_window(
    spark, make_inputs
):
    tracking = [make_tracking_row("", 5290, install=1)] * 2 + [
        make_tracking_row(None, 5290, install=1),
        make_tracking_row("a", 5290, install=-1),
        make_tracking_row("b", None),
    ]
    for day, *counts in collect_sorted_rows(
        approx_active_apps(spark, make_inputs(tracking=tracking))
    ):
        assert counts == [
            int(0 <= day - 5290 < window_days) for window_days in (1, 7, 28)
        ]


def test_approx_quantiles_of_daily_totals_are_within_rank_tolerance(spark, messy_data):
    totals = dict(
        query_duckdb(
            messy_data,
            """SELECT play_category, list(impressions ORDER BY impressions)
               FROM (SELECT play_category, app, day, sum(impression) AS impressions
                     FROM weekly_tracking JOIN named_apps ON package_name = app
                     WHERE impression IS NOT NULL GROUP BY ALL)
               GROUP BY ALL""",
        )
    )
    actual = collect_sorted_rows(approx_funnel_quantiles(spark, messy_data))
    assert {row[0]: row[1] for row in actual} == {
        category: len(values) for category, values in totals.items()
    }
    for category, size, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect.bisect_left(totals[category], value) + 1
            max_rank = bisect.bisect_right(totals[category], value)
            tolerance = 0.005 * size + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * size <= max_rank + tolerance
            )


def test_intervals_match_a_reference_bootstrap(spark, sample_data):
    data = str(sample_data / "sf0.1")
    query = "SELECT tag_segment, list(install_7d / impression_7d) FROM segment_members WHERE impression_7d > 0"
    rates = dict(query_duckdb(data, f"{query} GROUP BY ALL"))
    actual = collect_sorted_rows(segment_rate_intervals(spark, data))
    assert [row[0] for row in actual] == sorted(rates)
    rng = np.random.default_rng(4)
    for segment, package_count, mean, low, high in actual:
        values = np.sort(rates[segment])
        assert (package_count, mean) == (len(values), pytest.approx(values.mean()))
        means = np.array([rng.choice(values, len(values)).mean() for _ in range(5_000)])
        assert (
            0.01 <= (means < low).mean() <= 0.05
            and 0.95 <= (means < high).mean() <= 0.99
        )


def test_intervals_do_not_depend_on_row_order(spark, messy_data, reordered_data):
    assert collect_sorted_rows(
        segment_rate_intervals(spark, messy_data)
    ) == collect_sorted_rows(segment_rate_intervals(spark, reordered_data))


def test_interval_bounds_equal_the_rate_for_a_single_package(spark, make_inputs):
    data = make_inputs(
        apps=[make_app_row(1, "a")],
        tlink=links(1, range(3), 5290),
        tracking=[make_tracking_row("a", 5291, 3, install=1)],
    )
    intervals = collect_sorted_rows(
        segment_rate_intervals(spark, data), "tag_segment", "rate_low", "rate_high"
    )
    assert intervals == [("Editor", 1 / 3, 1 / 3), ("Total", 1 / 3, 1 / 3)]


def test_qa_sample_takes_ten_percent_of_each_stratum_and_writes_csv(
    spark, sample_data, tmp_path
):
    data = str(sample_data / "sf0.1")
    tags = query_duckdb(
        data, "SELECT package_name, tagged_by, app_type, server_day FROM tags"
    )
    stratum_sizes = Counter(row[1:3] for row in tags)
    sample = collect_sorted_rows(qa_sample(spark, data, csv_dir=tmp_path / "sample"))

    assert len(set(sample)) == len(sample) and set(sample) <= {
        (*row, stratum_sizes[row[1:3]]) for row in tags
    }
    assert Counter(row[1:3] for row in sample) == {
        stratum: math.ceil(size / 10) for stratum, size in stratum_sizes.items()
    }
    for day in range(5285, 5375):
        sample_cdf, population_cdf = (
            np.mean([row[3] <= day for row in rows]) for rows in (sample, tags)
        )
        assert abs(sample_cdf - population_cdf) <= 0.1

    csv_rows = []
    for path in (tmp_path / "sample").glob("*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            csv_rows += [tuple(record.values()) for record in csv.DictReader(file)]
    assert sorted(csv_rows) == sorted(tuple(map(str, row)) for row in sample)


def test_qa_sample_depends_on_seed_but_not_on_row_order(
    spark, messy_data, reordered_data
):
    sample = collect_sorted_rows(qa_sample(spark, messy_data))
    assert collect_sorted_rows(qa_sample(spark, reordered_data)) == sample
    assert collect_sorted_rows(qa_sample(spark, messy_data, seed=1)) != sample
