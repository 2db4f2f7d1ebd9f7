"""Tests that links are combined across apps with the same package name."""

import pytest

from tagshelf.analytics.coverage import cumulative_qualification, tagging_rejections
from tagshelf.analytics.editors import editor_credit_split
from tagshelf.plans.tagging import tagged_apps_backfill
from tests.support import (
    make_app_row,
    assert_same_rows,
    links,
    collect_sorted_rows,
    write_inputs,
)

DUPLICATE_NAME_INPUTS = {
    "apps": [
        make_app_row(1, "pooled", editors=None, category="unrated"),
        make_app_row(2, "pooled", "GAME", category="needs twelve"),
        make_app_row(3, "pooled", category="has no link"),
        make_app_row(4, "pooled", category="higher id"),
        make_app_row(5, "overlap"),
        make_app_row(6, "overlap"),
        make_app_row(7, None),
        make_app_row(8, None),
    ],
    "tlink": [
        *links(1, [1, 2], 5290, "ann"),
        *links(4, [2, 3], 5290, "bob"),
        # Both apps have the same two tags, which count once each. The third distinct tag is added a day later.
        *links(5, [1, 2], 5290),
        *links(6, [1, 2], 5290),
        *links(6, [3], 5291),
        # Links are not combined across apps with a null package name.
        *links(7, [1, 2], 5290),
        *links(8, [3], 5290),
    ],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("namesakes"), **DUPLICATE_NAME_INPUTS)


def test_shared_package_uses_attributes_of_lowest_qualifying_app_id(
    spark, data, either_join
):
    columns = (
        "package_name",
        "server_day",
        "number_of_tags",
        "tagged_by",
        "play_category",
    )
    assert collect_sorted_rows(tagged_apps_backfill(spark, data), *columns) == [
        ("pooled", 5290, 3, "ann", "HAS NO LINK")
    ]


def test_rejections_exclude_all_apps_of_a_recorded_package(spark, data):
    expected = [
        (5, "too_few_tags"),
        (6, "too_few_tags"),
        (7, "no_package"),
        (8, "no_package"),
    ]
    assert (
        collect_sorted_rows(tagging_rejections(spark, data), "app_id", "reason")
        == expected
    )


def test_shared_package_tags_accumulate_across_days(spark, data):
    assert collect_sorted_rows(cumulative_qualification(spark, data)) == [
        ("overlap", 5291, 3, None),
        ("pooled", 5290, 3, 5290),
    ]


def test_package_credit_is_split_between_editors_of_different_apps(spark, data):
    assert_same_rows(
        collect_sorted_rows(editor_credit_split(spark, data)),
        [("ann", 0.5, 1, 0, 1), ("bob", 0.5, 1, 0, 0)],
    )
