"""Tests that input audit results do not depend on partitioning and that task size stays bounded as tables grow."""

import re

import pytest

from tagshelf.analytics.quality import input_quality_audit, get_quarantine_table
from tagshelf.operators import joins
from tagshelf.sources.warehouse import Release, Warehouse
from tagshelf.tables import TRACKING
from tests.support import make_app_row, make_tracking_row, collect_sorted_rows


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Capture the physical plan that writes the tracking quarantine table, keyed by table name."""
    plans, original_replace = {}, Release.replace

    def replace_spy(release, table, df):
        if table.name == get_quarantine_table(TRACKING).name:
            df.explain()
            plans[table.name] = re.sub(r"#\d+L?", "", capsys.readouterr().out)
        return original_replace(release, table, df)

    monkeypatch.setattr(Release, "replace", replace_spy)
    return plans


def test_counts_duplicates_for_hot_unknown_and_null_apps(
    spark, make_inputs, either_join
):
    days = range(5290, 5310)
    tracking = [
        make_tracking_row(name, day, loaded=loaded_day)
        for name in ("a", "b", None)
        for day in days
        for loaded_day in (5320, 5321)
    ]
    data = make_inputs(
        apps=[make_app_row(1, "a"), make_app_row(2, "a"), make_app_row(3, None)],
        tracking=[*tracking, make_tracking_row("a", 5311)],
    )

    warehouse = Warehouse(spark)
    counts_df = input_quality_audit(spark, data, state=warehouse)
    assert collect_sorted_rows(
        counts_df.filter("table_name = 'tracking'"),
        "rule_name",
        "total_rows",
        "bad_rows",
    ) == [
        ("incomplete", 121, 40),
        ("inverted", 121, 0),
        ("negative", 121, 0),
        ("repeated", 121, 60),
        ("unknown_app", 121, 40),
    ]
    assert (
        collect_sorted_rows(
            counts_df.filter("table_name = 'tlink'"), "total_rows", "bad_rows"
        )
        == [(0, 0)] * 3
    )
    assert (
        collect_sorted_rows(
            warehouse.read(get_quarantine_table(TRACKING)), "copies", "loaded_day"
        )
        == [(2, 5320)] * 60
    )


@pytest.mark.parametrize("busy_rows", [0, 100])
def test_tracking_is_shuffled_once_with_partition_count_based_on_row_count(
    spark, make_inputs, monkeypatch, written_plans, either_join, busy_rows
):
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 20)
    tracking = [
        make_tracking_row("busy" if i < busy_rows else f"app{i}", 5000 + i)
        for i in range(200)
    ]
    counts_df = input_quality_audit(
        spark, make_inputs(apps=[make_app_row(1, "app199")], tracking=tracking)
    )
    assert collect_sorted_rows(
        counts_df.filter("table_name = 'tracking' AND rule_name = 'unknown_app'"),
        "bad_rows",
    ) == [(199,)]

    plan = written_plans["tracking_audit"]
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan) == ["20"]
    assert re.search(r"HashAggregate.*\n.*HashAggregate.*\n.*REPARTITION_BY_NUM", plan)
    assert len(re.findall(r"Exchange ", plan)) == 2
    assert "Sort" not in plan
