"""Tests for the physical plan properties that determine how the core jobs scale."""

import re

import pytest

from tagshelf import Inputs, Warehouse
from tagshelf.analytics import lookalikes
from tagshelf.analytics.downloads import download_spells
from tagshelf.analytics.traffic import approx_heavy_apps
from tagshelf.operators import performance, tagging
from tagshelf.operators.ranking import top_per_group
from tagshelf.operators.segments import compute_segment_metrics
from tagshelf.plans.segments import segment_total
from tagshelf.store import Store
from tagshelf.tables import TRACKING
from tests.small_store import SMALL_STORE
from tests.support import (
    SAMPLE_RULES,
    make_app_row,
    make_tracking_row,
    links,
    session_settings,
    make_tagged_catalog,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.fixture
def data(sample_data):
    return str(sample_data / "sf0.001")


def test_date_filter_is_pushed_down_to_links_scan(spark, data, plan_of):
    inputs = Inputs(spark, data)
    plan = plan_of(
        tagging.tagged_apps(inputs.apps, inputs.links, range(5300, 5301), SAMPLE_RULES)
    )
    assert (
        "GreaterThanOrEqual(update_date,2014-07-06T00:00), LessThan(update_date,2014-07-07T00:00)"
        in plan
    )
    assert "loaded_day" not in plan


def test_tracking_partitions_are_pruned_to_the_cohort_week(
    spark, make_inputs, plan_of, either_join
):
    store = Store(spark, make_inputs(**SMALL_STORE))
    partitioned_tracking_df = Warehouse(spark).publish(TRACKING, store.inputs.tracking)
    cohort_df = performance.select_cohorts(store.stored_tags, range(5285, 5286))
    plan = plan_of(
        performance.compute_first_week_totals(cohort_df, partitioned_tracking_df)
    )

    assert re.search(r"PartitionFilters: \[[^]]*\(day >= 5286\), \(day < 5293\)", plan)
    if either_join == "broadcast":
        assert (
            "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1
        )
    else:
        assert "BroadcastExchange" not in plan
        assert "HashAggregate(keys=[package_name, day], functions=[partial_sum" in plan


def test_segment_report_scans_each_large_table_once_without_python_udfs(
    spark, data, plan_of
):
    with session_settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(
            compute_segment_metrics(Store(spark, data).enriched_tags, SAMPLE_RULES)
        )
    assert plan.count("tracking.parquet") == plan.count("download_counts.parquet") == 1
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).selectExpr("id", "id % 2 AS half")
    assert "row_number(), 3, Partial" in plan_of(top_per_group(df, ["half"], ["id"], 3))


def test_segment_scans_only_required_tables(spark, data, plan_of):
    assert not re.search(
        "download_counts|publications|editor_tag_queue",
        plan_of(segment_total(spark, data)),
    )


def test_low_traffic_apps_are_filtered_before_shuffle_by_app(
    spark, make_inputs, plan_of
):
    plan = plan_of(
        approx_heavy_apps(spark, make_inputs(tracking=[make_tracking_row("a", 5290)]))
    )
    assert plan.index("Exchange hashpartitioning(week_start, app") < plan.index(
        "BroadcastHashJoin [week_start, bucket"
    )


def test_download_spells_plan_does_not_grow_with_snapshot_days(
    spark, make_inputs, plan_of, monkeypatch
):
    monkeypatch.setattr(Warehouse, "publish", lambda warehouse, table, df: df)
    plan = plan_of(
        download_spells(
            spark,
            make_inputs(download_counts=[(day, "a", 5) for day in range(4000, 5000)]),
        )
    )
    assert "BroadcastHashJoin [server_day" in plan and "4001,4002" not in plan.replace(
        " ", ""
    )


def test_lookalike_pairs_are_unique_without_a_deduplication_shuffle(
    spark, make_inputs, plan_of
):
    data = make_inputs(
        **make_tagged_catalog({f"copy.{i}": range(20 + i % 2) for i in range(200)})
    )
    pairs_df = lookalikes.approx_lookalike_pairs(spark, data)
    assert "Aggregate" not in plan_of(pairs_df)
    assert pairs_df.count() == pairs_df.distinct().count() == 200 * 199 // 2
