"""Tests for the daily run on a small dataset with hand-computed expected results."""

import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tagshelf import Inputs, Rules, config
from tagshelf.analytics.editors import editor_scorecard
from tagshelf.operators.performance import (
    summarise_cohorts,
    measure_days,
    get_pending_days,
)
from tagshelf.plans.segments import segment_report
from tagshelf.plans.tagging import late_link_repair, resume_range, tagged_apps_backfill
from tagshelf.tables import (
    COUNTER_COLUMNS,
    LINKS,
    RESULT_TABLES,
)
from tests.small_store import SMALL_STORE, TODAY
from tests.support import (
    make_app_row,
    make_df,
    make_tracking_row,
    links,
    collect_sorted_rows,
    write_inputs,
)

RULES = Rules(current_day=TODAY)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("small"), **SMALL_STORE)


def read_result_tables(warehouse):
    return {
        table.name: collect_sorted_rows(warehouse.read(table))
        for table in RESULT_TABLES
    }


@pytest.fixture
def before_and_after_late_links(make_inputs):
    common_inputs = {
        "apps": [
            make_app_row(1, "on time"),
            make_app_row(2, "late", status=2),
            make_app_row(3, "recent"),
        ],
        "tracking": [
            make_tracking_row("on time", 5291, 100),
            make_tracking_row("late", 5291, 7),
            make_tracking_row("recent", 5296, 1),
        ],
        "sheet_exports": [(1, "queue", "package_name\nlate\n")],
    }
    on_time_links = links(1, range(3), 5290) + links(3, range(3), 5295)
    return make_inputs(**common_inputs, tlink=on_time_links), make_inputs(
        **common_inputs, tlink=on_time_links + links(2, range(3), 5290)
    )


@pytest.mark.parametrize(
    "days", [range(5285, 5288), range(5287, 5288), range(5286, 5287)]
)
def test_cohort_summary_does_not_change_counters_for_edge_case_rows(
    spark, make_inputs, either_join, days
):
    tags_df = make_df(
        spark,
        package_name=["a", "b", "b", None, "undated"],
        server_day=pa.array([5285, 5287, 5287, 5287, None], pa.int32()),
        **dict.fromkeys(COUNTER_COLUMNS, [4, None, None, 0, 0]),
    )
    tracking_df = Inputs(
        spark,
        make_inputs(
            tracking=[
                make_tracking_row("a", 5286),
                make_tracking_row("b", 5294, 3),
                make_tracking_row(None, 5288),
            ]
        ),
    ).tracking
    summary = summarise_cohorts(tags_df, RULES)
    assert get_pending_days(tags_df, RULES, summary) == range(5287, 5288)
    assert not get_pending_days(tags_df.limit(0), RULES)
    assert collect_sorted_rows(
        measure_days(tags_df, tracking_df, days, summary)
    ) == collect_sorted_rows(measure_days(tags_df, tracking_df, days))
