"""Tests for streaming jobs with out-of-order data, restarts between batches, and batch replays."""

import datetime
import itertools
import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tagshelf import Inputs, Rules, Warehouse
from tagshelf.analytics.editors import editor_scorecard
from tagshelf.sources import warehouse as warehouse_module
from tagshelf.store import Store
from tagshelf.streaming import links as link_streams
from tagshelf.streaming import sessions, snapshots, tracking
from tagshelf.streaming.runner import read_stream
from tagshelf.tables import DOWNLOAD_COUNTS, LINKS, TRACKING
from tests.support import (
    make_app_row,
    make_tracking_row,
    links,
    make_timestamp,
    collect_sorted_rows,
    write_table,
)


class StreamHarness:
    """Run a streaming job from a landing directory into a warehouse, restarting it on each ``deliver`` call."""

    def __init__(self, spark, base_dir, table, job):
        self.spark = spark
        self.table = table
        self.job = job
        self.landing = base_dir / "landing"
        self.root = base_dir / "state"
        self.warehouse = Warehouse(spark, self.root)
        self.file_numbers = itertools.count()
        self.landing.mkdir()

    def deliver(self, *batches):
        for rows in batches:
            write_table(
                self.landing / f"{next(self.file_numbers)}.parquet", self.table, rows
            )
        self.job(
            read_stream(self.spark, self.landing, self.table, 1), self.warehouse
        ).awaitTermination()

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash right after publishing a batch."""
        (commits_dir,) = self.root.glob("_streams/*/commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()

    def rows(self, table, *columns):
        return collect_sorted_rows(self.warehouse.read(table), *columns)

    def written_by(self, batch, table):
        """Process one batch and return the rows of all files it adds to ``table``."""
        files_before = set(self.root.glob(f"{table.name}/**/*.parquet"))
        self.deliver(batch)
        new_files = set(self.root.glob(f"{table.name}/**/*.parquet")) - files_before
        return [
            tuple(row.values())
            for file in new_files
            for row in pq.ParquetFile(file).read().to_pylist()
        ]


def test_batch_is_applied_exactly_once_on_crash_before_or_after_publish(
    spark, tmp_path
):
    def simulate_crash(table_name):
        raise OSError("lost the cluster")

    harness = StreamHarness(spark, tmp_path, TRACKING, tracking.stream_tracking_totals)
    harness.deliver(
        [
            make_tracking_row("a", 5286, 5),
            make_tracking_row("a", 5287, 1),
            make_tracking_row("a", 5287, 1),
            make_tracking_row(None, 5287),
            make_tracking_row("a", None),
        ]
    )

    harness.warehouse.after_write = simulate_crash
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        harness.deliver(
            [make_tracking_row("a", 5293, -7), make_tracking_row("b", 5293, None)]
        )
    harness.warehouse.after_write = None
    harness.deliver()
    harness.forget_last_commit()
    harness.deliver([])

    assert harness.rows(
        tracking.WEEKLY_TOTALS, "app", "week_start", "row_count", "impressions"
    ) == [
        ("a", datetime.date(2014, 6, 16), 1, 5),
        ("a", datetime.date(2014, 6, 23), 3, -5),
        ("b", datetime.date(2014, 6, 23), 1, 0),
    ]
    assert harness.written_by(
        [make_tracking_row("b", 5290, 4)], tracking.WEEKLY_TOTALS
    ) == [("b", 1, 4, 0, 0, 0, 0)]


def test_compaction_merges_deltas_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_APPENDS", 3)
    harness = StreamHarness(spark, tmp_path, TRACKING, tracking.stream_tracking_totals)
    harness.deliver(*[[make_tracking_row("a", 5290, 5)]] * 4)
    assert harness.rows(
        replace(tracking.WEEKLY_TOTALS, combine=None), "impressions"
    ) == [(5,), (15,)]
    assert harness.rows(tracking.WEEKLY_TOTALS, "row_count", "impressions") == [(4, 20)]


def test_links_are_deduplicated_regardless_of_arrival_delay(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, LINKS, link_streams.stream_link_ingest)
    harness.deliver(
        links(1, [1, 1, None], 5290) + links(2, [1], 5290, "ALGO_text"),
        links(1, [1], 5370),
    )
    harness.deliver(
        links(1, [1], 5290, loaded=5371)
        + links(1, [1], 5290, "Ann")
        + links(1, [1], 5290, None)
    )
    assert collect_sorted_rows(link_streams.count_links_per_day(harness.warehouse)) == [
        (5290, 3, 2, 1, 2),
        (5370, 1, 1, 0, 1),
    ]
    assert harness.rows(link_streams.LINK_QUARANTINE, "node_id", "updated_by") == [
        (1, None),
        (None, "ann"),
    ]


def test_late_links_qualify_update_and_backdate_tagged_apps(
    spark, tmp_path, make_inputs
):
    apps_df = Inputs(
        spark,
        make_inputs(
            apps=[
                make_app_row(1, "split"),
                make_app_row(2, "moves"),
                make_app_row(3, "repeats"),
            ]
        ),
    ).apps
    harness = StreamHarness(
        spark,
        tmp_path,
        LINKS,
        lambda stream_df, warehouse: link_streams.stream_tagged_apps(
            stream_df, apps_df, warehouse
        ),
    )
    columns = ("package_name", "server_day", "number_of_tags", "tagged_by")

    harness.deliver(
        links(1, [1, 2], 5290, "bob")
        + links(2, range(3), 5350)
        + links(3, [1, 2], 5290)
    )
    assert harness.rows(link_streams.LIVE_EDITOR_TAGS, *columns) == [
        ("moves", 5350, 3, "ann")
    ]

    harness.deliver(
        links(1, [3], 5290, "cy")
        + links(2, range(4), 5300, "bob")
        + links(3, [2], 5290),
        links(1, [4, None], 5290, "ann") + links(2, range(9), 5301),
    )
    assert harness.rows(link_streams.LIVE_EDITOR_TAGS, *columns) == [
        ("moves", 5300, 4, "bob"),
        ("split", 5290, 4, "ann"),
    ]
    assert harness.written_by(links(1, [4], 5290), link_streams.LIVE_EDITOR_TAGS) == []
    assert (
        len(harness.written_by(links(1, [5], 5290), link_streams.LIVE_EDITOR_TAGS)) == 1
    )


def test_links_are_aggregated_by_package_name_across_batches(
    spark, tmp_path, make_inputs
):
    apps_df = Inputs(
        spark,
        make_inputs(
            apps=[make_app_row(1, "pooled", "GAME"), make_app_row(9, "pooled")]
        ),
    ).apps
    harness = StreamHarness(
        spark,
        tmp_path,
        LINKS,
        lambda stream_df, warehouse: link_streams.stream_tagged_apps(
            stream_df, apps_df, warehouse
        ),
    )
    columns = ("package_name", "app_type", "number_of_tags")

    harness.deliver(links(9, [1, 2], 5290), links(1, [2, 3], 5290))
    assert harness.rows(link_streams.LIVE_EDITOR_TAGS, *columns) == [
        ("pooled", "APPLICATION", 3)
    ]
    harness.deliver(links(9, range(12), 5290))
    assert harness.rows(link_streams.LIVE_EDITOR_TAGS, *columns) == [
        ("pooled", "GAME", 12)
    ]


def test_apps_tagged_on_current_day_appear_in_later_reports(
    spark, tmp_path, make_inputs
):
    first_batch = (
        links(1, range(3), 5375) + links(2, [1, 2], 5376) + links(3, range(3), 5290)
    )
    second_batch = links(2, [3], 5376)
    tables = {
        "apps": [
            make_app_row(1, "today"),
            make_app_row(2, "tomorrow"),
            make_app_row(3, "earlier"),
        ],
        "tracking": [make_tracking_row("earlier", 5291, 9)],
    }
    data, rules = make_inputs(**tables), Rules(current_day=5375)
    apps_df = Inputs(spark, data).apps
    harness = StreamHarness(
        spark,
        tmp_path,
        LINKS,
        lambda stream_df, warehouse: link_streams.stream_tagged_apps(
            stream_df, apps_df, warehouse, rules
        ),
    )
    harness.deliver(first_batch)
    assert collect_sorted_rows(
        Store(spark, data, harness.warehouse, rules).tags, "package_name"
    ) == [("earlier",)]

    rules = Rules(current_day=5377)
    harness.deliver(second_batch)
    backfill_df = Store(
        spark, make_inputs(**tables, tlink=first_batch + second_batch), rules=rules
    ).tags
    assert collect_sorted_rows(
        Store(spark, data, harness.warehouse, rules).tags
    ) == collect_sorted_rows(backfill_df)
    scorecard_df = editor_scorecard(spark, data, state=harness.warehouse, rules=rules)
    assert collect_sorted_rows(scorecard_df, "packages", "impression_7d") == [(3, 9)]


def test_late_link_merges_sessions_across_week_boundary(spark, tmp_path):
    sunday, monday = 5286, 5287
    harness = StreamHarness(spark, tmp_path, LINKS, sessions.stream_editor_sessions)
    harness.deliver(
        links(1, [1, 1], sunday, clock="23:30")
        + links(1, [None], monday, clock="00:30")
        + links(2, [1], monday, clock="01:00:00.000001")
    )
    assert len(harness.rows(sessions.EDITOR_SESSIONS)) == 3

    harness.deliver(
        links(None, [1], monday, clock="00:00"),
        links(1, [1], monday, "ALGO_text", "00:45"),
    )
    assert harness.rows(
        sessions.EDITOR_SESSIONS, "session_start", "session_end", "links", "targets"
    ) == [
        (make_timestamp(sunday, "23:30"), make_timestamp(monday, "00:30"), 4, 1),
        (
            make_timestamp(monday, "01:00:00.000001"),
            make_timestamp(monday, "01:00:00.000001"),
            1,
            1,
        ),
    ]
    written_rows = harness.written_by(
        links(3, [1], monday, clock="01:10"), sessions.EDITOR_SESSIONS
    )
    assert written_rows == [
        (
            "ann",
            make_timestamp(monday, "01:00:00.000001"),
            make_timestamp(monday, "01:10"),
            2,
            2,
        )
    ]


def test_multi_week_session_is_extended(spark, tmp_path):
    timestamps = [
        make_timestamp(5286) + datetime.timedelta(minutes=30 * step)
        for step in range(48 * 20)
    ]
    harness = StreamHarness(spark, tmp_path, LINKS, sessions.stream_editor_sessions)
    harness.deliver(
        [(1, 1, ts, "shared", 5310) for ts in timestamps[:-1]],
        [(2, 1, timestamps[-1], "shared", 5310)],
    )
    assert harness.rows(
        sessions.EDITOR_SESSIONS, "session_start", "links", "targets"
    ) == [(timestamps[0], len(timestamps), 2)]


def test_out_of_order_batches_match_in_order_sessionization(spark, tmp_path):
    rng = random.Random(6)
    timestamps = [
        make_timestamp(5286) + datetime.timedelta(minutes=5 * rng.randrange(400))
        for _ in range(240)
    ]
    rows = [
        (rng.randrange(5), 1, ts, rng.choice(["ann", "Ann", ""]), 5290)
        for ts in timestamps
    ]
    morning_rows = [row for row in rows if row[2].hour in range(5, 9)]
    other_rows = [row for row in rows if row not in morning_rows]
    harness = StreamHarness(spark, tmp_path, LINKS, sessions.stream_editor_sessions)
    harness.deliver(other_rows[::2] + morning_rows[::2], other_rows[1::2])
    harness.deliver(morning_rows[1::2])

    expected = []
    for app_id, _, ts, editor, _ in sorted(rows, key=lambda row: (row[3], row[2])):
        if (
            not expected
            or expected[-1][0] != editor
            or ts - expected[-1][1][-1] > datetime.timedelta(minutes=30)
        ):
            expected.append((editor, [], set()))
        expected[-1][1].append(ts)
        expected[-1][2].add(app_id)
    assert collect_sorted_rows(
        harness.warehouse.read(sessions.EDITOR_SESSIONS).drop("week_start")
    ) == [
        (editor, timestamps[0], timestamps[-1], len(timestamps), len(app_ids))
        for editor, timestamps, app_ids in expected
    ]


def test_rows_loaded_after_grace_period_are_routed_to_late_table(
    spark, tmp_path, make_inputs, either_join
):
    data = make_inputs(
        apps=[
            make_app_row(1, "closed"),
            make_app_row(2, "open"),
            make_app_row(3, "quiet"),
        ],
        tlink=links(1, range(3), 5290)
        + links(2, range(3), 5367)
        + links(3, range(3), 5366),
    )
    tags_df = Store(spark, data).stored_tags
    harness = StreamHarness(
        spark,
        tmp_path,
        TRACKING,
        lambda stream_df, warehouse: tracking.stream_seven_day_funnel(
            stream_df, tags_df, warehouse
        ),
    )
    harness.deliver(
        [
            make_tracking_row("closed", 5291, 100, loaded=5300),
            make_tracking_row("closed", 5290, 100),
            make_tracking_row("open", 5368, 4),
        ]
    )
    harness.deliver(
        [
            make_tracking_row("closed", 5297, 2, loaded=5299),
            make_tracking_row("closed", 5298, 100),
            make_tracking_row("open", 5368, 4),
        ]
    )

    funnels_df = tracking.read_live_funnels(harness.warehouse)
    assert collect_sorted_rows(
        funnels_df, "package_name", "impression_7d", "late_rows", "closed"
    ) == [
        ("closed", 2, 1, True),
        ("open", 8, 0, False),
        ("quiet", 0, 0, True),
    ]
    assert harness.rows(tracking.LATE_TRACKING, "app", "day", "loaded_day") == [
        ("closed", 5291, 5300)
    ]
    written_rows = harness.written_by(
        [make_tracking_row("open", 5369, 3), make_tracking_row("quiet", 5369, 0)],
        tracking.LIVE_FUNNELS,
    )
    assert written_rows == [("open", 5367, 3, 0, 0, 0, 0, 0)]


def test_older_snapshot_backdates_milestone(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, DOWNLOAD_COUNTS, snapshots.stream_milestones
    )
    harness.deliver(
        [
            (5300, "a", 500),
            (5301, "a", 1000),
            (5300, None, 500),
            (5300, "b", 750),
            (5300, "c", None),
        ]
    )
    harness.deliver([(5310, "a", 1000)], [(5290, "a", 500)])
    assert harness.rows(snapshots.MILESTONES) == [("a", 500, 5290), ("a", 1000, 5301)]
    assert (
        harness.written_by([(5290, "a", 500), (5320, "a", 1000)], snapshots.MILESTONES)
        == []
    )
    assert harness.written_by(
        [(5320, "a", 500), (5320, "b", 500)], snapshots.MILESTONES
    ) == [("b", 5320)]
