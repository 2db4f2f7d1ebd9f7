"""Tests that shard consolidation writes every row to the tracking or quarantine table in a single pass."""

import pytest

from tagshelf.plans.shards import TRACKING_QUARANTINE, consolidate_tracking_shards
from tagshelf.sources.warehouse import Release, Warehouse
from tagshelf.tables import TRACKING
from tests.support import make_tracking_row, in_order, collect_sorted_rows, write_table


@pytest.fixture
def make_shards(tmp_path):
    def write_shards(**shards):
        for name, rows in shards.items():
            (tmp_path / name).mkdir()
            write_table(tmp_path / name / "shard.parquet", TRACKING, rows)
        return tmp_path

    return write_shards


def test_invalid_rows_are_quarantined_unchanged_including_duplicates(
    spark, make_shards
):
    valid_rows = [
        make_tracking_row("a", 5287),
        make_tracking_row("a", 5287),
        make_tracking_row("", 5288, None),
        make_tracking_row("b", 5293, -2),
    ]
    invalid_rows = [
        make_tracking_row(None, 5287),
        make_tracking_row(None, 5287),
        make_tracking_row("a", None),
        make_tracking_row("a", 5294),
        (None,) * len(TRACKING.columns),
    ]
    warehouse = Warehouse(spark)
    consolidate_tracking_shards(
        spark,
        make_shards(
            week=valid_rows + invalid_rows,
            undated=[make_tracking_row("c", None)],
            empty=[],
        ),
        warehouse,
    )

    assert collect_sorted_rows(warehouse.read(TRACKING)) == in_order(valid_rows)
    quarantined_rows = [
        *((*row, "week") for row in invalid_rows),
        (*make_tracking_row("c", None), "undated"),
    ]
    assert collect_sorted_rows(warehouse.read(TRACKING_QUARANTINE)) == in_order(
        quarantined_rows
    )


def test_returns_empty_result_when_there_are_no_shards(spark, make_shards):
    assert collect_sorted_rows(consolidate_tracking_shards(spark, make_shards())) == []


def test_quarantine_write_does_not_rescan_shards(spark, make_shards, monkeypatch):
    tables_reading_shards = []
    original_write = Release._write

    def write_spy(release, table, df):
        tables_reading_shards.extend(
            table.name for path in df.inputFiles() if path.endswith("shard.parquet")
        )
        return original_write(release, table, df)

    monkeypatch.setattr(Release, "_write", write_spy)
    consolidate_tracking_shards(
        spark,
        make_shards(week=[make_tracking_row("a", 5287), make_tracking_row(None, 5287)]),
    )
    assert tables_reading_shards == ["tracking"]
