"""Tests for warehouse guarantees and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tagshelf import Warehouse
from tagshelf.operators.joins import fits_broadcast
from tagshelf.session import run_concurrently
from tagshelf.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from tagshelf.tables import SchemaMismatchError, Table
from tests.support import collect_sorted_rows

NUMBERS = Table("numbers", {"id": "bigint"})
PARTITIONED_TABLE = Table(
    "by_part", {"part": "bigint", "id": "bigint"}, partition_by="part"
)


def get_data_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path)


def test_release_commits_atomically_and_old_versions_stay_readable(spark, warehouse):
    warehouse.publish(NUMBERS, spark.range(1))
    with warehouse.release() as release:
        release.append(NUMBERS, spark.range(1, 3))
        release.replace(
            PARTITIONED_TABLE, spark.range(2).selectExpr("id", "id AS part")
        )
        assert release.read(NUMBERS).count() == 3
        assert (
            warehouse.read(NUMBERS).count(),
            warehouse.read(PARTITIONED_TABLE).count(),
        ) == (1, 0)
    assert (
        warehouse.read(NUMBERS).count(),
        warehouse.read(PARTITIONED_TABLE).count(),
    ) == (3, 2)
    assert collect_sorted_rows(warehouse.version(1).read(NUMBERS)) == [(0,)]


def test_partitions_are_overwritten_or_cleared_without_deleting_files(
    spark, warehouse, tmp_path
):
    warehouse.publish(PARTITIONED_TABLE, spark.range(3).selectExpr("id AS part", "id"))
    files_before = set(tmp_path.rglob("*"))
    with warehouse.release() as release:
        release.replace_partitions(
            PARTITIONED_TABLE,
            spark.range(7, 9).selectExpr("1L AS part", "id"),
            partitions=[2],
        )
    assert collect_sorted_rows(warehouse.read(PARTITIONED_TABLE)) == [
        (0, 0),
        (1, 7),
        (1, 8),
    ]
    assert collect_sorted_rows(
        warehouse.version().read(PARTITIONED_TABLE, partitions=[0, 2])
    ) == [(0, 0)]
    assert files_before <= set(tmp_path.rglob("*"))


def test_appends_are_compacted_without_data_loss(spark, warehouse, monkeypatch):
    monkeypatch.setattr("tagshelf.sources.warehouse.MAX_APPENDS", 3)
    for number in range(1, 8):
        with warehouse.release() as release:
            release.append(
                PARTITIONED_TABLE,
                spark.range(number, number + 1).selectExpr("id DIV 7 AS part", "id"),
            )
        assert warehouse.version().number == number
    assert collect_sorted_rows(warehouse.read(PARTITIONED_TABLE)) == [
        (number // 7, number) for number in range(1, 8)
    ]
    assert len(warehouse.read(PARTITIONED_TABLE).inputFiles()) == 3


def test_obsolete_folders_are_unreferenced_by_retained_versions(spark, warehouse):
    replaced_df = warehouse.publish(NUMBERS, spark.range(1))
    warehouse.publish(NUMBERS, spark.range(2))
    with warehouse.release() as release:
        release.append(NUMBERS, spark.range(3))
    assert warehouse.obsolete_folders(keep_versions=3) == []
    assert warehouse.obsolete_folders(keep_versions=1) == [
        str(get_data_dir(replaced_df))
    ]


def test_concurrent_write_conflict_fails_the_later_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.release() as stale_release:
        stale_release.replace(NUMBERS, spark.range(5))
        warehouse.publish(NUMBERS, spark.range(1))
    assert warehouse.read(NUMBERS).count() == 1


def test_schema_is_validated_on_write_and_read(spark, warehouse):
    with pytest.raises(SchemaMismatchError, match="id should be bigint but is string"):
        warehouse.publish(NUMBERS, spark.range(1).selectExpr("string(id) AS id"))
    warehouse.publish(NUMBERS, spark.range(1))
    with pytest.raises(
        SchemaMismatchError, match="name should be string but is missing"
    ):
        warehouse.read(Table("numbers", {"id": "bigint", "name": "string"}))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_dir = get_data_dir(materialize(spark.range(3)))
    with scratch_scope(spark):
        (scoped_dir,) = run_concurrently(
            spark, lambda: get_data_dir(materialize(spark.range(3)))
        )
        assert scoped_dir.exists() and scoped_dir.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_paths_support_spaces_and_percent_signs(spark, tmp_path):
    published_df = Warehouse(spark, tmp_path / "50% of café").publish(
        NUMBERS, spark.range(3)
    )
    assert published_df.count() == 3 and fits_broadcast(published_df)


def test_checkpoint_dir_is_required_on_a_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
