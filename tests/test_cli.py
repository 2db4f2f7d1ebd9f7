"""End-to-end tests for the command-line interface."""

import pytest

from tagshelf import Warehouse
from tagshelf.cli import main
from tagshelf.registry import JOBS, REPORTS
from tagshelf.streaming.snapshots import MILESTONES
from tagshelf.tables import DOWNLOAD_COUNTS, EDITOR_TAGS, TRACKING
from tests.small_store import SMALL_STORE
from tests.support import make_tracking_row, collect_sorted_rows, write_table


def run(*args):
    main([str(arg) for arg in args])


def test_every_job_and_report_is_listed_with_a_summary(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == 2 * len(JOBS + REPORTS) and all(line.strip() for line in lines)


def test_jobs_and_reports_share_a_warehouse(spark, make_inputs, tmp_path, capsys):
    state_args = ("--state", tmp_path / "state")
    common_args = (
        "--data",
        make_inputs(**SMALL_STORE),
        *state_args,
        "--current-day",
        "2014-07-02",
    )
    run(
        "run",
        "tagged_apps_backfill",
        *common_args,
        "--option",
        "days=5285..5285",
        "--rule",
        "game_tags=11"
    )
    tags_df = Warehouse(spark, tmp_path / "state").read(EDITOR_TAGS)
    assert collect_sorted_rows(tags_df, "package_name") == [
        ("a.note",),
        ("g.race",),
        ("g.short",),
    ]

    (tmp_path / "shards" / "week_25").mkdir(parents=True)
    write_table(
        tmp_path / "shards" / "week_25" / "rows.parquet",
        TRACKING,
        [make_tracking_row("g.short", 5286, 8)],
    )
    run("consolidate", tmp_path / "shards", *state_args)
    run(
        "report",
        "seven_day_funnel",
        *common_args,
        "--from-state",
        "tracking",
        "--output",
        tmp_path / "funnel"
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "funnel")), "package_name", "impression_7d"
    ) == [("g.short", 8)]

    capsys.readouterr()
    run("status", *state_args)
    assert "|editor_tags|3|5285|3|" in capsys.readouterr().out.replace(" ", "")

    run("run", "flag_queued", *common_args, "--without", "editor_tag_queue")
    capsys.readouterr()
    run("obsolete", *state_args, "--keep-versions", 1)
    replaced_tags_path, empty_quarantine_path = capsys.readouterr().out.splitlines()
    assert all(replaced_tags_path in path for path in tags_df.inputFiles())
    assert "tracking_quarantine" in empty_quarantine_path


def test_stream_processes_available_data_and_terminates(spark, make_inputs, tmp_path):
    (tmp_path / "landing").mkdir()
    write_table(
        tmp_path / "landing" / "rows.parquet", DOWNLOAD_COUNTS, [(5290, "a", 500)]
    )
    path_args = (
        "--landing",
        tmp_path / "landing",
        "--into",
        tmp_path / "live",
        "--data",
        make_inputs(),
    )
    run("stream", "milestones", *path_args, "--current-day", 5296)
    assert collect_sorted_rows(
        Warehouse(spark, tmp_path / "live").read(MILESTONES)
    ) == [("a", 500, 5290)]


def test_qa_sample_is_written_under_the_state_directory(spark, make_inputs, tmp_path):
    command = (
        "report",
        "qa_sample",
        "--data",
        make_inputs(**SMALL_STORE),
        "--current-day",
        "2014-07-02",
    )
    with pytest.raises(SystemExit, match="csv_dir"):
        run(*command)
    for sample_dir in ("draw_1", "draw_2"):
        run(*command, "--state", tmp_path)
        sample_df = spark.read.csv(
            str(tmp_path / "qa_sample" / "2014-07-02" / sample_dir), header=True
        )
        assert collect_sorted_rows(sample_df, "package_name") == [
            ("a.fresh",),
            ("a.gone",),
            ("a.note",),
            ("g.race",),
        ]
