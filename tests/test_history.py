"""Tests for importing history from an earlier installation. All exports, including malformed records, are synthetic."""

import datetime
from decimal import Decimal

import pytest

from tagshelf import Warehouse
from tagshelf.cli import main
from tagshelf.plans.history import import_reporting_history
from tagshelf.sources.table_exports import read_table_export
from tagshelf.tables import (
    EDITOR_TAGS,
    RESULT_TABLES,
    TIER_DAY_COLUMNS,
    SchemaMismatchError,
    Table,
)
from tests.small_store import SMALL_STORE, TODAY
from tests.support import in_order, collect_sorted_rows

TAG_RECORD = {
    "7day_impression": 900,
    "7day_detail": 90,
    "7day_market": 9,
    "7day_install": 4,
    "7day_uninstall": None,
    "server_day": 5285,
    "date": "2014-06-21",
    "day": "Saturday",
    "in_playstore": 1,
    "app_type": "APPLICATION",
    "play_category": "",
    "internal_rating": "7.5",
    "play_rating": None,
    "size": 3,
    "price": "0.99",
    "min_downloads": 50,
    "number_of_tags": 5,
    "tagged_by": "cy",
    "unused": "x",
    "package_name": "a.note",
}
TREND_RECORD = {"package_name": "a.note", **dict.fromkeys(TIER_DAY_COLUMNS, 0)}
NOTES = Table(
    "notes", {"number": "int", "day": "date", "price": "decimal(3,1)", "note": "string"}
)


def write_export(path, records, line_end="\n", encoding="utf-8"):
    def quote_field(value):
        return "" if value is None else '"{}"'.format(str(value).replace('"', '""'))

    lines = [records[0], *(record.values() for record in records)]
    path.write_bytes(
        "".join(",".join(map(quote_field, line)) + line_end for line in lines).encode(
            encoding
        )
    )
    return str(path)


def write_history(export_dir, tags, trends):
    write_export(export_dir / "editor_tags.csv", tags)
    write_export(export_dir / "download_trends.csv", trends)
    return str(export_dir)


def read_result_tables(warehouse):
    return [collect_sorted_rows(warehouse.read(table)) for table in RESULT_TABLES]


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_strings_round_trip_unchanged(spark, tmp_path, line_end, encoding):
    notes = [
        None,
        "",
        " ",
        " a\t",
        "a,b",
        '"',
        '""',
        'a "b",',
        "a\nb",
        "a\r\nb\r",
        "\n",
        "\\",
        "\\N",
        "NULL",
        "#é中",
    ]
    records = [
        {"NUMBER": 1, "price": "7.50", "day": "2014-06-21", "text": note}
        for note in notes
    ]
    path = write_export(tmp_path / "notes.csv", records, line_end, encoding)
    result_df = read_table_export(spark, path, NOTES, {"note": "text"}, ["number"])
    expected = [
        (1, datetime.date(2014, 6, 21), Decimal("7.5"), note, None) for note in notes
    ]
    assert collect_sorted_rows(result_df.drop("record")) == in_order(expected)


def test_reports_error_reason_for_each_malformed_record(spark, tmp_path):
    expected_errors = {
        '1,"","",': None,
        ",,,": "no number",
        "99999999999,,,": "unreadable number",
        "2,2014,,": "unreadable day",
        "3,2014-02-30,,": "unreadable day",
        "4,,7.25,": "unreadable price",
        "5,,100,": "unreadable price",
        "6,,": "wrong number of cells",
        "7,,,,": "wrong number of cells",
    }
    (tmp_path / "notes.csv").write_text(
        "\n".join(["number,day,price,note", *expected_errors])
    )
    result_df = read_table_export(spark, str(tmp_path), NOTES, {}, ["number"])
    assert [row.fault for row in result_df.collect()] == list(expected_errors.values())


def test_missing_column_aborts_import_before_publishing(spark, make_inputs, tmp_path):
    export_dir = write_history(
        tmp_path,
        [TAG_RECORD],
        [{name: value for name, value in TREND_RECORD.items() if name != 5000}],
    )
    warehouse = Warehouse(spark)
    with pytest.raises(
        SchemaMismatchError, match="download_trends lacks the columns 5000$"
    ):
        import_reporting_history(spark, make_inputs(), export_dir, warehouse)
    assert warehouse.version().number == 0


def test_import_command_overwrites_matching_backfilled_rows(
    spark, make_inputs, tmp_path
):
    common_args = [
        "--data",
        make_inputs(**SMALL_STORE),
        "--state",
        str(tmp_path / "state"),
        "--current-day",
        str(TODAY),
    ]
    main(["run", "tagged_apps_backfill", *common_args, "--option", "days=5285..5285"])
    main(
        ["import", write_history(tmp_path, [TAG_RECORD], [TREND_RECORD]), *common_args]
    )
    tags_df = Warehouse(spark, tmp_path / "state").read(EDITOR_TAGS)
    assert collect_sorted_rows(tags_df, "package_name", "min_downloads") == [
        ("a.note", 50),
        ("g.race", 500),
    ]
