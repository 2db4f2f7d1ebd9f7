"""Job that migrates a legacy installation's history into the warehouse, so the daily run can resume from it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagshelf.config import Rules, resolve_rules
from tagshelf.operators.calendar import get_day_range
from tagshelf.operators.ranking import first_per_group
from tagshelf.operators.segments import compute_segment_metrics
from tagshelf.operators.tagging import aggregate_editor_output
from tagshelf.session import run_concurrently
from tagshelf.sources import files
from tagshelf.sources.scratch import materialize, scratch_scope
from tagshelf.sources.table_exports import read_table_export
from tagshelf.store import (
    ENRICHED_MARK,
    MEASURED_MARK,
    InputSource,
    WarehouseSource,
    Store,
    as_warehouse,
    advance_mark,
)
from tagshelf.tables import (
    COUNTER_COLUMNS,
    DOWNLOAD_TRENDS,
    EDITOR_TAG_REPORT,
    EDITOR_TAGS,
    SEGMENT_METRICS,
    TIER_DAY_COLUMNS,
    TAG_DAY_COLUMNS,
    Table,
)

EXPORTED_TAGS = Table(
    EDITOR_TAGS.name, {**TAG_DAY_COLUMNS, **dict.fromkeys(COUNTER_COLUMNS, "bigint")}
)

# Maps current column names to their legacy names in the exports.
LEGACY_COLUMN_NAMES = {
    "weekday": "day",
    **{counter: f"7day_{counter.removesuffix('_7d')}" for counter in COUNTER_COLUMNS},
    **{column: str(tier) for tier, column in TIER_DAY_COLUMNS.items()},
}

HISTORY_QUARANTINE = Table(
    "history_quarantine", {"export": "string", "reason": "string", "record": "string"}
)

_HISTORY_IMPORTED_MARK = "history imported"


def import_reporting_history(
    spark: SparkSession,
    data: InputSource,
    export_dir: str,
    state: WarehouseSource = None,
    rules: Rules | None = None,
    current_day: int | None = None,
) -> DataFrame:
    """Import exported ``editor_tags`` and ``download_trends``, which cannot be rebuilt from the current catalog.

    ``export_dir`` contains each table as ``<table>.csv`` or as a ``<table>`` directory of CSV files, with
    ``LEGACY_COLUMN_NAMES`` in the header. Exported values are not recomputed, except that ``in_playstore`` is cleared
    for delisted apps. The flags, publication date and both reports are added, and all four tables are published together.

    Records with a missing package or tag day, an unparsable value, or a duplicate package (the earliest is kept) go
    to ``history_quarantine`` with the reason. The first import takes precedence over stored rows for the same packages.
    Later imports only add missing packages and milestone days, so they never revert a daily run.

    Returns each published package with its ``editor_tags`` columns and milestone days, null where a table has no match.
    """
    rules, warehouse = resolve_rules(rules, current_day), as_warehouse(spark, state)
    with scratch_scope(spark), warehouse.release() as release:
        (imported_tags, rejected_tags), (imported_trends, rejected_trends) = (
            run_concurrently(
                spark,
                partial(
                    _split_valid_and_quarantined,
                    spark,
                    export_dir,
                    EXPORTED_TAGS,
                    ["package_name", "server_day"],
                ),
                partial(
                    _split_valid_and_quarantined,
                    spark,
                    export_dir,
                    DOWNLOAD_TRENDS,
                    ["package_name"],
                ),
            )
        )
        imported_tags = imported_tags.selectExpr(
            "*", "0 AS pie", "0 AS hot", "CAST(NULL AS date) AS publication_date"
        )
        stored_tags = release.read(EDITOR_TAGS)
        stored_trends = release.read(DOWNLOAD_TRENDS)
        if _HISTORY_IMPORTED_MARK in release.marks:
            tags, trends = _merge_tags(stored_tags, imported_tags), _merge_trends(
                stored_trends, imported_trends
            )
        else:
            tags, trends = _merge_tags(imported_tags, stored_tags), _merge_trends(
                imported_trends, stored_trends
            )
            release.marks[_HISTORY_IMPORTED_MARK] = rules.current_day

        trends = release.replace(DOWNLOAD_TRENDS, trends)
        store = Store(spark, data, warehouse, rules, version=release)
        tags = release.replace(EDITOR_TAGS, store.enrich(tags, since_day=0))
        measured_days, *_ = run_concurrently(
            spark,
            lambda: get_day_range(tags.filter("impression_7d != 0"), "server_day"),
            lambda: release.replace(EDITOR_TAG_REPORT, aggregate_editor_output(tags)),
            lambda: release.replace(
                SEGMENT_METRICS, compute_segment_metrics(tags, rules)
            ),
            lambda: release.replace(
                HISTORY_QUARANTINE, rejected_tags.unionByName(rejected_trends)
            ),
        )
        advance_mark(
            release,
            MEASURED_MARK,
            range(rules.first_day, min(measured_days.stop, rules.measurable_days.stop)),
            rules,
        )
        advance_mark(release, ENRICHED_MARK, rules.reporting_days, rules)
    return tags.join(trends, "package_name", "full")


def _split_valid_and_quarantined(
    spark: SparkSession, export_dir: str, table: Table, required: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Read an export and return its valid records, deduplicated by package, and the rest as quarantine rows."""
    table_dir = f"{export_dir}/{table.name}"
    path = table_dir if files.exists(spark, table_dir) else f"{table_dir}.csv"
    records = materialize(
        read_table_export(spark, path, table, LEGACY_COLUMN_NAMES, required)
    )
    sort_columns = [
        *(column for column in table.columns if column != "package_name"),
        "record",
    ]
    valid = materialize(
        first_per_group(records.filter("fault IS NULL"), ["package_name"], sort_columns)
    )
    rejected = records.select("fault", "record").exceptAll(
        valid.select("fault", "record")
    )
    reason = F.coalesce("fault", F.lit("repeated package"))
    return valid.select(*table.columns), rejected.withColumns(
        {"export": F.lit(table.name), "reason": reason}
    )


def _merge_tags(preferred: DataFrame, fallback: DataFrame) -> DataFrame:
    return preferred.unionByName(fallback.join(preferred, "package_name", "left_anti"))


def _merge_trends(preferred: DataFrame, fallback: DataFrame) -> DataFrame:
    tier_day_exprs = (
        f"coalesce(nullif(one.{column}, 0), other.{column}, one.{column}) AS {column}"
        for column in TIER_DAY_COLUMNS.values()
    )
    joined = preferred.alias("one").join(
        fallback.alias("other"), "package_name", "full"
    )
    return joined.selectExpr("package_name", *tier_day_exprs)
