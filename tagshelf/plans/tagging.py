"""Jobs that load ``editor_tags`` and report on the editors' output."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagshelf.config import Rules, resolve_rules
from tagshelf.operators import performance, tagging
from tagshelf.operators.calendar import build_calendar, get_day_range, get_days_to_load
from tagshelf.operators.segments import compute_segment_metrics
from tagshelf.plans.worklists import with_exported_queue
from tagshelf.sources.scratch import materialize
from tagshelf.store import (
    ENRICHED_MARK,
    MEASURED_MARK,
    InputSource,
    WarehouseSource,
    Store,
    advance_mark,
)
from tagshelf.tables import (
    APPS,
    EDITOR_TAG_REPORT,
    EDITOR_TAGS,
    LINKS,
    SEGMENT_METRICS,
    TAG_DAY_COLUMNS,
)


def calendar(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Return the date, weekday and week of every server day in the tracking range, including days without data."""
    return build_calendar(
        spark, get_day_range(Store(spark, data, **options).inputs.tracking, "day")
    )


def resume_range(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Return the calendar days that the next daily run will load into the warehouse."""
    store = Store(spark, data, **options)
    return build_calendar(
        spark, get_days_to_load(store.warehouse.read(EDITOR_TAGS), store.rules)
    )


def tagged_apps_backfill(
    spark: SparkSession,
    data: InputSource,
    state: WarehouseSource = None,
    rules: Rules | None = None,
    days: range | None = None,
) -> DataFrame:
    """Append each app to ``editor_tags``, dated the earliest of ``days`` on which editors completed its tagging.

    ``days`` defaults to all reporting days. Packages already in the table are skipped and left unchanged,
    so the job is idempotent. Returns the appended rows.
    """
    store = Store(spark, data, state, rules)
    store.inputs.check(APPS, LINKS)
    return _load_new_tags(
        store, store.rules.reporting_days if days is None else days
    ).selectExpr(*TAG_DAY_COLUMNS)


def tagged_apps_day(
    spark: SparkSession,
    data: InputSource,
    state: WarehouseSource = None,
    rules: Rules | None = None,
    day: int | None = None,
) -> DataFrame:
    """Append and return the apps whose tagging was completed on ``day``, by default the last complete day."""
    day = resolve_rules(rules).last_day if day is None else day
    return tagged_apps_backfill(spark, data, state, rules, range(day, day + 1))


def editor_report(
    spark: SparkSession,
    data: InputSource,
    state: WarehouseSource = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Publish ``editor_tag_report``: counts of completed apps and games per editor and day, by rating.

    The report is fully rebuilt from ``editor_tags``, so a rerun cannot drop or double-count a day.
    """
    store = Store(spark, data, state, rules)
    return store.warehouse.publish(
        EDITOR_TAG_REPORT, tagging.aggregate_editor_output(store.tags)
    )


def late_link_repair(
    spark: SparkSession,
    data: InputSource,
    state: WarehouseSource = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Correct ``editor_tags`` rows that are missing or wrong because of late-arriving links.

    The daily run never reprocesses past days, so this job recomputes all reporting days and upserts the rows that
    differ. Counters are recomputed for every row on the affected tag days, because the daily run treats a day with
    any impressions as fully measured. If the table is already enriched, the corrected rows are enriched too.
    ``editor_tag_report`` and, if it exists, ``segment_metrics`` are rebuilt in the same release.
    Returns the corrections.
    """
    store = Store(spark, data, state, rules)
    rules = store.rules
    expected_tags = tagging.tagged_apps(
        store.inputs.apps, store.inputs.links, rules.reporting_days, rules
    )
    with store.warehouse.release() as release:
        existing_tags = release.read(EDITOR_TAGS)
        corrections = materialize(
            tagging.find_tag_corrections(existing_tags, expected_tags)
        )
        corrected_tags = corrections.selectExpr(*EDITOR_TAGS.columns)
        if ENRICHED_MARK in release.marks:
            corrected_tags = with_exported_queue(store, release).enrich(
                corrected_tags, rules.first_day
            )
        tags = materialize(
            existing_tags.join(corrections, "package_name", "left_anti").unionByName(
                corrected_tags
            )
        )

        affected_days = (
            performance.select_cohorts(corrections, rules.measurable_days)
            .agg(F.collect_set("server_day"))
            .first()[0]
        )
        totals = performance.compute_first_week_totals(
            tags.filter(F.col("server_day").isin(affected_days)), store.inputs.tracking
        )
        tags = release.replace(EDITOR_TAGS, performance.merge_counters(tags, totals))
        release.replace(EDITOR_TAG_REPORT, tagging.aggregate_editor_output(tags))
        if release.has(SEGMENT_METRICS):
            release.replace(
                SEGMENT_METRICS,
                compute_segment_metrics(
                    with_exported_queue(store, release).enriched_tags, rules
                ),
            )
    return corrections.select(
        "package_name",
        "change_kind",
        "stored_day",
        "server_day",
        "number_of_tags",
        "tagged_by",
    )


def update_tags(
    store: Store,
    transform: Callable[[DataFrame], DataFrame],
    completed_days: Mapping[str, range] | None = None,
) -> DataFrame:
    """Apply ``transform`` to ``editor_tags`` and publish the result, backfilling the table first if it is missing.

    ``completed_days`` maps ``MEASURED_MARK`` or ``ENRICHED_MARK`` to the days that this update completes. The update
    is skipped if ``transform`` returns the same DataFrame object it was given.
    """
    existing_tags = (
        store.tags
        if store.has(EDITOR_TAGS)
        else _load_new_tags(store, store.rules.reporting_days)
    )
    updated_tags = transform(existing_tags)
    if updated_tags is existing_tags:
        return existing_tags
    with store.warehouse.release() as release:
        for mark, days in (completed_days or {}).items():
            advance_mark(release, mark, days, store.rules)
        return release.replace(EDITOR_TAGS, updated_tags)


def _load_new_tags(store: Store, days: range) -> DataFrame:
    with store.warehouse.release() as release:
        existing_tags = release.read(EDITOR_TAGS)
        new_tags = tagging.build_new_editor_tags(
            existing_tags, store.inputs.apps, store.inputs.links, days, store.rules
        )
        appended_tags = release.append(EDITOR_TAGS, new_tags)
        affected_marks = [
            mark
            for mark in (MEASURED_MARK, ENRICHED_MARK)
            if release.marks.get(mark, days.start - 1) >= days.start
        ]
        if affected_marks and (new_days := get_day_range(appended_tags, "server_day")):
            release.marks.update(
                {
                    mark: min(release.marks[mark], new_days.start - 1)
                    for mark in affected_marks
                }
            )
        return appended_tags
