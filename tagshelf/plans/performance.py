"""Jobs that compute funnel metrics for the first week after tagging, and views of their intermediate results."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagshelf.config import Rules
from tagshelf.operators import performance
from tagshelf.plans.tagging import update_tags
from tagshelf.sources.scratch import materialize
from tagshelf.store import MEASURED_MARK, InputSource, WarehouseSource, Store
from tagshelf.tables import COUNTER_COLUMNS, TRACKING

_RESULT_COLUMNS = ("package_name", "server_day", *COUNTER_COLUMNS)


def refresh_performance(
    spark: SparkSession,
    data: InputSource,
    state: WarehouseSource = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Compute first-week counters for all pending cohorts and merge them into ``editor_tags``.

    Nothing is written if no days are pending. Returns the counters for all packages.
    """
    store = Store(spark, data, state, rules)
    store.inputs.check(TRACKING)

    def measure_pending_cohorts(tags: DataFrame) -> DataFrame:
        return performance.measure_days(
            tags, store.inputs.tracking, store.due_days(tags)
        )

    return update_tags(
        store, measure_pending_cohorts, {MEASURED_MARK: store.rules.measurable_days}
    ).selectExpr(*_RESULT_COLUMNS)


def merge_funnel(
    spark: SparkSession,
    data: InputSource,
    state: WarehouseSource = None,
    rules: Rules | None = None,
    days: range | None = None,
) -> DataFrame:
    """Recompute cohort counters, whether pending or not, to include late-arriving tracking rows.

    ``days`` defaults to all tag days whose waiting period has elapsed. Returns the counters for all packages,
    with ``restated`` flagging those that changed.
    """
    store = Store(spark, data, state, rules)
    days = store.rules.measurable_days if days is None else days
    counters_sql = f"array({', '.join(COUNTER_COLUMNS)})"
    previous_counters = store.tags.selectExpr(
        "package_name", f"{counters_sql} AS before"
    )
    measure_cohorts = partial(
        performance.measure_days, tracking=store.inputs.tracking, days=days
    )
    merged = update_tags(store, measure_cohorts, {MEASURED_MARK: days})
    return merged.join(previous_counters, "package_name").selectExpr(
        *_RESULT_COLUMNS, f"{counters_sql} != before AS restated"
    )


def pending_range(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Return the first and last tag day that tomorrow's run will measure, and the package count for that range.

    The result is empty if nothing is pending.
    """
    cohorts = pending_cohorts(spark, data, **options)
    return (
        cohorts.groupBy("range_start", "range_end")
        .count()
        .withColumnRenamed("count", "packages")
    )


def pending_cohorts(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Return the packages that tomorrow's run will measure. ``range_start`` is the earliest day still pending."""
    store = Store(spark, data, **options)
    tags = materialize(
        store.measured_tags.select("package_name", "server_day", "impression_7d")
    )
    days = performance.get_pending_days(
        tags, replace(store.rules, current_day=store.rules.current_day + 1)
    )
    bounds = (f"{days.start} AS range_start", f"{days.stop - 1} AS range_end")
    return performance.select_cohorts(tags, days).selectExpr("*", *bounds)


def daily_funnel(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Return daily funnel metrics for the first week of each measurable package."""
    store = Store(spark, data, **options)
    cohorts = performance.select_cohorts(store.stored_tags, store.rules.measurable_days)
    return performance.compute_first_week_daily(cohorts, store.inputs.tracking)


def seven_day_funnel(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Compute first-week totals directly from tracking for each measurable package that had traffic."""
    store = Store(spark, data, **options)
    cohorts = performance.select_cohorts(store.stored_tags, store.rules.measurable_days)
    return performance.compute_first_week_totals(cohorts, store.inputs.tracking)
