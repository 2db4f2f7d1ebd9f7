"""Funnel metrics for each app in the seven days after it was tagged."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tagshelf.config import FUNNEL_DAYS, Rules
from tagshelf.functions.days import day_in_range
from tagshelf.functions.values import total
from tagshelf.operators.traffic import AnchorStats, join_traffic_in_window
from tagshelf.sources.sizes import total_bytes
from tagshelf.tables import COUNTER_COLUMNS, FUNNEL_STEPS, TOTAL_COLUMNS

_COHORT_KEY = ["package_name", "server_day"]


def summarise_cohorts(tags: DataFrame, rules: Rules) -> list[Row]:
    """Collect the total ``impression_7d`` and key size in ``bytes`` for each measurable ``server_day`` in ``tags``.

    A job that calls both ``get_pending_days`` and ``measure_days`` can pass them the result to save a scan of ``tags``.
    """
    by_day = select_cohorts(tags, rules.measurable_days).groupBy("server_day")
    return by_day.agg(
        total("impression_7d"), total_bytes(tags.select(*_COHORT_KEY)).alias("bytes")
    ).collect()


def get_pending_days(
    tags: DataFrame, rules: Rules, summary: list[Row] | None = None
) -> range:
    """Return the tag days to measure, from the first day with zero impressions through the last measurable day.

    A measured day that really had no impressions stays pending, so it and every later day are reprocessed.
    Advance ``rules.first_day`` past such a day to stop this.
    """
    summary = summarise_cohorts(tags, rules) if summary is None else summary
    first_pending_day = min(
        (cohort.server_day for cohort in summary if cohort.impression_7d == 0),
        default=None,
    )
    return (
        range(0)
        if first_pending_day is None
        else range(first_pending_day, rules.last_measurable_day + 1)
    )


def select_cohorts(tags: DataFrame, days: range) -> DataFrame:
    """Return the packages tagged on ``days``."""
    return tags.filter(day_in_range("server_day", days))


def compute_first_week_daily(tags: DataFrame, tracking: DataFrame) -> DataFrame:
    """Return each package's daily funnel totals for its first week, omitting days without tracking rows."""
    return (
        _get_first_week_traffic(tags, tracking)
        .withColumnRenamed("day", "tracking_day")
        .groupBy(*_COHORT_KEY, "tracking_day")
        .agg(
            *(
                F.expr(f"sum({step}) AS {name}")
                for step, name in zip(FUNNEL_STEPS, TOTAL_COLUMNS)
            )
        )
    )


def compute_first_week_totals(
    tags: DataFrame, tracking: DataFrame, anchor_stats: AnchorStats | None = None
) -> DataFrame:
    """Return the five seven-day counters for each package that has tracking rows in its first week."""
    return (
        _get_first_week_traffic(tags, tracking, anchor_stats)
        .groupBy(*_COHORT_KEY)
        .agg(*map(total, FUNNEL_STEPS, COUNTER_COLUMNS))
    )


def merge_counters(tags: DataFrame, totals: DataFrame) -> DataFrame:
    """Update the counters of the packages in ``totals``. Unmatched rows are unchanged, and no rows are inserted."""
    renames = {counter: f"fresh_{counter}" for counter in COUNTER_COLUMNS}
    return (
        tags.join(totals.withColumnsRenamed(renames), _COHORT_KEY, "left")
        .withColumns(
            {
                counter: F.coalesce(renames[counter], counter)
                for counter in COUNTER_COLUMNS
            }
        )
        .drop(*renames.values())
    )


def measure_days(
    tags: DataFrame, tracking: DataFrame, days: range, summary: list[Row] | None = None
) -> DataFrame:
    """Recompute the counters of the packages tagged on ``days``. If given, ``summary`` must cover those days."""
    if not days:
        return tags
    anchor_stats = None if summary is None else _get_cohort_extent(summary, days)
    return merge_counters(
        tags,
        compute_first_week_totals(select_cohorts(tags, days), tracking, anchor_stats),
    )


def _get_cohort_extent(summary: list[Row], days: range) -> AnchorStats:
    bytes_by_day = {
        cohort.server_day: cohort.bytes
        for cohort in summary
        if cohort.server_day in days
    }
    return AnchorStats(
        min(bytes_by_day, default=None),
        max(bytes_by_day, default=None),
        sum(bytes_by_day.values()),
    )


def _get_first_week_traffic(
    tags: DataFrame, tracking: DataFrame, anchor_stats: AnchorStats | None = None
) -> DataFrame:
    return join_traffic_in_window(
        tags.select(*_COHORT_KEY), tracking, 1, FUNNEL_DAYS, anchor_stats
    )
