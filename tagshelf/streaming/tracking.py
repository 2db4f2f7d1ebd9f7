"""Streaming aggregation of tracking rows into weekly totals and seven-day funnel counters for tagged apps."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagshelf.config import FUNNEL_DAYS, Rules, resolve_rules
from tagshelf.functions.days import to_week_start
from tagshelf.functions.values import total
from tagshelf.operators.joins import join_with_preaggregation, join_lookup
from tagshelf.session import run_concurrently
from tagshelf.sources.scratch import materialize
from tagshelf.sources.warehouse import Release, Warehouse
from tagshelf.streaming.runner import with_merge_aggregate, start
from tagshelf.tables import (
    COUNTER_COLUMNS,
    FUNNEL_STEPS,
    TOTAL_COLUMNS,
    TRACKING,
    Table,
)

WEEKLY_TOTALS = with_merge_aggregate(
    Table(
        "weekly_totals",
        {
            "app": "string",
            "week_start": "date",
            "row_count": "bigint",
            **dict.fromkeys(TOTAL_COLUMNS, "bigint"),
        },
        key=("app", "week_start"),
        partition_by="week_start",
    ),
    "sum",
)

_FUNNEL_SUM_COLUMNS = (*COUNTER_COLUMNS, "late_rows")

LIVE_FUNNELS = with_merge_aggregate(
    Table(
        "live_funnels",
        {
            "package_name": "string",
            "server_day": "int",
            **dict.fromkeys(_FUNNEL_SUM_COLUMNS, "bigint"),
            "week_start": "date",
        },
        key=("package_name", "server_day"),
        partition_by="week_start",
    ),
    "sum",
)
LATE_TRACKING = Table("late_tracking", {**TRACKING.columns, "server_day": "int"})


def stream_tracking_totals(
    tracking: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update per-app funnel totals in ``weekly_totals``. Late rows count toward their event week."""

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        increments_df = (
            batch_df.filter("app IS NOT NULL AND day IS NOT NULL")
            .groupBy("app", to_week_start("day").alias("week_start"))
            .agg(
                F.expr("count(*) AS row_count"),
                *map(total, FUNNEL_STEPS, TOTAL_COLUMNS),
            )
        )
        release.append(WEEKLY_TOTALS, increments_df)

    return start("tracking_totals", tracking, warehouse, process_batch, every)


def stream_seven_day_funnel(
    tracking: DataFrame,
    tags_df: DataFrame,
    warehouse: Warehouse,
    rules: Rules | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the seven-day funnel counters for the packages in ``tags_df``.

    Rows loaded after the package's waiting period are written to ``late_tracking`` instead. Lateness is
    based on ``loaded_day`` rather than processing time, so replaying the stream produces the same counters.
    The package lookup is materialized in scratch space, so an enclosing ``scratch_scope`` must outlive the stream.
    """
    rules = resolve_rules(rules)
    with warehouse.release() as init_release:
        new_tags_df = tags_df.join(
            init_release.read(LIVE_FUNNELS), "package_name", "left_anti"
        )
        zero_counters_df = new_tags_df.selectExpr(
            *LIVE_FUNNELS.key, *(f"0L AS {column}" for column in _FUNNEL_SUM_COLUMNS)
        )
        init_release.append(
            LIVE_FUNNELS,
            zero_counters_df.withColumn("week_start", to_week_start("server_day")),
        )
    tag_days_df = materialize(
        init_release.read(LIVE_FUNNELS).selectExpr(
            "package_name AS app", "server_day", "week_start"
        )
    )
    in_funnel_window = f"day - server_day BETWEEN 1 AND {FUNNEL_DAYS}"
    is_late = f"loaded_day > server_day + {rules.wait_days}"

    def increment_counters(batch_df: DataFrame, release: Release) -> None:
        increments_df = (
            join_with_preaggregation(
                batch_df.withColumn("row_count", F.lit(1)),
                tag_days_df,
                ["app"],
                _sum_by_loaded_day,
            )
            .filter(in_funnel_window)
            .groupBy(F.col("app").alias("package_name"), "server_day", "week_start")
            .agg(
                *(
                    total(f"if({is_late}, 0, {step})", counter)
                    for step, counter in zip(FUNNEL_STEPS, COUNTER_COLUMNS)
                ),
                total(f"if({is_late}, row_count, 0)", "late_rows"),
            )
        )
        release.append(
            LIVE_FUNNELS,
            increments_df.filter(
                " OR ".join(f"{column} != 0" for column in _FUNNEL_SUM_COLUMNS)
            ),
        )

    def append_late_rows(batch_df: DataFrame, release: Release) -> None:
        # Filter before the join: only the few rows with this much load delay can be late, regardless of tag day.
        delayed_df = batch_df.filter(
            f"loaded_day - day > {rules.wait_days - FUNNEL_DAYS}"
        )
        release.append(
            LATE_TRACKING,
            join_lookup(delayed_df, tag_days_df, ["app"]).filter(
                f"{in_funnel_window} AND {is_late}"
            ),
        )

    def process_batch(batch_df: DataFrame, release: Release) -> None:
        writers = (increment_counters, append_late_rows)
        run_concurrently(
            warehouse.spark, *(partial(writer, batch_df, release) for writer in writers)
        )

    return start("seven_day_funnel", tracking, warehouse, process_batch, every)


def read_live_funnels(warehouse: Warehouse, rules: Rules | None = None) -> DataFrame:
    """Return the streamed funnel counters. Rows flagged ``closed`` are final because their waiting period has ended."""
    is_closed = F.col("server_day") <= resolve_rules(rules).last_measurable_day
    return (
        warehouse.read(LIVE_FUNNELS).drop("week_start").withColumn("closed", is_closed)
    )


def _sum_by_loaded_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("app", "day", "loaded_day").agg(
        *map(total, ("row_count", *FUNNEL_STEPS))
    )
