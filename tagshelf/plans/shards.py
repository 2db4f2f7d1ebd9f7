"""Job that consolidates weekly tracking shards into a single dataset partitioned by day."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagshelf.functions.days import server_day_to_date, to_server_day, to_week_start
from tagshelf.functions.values import total
from tagshelf.operators.ranking import first_per_group
from tagshelf.session import run_concurrently
from tagshelf.sources.files import list_names
from tagshelf.sources.warehouse import Release
from tagshelf.store import WarehouseSource, as_warehouse
from tagshelf.tables import FUNNEL_STEPS, TOTAL_COLUMNS, TRACKING, Table

TRACKING_QUARANTINE = Table(
    "tracking_quarantine", {**TRACKING.columns, "shard": "string"}, partition_by="shard"
)

_SHARD_WEEK_MARK_PREFIX = "week of shard "


def consolidate_tracking_shards(
    spark: SparkSession,
    shard_dir: str,
    state: WarehouseSource = None,
    shards: Sequence[str] | None = None,
) -> DataFrame:
    """Load weekly shards into the warehouse's ``tracking`` table, which supports partition pruning by day.

    ``shards`` lists directories in ``shard_dir`` and defaults to all of them. On first load, each shard is assigned
    the week with the most rows. A load overwrites only that week's partitions, so it is idempotent. Two shards with
    the same week raise ``ValueError``. Rows with a null app or day, or outside the shard's week, are quarantined.
    Returns totals for each stored day, for reconciliation with the source.
    """
    if shards is None:
        shards = [
            name
            for name in list_names(spark, str(shard_dir))
            if not name.startswith(("_", "."))
        ]
    shard_dfs = (
        spark.read.schema(TRACKING.ddl)
        .parquet(f"{shard_dir}/{shard}")
        .withColumn("shard", F.lit(shard))
        for shard in shards
    )
    raw_tracking = reduce(
        DataFrame.unionByName, shard_dfs, TRACKING_QUARANTINE.empty(spark)
    )

    with as_warehouse(spark, state).release() as release:
        week_starts = _register_shard_weeks(release, raw_tracking, shards)
        shard_week_start = F.create_map(*map(F.lit, chain(*week_starts.items()))).cast(
            "map<string, int>"
        )[F.col("shard")]
        is_valid = (
            F.col("app").isNotNull() & (F.col("day") - shard_week_start).between(0, 6)
        ).eqNullSafe(True)
        days = [
            week_start + offset
            for week_start in week_starts.values()
            for offset in range(7)
        ]
        rejected = release.replace_accepted(TRACKING, raw_tracking, is_valid, days)
        tracking, _ = run_concurrently(
            spark,
            partial(release.read, TRACKING),
            partial(release.replace_partitions, TRACKING_QUARANTINE, rejected, shards),
        )
        return aggregate_daily_totals(tracking)


def aggregate_daily_totals(tracking: DataFrame) -> DataFrame:
    """Return the row count, distinct app count and funnel totals for each tracking day."""
    return tracking.groupBy(
        F.col("day").alias("tracking_day"), to_week_start("day").alias("week_start")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT app) AS distinct_apps"),
        *map(total, FUNNEL_STEPS, TOTAL_COLUMNS),
    )


def _register_shard_weeks(
    release: Release, raw_tracking: DataFrame, shards: Sequence[str]
) -> dict[str, int]:
    """Record each new shard's week start (Monday) in ``release.marks`` and return the mapping for ``shards``.

    Shards that have never had a valid row are omitted.
    """
    weekly_counts = (
        raw_tracking.dropna(subset=["app", "day"])
        .groupBy("shard", to_server_day(to_week_start("day")).alias("monday"))
        .count()
    )
    for shard, week_start, _ in first_per_group(
        weekly_counts, ["shard"], [F.desc("count"), "monday"]
    ).collect():
        release.marks.setdefault(_SHARD_WEEK_MARK_PREFIX + shard, week_start)

    shard_by_week: dict[int, str] = {}
    for mark, week_start in release.marks.items():
        shard = mark.removeprefix(_SHARD_WEEK_MARK_PREFIX)
        if shard != mark and shard_by_week.setdefault(week_start, shard) != shard:
            raise ValueError(
                f"the shards {shard_by_week[week_start]} and {shard} both hold the week of {server_day_to_date(week_start)}"
            )
    return {
        shard: week_start
        for week_start, shard in shard_by_week.items()
        if shard in shards
    }
