"""Joins between packages and tracking, which is the largest table and can be heavily skewed by a single app.

If the packages are small enough to broadcast, tracking is filtered without a shuffle. Otherwise
it is shuffled, with hot keys pre-aggregated to one row per app and day. In both cases the result
may have several rows per package and day, so callers must sum the funnel steps themselves.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagshelf.functions.days import day_in_range
from tagshelf.operators.joins import (
    get_broadcast_limit,
    preaggregate_hot_keys,
    join_with_preaggregation,
)
from tagshelf.sources.sizes import total_bytes
from tagshelf.tables import FUNNEL_STEPS

# For longer windows, exploding to one row per anchor and day costs more than joining on package alone.
_MAX_ENUMERATED_DAYS = 15


class AnchorStats(NamedTuple):
    """The min and max ``server_day`` of the anchor rows (None if empty) and their uncompressed size in bytes."""

    first_day: int | None
    last_day: int | None
    bytes: int


def filter_valid_tracking(tracking: DataFrame) -> DataFrame:
    """Drop rows with a null ``app`` or ``day``, and rename ``app`` to ``package_name``."""
    return tracking.filter("app IS NOT NULL AND day IS NOT NULL").selectExpr(
        "app AS package_name", "day", *FUNNEL_STEPS
    )


def daily_totals(traffic: DataFrame) -> DataFrame:
    """Sum the output of ``filter_valid_tracking`` per package and day. An all-null funnel step stays null."""
    return traffic.groupBy("package_name", "day").agg(
        *(F.expr(f"sum({step}) AS {step}") for step in FUNNEL_STEPS)
    )


def join_package_traffic(packages: DataFrame, tracking: DataFrame) -> DataFrame:
    """Join ``packages`` to their traffic across all days, keeping the package columns."""
    return join_with_preaggregation(
        filter_valid_tracking(tracking), packages, ["package_name"], daily_totals
    )


def join_traffic_in_window(
    anchors: DataFrame,
    tracking: DataFrame,
    first_offset: int,
    last_offset: int,
    stats: AnchorStats | None = None,
) -> DataFrame:
    """Join each anchor to its package's traffic from ``first_offset`` to ``last_offset`` days after its
    ``server_day``, keeping the anchor columns and adding ``day_offset``.

    The anchors' day range is collected first and pushed down as literals to enable partition pruning
    on tracking. ``anchors`` is scanned twice unless ``stats`` is provided.
    """
    first_day, last_day, size_bytes = (
        stats
        or anchors.agg(
            F.min("server_day"), F.max("server_day"), total_bytes(anchors)
        ).first()
    )
    days = (
        range(0)
        if first_day is None
        else range(first_day + first_offset, last_day + last_offset + 1)
    )
    traffic = filter_valid_tracking(tracking).filter(day_in_range("day", days))

    if size_bytes <= get_broadcast_limit(anchors.sparkSession):
        joined = traffic.join(F.broadcast(anchors), "package_name")
    elif last_offset - first_offset < _MAX_ENUMERATED_DAYS:
        # Exploding the window turns the range join into an equi-join, which reuses the aggregation's shuffle.
        window_days = F.expr(
            f"explode(sequence(server_day + {first_offset}, server_day + {last_offset}))"
        )
        joined = daily_totals(traffic).join(
            anchors.withColumn("day", window_days).hint("merge"),
            ["package_name", "day"],
        )
    else:
        joined = preaggregate_hot_keys(traffic, ["package_name"], daily_totals).join(
            anchors, "package_name"
        )
    with_offset = joined.withColumn("day_offset", F.expr("day - server_day"))
    return with_offset.filter(f"day_offset BETWEEN {first_offset} AND {last_offset}")
