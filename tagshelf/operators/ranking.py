"""Ranks and quantiles that avoid sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_no``.

    Spark applies the limit both before and after the shuffle, so each task sends at most ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("rank_no", rank).filter(f"rank_no <= {k}")


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    return top_per_group(rows, group, order, 1).drop("rank_no")


def rank_in_bands(
    rows: DataFrame, group: Sequence[str], band: Column, order: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based position in its group as ``rank_no``, and the group's row count as ``group_size``.

    Rows are ordered by ``band``, then by ``order``. Each band is sorted independently and offset by the
    row count of the preceding bands, so a large group is ranked in parallel across its bands. Scans ``rows``
    twice.
    """
    banded = rows.withColumns({"_group": F.struct(*group), "_band": band})
    offsets = with_cumulative_counts(
        banded.groupBy("_group", "_band").count(), ["_group"], "_band"
    ).drop("count")
    rank_in_band = F.row_number().over(
        Window.partitionBy("_group", "_band").orderBy(*order)
    )
    return (
        banded.join(offsets, ["_group", "_band"])
        .withColumn("rank_no", F.col("below") + rank_in_band)
        .drop("_group", "_band", "below")
    )


def with_cumulative_counts(
    histogram: DataFrame, group: Sequence[str], value_column: str
) -> DataFrame:
    """Add cumulative counts to a histogram that has a ``count`` per group and distinct value.

    ``below`` is the number of rows in the group with a smaller value, and ``group_size`` is the group's total.
    """
    group_window = Window.partitionBy(*group)
    return histogram.withColumns(
        {
            "below": F.sum("count").over(group_window.orderBy(value_column))
            - F.col("count"),
            "group_size": F.sum("count").over(group_window),
        }
    )


def histogram_percentile(value_column: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile of ``with_cumulative_counts`` output."""
    return F.expr(
        f"min({value_column}) FILTER (WHERE (below + count) * 100 >= group_size * {percent})"
    )


def histogram_median(value_column: str) -> Column:
    """Return an aggregate expression for the interpolated median of ``with_cumulative_counts`` output."""
    upper_median = F.expr(f"max({value_column}) FILTER (WHERE below * 2 <= group_size)")
    return (histogram_percentile(value_column, 50) + upper_median) / 2
