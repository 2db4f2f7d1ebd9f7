"""Segments of tagged apps and their daily metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagshelf.config import Rules
from tagshelf.functions.days import to_calendar_date, day_in_range
from tagshelf.operators.calendar import generate_server_days

SEGMENTS = ("Total", "Editor", "PIE", "New", "Hidden", "Hot")

# The editor_tags columns that each segment filters on and that are not yet known on the tag day.
SEGMENT_FILTER_COLUMNS = {
    "Total": [],
    "Editor": ["pie"],
    "PIE": ["pie"],
    "New": ["publication_date"],
    "Hidden": ["publication_date"],
    "Hot": ["hot"],
}


def segment_condition(segment: str, rules: Rules) -> str:
    """Return the SQL predicate that selects a segment's rows from ``editor_tags``. Segments overlap."""
    age_days = "datediff(date, publication_date)"
    return {
        "Total": "true",
        "Editor": "pie = 0",
        "PIE": "pie = 1",
        "New": f"{age_days} BETWEEN 0 AND {rules.new_app_days}",
        "Hidden": f"{age_days} > {rules.new_app_days} AND min_downloads < {rules.hidden_downloads}",
        "Hot": "hot = 1",
    }[segment]


def explode_segments(
    tags: DataFrame, rules: Rules, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Return one row per package and matching ``tag_segment``."""
    labels = [
        F.when(F.expr(segment_condition(segment, rules)), segment)
        for segment in segments
    ]
    return tags.withColumn("tag_segment", F.explode(F.array(*labels))).filter(
        "tag_segment IS NOT NULL"
    )


def compute_segment_metrics(
    tags: DataFrame, rules: Rules, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Compute the mean store rating, package count, impressions and installs per reporting day and segment.

    A segment with no packages on a given day still gets a row, with a count of 0 and null metrics.
    """
    reporting_tags = tags.filter(day_in_range("server_day", rules.reporting_days))
    metrics = (
        explode_segments(reporting_tags, rules, segments)
        .groupBy("server_day", "tag_segment")
        .agg(
            # The decimal sum is exact, so the mean does not depend on row order.
            F.expr(
                "try_divide(double(sum(play_rating)), count(play_rating)) AS avg_rating"
            ),
            F.expr("count(*) AS tag_count"),
            F.expr("sum(impression_7d) AS impression_7d"),
            F.expr("sum(install_7d) AS install_7d"),
        )
    )
    date_spine = (
        generate_server_days(tags.sparkSession, rules.reporting_days)
        .withColumn("date", to_calendar_date("server_day"))
        .withColumn("tag_segment", F.explode(F.lit(list(segments))))
    )
    return date_spine.join(metrics, ["server_day", "tag_segment"], "left").selectExpr(
        "server_day",
        "date",
        "tag_segment",
        "avg_rating",
        "coalesce(tag_count, 0) AS tag_count",
        "impression_7d",
        "install_7d",
    )
