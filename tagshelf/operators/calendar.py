"""The calendar dimension and day ranges for incremental loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagshelf.config import Rules
from tagshelf.functions.days import to_calendar_date, to_week_start, to_weekday_name


def generate_server_days(spark: SparkSession, days: range) -> DataFrame:
    """Return one row per server day in ``days``."""
    return spark.range(days.start, days.stop).selectExpr(
        "CAST(id AS int) AS server_day"
    )


def build_calendar(spark: SparkSession, days: range) -> DataFrame:
    """Return each server day in ``days`` with its date, weekday and week start (Monday)."""
    return generate_server_days(spark, days).withColumns(
        {
            "date": to_calendar_date("server_day"),
            "weekday": to_weekday_name("server_day"),
            "week_start": to_week_start("server_day"),
        }
    )


def get_day_range(df: DataFrame, day_column: str) -> range:
    """Return the days from the column's minimum through its maximum, or an empty range if it has no values."""
    min_day, max_day = df.agg(F.min(day_column), F.max(day_column)).first()
    return range(0) if min_day is None else range(min_day, max_day + 1)


def get_days_to_load(tags: DataFrame, rules: Rules) -> range:
    """Return the complete days after the latest day in ``tags``, or all reporting days if it is empty."""
    loaded_days = get_day_range(tags, "server_day")
    return range(
        loaded_days.stop if loaded_days else rules.first_day, rules.current_day
    )
