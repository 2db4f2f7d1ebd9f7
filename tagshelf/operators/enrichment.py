"""Enrich ``editor_tags`` with flags and dates from other tables.

Each lookup is deduplicated by package before the join, so every step preserves the row count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagshelf.config import Rules
from tagshelf.operators.catalog import get_delisted_packages
from tagshelf.operators.milestones import get_recent_milestones


def mark_members(rows: DataFrame, members: DataFrame, flag: str) -> DataFrame:
    """Add the boolean column ``flag``, true if the row's package name has an exact match in ``members``."""
    member_names = (
        members.select("package_name").distinct().withColumn(flag, F.lit(True))
    )
    return rows.join(member_names, "package_name", "left").withColumn(
        flag, F.isnotnull(flag)
    )


def with_queue_flag(tags: DataFrame, queue: DataFrame, since_day: int) -> DataFrame:
    """Set ``pie`` on queued packages tagged on or after ``since_day``. The flag is never cleared."""
    pie = F.expr(f"if(queued AND server_day >= {since_day}, 1, pie)")
    return mark_members(tags, queue, "queued").withColumn("pie", pie).drop("queued")


def with_store_flag(tags: DataFrame, apps: DataFrame, rules: Rules) -> DataFrame:
    """Clear ``in_playstore`` on delisted packages. The flag is never restored."""
    flagged = mark_members(tags, get_delisted_packages(apps, rules), "delisted")
    return flagged.withColumn(
        "in_playstore", F.expr("if(delisted, 0, in_playstore)")
    ).drop("delisted")


def with_hot_flag(tags: DataFrame, trends: DataFrame, rules: Rules) -> DataFrame:
    """Set ``hot`` to whether the package reached several download tiers shortly before its tag day.

    A single milestone is not enough, since it may only reflect the app's first appearance in a snapshot.
    """
    hot = (F.size(get_recent_milestones("server_day", rules)) >= rules.hot_tiers).cast(
        "int"
    )
    return (
        tags.join(trends, "package_name", "left")
        .withColumn("hot", hot)
        .selectExpr(*tags.columns)
    )


def get_first_releases(publications: DataFrame) -> DataFrame:
    """Return the earliest publication date of each package as ``first_release``."""
    return publications.groupBy("package_name").agg(
        F.expr("min(publication_date) AS first_release")
    )


def with_publication_date(tags: DataFrame, publications: DataFrame) -> DataFrame:
    """Set ``publication_date`` to the package's first release date, falling back to the existing value."""
    return (
        tags.join(get_first_releases(publications), "package_name", "left")
        .withColumn("publication_date", F.coalesce("first_release", "publication_date"))
        .drop("first_release")
    )
