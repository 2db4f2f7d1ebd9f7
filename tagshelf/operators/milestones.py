"""Download milestones: the day on which each app was first seen in each download tier."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagshelf.config import DOWNLOAD_TIERS, Rules
from tagshelf.operators.catalog import get_delisted_packages, packages
from tagshelf.tables import TIER_DAY_COLUMNS


def build_catalog_snapshot(apps: DataFrame, day: int, rules: Rules) -> DataFrame:
    """Return the download count of every listed app, with ``day`` as the snapshot day."""
    listed_apps = packages(apps, rules).filter("listed")
    return listed_apps.selectExpr(
        f"{day} AS server_day", "package_name", "min_downloads AS downloads"
    )


def register_packages(trends: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Insert a zero-filled row into ``trends`` for each new package in ``snapshots``."""
    return apply_snapshots(trends, snapshots, tiers=())


def apply_snapshots(
    trends: DataFrame, snapshots: DataFrame, tiers: Sequence[int] = DOWNLOAD_TIERS
) -> DataFrame:
    """Upsert the packages from any number of snapshots into ``trends``, recording their milestones for ``tiers``.

    A milestone is the first day on which downloads equal the tier exactly, or 0 if that has not happened, so a
    skipped tier stays 0. A recorded milestone is never overwritten, even by a late-arriving older snapshot.
    """
    unknown_tiers = set(tiers) - set(TIER_DAY_COLUMNS)
    if unknown_tiers:
        raise ValueError(f"not download tiers: {sorted(unknown_tiers)}")

    first_seen = (
        snapshots.filter("package_name IS NOT NULL")
        .groupBy("package_name")
        .agg(
            *(
                F.expr(f"min(if(downloads = {tier}, server_day, NULL)) AS seen_{tier}")
                for tier in TIER_DAY_COLUMNS
            )
        )
    )
    seen_exprs = {
        tier: f"seen_{tier}" if tier in tiers else "NULL" for tier in TIER_DAY_COLUMNS
    }
    milestone_exprs = (
        f"coalesce(nullif({column}, 0), {seen_exprs[tier]}, 0) AS {column}"
        for tier, column in TIER_DAY_COLUMNS.items()
    )
    return trends.join(first_seen, "package_name", "full").selectExpr(
        "package_name", *milestone_exprs
    )


def drop_delisted(trends: DataFrame, apps: DataFrame, rules: Rules) -> DataFrame:
    """Remove delisted apps from ``trends``."""
    return trends.join(get_delisted_packages(apps, rules), "package_name", "left_anti")


def get_recent_milestones(day: str, rules: Rules) -> Column:
    """Return a trends row's ``(tier, day)`` milestones from ``day - rules.hot_days`` through ``day``, in tier
    order. ``day`` is a column name or a numeric literal."""
    milestones = ", ".join(
        f"struct({tier}L AS tier, {column} AS day)"
        for tier, column in TIER_DAY_COLUMNS.items()
    )
    is_recent = (
        f"stamp.day != 0 AND stamp.day BETWEEN {day} - {rules.hot_days} AND {day}"
    )
    return F.expr(f"filter(array({milestones}), stamp -> {is_recent})")
