"""Clean and normalise the app catalog for reporting."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagshelf.config import Rules
from tagshelf.functions.values import parse_lower_bound, round_rating
from tagshelf.operators.joins import join_lookup
from tagshelf.operators.ranking import first_per_group
from tagshelf.sources.scratch import materialize


def with_cleaned_app_columns(apps: DataFrame, rules: Rules) -> DataFrame:
    """Add cleaned columns to the catalog alongside the raw ones.

    ``play_rating`` is the store's rating on the editors' ten-point scale. ``tags_needed`` is null for
    app types that are never recorded. An app with a null status is neither listed nor delisted.
    """
    return apps.withColumnsRenamed(
        {"id": "app_id", "packagename": "package_name", "apptype": "app_type"}
    ).withColumns(
        {
            "play_category": F.upper("category"),
            "internal_rating": round_rating(F.col("internalrating")),
            "play_rating": round_rating(F.expr("rating * 2")),
            "min_downloads": parse_lower_bound("downloadcounttext"),
            "listed": F.expr(f"coalesce(status != {rules.delisted_status}, false)"),
            "delisted": F.expr(f"status <=> {rules.delisted_status}"),
            "tags_needed": F.expr(
                f"CASE app_type WHEN 'APPLICATION' THEN {rules.application_tags} "
                f"WHEN 'GAME' THEN {rules.game_tags} END"
            ),
        }
    )


def packages(apps: DataFrame, rules: Rules) -> DataFrame:
    """Return the cleaned catalog deduplicated by package name, so that joins on the name never fan out.

    If a name has duplicates, the row with the lowest id is kept.
    """
    named_apps = apps.filter("packagename IS NOT NULL")
    return with_cleaned_app_columns(
        first_per_group(named_apps, ["packagename"], ["id"]), rules
    )


def make_package_id_transform(apps: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds ``package_id``: the lowest ``app_id`` among apps with the same package name.

    Grouping by it combines all links of a package. Duplicate names are rare, so the lookup holds only the affected
    apps, which avoids shuffling the links for a join with the full catalog.
    """
    app_names = apps.filter("packagename IS NOT NULL").selectExpr(
        "packagename", "id AS app_id"
    )
    package_ids = app_names.groupBy("packagename").agg(
        F.expr("min(app_id) AS package_id"), F.expr("count(*) AS apps")
    )
    duplicate_names = package_ids.filter("apps > 1")
    if duplicate_names.isEmpty():
        return lambda df: df.withColumn("package_id", F.col("app_id"))
    id_mapping = materialize(
        app_names.join(duplicate_names, "packagename").select("app_id", "package_id")
    )
    package_id = F.coalesce("package_id", "app_id")
    return lambda df: join_lookup(df, id_mapping, ["app_id"], "left").withColumn(
        "package_id", package_id
    )


def filter_taggable_apps(apps: DataFrame, rules: Rules) -> DataFrame:
    """Return the apps eligible to become fully tagged: applications and games with a package name and a rating."""
    return with_cleaned_app_columns(apps, rules).filter(
        "package_name IS NOT NULL AND tags_needed IS NOT NULL AND internal_rating > 0"
    )


def get_delisted_packages(apps: DataFrame, rules: Rules) -> DataFrame:
    """Return the distinct package names of delisted apps."""
    delisted_apps = apps.filter(
        f"status = {rules.delisted_status} AND packagename IS NOT NULL"
    )
    return delisted_apps.selectExpr("packagename AS package_name").distinct()
