"""Filter tag links by author and day, and derive each app's tag set."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagshelf.config import Rules
from tagshelf.functions.days import to_server_day, timestamp_in_range


def is_automatic(rules: Rules) -> Column:
    """Return a column that is true for automatic taggers, false for editors and null if ``updated_by`` is null."""
    return F.rlike("updated_by", F.lit(rules.automatic_tagger))


def filter_human_links(
    links: DataFrame, rules: Rules, days: range | None = None
) -> DataFrame:
    """Return links created by editors, with their ``server_day``. If ``days`` is None, undated links are included."""
    if days is not None:
        links = links.filter(timestamp_in_range("update_date", days))
    return (
        links.filter(~is_automatic(rules))
        .withColumn("server_day", to_server_day("update_date"))
        .withColumnsRenamed({"target_id": "app_id", "updated_by": "editor"})
    )


def filter_automatic_links(links: DataFrame, rules: Rules) -> DataFrame:
    """Return links created by automatic taggers."""
    return links.filter(is_automatic(rules)).withColumnsRenamed(
        {"target_id": "app_id", "updated_by": "tagger"}
    )


def get_package_nodes(
    apps: DataFrame, links: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the distinct ``package_name``, ``node_id`` and ``extra_columns`` of human or automatic links.

    Links are deduplicated before the join, so an app with a huge number of links contributes one row per tag.
    """
    app_names = apps.filter("packagename IS NOT NULL").selectExpr(
        "id AS app_id", "packagename AS package_name"
    )
    app_nodes = (
        links.filter("node_id IS NOT NULL")
        .select("app_id", "node_id", *extra_columns)
        .distinct()
    )
    return (
        app_nodes.join(app_names, "app_id")
        .select("package_name", "node_id", *extra_columns)
        .distinct()
    )


def tag_sets(apps: DataFrame, links: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per package and editor-assigned tag, across all days."""
    return get_package_nodes(apps, filter_human_links(links, rules))
