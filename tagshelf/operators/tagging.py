"""Operators that find each app's tagging completion day and aggregate output per editor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagshelf.config import Rules
from tagshelf.functions.days import to_calendar_date, to_weekday_name
from tagshelf.operators.catalog import make_package_id_transform, filter_taggable_apps
from tagshelf.operators.links import filter_human_links
from tagshelf.operators.ranking import first_per_group
from tagshelf.tables import COUNTER_COLUMNS, TAG_DAY_COLUMNS


def count_daily_tags(editor_links: DataFrame) -> DataFrame:
    """Count distinct tags per ``package_id`` and day, across all editors.

    If several editors tagged a package on the same day, the one whose name sorts first is credited.
    """
    return editor_links.groupBy("package_id", "server_day").agg(
        F.expr("count(DISTINCT node_id) AS number_of_tags"),
        F.expr("min(editor) AS tagged_by"),
    )


def find_completion_days(
    taggable_apps: DataFrame, daily_counts: DataFrame, rules: Rules
) -> DataFrame:
    """Return each package's earliest ``daily_counts`` row that meets a taggable app's threshold, joined to that app.

    If several of the package's apps qualify on that day, the one with the lowest ID supplies the catalog values.
    Tag counts do not accumulate across days. The threshold is applied before the earliest day is selected, so
    a multi-day batch gives the same result as incremental daily loads.
    """
    candidates = daily_counts.filter(
        f"number_of_tags >= {min(rules.application_tags, rules.game_tags)}"
    )
    completions = candidates.join(taggable_apps, "package_id").filter(
        "number_of_tags >= tags_needed"
    )
    return first_per_group(completions, ["package_name"], ["server_day", "app_id"])


def with_tag_day_columns(completions: DataFrame) -> DataFrame:
    """Add the remaining ``TAG_DAY_COLUMNS`` to the output of ``find_completion_days``."""
    return completions.withColumns(
        {
            "date": to_calendar_date("server_day"),
            "weekday": to_weekday_name("server_day"),
            "in_playstore": F.lit(1),
        }
    )


def to_editor_tags(completions: DataFrame) -> DataFrame:
    """Convert ``find_completion_days`` output to ``editor_tags`` rows: listed, with zero counters and no flags."""
    return with_tag_day_columns(completions).selectExpr(
        *TAG_DAY_COLUMNS,
        *(f"0L AS {counter}" for counter in COUNTER_COLUMNS),
        "0 AS pie",
        "0 AS hot",
        "CAST(NULL AS date) AS publication_date",
    )


def tagged_apps(
    apps: DataFrame, links: DataFrame, days: range, rules: Rules
) -> DataFrame:
    """Build one ``editor_tags`` row per package completed within ``days``, using its earliest completion day.

    Links are combined across apps with the same package name.
    """
    with_package_id = make_package_id_transform(apps)
    daily_counts = count_daily_tags(
        with_package_id(filter_human_links(links, rules, days))
    )
    return to_editor_tags(
        find_completion_days(
            with_package_id(filter_taggable_apps(apps, rules)), daily_counts, rules
        )
    )


def build_new_editor_tags(
    stored_tags: DataFrame, apps: DataFrame, links: DataFrame, days: range, rules: Rules
) -> DataFrame:
    """Build ``editor_tags`` rows for packages not in ``stored_tags``, so that each package is recorded only once."""
    return tagged_apps(apps, links, days, rules).join(
        stored_tags, "package_name", "left_anti"
    )


def aggregate_editor_output(tags: DataFrame) -> DataFrame:
    """Count completed packages per day and editor, broken down by app type and internal rating.

    Ratings from 8.1 to 8.9 fall in no bucket, so the buckets may not sum to ``total_tags``.
    """
    return tags.groupBy("server_day", "date", "weekday", "tagged_by").agg(
        F.expr("count(*) AS total_tags"),
        F.expr("count_if(app_type = 'APPLICATION') AS apps_tagged"),
        F.expr("count_if(app_type = 'GAME') AS games_tagged"),
        F.expr("count_if(internal_rating < 7) AS rating_1to6"),
        F.expr("count_if(internal_rating BETWEEN 7 AND 8) AS rating_7to8"),
        F.expr("count_if(internal_rating >= 9) AS rating_9to10"),
    )


def find_tag_corrections(stored_tags: DataFrame, expected_tags: DataFrame) -> DataFrame:
    """Return the ``expected_tags`` rows that are missing from ``stored_tags`` or differ in day, tag count or editor.

    Each is a full ``editor_tags`` row plus ``change_kind`` and ``stored_day``. An existing package
    keeps its catalog values and flags, and also keeps its counters unless its tag day changes.
    """
    recomputed_columns = (
        "package_name",
        "server_day",
        "date",
        "weekday",
        "number_of_tags",
        "tagged_by",
    )

    def build_merge_expr(column: str) -> str:
        if column in recomputed_columns:
            return f"new.{column}"
        keep_stored = (
            "old.server_day = new.server_day"
            if column in COUNTER_COLUMNS
            else "old.server_day IS NOT NULL"
        )
        return f"if({keep_stored}, old.{column}, new.{column}) AS {column}"

    return (
        expected_tags.alias("new")
        .join(
            stored_tags.alias("old"),
            F.expr("new.package_name = old.package_name"),
            "left",
        )
        .filter(
            "old.server_day IS NULL OR old.server_day != new.server_day "
            "OR old.number_of_tags != new.number_of_tags OR old.tagged_by != new.tagged_by"
        )
        .selectExpr(
            *map(build_merge_expr, expected_tags.columns),
            "old.server_day AS stored_day",
            "CASE WHEN old.server_day IS NULL THEN 'added' "
            "WHEN old.server_day != new.server_day THEN 'moved' ELSE 'updated' END AS change_kind",
        )
    )
