"""Streaming jobs that deduplicate tag links into ``clean_links`` and keep ``live_editor_tags`` up to date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagshelf.config import Rules, resolve_rules
from tagshelf.functions.days import to_server_day, to_week_start
from tagshelf.operators.catalog import make_package_id_transform, filter_taggable_apps
from tagshelf.operators.joins import join_lookup
from tagshelf.operators.links import filter_human_links, is_automatic
from tagshelf.operators.tagging import (
    count_daily_tags,
    find_completion_days,
    with_tag_day_columns,
)
from tagshelf.session import run_concurrently
from tagshelf.sources.scratch import materialize
from tagshelf.sources.warehouse import Release, Warehouse
from tagshelf.streaming.runner import collect_partition_values, start
from tagshelf.tables import LINKS, LIVE_EDITOR_TAGS, Table

_LINK_KEY_COLUMNS = ("target_id", "node_id", "update_date", "updated_by")
_PACKAGE_DAY_KEY = ["package_id", "server_day"]

CLEAN_LINKS = Table(
    "clean_links",
    {
        **{column: LINKS.columns[column] for column in _LINK_KEY_COLUMNS},
        "server_day": "int",
    },
    key=_LINK_KEY_COLUMNS,
    partition_by="server_day",
)
LINK_QUARANTINE = Table("link_quarantine", LINKS.columns)

# One row per package, day, tag and editor.
DAY_TAGS = Table(
    "day_tags",
    {
        "package_id": "bigint",
        "server_day": "int",
        "node_id": "bigint",
        "editor": "string",
        "week_start": "date",
    },
    partition_by="week_start",
)


def stream_link_ingest(
    links: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate links into ``clean_links``, however late duplicates arrive, and quarantine rows with null keys.

    A duplicate has the same ``server_day`` as the original, so a batch is checked only against its own day partitions.
    """
    has_complete_key = F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in _LINK_KEY_COLUMNS)
    )

    def ingest_batch(batch_df: DataFrame, release: Release) -> None:
        valid_links = batch_df.filter(has_complete_key).select(
            *_LINK_KEY_COLUMNS, to_server_day("update_date").alias("server_day")
        )
        existing_links = release.read(
            CLEAN_LINKS, collect_partition_values(valid_links, "server_day")
        )
        run_concurrently(
            warehouse.spark,
            lambda: release.append(
                CLEAN_LINKS,
                valid_links.distinct().join(
                    existing_links, valid_links.columns, "left_anti"
                ),
            ),
            lambda: release.append(LINK_QUARANTINE, batch_df.filter(~has_complete_key)),
        )

    return start("link_ingest", links, warehouse, ingest_batch, every)


def count_links_per_day(warehouse: Warehouse, rules: Rules | None = None) -> DataFrame:
    """Count the ingested links per day (total, human and automatic) and the distinct apps they target."""
    is_automatic_link = is_automatic(resolve_rules(rules))
    return (
        warehouse.read(CLEAN_LINKS)
        .groupBy("server_day")
        .agg(
            F.expr("count(*) AS links"),
            F.count_if(~is_automatic_link).alias("human_links"),
            F.count_if(is_automatic_link).alias("automatic_links"),
            F.expr("count(DISTINCT target_id) AS targets"),
        )
    )


def stream_tagged_apps(
    links: DataFrame,
    apps: DataFrame,
    warehouse: Warehouse,
    rules: Rules | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``live_editor_tags`` to match a backfill over all links received so far.

    Links from the first reporting day onward are accepted, however long the stream runs. Reports on the warehouse and
    ``Store.tags`` see only the packages completed before their own ``current_day``.

    Each batch recounts only the (package, day) pairs for which it has new tags. Counts never decrease, so a completion
    day stays valid: a recount can only update a package's row or move it to an earlier day.
    """
    rules, with_package_id = resolve_rules(rules), make_package_id_transform(apps)
    taggable_apps = with_package_id(filter_taggable_apps(apps, rules))

    def upsert_batch(batch_df: DataFrame, release: Release) -> None:
        human_links = filter_human_links(batch_df, rules).filter(
            f"app_id IS NOT NULL AND server_day >= {rules.first_day}"
        )
        batch_tags = materialize(
            _with_week_start(with_package_id(human_links))
            .select(*DAY_TAGS.columns)
            .distinct()
        )
        weeks, min_id, max_id = batch_tags.selectExpr(
            "collect_set(week_start)", "min(package_id)", "max(package_id)"
        ).first()
        in_id_range = F.col("package_id").between(min_id, max_id)
        history = release.read(DAY_TAGS, weeks).filter(in_id_range)
        existing_tags = materialize(
            join_lookup(
                history,
                _distinct_package_days(batch_tags),
                _PACKAGE_DAY_KEY,
                "left_semi",
                part_of=batch_tags,
            )
        )
        new_tags = release.append(DAY_TAGS, batch_tags.subtract(existing_tags))
        tags_to_recount = join_lookup(
            existing_tags,
            _distinct_package_days(new_tags),
            _PACKAGE_DAY_KEY,
            "left_semi",
            part_of=batch_tags,
        ).unionByName(new_tags)
        completions = find_completion_days(
            taggable_apps.filter(in_id_range), count_daily_tags(tags_to_recount), rules
        )
        release.append(
            LIVE_EDITOR_TAGS, _with_week_start(with_tag_day_columns(completions))
        )

    return start("tagged_apps", links, warehouse, upsert_batch, every)


def _distinct_package_days(tags: DataFrame) -> DataFrame:
    return tags.select(*_PACKAGE_DAY_KEY).distinct()


def _with_week_start(df: DataFrame) -> DataFrame:
    return df.withColumn("week_start", to_week_start("server_day"))
