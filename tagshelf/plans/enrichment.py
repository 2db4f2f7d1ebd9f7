"""Jobs that update the flags and the publication date in the stored ``editor_tags``.

Each job returns the columns it maintains, for all packages.
"""

from pyspark.sql import DataFrame, SparkSession

from tagshelf.config import Rules
from tagshelf.operators import enrichment
from tagshelf.plans.tagging import update_tags
from tagshelf.store import ENRICHED_MARK, InputSource, WarehouseSource, Store

_KEY_COLUMNS = ("package_name", "server_day")


def enrich_tags(
    spark: SparkSession,
    data: InputSource,
    state: WarehouseSource = None,
    rules: Rules | None = None,
    since_day: int | None = None,
) -> DataFrame:
    """Update the queue, delisting and fast-growth flags and the publication date in one write.

    ``since_day`` limits the queue flag, as in ``flag_queued``.
    """
    store = Store(spark, data, state, rules)
    since_day = store.rules.first_day if since_day is None else since_day
    days = range(since_day, store.rules.current_day)
    tags = update_tags(
        store, lambda tags: store.enrich(tags, since_day), {ENRICHED_MARK: days}
    )
    return tags.select(*_KEY_COLUMNS, "pie", "in_playstore", "hot", "publication_date")


def flag_queued(
    spark: SparkSession,
    data: InputSource,
    state: WarehouseSource = None,
    rules: Rules | None = None,
    since_day: int | None = None,
) -> DataFrame:
    """Flag the queued packages tagged on or after ``since_day``, which defaults to the first reporting day.

    Existing flags are preserved, so the queue can be replaced between runs.
    """
    store = Store(spark, data, state, rules)
    since_day = store.rules.first_day if since_day is None else since_day
    tags = update_tags(
        store,
        lambda tags: enrichment.with_queue_flag(tags, store.inputs.queue, since_day),
    )
    return tags.select(*_KEY_COLUMNS, "pie")


def flag_delisted(
    spark: SparkSession,
    data: InputSource,
    state: WarehouseSource = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Flag the tagged packages that have been delisted from the Play Store."""
    store = Store(spark, data, state, rules)
    tags = update_tags(
        store,
        lambda tags: enrichment.with_store_flag(tags, store.inputs.apps, store.rules),
    )
    return tags.select(*_KEY_COLUMNS, "in_playstore")


def flag_hot(
    spark: SparkSession,
    data: InputSource,
    state: WarehouseSource = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Flag the packages that were moving up download tiers when they were tagged."""
    store = Store(spark, data, state, rules)
    tags = update_tags(
        store, lambda tags: enrichment.with_hot_flag(tags, store.trends, store.rules)
    )
    return tags.select(*_KEY_COLUMNS, "hot")


def attach_publication_date(
    spark: SparkSession,
    data: InputSource,
    state: WarehouseSource = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Add each tagged package's first release date, which the New and Hidden segments require."""
    store = Store(spark, data, state, rules)
    tags = update_tags(
        store,
        lambda tags: enrichment.with_publication_date(tags, store.inputs.publications),
    )
    return tags.select(*_KEY_COLUMNS, "publication_date")
