"""Data access for jobs and reports: the raw inputs, the published tables and the rules."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from tagshelf.config import Rules, resolve_rules
from tagshelf.functions.days import day_in_range
from tagshelf.operators import (
    catalog,
    enrichment,
    links,
    milestones,
    performance,
    tagging,
)
from tagshelf.sources.inputs import Inputs
from tagshelf.sources.scratch import materialize
from tagshelf.sources.warehouse import Release, Version, Warehouse
from tagshelf.tables import DOWNLOAD_TRENDS, EDITOR_TAGS, LIVE_EDITOR_TAGS, Table

InputSource = str | Inputs
WarehouseSource = str | Warehouse | None

# High-water marks: the last tag day through which all stored editor_tags rows have counters and flags, respectively.
MEASURED_MARK = "editor_tags measured"
ENRICHED_MARK = "editor_tags enriched"

ENRICHED_COLUMNS = ("pie", "in_playstore", "hot", "publication_date")


def as_warehouse(spark: SparkSession, state: WarehouseSource) -> Warehouse:
    return state if isinstance(state, Warehouse) else Warehouse(spark, state)


def advance_mark(release: Release, mark: str, days: range, rules: Rules) -> None:
    """Advance ``MEASURED_MARK`` or ``ENRICHED_MARK`` to the end of ``days``, unless that would skip unprocessed days."""
    last_processed_day = release.marks.get(mark, rules.first_day - 1)
    if days.start <= max(last_processed_day + 1, rules.first_day):
        release.marks[mark] = max(last_processed_day, days.stop - 1)


class Store:
    """Provides access to an app store's data. Reports forward their keyword options to this class.

    The curation tables are read from the warehouse if they exist there, and derived from the raw inputs otherwise.
    Counters and flags that no job has populated yet are derived too. A report can therefore run on the state
    written by the daily run, a single job or the tagged apps stream, or with no state at all.

    Args:
        data: The directory of input tables, or an ``Inputs`` instance.
        state: The warehouse or its root directory. Defaults to a new, empty warehouse in scratch space.
        rules: The thresholds and the reporting date. Defaults to the rules passed to ``use_rules``.
        version: The warehouse version to read. Defaults to the latest.
    """

    def __init__(
        self,
        spark: SparkSession,
        data: InputSource,
        state: WarehouseSource = None,
        rules: Rules | None = None,
        version: Version | None = None,
    ):
        self.spark = spark
        self.inputs = data if isinstance(data, Inputs) else Inputs(spark, data)
        self.warehouse = as_warehouse(spark, state)
        self.rules = resolve_rules(rules)
        self._published = version or self.warehouse.version()

    def has(self, table: Table) -> bool:
        """Return whether the table exists in the warehouse version that this store was opened with."""
        return self._published.has(table)

    @cached_property
    def packages(self) -> DataFrame:
        """The catalog, with one row per package name."""
        return catalog.packages(self.inputs.apps, self.rules)

    @cached_property
    def untagged_packages(self) -> DataFrame:
        """The listed ``packages`` that editors have not finished tagging."""
        return self.packages.filter("listed").join(
            self.tags, "package_name", "left_anti"
        )

    @cached_property
    def tag_sets(self) -> DataFrame:
        """A materialized table with one row per package and editor-assigned tag."""
        return materialize(
            links.tag_sets(self.inputs.apps, self.inputs.links, self.rules)
        )

    @cached_property
    def tags(self) -> DataFrame:
        """The ``editor_tags`` table. Only the columns known on the tag day are guaranteed to be populated.

        Includes packages that a stream has recorded on a reporting day.
        """
        batch_tags = self._published.read(EDITOR_TAGS)
        if self.has(LIVE_EDITOR_TAGS):
            live_tags = self._published.read(LIVE_EDITOR_TAGS).filter(
                day_in_range("server_day", self.rules.reporting_days)
            )
            return batch_tags.unionByName(
                tagging.to_editor_tags(live_tags).join(
                    batch_tags, "package_name", "left_anti"
                )
            )
        if self.has(EDITOR_TAGS):
            return batch_tags
        return tagging.tagged_apps(
            self.inputs.apps, self.inputs.links, self.rules.reporting_days, self.rules
        )

    @cached_property
    def stored_tags(self) -> DataFrame:
        """``tags``, materialized if needed to make repeated reads cheap. Also replaces the cached ``tags``."""
        if self.has(LIVE_EDITOR_TAGS) or not self.has(EDITOR_TAGS):
            self.tags = materialize(self.tags)
        return self.tags

    @cached_property
    def measured_tags(self) -> DataFrame:
        """``tags`` with the seven-day counters."""
        days = self.days_after(MEASURED_MARK, self.rules.measurable_days)
        return (
            performance.measure_days(self.stored_tags, self.inputs.tracking, days)
            if days
            else self.tags
        )

    @cached_property
    def enriched_tags(self) -> DataFrame:
        """``measured_tags`` with the flags and the publication date."""
        return self.measured_tags_with(ENRICHED_COLUMNS)

    def measured_tags_with(self, columns: Iterable[str]) -> DataFrame:
        """Return ``measured_tags`` with at least the given subset of ``ENRICHED_COLUMNS`` populated."""
        if not self.days_after(ENRICHED_MARK, self.rules.reporting_days):
            return self.measured_tags
        return self.enrich(self.measured_tags, self.rules.first_day, columns)

    def days_after(self, mark: str, days: range) -> range:
        """Return the ``days`` after a high-water mark. Marks do not cover streamed rows, so a live table disables them."""
        last_processed_day = (
            None if self.has(LIVE_EDITOR_TAGS) else self._published.marks.get(mark)
        )
        return (
            days
            if last_processed_day is None
            else range(max(days.start, last_processed_day + 1), days.stop)
        )

    def due_days(self, tags: DataFrame, summary: list[Row] | None = None) -> range:
        """Return the pending days of ``tags``, starting earlier if packages were added to an already measured day."""
        pending_days = performance.get_pending_days(tags, self.rules, summary)
        if MEASURED_MARK not in self._published.marks:
            return pending_days
        return max(
            pending_days,
            self.days_after(MEASURED_MARK, self.rules.measurable_days),
            key=len,
        )

    @cached_property
    def trends(self) -> DataFrame:
        """The ``download_trends`` table."""
        if self.has(DOWNLOAD_TRENDS):
            return self._published.read(DOWNLOAD_TRENDS)
        return milestones.apply_snapshots(
            DOWNLOAD_TRENDS.empty(self.spark), self.inputs.download_counts
        )

    @cached_property
    def snapshot(self) -> DataFrame:
        """A snapshot of the catalog's download counts, dated the last complete day."""
        return milestones.build_catalog_snapshot(
            self.inputs.apps, self.rules.last_day, self.rules
        )

    def enrich(
        self, tags: DataFrame, since_day: int, columns: Iterable[str] = ENRICHED_COLUMNS
    ) -> DataFrame:
        """Return ``tags`` with ``columns`` updated from this store's queue, catalog, trends and publication dates.

        All updates use the same join key, so ``tags`` is shuffled at most once.
        """
        transforms = {
            "pie": lambda df: enrichment.with_queue_flag(
                df, self.inputs.queue, since_day
            ),
            "in_playstore": lambda df: enrichment.with_store_flag(
                df, self.inputs.apps, self.rules
            ),
            "hot": lambda df: enrichment.with_hot_flag(df, self.trends, self.rules),
            "publication_date": lambda df: enrichment.with_publication_date(
                df, self.inputs.publications
            ),
        }
        for column in columns:
            tags = transforms[column](tags)
        return tags
