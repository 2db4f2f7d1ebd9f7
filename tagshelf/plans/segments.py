"""Jobs that compute daily segment metrics, as a published table or for a single segment."""

from pyspark.sql import DataFrame, SparkSession

from tagshelf.config import Rules
from tagshelf.operators.segments import SEGMENT_FILTER_COLUMNS, compute_segment_metrics
from tagshelf.store import InputSource, WarehouseSource, Store
from tagshelf.tables import SEGMENT_METRICS


def segment_report(
    spark: SparkSession,
    data: InputSource,
    state: WarehouseSource = None,
    rules: Rules | None = None,
) -> DataFrame:
    """Publish ``segment_metrics``: daily rating, count and first-week traffic for each of the six segments.

    Counters are populated days after tagging, so the table is fully rebuilt rather than updated incrementally.
    """
    store = Store(spark, data, state, rules)
    return store.warehouse.publish(
        SEGMENT_METRICS, compute_segment_metrics(store.enriched_tags, store.rules)
    )


def segment_total(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Return daily metrics for all tagged apps."""
    return _compute_segment_metrics(Store(spark, data, **options), "Total")


def segment_editor(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Return daily metrics for apps that editors selected themselves."""
    return _compute_segment_metrics(Store(spark, data, **options), "Editor")


def segment_pie(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Return daily metrics for apps from the tagging queue."""
    return _compute_segment_metrics(Store(spark, data, **options), "PIE")


def segment_new(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Return daily metrics for apps tagged soon after their first release."""
    return _compute_segment_metrics(Store(spark, data, **options), "New")


def segment_hidden(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Return daily metrics for older apps with few downloads."""
    return _compute_segment_metrics(Store(spark, data, **options), "Hidden")


def segment_hot(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Return daily metrics for apps that were growing fast when they were tagged."""
    return _compute_segment_metrics(Store(spark, data, **options), "Hot")


def _compute_segment_metrics(store: Store, segment: str) -> DataFrame:
    return compute_segment_metrics(
        store.measured_tags_with(SEGMENT_FILTER_COLUMNS[segment]),
        store.rules,
        [segment],
    )
