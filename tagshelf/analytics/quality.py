"""Data quality checks on the raw inputs: rule violations and late-arriving rows."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagshelf.functions.days import to_server_day
from tagshelf.functions.values import parse_lower_bound, total
from tagshelf.operators.joins import (
    fits_broadcast,
    join_lookup,
    compute_salt_count,
    repartition_by_hash,
)
from tagshelf.operators.ranking import with_cumulative_counts
from tagshelf.session import run_concurrently
from tagshelf.sources.inputs import Inputs
from tagshelf.sources.scratch import materialize, scratch_scope
from tagshelf.sources.warehouse import Release
from tagshelf.store import InputSource, Store
from tagshelf.tables import APPS, FUNNEL_STEPS, LINKS, QUEUE, TRACKING, Table

AUDITED_TABLES = (APPS, LINKS, TRACKING, QUEUE)

# Maps each table that references apps to (foreign key column, referenced catalog column).
_APP_FOREIGN_KEYS = {
    LINKS: ("target_id", "id"),
    TRACKING: ("app", "packagename"),
    QUEUE: ("package_name", "packagename"),
}


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table for a table's invalid rows. Rows that differ only in ``loaded_day`` are
    deduplicated and stored with their earliest ``loaded_day``, row count (``copies``) and ``broken_rules``.
    """
    return Table(
        f"{table.name}_audit",
        {**table.columns, "copies": "bigint", "broken_rules": "array<string>"},
    )


def input_quality_audit(spark: SparkSession, data: InputSource, **options) -> DataFrame:
    """Validate the inputs before a daily run, quarantine invalid rows, and count violations per rule.

    A schema mismatch aborts the audit. A row may violate several rules. In each group of duplicates, all but
    one row count as ``repeated``.
    """
    store = Store(spark, data, **options)
    store.inputs.check(*AUDITED_TABLES)
    with scratch_scope(spark), store.warehouse.release() as release:
        counts = run_concurrently(
            spark,
            *(
                partial(_audit_table, store.inputs, release, table)
                for table in AUDITED_TABLES
            ),
        )
    return reduce(DataFrame.unionByName, counts)


def late_arrival_profile(
    spark: SparkSession, data: InputSource, **options
) -> DataFrame:
    """Compute the distribution of arrival delays, in days, for links and tracking rows, with cumulative shares.

    Shows how much late data the daily run misses by not reprocessing earlier days, and whether the waiting
    period before measurement is long enough.
    """
    inputs = Store(spark, data, **options).inputs

    def count_by_delay(table: Table, event_day: Column) -> DataFrame:
        delay = (F.col("loaded_day") - event_day).alias("delay_days")
        return (
            inputs.read(table)
            .groupBy(delay)
            .count()
            .withColumn("table_name", F.lit(table.name))
        )

    histogram = count_by_delay(LINKS, to_server_day("update_date")).union(
        count_by_delay(TRACKING, F.col("day"))
    )
    return with_cumulative_counts(
        histogram.filter("delay_days IS NOT NULL"), ["table_name"], "delay_days"
    ).selectExpr(
        "table_name",
        "delay_days",
        "count AS row_count",
        "(below + count) / group_size AS arrived_share",
    )


def _get_quality_rules(table: Table) -> dict[str, Column]:
    is_unknown_app = F.col("unknown_app")
    is_duplicate = F.expr("copies > 1")
    if table is APPS:
        return {
            "no_package": F.expr("packagename IS NULL"),
            "other_type": F.expr(
                "apptype IS NULL OR apptype NOT IN ('APPLICATION', 'GAME')"
            ),
            "no_downloads": F.zeroifnull(parse_lower_bound("downloadcounttext")) == 0,
        }
    if table is LINKS:
        is_incomplete = F.expr(
            " OR ".join(
                f"{name} IS NULL"
                for name in LINKS.columns
                if name not in LINKS.optional
            )
        )
        return {
            "incomplete": is_incomplete,
            "unknown_app": is_unknown_app,
            "repeated": is_duplicate,
        }
    if table is TRACKING:
        return {
            "incomplete": F.expr("app IS NULL OR day IS NULL"),
            "unknown_app": is_unknown_app,
            "negative": F.least(*FUNNEL_STEPS) < 0,
            "inverted": F.expr(
                "detail > impression OR market > detail OR install > market"
            ),
            "repeated": is_duplicate,
        }
    return {"unknown_app": is_unknown_app}


def _audit_table(inputs: Inputs, release: Release, table: Table) -> DataFrame:
    row_count = inputs.read(table).count()
    deduplicated_df = _deduplicate_table(inputs, table, row_count)

    rules = _get_quality_rules(table)
    broken_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    invalid_df = deduplicated_df.filter(
        reduce(lambda a, b: a | b, rules.values())
    ).withColumn("broken_rules", broken_rules)
    quarantined_df = release.replace(get_quarantine_table(table), invalid_df)

    violations_df = quarantined_df.selectExpr(
        "explode(broken_rules) AS rule_name", "copies"
    ).selectExpr(
        "rule_name", "if(rule_name = 'repeated', copies - 1, copies) AS bad_rows"
    )
    row_count_df = inputs.spark.range(1, numPartitions=1).selectExpr(
        f"{row_count}L AS total_rows"
    )
    return (
        row_count_df.withColumn("rule_name", F.explode(F.lit(list(rules))))
        .unionByName(violations_df, allowMissingColumns=True)
        .groupBy(F.lit(table.name).alias("table_name"), "rule_name")
        .agg(total("total_rows"), total("bad_rows"))
    )


def _deduplicate_table(inputs: Inputs, table: Table, row_count: int) -> DataFrame:
    """Return a table's distinct rows with a ``copies`` count, plus ``unknown_app`` if the table references apps."""
    df = inputs.read(table)
    if table not in _APP_FOREIGN_KEYS:
        return _count_duplicates(df)
    foreign_key, catalog_column = _APP_FOREIGN_KEYS[table]
    catalog_keys = inputs.apps.selectExpr(f"{catalog_column} AS {foreign_key}")
    unmatched_keys = (
        df.select(foreign_key)
        .dropna()
        .distinct()
        .join(catalog_keys, foreign_key, "left_anti")
    )
    unmatched_keys = materialize(unmatched_keys.withColumn("unknown_app", F.lit(True)))
    if "repeated" in _get_quality_rules(table):
        return _count_duplicates_and_join(df, unmatched_keys, foreign_key, row_count)
    # No rule depends on the duplicate count, so Spark can filter out valid rows before the aggregation.
    return _count_duplicates(join_lookup(df, unmatched_keys, [foreign_key], "left"))


def _count_duplicates_and_join(
    df: DataFrame, lookup_df: DataFrame, key_column: str, row_count: int
) -> DataFrame:
    """Count duplicates and join ``lookup_df`` in one shuffle, whose partition count scales with the row count.

    Nearly all rows are distinct, so map-side aggregation would consume memory without shrinking the shuffle.
    """
    dedup_columns = df.drop("loaded_day").columns
    if fits_broadcast(lookup_df):
        shuffle_keys = dedup_columns
        join_keys = [key_column]
    elif (salt_count := compute_salt_count(df, [key_column])) is None:
        shuffle_keys = join_keys = [key_column]
    else:
        # Duplicates get the same salt, so they stay in one partition when a skewed key is split.
        df = df.withColumn("_salt", F.pmod(F.hash(*dedup_columns), salt_count))
        lookup_df = materialize(
            lookup_df.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
            )
        )
        shuffle_keys = join_keys = [key_column, "_salt"]
    # Double the row count because a task holds each row in both the partial and the final aggregate.
    deduplicated_df = _count_duplicates(
        repartition_by_hash(df, *shuffle_keys, row_count=2 * row_count)
    )
    return join_lookup(
        deduplicated_df,
        lookup_df,
        join_keys,
        "left",
        is_spread=shuffle_keys == join_keys,
    ).drop("_salt")


def _count_duplicates(df: DataFrame) -> DataFrame:
    loaded_day_aggs = (
        [F.expr("min(loaded_day) AS loaded_day")] if "loaded_day" in df.columns else []
    )
    return df.groupBy(*df.drop("loaded_day").columns).agg(
        F.expr("count(*) AS copies"), *loaded_day_aggs
    )
