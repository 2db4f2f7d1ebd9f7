"""Joins that handle data skew, where one key holds a large share of the rows.

Each join measures the smaller side and broadcasts it only if it is within ``get_broadcast_limit``. Measuring costs an
extra scan of that side unless it is materialized, and salting costs an extra scan of the other side, so pass stored
tables or DataFrames that are cheap to recompute.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagshelf.sources.scratch import materialize
from tagshelf.sources.sizes import get_cached_size, measure_size

# Spark's broadcast threshold is meant for compressed files. Rows are roughly this many times larger in memory.
_MEMORY_BYTES_PER_FILE_BYTE = 6
_MAX_BROADCAST_BYTES = 512 << 20

# Salt hot keys into chunks much smaller than a partition, so that they distribute evenly.
_SALTS_PER_PARTITION = 64

# A task can sort or aggregate this many rows in memory, even at one kilobyte per row.
_ROWS_PER_TASK = 250_000

_MAX_BROADCAST_KEYS = 8_192

# Counting rows per hash bucket detects hot keys without shuffling one row per distinct key.
_KEY_BUCKETS = 16_384

_SIZE_UNIT_SHIFTS = {"": 0, "k": 10, "m": 20, "g": 30, "t": 40, "p": 50}


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_hash(rows: DataFrame, *keys: str, row_count: int = 0) -> DataFrame:
    """Hash-partition rows across all shuffle partitions, ahead of work that is expensive relative to its input size.

    If ``row_count`` is given, the number of partitions scales with it to avoid spilling.
    """
    return rows.repartition(
        max(get_shuffle_partitions(rows.sparkSession), row_count // _ROWS_PER_TASK),
        *keys,
    )


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Parse a Spark config value such as ``10MB`` into bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) << _SIZE_UNIT_SHIFTS[unit]


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in uncompressed bytes, or a negative value if broadcasting is disabled.

    The limit is derived from ``spark.sql.autoBroadcastJoinThreshold``: 60 MB for the default of 10 MB.
    """
    threshold = get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
    return min(threshold * _MEMORY_BYTES_PER_FILE_BYTE, _MAX_BROADCAST_BYTES)


def fits_broadcast(rows: DataFrame, part_of: DataFrame | None = None) -> bool:
    """Return whether ``rows`` is within ``get_broadcast_limit``. File size is not a reliable indicator of this.

    If ``rows`` is a subset of the rows and columns of a materialized table that fits, pass that table as ``part_of``
    to save a scan.
    """
    limit = get_broadcast_limit(rows.sparkSession)
    return limit >= 0 and any(
        measure_size(table).bytes <= limit
        for table in (part_of, rows)
        if table is not None
    )


def join_with_preaggregation(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    preaggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Inner join ``rows`` to ``lookup``, pre-aggregating hot keys if the join needs a shuffle.

    A small ``lookup`` is broadcast and the rows are joined as is. Otherwise they are shuffled after
    ``preaggregate_hot_keys``. The caller's aggregation must give the same result whichever rows are pre-aggregated.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on))
    return preaggregate_hot_keys(rows, on, preaggregate).join(lookup, list(on))


def preaggregate_hot_keys(
    rows: DataFrame, on: Sequence[str], preaggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Reduce each hot key to a few rows with ``preaggregate``, to avoid skew in a shuffle by ``on``.

    Most other rows pass through, since pre-aggregating them would shuffle them twice. Scans ``rows`` several times.
    """
    bucket = F.pmod(F.xxhash64(*on), F.lit(_KEY_BUCKETS))
    hot_hashes = [
        h
        for _, hashes in _find_hot_keys(rows.select(bucket.alias("bucket")), ["bucket"])
        for h in hashes
    ]
    if not hot_hashes:
        return rows
    is_hot = F.xxhash64(bucket).isin(hot_hashes)
    aggregated = preaggregate(rows.filter(is_hot))
    return aggregated.union(rows.filter(~is_hot).select(*aggregated.columns))


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    part_of: DataFrame | None = None,
    is_spread: bool = False,
) -> DataFrame:
    """Join skewed rows to a ``lookup`` that has few rows per key, using a broadcast or salted join.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. For ``part_of``, see ``fits_broadcast``.
    Set ``is_spread`` if ``rows`` is already evenly partitioned by ``on`` (see ``repartition_by_hash``) and is at least
    as large as ``lookup``. A lookup too large to broadcast then uses a shuffle hash join, which avoids reshuffling or
    sorting ``rows``.
    """
    lookup_fits = fits_broadcast(lookup, part_of)
    if is_spread and not lookup_fits:
        return rows.join(lookup.hint("shuffle_hash"), list(on), how)
    return prepare_lookup_join(rows, on, lookup_fits, how)(lookup)


def prepare_lookup_join(
    rows: DataFrame, on: Sequence[str], lookup_fits: bool, how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``join_lookup`` function for repeatedly joining the same rows to lookups of similar size."""
    if lookup_fits:
        return lambda lookup: rows.join(F.broadcast(lookup), list(on), how)

    salt_count = compute_salt_count(rows, on)
    if salt_count is None:
        return lambda lookup: rows.join(lookup.hint("merge"), list(on), how)

    # The salt is deterministic, so a retried task sends each row to the same partition.
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), salt_count))

    def join(lookup: DataFrame) -> DataFrame:
        replicated_lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        return salted_rows.join(
            replicated_lookup.hint("merge"), [*on, "_salt"], how
        ).drop("_salt")

    return join


def prepare_grouped_join(
    rows: DataFrame, key: str, group: str, value_bytes: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner joins stored ``rows`` to a lookup of ``key`` and one large value column.

    Each value takes up to ``value_bytes``. The result is partitioned by ``group``, so aggregating by it needs no
    further shuffle. Values of the most frequent keys are broadcast and joined after repartitioning. All other values
    use a shuffle join and are repartitioned with their rows. This bounds the broadcast size regardless of the number
    of rows and keys.
    """
    row_count = measure_size(rows).rows
    max_keys = min(
        get_broadcast_limit(rows.sparkSession) // value_bytes, _MAX_BROADCAST_KEYS
    )
    if max_keys <= 0:
        join_all_keys = prepare_lookup_join(rows, [key], lookup_fits=False)
        return lambda lookup: repartition_by_hash(
            join_all_keys(lookup), group, row_count=row_count
        )

    frequent_keys = materialize(
        rows.groupBy(key)
        .count()
        .orderBy(F.desc("count"), key)
        .limit(max_keys)
        .select(key)
    )
    if measure_size(frequent_keys).rows < max_keys:
        return prepare_lookup_join(
            repartition_by_hash(rows, group, row_count=row_count),
            [key],
            lookup_fits=True,
        )
    frequent_keys = F.broadcast(frequent_keys)
    join_rare_keys = prepare_lookup_join(
        materialize(rows.join(frequent_keys, key, "left_anti")),
        [key],
        lookup_fits=False,
    )

    def join(lookup: DataFrame) -> DataFrame:
        (value_column,) = lookup.drop(key).columns
        broadcast_lookup = lookup.join(
            frequent_keys, key, "left_semi"
        ).withColumnRenamed(value_column, "_shared")
        combined = rows.join(frequent_keys, key, "left_semi").unionByName(
            join_rare_keys(lookup), allowMissingColumns=True
        )
        return (
            repartition_by_hash(combined, group, row_count=row_count)
            .join(F.broadcast(broadcast_lookup), key, "left")
            .select(
                *rows.columns, F.coalesce(value_column, "_shared").alias(value_column)
            )
            .filter(F.isnotnull(value_column))
        )

    return join


def compute_salt_count(rows: DataFrame, on: Sequence[str]) -> Column | None:
    """Return a column with the salt count for each row's key (1 unless it is hot), or None if no key is hot."""
    hot_keys = _find_hot_keys(rows, on)
    if not hot_keys:
        return None
    key_hash = f"xxhash64({', '.join(f'`{column}`' for column in on)})"
    cases = (
        f"WHEN {key_hash} IN ({', '.join(f'{h}L' for h in hashes)}) THEN {salt_count}"
        for salt_count, hashes in hot_keys
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def _find_hot_keys(rows: DataFrame, on: Sequence[str]) -> list[tuple[int, list[int]]]:
    """Return the hashes of keys that exceed a quarter of an average partition, grouped by salt count (a power of
    two proportional to the key's row count). There can be at most four such keys per shuffle partition.
    """
    key_counts = rows.groupBy(F.xxhash64(*on).alias("_key")).count()
    cached_size = get_cached_size(rows)
    total_rows = (
        F.lit(cached_size.rows)
        if cached_size
        else key_counts.agg(F.sum("count")).scalar()
    )
    rows_per_partition = F.greatest(
        total_rows / get_shuffle_partitions(rows.sparkSession), F.lit(1)
    )
    hot_keys = key_counts.filter(F.col("count") > rows_per_partition / 4)
    salt_count = F.pow(
        2.0, F.ceil(F.log2(F.col("count") / rows_per_partition * _SALTS_PER_PARTITION))
    ).cast("int")
    return hot_keys.groupBy(salt_count).agg(F.collect_list("_key")).collect()
