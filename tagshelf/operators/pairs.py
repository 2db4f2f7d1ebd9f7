"""Self-joins that pair rows with the same key, splitting hot keys across tasks to avoid skew."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagshelf.operators.joins import (
    fits_broadcast,
    join_lookup,
    prepare_lookup_join,
    repartition_by_hash,
)
from tagshelf.sources.scratch import materialize

TILE_ROWS = 1_000


class SelfJoinCost(NamedTuple):
    """Estimated cost of ``self_join_by_key``."""

    rows: int
    comparisons: float
    largest_group: int


def estimate_self_join_cost(rows: DataFrame, key: Sequence[str]) -> SelfJoinCost:
    group_sizes = rows.groupBy(*key).count()
    stats = group_sizes.selectExpr(
        "sum(count)", "sum(double(count) * (count - 1))", "max(count)"
    ).first()
    return SelfJoinCost(*(value or 0 for value in stats))


def self_join_by_key(
    rows: DataFrame,
    key: Sequence[str],
    id_column: str,
    condition: str = "true",
    cost: SelfJoinCost | None = None,
) -> DataFrame:
    """Return the pairs of rows with the same ``key`` that satisfy a SQL ``condition``, smaller ``id_column`` first.

    Non-key columns get the suffixes ``_a`` and ``_b``. A key with more than ``TILE_ROWS`` rows is split into
    blocks of about that size, and each pair of blocks (a tile) gets its own join key. Pairs are streamed, so
    aggregating the result shuffles only the partial aggregates.

    Scans ``rows`` more than once. Pass ``cost`` from ``estimate_self_join_cost``, if available, to save one scan.
    """
    cost = cost or estimate_self_join_cost(rows, key)
    left = right = rows
    join_keys = list(key)
    if cost.largest_group > TILE_ROWS:
        hot_keys = rows.groupBy(*key).count().filter(f"count > {TILE_ROWS}")
        block_counts = materialize(
            hot_keys.selectExpr(*key, f"int(ceil(count / {TILE_ROWS})) AS _blocks")
        )
        with_blocks = join_lookup(rows, block_counts, key, "left").fillna(
            {"_blocks": 1}
        )
        block_id = f"int(pmod(xxhash64({id_column}), _blocks))"
        all_block_ids = "explode(sequence(0, _blocks - 1))"
        left = with_blocks.selectExpr(
            *rows.columns, f"{block_id} AS _row", f"{all_block_ids} AS _column"
        )
        right = with_blocks.selectExpr(
            *rows.columns, f"{all_block_ids} AS _row", f"{block_id} AS _column"
        )
        join_keys += ["_row", "_column"]

    def prepare_side(df: DataFrame, suffix: str) -> DataFrame:
        renames = {
            column: f"{column}_{suffix}" for column in rows.columns if column not in key
        }
        return repartition_by_hash(df, *join_keys).withColumnsRenamed(renames)

    pairs = prepare_side(left, "a").join(
        prepare_side(right, "b").hint("merge"), join_keys
    )
    return pairs.filter(f"({condition}) AND {id_column}_a < {id_column}_b").drop(
        "_row", "_column"
    )


def self_join_colocated(
    rows: DataFrame,
    partition_key: str,
    key: str,
    id_column: str,
    condition: str,
    cost: SelfJoinCost,
) -> DataFrame:
    """Like ``self_join_by_key``, for wide rows that are replicated under several keys. The result omits the key.

    Rows with the same ``key`` must have the same ``partition_key``. They are shuffled once, by ``partition_key``, so
    copies of a row are adjacent and compress well. Each group is then collected into an array and exploded into
    pairs. Only hot keys are tiled.
    """
    columns = [
        id_column,
        *(
            column
            for column in rows.columns
            if column not in (partition_key, key, id_column)
        ),
    ]
    if cost.largest_group > TILE_ROWS:
        hot_keys = materialize(
            rows.groupBy(key).count().filter(f"count > {TILE_ROWS}").select(key)
        )
        hot_rows = materialize(
            join_lookup(rows.drop(partition_key), hot_keys, [key], "left_semi")
        )
        regular_rows = join_lookup(rows, hot_keys, [key], "left_anti")
        regular_pairs = self_join_colocated(
            regular_rows,
            partition_key,
            key,
            id_column,
            condition,
            cost._replace(largest_group=TILE_ROWS),
        )
        return regular_pairs.unionByName(
            self_join_by_key(hot_rows, [key], id_column, condition).drop(key)
        )
    return (
        repartition_by_hash(rows, partition_key, row_count=cost.rows)
        .groupBy(partition_key, key)
        .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("members"))
        .selectExpr(
            "members", "posexplode(slice(members, 1, size(members) - 1)) AS (place, a)"
        )
        .selectExpr("a", "explode(slice(members, place + 2, size(members))) AS b")
        .selectExpr(
            *(
                f"{side}.{column} AS {column}_{side}"
                for side in "ab"
                for column in columns
            )
        )
        .filter(condition)
    )


def generate_member_pairs(
    rows: DataFrame, key: str, id_column: str, largest_group: int
) -> DataFrame:
    """Like ``self_join_by_key``, for distinct ``(key, id_column)`` rows with at most ``largest_group`` rows per key.

    A regular group is exploded from one sorted array, which generates each pair once. Only hot keys are tiled.
    """
    pair_columns = [f"{id_column}_a", f"{id_column}_b"]
    if largest_group > TILE_ROWS:
        hot_keys = materialize(
            rows.groupBy(key).count().filter(f"count > {TILE_ROWS}").select(key)
        )
        hot_pairs = self_join_by_key(
            join_lookup(rows, hot_keys, [key], "left_semi"), [key], id_column
        ).select(*pair_columns)
        return hot_pairs.union(
            generate_member_pairs(
                join_lookup(rows, hot_keys, [key], "left_anti"),
                key,
                id_column,
                TILE_ROWS,
            )
        )
    return (
        repartition_by_hash(rows, key)
        .groupBy(key)
        .agg(F.expr(f"sort_array(collect_list({id_column})) AS members"))
        .selectExpr("members", f"posexplode(members) AS (place, {pair_columns[0]})")
        .selectExpr(
            pair_columns[0],
            f"explode(slice(members, place + 2, size(members))) AS {pair_columns[1]}",
        )
    )


def enrich_pairs(
    pairs: DataFrame,
    lookup: DataFrame,
    id_column: str,
    part_of: DataFrame | None = None,
) -> DataFrame:
    """Join the columns of ``lookup`` to both sides of each pair, with the suffixes ``_a`` and ``_b``.

    Handles skew, where one id appears in a large share of all pairs. Scans ``lookup`` more than once. For
    ``part_of``, see ``fits_broadcast``.
    """
    can_broadcast = fits_broadcast(lookup, part_of)
    for side in "ab":
        side_lookup = lookup.toDF(*(f"{column}_{side}" for column in lookup.columns))
        pairs = prepare_lookup_join(
            pairs if can_broadcast else materialize(pairs),
            [f"{id_column}_{side}"],
            can_broadcast,
        )(side_lookup)
    return pairs
