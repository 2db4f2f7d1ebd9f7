"""Distributed prefix sums over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagshelf.llm.corpus import checkpoint_and_clean_shuffle
from tagshelf.operators.joins import get_shuffle_partitions


def with_prefix_sums(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], *value_cols: str
) -> DataFrame:
    """Add a ``<col>_before`` column for each value column: its sum over the preceding rows of the same group.

    Rows are range-partitioned, which splits a large group across many partitions. Each partition is summed locally and
    then offset by the totals of the preceding partitions. Only those totals, one per partition, go to a single task.
    Group columns must not be null; wrap nullable ones in a struct. Rows that tie on ``order`` are summed one by one.
    """
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *group_cols, *order
    )
    # Range bounds are sampled, so checkpoint the rows to keep the partition assignment stable.
    partitioned_df = checkpoint_and_clean_shuffle(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )

    preceding_partitions = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.struct(
        *(
            F.zeroifnull(F.sum(col).over(preceding_partitions)).alias(col)
            for col in value_cols
        )
    )
    partition_totals = partitioned_df.groupBy(*group_cols, "_range").agg(
        *(F.sum(col).alias(col) for col in value_cols)
    )
    partition_offsets = partition_totals.select(
        *group_cols, "_range", offset.alias("_shift")
    )
    prefix_sum_cols = {
        f"{col}_before": F.col("_shift")[col]
        + F.zeroifnull(F.sum(col).over(preceding_rows))
        for col in value_cols
    }
    return (
        partitioned_df.join(partition_offsets, [*group_cols, "_range"])
        .withColumns(prefix_sum_cols)
        .drop("_range", "_shift")
    )
