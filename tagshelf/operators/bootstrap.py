"""Bootstrap confidence intervals for group means, computed in a single pass over the data."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagshelf.operators.joins import repartition_by_hash
from tagshelf.sources.scratch import materialize

_NUM_BUCKETS = 1_024
_NUM_BATCHES = 40
_RESAMPLES_PER_BATCH = 50
_MAX_POISSON_WEIGHT = 9


def bootstrap_mean_intervals(
    df: DataFrame,
    group_col: str,
    unit_col: str,
    value_col: str,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each group's ``count``, ``mean``, and ``low`` and ``high`` confidence bounds for ``value_col``.

    Rows are aggregated into a fixed number of hash buckets by ``unit_col``, and the buckets are resampled with
    Poisson weights (Chamandy et al., "Estimating Uncertainty for Massive Data Streams", 2012), so the resampling
    cost does not grow with the data. Weights are derived from hashes and bucket sums use exact decimals,
    which makes the result deterministic.
    """
    buckets_df = df.groupBy(
        group_col, F.expr(f"pmod(xxhash64({unit_col}), {_NUM_BUCKETS}) AS bucket")
    ).agg(
        F.expr("count(*) AS units"),
        F.expr(f"sum(CAST({value_col} AS decimal(38, 18))) AS amount"),
        F.expr(f"min({value_col}) AS smallest"),
        F.expr(f"max({value_col}) AS largest"),
    )
    group_stats_df = (
        materialize(buckets_df)
        .groupBy(group_col)
        .agg(
            F.expr("sum(units) AS count"),
            F.expr("double(sum(amount)) / sum(units) AS mean"),
            F.expr("min(smallest) AS smallest"),
            F.expr("max(largest) AS largest"),
            F.expr(
                "sort_array(collect_list(struct(bucket, units, double(amount) AS amount))) AS buckets"
            ),
        )
    )

    batches_df = group_stats_df.selectExpr(
        group_col, "buckets", f"explode(sequence(1, {_NUM_BATCHES})) AS batch"
    )
    resampled_means_df = (
        repartition_by_hash(batches_df, group_col, "batch")
        .withColumn("draw", F.expr(f"explode(sequence(1, {_RESAMPLES_PER_BATCH}))"))
        .selectExpr(group_col, "batch", "draw", "inline(buckets)")
        .withColumn("chance", F.expr("xxhash64(batch, draw, bucket)"))
        .withColumn("weight", F.expr(_poisson_sql("chance")))
        .groupBy(group_col, "batch", "draw")
        .agg(
            F.expr("try_divide(sum(weight * amount), sum(weight * units)) AS resampled")
        )
    )
    tail_prob = (1 - confidence) / 2
    bounds_df = resampled_means_df.groupBy(group_col).agg(
        F.percentile("resampled", [tail_prob, 1 - tail_prob]).alias("ends")
    )
    return group_stats_df.join(bounds_df, group_col).selectExpr(
        group_col,
        "count",
        "mean",
        "least(greatest(ends[0], smallest), largest) AS low",
        "least(greatest(ends[1], smallest), largest) AS high",
    )


def _poisson_sql(uniform_col: str) -> str:
    """Return SQL that maps a uniform 64-bit integer to a Poisson(1) sample using the inverse CDF."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(weight) for weight in range(_MAX_POISSON_WEIGHT)
    )
    when_clauses = (
        f"WHEN {uniform_col} < {int((prob - 0.5) * 2**64)} THEN {weight}"
        for weight, prob in enumerate(cdf)
    )
    return f"CASE {' '.join(when_clauses)} ELSE {_MAX_POISSON_WEIGHT} END"
