"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagshelf.operators.joins import fits_broadcast, prepare_lookup_join
from tagshelf.sources.scratch import materialize
from tagshelf.sources.sizes import measure_size


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` in ``edges`` with its ``component``, identified by a representative vertex.

    ``edges`` has the columns ``vertex`` and ``neighbour``; direction, self-loops and duplicates do not matter. Each
    iteration merges every vertex into the one with the smallest hash among itself and its neighbours. This shrinks
    any graph by a constant factor on average, so even a long chain converges in a logarithmic number of iterations,
    and no task has to collect a whole component.
    """
    edges = _materialize_distinct_edges(edges)
    labels, can_broadcast = None, False
    for seed in itertools.count():
        endpoints = "explode(array(vertex, neighbour))"
        candidates = edges.selectExpr(
            f"{endpoints} AS chooser", f"{endpoints} AS choice"
        ).withColumnRenamed("chooser", "vertex")
        # Edges often fan out from the smallest vertex, so the first iteration orders by vertex id instead of by hash.
        sort_key = f"xxhash64({seed}, choice)" if seed else "choice"
        mapping = materialize(
            candidates.groupBy("vertex").agg(
                F.expr(f"min_by(choice, {sort_key}) AS merged")
            )
        )
        can_broadcast = can_broadcast or fits_broadcast(mapping)
        if labels is None:
            labels = mapping.withColumnRenamed("merged", "component")
        else:
            labels = _relabel(labels, "component", mapping, can_broadcast)
            labels = labels if can_broadcast else materialize(labels)
        relabelled = _relabel(edges, "vertex", mapping, can_broadcast)
        contracted = _relabel(
            relabelled if can_broadcast else materialize(relabelled),
            "neighbour",
            mapping,
            can_broadcast,
        )
        edges = _materialize_distinct_edges(contracted.filter("vertex != neighbour"))
        if not measure_size(edges).rows:
            break
    return materialize(labels.select("vertex", "component"))


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("vertex", "neighbour"), F.greatest("vertex", "neighbour")
    )
    return materialize(canonical_edges.toDF("vertex", "neighbour").distinct())


def _relabel(
    df: DataFrame, column: str, mapping: DataFrame, can_broadcast: bool
) -> DataFrame:
    joined = prepare_lookup_join(df, [column], can_broadcast, "left")(
        mapping.withColumnRenamed("vertex", column)
    )
    return joined.withColumn(column, F.coalesce("merged", column)).drop("merged")
