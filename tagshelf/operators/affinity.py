"""Personalised PageRank on the bipartite graph of packages and tags."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagshelf.operators.joins import (
    fits_broadcast,
    join_lookup,
    prepare_lookup_join,
    repartition_by_hash,
)
from tagshelf.sources.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 3


def compute_affinity_scores(
    tag_sets_df: DataFrame, sources_df: DataFrame, iterations: int, restart_prob: float
) -> DataFrame:
    """Return each package's PageRank ``score`` and ``is_source`` flag. Scores sum to 1 unless there are no sources.

    Scores are initialised uniformly over ``sources_df``. Each iteration propagates them from packages to tags and back,
    splitting evenly in both directions, and returns a ``restart_prob`` fraction to the sources. Propagating through
    tags keeps each iteration linear in the number of edges, even for a tag shared by half of all packages.

    Only one value per tag is carried between iterations. If the tags are small enough to broadcast, any package's
    edges fit in a single task, so the edges stay partitioned by package and are not reshuffled. Otherwise both
    steps use salted joins. Both inputs are scanned more than once.
    """
    source_flags_df = sources_df.selectExpr("package_name", "true AS is_source")
    edges_df = join_lookup(
        tag_sets_df, source_flags_df, ["package_name"], "left"
    ).fillna({"is_source": False})
    initial_score_sql = f"if(is_source, 1 / {max(sources_df.count(), 1)}, 0)"

    def run_pagerank(
        edges_df: DataFrame, propagate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Run the iterations. ``propagate`` maps per-tag shares to edges with their package's ``received`` total."""
        scored_df = edges_df.withColumn("score", F.expr(initial_score_sql))
        for iteration in range(1, iterations + 1):
            shares_df = scored_df.groupBy("node_id").agg(
                F.expr("avg(score / tags) AS share")
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                shares_df = materialize(shares_df)
            scored_df = propagate(shares_df).withColumn(
                "score",
                F.expr(
                    f"{restart_prob}D * {initial_score_sql} + {1 - restart_prob}D * received"
                ),
            )
        return materialize(
            scored_df.groupBy("package_name", "is_source").agg(
                F.expr("max(score) AS score")
            )
        )

    if not fits_broadcast(tag_sets_df.groupBy("node_id").count()):
        tag_counts_df = tag_sets_df.groupBy("package_name").agg(
            F.expr("count(*) AS tags")
        )
        edges_df = materialize(join_lookup(edges_df, tag_counts_df, ["package_name"]))
        join_on_tag, join_on_package = (
            prepare_lookup_join(edges_df, [key], lookup_fits=False)
            for key in ("node_id", "package_name")
        )
        received_sum = F.expr("sum(share) AS received")
        return run_pagerank(
            edges_df,
            lambda shares_df: join_on_package(
                join_on_tag(shares_df).groupBy("package_name").agg(received_sum)
            ),
        )

    package_window = Window.partitionBy("package_name")
    edges_df = (
        repartition_by_hash(edges_df, "package_name")
        .withColumn("tags", F.count("*").over(package_window))
        .persist()
    )
    join_on_tag = prepare_lookup_join(edges_df, ["node_id"], lookup_fits=True)
    try:
        # Populate the cache first: the planner only uses a cached DataFrame's partitioning once it is materialized.
        edges_df.count()
        return run_pagerank(
            edges_df,
            lambda shares_df: join_on_tag(shares_df).withColumn(
                "received", F.sum("share").over(package_window)
            ),
        )
    finally:
        edges_df.unpersist()
