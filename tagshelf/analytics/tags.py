"""Tag analytics: co-occurrence, performance, and the accuracy of automatic taggers."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagshelf.functions.values import ratio, total
from tagshelf.operators.affinity import compute_affinity_scores
from tagshelf.operators.bundles import find_frequent_bundles
from tagshelf.operators.enrichment import with_hot_flag
from tagshelf.operators.joins import join_lookup
from tagshelf.operators.links import filter_automatic_links, get_package_nodes
from tagshelf.operators.pairs import enrich_pairs, generate_member_pairs
from tagshelf.operators.performance import select_cohorts
from tagshelf.operators.ranking import with_cumulative_counts, histogram_median
from tagshelf.session import run_concurrently
from tagshelf.sources.scratch import materialize
from tagshelf.store import InputSource, Store


def tag_cooccurrence(
    spark: SparkSession, data: InputSource, min_packages: int = 3, **options
) -> DataFrame:
    """Find tag pairs that co-occur in at least ``min_packages`` packages, to identify redundant and related tags.

    ``lift`` is the ratio of observed co-occurrence to that expected if the two tags were independent.

    Any qualifying pair must also occur outside the ``min_packages - 1`` largest tag sets. Those sets could
    dominate the pair count, so they are excluded from pair generation and only add to the counts of pairs
    found elsewhere.
    """
    tag_sets = Store(spark, data, **options).tag_sets
    set_sizes = tag_sets.groupBy("package_name").count()
    package_count, largest_sets = run_concurrently(
        spark,
        set_sizes.count,
        lambda: set_sizes.orderBy(F.desc("count")).take(min_packages),
    )
    is_large_set = F.col("package_name").isin(
        [name for name, _ in largest_sets[: min_packages - 1]]
    )

    frequent_nodes = materialize(
        tag_sets.groupBy("node_id")
        .agg(
            F.expr("count(*) AS packages"),
            F.collect_list(F.when(is_large_set, F.col("package_name"))).alias("large"),
        )
        .filter(f"packages >= {min_packages}")
    )
    pruned_sets = join_lookup(
        tag_sets.filter(~is_large_set), frequent_nodes, ["node_id"], "left_semi"
    )
    pairs = generate_member_pairs(
        pruned_sets,
        "package_name",
        "node_id",
        min((size for _, size in largest_sets), default=0),
    )
    pairs = pairs.groupBy("node_id_a", "node_id_b").count()
    return (
        enrich_pairs(pairs, frequent_nodes, "node_id")
        .withColumn(
            "packages_both", F.expr("count + size(array_intersect(large_a, large_b))")
        )
        .filter(f"packages_both >= {min_packages}")
        .selectExpr(
            "node_id_a AS node_a",
            "node_id_b AS node_b",
            "packages_both",
            "packages_a",
            "packages_b",
            f"double(packages_both) * {package_count} / (double(packages_a) * packages_b) AS lift",
        )
    )


def frequent_tag_sets(
    spark: SparkSession,
    data: InputSource,
    min_packages: int = 12,
    one_in: int = 500,
    **options,
) -> DataFrame:
    """Find frequent itemsets of two or more tags, shared by at least ``min_packages`` packages and at least
    one in ``one_in`` tagged packages.

    Subsets of larger itemsets are included. ``support`` is the fraction of all tagged packages with the itemset.
    """
    tag_sets = Store(spark, data, **options).tag_sets
    package_count = tag_sets.select("package_name").distinct().count()
    return find_frequent_bundles(
        tag_sets, max(min_packages, math.ceil(package_count / one_in))
    ).selectExpr(
        "array_join(CAST(sort_array(bundle) AS array<string>), ',') AS nodes",
        "size(bundle) AS node_count",
        "packages",
        f"packages / {max(package_count, 1)} AS support",
    )


def automatic_tagger_precision(
    spark: SparkSession, data: InputSource, **options
) -> DataFrame:
    """Compute each automatic tagger's precision and recall on the packages that editors have also tagged."""
    store = Store(spark, data, **options)
    predicted_tags = get_package_nodes(
        store.inputs.apps,
        filter_automatic_links(store.inputs.links, store.rules),
        "tagger",
    )
    set_sizes = store.tag_sets.groupBy("package_name").agg(
        F.expr("count(*) AS human_nodes")
    )
    return (
        predicted_tags.join(
            store.tag_sets.withColumn("agreed", F.lit(True)),
            ["package_name", "node_id"],
            "left",
        )
        .groupBy("tagger", "package_name")
        .agg(F.expr("count(*) AS proposed"), F.expr("count(agreed) AS confirmed"))
        .join(set_sizes, "package_name")
        .groupBy("tagger")
        .agg(
            F.expr("count(*) AS packages"),
            total("proposed"),
            total("confirmed"),
            total("human_nodes"),
        )
        .withColumns(
            {
                "precision_rate": ratio("confirmed", "proposed"),
                "recall_rate": ratio("confirmed", "human_nodes"),
            }
        )
    )


def tag_node_performance(
    spark: SparkSession, data: InputSource, **options
) -> DataFrame:
    """Aggregate the first-week traffic of measured packages by tag.

    ``relative_rate`` is the tag's install rate divided by the install rate of all measured packages.
    """
    store = Store(spark, data, **options)

    def load_first_week_metrics() -> DataFrame:
        cohorts = select_cohorts(store.measured_tags, store.rules.measurable_days)
        return materialize(
            cohorts.select("package_name", "impression_7d", "install_7d")
        )

    first_week_metrics, tag_sets = run_concurrently(
        spark, load_first_week_metrics, lambda: store.tag_sets
    )
    overall_rate = first_week_metrics.agg(
        ratio(F.sum("install_7d"), F.sum("impression_7d"))
    ).first()[0]
    histogram = (
        join_lookup(tag_sets, first_week_metrics, ["package_name"])
        .groupBy("node_id", F.col("install_7d").alias("installs"))
        .agg(F.expr("count(*) AS count"), total("impression_7d"))
    )
    return (
        with_cumulative_counts(histogram, ["node_id"], "installs")
        .groupBy("node_id")
        .agg(
            total("count", "packages"),
            total("impression_7d"),
            total("installs * count", "install_7d"),
            histogram_median("installs").alias("median_installs"),
        )
        .withColumn("install_rate", ratio("install_7d", "impression_7d"))
        .withColumn(
            "relative_rate", ratio("install_rate", F.lit(overall_rate).cast("double"))
        )
    )


def hot_affinity_rank(
    spark: SparkSession,
    data: InputSource,
    iterations: int = 10,
    restart: float = 0.15,
    **options,
) -> DataFrame:
    """Score every package by its tag affinity to hot (fast-growing) packages, to select promotion candidates.

    The score is a personalized PageRank: the probability that a random walk on the package-tag graph, with
    restarts at hot packages, is at the given package.
    """
    store = Store(spark, data, **options)
    hot_packages = (
        with_hot_flag(store.tags, store.trends, store.rules)
        .filter("hot = 1")
        .select("package_name")
    )
    seed_packages, tag_sets = run_concurrently(
        spark, lambda: materialize(hot_packages), lambda: store.tag_sets
    )
    return compute_affinity_scores(tag_sets, seed_packages, iterations, restart)
