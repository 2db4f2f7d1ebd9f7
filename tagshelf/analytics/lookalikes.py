"""Tag similarity reports for recommending apps and detecting cloned games."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagshelf.functions.values import total
from tagshelf.operators.components import connected_components
from tagshelf.operators.joins import join_lookup, repartition_by_hash
from tagshelf.operators.pairs import enrich_pairs
from tagshelf.operators.ranking import top_per_group
from tagshelf.operators.set_similarity import (
    MAX_ARRAY_TAGS,
    MatchCriteria,
    find_matches,
)
from tagshelf.sources.scratch import materialize
from tagshelf.store import InputSource, Store


def similar_apps(
    spark: SparkSession,
    data: InputSource,
    neighbours: int = 5,
    min_jaccard: float = 0.5,
    min_shared: int = 3,
    **options,
) -> DataFrame:
    """Return the top ``neighbours`` most similar packages for each package, based on editor-assigned tags.

    Matches are ranked by Jaccard similarity, then shared tag count, then name. The search is exact. Each tag set
    suffix (``tail``) keeps its top-k candidates, plus one to allow for a self-match. Those candidates outrank every
    package left off the list, so a package's nearest neighbours are always among the candidates of its own suffixes.
    """
    tag_sets_df = Store(spark, data, **options).tag_sets
    members_df, candidates_df = find_matches(
        tag_sets_df,
        MatchCriteria(min_jaccard, min_shared=min_shared),
        nearest=neighbours + 1,
    )
    sort_order = [F.desc("jaccard"), F.desc("shared_nodes"), "similar_package"]
    return (
        join_lookup(
            members_df.withColumnRenamed("tail", "tail_a"), candidates_df, ["tail_a"]
        )
        .withColumnRenamed("package_b", "similar_package")
        .filter("similar_package != package_name")
        .repartition("package_name")
        .groupBy("package_name", "similar_package")
        .agg(
            F.expr("max(shared_nodes) AS shared_nodes"),
            F.expr("max(jaccard) AS jaccard"),
        )
        .transform(top_per_group, ["package_name"], sort_order, neighbours)
        .select("package_name", "similar_package", "rank_no", "shared_nodes", "jaccard")
    )


def lookalike_groups(
    spark: SparkSession,
    data: InputSource,
    min_tags: int = 12,
    min_jaccard: float = 0.8,
    **options,
) -> DataFrame:
    """Cluster likely clones: connected components of packages with near-duplicate sets of at least ``min_tags`` tags.

    Returns each matched package with its cluster's minimum package name, the cluster size and its own degree. Edges
    are counted and traversed between tag set suffixes (``tail``) to avoid enumerating all pairs in a large cluster.
    """
    members_df, pairs_df = find_matches(
        Store(spark, data, **options).tag_sets,
        MatchCriteria(min_jaccard, min_size=min_tags),
    )
    suffixes_df = members_df.groupBy("tail").agg(
        F.expr("count(*) AS packages"), F.expr("min(package_name) AS leader")
    )
    suffix_edges_df = materialize(
        enrich_pairs(pairs_df.filter("is_counted"), suffixes_df, "tail")
    )
    degrees_df = suffix_edges_df.groupBy(
        F.col("tail_a").alias("tail"), F.col("leader_a").alias("leader")
    ).agg(total("packages_b - int(tail_a = tail_b)", "direct_links"))
    # A package has only a few suffixes, and shares a component with the representative (leader) of each matched one.
    matched_df = materialize(
        join_lookup(members_df, degrees_df, ["tail"])
        .groupBy("package_name")
        .agg(total("direct_links"), F.expr("collect_set(leader) AS leaders"))
        .withColumn("vertex", F.array_min("leaders"))
    )
    edges_df = matched_df.selectExpr("vertex", "explode(leaders) AS neighbour").union(
        suffix_edges_df.select("leader_a", "leader_b")
    )
    clustered_df = materialize(
        join_lookup(
            matched_df.drop("leaders"), connected_components(edges_df), ["vertex"]
        )
    )
    clusters_df = clustered_df.groupBy("component").agg(
        F.expr("min(package_name) AS group_name"), F.expr("count(*) AS group_size")
    )
    return join_lookup(clustered_df, clusters_df, ["component"]).select(
        "package_name", "group_name", "group_size", "direct_links"
    )


def approx_lookalike_pairs(
    spark: SparkSession,
    data: InputSource,
    min_tags: int = 12,
    min_jaccard: float = 0.6,
    **options,
) -> DataFrame:
    """Find possible cloned games: pairs of packages with similar sets of at least ``min_tags`` tags.

    Approximate results would be acceptable, but the exact search is used because it skips high-frequency tags, which
    would skew MinHash buckets. The number of pairs is quadratic in the size of a clone cluster; use
    ``lookalike_groups`` to get one row per package instead.

    Identical tag sets are deduplicated before the search, so each pair of distinct sets is generated and scored once.
    The matches are then expanded to package pairs with no further shuffle.
    """
    tag_sets_df = Store(spark, data, **options).tag_sets
    fingerprint_expr = "struct(count(*) AS size, bit_xor(xxhash64(1, node_id)) AS low, bit_xor(xxhash64(2, node_id)) AS high)"
    packages_df = tag_sets_df.groupBy("package_name").agg(
        F.expr(f"{fingerprint_expr} AS content")
    )
    packages_df = materialize(packages_df.filter(f"content.size >= {min_tags}"))
    fingerprints_df = materialize(
        packages_df.groupBy("content").agg(
            F.min("package_name").alias("example"), F.count("*").alias("n")
        )
    )
    representatives_df = fingerprints_df.selectExpr(
        "example AS package_name", "content.size"
    )
    distinct_sets_df = materialize(
        join_lookup(
            tag_sets_df, representatives_df, ["package_name"], part_of=fingerprints_df
        )
    )
    matches_df = _compute_jaccard_pairs(distinct_sets_df, min_tags, min_jaccard)
    matches_df = materialize(
        matches_df.union(
            fingerprints_df.filter("n > 1").selectExpr("example", "example", "1D")
        )
    )
    members_df = materialize(
        join_lookup(packages_df, fingerprints_df, ["content"]).select(
            "package_name", "example"
        )
    )
    return _expand_to_package_pairs(members_df, matches_df, "example")


def _compute_jaccard_pairs(
    tag_sets_df: DataFrame, min_tags: int, min_jaccard: float
) -> DataFrame:
    """Return each matching pair once as ``example_a``, ``example_b`` and ``jaccard``. Requires a set ``size`` column."""
    members_df, pairs_df = find_matches(
        tag_sets_df.drop("size"), MatchCriteria(min_jaccard, min_size=min_tags)
    )
    package_pairs_df = _expand_to_package_pairs(
        members_df, pairs_df.filter("is_counted AND tail_a <= tail_b"), "tail"
    )
    # The search compares sets larger than MAX_ARRAY_TAGS in full, so their Jaccard similarity is already exact.
    nodes_agg = F.expr(
        f"collect_list(node_id) FILTER (WHERE size <= {MAX_ARRAY_TAGS}) AS nodes"
    )
    tag_arrays_df = tag_sets_df.groupBy(
        F.col("package_name").alias("package"), "size"
    ).agg(nodes_agg)
    jaccard_expr = (
        "size(array_intersect(nodes_a, nodes_b)) / size(array_union(nodes_a, nodes_b))"
    )
    return enrich_pairs(
        package_pairs_df, materialize(tag_arrays_df), "package"
    ).selectExpr(
        "package_a AS example_a",
        "package_b AS example_b",
        f"if(greatest(size_a, size_b) > {MAX_ARRAY_TAGS}, jaccard, {jaccard_expr}) AS jaccard",
    )


def _expand_to_package_pairs(
    members_df: DataFrame, pairs_df: DataFrame, group_col: str
) -> DataFrame:
    """Expand group pairs into pairs of their member packages. Each group pair must appear in one direction only."""

    def select_members(side: str) -> DataFrame:
        return repartition_by_hash(members_df, "package_name").selectExpr(
            f"package_name AS {side}", f"{group_col} AS {group_col}_{side}"
        )

    left_expanded_df = join_lookup(
        select_members("a"),
        pairs_df.select(f"{group_col}_a", f"{group_col}_b", "jaccard"),
        [f"{group_col}_a"],
    )
    return (
        join_lookup(
            select_members("b"), materialize(left_expanded_df), [f"{group_col}_b"]
        )
        .filter(f"if({group_col}_a = {group_col}_b, a < b, a != b)")
        .selectExpr(
            "least(a, b) AS package_a", "greatest(a, b) AS package_b", "jaccard"
        )
    )
