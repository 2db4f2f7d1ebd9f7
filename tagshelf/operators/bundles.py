"""Frequent itemset mining of tag bundles by pattern growth over projected baskets (Pei et al., H-Mine, ICDM 2001).

Unlike FP-growth, this builds no in-memory tree: every step is a join or an aggregation that can spill to disk.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagshelf.operators.joins import join_lookup, repartition_by_hash
from tagshelf.sources.scratch import materialize

# Once the remaining baskets have at most this many subsets, enumerating them is cheaper than iterating further.
SUBSETS_WORTH_LISTING = 2_000_000


def find_frequent_bundles(tag_sets: DataFrame, min_packages: int) -> DataFrame:
    """Return each ``bundle`` of two or more tags found in at least ``min_packages`` tag sets, with its support count.

    Each intermediate row holds a frequent bundle, its candidate extension tags (``rest``) and the number of
    ``packages`` that share both. Tags are sorted by ascending frequency, so very common tags come last and
    prefix few bundles. Infrequent tags are filtered out before the baskets are collected.
    """
    frequent_tags = (
        tag_sets.groupBy("node_id").count().filter(f"count >= {min_packages}")
    )
    projected = (
        join_lookup(tag_sets, materialize(frequent_tags), ["node_id"])
        .groupBy("package_name")
        .agg(F.expr("sort_array(collect_list(struct(count, node_id))).node_id AS rest"))
        .selectExpr(
            "CAST(array() AS array<bigint>) AS bundle", "rest", "1L AS packages"
        )
    )
    results = []
    while True:
        projected = materialize(_extend_bundles(projected))
        subset_count = projected.selectExpr("sum(pow(2, size(rest)))").first()[0] or 0
        if subset_count <= SUBSETS_WORTH_LISTING:
            return reduce(
                DataFrame.union,
                results,
                _count_support(_enumerate_supersets(projected), min_packages),
            )

        candidates = projected.selectExpr(
            "bundle", "packages", "explode(rest) AS node_id"
        )
        frequent_bundles = materialize(
            _count_support(
                candidates.withColumn("bundle", F.expr("bundle || array(node_id)")),
                min_packages,
            )
        )
        results.append(frequent_bundles)
        extensions = frequent_bundles.groupBy(
            F.expr("slice(bundle, 1, size(bundle) - 1) AS bundle")
        ).agg(F.expr("collect_list(element_at(bundle, -1)) AS frequent"))
        projected = join_lookup(projected, extensions, ["bundle"]).withColumn(
            "rest", F.array_intersect("rest", "frequent")
        )


def _extend_bundles(rows: DataFrame) -> DataFrame:
    """Extend the bundle with each tag in ``rest``, keeping the tags after it, and aggregate duplicate rows."""
    return (
        rows.selectExpr(
            "bundle", "rest", "packages", "posexplode_outer(rest) AS (place, node_id)"
        )
        .filter("place + 1 < size(rest)")
        .groupBy(
            F.expr("bundle || array(node_id) AS bundle"),
            F.expr("slice(rest, place + 2, size(rest)) AS rest"),
        )
        .agg(F.expr("sum(packages) AS packages"))
    )


def _enumerate_supersets(rows: DataFrame) -> DataFrame:
    return (
        repartition_by_hash(rows, "bundle", "rest")
        .withColumn(
            "choice", F.expr("explode(sequence(1, shiftleft(1, size(rest)) - 1))")
        )
        .withColumn(
            "bundle",
            F.expr(
                "bundle || filter(rest, (node_id, place) -> getbit(choice, place) = 1)"
            ),
        )
    )


def _count_support(rows: DataFrame, min_packages: int) -> DataFrame:
    return (
        rows.groupBy("bundle")
        .agg(F.expr("sum(packages) AS packages"))
        .filter(f"packages >= {min_packages}")
    )
