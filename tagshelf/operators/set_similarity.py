"""Exact Jaccard similarity search over package tag sets, without enumerating package pairs.

Each set is sorted by ascending tag frequency. Its *suffixes* (identified by the ``tail`` column) are generated by
dropping leading tags while enough remain for a match. Two sets match if and only if they have suffixes that start
with the same tag and overlap enough, so the search compares suffixes instead of packages:

* Packages with the same suffix and set size are deduplicated. Duplicates share all suffixes, and near-duplicates
  share those after the few rare tags in which they differ, so even a large cluster has few distinct suffixes.
* Suffixes are blocked on their first tag, which is among the rarest in the set (prefix filtering). If the blocks
  are too large, the blocking signature is extended with more tags.
* Most candidate pairs are pruned by a length filter and a 64-bit bitmap filter before their tags are compared. The
  rest are verified within their partition, so candidate pairs are never shuffled or materialized.

Very large sets are never collected into arrays. They are compared in full using tag-level joins.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagshelf.operators.joins import join_lookup, compute_salt_count
from tagshelf.operators.pairs import (
    SelfJoinCost,
    self_join_colocated,
    self_join_by_key,
    estimate_self_join_cost,
)
from tagshelf.operators.ranking import with_cumulative_counts, top_per_group
from tagshelf.session import run_concurrently
from tagshelf.sources.scratch import materialize

# Sets with more tags than this are "wide" and are not collected into arrays.
MAX_ARRAY_TAGS = 64

_MAX_SIGNATURE_TAGS = 4

# Shuffling one signature costs about as much as this many comparisons.
_COMPARISONS_PER_SIGNATURE = 50

_PAIR_COLUMNS = ("tail_a", "tail_b")


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for a match: ``min_size`` tags per set, ``min_shared`` common tags and ``min_jaccard`` similarity."""

    min_jaccard: float
    min_size: int = 1
    min_shared: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("min_jaccard must be above 0 and at most 1")

    @property
    def threshold(self) -> Fraction:
        """``min_jaccard`` as a fraction, so that comparisons can use integer arithmetic."""
        return Fraction(self.min_jaccard).limit_denominator(1_000)

    @property
    def least_overlap(self) -> int:
        """The minimum number of tags shared by any matching pair."""
        return max(
            self.min_shared,
            math.ceil(2 * self.min_size * self.threshold / (1 + self.threshold)),
        )

    @property
    def smallest_match_of_wide_set(self) -> int:
        return max(self.min_size, math.ceil((MAX_ARRAY_TAGS + 1) * self.threshold))

    @property
    def needed_by_set(self) -> str:
        """SQL expression for the minimum overlap between a set of a given ``size`` and any match."""
        return self._at_least(self.threshold, "size")

    @property
    def needed_by_pair(self) -> str:
        """SQL expression for the minimum overlap required for sets of ``size_a`` and ``size_b`` to match."""
        return self._at_least(
            self.threshold / (1 + self.threshold), "(size_a + size_b)"
        )

    def _at_least(self, ratio: Fraction, size_sql: str) -> str:
        numerator, denominator = ratio.as_integer_ratio()
        return f"int(greatest({self.least_overlap}, ({size_sql} * {numerator} + {denominator - 1}) DIV {denominator}))"


class Matches(NamedTuple):
    """All matching package pairs, in compressed form. Both DataFrames are materialized.

    Attributes:
        members: Maps ``package_name`` to suffix ID (``tail``), covering at least the suffixes in ``pairs``.
        pairs: Every package with ``tail_a`` matches every other package with ``tail_b``. Both directions are
            included. A package pair may be covered by several rows: its true ``shared_nodes`` and ``jaccard``
            are the maximum over those rows, and exactly one of them has ``is_counted`` set.
    """

    members: DataFrame
    pairs: DataFrame


def find_matches(
    tag_sets: DataFrame, criteria: MatchCriteria, nearest: int | None = None
) -> Matches:
    """Find matching packages in ``tag_sets``, a materialized DataFrame unique on ``package_name`` and ``node_id``.

    For a fixed tag vocabulary, matches grow quadratically with catalog size. If ``nearest`` is set, all matches are
    still scored, but each ``tail_a`` keeps only that many packages, ranked by similarity, shared tags and name. The
    pairs then have ``package_b`` instead of ``tail_b``, and no ``is_counted`` column.
    """
    set_sizes = tag_sets.groupBy("package_name").count()
    is_wide = f"count > {MAX_ARRAY_TAGS}"
    tag_frequencies, (wide_set_count, large_set_count) = run_concurrently(
        tag_sets.sparkSession,
        lambda: materialize(
            tag_sets.groupBy("node_id").agg(F.expr("count(*) AS holders"))
        ),
        set_sizes.selectExpr(
            f"count_if({is_wide})",
            f"count_if(count >= {criteria.smallest_match_of_wide_set})",
        ).first,
    )
    tags = narrow_tags = join_lookup(tag_sets, tag_frequencies, ["node_id"])
    if wide_set_count:
        tags = materialize(tags)
        narrow_tags = join_lookup(
            tags, materialize(set_sizes.filter(is_wide)), ["package_name"], "left_anti"
        )

    members, overlaps = _search_suffixes(narrow_tags, criteria, nearest)
    pairs = _filter_matching_overlaps(overlaps, criteria)
    if wide_set_count and large_set_count > 1:
        wide_members, wide_overlaps = _search_wide_sets(tags, criteria)
        wide_pairs = _filter_matching_overlaps(wide_overlaps, criteria)
        if nearest is not None:
            names = _deduplicate_suffixes(wide_members, nearest).selectExpr(
                "tail AS tail_b", "names AS names_b"
            )
            wide_pairs = join_lookup(materialize(wide_pairs), names, ["tail_b"])
        members = members.union(wide_members)
        pairs = pairs.unionByName(wide_pairs)

    if nearest is not None:
        neighbors = pairs.selectExpr(
            "tail_a", "explode(names_b) AS package_b", "shared_nodes", "jaccard"
        )
        top_k = top_per_group(
            neighbors,
            ["tail_a"],
            [F.desc("jaccard"), F.desc("shared_nodes"), "package_b"],
            nearest,
        )
        return Matches(members, materialize(top_k.drop("rank_no")))
    pairs = materialize(pairs)
    matched_suffixes = pairs.selectExpr("tail_a AS tail").distinct()
    return Matches(
        materialize(
            join_lookup(members, matched_suffixes, ["tail"], "left_semi", part_of=pairs)
        ),
        pairs,
    )


def _filter_matching_overlaps(
    overlaps: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Return the overlaps that meet the threshold, in both directions. ``names`` is kept only for the ``b`` side."""
    b_columns = ("tail", "names") if "names_b" in overlaps.columns else ("tail",)
    forward, reverse = (
        ", ".join(
            [
                f"tail_{a} AS tail_a",
                *(f"{column}_{b} AS {column}_b" for column in b_columns),
            ]
        )
        for a, b in ("ab", "ba")
    )
    # Successive suffix pairs of two matching sets lose one shared tag at a time, so exactly one pair has the
    # minimum required overlap. Pairs involving a wide set have only one row anyway.
    min_overlap = criteria.needed_by_pair
    return overlaps.filter(f"shared_nodes >= {min_overlap}").selectExpr(
        f"inline(slice(array(struct({forward}), struct({reverse})), 1, if(tail_a = tail_b, 1, 2)))",
        "shared_nodes",
        "shared_nodes / (size_a + size_b - shared_nodes) AS jaccard",
        f"shared_nodes = {min_overlap} OR greatest(size_a, size_b) > {MAX_ARRAY_TAGS} AS is_counted",
    )


def _deduplicate_suffixes(members: DataFrame, name_limit: int | None) -> DataFrame:
    """Return one row per suffix, with ``several`` set if multiple packages share it.

    If ``name_limit`` is given, also collect the first ``max(name_limit, 2)`` package names into ``names``.
    """
    suffix_columns = members.drop("package_name").columns
    has_duplicates = F.expr("count(*) > 1 AS several")
    if name_limit is None:
        return members.groupBy(*suffix_columns).agg(has_duplicates)
    top_members = top_per_group(members, ["tail"], ["package_name"], max(name_limit, 2))
    return top_members.groupBy(*suffix_columns).agg(
        has_duplicates, F.collect_list("package_name").alias("names")
    )


def _search_suffixes(
    tags: DataFrame, criteria: MatchCriteria, name_limit: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return the package-to-suffix mapping and the overlaps of candidate suffix pairs.

    Tags that occur in only one package are excluded from suffixes.
    """
    sets = tags.groupBy("package_name").agg(
        F.expr("count(*) AS size"),
        F.expr(
            "sort_array(collect_list(struct(holders, node_id)) FILTER (WHERE holders > 1)).node_id AS shareable"
        ),
    )
    members = materialize(
        sets.filter(
            f"size >= {criteria.min_size} AND size(shareable) >= {criteria.needed_by_set}"
        )
        .selectExpr(
            "*",
            f"posexplode(sequence({criteria.needed_by_set}, size(shareable))) AS (slack, length)",
        )
        .selectExpr(
            "package_name",
            "size",
            "slack",
            "slice(shareable, -length, length) AS nodes",
        )
    ).selectExpr(
        f"{_fingerprint_sql('xxhash64(1, size, nodes)', 'xxhash64(2, size, nodes)')} AS tail",
        "*",
    )
    suffixes = materialize(
        _deduplicate_suffixes(members, name_limit).withColumn(
            "first_node", F.expr("nodes[0]")
        )
    )
    passthrough_columns = (
        ("tail", "size") if name_limit is None else ("tail", "size", "names")
    )

    bitmap_sql = (
        "aggregate(nodes, 0L, (bits, node) -> bits | shiftleft(1L, hash(node)))"
    )
    with_bitmaps = suffixes.selectExpr(
        "*", "size(nodes) AS length", f"{bitmap_sql} AS bits"
    )
    (signatures, join_cost), salt_count = run_concurrently(
        tags.sparkSession,
        lambda: _cheapest_signatures(
            with_bitmaps, min(_MAX_SIGNATURE_TAGS, criteria.least_overlap)
        ),
        lambda: compute_salt_count(suffixes, ["first_node"]),
    )
    # Partition by first tag so that a suffix finds all its matches in one task. On skew, salt the key by signature.
    partition_key = (
        F.col("first_node")
        if salt_count is None
        else F.xxhash64("first_node", F.pmod("signature", salt_count))
    )
    entries = signatures.select(
        partition_key.alias("home"),
        "signature",
        "chosen",
        "reach",
        *passthrough_columns,
        "length",
        "bits",
        "nodes",
    )
    # Each bit that differs between two bitmaps implies a tag that is in only one of the suffixes.
    bitmap_upper_bound = "(length_a + length_b - bit_count(bits_a ^ bits_b)) DIV 2"
    is_candidate = (
        f"least(reach_a, reach_b, {bitmap_upper_bound}) >= {criteria.needed_by_pair}"
    )
    # Two suffixes may join on several signatures. Deduplicate by keeping the one made of their first shared tags.
    is_first_signature = (
        "get(shared, chosen_a - 1) = nodes_a[chosen_a - 1 + length_a - reach_a]"
    )

    self_overlaps = _build_self_overlaps(suffixes, "size(nodes)", *passthrough_columns)
    overlaps = (
        self_join_colocated(
            entries, "home", "signature", "tail", is_candidate, join_cost
        )
        # As a plain column, the intersection would be inlined into each later filter, even ahead of the cheap predicate.
        .withColumn(
            "shared", F.expr("explode(array(array_intersect(nodes_a, nodes_b)))")
        )
        .filter(f"nodes_a[0] = nodes_b[0] AND {is_first_signature}")
        .withColumn("shared_nodes", F.expr("bigint(size(shared))"))
        .select(*self_overlaps.columns)
    )
    return members.select("package_name", "tail"), overlaps.union(self_overlaps)


def _search_wide_sets(
    tags: DataFrame, criteria: MatchCriteria
) -> tuple[DataFrame, DataFrame]:
    """Return the same outputs as ``_search_suffixes`` for pairs involving a wide set.

    Here each set has a single suffix: all of its tags that also occur in another package.
    """
    hash_exprs = (
        f"xxhash64(count(*), bit_xor(xxhash64({seed}, node_id)) FILTER (WHERE holders > 1))"
        for seed in (1, 2)
    )
    members = materialize(
        tags.groupBy("package_name")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("count_if(holders > 1) AS length"),
            F.expr(f"{_fingerprint_sql(*hash_exprs)} AS tail"),
        )
        .withColumn("slack", F.expr(f"length - {criteria.needed_by_set}"))
        .filter(f"size >= {criteria.smallest_match_of_wide_set} AND slack >= 0")
    )
    suffixes = members.groupBy("tail", "size", "length", "slack").agg(
        F.expr("count(*) > 1 AS several"), F.expr("min(package_name) AS package_name")
    )
    nodes = materialize(
        join_lookup(tags.filter("holders > 1"), suffixes, ["package_name"])
    )

    cumulative_counts = with_cumulative_counts(
        nodes.groupBy("tail", "slack", "holders").count(), ["tail"], "holders"
    )
    prefix_frequencies = materialize(
        cumulative_counts.filter("below <= slack").select("tail", "holders")
    )
    prefixes = join_lookup(nodes, prefix_frequencies, ["tail", "holders"]).select(
        "node_id", "tail", "size"
    )
    is_candidate = f"greatest(size_a, size_b) > {MAX_ARRAY_TAGS} AND least(size_a, size_b) >= {criteria.needed_by_pair}"
    candidates = materialize(
        self_join_by_key(prefixes, ["node_id"], "tail", is_candidate)
        .drop("node_id")
        .distinct()
    )

    overlaps = (
        join_lookup(
            nodes.selectExpr("tail AS tail_a", "node_id"), candidates, ["tail_a"]
        )
        .join(
            nodes.selectExpr("tail AS tail_b", "node_id"),
            ["tail_b", "node_id"],
            "left_semi",
        )
        .groupBy(*_PAIR_COLUMNS, "size_a", "size_b")
        .agg(F.expr("count(*) AS shared_nodes"))
    )
    self_overlaps = _build_self_overlaps(
        suffixes.filter(f"size > {MAX_ARRAY_TAGS}"), "length", "tail", "size"
    )
    return members.select("package_name", "tail"), overlaps.union(self_overlaps)


def _build_self_overlaps(suffixes: DataFrame, length: str, *columns: str) -> DataFrame:
    """Pair each suffix shared by multiple packages with itself, copying ``columns`` to both sides."""
    aliased_columns = (
        f"{column} AS {column}_{side}" for column in columns for side in "ab"
    )
    return suffixes.filter("several").selectExpr(
        *aliased_columns, f"{length} AS shared_nodes"
    )


def _fingerprint_sql(*hash_exprs: str) -> str:
    """Return SQL that concatenates two 64-bit hashes into a 128-bit fingerprint, making collisions negligible."""
    return (
        "unhex("
        + " || ".join(f"lpad(hex({hash_expr}), 16, '0')" for hash_expr in hash_exprs)
        + ")"
    )


def _generate_signatures(suffixes: DataFrame, signature_length: int) -> DataFrame:
    """Return one row per combination of ``signature_length`` tags from each suffix.

    Each combination starts with the first tag and skips at most ``slack`` tags. The first shared tags of two
    matching suffixes form such a combination in both. ``reach`` is the upper bound on their overlap: the chosen
    tags plus all later ones.
    """
    signatures = suffixes.selectExpr(
        "*", "xxhash64(nodes[0]) AS signature", "0 AS skipped"
    )
    for chosen_count in range(1, signature_length):
        next_tags_sql = (
            f"slice(nodes, {chosen_count + 1} + skipped, slack - skipped + 1)"
        )
        signatures = (
            signatures.selectExpr("*", f"posexplode({next_tags_sql}) AS (skip, node)")
            .withColumns(
                {
                    "signature": F.xxhash64("signature", "node"),
                    "skipped": F.expr("skipped + skip"),
                }
            )
            .drop("skip", "node")
        )
    return signatures.withColumns(
        {"reach": F.expr("length - skipped"), "chosen": F.lit(signature_length)}
    )


def _cheapest_signatures(
    suffixes: DataFrame, max_length: int
) -> tuple[DataFrame, SelfJoinCost]:
    """Return the lowest-cost signatures and their estimated self-join cost.

    The signature length is increased while the comparisons saved outweigh the rows added.
    """

    def compute_total_cost(estimate: SelfJoinCost) -> float:
        return estimate.rows * _COMPARISONS_PER_SIGNATURE + estimate.comparisons

    best_signatures = _generate_signatures(suffixes, 1)
    best_estimate = estimate_self_join_cost(best_signatures, ["signature"])
    for signature_length in range(2, max_length + 1):
        if (
            best_estimate.comparisons
            <= 2 * best_estimate.rows * _COMPARISONS_PER_SIGNATURE
        ):
            break
        signatures = _generate_signatures(suffixes, signature_length)
        estimate = estimate_self_join_cost(signatures, ["signature"])
        if compute_total_cost(estimate) >= compute_total_cost(best_estimate):
            break
        best_signatures = signatures
        best_estimate = estimate
    return best_signatures, best_estimate
