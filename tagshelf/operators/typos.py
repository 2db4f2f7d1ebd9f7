"""Fuzzy matching of strings with a Levenshtein distance of at most one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagshelf.operators.joins import fits_broadcast, repartition_by_hash
from tagshelf.sources.scratch import materialize


def join_within_one_edit(queries: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join ``queries.typed_text`` to each ``vocabulary.known_text`` that is equal or has one code point
    inserted, deleted or substituted, and add ``edit_distance``. Each text column must be unique in its table.

    Each known text is indexed by itself and by every (position, deletion variant) pair. A query probes
    only the keys that would produce a match. Texts with the same key differ in a single character, so
    the join key is not skewed even when many names share a long prefix.
    """
    max_length = vocabulary.agg(F.max(F.length("known_text"))).first()[0] or 0
    queries = queries.filter(F.length("typed_text") <= max_length + 1)
    deletion_index = _explode_deletion_variants(
        repartition_by_hash(vocabulary, "known_text"), "known_text"
    ).selectExpr(*vocabulary.columns, "xxhash64(position, rest) AS entry")
    exact_or_substitution_key = "xxhash64(position, rest)"
    insertion_key = "xxhash64(0, rest)"
    deletion_key = "xxhash64(position + 1, typed_text)"
    probes = materialize(
        _explode_deletion_variants(
            repartition_by_hash(queries, "typed_text"), "typed_text"
        ).selectExpr(
            *queries.columns,
            f"explode(array({exact_or_substitution_key}, {insertion_key}, {deletion_key})) AS entry",
        )
    )
    return (
        deletion_index.join(
            probes.hint("broadcast" if fits_broadcast(probes) else "merge"), "entry"
        )
        .drop("entry")
        .distinct()
        .withColumn("edit_distance", F.levenshtein("typed_text", "known_text"))
        .filter("edit_distance <= 1")
    )


def _explode_deletion_variants(df: DataFrame, text_column: str) -> DataFrame:
    """Return one row per ``position``, where ``rest`` omits that character. Position 0 keeps the full text."""
    return df.withColumn(
        "position", F.expr(f"explode(sequence(0, length({text_column})))")
    ).withColumn(
        "rest",
        F.expr(
            f"left({text_column}, position - 1) || substr({text_column}, position + 1)"
        ),
    )
