"""Weighted mixing of data sources with exact word budgets. Runs entirely in the JVM."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagshelf.llm.corpus import (
    SPACE_CLASS,
    checkpoint_and_clean_shuffle,
    document_key,
    null_to_empty,
    select_documents,
    word_count,
)
from tagshelf.llm.prefix_sums import with_prefix_sums
from tagshelf.operators.joins import join_lookup

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_END_PATTERN = f"(?<=[^{SPACE_CLASS}])(?=[{SPACE_CLASS}])"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of words to sample from each row.

    A budget of ``scale`` times the total word count is split across sources by ``weights``. Each source is capped at
    ``max_epochs`` times its size, and any excess is redistributed to the others by weight. A source's documents are
    put in a pseudorandom order that depends only on the documents and ``seed``, then read in that order, wrapping
    around if needed, until the rounded target is met exactly. At most one document per source is therefore truncated.

    ``weights`` is either a mapping from source name to weight, where missing sources default to 0, or a sequence
    assigned round-robin to the sources sorted by code point with null last. A null source is treated like any other,
    a null text has no words, duplicate rows are counted separately, and other columns are ignored.

    Returns ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` and ``source``.
    """
    plan = _build_mix_plan(docs, weights, scale, max_epochs, seed)
    return plan.select(
        "doc.doc_id", "size", "source_size", "target", "taken", "origin.source"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by ``plan_mix``, with the same columns as ``docs``.

    A document gets one row each time it is sampled, always with its original id. If a budget runs out partway through
    a document, its last row is truncated to fit. Documents without words are never sampled. Rows with the same id,
    text and source all take their remaining columns from one of those rows.
    """
    sample_counts = (
        _build_mix_plan(docs, weights, scale, max_epochs, seed)
        .filter("taken > 0")
        .groupBy("doc")
    )
    sample_counts = checkpoint_and_clean_shuffle(
        sample_counts.agg(
            F.expr("sum(taken div size) AS whole"),
            F.expr("int(sum(taken % size)) AS rest"),
        )
    )
    epoch = F.expr("explode(sequence(1, whole + int(rest > 0)))")
    sampled_docs = select_documents(docs, sample_counts, "source").withColumn(
        "epoch", epoch
    )
    truncated_text = F.array_join(
        F.slice(
            F.split("row.text", F.lit(_WORD_END_PATTERN), F.col("rest") + 1), 1, "rest"
        ),
        "",
    )
    text = F.when(F.expr("epoch <= whole"), F.col("row.text")).otherwise(truncated_text)
    return sampled_docs.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")


def _build_mix_plan(
    docs: DataFrame, weights: Weights, scale: float, max_epochs: float, seed: int
) -> DataFrame:
    if (
        not weights
        or min(
            scale,
            max_epochs,
            *(weights.values() if isinstance(weights, Mapping) else weights),
        )
        < 0
    ):
        raise ValueError("a mix needs weights, and none of its figures may be negative")
    source_key = F.struct("source").alias("origin")
    doc_sizes = checkpoint_and_clean_shuffle(
        docs.select(
            document_key("source"),
            source_key,
            word_count(null_to_empty()).alias("size"),
        )
    )
    sources = checkpoint_and_clean_shuffle(
        doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    budget = scale * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = _allocate_budget(
        _with_source_weights(sources, weights), budget, max_epochs
    )

    randomized_docs = join_lookup(doc_sizes, targets, ["origin"]).withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc")
    )
    budget = "bigint(round(target))"
    epoch_size = "greatest(source_size, 1)"
    last_epoch_words = (
        f"least(greatest({budget} % {epoch_size} - size_before, 0), size)"
    )
    sampled_words = F.expr(f"({budget} div {epoch_size}) * size + {last_epoch_words}")
    return with_prefix_sums(
        randomized_docs, ["origin"], ["draw", "doc"], "size"
    ).withColumn("taken", sampled_words)


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_structs = (
            F.struct(
                F.struct(F.lit(name).cast("string").alias("source")),
                F.lit(float(weight)),
            )
            for name, weight in weights.items()
        )
        weights_df = (
            sources.sparkSession.range(1)
            .select(F.inline(F.array(*weight_structs)))
            .toDF("origin", "weight")
        )
        return sources.join(weights_df, "origin", "left").fillna({"weight": 0.0})
    sources_to_rank = sources.withColumns(
        {"unnamed": F.isnull("origin.source"), "sources": F.lit(1)}
    )
    weight_index = (F.col("sources_before") % len(weights)).cast("int")
    weight = F.lit([float(weight) for weight in weights])[weight_index].alias("weight")
    return with_prefix_sums(
        sources_to_rank, [], ["unnamed", "origin"], "sources"
    ).select(*sources.columns, weight)


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the budget across sources with single-pass water-filling.

    Sources saturate in order of capacity per unit weight. Each source yields a candidate level by assuming that all
    earlier sources are saturated and the others split the remaining budget. The true number of words per unit weight
    is the maximum of these candidates.
    """
    sources = sources.withColumn("capacity", F.col("source_size") * float(max_epochs))
    active_sources = sources.filter("weight > 0").withColumn(
        "depth", F.expr("capacity / weight")
    )
    active_sources = with_prefix_sums(
        active_sources, [], ["depth", "origin"], "capacity", "weight"
    )
    remaining_weight = F.greatest(
        sources.agg(F.sum("weight")).scalar() - F.col("weight_before"), F.col("weight")
    )
    words_per_weight = (
        active_sources.agg(
            F.max((budget - F.col("capacity_before")) / remaining_weight)
        ).first()[0]
        or 0.0
    )
    target = F.least("capacity", F.col("weight") * words_per_weight).alias("target")
    return checkpoint_and_clean_shuffle(sources.select("origin", "source_size", target))
