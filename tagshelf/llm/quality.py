"""Quality filtering with adaptive thresholds per language and source. Runs entirely in the JVM."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagshelf.llm.corpus import (
    SPACE_CLASS,
    WORD_PATTERN,
    checkpoint_and_clean_shuffle,
    document_key,
    join_by_document,
    key_by_document,
    null_to_empty,
)
from tagshelf.operators.joins import join_lookup

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 5
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualitySignal(NamedTuple):
    """A ratio used to detect low-quality texts as outliers.

    Attributes:
        ratio: SQL expression over the columns of ``compute_text_metrics``.
        least_spread: Lower bound on the interquartile range (IQR). Without it, a single symbol or duplicate line
            would be an outlier when nearly all texts have a ratio of 0.
        two_sided: Whether to flag low values as well as high ones.
    """

    name: str
    ratio: str
    least_spread: float
    two_sided: bool = False


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars / n_words", 0.5, two_sided=True),
    QualitySignal("symbols", "n_symbols / n_words", 0.03),
    QualitySignal("capitals", "n_capitals / word_chars", 0.05),
    QualitySignal("non_letters", "n_non_letters / word_chars", 0.05),
    QualitySignal("duplicate_lines", "n_dup_lines / n_lines", 0.1),
    QualitySignal("doubled_words", "n_doubled_words / n_words", 0.03),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the quality filter.

    Attributes:
        min_words: Minimum word count required to pass the base rules.
        max_repeat_percent: Maximum percentage of words in repeated word 5-grams allowed by the base rules.
        signals: The ratios that get adaptive thresholds.
        spreads: Distance of the thresholds beyond the quartiles, in IQRs. Unlike a percentile cutoff, this rejects
            nothing from a clean source.
        min_peers: Minimum group size. A language and source with fewer texts falls back to the language's thresholds,
            and a language with fewer falls back to the corpus-wide thresholds.
        accuracy: Inverse of the quantile sketches' relative rank error.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    signals: tuple[QualitySignal, ...] = QUALITY_SIGNALS
    spreads: float = 3
    min_peers: int = 50
    accuracy: int = 10_000

    def __post_init__(self) -> None:
        if self.min_words < 1 or not self.signals:
            raise ValueError("the rules need at least one word and one signal")


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``METRIC_COLUMNS``, ``base_failed``, ``kept`` and the flagged signals (``outliers``) per row.

    A text is kept if it passes the base rules and all of its signals are within the thresholds for its language and
    source. Thresholds come from quantile sketches over the texts that pass the base rules. These are deduplicated
    first, so repeated low-quality texts cannot skew the distribution. Ratios have higher variance in short texts, so
    a text with a quarter of its group's median length gets twice the margin.

    A null text has no words and fails. A null language or source is treated like any other value, duplicate rows get
    the same result, and other columns are ignored.
    """
    return _apply_quality_rules(docs, rules).select(
        "doc.doc_id", *METRIC_COLUMNS, "base_failed", "kept", "outliers"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all their columns."""
    rejected_keys = checkpoint_and_clean_shuffle(
        _apply_quality_rules(docs, rules).filter("NOT kept").select("doc").distinct()
    )
    return join_by_document(
        key_by_document(docs, "lang", "source"), rejected_keys, "left_anti"
    ).select("row.*")


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute counts over each full text, along with its ``doc`` key and ``peers`` group key (language and source).

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts lines that contain a word and duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in the text.
    ``n_doubled_words`` counts words equal to the previous word, since a text can double every word without repeating
    any 5-gram.
    """
    texts = docs.select(
        document_key("lang", "source"),
        F.struct("lang", "source").alias("peers"),
        null_to_empty().alias("text"),
    )
    ngram_words_sql = ", ".join(
        ["word", *(f"words[i + {offset}]" for offset in range(1, REPEAT_NGRAM_SIZE))]
    )
    first_words_sql = (
        f"slice(words, 1, greatest(size(words) - {REPEAT_NGRAM_SIZE - 1}, 0))"
    )
    ngrams_sql = f"transform({first_words_sql}, (word, i) -> named_struct('content', concat_ws(' ', {ngram_words_sql}), 'start', i))"
    is_duplicate_sql = "(one, i) -> one.content IN (get(sorted, i - 1).content, get(sorted, i + 1).content)"
    intermediate_exprs = {
        "words": f"regexp_extract_all(text, r'{WORD_PATTERN}', 0)",
        "lines": rf"filter(split(text, '\n'), line -> line RLIKE r'{WORD_PATTERN}')",
        "hashes": f"transform({first_words_sql}, (word, i) -> xxhash64({ngram_words_sql}))",
        # Most texts have no duplicate hashes, so only build and compare the n-gram strings for those that do.
        "sorted": f"if(size(array_distinct(hashes)) < size(hashes), sort_array({ngrams_sql}), array())",
        "starts": f"sort_array(filter(sorted, {is_duplicate_sql}).start)",
    }
    for name, expr in intermediate_exprs.items():
        texts = texts.withColumn(name, F.expr(expr))
    newly_covered_sql = f"transform(starts, (start, i) -> least(start - get(starts, i - 1), {REPEAT_NGRAM_SIZE}))"
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "char_length(array_join(words, ''))",
        "n_symbols": f"regexp_count(text, '{SYMBOL_PATTERN}')",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_non_letters": rf"regexp_count(text, r'[^\p{{L}}\p{{M}}{SPACE_CLASS}]')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_doubled_words": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
        "n_repeat_words": f"aggregate({newly_covered_sql}, 0, (total, covered) -> total + covered)",
    }
    return texts.selectExpr(
        "doc",
        "peers",
        *(f"bigint({expr}) AS {name}" for name, expr in metric_exprs.items()),
    )


def compute_group_quartiles(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the reference ``quartiles`` of the signals and of ``n_words`` for each ``peers`` group.

    Each task sketches its own rows and only the sketches are shuffled and merged, so large sources do not cause skew.
    """
    ratios = {signal.name: signal.ratio for signal in rules.signals} | {
        "n_words": "n_words"
    }
    sketches = (
        F.percentile_approx(F.expr(ratio), [0.25, 0.5, 0.75], rules.accuracy).alias(
            name
        )
        for name, ratio in ratios.items()
    )
    rollup_df = metrics_df.select("*", "peers.*").rollup("lang", "source")
    rollup_df = rollup_df.agg(F.grouping_id(), F.count("*"), F.struct(*sketches))
    rollup_df = checkpoint_and_clean_shuffle(
        rollup_df.toDF("lang", "source", "level", "texts", "quartiles")
    )

    reliable_quartiles_sql = f"if(texts >= {rules.min_peers}, quartiles, NULL)"
    source_stats = rollup_df.filter("level = 0").selectExpr(
        "struct(lang, source) AS peers",
        "struct(lang) AS language",
        f"{reliable_quartiles_sql} AS of_source",
    )
    language_stats = rollup_df.filter("level = 1").selectExpr(
        "struct(lang) AS language", f"{reliable_quartiles_sql} AS of_language"
    )
    quartiles = F.coalesce(
        "of_source",
        "of_language",
        rollup_df.filter("level = 3").select("quartiles").scalar(),
    )
    return checkpoint_and_clean_shuffle(
        join_lookup(source_stats, language_stats, ["language"]).select(
            "peers", quartiles.alias("quartiles")
        )
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    fails_base_rules = F.expr(
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    metrics_df = checkpoint_and_clean_shuffle(
        compute_text_metrics(docs).withColumn("base_failed", fails_base_rules)
    )
    distinct_texts = (
        metrics_df.filter("NOT base_failed")
        .withColumn("doc", F.col("doc.content"))
        .distinct()
    )
    joined_df = join_lookup(
        metrics_df, compute_group_quartiles(distinct_texts, rules), ["peers"], "left"
    )
    outlier_names = (
        F.when(_is_outlier(signal, rules.spreads), signal.name)
        for signal in rules.signals
    )
    flagged_df = joined_df.withColumn(
        "outliers",
        F.when(F.col("base_failed"), "").otherwise(F.concat_ws(",", *outlier_names)),
    )
    return flagged_df.withColumn("kept", F.expr("NOT base_failed AND outliers = ''"))


def _is_outlier(signal: QualitySignal, iqr_multiplier: float) -> Column:
    value = F.expr(signal.ratio)
    quartiles = F.col("quartiles")[signal.name]
    length_factor = F.expr("sqrt(greatest(quartiles.n_words[1] / n_words, 1))")
    margin = (
        iqr_multiplier
        * length_factor
        * F.greatest(quartiles[2] - quartiles[0], F.lit(signal.least_spread))
    )
    too_high = value > quartiles[2] + margin
    return too_high | (value < quartiles[0] - margin) if signal.two_sided else too_high
