"""Shared helpers for corpus operators: word tokenization, document keys and checkpointing."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagshelf.operators.joins import join_lookup
from tagshelf.sources.scratch import materialize

# ASCII whitespace, as literal characters and as a regex character class body. A word is a run of other characters.
WHITE_SPACE = " \t\n\v\f\r"
SPACE_CLASS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{SPACE_CLASS}]+"

# Fixed per-row overhead, so that rows with empty text still count toward size estimates.
ROW_OVERHEAD_BYTES = 64

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def null_to_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def decodable(column: str = "text") -> Column:
    """Apply ``null_to_empty`` and replace malformed UTF-8, so that Python can decode the text."""
    return F.make_valid_utf8(null_to_empty(column))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def estimate_corpus_bytes(docs: DataFrame) -> int:
    """Estimate the total size of the documents in bytes, for splitting work into fixed-size partitions."""
    return (
        docs.agg(
            F.sum(F.octet_length(null_to_empty()).cast("long") + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )


def document_key(*columns: str) -> Column:
    """Build the ``doc`` key: a struct of the document ID and a hash of the text and any extra ``columns``.

    Unlike the ID alone, it works as a join key and limits skew when IDs are null or duplicated. Keys sort by ID,
    nulls last.
    """
    content_hash = F.xxhash64(
        *(expr for name in ("text", *columns) for expr in (F.col(name), F.isnull(name)))
    )
    return F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", content_hash.alias("content")
    ).alias("doc")


def key_by_document(docs: DataFrame, *columns: str) -> DataFrame:
    """Return each document's key, with its original columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(*columns), F.struct("*").alias("row"))


def join_by_document(
    texts: DataFrame, metadata: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``texts`` to ``metadata``, which must have at most one row per ``doc``.

    The metadata grows with the corpus, so it is never broadcast. Within a partition it is much smaller than the
    texts, so a shuffle hash join uses it as the build side and streams the texts without sorting them.
    """
    return texts.join(metadata.hint("shuffle_hash"), "doc", how)


def select_documents(docs: DataFrame, selected: DataFrame, *columns: str) -> DataFrame:
    """Join ``selected``, which must be unique on ``doc``, to one source ``row`` per document.

    Rows with the same key are deduplicated by keeping the one whose non-text columns sort first as a string.
    """
    tiebreaker = F.struct(
        *(f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text")
    ).cast("string")
    keyed_docs = docs.select(
        document_key(*columns), F.struct("*").alias("row"), tiebreaker.alias("others")
    )
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("others"))
    return (
        keyed_docs.withColumn("place", row_number)
        .filter("place = 1")
        .select("doc", "row")
        .join(selected, "doc")
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each write, since they can be as large as the corpus."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with ``materialize`` and delete the resulting shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)


def join_group_aggregates(
    df: DataFrame,
    key: str,
    *aggregates: Column,
    having: str = "true",
    how: str = "inner",
) -> DataFrame:
    """Join a materialized ``df`` to its aggregates by ``key``. Unlike a window, this spreads a hot key across tasks."""
    return join_lookup(
        df,
        checkpoint_and_clean_shuffle(df.groupBy(key).agg(*aggregates).filter(having)),
        [key],
        how,
    )
