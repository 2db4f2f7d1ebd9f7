"""Queries that run the corpus operators with production settings on the full tables in a folder.

The folder contains ``documents.parquet`` (doc_id, text, lang, source) and ``pages.parquet`` (page_id, url, html).
Vocabularies are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagshelf.llm.corpus import null_to_empty, read_table
from tagshelf.llm.exact_dedup import find_exact_duplicates, without_white_space
from tagshelf.llm.jaccard_join import SimilarityConfig, jaccard_join
from tagshelf.llm.language_id import (
    fit_language_models,
    identify_languages,
    is_held_out,
)
from tagshelf.llm.line_dedup import remove_repeated_chunks
from tagshelf.llm.mixing import plan_mix
from tagshelf.llm.packing import pack_documents
from tagshelf.llm.quality import evaluate_quality
from tagshelf.llm.token_counts import count_section_tokens
from tagshelf.llm.web_archive import archive_pages, index_archive
from tagshelf.sources.scratch import new_scratch_path

# Source weights cycle through 3, 1 and 2. The total budget is 1.5x the corpus size, capped at two epochs per source.
TRAINING_MIX = {"weights": (3, 1, 2), "scale": 1.5, "max_epochs": 2}

COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
TRAINING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen chunks of lines from each document, and return the text with removal counts."""
    deduplicated_df = remove_repeated_chunks(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated_df.select("doc_id", "text", "removed_chunks", "removed_lines")


def tokens_per_line(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the token count for each line of each document."""
    documents_df = read_table(spark, folder, "documents")
    return count_section_tokens(
        documents_df, resolve_vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    )


def archived_pages(
    spark: SparkSession, folder: str, archive: str | None = None
) -> DataFrame:
    """Write all pages to the ``archive`` folder (a scratch path by default) and return an index of its contents."""
    archive = archive or new_scratch_path(spark)
    archive_pages(
        read_table(spark, folder, "pages"), archive, captured=datetime.now(timezone.utc)
    )
    return index_archive(spark, archive)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and links, at 0.9 Jaccard similarity on three-word shingles."""
    return jaccard_join(
        read_table(spark, folder, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.9),
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace, with their shared SHA-256."""
    digest = F.sha2(without_white_space(null_to_empty()), 256)
    return find_exact_duplicates(
        read_table(spark, folder, "documents"), carry={"text_sha256": digest}
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that ``TRAINING_MIX`` samples from each document."""
    return plan_mix(read_table(spark, folder, "documents"), **TRAINING_MIX)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules for its language and source."""
    return evaluate_quality(read_table(spark, folder, "documents"))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences, and return each piece's position and token ID checksum."""
    vocabulary_path = resolve_vocabulary_path(TRAINING_VOCABULARY, tokenizer_dir)
    pieces_df = pack_documents(
        read_table(spark, folder, "documents"), vocabulary_path, END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using models trained without the 20% ``held_out`` split.

    Documents with a null ID are excluded from both the training and held-out splits.
    """
    documents_df = read_table(spark, folder, "documents")
    predictions_df = identify_languages(
        documents_df, fit_language_models(documents_df.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out().eqNullSafe(True).alias("held_out"),
        *predictions_df.columns[1:]
    )
