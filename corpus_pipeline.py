"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input directory. Every stage except the last
preserves the document schema. See the operator docstrings for how nulls, ties and duplicate rows are handled. Empty
input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagshelf.llm.exact_dedup import drop_exact_duplicates
from tagshelf.llm.jaccard_join import drop_near_duplicates
from tagshelf.llm.mixing import mix_sources
from tagshelf.llm.packing import assemble_sequences, pack_documents
from tagshelf.llm.quality import drop_low_quality
from tagshelf.llm.queries import (
    END_OF_DOCUMENT_ID,
    TRAINING_MIX,
    TRAINING_VOCABULARY,
    resolve_vocabulary_path,
)
from tagshelf.llm.stages import run_stages
from tagshelf.session import build_session
from tagshelf.sources.scratch import scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by 80% overlap of five-word shingles."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. A document may be truncated to fit the budget."""
    mixed_df = mix_sources(docs, **TRAINING_MIX)
    return (
        mixed_df.withColumn("n_chars", F.char_length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed_df
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token IDs a position in a 4,096-token sequence."""
    chunks_df = pack_documents(
        docs, resolve_vocabulary_path(TRAINING_VOCABULARY), END_OF_DOCUMENT_ID
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output in the shared directory.

    If ``work_dir`` is set, outputs are checkpointed there instead, so a failed run can resume from them.
    """
    return run_stages(spark, STAGES, sf_dir, work_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into padded training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    parser.add_argument(
        "--work-dir",
        help="keep each stage's result here, and resume from those that are there",
    )
    parser.add_argument("--pad-id", type=int, default=0)
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        assemble_sequences(
            run(spark, args.data, args.work_dir), args.pad_id
        ).write.parquet(args.output)


if __name__ == "__main__":
    main()
