"""Run pipeline stages over a corpus, resuming a failed run after its last completed stage."""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagshelf.llm.corpus import read_table, releasing_shuffles
from tagshelf.sources.files import create_text_file, exists, read_text
from tagshelf.sources.scratch import new_scratch_path, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageManifest(NamedTuple):
    """The input path, output path and output row count of a completed stage."""

    origin: str
    result: str
    rows: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    folder: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Run named stages on a folder's documents. Each stage's output is written as Parquet and read by the next.

    Outputs go to ``work_dir``, which defaults to a scratch path. Once an output is fully written, the stage's
    intermediate tables are deleted and its ``StageManifest`` is saved as ``<number>_<name>.json``. Stages that already
    have a manifest are skipped, so use a new ``work_dir`` when the documents or settings change. Reusing a
    ``work_dir`` from a different input folder raises ``ValueError``.
    """
    work_dir = str(work_dir or new_scratch_path(spark)).rstrip("/")
    docs_df = read_table(spark, folder, "documents")
    input_path = str(folder).rstrip("/")
    for stage_number, (name, stage) in enumerate(stages, 1):
        path_prefix = f"{work_dir}/{stage_number}_{name}"
        if not exists(spark, f"{path_prefix}.json"):
            output_path = f"{path_prefix}-{uuid.uuid4().hex}"
            with scratch_scope(spark):
                row_count = _write(stage(spark, docs_df, folder), output_path)
            create_text_file(
                spark,
                f"{path_prefix}.json",
                json.dumps(StageManifest(input_path, output_path, row_count)._asdict()),
            )
        manifest = StageManifest(**json.loads(read_text(spark, f"{path_prefix}.json")))
        if manifest.origin != input_path:
            raise ValueError(
                f"{path_prefix} was made from {manifest.origin}, not from {input_path}; take a new work folder"
            )
        docs_df = spark.read.parquet(manifest.result)
        input_path = manifest.result
    return docs_df


def _write(df: DataFrame, path: str) -> int:
    observation = Observation()
    with releasing_shuffles(df.sparkSession):
        df.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    return observation.get["rows"]
