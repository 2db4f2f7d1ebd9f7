"""Intermediate tables, stored in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagshelf.sources.files import locate
from tagshelf.sources.sizes import DataSize, total_bytes, with_cached_size

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{_get_process_temp_dir().name}"


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a local temporary directory that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="tagshelf-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path in scratch space."""
    return f"{_scratch_scope.get() or get_checkpoint_dir(spark)}/tagshelf-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space and read it back, so that it is computed only once.

    This truncates the lineage, and the result survives executor loss. Size metrics are collected during the write,
    so calling ``measure_size`` on the result does not trigger a scan.
    """
    path = new_scratch_path(df.sparkSession)
    observation = Observation()
    df.observe(
        observation, F.count("*").alias("rows"), total_bytes(df).alias("bytes")
    ).write.parquet(path)
    return with_cached_size(
        df.sparkSession.read.schema(df.schema).parquet(path),
        DataSize(**observation.get),
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the scratch tables created in this context to a new directory, and delete it on exit.

    DataFrames that read those tables must not be used afterwards.
    """
    scratch_dir = new_scratch_path(spark)
    fs, hadoop_path = locate(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    token = _scratch_scope.set(scratch_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        fs.delete(hadoop_path, True)
