"""Reader for spreadsheet exports stored as CSV files in a directory."""

from pyspark.sql import DataFrame, SparkSession


def read_export_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the UTF-8 files ``<export_dir>/<worklist>/*.csv`` as ``sheet_exports`` rows, one per file.

    ``export_id`` is a hash of the file's worklist, name and content. Moving the directory therefore does not cause
    a reload, but saving new content under the same name does.
    """
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.csv")
        .load(str(export_dir))
    )
    return files.selectExpr(
        "xxhash64(substring_index(path, '/', -2), content) AS export_id",
        "split_part(path, '/', -2) AS worklist",
        "make_valid_utf8(string(content)) AS content",
    )
