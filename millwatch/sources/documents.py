"""Reader for directories of JSON training files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode, xxhash64

from millwatch.runtime import create_small_dataframe
from millwatch.sources.folders import Folder


def read_documents(
    spark: SparkSession, folder: str, by_line: bool = False
) -> DataFrame:
    """Return ``file_id``, ``file_path`` and ``content`` for every file under ``folder``, which may be a glob.

    Produces one row per file, or one row per line with ``by_line``, which lets files of any size be
    split across tasks. ``file_id`` is a hash of the path. Spark cannot read hidden files or directories
    (names starting with a dot or an underscore), so each of those becomes one row with null content.
    """
    text_df = spark.read.text(
        str(folder), wholetext=not by_line, recursiveFileLookup=True
    )
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    skipped = [
        (name, None if is_hidden else "")
        for name, is_hidden in Folder(spark, folder).skipped_by_readers()
    ]
    df = text_df.select(path, "value").union(
        create_small_dataframe(spark, skipped, "file_path string, content string")
    )
    return df.toDF("file_path", "content").select(
        xxhash64("file_path").alias("file_id"), "*"
    )
