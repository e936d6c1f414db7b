"""Loose files as tables: archived page files and manifests of written files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(path)
    )


def loose_pages(spark: SparkSession, path: str, pattern: str = "*.html") -> DataFrame:
    """Archived page files under ``path`` as a page table, one row per file.

    Columns: path, storage_key (the file name before ``__`` or the extension),
    scraped_at (file time), html (the bytes read as UTF-8), html_bytes,
    html_sha256. Each file is one row, so pages are read in parallel.
    """
    files = _files(spark, path, pattern)
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return files.select(
        "path",
        F.regexp_extract(name, r"^(.*?)(?:__[^/]*)?\.[^.]*$", 1).alias("storage_key"),
        F.col("modificationTime").alias("scraped_at"),
        F.col("content").cast("string").alias("html"),
        F.col("length").alias("html_bytes"),
        F.sha2("content", 256).alias("html_sha256"),
    )


def file_manifest(spark: SparkSession, path: str, pattern: str = "*.parquet") -> DataFrame:
    """Per Parquet file under ``path``: bytes, SHA-256 of its content and its row count."""
    files = _files(spark, path, pattern).select(
        F.col("path"), F.col("length").alias("bytes"), F.sha2("content", 256).alias("sha256")
    )
    rows = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).parquet(path)
        .select(F.col("_metadata.file_path").alias("file_path"))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # binaryFile and the Parquet metadata spell file URIs differently; compare on the bare path.
    bare = F.regexp_replace(F.col("path"), "^file:(//)?", "")
    bare_rows = F.regexp_replace(F.col("file_path"), "^file:(//)?", "")
    joined = files.withColumn("_p", bare).join(rows.withColumn("_p", bare_rows), "_p", "left")
    return joined.select("path", "bytes", "sha256", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
