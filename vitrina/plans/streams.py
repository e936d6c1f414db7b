"""Streaming jobs run over the tables as they stand: drain, then read the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.plans.base import table, work_dir
from vitrina.streaming import jobs as J

#: Files that a micro-batch takes in at once. Each has a fixed cost, so small files are taken together.
BATCH_BYTES = 4 << 30


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table as a stream: its own folder, or for a table in a single file the folder that holds it."""
    rows = table(spark, tables_dir, name)
    schema = rows.schema
    if any(not f.endswith(f"/{name}.parquet") for f in rows.inputFiles()):
        return J.read_stream(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", schema, max_bytes=BATCH_BYTES)
    return J.read_stream(spark, tables_dir, schema, max_bytes=BATCH_BYTES, file_glob=f"{name}.parquet")


def captures_stream_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures streamed into silver typology rows; the rows once the table has drained."""
    out = work_dir(spark, "captures_stream")
    J.wait(J.captures_to_silver_stream(_stream(spark, tables_dir, "captures"), out, f"{out}/_checkpoint", True))
    rows = spark.read.parquet(f"{out}/typologies")
    return rows.select("capture_id", "card_pos", "modelo", "precio_desde", "parse_ok", "url", "scraped_at")


def card_dumps_stream_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card dumps streamed through the card grammar; the parsed rows once drained."""
    out = work_dir(spark, "card_dumps_stream")
    J.wait(J.card_dumps_parse_stream(_stream(spark, tables_dir, "card_dumps"), f"{out}/rows", f"{out}/_checkpoint",
                                     True))
    return spark.read.parquet(f"{out}/rows")


def url_results_stream_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcomes streamed into the current row per (run_id, url); the result once drained."""
    out = work_dir(spark, "ledger_stream")
    J.wait(J.ledger_latest_stream(_stream(spark, tables_dir, "url_results"), out, f"{out}/_checkpoint", True))
    return J.current_from_updates(spark, out).select(
        "run_id", "url", "status", F.col("created_at").cast("timestamp").alias("created_at")
    )
