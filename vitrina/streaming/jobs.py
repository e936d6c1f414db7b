"""Structured Streaming versions of extraction, card parsing and the ledger.

Each stream reads the table's files as they arrive, processes every row on its
own (or keeps per-key state), and records progress in a checkpoint so a
restart neither loses nor repeats input. The functions start the stream and
return the query handle; with ``available_now`` a stream drains what is there
now and stops (``wait``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrina.functions.cards import with_card_fields
from vitrina.operators import silver as S


def read_stream(
    spark: SparkSession, path: str, schema, max_files: int | None = None, file_glob: str | None = None, max_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in folder ``path`` (optionally only those matching ``file_glob``).

    A micro-batch takes ``max_files`` files or about ``max_bytes`` bytes at most; give one of them or neither.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(path)


def captures_to_silver_stream(
    captures: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Extract each micro-batch of captures into silver typology rows.

    Captures that fail a check are listed in a quarantine table with their reason. Every
    fetched page is extracted, as in the batch job, and on its own, so arrival order cannot change a row. A
    batch's writes are keyed by its id, and a replayed batch overwrites its own
    folder, so a restart neither loses nor duplicates rows.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _, bad = S.captures_validate(batch)
        bad.select("capture_id", "url", "http_status", "reason").write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/batch={batch_id}"
        )
        rows = S.silver_typologies(S.extract_pages(S.fetched_pages(batch)))
        rows.write.mode("overwrite").parquet(f"{out_dir}/typologies/batch={batch_id}")

    writer = captures.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def card_dumps_parse_stream(
    dumps: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Parse card dumps as they arrive into typed rows (parsed and rejects alike).

    Stateless and exactly-once: the file sink commits each batch in its log.
    """
    parsed = with_card_fields(dumps.select("block_id", "text"), "text", drop_text=True)
    out = parsed.select("block_id", "modelo", "area_m2", "precio_desde", "unidades_disponibles", "parse_ok")
    writer = out.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def ledger_latest_stream(
    results: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep the current outcome per (run_id, url) as results stream in, late ones included.

    No watermark: a result late by any amount still competes by created_at.
    State holds one row per key; each micro-batch emits the keys that changed
    (update mode), appended to an update log keyed by batch id.
    """
    latest = results.groupBy("run_id", "url").agg(
        F.max_by(F.struct("status", "created_at"), F.col("created_at")).alias("_v")
    ).select("run_id", "url", F.col("_v.status").alias("status"), F.col("_v.created_at").alias("created_at"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(
            f"{out_dir}/updates/batch={batch_id}"
        )

    writer = latest.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def current_from_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current row per key from the update log: the last emitted update wins."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    return updates.groupBy("run_id", "url").agg(
        F.max_by(F.struct("status", "created_at"), F.struct("batch", "created_at")).alias("_v")
    ).select("run_id", "url", "_v.status", "_v.created_at")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def wait(query: StreamingQuery) -> None:
    """Block until a stream started with ``available_now`` has drained its input."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
