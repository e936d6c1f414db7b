"""Published tables: readers see one whole version of all of them until the next one is complete.

A store's folder holds day folders of its tables under ``data`` and, under ``versions``, which day
folders make up each version. Publishing writes new folders for the days that it was
sent and then adds one small file that names the new version of all tables; other days are
neither read nor written, and no folder in use is ever overwritten. A run that fails
before that file leaves nothing behind that a reader or a later run would see.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vitrina.operators.common import latest_per_key
from vitrina.sources.sinks import write_by_day

VERSION = "version int, table string, day string, folder string"


@dataclass(frozen=True)
class Change:
    """Rows for one table of a store.

    Without ``keys`` the rows are added to the table. With ``keys`` there is one row per key
    afterwards: the one with the greatest ``order``, or the sent one if no order is given (then
    send one row per key). Rows of one key share their ``day``, and a table always has the same columns.
    """

    table: str
    rows: DataFrame
    keys: tuple[str, ...] = ()
    order: tuple[Column, ...] = ()
    day: str = "as_of_date"


def _current(spark: SparkSession, path: str) -> tuple[int, dict[tuple[str, str], list[str]]]:
    """The newest version's number and the folders of each table's days: a few rows per calendar day."""
    try:
        versions = spark.read.schema(VERSION).parquet(f"{path}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    newest = versions.agg(F.max("version")).first()[0]
    folders: dict[tuple[str, str], list[str]] = {}
    for row in versions.filter(F.col("version") == newest).orderBy("folder").collect():
        folders.setdefault((row["table"], row["day"]), []).append(row["folder"])
    return newest, folders


def published(spark: SparkSession, path: str, table: str, schema: StructType | str) -> DataFrame:
    """The current version of a table of the store in ``path``; without rows if nothing was published yet."""
    folders = [f for (name, _), each in _current(spark, path)[1].items() if name == table for f in each]
    return _stored(spark, folders, schema) if folders else spark.createDataFrame([], schema)


def _stored(spark: SparkSession, folders: list[str], schema: StructType | str) -> DataFrame:
    """The rows of day folders, without the label that their names add."""
    return spark.read.schema(schema).parquet(*folders).drop("published_day")


def publish(path: str, changes: list[Change]) -> None:
    """Bring ``changes`` into the store's tables, all in one new version.

    Publishing rows with keys again changes nothing. One job at a time may publish to a store.
    """
    spark = changes[0].rows.sparkSession
    version, folders = _current(spark, path)
    run = f"{path}/data/{uuid.uuid4().hex}"
    changed = False
    for change in changes:
        label = F.coalesce(F.col(change.day).cast("string"), F.lit("none"))
        rows, schema, new = change.rows, change.rows.schema, f"{run}/{change.table}"
        rows.withColumn("published_day", label).write.parquet(f"{new}/sent") if change.keys else write_by_day(rows.withColumn("published_day", label), new, "published_day")
        sent = spark.read.schema(StructType([*schema.fields, StructField("published_day", StringType())])).parquet(f"{new}/sent" if change.keys else new)
        days = [r[0] for r in sent.select("published_day").distinct().collect()]
        if not days:
            continue
        changed = True
        if not change.keys:
            for d in days:
                folders.setdefault((change.table, d), []).append(f"{new}/published_day={d}")
            continue
        merged = sent.drop("published_day")
        if held := [f for d in days for f in folders.get((change.table, d), [])]:
            before = _stored(spark, held, schema)
            merged = merged.unionByName(before if change.order else before.join(merged.select(*change.keys), [*change.keys], "left_anti"))
        if change.order:
            merged = latest_per_key(merged, [*change.keys], [*change.order])
        write_by_day(merged.withColumn("published_day", label), f"{new}/days", "published_day")
        folders |= {(change.table, d): [f"{new}/days/published_day={d}"] for d in days}
    if changed:
        rows = [(version + 1, name, d, f) for (name, d), each in folders.items() for f in each]
        spark.createDataFrame(rows, VERSION).coalesce(1).write.mode("append").parquet(f"{path}/versions")
