"""Reading the input tables and choosing default job parameters.

The jobs in this package take ``(spark, tables_dir)``: ``tables_dir`` holds one
Parquet table per name (``<tables_dir>/<name>.parquet``). Where a job needs a
parameter (a URL list, a run, a cut time) and none is given, a default is read
from the tables with a one-row aggregate.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.session import checkpoint_root


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The input table ``name`` of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/vitrina/{job}/{uuid.uuid4().hex}"


def default_list(spark: SparkSession, tables_dir: str) -> str:
    """The first URL list by name."""
    return table(spark, tables_dir, "url_lines").agg(F.min("list_name")).first()[0]


def default_run(spark: SparkSession, tables_dir: str) -> str:
    """The most recently started run (ties: greatest run_id)."""
    row = table(spark, tables_dir, "runs").agg(F.max_by("run_id", F.struct("started_at", "run_id"))).first()
    return row[0]


def latest_capture_time(spark: SparkSession, tables_dir: str) -> dt.datetime:
    """Time of the newest capture, the default cut of a batch run."""
    return table(spark, tables_dir, "captures").agg(F.max("scraped_at")).first()[0]
