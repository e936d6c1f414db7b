"""Taking new captures into kept tables: silver rows, outcomes and the daily snapshots.

All tables of a destination are published together, so a run that stops midway counts for
nothing and is simply repeated. A capture is taken in once, whichever run brings it and however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.text import url_district, url_slug, utc_date
from vitrina.operators import gold as G
from vitrina.operators import ledger as L
from vitrina.operators import silver as S
from vitrina.operators.pages import with_parse_stats
from vitrina.plans.base import table, work_dir
from vitrina.sources.published import Change, publish, published

TAKEN = "capture_id bigint, capture_date date"


def new_captures(captures: DataFrame, destination: str) -> DataFrame:
    """The ``captures`` that no earlier run has taken into ``destination``.

    Only ids are compared; pages are joined with them only if some are known already.
    """
    spark = captures.sparkSession
    taken = published(spark, destination, "captures_taken", TAKEN)
    known = captures.select("capture_id").join(taken.select("capture_id"), "capture_id", "left_semi")
    path = f"{work_dir(spark, 'known_captures')}/ids"
    known.write.parquet(path)
    known = spark.read.schema("capture_id bigint").parquet(path)
    return captures if known.isEmpty() else captures.join(known, "capture_id", "left_anti")


def silver_changes(captures: DataFrame) -> tuple[DataFrame, list[Change]]:
    """The extracted pages of ``captures``, and what they add to the silver tables.

    Pages are parsed once, into a table that all results are made from.
    """
    path = f"{work_dir(captures.sparkSession, 'extracted')}/pages"
    extracted = S.extract_pages(S.fetched_pages(captures))
    extracted.write.parquet(path)
    staged = captures.sparkSession.read.schema(extracted.schema).parquet(path)
    taken = captures.select("capture_id", utc_date("scraped_at").alias("capture_date"))
    tables = {"silver_projects": S.with_capture_date(S.silver_projects(staged)), "silver_typologies": S.with_capture_date(S.silver_typologies(staged)), "captures_taken": taken}
    return staged, [Change(name, rows, day="capture_date") for name, rows in tables.items()]


def refresh(captures: DataFrame, destination: str) -> None:
    """Take ``captures`` into the tables of ``destination`` and renew the snapshots of their days.

    Silver rows, and one outcome per run and URL, are added to those of earlier runs. The snapshots keep the
    newest row per project or unit type and day, so the order in which captures arrive doesn't matter.
    """
    new = new_captures(captures, destination)
    staged, changes = silver_changes(new)
    silver = {c.table: c.rows for c in changes}
    newest = (F.col("scraped_at"), F.col("capture_id"))
    projects = G.with_as_of_date(silver["silver_projects"]).drop("capture_date").withColumns({
        "project_day_id": G.project_day_id("url", "as_of_date"), "distrito": url_district("url"), "slug": url_slug("url"),
    })
    typologies = G.with_as_of_date(silver["silver_typologies"]).drop("capture_date").withColumns({
        "project_day_id": G.project_day_id("url", "as_of_date"),
        "typology_day_id": G.typology_day_id("url", "modelo", "as_of_date"),
        "distrito": url_district("url"),
    })
    stats = with_parse_stats(staged.select("capture_id", "card_texts")).drop("card_texts")
    outcomes = L.url_results_from_captures(new, stats).withColumn("capture_date", utc_date("created_at"))
    publish(destination, [
        *changes,
        Change("url_results", outcomes, day="capture_date"),
        Change("projects_snapshot", projects, ("project_day_id",), newest),
        Change("typologies_snapshot", typologies, ("typology_day_id",), (*newest, -F.col("card_pos"))),
    ])


SNAPSHOT = (
    "typology_day_id string, project_day_id string, url string, modelo string, as_of_date date, scraped_at timestamp, card_pos int, distrito string, "
    "proyecto string, area_m2 double, precio_desde double, moneda string, unidades_disponibles bigint, dormitorios bigint, parse_ok boolean"
)


def daily_refresh(spark: SparkSession, tables_dir: str, destination: str | None = None) -> DataFrame:
    """Take all captures that are new into ``destination`` (a new folder if none is given); the published unit-type snapshot."""
    path = destination or work_dir(spark, "daily_refresh")
    refresh(table(spark, tables_dir, "captures"), path)
    return published(spark, path, "typologies_snapshot", SNAPSHOT)


def captures_to_silver(spark: SparkSession, tables_dir: str, silver_dir: str | None = None) -> DataFrame:
    """Add the silver rows of every fetched capture to ``silver_dir`` and sum up what it holds per capture date.

    ``silver_dir`` is a new folder if none is given. Captures that it has already are left out.
    """
    path = silver_dir or work_dir(spark, "captures_to_silver")
    changes = silver_changes(new_captures(table(spark, tables_dir, "captures"), path))[1]
    publish(path, changes)
    projects, typologies = (published(spark, path, c.table, c.rows.schema) for c in changes[:2])
    p = projects.groupBy("capture_date").agg(F.count("*").alias("n_captures"), F.count_if(F.col("n_tipologias") == 0).alias("n_no_cards"))
    t = typologies.groupBy("capture_date").agg(F.count("*").alias("n_typologies"), F.count_if("parse_ok").alias("n_parse_ok"))
    return p.join(t, "capture_date", "left").na.fill(0).select("capture_date", "n_captures", "n_typologies", "n_parse_ok", "n_no_cards")
