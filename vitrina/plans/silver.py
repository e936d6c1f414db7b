"""Jobs over card dumps and stored silver rows: parsing, cleaning, reports, metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.cards import with_card_fields
from vitrina.functions.text import area_value, normalize_text, price_value
from vitrina.operators import gold as G
from vitrina.operators import metrics as M
from vitrina.operators import silver as S
from vitrina.operators.periods import SUMMARY, day_summaries, period_levels
from vitrina.operators.tracking import track_unit_types
from vitrina.plans.base import table, work_dir
from vitrina.sources.published import Change, publish, published
from vitrina.sources.silver import TYPOLOGY_SCHEMA, read_silver


def text_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card block's text cleaned: white space collapsed, encoding repaired."""
    dumps = table(spark, tables_dir, "card_dumps")
    return dumps.select("block_id", normalize_text("text").alias("text"))


def area_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card block's text read as a measure (first number, lone comma as decimal point)."""
    dumps = table(spark, tables_dir, "card_dumps")
    return dumps.select("block_id", area_value("text").alias("area"))


def price_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct related-project price text read as a money amount."""
    links = table(spark, tables_dir, "related_links")
    texts = links.select(F.col("other_price_text").alias("price_text")).distinct()
    return texts.select("price_text", price_value("price_text").alias("price"))


def parsed_card_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every card block parsed by the card grammar, rejects included."""
    dumps = table(spark, tables_dir, "card_dumps").select("block_id", "text")
    return with_card_fields(dumps, "text", drop_text=True)


def card_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card blocks that match the card grammar, with their typed fields."""
    parsed = parsed_card_dumps(spark, tables_dir).filter("parse_ok")
    return parsed.select(
        "block_id", "modelo", "area_m2", "precio_desde", "moneda", "unidades_disponibles",
        "piso_min", "piso_max", "dormitorios", "banos", "raw",
    )


def card_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card blocks that do not match the card grammar, with the first-number fallback."""
    parsed = parsed_card_dumps(spark, tables_dir).filter(~F.col("parse_ok"))
    return parsed.select("block_id", "raw", "modelo", "area_m2", "precio_desde", "parse_ok")


def _typologies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "typology_rows")


def _projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "project_rows")


def silver_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load silver typology files under the declared schema; per-URL row counts."""
    rows = read_silver(spark, [f"{tables_dir.rstrip('/')}/typology_rows.parquet"], TYPOLOGY_SCHEMA)
    return rows.groupBy("url").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("parse_ok").alias("n_parse_ok"))


def typology_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest silver row per typology key."""
    return S.typology_dedupe(_typologies(spark, tables_dir))


def silver_latest_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typology rows of each URL's newest capture."""
    rows = S.silver_latest_view(_projects(spark, tables_dir), _typologies(spark, tables_dir))
    return rows.select("url", "scraped_at", "card_pos", "modelo", "precio_desde", "area_m2", "parse_ok")


def silver_duplicate_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures stored more than once among silver project rows."""
    return S.duplicate_captures(_projects(spark, tables_dir))


def content_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One content hash per silver capture from its parsed typology fields."""
    return S.content_fingerprint(_projects(spark, tables_dir), _typologies(spark, tables_dir))


def silver_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split silver rows: passing rows stay in silver, inconsistent ones go to quarantine (returned)."""
    out = work_dir(spark, "silver_validate")
    checked = _typologies(spark, tables_dir).withColumn("reason", S.silver_check_reason())
    destination = F.when(F.col("reason").isNull(), F.lit("silver")).otherwise(F.lit("quarantine"))
    checked = checked.withColumn("destination", destination)
    checked.write.partitionBy("destination").parquet(out)
    stored = spark.read.schema(checked.schema).parquet(out)
    return stored.filter(F.col("destination") == "quarantine").select("url", "scraped_at", "card_pos", "reason")


def price_per_m2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price per square metre of every stored typology row."""
    rows = M.with_price_m2(_typologies(spark, tables_dir))
    return rows.select("url", "scraped_at", "card_pos", "precio_desde", "area_m2", "precio_m2")


def project_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project name: counts, units, price and price/m2 ranges over deduplicated rows."""
    return M.project_metrics(S.typology_dedupe(_typologies(spark, tables_dir)))


def global_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The project measures over all deduplicated rows, plus the number of projects."""
    return M.global_metrics(S.typology_dedupe(_typologies(spark, tables_dir)))


REPORT_COLUMNS = [
    "url", "proyecto", "modelo", "area_m2", "precio_desde", "moneda", "unidades_disponibles", "piso_min",
    "piso_max", "dormitorios", "banos", "raw", "parse_ok", "fuente", "card_pos", "precio_m2", "scraped_at",
]


def report_tables(spark: SparkSession, tables_dir: str, per_project: bool = False) -> DataFrame:
    """Write the consolidated table and both metrics tables; return the consolidated rows."""
    out = work_dir(spark, "report")
    deduped = S.typology_dedupe(_typologies(spark, tables_dir))
    M.report_rows(deduped).select(*REPORT_COLUMNS).write.parquet(f"{out}/consolidated")
    consolidated = spark.read.parquet(f"{out}/consolidated")
    M.project_metrics(consolidated.drop("precio_m2")).write.parquet(f"{out}/project_metrics")
    M.global_metrics(consolidated.drop("precio_m2")).write.parquet(f"{out}/global_metrics")
    if per_project:
        # Folders are named by a hash, as an empty name would read back as null.
        split = consolidated.filter(F.col("proyecto").isNotNull()).withColumn("project", F.sha1("proyecto"))
        split.hint("rebalance", "project").write.partitionBy("project").parquet(f"{out}/by_project")
    return consolidated


def district_price_m2_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district, day and currency: average price/m2 and its coverage."""
    return M.district_price_m2_daily(_typologies(spark, tables_dir))


def district_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of price/m2 per district and currency over deduplicated rows."""
    return M.district_price_quantiles(S.typology_dedupe(_typologies(spark, tables_dir)))


def project_inventory_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units available per project and day and the change since the previous day."""
    return M.project_inventory_daily(_typologies(spark, tables_dir))


def typology_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily price per unit type and its change from the previous captured day."""
    return M.typology_price_history(_typologies(spark, tables_dir))


def reject_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected share of silver rows per project and day."""
    return M.reject_rate_daily(_typologies(spark, tables_dir))


def distinct_projects_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows and approximate distinct projects and unit types."""
    return M.distinct_projects_approx(_typologies(spark, tables_dir))


def segment_supply_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market segment and day: unit types, units available and the price range."""
    return G.segment_supply_daily(_typologies(spark, tables_dir))


def listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit types added, gone or changed on each project page since its previous captured day."""
    return M.listing_changes(_typologies(spark, tables_dir))


def project_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One entry per building project, whichever URL shapes the portal lists it under."""
    return S.project_catalog(table(spark, tables_dir, "project_rows"))


def unit_type_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit type of a project followed from day to day, through changes of price and colliding names."""
    return track_unit_types(_typologies(spark, tables_dir))


def store_day_summaries(typologies: DataFrame, destination: str) -> None:
    """Summarise the days of ``typologies`` into the store in ``destination``; other days stay as they are.

    After a late capture, send all rows of its day.
    """
    publish(destination, [Change("price_days", day_summaries(typologies), ("as_of_date",), day="month")])


def period_price_sketches(spark: SparkSession, tables_dir: str, destination: str | None = None, days: int = 30) -> DataFrame:
    """Price levels and projects of the ``days`` up to each day with prices, from stored daily summaries alone."""
    path = destination or work_dir(spark, "price_days")
    store_day_summaries(_typologies(spark, tables_dir), path)
    summaries = published(spark, path, "price_days", SUMMARY)
    last = F.col("as_of_date")
    periods = summaries.filter(F.size("currencies") > 0).select(F.date_sub(last, days - 1).alias("first_day"), last.alias("last_day"))
    return period_levels(summaries, periods).drop("first_day").withColumnRenamed("last_day", "period_end")
