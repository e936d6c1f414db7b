"""Price and inventory metrics over silver typology rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrina.functions.text import url_district, utc_date, utc_wall_clock
from vitrina.operators.common import quantiles
from vitrina.operators.silver import TYPOLOGY_KEY


def price_m2(price: Column | str = "precio_desde", area: Column | str = "area_m2") -> Column:
    """Price per square metre; null when either is null or the area is 0."""
    p = F.col(price) if isinstance(price, str) else price
    a = F.col(area) if isinstance(area, str) else area
    return F.when(a != 0, p / a)


def with_price_m2(df: DataFrame) -> DataFrame:
    """Add ``precio_m2``, the price per square metre."""
    return df.withColumn("precio_m2", price_m2())


def _measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("parse_ok")).alias("n_parse_ok"),
        F.count_if(~F.col("parse_ok")).alias("n_parse_fail"),
        F.coalesce(F.sum("unidades_disponibles"), F.lit(0)).cast("bigint").alias("sum_unidades_disponibles"),
        F.min("precio_desde").alias("min_precio"),
        F.avg("precio_desde").alias("avg_precio"),
        F.max("precio_desde").alias("max_precio"),
        F.min("precio_m2").alias("min_precio_m2"),
        F.avg("precio_m2").alias("avg_precio_m2"),
        F.max("precio_m2").alias("max_precio_m2"),
    ]


def project_metrics(rows: DataFrame, valid_only: bool = False) -> DataFrame:
    """Per project name (null its own group): counts, units, price and price/m² ranges.

    Rejected rows count by default (their price is usually the unit count);
    ``valid_only`` measures parsed rows only.
    """
    rows = rows.filter(F.col("parse_ok")) if valid_only else rows
    return with_price_m2(rows).groupBy("proyecto").agg(*_measures())


def global_metrics(rows: DataFrame, valid_only: bool = False) -> DataFrame:
    """The same measures over all rows plus the exact number of distinct project names."""
    rows = rows.filter(F.col("parse_ok")) if valid_only else rows
    return with_price_m2(rows).agg(*_measures(), F.count_distinct("proyecto").alias("n_proyectos"))


def report_rows(deduped: DataFrame) -> DataFrame:
    """Consolidated report rows: price per m² and zone-free UTC capture times."""
    return with_price_m2(deduped).withColumn("scraped_at", utc_wall_clock("scraped_at"))


def day_rows(typologies: DataFrame) -> DataFrame:
    """Parsed rows of each URL's newest capture per UTC day, one per card_pos."""
    dated = typologies.withColumn("as_of_date", utc_date("scraped_at"))
    newest = dated.groupBy("url", "as_of_date").agg(F.max("scraped_at").alias("scraped_at"))
    rows = dated.join(newest, ["url", "as_of_date", "scraped_at"], "left_semi").filter(F.col("parse_ok"))
    return rows.dropDuplicates(["url", "scraped_at", "card_pos"])


def district_price_m2_daily(typologies: DataFrame) -> DataFrame:
    """Per district, day and currency: average price/m², unit types and projects."""
    rows = day_rows(typologies).filter(F.col("precio_desde").isNotNull() & (F.col("area_m2") > 0))
    rows = rows.withColumn("distrito", url_district("url"))
    return rows.groupBy("distrito", "as_of_date", "moneda").agg(
        F.count(F.lit(1)).alias("n_typologies"),
        F.count_distinct("url").alias("n_projects"),
        F.avg(F.col("precio_desde") / F.col("area_m2")).alias("avg_precio_m2"),
    )


def district_price_quantiles(deduped: DataFrame) -> DataFrame:
    """Quartiles of price/m² per district and currency."""
    rows = deduped.filter(F.col("parse_ok") & F.col("precio_desde").isNotNull() & (F.col("area_m2") > 0))
    rows = rows.withColumn("distrito", url_district("url")).withColumn(
        "value", F.col("precio_desde") / F.col("area_m2")
    )
    return quantiles(rows, ["distrito", "moneda"], "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])


def project_inventory_daily(typologies: DataFrame) -> DataFrame:
    """Units available per project and day, and the change since the previous captured day."""
    per_day = day_rows(typologies).groupBy("url", "as_of_date").agg(
        F.coalesce(F.sum("unidades_disponibles"), F.lit(0)).cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("n_typologies"),
    )
    w = Window.partitionBy("url").orderBy("as_of_date")
    return per_day.withColumn("prev_units", F.lag("units").over(w)).withColumn(
        "units_change", F.col("units") - F.col("prev_units")
    )


def typology_price_history(typologies: DataFrame) -> DataFrame:
    """Daily price per typology key and its change from the key's previous day."""
    per_day = day_rows(typologies).groupBy(*TYPOLOGY_KEY, "as_of_date").agg(
        F.min_by("precio_desde", "card_pos").alias("precio_desde")
    )
    w = Window.partitionBy(*TYPOLOGY_KEY).orderBy("as_of_date")
    return (
        per_day.withColumn("prev_date", F.lag("as_of_date").over(w))
        .withColumn("prev_precio", F.lag("precio_desde").over(w))
        .withColumn("delta", F.col("precio_desde") - F.col("prev_precio"))
    )


def day_types(typologies: DataFrame) -> DataFrame:
    """Each URL's unit types per day, with price, currency and units of the lowest card_pos."""
    values = F.struct("precio_desde", "moneda", "unidades_disponibles")
    return day_rows(typologies).groupBy(*TYPOLOGY_KEY, "as_of_date").agg(F.min_by(values, "card_pos").alias("values"))


def listing_changes(typologies: DataFrame) -> DataFrame:
    """Unit types that are new, gone or changed on a page since its previous captured day.

    Each day's unit types are set beside those of the next day of the same URL by one
    grouping, so pages are never compared pair by pair.
    """
    types = day_types(typologies)
    by_day = Window.partitionBy("url").orderBy("as_of_date")
    days = types.select("url", "as_of_date").distinct()
    days = days.withColumn("before", F.lag("as_of_date").over(by_day)).withColumn("after", F.lead("as_of_date").over(by_day))
    none = F.lit(None)
    sides = F.array(
        F.struct(F.col("as_of_date").alias("day"), F.col("before").alias("prev_date"), F.col("values").alias("now"), none.alias("then")),
        F.struct(F.col("after").alias("day"), F.col("as_of_date").alias("prev_date"), none.alias("now"), F.col("values").alias("then")),
    )
    rows = types.join(days, ["url", "as_of_date"]).select(*TYPOLOGY_KEY, F.explode(sides).alias("side")).select(*TYPOLOGY_KEY, "side.*")
    rows = rows.filter(F.col("day").isNotNull() & F.col("prev_date").isNotNull())
    pairs = rows.groupBy(*TYPOLOGY_KEY, F.col("day").alias("as_of_date"), "prev_date").agg(F.max("now").alias("now"), F.max("then").alias("then"))
    change = F.when(F.col("then").isNull(), "new").when(F.col("now").isNull(), "gone").otherwise("changed")
    columns = []
    for name in ("precio_desde", "moneda", "unidades_disponibles"):
        columns += [F.col("now")[name].alias(name), F.col("then")[name].alias(f"prev_{name}")]
    return pairs.filter(~F.col("now").eqNullSafe(F.col("then"))).select(
        *TYPOLOGY_KEY, "as_of_date", "prev_date", change.alias("change"), *columns
    )


def reject_rate_daily(typologies: DataFrame) -> DataFrame:
    """Rejected share of silver rows per project and day, copies counted once."""
    rows = typologies.dropDuplicates(["url", "scraped_at", "card_pos"]).withColumn(
        "as_of_date", utc_date("scraped_at")
    )
    agg = rows.groupBy("url", "as_of_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(~F.col("parse_ok")).alias("n_rejects")
    )
    return agg.withColumn("reject_rate", F.col("n_rejects") / F.col("n_rows"))


def distinct_projects_approx(typologies: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily row count and approximate distinct projects and typology keys (HyperLogLog)."""
    key = F.struct(*[F.col(c) for c in TYPOLOGY_KEY])
    rows = typologies.withColumn("as_of_date", utc_date("scraped_at"))
    return rows.groupBy("as_of_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("url", rsd).alias("n_urls"),
        F.approx_count_distinct(key, rsd).alias("n_typology_keys"),
    )
