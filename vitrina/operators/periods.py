"""Price levels of any period from small summaries that are made once per day.

A day's summary holds, per currency, the number of unit types and two mergeable sketches: of the projects
seen and of the prices per square metre. Its size doesn't depend on the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.text import utc_date
from vitrina.operators.metrics import day_rows

#: Precision of the sketches: ranks within about 0.7 %, distinct projects within about 1 % (one standard error).
PRICE_K = 400
PROJECT_LG_K = 13
SUMMARY = "as_of_date date, month date, currencies array<struct<moneda: string, n: bigint, projects: binary, prices: binary>>"


def day_summaries(typologies: DataFrame) -> DataFrame:
    """One summary per UTC day of ``typologies``; it is empty on a day without prices."""
    area, price = F.col("area_m2"), F.col("precio_desde")
    priced = day_rows(typologies).filter((area > 0) & ~F.isnan(area) & price.isNotNull() & ~F.isnan(price))
    sketches = priced.groupBy("as_of_date", "moneda").agg(
        F.count("*").alias("n"), F.hll_sketch_agg("url", PROJECT_LG_K).alias("projects"), F.kll_sketch_agg_double(price / area, PRICE_K).alias("prices"),
    )
    per_day = sketches.groupBy("as_of_date").agg(F.collect_list(F.struct("moneda", "n", "projects", "prices")).alias("currencies"))
    days = typologies.select(utc_date("scraped_at").alias("as_of_date")).distinct().join(per_day, "as_of_date", "left")
    none = F.array().cast("array<struct<moneda: string, n: bigint, projects: binary, prices: binary>>")
    return days.select("as_of_date", F.trunc("as_of_date", "month").alias("month"), F.coalesce("currencies", none).alias("currencies"))


def period_levels(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period (first_day, last_day, both included) and currency: rows, about how many projects, and price quartiles."""
    days = periods.distinct().select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("as_of_date"))
    held = days.join(summaries.select("as_of_date", F.explode("currencies").alias("s")), "as_of_date").select("first_day", "last_day", "s.*")
    merged = held.groupBy("first_day", "last_day", "moneda").agg(
        F.sum("n").alias("n"), F.hll_sketch_estimate(F.hll_union_agg("projects")).alias("n_projects"), F.kll_merge_agg_double("prices").alias("prices"),
    )
    quartiles = [F.kll_sketch_get_quantile_double("prices", F.lit(q / 100)).alias(f"p{q}") for q in (25, 50, 75)]
    return merged.select("first_day", "last_day", "moneda", "n", "n_projects", *quartiles)
