"""Taking captures into kept tables: any split into runs, late captures and repeats give the same tables."""

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, scratch_dir
from vitrina.plans import refresh
from vitrina.plans.base import table

COLUMNS = [x.split()[0] for x in refresh.SNAPSHOT.split(", ")]


@pytest.fixture(scope="module")
def tables(spark):
    """Captures of a few days, some of which share a URL and day."""
    path = scratch_dir(spark)
    rows = table(spark, data_dir("sf0.01"), "captures")
    # The added copies are made up: later captures of the same pages on the same day.
    again = rows.withColumn("capture_id", F.col("capture_id") + 1_000_000).withColumn("scraped_at", F.timestamp_micros(F.unix_micros("scraped_at") + F.col("capture_id") % 2 * 1000))
    rows.unionByName(again).write.parquet(f"{path}/captures.parquet")
    return path


def snapshot(rows) -> dict:
    return {r["typology_day_id"]: tuple(r[c] for c in COLUMNS) for r in rows.collect()}


def test_a_second_run_adds_nothing(spark, tables):
    path = scratch_dir(spark)
    first = sorted(map(tuple, refresh.captures_to_silver(spark, tables, path).collect()))
    assert sorted(map(tuple, refresh.captures_to_silver(spark, tables, path).collect())) == first != []


def test_pages_without_cards(spark):
    # Made-up pages, none of which has an offer.
    path = scratch_dir(spark)
    rows = table(spark, data_dir("sf0.001"), "captures").filter("http_status = 200").withColumn("html", F.lit("<p>nothing here"))
    rows.write.parquet(f"{path}/captures.parquet")
    got = refresh.captures_to_silver(spark, path).collect()
    assert got and all(r["n_typologies"] == 0 and r["n_no_cards"] == r["n_captures"] for r in got)
    assert refresh.daily_refresh(spark, path).count() == 0
