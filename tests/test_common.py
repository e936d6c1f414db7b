"""Ranks and quantiles over many partitions."""

from pyspark.sql import functions as F

from tests.conftest import data_dir, scratch_dir
from vitrina.operators.common import global_rank, quantiles
from vitrina.plans import ledger, streams


def test_ranks_are_complete(spark):
    n = 2_000_000
    rows = spark.range(0, n, 1, 64).select((F.col("id") * 7919 % n).alias("id")).withColumn("position", F.floor(F.col("id") / 3))
    ranked = global_rank(rows, "position", [F.col("id")])
    found = ranked.agg(F.count("*"), F.count_if(F.col("rank") == F.col("id") + 1)).first()
    assert tuple(found) == (n, n)


def test_quantiles_of_a_dominant_group(spark):
    rows = spark.range(200_000).select(F.when(F.col("id") < 10, F.lit("few")).when(F.col("id") > 20, F.lit("many")).alias("k"), (F.col("id") * 37 % 200_000).alias("v"))
    got = {r["k"]: r for r in quantiles(rows, ["k"], "v", [0.0, 0.5, 1.0], ["low", "mid", "high"]).collect()}
    for k in ("few", "many", None):
        values = sorted(r["v"] for r in rows.where(F.col("k").eqNullSafe(F.lit(k))).select("v").collect())
        n = len(values)
        assert (got[k]["n"], got[k]["low"], got[k]["high"]) == (n, values[0], values[-1])
        assert abs(values.index(got[k]["mid"]) - n / 2) <= 1


def test_stream_of_a_table_in_a_folder(spark):
    tables = scratch_dir(spark)
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/url_results.parquet")
    rows.repartition(5).write.parquet(f"{tables}/url_results.parquet")
    key = ["run_id", "url", "status"]
    streamed = streams.url_results_stream_latest(spark, tables).select(*key).collect()
    assert sorted(map(tuple, streamed)) == sorted(map(tuple, ledger.ledger_latest(spark, tables).select(*key).collect()))
