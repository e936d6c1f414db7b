"""Small building blocks shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` struct.

    Written as an aggregation (``max_by``), not a window, so Spark combines
    map-side before the shuffle and a hot key costs one partial row per task.
    """
    cols = [c for c in df.columns]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_row")
    )
    return picked.select("_row.*")


def global_rank(df: DataFrame, position: str, within: list[Column], name: str = "rank", block: int = 1 << 14) -> DataFrame:
    """Add a 1-based rank by ``position`` (a whole number from 0 on), then by ``within``.

    A row's rank is the number of rows at earlier positions plus its place at its own. The
    earlier ones are summed within blocks of ``block`` positions and over the blocks, so no
    task sees all positions. Ranks follow from the values alone, not from how rows are partitioned.
    """
    counts = df.groupBy(position).agg(F.count("*").alias("_n")).withColumn("_block", F.floor(F.col(position) / block))
    earlier = (Window.unboundedPreceding, -1)
    blocks = counts.groupBy("_block").agg(F.sum("_n").alias("_n"))
    blocks = blocks.select("_block", F.coalesce(F.sum("_n").over(Window.orderBy("_block").rowsBetween(*earlier)), F.lit(0)).alias("_before"))
    inside = F.coalesce(F.sum("_n").over(Window.partitionBy("_block").orderBy(position).rowsBetween(*earlier)), F.lit(0))
    offsets = counts.withColumn("_inside", inside).join(blocks, "_block").select(position, (F.col("_before") + F.col("_inside")).alias("_offset"))
    own = F.row_number().over(Window.partitionBy(position).orderBy(*within))
    return df.withColumn("_own", own).join(offsets, position).withColumn(name, (F.col("_offset") + F.col("_own")).cast("bigint")).drop("_own", "_offset")


def quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float], names: list[str], parts: int = 200) -> DataFrame:
    """Per group: ``n`` and, for each probability q, the value at the rank nearest to q*n (from 0).

    Equal values are counted first. A sketch divides each group's values into ``parts`` ranges of
    about as many rows; running counts over the ranges, and inside each range, then give
    exact ranks. So a dominant group is sorted range by range in many tasks.
    """
    counted = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_c"))
    cuts = df.groupBy(*keys).agg(F.percentile_approx(value, [i / parts for i in range(1, parts)], 10 * parts).alias("_cuts"), F.count(value).alias("n"))

    def same_group(a: DataFrame, b: DataFrame) -> DataFrame:
        """Group keys may be null (a URL without a district); null keys match each other."""
        b = b.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in b.columns if c not in keys])
        return a.join(b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]).drop(*[f"_{k}" for k in keys])

    ranged = same_group(counted, cuts).withColumn("_part", F.size(F.filter("_cuts", lambda c: c < F.col(value)))).drop("_cuts")
    earlier = (Window.unboundedPreceding, -1)
    sums = ranged.groupBy(*keys, "_part").agg(F.sum("_c").alias("_s"))
    before = F.coalesce(F.sum("_s").over(Window.partitionBy(*keys).orderBy("_part").rowsBetween(*earlier)), F.lit(0))
    sums = sums.select(*keys, F.col("_part").alias("_of"), before.alias("_before"))
    own = F.coalesce(F.sum("_c").over(Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(*earlier)), F.lit(0))
    ranked = same_group(ranged.withColumn("_own", own), sums).where("_part = _of").withColumn("_first", F.col("_before") + F.col("_own"))
    picks = []
    for q, name in zip(probs, names):
        target = F.least(F.col("n") - 1, F.round(F.col("n") * F.lit(q)).cast("long"))
        picks.append(F.max(F.when((F.col("_first") <= target) & (target < F.col("_first") + F.col("_c")), F.col(value))).alias(name))
    return ranked.groupBy(*keys).agg(F.max("n").alias("n"), *picks)


def explode_positions(df: DataFrame, keep: list, array: Column | str, pos: str, value: str) -> DataFrame:
    """One row per element of ``array`` with its 0-based position; empty or null arrays give none.

    Written as an outer explode followed by a filter on the position: for a
    plain explode Spark infers a non-empty filter on the array and pushes it
    below the projection that computes the array, evaluating it twice.
    """
    arr = F.col(array) if isinstance(array, str) else array
    rows = df.select(*keep, F.posexplode_outer(arr).alias(pos, value))
    return rows.filter(F.col(pos).isNotNull())
