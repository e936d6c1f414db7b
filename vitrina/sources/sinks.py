"""Writers for the text outputs: URL lists and the edge CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_url_lists(lines: DataFrame, path: str) -> None:
    """One text file per list (``list_name=<name>/part-*.txt``), URLs in ``line_no`` order.

    Rows of a list go to one task, which writes them sorted; a list with no
    URLs writes nothing.
    """
    ordered = lines.select("list_name", "line_no", "url").repartition("list_name").sortWithinPartitions(
        "list_name", "line_no", "url"
    )
    ordered.select("list_name", F.col("url").alias("value")).write.mode("overwrite").partitionBy("list_name").text(path)


def write_edges_csv(edges: DataFrame, path: str) -> bool:
    """Write edges as one UTF-8 CSV with a header; nothing is written for no rows.

    Values holding a comma, quote or line break are quoted with quotes doubled;
    null and empty text are both written as an empty field. Returns whether a
    file was written.
    """
    if edges.isEmpty():
        return False
    (
        edges.repartition(1)
        .write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return True


def write_by_day(df: DataFrame, path: str, day_col: str, mode: str = "overwrite") -> None:
    """Write ``df`` into one folder per day.

    A rebalance by day groups each day's rows into few tasks, so a day folder
    gets few files; adaptive execution splits a day too large for one task and
    merges small ones, with no sampling pass over the input.
    """
    df.hint("rebalance", day_col).write.mode(mode).partitionBy(day_col).parquet(path)
