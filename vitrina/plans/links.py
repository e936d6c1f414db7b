"""URL-list and link-graph jobs: lists in and out, discovery and the frontier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import links as K
from vitrina.plans.base import default_list, table, work_dir
from vitrina.sources.sinks import write_edges_csv, write_url_lists


def url_list_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every URL list as ordered, normalised, duplicate-free (list_name, pos, url) rows."""
    return K.url_list_scan(table(spark, tables_dir, "url_lines"))


def url_list_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every list as a text file, one normalised URL per line in list order."""
    lines = K.url_list_lines(table(spark, tables_dir, "url_lines"))
    out = work_dir(spark, "url_lists")
    write_url_lists(lines, out)
    return lines


def url_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct URL text of the lists and link graph with its normalised form."""
    lines = table(spark, tables_dir, "url_lines").select(F.col("line").alias("input"))
    links = table(spark, tables_dir, "related_links")
    inputs = lines.unionByName(links.select(F.col("seed_url").alias("input"))).unionByName(
        links.select(F.col("other_url").alias("input"))
    )
    return K.url_normalize_table(inputs)


def url_storage_keys(spark: SparkSession, tables_dir: str, n: int = 80) -> DataFrame:
    """Storage key of each captured URL (last ``n`` characters, 80 for batches, 120 for discovery)."""
    return K.url_storage_keys(table(spark, tables_dir, "captures"), n)


def url_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District, slug and project id of every URL seen in silver, captures and the link graph."""
    urls = (
        table(spark, tables_dir, "project_rows").select("url")
        .unionByName(table(spark, tables_dir, "captures").select("url"))
        .unionByName(table(spark, tables_dir, "related_links").select(F.col("other_url").alias("url")))
    )
    return K.url_attributes(urls)


def _seeds(spark: SparkSession, tables_dir: str, list_name: str | None) -> DataFrame:
    list_name = list_name or default_list(spark, tables_dir)
    scanned = K.url_list_scan(table(spark, tables_dir, "url_lines")).filter(F.col("list_name") == list_name)
    return scanned.select(F.col("url").alias("seed_url"), "pos")


def _edges(spark: SparkSession, tables_dir: str, list_name: str | None) -> DataFrame:
    return K.link_edges(_seeds(spark, tables_dir, list_name), table(spark, tables_dir, "captures"))


def link_edges(spark: SparkSession, tables_dir: str, list_name: str | None = None) -> DataFrame:
    """One discovery hop from a seed list: the related-project cards of each seed's page as edges."""
    return _edges(spark, tables_dir, list_name).select(*K.EDGE_COLUMNS)


def discovered_urls(spark: SparkSession, tables_dir: str, list_name: str | None = None) -> DataFrame:
    """Distinct URLs discovered from a seed list, ranked in order of first discovery."""
    return K.discovered_urls(_edges(spark, tables_dir, list_name))


def related_discovery(spark: SparkSession, tables_dir: str, list_name: str | None = None) -> DataFrame:
    """Discovery run: edges to CSV, discovered URLs to a new URL bank; returns the edges."""
    out = work_dir(spark, "discovery")
    _edges(spark, tables_dir, list_name).write.parquet(f"{out}/_edges")
    edges = spark.read.parquet(f"{out}/_edges")
    write_edges_csv(edges.select(*K.EDGE_COLUMNS), f"{out}/edges_csv")
    bank = K.discovered_urls(edges).select(F.lit("discovered").alias("list_name"), F.col("rank").alias("line_no"),
                                           "url")
    write_url_lists(bank, f"{out}/bank")
    return edges.select(*K.EDGE_COLUMNS)


def edges_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the related-project edges as one UTF-8 CSV with header."""
    links = table(spark, tables_dir, "related_links").select(*K.EDGE_COLUMNS)
    out = work_dir(spark, "edges_csv")
    write_edges_csv(links, out)
    return links


def crawl_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known project URLs without a fetched page, written as the next crawl's URL list."""
    rows = K.crawl_backlog(*(table(spark, tables_dir, name) for name in ("url_lines", "related_links", "captures")))
    out = work_dir(spark, "crawl_backlog")
    rows.write.parquet(f"{out}/backlog")
    rows = spark.read.parquet(f"{out}/backlog")
    write_url_lists(rows.select(F.lit("crawl_backlog").alias("list_name"), F.lit(0).alias("line_no"), "url"), f"{out}/lists")
    return rows


def related_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target URL: distinct seed pages linking to it and the smallest title seen."""
    return K.related_in_degree(table(spark, tables_dir, "related_links"))


def default_frontier_seeds(links: DataFrame) -> DataFrame:
    """The first normalised seed URL of the link graph, as a one-URL seed set."""
    first = K.normalized_edges(links).agg(F.min("seed_url").alias("url"))
    return first.filter(F.col("url").isNotNull())


def frontier_expand(
    spark: SparkSession,
    tables_dir: str,
    seeds: list[str] | None = None,
    hops: int = 3,
    state_dir: str | None = None,
) -> DataFrame:
    """Grow the frontier hop by hop; each hop's bank holds only never-seen URLs.

    Each finished hop writes its bank (a URL list) and the known set under
    ``state_dir``; a rerun with the same folder resumes after the last finished
    hop. Writing the tables also cuts the lineage between hops.
    """
    from vitrina.functions.text import normalize_url

    links = table(spark, tables_dir, "related_links")
    edges = K.normalized_edges(links)
    if seeds is None:
        seed_df = default_frontier_seeds(links)
    else:
        seed_df = spark.createDataFrame([(s,) for s in seeds], "url string").select(normalize_url("url").alias("url"))
    state = state_dir or work_dir(spark, "frontier")

    def bank_path(h: int) -> str:
        return f"{state}/bank/hop={h}"

    def known_path(h: int) -> str:
        return f"{state}/known/hop={h}"

    if not _done(spark, known_path(0)):
        seed_df.distinct().write.mode("overwrite").parquet(known_path(0))
        _mark(spark, known_path(0))
    bank = spark.read.parquet(known_path(0))
    for h in range(1, hops + 1):
        if not _done(spark, known_path(h)):
            known = spark.read.parquet(known_path(h - 1))
            K.frontier_hop(edges, bank, known).write.mode("overwrite").parquet(bank_path(h))
            fresh = spark.read.parquet(bank_path(h))
            write_url_lists(
                fresh.select(F.lit(f"frontier_hop_{h}").alias("list_name"), F.lit(0).alias("line_no"), "url"),
                f"{state}/lists/hop={h}",
            )
            known.unionByName(fresh).write.mode("overwrite").parquet(known_path(h))
            _mark(spark, known_path(h))
        bank = spark.read.parquet(bank_path(h))
        if bank.isEmpty():
            break
    return spark.read.parquet(f"{state}/bank").filter(F.col("hop") <= hops).select("url", F.col("hop").cast("int"))


def _done(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path + "/_HOP_DONE")
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _mark(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path + "/_HOP_DONE")
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()
