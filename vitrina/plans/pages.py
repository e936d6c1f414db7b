"""Jobs over the captured pages table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrina.functions.html import with_page_tree
from vitrina.functions.profiles import DEFAULT_PROFILE
from vitrina.functions.text import storage_key, utc_date
from vitrina.operators import pages as P
from vitrina.operators import selectors as C
from vitrina.operators import silver as S
from vitrina.operators.common import explode_positions
from vitrina.operators.ledger import OUTCOME_COLUMNS, newest_capture_per, page_parse_stats, url_results_from_captures
from vitrina.plans.base import table, work_dir
from vitrina.sources.sinks import write_by_day


def _with_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "captures").filter(F.col("html").isNotNull())


def _tree(spark: SparkSession, tables_dir: str, cols=("capture_id", "html"), keep_html: bool = False) -> DataFrame:
    return with_page_tree(_with_html(spark, tables_dir).select(*cols), keep_html=keep_html)


def page_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element of every captured page, in document order, with its text."""
    return P.explode_elements(_tree(spark, tables_dir))


def project_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project name and address of each captured page, by the ordered header selectors."""
    return P.project_header(_tree(spark, tables_dir))


def page_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency and amount of the first 'Desde' price in each page's text."""
    return P.with_page_price(_tree(spark, tables_dir)).select("capture_id", "moneda", "precio_desde")


def _carded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.with_cards(_tree(spark, tables_dir))


def cards_by_selector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card texts of pages where a card selector matches at least two elements."""
    rows = _carded(spark, tables_dir).filter(F.col("card_selector") != "keyword")
    return explode_positions(rows, ["capture_id", "card_selector"], "card_texts", "card_pos", "text").select(
        "capture_id", F.col("card_pos").cast("int"), F.col("card_selector").alias("selector"), "text"
    )


def cards_by_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card texts of pages without selector cards: blocks holding the card keywords."""
    rows = _carded(spark, tables_dir).filter(F.col("card_selector") == "keyword")
    return explode_positions(rows, ["capture_id"], "card_texts", "card_pos", "text").select(
        "capture_id", F.col("card_pos").cast("int"), "text"
    )


def page_parse_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: card blocks found, parsed and rejected, as the run log reports them."""
    return page_parse_stats(_with_html(spark, tables_dir))


def embedded_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embedded application state of each page and the project id inside it."""
    return P.embedded_json(_tree(spark, tables_dir))


def json_ld_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty JSON-LD block of each page; invalid ones kept as raw text."""
    return P.json_ld_blocks(_tree(spark, tables_dir))


def page_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, first heading, meta description and element counts of each page."""
    return P.page_profile(_tree(spark, tables_dir))


def dynamic_page_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hints that a page is rendered by a client-side framework."""
    return P.dynamic_page_signals(_tree(spark, tables_dir, keep_html=True))


def empty_page_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched pages where no unit-type card was found, with their client-side rendering hints.

    Such pages usually load their offers with a script framework; the hints
    tell which of them to queue for a rendered capture.
    """
    fetched = S.fetched_pages(table(spark, tables_dir, "captures")).select("capture_id", "url", "capture_mode", "html")
    carded = P.with_cards(with_page_tree(fetched, keep_html=True))
    empty = carded.filter(F.coalesce(F.size("card_texts"), F.lit(0)) == 0)
    flags = P.dynamic_page_signals(empty, keep=("url", "capture_mode"))
    hints = ["has_react", "has_nextjs_data", "has_vue", "has_angular", "many_scripts", "few_text"]
    likely = F.lit(False)
    for h in hints:
        likely = likely | F.col(h)
    return flags.withColumn("likely_dynamic", likely)


def rendered_capture_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs to capture rendered next: the newest fetched static page found no cards and looks
    client-rendered, and no rendered capture of the URL is newer than it.

    Only each URL's newest static page is parsed; the newest rendered time per
    URL is an aggregate, so a URL with many captures costs one row per task.
    """
    captures = table(spark, tables_dir, "captures")
    static = S.fetched_pages(captures).filter(F.col("capture_mode") == "static")
    newest = newest_capture_per(static.select("capture_id", "url", "scraped_at"), ["url"])
    pages = static.join(newest.select("capture_id"), "capture_id", "left_semi").select(
        "capture_id", "url", "scraped_at", "html"
    )
    carded = P.with_cards(with_page_tree(pages, keep_html=True))
    empty = carded.filter(F.coalesce(F.size("card_texts"), F.lit(0)) == 0)
    flags = P.dynamic_page_signals(empty, keep=("url", "scraped_at"))
    hints = ["has_react", "has_nextjs_data", "has_vue", "has_angular", "many_scripts", "few_text"]
    likely = F.lit(False)
    for h in hints:
        likely = likely | F.col(h)
    rendered = captures.filter((F.col("capture_mode") == "rendered") & F.col("html").isNotNull()).groupBy("url").agg(
        F.max("scraped_at").alias("last_rendered_at")
    )
    queue = flags.filter(likely).join(rendered, "url", "left")
    queue = queue.filter(F.col("last_rendered_at").isNull() | (F.col("last_rendered_at") < F.col("scraped_at")))
    return queue.select("url", "capture_id", "scraped_at", *hints, "last_rendered_at")


def text_locator(spark: SparkSession, tables_dir: str, needle: str = "precio") -> DataFrame:
    """Elements whose text contains ``needle``, with a preview and a readable path."""
    return P.text_locator(_tree(spark, tables_dir), needle)


def page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's anchors with text, raw href and absolute URL; first per URL, 30 per page."""
    return P.page_links(_tree(spark, tables_dir, cols=("capture_id", "url", "html")))


def related_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The related-projects carousel of each page: target URL, id, title, price text, badge."""
    return P.related_projects(_tree(spark, tables_dir))


def developer_project_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct project links in the search results of developer pages."""
    pages = _with_html(spark, tables_dir).filter(
        F.regexp_replace("url", r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*", "").startswith("/inmobiliaria/")
    )
    return P.developer_project_links(with_page_tree(pages.select("capture_id", "html")))


def render_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered vs static size of the same page in the same run.

    An as-of match: rendered and static captures of one (url, run_id) are
    ordered by time and each rendered capture takes the latest static one at or
    before it, without pairing every rendered with every static capture.
    """
    caps = _with_html(spark, tables_dir).filter(F.col("capture_mode").isin("static", "rendered")).select(
        "capture_id", "url", "run_id", "scraped_at", "capture_mode", F.length("html").alias("n_chars")
    )
    is_static = F.col("capture_mode") == "static"
    w = (
        Window.partitionBy("url", "run_id")
        .orderBy("scraped_at", F.when(is_static, 0).otherwise(1), "capture_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    marked = caps.withColumn(
        "_static", F.last(F.when(is_static, F.struct("capture_id", "n_chars")), ignorenulls=True).over(w)
    )
    rendered = marked.filter(~is_static & F.col("_static").isNotNull())
    return rendered.select(
        F.col("capture_id").alias("rendered_capture_id"),
        F.col("_static.capture_id").alias("static_capture_id"),
        "url",
        F.bround(F.col("n_chars") / F.greatest(F.col("_static.n_chars"), F.lit(1)), 2).alias("ratio"),
    )


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive raw pages under their storage key, partitioned by capture date."""
    caps = _with_html(spark, tables_dir).select("capture_id", "url", "scraped_at", "html")
    archived = caps.select(
        "capture_id",
        "url",
        storage_key("url", 80).alias("storage_key"),
        "scraped_at",
        F.octet_length("html").cast("bigint").alias("html_bytes"),
        F.sha2("html", 256).alias("html_sha256"),
        "html",
        utc_date("scraped_at").alias("capture_date"),
    )
    out = work_dir(spark, "page_archive")
    write_by_day(archived, out, "capture_date")
    stored = spark.read.schema(archived.schema).parquet(out)
    return stored.select("capture_id", "url", "storage_key", "scraped_at", "html_bytes", "html_sha256")


def captures_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine captures that cannot be parsed; pass the rest on unchanged."""
    out = work_dir(spark, "captures_validate")
    checked = table(spark, tables_dir, "captures").withColumn("reason", S.capture_check_reason())
    destination = F.when(F.col("reason").isNull(), F.lit("captures")).otherwise(F.lit("quarantine"))
    checked = checked.withColumn("destination", destination)
    checked.write.partitionBy("destination").parquet(out)
    stored = spark.read.schema(checked.schema).parquet(out).filter(F.col("destination") == "quarantine")
    return stored.select("capture_id", "url", "http_status", "reason")


def url_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per run and URL, appended to a results log."""
    outcomes = url_results_from_captures(table(spark, tables_dir, "captures")).select(*OUTCOME_COLUMNS)
    out = work_dir(spark, "url_results")
    outcomes.write.mode("append").parquet(out)
    return spark.read.schema(outcomes.schema).parquet(out)


def silver_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One silver project row per fetched page."""
    extracted = S.extract_pages(S.fetched_pages(table(spark, tables_dir, "captures")))
    return S.silver_projects(extracted)


def silver_typologies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One silver typology row per card of each fetched page, parsed or rejected."""
    extracted = S.extract_pages(S.fetched_pages(table(spark, tables_dir, "captures")))
    return S.silver_typologies(extracted)


def project_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested record per fetched page: the project with its list of unit types."""
    return S.project_records(S.extract_pages(S.fetched_pages(table(spark, tables_dir, "captures"))))


LEARNED = "position int, selector string"


def store_learned_selectors(marked: DataFrame, path: str) -> None:
    """Learn card selectors from parsed pages with ``marks`` and store them in ``path`` in their order of use."""
    spark = marked.sparkSession
    evidence = C.selector_evidence(marked)
    stage = work_dir(spark, "selector_evidence")
    evidence.write.parquet(stage)
    learned = C.learn_selectors(spark.read.schema(evidence.schema).parquet(stage))
    spark.createDataFrame(list(enumerate(learned)), LEARNED).coalesce(1).write.mode("overwrite").parquet(path)


def stored_selectors(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The selectors stored in ``path``, as `SiteProfile.card_selectors` takes them."""
    return tuple(r["selector"] for r in spark.read.schema(LEARNED).parquet(path).orderBy("position").collect())


def selector_induction(spark: SparkSession, tables_dir: str, selectors_dir: str | None = None) -> DataFrame:
    """Card elements on every other captured page, found by selectors learned from the rest.

    Pages with an even capture_id on which the default profile finds cards serve as the marked ones.
    The learned selectors stay in ``selectors_dir`` (a new folder if none is given) for later extractions.
    """
    path = selectors_dir or work_dir(spark, "learned_selectors")
    pages = _with_html(spark, tables_dir).select("capture_id", "html")
    known = C.selected_elements(with_page_tree(pages.filter("capture_id % 2 = 0")), DEFAULT_PROFILE.card_selectors).filter("selected IS NOT NULL")
    store_learned_selectors(known.withColumn("marks", F.transform("selected", lambda e: e["idx"])), path)
    learned = stored_selectors(spark, path)
    new = with_page_tree(pages.filter("capture_id % 2 != 0"))
    return C.element_rows(C.selected_elements(new, learned))
