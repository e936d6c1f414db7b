"""Silver tables: from captured pages, and checks and views over stored silver rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.cards import with_card_fields
from vitrina.functions.html import with_page_tree
from vitrina.functions.profiles import DEFAULT_PROFILE, SiteProfile
from vitrina.functions.text import normalize_url, url_district, url_path, url_project_id, utc_date
from vitrina.operators.common import explode_positions, latest_per_key
from vitrina.operators.pages import with_cards, with_page_price, with_project_header

TYPOLOGY_KEY = ["url", "modelo", "dormitorios", "banos", "area_m2", "piso_min", "piso_max"]
TYPED_FIELDS = [
    "modelo",
    "area_m2",
    "precio_desde",
    "moneda",
    "unidades_disponibles",
    "piso_min",
    "piso_max",
    "dormitorios",
    "banos",
    "raw",
    "parse_ok",
]


def fetched_pages(captures: DataFrame) -> DataFrame:
    """Captures that received a page: HTTP 200 with html."""
    return captures.filter((F.col("http_status") == 200) & F.col("html").isNotNull())


def extract_pages(captures: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Parse pages once and add header, page price and card texts per capture.

    Columns: capture_id, url, scraped_at, nombre, direccion, moneda,
    precio_desde, card_texts. Filter captures before calling: nothing can be
    pushed below the parsing step.
    """
    tree = with_page_tree(captures.select("capture_id", "url", "scraped_at", "html"))
    enriched = with_project_header(with_cards(with_page_price(tree, profile), profile=profile))
    return enriched.select(
        "capture_id", "url", "scraped_at", "nombre", "direccion", "moneda", "precio_desde", "card_texts"
    )


def silver_projects(extracted: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One flat project row per extracted page."""
    return extracted.select(
        "capture_id",
        F.lit(profile.source).alias("fuente"),
        "url",
        "nombre",
        "direccion",
        "moneda",
        "precio_desde",
        "scraped_at",
        F.coalesce(F.size("card_texts"), F.lit(0)).cast("bigint").alias("n_tipologias"),
    )


def silver_typologies(extracted: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One typology row per card of each extracted page, parsed or rejected."""
    cards = explode_positions(
        extracted.withColumnRenamed("nombre", "proyecto"),
        ["capture_id", "url", "scraped_at", "proyecto"],
        "card_texts",
        "card_pos",
        "card_text",
    )
    parsed = with_card_fields(cards, "card_text", labels=profile.labels)
    return parsed.select(
        "capture_id",
        F.col("card_pos").cast("int"),
        *TYPED_FIELDS,
        F.lit(profile.source).alias("fuente"),
        "url",
        "proyecto",
        "scraped_at",
    )


def portal_typologies(captures: DataFrame, profiles: list[SiteProfile]) -> DataFrame:
    """`silver_typologies` of several portals, each read by its own profile.

    The column ``portal`` of ``captures`` names the profile by its source. It is filtered at the
    scan, so with a folder per portal each page is read once. Captures without a profile give no rows.
    """
    if len({p.source for p in profiles}) < len(profiles):
        raise ValueError("two profiles have the same source")
    parts = []
    for profile in profiles:
        own = fetched_pages(captures.filter(F.col("portal") == profile.source))
        parts.append(silver_typologies(extract_pages(own, profile), profile))
    return reduce(DataFrame.unionByName, parts)


def typology_dedupe(typologies: DataFrame) -> DataFrame:
    """Newest row per typology key (nulls equal); ties by lowest card_pos."""
    order = [
        F.col("scraped_at").isNotNull(),
        F.col("scraped_at"),
        -F.col("card_pos"),
    ]
    return latest_per_key(typologies, TYPOLOGY_KEY, order)


def silver_latest_view(projects: DataFrame, typologies: DataFrame) -> DataFrame:
    """Typology rows of each URL's newest capture, copies kept once."""
    latest = projects.groupBy("url").agg(F.max("scraped_at").alias("scraped_at"))
    rows = typologies.join(latest, ["url", "scraped_at"], "left_semi")
    return rows.dropDuplicates(["url", "scraped_at", "card_pos"])


def project_catalog(projects: DataFrame) -> DataFrame:
    """One row per building project with its newest details.

    A project is known by the id in its URL, which both URL shapes carry; a URL without one
    is a project of its own. Captures are first summed up per URL, so a hot page is one row.
    """
    url = normalize_url("url")
    listed = F.nullif(F.regexp_extract(url_path(url), "^/proyecto/venta-de-departamento-([0-9]+)-", 1), F.lit(""))
    details = F.struct("nombre", "direccion", "moneda", "precio_desde")
    pages = projects.groupBy("url").agg(
        F.count_distinct("scraped_at").alias("n"), F.min("scraped_at").alias("first"), F.max("scraped_at").alias("last"),
        F.max_by(details, "scraped_at").alias("details"),
    )
    pages = pages.withColumn("project_key", F.coalesce(listed, url_project_id(url), url)).withColumn("distrito", url_district("url"))
    newest = F.struct(-F.unix_micros("last"), F.col("url"))
    found = pages.groupBy("project_key").agg(
        F.count("*").alias("n_urls"), F.sum("n").alias("n_captures"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        F.min_by("details", newest).alias("details"),
        F.min_by("distrito", F.when(F.col("distrito").isNotNull(), newest)).alias("distrito"),
    )
    return found.select("project_key", "n_urls", "n_captures", "first_seen", "last_seen", "details.*", "distrito")


def project_records(extracted: DataFrame) -> DataFrame:
    """One nested record per extracted page: the project with its list of unit types in page order."""
    project = ["url", "nombre", "direccion", "precio_desde", "moneda"]
    cards = extracted.select("capture_id", F.struct(*project).alias("project"), F.posexplode_outer("card_texts").alias("card_pos", "card_text"))
    parsed = with_card_fields(cards, "card_text")
    card = F.when(F.col("card_pos").isNotNull(), F.struct("card_pos", *TYPED_FIELDS))
    pages = parsed.groupBy("capture_id").agg(F.any_value("project").alias("project"), F.array_sort(F.collect_list(card)).alias("cards"))
    return pages.select("capture_id", "project.*", F.transform("cards", lambda c: c.dropFields("card_pos")).alias("tipologias"))


def duplicate_captures(projects: DataFrame) -> DataFrame:
    """Captures stored more than once in the silver project rows."""
    return (
        projects.groupBy("url", "scraped_at")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


FINGERPRINT_FIELDS = [
    "modelo",
    "area_m2",
    "precio_desde",
    "moneda",
    "unidades_disponibles",
    "piso_min",
    "piso_max",
    "dormitorios",
    "banos",
    "parse_ok",
]


def content_fingerprint(projects: DataFrame, typologies: DataFrame) -> DataFrame:
    """One hash per capture of its parsed typology fields, as a multiset.

    Each row is hashed on its fields (nulls spelled out); the sorted row hashes
    of a capture are hashed again, so row order, card position, raw text and
    capture time do not matter. A capture without typologies hashes ''.
    """
    rows = typologies.dropDuplicates(["url", "scraped_at", "card_pos"])
    return fingerprints(projects.select("url", "scraped_at").distinct(), rows, ["url", "scraped_at"])


def fingerprints(captures: DataFrame, typologies: DataFrame, keys: list[str]) -> DataFrame:
    """``captures`` with the number of their typology rows and one hash of these, as in `content_fingerprint`.

    ``keys`` name a capture in both tables.
    """
    row_hash = F.sha2(
        F.to_json(F.struct(*[F.col(c) for c in FINGERPRINT_FIELDS]), {"ignoreNullFields": "false"}), 256
    )
    per_capture = typologies.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_list(row_hash)).alias("_hashes"),
    )
    return captures.join(per_capture, keys, "left").select(
        *captures.columns,
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.sha2(F.array_join(F.coalesce("_hashes", F.array().cast("array<string>")), ""), 256).alias("fingerprint"),
    )


# Silver checks in the order they are applied; the first failing reason wins.
def silver_check_reason():
    """First silver check a typology row fails, or null when it passes."""
    ok = F.col("parse_ok")
    area, price = F.col("area_m2"), F.col("precio_desde")
    return (
        F.when(ok & (F.col("modelo") == ""), F.lit("no_model"))
        .when(ok & ~F.col("moneda").isin("S/", "US$"), F.lit("bad_currency"))
        .when(ok & (F.col("piso_max") < F.col("piso_min")), F.lit("bad_floors"))
        .when((area < 0) | F.isnan(area) | (price < 0) | F.isnan(price), F.lit("bad_number"))
        .when(~ok & (F.col("modelo") != ""), F.lit("reject_with_model"))
    )


def silver_validate(typologies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split silver typology rows into (passing rows, quarantined rows with reason)."""
    checked = typologies.withColumn("reason", silver_check_reason())
    return checked.filter(F.col("reason").isNull()).drop("reason"), checked.filter(F.col("reason").isNotNull())


def capture_check_reason():
    """First reason a capture cannot be parsed, or null when it can."""
    html_blank = F.col("html").isNull() | ~F.col("html").rlike(r"(?U)[^\s\x{1c}-\x{1f}]")
    return (
        F.when(html_blank, F.lit("no_html"))
        .when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit("http_status"))
        .when(F.coalesce(~F.col("capture_mode").isin("static", "rendered"), F.lit(True)), F.lit("bad_mode"))
        .when(
            F.coalesce(~(F.col("url").startswith("http://") | F.col("url").startswith("https://")), F.lit(True)),
            F.lit("bad_url"),
        )
    )


def captures_validate(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split captures into (good captures unchanged, bad captures with reason)."""
    checked = captures.withColumn("reason", capture_check_reason())
    return checked.filter(F.col("reason").isNull()).drop("reason"), checked.filter(F.col("reason").isNotNull())


def with_capture_date(df: DataFrame, ts: str = "scraped_at", name: str = "capture_date") -> DataFrame:
    """Add the UTC calendar date of ``ts`` as ``name``."""
    return df.withColumn(name, utc_date(ts))
