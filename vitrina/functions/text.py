"""Column expressions for text, numbers, URLs, days and keys.

Everything here is a native Spark expression, so it runs inside whole-stage
codegen next to the scan and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Unicode White_Space plus the
# four ASCII information separators (0x1C-0x1F).
WS_CLASS = r"[\s\x{1c}-\x{1f}]"
_WS_RUN = r"(?U)" + WS_CLASS + "+"
_EDGE_WS = r"(?U)^" + WS_CLASS + "+|" + WS_CLASS + "+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (like str.strip())."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def collapse_ws(c: Column | str) -> Column:
    """Null to '', every white-space run to one space, then trim."""
    s = F.regexp_replace(F.coalesce(_col(c), F.lit("")), _WS_RUN, " ")
    return F.regexp_replace(s, "^ | $", "")


def repair_mojibake(c: Column | str) -> Column:
    """Undo UTF-8 text that was decoded as Latin-1, for the whole value or not at all.

    A value qualifies when every character fits in Latin-1 and those bytes are
    valid UTF-8; otherwise it is returned unchanged.
    """
    s = _col(c)
    latin1_only = ~s.rlike(r"[^\x{00}-\x{ff}]")
    decoded = F.try_validate_utf8(F.encode(s, "ISO-8859-1").cast("string"))
    return F.when(latin1_only & decoded.isNotNull(), decoded).otherwise(s)


def normalize_text(c: Column | str) -> Column:
    """Clean free text: null to '', collapse white space, trim, repair encoding."""
    return repair_mojibake(collapse_ws(c))


def price_value(c: Column | str, normalized: bool = False) -> Column:
    """Money text to a number: first digit run with dots and commas, separators dropped.

    The text is normalised first unless ``normalized`` says it already is.
    """
    s = _col(c) if normalized else normalize_text(c)
    run = F.regexp_extract(s, r"(?U)(\d[\d.,]*)", 1)
    digits = F.regexp_replace(run, "[.,]", "")
    return F.when(_col(c).isNull(), F.lit(None).cast("double")).otherwise(
        F.nullif(digits, F.lit("")).try_cast("double")
    )


def area_value(c: Column | str, normalized: bool = False) -> Column:
    """Measure text to a number: first number with at most one separator.

    A lone comma is a decimal point; otherwise commas are dropped. The text is
    normalised first unless ``normalized`` says it already is.
    """
    s = _col(c) if normalized else normalize_text(c)
    num = F.regexp_extract(s, r"(?U)(\d+[.,]?\d*)", 1)
    fixed = F.when(num.contains(",") & ~num.contains("."), F.regexp_replace(num, ",", ".")).otherwise(
        F.regexp_replace(num, ",", "")
    )
    return F.when(_col(c).isNull(), F.lit(None).cast("double")).otherwise(
        F.nullif(fixed, F.lit("")).try_cast("double")
    )


def normalize_url(c: Column | str) -> Column:
    """Trim, drop the fragment, drop one trailing slash when longer than 8 chars."""
    s = F.substring_index(strip_ws(F.coalesce(_col(c), F.lit(""))), "#", 1)
    return F.when(s.endswith("/") & (F.length(s) > 8), F.substring(s, F.lit(1), F.length(s) - 1)).otherwise(s)


def storage_key(c: Column | str, n: int = 80) -> Column:
    """File-name key of a URL: non-alphanumeric runs to '-', dashes trimmed, last n chars."""
    s = F.regexp_replace(_col(c), "[^A-Za-z0-9]+", "-")
    s = F.regexp_replace(s, "^-+|-+$", "")
    return F.when(F.length(s) > n, F.substring(s, F.length(s) - n + 1, n)).otherwise(s)


_DISTRICT_SLUG = r"/departamentos/([^/]+)/([^/?#]+)"


def url_district(c: Column | str) -> Column:
    """District from the first '/departamentos/<distrito>/<slug>' in the URL, else null."""
    return F.nullif(F.regexp_extract(_col(c), _DISTRICT_SLUG, 1), F.lit(""))


def url_slug(c: Column | str) -> Column:
    """Slug from the first '/departamentos/<distrito>/<slug>' in the URL, else null."""
    return F.nullif(F.regexp_extract(_col(c), _DISTRICT_SLUG, 2), F.lit(""))


def url_path(c: Column | str) -> Column:
    """Path of an absolute or relative URL: no scheme/host, no query, no fragment."""
    s = F.substring_index(F.substring_index(_col(c), "#", 1), "?", 1)
    return F.regexp_replace(s, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*", "")


def url_project_id(c: Column | str) -> Column:
    """Digits after the last '-' when the URL path ends with '-<digits>', else null."""
    return F.nullif(F.regexp_extract(url_path(c), r"-([0-9]+)$", 1), F.lit(""))


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_wall_clock(c: Column | str) -> Column:
    """Zone-free timestamp showing the UTC wall-clock time of an instant."""
    seconds = (F.unix_micros(_col(c)) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def text_time(c: Column | str) -> Column:
    """Instant of a capture time stored as text: ISO with its offset, or '2026/01/19 05:30:00' in UTC."""
    s = _col(c)
    return F.when(_is_iso(s), s.try_cast("timestamp")).otherwise(
        F.concat(F.regexp_replace(s, "/", "-"), F.lit("Z")).try_cast("timestamp")
    )


def text_date(c: Column | str) -> Column:
    """Day of a capture time stored as text: the date that ISO text shows, else the UTC date."""
    return F.when(_is_iso(_col(c)), F.substring(_col(c), 1, 10).try_cast("date")).otherwise(utc_date(text_time(c)))


def _is_iso(s: Column) -> Column:
    return s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T")


def _key_part(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("None"))


def project_day_id(url: Column | str, day: Column | str) -> Column:
    """SHA-1 hex of '<url>|<yyyy-MM-dd>'; a null part is spelled 'None'."""
    return F.sha1(F.concat_ws("|", _key_part(_col(url)), _key_part(_col(day))))


def typology_day_id(url: Column | str, modelo: Column | str, day: Column | str) -> Column:
    """SHA-1 hex of '<url>|<modelo>|<yyyy-MM-dd>'; a null part is spelled 'None'."""
    return F.sha1(F.concat_ws("|", _key_part(_col(url)), _key_part(_col(modelo)), _key_part(_col(day))))


# Budget bucket upper bounds (inclusive) and labels of the market segments.
BUDGET_BUCKETS = [(90000, "<=90k"), (120000, "<=120k"), (160000, "<=160k")]
BUDGET_TOP = ">160k"


def budget_bucket(price: Column | str, buckets=BUDGET_BUCKETS, top: str = BUDGET_TOP) -> Column:
    """Price bucket label; null or NaN is 'NA'. Currency is not considered."""
    p = _col(price)
    expr = F.when(p.isNull() | F.isnan(p), F.lit("NA"))
    for bound, label in buckets:
        expr = expr.when(p <= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(top))


def segment_key(distrito: Column | str, bucket: Column, dormitorios: Column | str) -> Column:
    """'<distrito or NA>|<bucket>|<bedrooms or 0>d'."""
    return F.concat_ws(
        "|",
        F.coalesce(_col(distrito), F.lit("NA")),
        bucket,
        F.concat(F.coalesce(_col(dormitorios), F.lit(0)).cast("string"), F.lit("d")),
    )


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values pass."""
    x = _col(c)
    return F.when(F.isnan(x), F.lit(None)).otherwise(x)
