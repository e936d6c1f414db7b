"""Resolving relative links against a base URL, as native expressions.

Follows the standard relative-reference rules the way Python's ``urljoin``
applies them to web links: a reference with its own scheme and host is kept,
``//host`` borrows the base scheme, ``?query`` and ``#fragment`` keep the base
path, ``/path`` replaces the base path and any other path is merged with the
base directory, then ``.`` and ``..`` segments are removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
_RELATIVE_SCHEMES = ["http", "https", ""]


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _remove_dots(segments: Column) -> Column:
    """Resolve '.' and '..' over an array of path segments, then join with '/'."""
    resolved = F.aggregate(
        segments,
        F.array().cast("array<string>"),
        lambda acc, seg: F.when(seg == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .when(seg == ".", acc)
        .otherwise(F.concat(acc, F.array(seg))),
    )
    last = F.element_at(segments, -1)
    resolved = F.when(last.isin(".", ".."), F.concat(resolved, F.array(F.lit("")))).otherwise(resolved)
    joined = F.array_join(resolved, "/")
    return F.when(joined == "", F.lit("/")).otherwise(joined)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a lambda binding).

    Inside array lambdas Spark does not share repeated sub-expressions, so each
    intermediate result is bound once and read as a plain field afterwards.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _clean(u: Column) -> Column:
    """Drop leading control and space characters and every tab or line break, as URL parsing does."""
    return F.regexp_replace(F.regexp_replace(u, r"^[\x00-\x20]+", ""), r"[\t\r\n]", "")


def resolve_url(base: Column | str, ref: Column | str) -> Column:
    """Absolute URL of link ``ref`` found on a page at ``base``."""

    def split_scheme(p: Column) -> Column:
        b, r = p["b"], p["r"]
        r_scheme = F.regexp_extract(r, _SCHEME, 1)
        return F.struct(
            b.alias("b"),
            r.alias("r"),
            F.regexp_extract(b, _SCHEME, 1).alias("b_scheme"),
            F.regexp_replace(b, _SCHEME, "").alias("b_rest"),
            r_scheme.alias("r_scheme"),
            F.when(r_scheme != "", F.regexp_replace(r, _SCHEME, "")).otherwise(r).alias("r_rest"),
        )

    def split_parts(p: Column) -> Column:
        b_rest, r_rest = p["b_rest"], p["r_rest"]
        r_query = F.regexp_extract(r_rest, r"^(?://[^/?#]*)?[^?#]*(\?[^#]*)?", 1)
        r_frag = F.regexp_extract(r_rest, r"^[^#]*(#.*)?$", 1)
        b_path = F.regexp_extract(b_rest, r"^(?://[^/?#]*)?([^?#]*)", 1)
        return F.struct(
            p["b"].alias("b"),
            p["r"].alias("r"),
            p["b_scheme"].alias("b_scheme"),
            p["r_scheme"].alias("r_scheme"),
            r_rest.alias("r_rest"),
            F.regexp_extract(b_rest, r"^//([^/?#]*)", 1).alias("b_netloc"),
            F.regexp_extract(r_rest, r"^//([^/?#]*)", 1).alias("r_netloc"),
            b_path.alias("b_path"),
            F.regexp_extract(b_rest, r"^(?://[^/?#]*)?[^?#]*(\?[^#]*)?", 1).alias("b_query"),
            F.regexp_extract(r_rest, r"^(?://[^/?#]*)?([^?#]*)", 1).alias("r_path"),
            # An empty query or fragment marker is dropped when the URL is rebuilt.
            F.when(r_query == "?", F.lit("")).otherwise(r_query).alias("r_query"),
            F.when(r_frag == "#", F.lit("")).otherwise(r_frag).alias("r_frag"),
            F.regexp_replace(b_path, r"[^/]*$", "").alias("base_dir"),
        )

    def merge_path(p: Column) -> Column:
        rooted = p["r_path"].startswith("/")
        merged = F.when(rooted, F.split(p["r_path"], "/")).otherwise(F.split(F.concat(p["base_dir"], p["r_path"]), "/"))
        return p.withField("merged", merged).withField("rooted", rooted)

    def clean_path(p: Column) -> Column:
        merged = p["merged"]
        n = F.size(merged)
        # Inside a merged relative path, empty segments between others are dropped.
        cleaned = F.when(p["rooted"] | (n <= 2), merged).otherwise(
            F.concat(
                F.slice(merged, 1, 1),
                F.filter(F.slice(merged, 2, F.greatest(n - 2, F.lit(0))), lambda s: s != ""),
                F.slice(merged, -1, 1),
            )
        )
        return p.withField("path", _remove_dots(cleaned))

    def assemble(p: Column) -> Column:
        path = p["path"]
        path = F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path))
        prefix = F.concat(p["b_scheme"], F.lit("://"), p["b_netloc"])
        same_scheme = (p["r_scheme"] == "") | (F.lower(p["r_scheme"]) == F.lower(p["b_scheme"]))
        relative_ok = F.lower(p["b_scheme"]).isin(*_RELATIVE_SCHEMES)
        return (
            # A link with a scheme of its own stays as it is written.
            F.when(~same_scheme | ~relative_ok, r0)
            .when(
                p["r_netloc"] != "",
                F.concat(p["b_scheme"], F.lit("://"), p["r_netloc"], p["r_path"], p["r_query"], p["r_frag"]),
            )
            .when(
                p["r_path"] == "",
                F.concat(
                    prefix, p["b_path"], F.when(p["r_query"] != "", p["r_query"]).otherwise(p["b_query"]), p["r_frag"]
                ),
            )
            .otherwise(F.concat(prefix, path, p["r_query"], p["r_frag"]))
        )

    start = F.struct(_clean(_c(base).cast("string")).alias("b"), _clean(_c(ref).cast("string")).alias("r"))
    staged = _let(_let(_let(_let(start, split_scheme), split_parts), merge_path), clean_path)
    b0, r0 = _c(base).cast("string"), _c(ref).cast("string")
    return (
        F.when(r0.isNull(), F.lit(None).cast("string"))
        .when((r0 == "") | b0.isNull() | (b0 == ""), F.coalesce(F.nullif(r0, F.lit("")), b0))
        .otherwise(_let(staged, assemble))
    )
