"""Allowing and blocking pages by host and path rules.

A host's labels in reverse order make a key under which a host and all its subdomains are
one interval, and intervals either nest or don't touch. URLs and rules are dealt out by
ranges of that key and sorted; a sweep over each range keeps a stack of the rules whose
interval is open. A rule whose interval reaches into several ranges goes to each of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What stands between the host and the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(name: Column) -> Column:
    """``www.example.org`` as ``org.example.www.``: a domain's key begins the keys of all its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(name, r"\.")), "."), F.lit("."))


def judged(urls: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """``urls`` with host, path, the deciding rule (null if none) and the verdict.

    ``urls`` holds url and any other columns; those named like a new one are replaced.
    ``rules`` holds host, path and verdict. A rule fits its host and all subdomains where the
    path begins with the rule's; the longest fitting rule decides, and of equal ones a
    blocking one. URLs that no rule fits, null ones among them, get ``otherwise``. Rules
    without a host fit nothing. A busy host's rows are spread over the ranges its key
    fills. A task holds the rules of one host and its parent domains at a time.
    """
    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    rows = urls.select(*(F.col(f"`{c}`") for c in kept)).withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    rows = rows.select(host_key(F.col("host")).alias("key"), F.struct("*").alias("row")).withColumn("spread", F.xxhash64("row.url", F.col(f"row.`{kept[0]}`")))
    ranges = rows.select("key", "spread").repartitionByRange("key", "spread").groupBy(F.spark_partition_id()).agg(F.min("key"))
    cuts = np.array(sorted(r[1] for r in ranges.collect())[1:], object)  # one short string per partition

    own = rules.where(F.coalesce("host", F.lit("")) != "").select(
        host_key(F.translate("host", _UPPER, _LOWER)).alias("key"),
        F.struct(F.coalesce("path", F.lit("")).alias("path"), F.concat(F.col("host"), F.coalesce("path", F.lit(""))).alias("text"), "verdict").alias("rule"),
    )
    dealt = _dealt(rows, cuts).unionByName(_covering(own, cuts), allowMissingColumns=True)
    # Rules come before the URLs of the same key.
    ordered = dealt.repartition("part").sortWithinPartitions("part", "key", F.col("rule").isNull())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, stack = None, []
        for batch in batches:
            found, verdicts, at = [], [], []
            paths = batch.column("row").field("path").to_pylist()
            for i, (in_part, key, rule) in enumerate(zip(*(batch.column(x).to_pylist() for x in ("part", "key", "rule")))):
                if in_part != part:
                    part, stack = in_part, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if rule:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, {}))
                    known = stack[-1][1].get(rule["path"])
                    if known is None or rule["verdict"] == BLOCK:
                        stack[-1][1][rule["path"]] = (rule["text"], rule["verdict"])
                    continue
                text, verdict = deciding(stack, paths[i]) or (None, otherwise)
                found.append(text)
                verdicts.append(verdict)
                at.append(i)
            rows_ = batch.column("row").take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows_.flatten(), pa.array(found, pa.string()), pa.array(verdicts, pa.string())], [*(f.name for f in rows_.type), "rule", "verdict"])

    fields = rows.schema["row"].dataType.fields
    return ordered.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "rule string", "verdict string"]))


def deciding(stack: list[tuple[str, dict[str, tuple[str, str]]]], url_path: str) -> tuple[str, str] | None:
    """Of the open hosts' rules, the longest whose path begins ``url_path``."""
    best = None
    for _, rules in stack:
        ends = range(len(url_path) + 1) if len(url_path) < len(rules) else {len(p) for p in rules}
        fits = [rules[url_path[:n]] for n in ends if n <= len(url_path) and url_path[:n] in rules]
        for rule in fits:
            if best is None or (len(rule[0]), rule[1]) > (len(best[0]), best[1]):
                best = rule
    return best


def _dealt(rows: DataFrame, cuts: np.ndarray) -> DataFrame:
    """The range of each row; a key that fills several ranges is spread over them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.array(batch.column("key").to_pylist(), object)
            first, last = np.searchsorted(cuts, keys, "left"), np.searchsorted(cuts, keys, "right")
            part = first + batch.column("spread").to_numpy() % (last - first + 1)
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), batch.column("key"), batch.column("row")], ["part", "key", "row"])

    return rows.mapInArrow(run, f"part bigint, key string, row {rows.schema['row'].dataType.simpleString()}")


def _covering(rules: DataFrame, cuts: np.ndarray) -> DataFrame:
    """Each rule once for every range that its interval reaches."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_pylist()
            first = np.searchsorted(cuts, np.array(keys, object), "left")
            last = np.searchsorted(cuts, np.array([k[:-1] + "/" for k in keys], object), "left")  # "/" follows "."
            at = np.repeat(np.arange(len(keys)), last - first + 1)
            part = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)])
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), batch.column("key").take(pa.array(at)), batch.column("rule").take(pa.array(at))], ["part", "key", "rule"])

    return rules.mapInArrow(run, f"part bigint, key string, rule {rules.schema['rule'].dataType.simpleString()}")
