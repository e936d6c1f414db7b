"""How much the sources of a language differ in the words they use.

A text's bytes go through one table that lowers A-Z and blanks all other ASCII but a-z; what
is then between blanks are its terms, runs of letters of any script. A counter per document gives
how often each term occurs; only these sparse counts leave the task, summed per source.
Shares are whole numbers in steps of a billionth, so all results are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.common import settled, slices
from vitrina.plans.base import table

#: Documents of a language that a term must be in.
LEAST_DOCUMENTS = 30
#: Occurrences that each term has in each source to begin with.
PRIOR = 5
#: A share of 1.
WHOLE = 1_000_000_000
#: Terms listed per source, at most.
TOP = 50

#: Lower-cases A-Z and blanks all other ASCII but a-z.
TERMS = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))

#: Distinct terms of documents that a task gathers before it sums them up.
HELD_TERMS = 1 << 20
#: Numbers in the matrix of terms by sources that a task compares at once.
MATRIX_CELLS = 1 << 18


def term_counts(documents: DataFrame) -> DataFrame:
    """lang, source, term, count and documents: the occurrences of each term in each source, and how many texts it is in.

    A null lang, source or text counts as ''. Terms are binary, in UTF-8.
    """

    def summed(groups: list[tuple[int, int]], keys: list[tuple[str, str]], terms: list[bytes], counts: list[int]) -> pa.RecordBatch:
        of = np.repeat(np.array([g for g, _ in groups], np.int32), [n for _, n in groups])
        rows = pa.table({"of": of, "term": pa.array(terms, pa.binary()), "count": pa.array(counts, pa.int64())})
        sums = rows.group_by(["of", "term"]).aggregate([("count", "sum"), ("count", "count")]).combine_chunks()
        columns = [sums.column(x).combine_chunks() for x in ("of", "term", "count_sum", "count_count")]
        lang, source = (pa.array([k[i] for k in keys], pa.string()).take(columns[0]) for i in (0, 1))
        return pa.RecordBatch.from_arrays([lang, source, *columns[1:]], ["lang", "source", "term", "count", "documents"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[str, str], int] = {}
        groups, terms, counts = [], [], []
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
                found = Counter(text.translate(TERMS).split())
                groups.append((known.setdefault((lang, source), len(known)), len(found)))
                terms += found.keys()
                counts += found.values()
            if len(terms) >= HELD_TERMS:
                yield summed(groups, list(known), terms, counts)
                known, groups, terms, counts = {}, [], [], []
        if terms:
            yield summed(groups, list(known), terms, counts)

    parts = _named(documents).mapInArrow(run, "lang string, source string, term binary, count bigint, documents bigint")
    return parts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def _named(documents: DataFrame) -> DataFrame:
    return documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))


def _share(count: str, total: str) -> Column:
    """1 + floor(WHOLE * (count + PRIOR) / (total + PRIOR * terms)), exact for any counts; 1 where a language has no terms."""
    exact = f"(cast({count} + {PRIOR} as decimal(20, 0)) * {WHOLE}) div nullif(cast({total} + {PRIOR} * terms as decimal(20, 0)), 0)"
    return F.expr(f"1 + coalesce({exact}, 0)")


def compared(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP) -> DataFrame:
    """lang, source, part, item, value, rank: each source's distance from the others, and what it says more than its language.

    ``documents`` holds lang, source and text. Each language keeps the terms that at least
    ``least_documents`` of its documents have. Part ``pair`` lists all other sources of the
    language with the sum of the differences between the terms' shares; part ``term`` the ``top``
    terms whose share in the source exceeds that in the language most. Greater values come first, then smaller items.
    """
    counts = settled(term_counts(documents))
    kept = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("count").alias("in_lang"))
    kept = settled(kept.where(F.col("documents") >= least_documents).drop("documents"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    used = settled(counts.drop("documents").join(kept, ["lang", "term"]))
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count("*").alias("own_terms"))
    sources = _named(documents).select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0)
    sources = settled(sources.withColumn("absent", _share("0", "total")))

    shares = used.join(sources, ["lang", "source"]).withColumns({"share": _share("count", "total"), "lang_share": _share("in_lang", "lang_total")})
    more = shares.where("share > lang_share").select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return more.withColumn("rank", rank).where(F.col("rank") <= top).unionByName(distances(shares, sources).withColumn("rank", rank))


def distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """lang, source, part, item, value: for each two sources of a language the sum of their shares' differences.

    ``shares`` has a source's terms that occur, ``sources`` the share of those that don't (absent) and how
    many terms the language has. Tasks compare the sources on some terms each and send a number per pair.
    """
    # A task compares a block of a language's sources with all of them on a part of its terms, so that
    # neither the matrix of terms by sources nor that of the sums grows beyond bounds.
    parts = F.greatest(F.lit(1), F.ceil(F.max("terms") * F.count("*") / MATRIX_CELLS)).cast("int")
    blocks = F.greatest(F.lit(1), F.ceil(F.count("*") * F.count("*") / MATRIX_CELLS)).cast("int")
    langs = sources.groupBy("lang").agg(parts.alias("parts"), blocks.alias("blocks"))

    def each_of(name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(f"{name}s") - 1)).alias(name)

    terms = shares.join(langs, "lang").select("lang", F.pmod(F.xxhash64("term"), "parts").cast("int").alias("part"), each_of("block"), "term", "source", "share")
    absent = sources.join(langs, "lang").select("*", each_of("block")).select("*", each_of("part"))
    absent = absent.select("lang", "part", "block", "source", "absent", (F.pmod(F.xxhash64("source"), "blocks") == F.col("block")).alias("compared"))

    def compare(term_rows: pa.Table, source_rows: pa.Table) -> pa.Table:
        names, lacking, mine = (source_rows.column(x).combine_chunks() for x in ("source", "absent", "compared"))
        mine = np.flatnonzero(mine.to_numpy(zero_copy_only=False))
        terms = term_rows.column("term").combine_chunks().dictionary_encode()
        matrix = np.repeat(lacking.to_numpy()[:, None], len(terms.dictionary), axis=1)
        at = pc.index_in(term_rows.column("source").combine_chunks(), names).to_numpy(zero_copy_only=False)
        matrix[at.astype(np.int64), terms.indices.to_numpy()] = term_rows.column("share").to_numpy()
        sums = [np.abs(matrix - matrix[i]).sum(1) for i in mine]
        n = len(names)
        left, right = names.take(pa.array(np.repeat(mine, n))), names.take(pa.array(np.tile(np.arange(n), len(mine))))
        return pa.table({"lang": pa.repeat(source_rows.column("lang")[0], len(left)), "source": left, "item": right, "value": np.concatenate([np.zeros(0, np.int64), *sums])})

    each = terms.groupBy("lang", "part", "block").cogroup(absent.groupBy("lang", "part", "block")).applyInArrow(compare, "lang string, source string, item string, value bigint")
    return each.where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sources of all documents, compared within each language."""
    found = compared(table(spark, tables_dir, "documents"))
    return found.select("lang", "source", "part", "item", "value", "rank")
