"""From raw documents to packed training sequences.

`STAGES` lists the steps in order. Each takes (spark, docs, tables_dir) and returns a
table that is written and becomes the next step's ``docs``. All but the last keep the columns
of ``docs`` as they are, whatever else those hold, and drop whole documents only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.llm import decontaminate, jaccard_join, packing, quality_rules, toxicity
from vitrina.llm.tokens import tokenizer_json
from vitrina.plans.base import table, work_dir


def _named(docs: DataFrame) -> DataFrame:
    """``docs`` with numbers for names, but for text and doc_id, so that no name clashes with an operator's or needs quoting."""
    return docs.toDF(*(c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)))


def _kept(judged: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``judged``, made from `_named`, in the columns of ``docs``."""
    return judged.select(*_named(docs).columns).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score under 0.5 for toxicity; each row is judged by its own text, null and empty ones are clean."""
    scores = toxicity.learn(docs, table(spark, tables_dir, "labels"))
    return _kept(toxicity.scored(_named(docs), scores).where("score < 0.5"), docs)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rules and the learned ones; null and empty texts don't."""
    rules = quality_rules.learned_rules(docs, table(spark, tables_dir, "labels"))
    return _kept(quality_rules.judged(_named(docs), rules, keep_text=True).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of documents that share four fifths of their five-word shingles the one with the smallest doc_id.

    Rows without a doc_id stay, and rows that share one stay or go together.
    """
    surplus = jaccard_join.near_duplicates(docs, size=5, percent=80).where("component_id < doc_id")
    return _kept(_named(docs).join(surplus.select("doc_id"), "doc_id", "left_anti"), docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item; rows that share a doc_id stay or go together."""
    leaks = decontaminate.contaminated(docs, table(spark, tables_dir, "benchmark"))
    return _kept(_named(docs).join(leaks.select("doc_id"), "doc_id", "left_anti"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents cut into pieces with their place in sequences of 2048 tokens."""
    return packing.pack(packing.cut(docs, tokenizer_json()))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark copies", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies `STAGES` to the documents in ``tables_dir``; returns the last one's result."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        path = work_dir(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
