"""Quality rules learned from labelled documents.

`learn` covers the poor documents one rule at a time. A rule is a conjunction of
thresholds on a text's statistics: it grows by the test that best separates what
is still uncovered, then loses the tests that a held-back part of the sample does
not confirm. The rules, in the order found, become one conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import labelled_sample
from vitrina.llm.text_stats import SHARES, share, with_counts
from vitrina.plans.base import table

#: Labelled documents that the rules are learned from, at most.
SAMPLE = 20_000


@dataclass(frozen=True)
class Test:
    """``share > value``, or ``share <= value`` where not ``above``."""

    name: str
    above: bool
    value: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return x[self.name] > self.value if self.above else x[self.name] <= self.value

    def column(self) -> Column:
        return share(self.name) > self.value if self.above else share(self.name) <= self.value


Rule = tuple[Test, ...]


def covered(rule: Rule, x: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([t.holds(x) for t in rule])


def learn(x: dict[str, np.ndarray], poor: np.ndarray, purity: float = 0.95, least: int = 5, most_tests: int = 4, most_rules: int = 20) -> list[Rule]:
    """Rules, each of which covers ``least`` or more poor documents at ``purity`` or better.

    Two thirds of the sample grow the rules and a third prunes and judges them; a rule
    that fails there ends the search. Without poor documents there are no rules.
    """
    grows = np.arange(len(poor)) % 3 > 0
    left = np.ones(len(poor), bool)
    cuts = {name: np.unique(np.quantile(v, np.linspace(0, 1, 65)[1:-1])) if len(v) else v for name, v in x.items()}
    rules: list[Rule] = []
    while len(rules) < most_rules:
        rule = _grown(x, poor, left & grows, cuts, most_tests)
        rule = _pruned(rule, x, poor, left & ~grows)
        if not rule:
            break
        hit = covered(rule, x) & left
        judged = hit & ~grows
        if poor[hit].sum() < least or poor[hit].mean() < purity or not judged.any() or poor[judged].mean() < purity:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def _grown(x: dict[str, np.ndarray], poor: np.ndarray, use: np.ndarray, cuts: dict[str, np.ndarray], most_tests: int) -> Rule:
    """Adds the test with the greatest gain over the rule so far until only poor documents remain."""
    rule: Rule = ()
    inside = np.flatnonzero(use)
    while len(rule) < most_tests and 0 < poor[inside].sum() < len(inside):
        bad = poor[inside]
        base = np.log2(bad.mean())
        best, gained = None, 0.0
        for name, values in cuts.items():
            where = np.searchsorted(values, x[name][inside], "left")  # values[:where] are below
            n, p = (np.cumsum(np.bincount(where, w, len(values) + 1)[::-1])[::-1] for w in (None, bad))
            for above, all_, hits in ((True, n[1:], p[1:]), (False, n[0] - n[1:], p[0] - p[1:])):
                gain = np.where(hits > 0, hits * (np.log2(np.maximum(hits, 1) / np.maximum(all_, 1)) - base), 0)
                if len(gain) and gain.max() > gained + 1e-9:
                    k = int(gain.argmax())
                    best, gained = Test(name, above, float(values[k])), gain[k]
        if not best:
            break
        rule = (*rule, best)
        inside = inside[best.holds({best.name: x[best.name][inside]})]
    return rule


def _pruned(rule: Rule, x: dict[str, np.ndarray], poor: np.ndarray, use: np.ndarray) -> Rule:
    """The first tests of the rule that do best on the held-back part: (poor - others) / covered."""
    worth = []
    for k in range(1, len(rule) + 1):
        hit = covered(rule[:k], x) & use
        worth.append((2 * poor[hit].mean() - 1) if hit.any() else -1.0)
    return rule[: int(np.argmax(worth)) + 1] if worth else ()


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a document, from 1; null if none does."""
    if not rules:
        return F.lit(None).cast("int")
    out = F
    for i, rule in enumerate(rules, 1):
        out = out.when(F.lit(True) if not rule else _all(rule), i)
    return out


def _all(rule: Rule) -> Column:
    out = rule[0].column()
    for test in rule[1:]:
        out = out & test.column()
    return out


def learned_rules(documents: DataFrame, labels: DataFrame, most: int = SAMPLE) -> list[Rule]:
    """Rules for documents like those labelled quality 0, learned from ``most`` labelled documents at most."""
    sample = with_counts(labelled_sample(documents, labels, "quality", most))
    rows = sample.select("doc_id", "label", *(share(x).alias(x) for x in SHARES)).toPandas().sort_values("doc_id")
    return learn({x: rows[x].to_numpy(float) for x in SHARES}, (rows["label"] == 0).to_numpy())


def judged(documents: DataFrame, rules: list[Rule], keep_text: bool = False) -> DataFrame:
    """Each document's statistics, base_failed, the rejecting ``rule`` (null if none) and kept.

    ``documents`` holds text; its other columns stay, and text with ``keep_text``, unless they are named like a
    statistic. base_failed: under 50 words, or over half of them in repeated runs of three.
    Null and empty texts have no words and fail.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = with_counts(documents, keep_text).withColumns({"base_failed": failed, "rule": verdict(rules)})
    return found.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the statistics the base rules use and whether they are kept."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = judged(documents, learned_rules(documents, table(spark, tables_dir, "labels")))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
