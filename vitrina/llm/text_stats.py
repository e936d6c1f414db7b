"""Counts that describe a text, for the quality operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vitrina.llm.common import quoted, slices
from vitrina.llm.words import WHITE_SPACE, words

_SPACES = WHITE_SPACE.decode()

#: Byte classes: n_<name> is how many of them a text has.
CLASSES = {
    "symbols": b"#*$%&|<>",
    "capitals": bytes(range(65, 91)),
    "digits": b"0123456789",
    "marks": b"!?",
    "stops": b".,;:",
    "bars": b"|\\/_=~^",
}
COUNTS = ["n_words", "word_chars", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_lines", *(f"n_{x}" for x in CLASSES)]

#: Shares that a classifier or a rule can look at, by name: (count, what it is divided by).
SHARES = {
    "symbols_per_char": ("n_symbols", "word_chars"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "digits_per_char": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "bars_per_word": ("n_bars", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def counts(texts: list[str | None]) -> dict[str, np.ndarray]:
    """`COUNTS` of each text; None counts as empty.

    Words are runs without white space, and word_chars their code points. n_dup_lines
    counts lines that hold a word and equal an earlier line, n_lines those that hold a
    word. n_repeat_words counts the words inside runs of three that occur twice or more.
    """
    found = words(texts, lower=False)
    n = len(texts)

    def per_text(byte: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(byte[found.data])])
        return np.diff(sums[found.text_at])

    points = np.ones(256, np.int64)
    points[[*WHITE_SPACE]] = 0
    points[128:192] = 0  # the later bytes of a code point
    out = {"n_words": np.diff(found.first), "word_chars": per_text(points)}
    for name, chars in CLASSES.items():
        one = np.zeros(256, np.int64)
        one[[*chars]] = 1
        out[f"n_{name}"] = per_text(one)

    lines = [[x for x in (text or "").split("\n") if x.strip(_SPACES)] for text in texts]
    out["n_lines"] = np.array([len(x) for x in lines], np.int64)
    out["n_dup_lines"] = out["n_lines"] - np.array([len(set(x)) for x in lines], np.int64)

    of = found.texts().astype(np.uint64)
    own = found.hash ^ (of * np.uint64(0x9E3779B97F4A7C15))  # equal words of other texts differ
    out["n_distinct_words"] = np.bincount(of[np.unique(own, return_index=True)[1]].astype(np.int64), minlength=n)
    runs, at = found.shingles(3)
    runs = runs ^ (of[at] * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    twice = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(at) else at
    repeated = np.zeros(len(of) + 2, bool)
    for i in range(3):
        repeated[twice + i] = True
    out["n_repeat_words"] = np.bincount(of[repeated[: len(of)]].astype(np.int64), minlength=n)
    return {name: out[name].astype(np.int64) for name in COUNTS}


def with_counts(documents: DataFrame, keep_text: bool = False) -> DataFrame:
    """`COUNTS` of each row of ``documents``, and its other columns; text only with ``keep_text``."""
    rest = [f for f in documents.schema if (keep_text or f.name != "text") and f.name not in COUNTS]
    schema = StructType([*rest, *(StructField(x, LongType()) for x in COUNTS)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = counts(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), *map(pa.array, found.values())], [*(f.name for f in rest), *found])

    given = list(dict.fromkeys([*(f.name for f in rest), "text"]))
    return documents.select(*map(quoted, given)).mapInArrow(run, schema)


def share(name: str) -> Column:
    """One of `SHARES` as a column over `COUNTS`; 0 where there is nothing to divide by."""
    part, whole = SHARES[name]
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
