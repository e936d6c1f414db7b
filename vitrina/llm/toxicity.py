"""Toxic passages and the toxicity of whole documents.

Each word has a score: how much likelier it is in toxic documents, as the log-odds
ratio under a Dirichlet prior that follows the word's overall frequency. Words without
a clear tendency cost a little, so a passage pays only where toxic words lie close together. One linear scan
finds all maximal-scoring passages of a text. How high a passage scores by chance
in a text of that length follows an extreme-value law; what a document's passages
score beyond it is its evidence, which a logistic curve turns into a probability.

A word that is rare as such is known by its beginning, so that inflected and compound
forms share what is learned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from vitrina.llm.common import labelled_sample, quoted, slices
from vitrina.llm.quality_classifier import fit_logistic
from vitrina.llm.words import NO_LETTERS, Words, words
from vitrina.plans.base import table

#: Labelled documents that the word scores are learned from, at most.
SAMPLE = 20_000
#: Word forms with scores of their own, at most: those of the clearest tendency.
FORMS = 50_000
#: Lengths in bytes of the beginnings that count as forms besides the whole word.
BEGINNINGS = (6, 5, 4)
#: Standard errors by which a form's log-odds ratio must differ from 0.
CLEAR = 3.5
#: Weight of the prior, as a share of the sample.
PRIOR = 0.1
#: What a word without a tendency takes off a passage's score.
COST = 0.1


@dataclass(frozen=True)
class WordScores:
    form: np.ndarray  #: hashes in ascending order
    score: np.ndarray
    rate: float  #: the extreme-value law's scale for clean text
    per_word: float = 1.0  #: chance passages for each word, at score 0
    curve: tuple[float, float] = (0.0, 1.0)  #: of the probability over the evidence


def forms(found: Words) -> list[np.ndarray]:
    """Hashes of each word's forms, the most specific first."""
    return [found.hash, *(found.beginnings(k) for k in BEGINNINGS)]


def passages(found: Words, scores: WordScores) -> list[list[tuple[int, int, float]]]:
    """For each text, its maximal-scoring passages in order: (first word, word after the last, score)."""
    value = np.full(len(found.hash), -COST)
    if len(scores.form):
        for form in reversed(forms(found)):
            at = np.minimum(np.searchsorted(scores.form, form), len(scores.form) - 1)
            known = scores.form[at] == form
            value[known] = scores.score[at[known]]
    total = np.concatenate([[0.0], np.cumsum(value)])
    up = np.flatnonzero(value > 0)
    of = np.searchsorted(found.first, up, "right") - 1
    out: list[list[tuple[int, int, float]]] = [[] for _ in range(len(found.first) - 1)]
    for mine, text in zip(np.split(up, np.flatnonzero(np.diff(of)) + 1), np.unique(of).tolist()):
        out[text] = maximal(mine.tolist(), total)
    return out


def maximal(up: list[int], total: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs, given where the positive scores are and the running total before each position.

    ``held`` has (start, end, total before, total after, the last earlier run that began
    lower). Each step goes along those links, so the whole takes linear time.
    """
    held: list[tuple[int, int, float, float, int]] = []
    for at in up:
        start, end, low, high = at, at + 1, float(total[at]), float(total[at + 1])
        while True:
            k = len(held) - 1
            while k >= 0 and held[k][2] >= low:
                k = held[k][4]
            if k < 0 or held[k][3] >= high:
                held.append((start, end, low, high, k))
                break
            start, low = held[k][0], held[k][2]
            del held[k:]
    return [(start, end, high - low) for start, end, low, high, _ in held]


def _form_counts(sample: DataFrame) -> DataFrame:
    """form, toxic and clean: how many of the sample's documents have it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = words(batch.column("text").to_pylist(), NO_LETTERS)
            toxic = batch.column("label").to_numpy()[found.texts()] > 0
            every = np.concatenate(forms(found))
            key = np.tile(found.texts(), 1 + len(BEGINNINGS)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ every
            once = np.unique(key, return_index=True)[1]
            form, of = np.unique(every[once], return_inverse=True)
            n, hits = np.bincount(of, minlength=len(form)), np.bincount(of, np.tile(toxic, 1 + len(BEGINNINGS))[once], len(form))
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (form.view(np.int64), hits, n - hits)], ["form", "toxic", "clean"])

    parts = sample.mapInArrow(run, "form bigint, toxic bigint, clean bigint")
    return parts.groupBy("form").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn(documents: DataFrame, labels: DataFrame, most: int = SAMPLE) -> WordScores:
    """Word scores from ``most`` labelled documents at most (label ``toxic``, 0 or 1).

    Copies of a text with the same label count once. If one of the labels is missing, no
    word has a score and every document gets the share of toxic ones.
    """
    sample = labelled_sample(documents, labels, "toxic", most).dropDuplicates(["text", "label"]).select("doc_id", "text", "label")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy((F.col("label") > 0).alias("toxic")).count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    if not toxic or not clean:
        return WordScores(np.empty(0, np.uint64), np.empty(0), 1.0, 1.0, (float(np.log((toxic + 0.5) / (clean + 0.5))), 1.0))

    prior, weight = PRIOR * (F.col("toxic") + F.col("clean")), PRIOR * (toxic + clean)
    in_toxic, in_clean = F.col("toxic") + prior, F.col("clean") + prior
    ratio = F.log(in_toxic / (toxic + weight - in_toxic)) - F.log(in_clean / (clean + weight - in_clean))
    tendency = F.col("ratio") / F.sqrt(1 / in_toxic + 1 / in_clean)
    counted = _form_counts(sample).where(F.col("toxic") + F.col("clean") > 2).withColumn("ratio", ratio).withColumn("tendency", tendency)
    clear = counted.where(F.abs("tendency") >= CLEAR).orderBy(F.abs("tendency").desc(), "form").limit(FORMS)
    rows = clear.select("form", "ratio", (F.col("clean") + prior).alias("clean")).toPandas()
    form = rows["form"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(form)
    score = rows["ratio"].to_numpy(float)[order]
    share = rows["clean"].to_numpy(float)[order] / (clean + weight)
    raw = WordScores(form[order], score, _rate(score, share / 100))
    return _calibrated(raw, sample)


def _rate(score: np.ndarray, share: np.ndarray) -> float:
    """The positive root r of: mean of exp(r * score) = 1, over the words of clean text."""
    rest = max(0.0, 1 - share.sum())
    low, high = 0.0, 20.0
    for _ in range(60):
        r = (low + high) / 2
        low, high = (low, r) if (share * np.exp(r * score)).sum() + rest * np.exp(-r * COST) > 1 else (r, high)
    return max(low, 0.05)


def _calibrated(scores: WordScores, sample: DataFrame) -> WordScores:
    """Fits how many passages chance makes in clean text, and the curve over the evidence."""
    rows = _evidence(sample, scores).select("label", "n_words", "scores").toPandas()
    toxic = (rows["label"] > 0).to_numpy(float)
    chance = sum((scores.rate * np.asarray(x) >= 1).sum() for x in rows["scores"][toxic == 0])
    per_word = float((chance + 1) * np.e / max(1, rows["n_words"][toxic == 0].sum()))
    scores = WordScores(scores.form, scores.score, scores.rate, per_word)
    x = np.array([beyond_chance(s, n, scores) for s, n in zip(rows["scores"], rows["n_words"])])
    constant, slope = fit_logistic(np.minimum(x, EVIDENCE)[:, None], toxic, ridge=0.1)
    return WordScores(scores.form, scores.score, scores.rate, per_word, (float(constant), float(max(slope, 0.0))))


#: More evidence than this makes no difference.
EVIDENCE = 12.0


def beyond_chance(passage_scores: Iterable[float], n_words: int, scores: WordScores) -> float:
    """What the passages score beyond the extreme-value law's expectation for a clean text of that length."""
    expected = np.log(max(scores.per_word * max(n_words, 1), 1e-9))
    return float(sum(max(0.0, scores.rate * s - max(expected, 0.0)) for s in passage_scores))


def _evidence(documents: DataFrame, scores: WordScores) -> DataFrame:
    """label, n_words and the passages' scores of each document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = words(batch.column("text").to_pylist(), NO_LETTERS)
            each = [[s for *_, s in x] for x in passages(found, scores)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(np.diff(found.first)), pa.array(each, pa.list_(pa.float64()))], ["label", "n_words", "scores"])

    return documents.mapInArrow(run, "label int, n_words bigint, scores array<double>")


def scored(documents: DataFrame, scores: WordScores) -> DataFrame:
    """``documents`` with score (0 to 1) and ``passages``: start and end in code points, and score beyond chance.

    ``documents`` holds text and any other columns; one named score or passages is replaced.
    Null and empty texts have no passages and the score of a text without evidence.
    """
    rest = [f for f in documents.schema if f.name not in ("score", "passages")]
    spans_type = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType()), StructField("score", DoubleType())]))
    schema = StructType([*rest, StructField("score", DoubleType()), StructField("passages", spans_type)])
    passage = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = words(batch.column("text").to_pylist(), NO_LETTERS)
            evidence, spans = np.zeros(batch.num_rows), []
            for i, each in enumerate(passages(found, scores)):
                n, begin, own = int(found.first[i + 1] - found.first[i]), found.text_at[i], []
                for a, b, s in each:
                    if (over := beyond_chance([s], n, scores)) > 0:
                        evidence[i] += over
                        at = [int(np.count_nonzero(found.data[begin:x] & 0xC0 != 0x80)) for x in (found.start[a], found.end[b - 1])]
                        own.append({"start": at[0], "end": at[1], "score": over})
                spans.append(own)
            constant, slope = scores.curve
            score = 1 / (1 + np.exp(-(constant + slope * np.minimum(evidence, EVIDENCE))))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), pa.array(score), pa.array(spans, passage)], [*(f.name for f in rest), "score", "passages"])

    return documents.select(*(quoted(f.name) for f in rest)).mapInArrow(run, schema)


def held_out() -> Column:
    """Whether a document is kept from the learning: a fifth of all, by the checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents scored by what the labelled ones outside the held-out fifth teach."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    scores = learn(documents, table(spark, tables_dir, "labels").where(~held_out()))
    found = scored(documents, scores)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
