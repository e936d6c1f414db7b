"""Documents that contain benchmark items, exactly or with some words changed.

A random walk over a text's words (the CGK embedding) turns edit distance into Hamming
distance: each step writes down the word it stands on and moves on or stays, as a random bit
for that step and word says. After an insertion or deletion two walks soon fall into step
again. So a few sampled steps form a hash key that a passage and its edited copy
often share. Repeated with fresh randomness, this reaches the target recall. The walks
of all windows of a text advance together, one array operation for each step.

Windows have the items' sizes, in classes; the walk of a class goes as far as its smallest
items. An item has keys from all words on from which the walk stays inside it, so a copy is
found by any part that is left of it. Where a document and an item have a key in common, the
word-level edit distance between the item and the passage around that place decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import join_ids, settled, slices
from vitrina.llm.words import NO_LETTERS, Words, mixed, words
from vitrina.plans.base import table

#: A passage with at most this share of an item's words edited is a copy of it.
EDITS = 0.25
#: Copies with as many edits as allowed, anywhere in the item, are found with this probability or better.
RECALL = 0.95
#: Steps that make a key.
SAMPLED = 4
#: Random copies of each size that the number of keys is derived from, and the most keys.
TRIALS, MOST_REPEATS = 200, 64
#: Walks that advance together, so that what they read stays in the processor's cache.
_TOGETHER = 1 << 14
#: Least item sizes of the classes, in words; the walk needs no more steps to tell longer items apart.
CLASSES = (1, 2, 3, 5, 8, 12, 18, 27, 40)
#: Size in bits of the filter for windows, and of the parts it is put together from. Beyond some hundred thousand items it lets most windows pass.
FILTER, FILTER_PART = 1 << 26, 1 << 15


def letters(texts: list[str | None]) -> Words:
    """The runs of letters of each text, whatever their case."""
    return words([x and x.lower() for x in texts], NO_LETTERS)


def walk_keys(hashes: np.ndarray, turn: int, classes: Iterable[int]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each class, the key of the walk from every word on, under the randomness of ``turn``, and how many words on its last sampled step is."""
    classes = sorted(classes)
    chosen = {c: set(np.random.default_rng((turn, c)).choice(CLASSES[c], min(SAMPLED, CLASSES[c]), replace=False).tolist()) for c in classes}
    last = CLASSES[classes[-1]]
    word = np.concatenate([mixed(hashes + np.uint64(turn + 1)), np.zeros(last + 1, np.uint64)])
    keys = {c: (np.full(len(hashes), 1 + c + len(CLASSES) * turn, np.uint64), np.zeros(len(hashes), np.uint8)) for c in classes}
    for start in range(0, len(hashes), _TOGETHER):
        near = word[start : start + _TOGETHER + last + 1]
        at = np.arange(min(_TOGETHER, len(hashes) - start))
        for step in range(last):
            on = [c for c in classes if step in chosen[c]]
            now = near[at] if on else None
            for c in on:
                key, reach = (x[start : start + _TOGETHER] for x in keys[c])
                key ^= now
                key *= np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(29)
                if step == max(chosen[c]):
                    reach[:] = at - np.arange(len(at))
            at += ((near.view(np.int64) >> step) & 1)[at]
    return keys


def size_class(n_words: int) -> int:
    return int(np.searchsorted(CLASSES, n_words, "right")) - 1


def shared(one: np.ndarray, of_one: np.ndarray, other: np.ndarray, of_other: np.ndarray) -> np.ndarray:
    """Which hashes of ``one`` are also in ``other`` with the same number beside them; ``other`` isn't empty."""
    held, asked = np.sort(mixed(other) + of_other.astype(np.uint64)), mixed(one) + of_one.astype(np.uint64)
    return held[np.searchsorted(held[:-1], asked)] == asked


def edits(item: np.ndarray, passage: np.ndarray) -> int:
    """The least word edits that turn ``item`` into some run of words of ``passage``."""
    row = np.zeros(len(passage) + 1, np.int64)
    steps = np.arange(len(passage) + 1)
    for i, word in enumerate(item, 1):
        new = np.minimum(row + 1, np.concatenate([[i], row[:-1] + (passage != word)]))
        row = np.minimum.accumulate(new - steps) + steps  # words only in the passage
    return int(row.min())


def item_keys(found: Words, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the items under the randomness of ``turn``, and the item that each belongs to."""
    sizes, of = np.diff(found.first), found.texts()
    left = np.repeat(found.first[1:], sizes) - np.arange(len(of))
    own = np.searchsorted(CLASSES, sizes, "right")[of] - 1
    keys, items = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for c, (key, reach) in walk_keys(found.hash, turn, np.unique(own).tolist()).items() if len(of) else ():
        inside = np.flatnonzero((own == c) & (reach < left))
        keys.append(key[inside])
        items.append(of[inside])
    return np.concatenate(keys), np.concatenate(items)


def edited(item: np.ndarray, n: int, r: np.random.Generator) -> np.ndarray:
    """``item`` with ``n`` of its words deleted, replaced or followed by a new one."""
    copies = np.ones(len(item), np.int64)
    at = r.choice(len(item), n, replace=False)
    kind = r.integers(0, 3, n)
    copies[at] = kind
    out = np.repeat(item, copies)
    new = (np.cumsum(copies) - 1)[at[kind > 0]]
    out[new] = r.integers(1, 1 << 63, len(new), dtype=np.uint64)
    return out


@cache
def repeats(most_edits: float = EDITS, recall: float = RECALL) -> int:
    """How many keys of fresh randomness each window needs, so that ``recall`` holds for items of every size.

    This is counted on random items and copies of them with as many edits as ``most_edits`` allows.
    Of sizes with the same walk and number of edits the least is the hardest, as it has the fewest
    keys; items much longer than the longest walk are found more easily.
    """
    r = np.random.default_rng(0)
    hardest = [n for n in range(1, CLASSES[-1] + CLASSES[-1] // 2) if n in CLASSES or int(most_edits * n) > int(most_edits * (n - 1))]
    sizes = np.repeat(hardest, TRIALS)
    items = [r.integers(1, 1 << 63, n, dtype=np.uint64) for n in sizes]
    # Other words follow each copy, as in a document.
    copies = [np.concatenate([edited(x, int(most_edits * len(x)), r), r.integers(1, 1 << 63, CLASSES[-1], dtype=np.uint64)]) for x in items]
    item_words, copy_words = (Words(None, None, np.concatenate(x), None, None, np.cumsum([0, *map(len, x)]), None) for x in (items, copies))
    of, found = copy_words.texts(), np.zeros(len(sizes), bool)
    for turn in range(MOST_REPEATS):
        key, item = item_keys(item_words, turn)
        for own, _ in walk_keys(copy_words.hash, turn, range(len(CLASSES))).values():
            found[item[shared(key, item, own, of)]] = True
        if found.reshape(-1, TRIALS).mean(1).min() >= recall:
            return turn + 1
    raise ValueError(f"copies with a share of {most_edits} of the words edited have too little in common with the item to find {recall} of them")


def _keys(items: DataFrame, turns: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = letters(batch.column("text").to_pylist())
            for turn in range(turns):
                key, of = item_keys(found, turn)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column("item_id").take(pa.array(of)), pa.array(np.diff(found.first)[of])], ["key", "item_id", "n_words"])

    return items.select("item_id", "text").mapInArrow(run, "key bigint, item_id bigint, n_words bigint").distinct()


def contaminated(documents: DataFrame, items: DataFrame, most_edits: float = EDITS, recall: float = RECALL) -> DataFrame:
    """A row for each document and item it contains: doc_id, item_id, edits, n_words (of the item).

    ``documents`` holds doc_id and text, ``items`` item_id and text. Words are runs of
    letters, whatever their case. An item counts as contained where ``most_edits`` of its words or
    fewer are inserted, deleted or replaced. Exact copies are always found, others with the
    probability ``recall`` or better. Null texts and items without words match nothing.
    """
    turns = repeats(most_edits, recall)
    keys = settled(_keys(items, turns))
    classes = sorted({size_class(n) for n in keys.agg(F.collect_set("n_words")).first()[0]})
    bit = F.pmod("key", F.lit(FILTER))
    parts = keys.groupBy(F.floor(bit / FILTER_PART).alias("part")).agg(F.bitmap_construct_agg(bit % FILTER_PART).alias("bits")).collect()
    packed = np.zeros((FILTER // FILTER_PART, FILTER_PART // 8), np.uint8)
    for part, bits in parts:
        packed[part] = np.frombuffer(bits, np.uint8)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(packed.ravel(), bitorder="little").view(bool)
        for batch in slices(batches):
            found = letters(batch.column("text").to_pylist())
            of = found.texts()
            for turn in range(turns if classes else 0):
                for own, _ in walk_keys(found.hash, turn, classes).values():
                    hit = np.flatnonzero(wanted[(own & np.uint64(FILTER - 1)).astype(np.int64)])
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(of[hit])), pa.array(own[hit].view(np.int64)), pa.array(hit - found.first[of[hit]])], ["doc_id", "key", "at"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            place = {x: i for i, x in enumerate(dict.fromkeys(texts))}
            found = letters(list(place))
            raw, row, passages = found.data.tobytes(), [], []
            for i, (text, n, places) in enumerate(zip(texts, batch.column("n_words").to_pylist(), batch.column("places").to_pylist())):
                first, end = found.first[place[text]], found.first[place[text] + 1]
                at, around = np.sort(places) + first, n + int(most_edits * n)
                apart = np.flatnonzero(np.diff(at) > 2 * around)
                for a, b in zip(at[[0, *(apart + 1)]], at[[*apart, -1]]):
                    a, b = max(first, a - around), min(end, b + around)
                    if a < b:
                        row.append(i)
                        passages.append(raw[found.start[a] : found.end[b - 1]])
            row = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(row), batch.column("found_id").take(row), pa.array(passages, pa.binary()).cast(pa.string())], ["doc_id", "found_id", "passage"])

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "passage"):
            one, other = (letters(batch.column(c).to_pylist()) for c in ("item", "passage"))
            of, sizes = one.texts(), np.diff(one.first)
            # Each word of the item that the passage lacks takes an edit, so most pairs need no more than this count.
            lacking = np.bincount(of[~shared(one.hash, of, other.hash, other.texts())], minlength=len(sizes))
            near = np.flatnonzero(lacking <= most_edits * sizes)
            found = [edits(one.hash[one.first[i] : one.first[i + 1]], other.hash[other.first[i] : other.first[i + 1]]) for i in near]
            row = pa.array(near)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(row), batch.column("item_id").take(row), pa.array(found, pa.int64()), pa.array(sizes[near])], ["doc_id", "item_id", "edits", "n_words"])

    texts = documents.select("doc_id", "text")
    hits = texts.mapInArrow(search, "doc_id bigint, key bigint, at bigint").join(keys, "key")
    places = hits.groupBy(F.col("doc_id").alias("in_id"), F.col("item_id").alias("found_id")).agg(F.max("n_words").alias("n_words"), F.collect_set("at").alias("places"))
    passages = join_ids(texts, places, F.expr("doc_id <=> in_id")).drop("in_id").mapInArrow(cut, "doc_id bigint, found_id bigint, passage string")
    pairs = passages.join(items.select("item_id", F.col("text").alias("item")), F.expr("item_id <=> found_id")).select("doc_id", "item_id", "item", "passage")
    judged = pairs.mapInArrow(verify, "doc_id bigint, item_id bigint, edits bigint, n_words bigint")
    return judged.where((F.col("edits") <= most_edits * F.col("n_words")) & (F.col("n_words") > 0)).groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"), F.max("n_words").alias("n_words"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, over all documents."""
    return contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
