"""Packing documents into training sequences of a fixed length.

A document longer than a sequence is cut into full pieces and a rest. How many
pieces there are of each length is all that the choice of a packing needs, and that is
one number per length however many documents there are. `plan` fills sequences exactly
where it can: the gap beside a long piece is looked up among the sums of one, two and
three lengths still available. A gap without an exact complement is filled best-fit, by
the sum that leaves the least of it.
The plan names, for each length, which sequences take the first pieces, the next ones
and so on; each piece then finds its place by its rank among those of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.common import settled, slices
from vitrina.llm.tokens import WordEncoder, tokenizer_json
from vitrina.plans.base import table

CAPACITY = 2048
END_ID = 0

PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def complement(gap: int, left: np.ndarray) -> tuple[int, ...] | None:
    """One to three available lengths whose sum is ``gap``, as few and as long as possible."""
    if left[gap]:
        return (gap,)

    def pair(total: int, left: np.ndarray) -> tuple[int, int] | None:
        a = np.arange(total - 1, (total - 1) // 2, -1)
        fits = (left[a] > 0) & (left[total - a] > (a == total - a))
        k = int(fits.argmax()) if len(fits) else 0
        return (int(a[k]), int(total - a[k])) if len(fits) and fits[k] else None

    if two := pair(gap, left):
        return two
    for a in np.flatnonzero(left[: max(0, gap - 1)])[::-1]:
        if 3 * a < gap:
            break
        left[a] -= 1
        two = pair(gap - int(a), left)
        left[a] += 1
        if two:
            return (int(a), *two)
    return None


def nearest(gap: int, left: np.ndarray) -> tuple[int, ...]:
    """One to three available lengths whose sum is ``gap`` or as little below it as possible; none if none fits."""
    lengths = [int(x) for x in np.flatnonzero(left[: gap + 1])]
    within = (1 << gap + 1) - 1
    one = two = three = 0  # bit n is set if so many lengths may sum up to n
    for length in lengths:
        one |= 1 << length
    for length in lengths:
        two |= one << length & within
    for length in lengths:
        three |= two << length & within
    sums = one | two | three
    while sums:
        total = sums.bit_length() - 1
        if found := complement(total, left):
            return found
        sums ^= 1 << total  # it would take a length more often than there are pieces
    return ()


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """How to fill sequences with ``counts[length]`` pieces of each length: (lengths, number of such sequences).

    Every piece is used once, and no sequence exceeds ``capacity``. The longest pieces
    choose first, so that short ones don't fill sequences among themselves while a long
    one still has room for them.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    filled = []
    for length in range(capacity, 0, -1):
        while left[length]:
            rest, held = left.copy(), [length]
            rest[length] -= 1
            while others := nearest(capacity - sum(held), rest):
                held += others
                np.subtract.at(rest, list(others), 1)
            used = left - rest
            n = int((left[used > 0] // used[used > 0]).min())
            left -= n * used
            filled.append((tuple(held), n))
    return filled


def cut(documents: DataFrame, tokenizer: bytes, capacity: int = CAPACITY, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """The pieces of each document: doc_id, piece, start, length, ids_crc32, and with ``keep_ids`` the ids.

    ``documents`` holds doc_id and text; other columns don't matter. A null or empty
    text is a piece of ``end_id`` alone. ``ids`` are little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # It is of this task alone: later steps get the worker without the words and the vocabulary.
        encode, end = WordEncoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
            columns = [*zip(*rows)]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][: 5 + keep_ids]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names[: len(kinds)])

    return documents.select("doc_id", "text").mapInArrow(run, PIECE + ", ids binary" * keep_ids)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with their place: sequence_id and the offset in that sequence.

    ``pieces`` is the result of `cut`. Sequences are gapless from offset 0. Pieces of one
    length are ranked in parts as they lie in the files, so a frequent length is no task of
    its own. The plan sent to the tasks has at most a few entries per length.
    """
    kept = settled(pieces.withColumn("part", F.spark_partition_id()))
    sizes = kept.groupBy("length", "part").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = kept.withColumn("rank", F.row_number().over(within)).join(before, ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("rank") - 1).drop("before", "part")

    counts = {r["length"]: r["n"] for r in kept.groupBy("length").agg(F.count("*").alias("n")).collect()}
    place = _places(plan(counts, capacity))
    fields = pieces.schema.names
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id bigint, offset bigint"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(x).to_numpy() for x in ("length", "rank"))
            found = place(length, rank)
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in fields), *map(pa.array, found)], [*fields, "sequence_id", "offset"])

    return ranked.mapInArrow(run, schema)


def _places(filled: list[tuple[tuple[int, ...], int]]):
    """A function of arrays (length, rank) that gives (sequence_id, offset) by the plan."""
    slots, taken, first = [], {}, 0
    for lengths, n in filled:
        offset = 0
        for length in lengths:
            slots.append((length, taken.get(length, 0), first, offset))
            taken[length] = taken.get(length, 0) + n
            offset += length
        first += n
    slots.sort()
    length, rank, sequence, offset = np.array(slots, np.int64).reshape(-1, 4).T
    key = (length << 48) + rank

    def place(lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(key, (lengths.astype(np.int64) << 48) + ranks, "right") - 1
        return sequence[at] + ranks - rank[at], offset[at]

    return place


def sequences(packed: DataFrame) -> DataFrame:
    """Packed sequences as rows: sequence_id, ids, and the documents' ids and offsets in order.

    ``packed`` is the result of `pack` over pieces with their ids. No sequence exceeds the capacity.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda held, x: F.concat(held, x["ids"]))
    return grouped.select("sequence_id", ids.alias("ids"), F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias("offsets"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of 2048 tokens, a row per piece."""
    return pack(cut(table(spark, tables_dir, "documents"), tokenizer_json()))
