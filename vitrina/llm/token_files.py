"""Token files: documents' token ids in word-aligned blocks.

A file is a Parquet file whose rows are blocks. A block holds whole documents, about
`BLOCK_IDS` ids unless one document is longer, as 64-bit words: the top four bits choose how many ids of how many bits share the other
sixty. An id that needs more than sixty bits is an escape: its word holds its index
in a list of plain 64-bit values after the words. With the offsets of the documents
in the block, a reader decodes a block with a few array operations and cuts out any of them.

Rows have ``shard`` and ``before``, the number of ids before it in the shard, ``n_ids``, ``ids`` (the coded words),
and ``doc_ids`` and ``doc_starts`` (the documents and the index of their first id there).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.common import slices
from vitrina.llm.tokens import encoder, tokenizer_json
from vitrina.plans.base import table, work_dir

BLOCK_IDS = 1 << 16
END_ID = 1

#: (ids in a word, bits of each) by selector; selector 0 marks an escape.
LAYOUTS = [(1, 60), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]

_COUNTS = np.array([n for n, _ in LAYOUTS])

BLOCK = "shard int, before bigint, n_ids int, ids binary, doc_ids array<bigint>, doc_starts array<int>"


def sizes(values: np.ndarray) -> np.ndarray:
    """The fewest bits of a layout that hold each value, and 64 where none does."""
    out = np.full(len(values), 64, np.uint8)
    for bits in sorted({b for _, b in LAYOUTS}, reverse=True):
        np.copyto(out, bits, where=values < np.uint64(1 << bits))
    return out


#: `sizes` of the ids that vocabularies mostly have.
_SIZES = sizes(np.arange(1 << 16, dtype=np.uint64))


def pack_words(values: np.ndarray) -> bytes:
    """Codes unsigned 64-bit integers; each word takes as many as fit."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    padded = np.concatenate([values, np.zeros(60, np.uint64)])
    size = _SIZES[padded] if n and values.max() < len(_SIZES) else sizes(padded)
    chosen = np.zeros(n, np.uint8)
    for selector in range(len(LAYOUTS) - 1, 0, -1):
        count, bits = LAYOUTS[selector]
        fits = size <= bits
        if not fits[:n].any():
            continue
        have = 1  # fits[i] tells of the next `have` values
        while have < count:
            more = min(have, count - have)
            fits = fits[:-more] & fits[more:]
            have += more
        np.copyto(chosen, selector, where=fits[:n])
    step = _COUNTS[chosen]
    starts, at, steps = [], 0, step.tolist()
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    selectors = chosen[starts].astype(np.int64)
    out = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        count, bits = LAYOUTS[selector]
        if selector == 0:
            out[mine] = np.arange(len(mine), dtype=np.uint64)
            continue
        for i in range(count):
            out[mine] |= padded[starts[mine] + i] << np.uint64(i * bits)
    return np.concatenate([np.array([len(out)], np.uint64), out, values[starts[selectors == 0]]]).astype("<u8").tobytes()


def unpack_words(coded: bytes, n: int) -> np.ndarray:
    """The ``n`` integers that `pack_words` coded."""
    data = np.frombuffer(coded, "<u8")
    coded_words, escapes = data[1 : 1 + int(data[0])], data[1 + int(data[0]) :]
    selectors = (coded_words >> np.uint64(60)).astype(np.int64)
    counts = _COUNTS[selectors]
    at = np.cumsum(counts) - counts
    out = np.zeros(n + 60, np.uint64)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        count, bits = LAYOUTS[selector]
        if selector == 0:
            out[at[mine]] = escapes[(coded_words[mine] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        for i in range(count):
            out[at[mine] + i] = (coded_words[mine] >> np.uint64(i * bits)) & np.uint64((1 << bits) - 1)
    return out[:n]


def write_token_files(documents: DataFrame, path: str, tokenizer: bytes, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Writes every document's ids, each followed by ``end_id``, in ascending doc_id order to the new folder ``path``.

    ``documents`` holds doc_id and text; a null or empty text is ``end_id`` alone, a null
    doc_id comes first, and rows that share a doc_id are documents of their own. Each shard
    is one range of doc_id. Spark writes the files, so ``path`` may be in any store it
    knows, and a failed task's files don't count.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        held, size, starts, doc_ids, shard, before = [], 0, [], [], 0, 0

        def made() -> pa.RecordBatch:
            coded = pack_words(np.frombuffer(b"".join(held), "<u4"))
            columns = [[shard], [before], [size], [coded], [doc_ids], [starts]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in slices(batches):
            shard = batch.column("shard")[0].as_py()
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                held.append(encode(text) + end)
                starts.append(size)
                doc_ids.append(doc_id)
                size += len(held[-1]) // 4
                if size >= block_ids:
                    yield made()
                    held, size, starts, doc_ids, before = [], 0, [], [], before + size
        if size:
            yield made()

    integers = pa.list_(pa.int32())
    schema = pa.schema({"shard": pa.int32(), "before": pa.int64(), "n_ids": pa.int32(), "ids": pa.binary(), "doc_ids": pa.list_(pa.int64()), "doc_starts": integers})
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(run, BLOCK)
    blocks.write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The blocks in ``path`` with ``first_id``, the number of ids in all blocks before."""
    blocks = spark.read.parquet(path)
    # One row per shard, that is per file; the ids stay where they are.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    shards = shards.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shard_at"))
    return blocks.join(F.broadcast(shards), "shard").withColumn("first_id", F.col("shard_at") + F.col("before")).drop("shard_at")


def read_documents(blocks: DataFrame, keep_ids: bool = False) -> DataFrame:
    """A row per document of ``blocks``: doc_id, start, n_tokens, ids_crc32 and, with ``keep_ids``, its ids.

    ``blocks`` come from `read_token_files`; ``start`` counts the ids of all documents
    before, and the checksum and ids take little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_words(row["ids"], row["n_ids"]).astype("<u4").tobytes()
                starts = row["doc_starts"]
                parts = [ids[4 * a : 4 * b] for a, b in zip(starts, [*starts[1:], row["n_ids"]])]
                columns = [row["doc_ids"], [row["first_id"] + x for x in starts], [len(x) // 4 for x in parts], [zlib.crc32(x) for x in parts], parts]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    kinds = [*[pa.int64()] * 4, pa.binary()][: 4 + keep_ids]
    names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: 4 + keep_ids]
    return blocks.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids binary" * keep_ids)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents to token files and returns each one's place, length and checksum as read back."""
    path = work_dir(spark, "token_files")
    write_token_files(table(spark, tables_dir, "documents"), path, tokenizer_json())
    return read_documents(read_token_files(spark, path))
