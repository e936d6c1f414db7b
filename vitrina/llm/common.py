"""Steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.session import checkpoint_root

#: Text that a Python task holds at once, besides a single longer text.
SLICE_BYTES = 2 << 20


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Later steps read the files, so neither they nor a lost executor repeat the
    work before. Spark removes the files when nothing refers to them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def quoted(name: str) -> Column:
    """The column of that name, whatever characters it has."""
    return F.col("`" + name.replace("`", "``") + "`")


#: Rows of ids that every task may be sent, at most: some tens of megabytes.
SENT_ROWS = 1_000_000


def sent(ids: DataFrame) -> DataFrame:
    """A settled table of ids, marked to go to every task that joins it if it has at most `SENT_ROWS` rows."""
    return F.broadcast(ids) if ids.limit(SENT_ROWS + 1).count() <= SENT_ROWS else ids


def join_ids(df: DataFrame, ids: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """``df`` joined with a table of ids, which goes to every task if it has at most `SENT_ROWS` rows.

    Wide rows of ``df`` then stay where they are. A longer table is joined by shuffling both.
    """
    return df.join(sent(settled(ids)), on, how)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches so that each holds about ``limit`` bytes of ``column`` at most.

    A single value that is longer stays whole.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, label) of about ``most`` labelled documents at most, the same ones on each run.

    ``labels`` holds doc_id and ``label``; rows without either are left out, and
    repeated labels of a document count once (the greatest). Documents are chosen by
    a hash of their id, so the sample doesn't depend on how the rows are stored.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return documents.select("doc_id", "text").join(chosen, "doc_id")
