"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Equal sets are one class from the start, however many documents share them. For the
others the join is exact and takes two steps.

*Candidates.* Two sets that are similar enough differ in few shingles. Divide the range of
hashes into about twice as many parts, and they agree fully in half of them. How many classes
have a part is counted over all texts. A class that has half of its parts to itself is similar to no other. The
rest give their rarest parts as signatures, and classes that share one are put together. So
neither a shared passage nor a template makes many candidates, however large the corpus.

*Signature trees.* The sets put together are compared in a tree: a node holds the
OR-combined bitmap of its sets' shingles and their range of sizes. Descending two nodes at
once, a pair of nodes is left as soon as the greatest overlap that its bitmaps allow is too
small, or when all its sets are already linked. What remains is compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.common import sent, settled, slices
from vitrina.llm.components import components
from vitrina.llm.words import mixed, words
from vitrina.plans.base import table

SHINGLE = 4
PERCENT = 85
#: Parts of sets that a task counts at once, about.
BUCKET = 2_000_000
#: Most size ranges that `parts_of` can write down.
RANGES = 128
#: Shingles of the sets that a task compares with each other at once, about.
BLOCK = 2_000_000
LEAF = 32
BITS = 1024


def shingle_sets(texts: list[str | None], size: int = SHINGLE) -> list[np.ndarray]:
    """Each text's different shingles as sorted hashes; a text of fewer words is one shingle, one without words has none."""
    found = words(texts)
    hashes, at = found.shingles(size)
    first = np.searchsorted(at, found.first)
    sets = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
    for i in np.flatnonzero((np.diff(found.first) > 0) & (np.diff(found.first) < size)):
        whole = np.full(1, found.first[i + 1] - found.first[i], np.uint64)
        for word in found.hash[found.first[i] : found.first[i + 1]]:
            whole = mixed(whole + word)
        sets[i] = whole
    return sets


def size_ranges(n: int, percent: int = PERCENT) -> list[int]:
    """Where ranges of set sizes begin, up to the second after that of ``n``; similar sets are in the same range or in neighbouring ones."""
    out = [1]
    while len(out) < 3 or out[-2] <= n:
        out.append(max(out[-1] + 1, int(out[-1] * 1.3), out[-1] * 100 // percent))
    return out


def differences(top: int, percent: int) -> int:
    """In how many shingles two similar sets of up to ``top`` differ at the utmost."""
    return 2 * top * (100 - percent) // (100 + percent)


def parts_of(one: np.ndarray, percent: int = PERCENT) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashes of a set's parts, and what `_candidates` needs to know of each, for each size range with similar sets.

    Similar sets of a range differ in ``most`` shingles at the utmost, and so do their parts. The second array holds the
    range, whether the part is empty, and how many parts there are beyond ``most + 1``. Empty parts are left out
    where the others are enough to have one in common with every similar set.
    """
    starts, out, n = size_ranges(len(one), percent), [], len(one)
    own = int(np.searchsorted(starts, n, "right")) - 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(one + np.uint64(1)))])
    for k in sorted({own, own + 1 if 100 * n >= percent * starts[own + 1] else own}):
        most = differences(starts[k + 1] - 1, percent)
        parts = 2 * most + 1
        edges = np.arange(1, parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts)
        cut = np.concatenate([[0], np.searchsorted(one, edges), [n]])
        begin, end = cut[:-1], cut[1:]
        content = mixed(mixed(sums[end] - sums[begin] + np.uint64(k + 1)) + np.arange(parts, dtype=np.uint64))
        empty = begin == end
        if parts - empty.sum() > most + 1:
            content, empty = content[~empty], empty[~empty]
        out.append((content, (k << 25 | empty.astype(np.int64) << 24 | min(len(content) - most - 1, (1 << 24) - 1)).astype(np.uint32)))
    return out


def signatures(one: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Hashes of which any two sets at ``percent`` similarity share at least one."""
    return np.concatenate([marks for marks, _ in parts_of(one, percent)])


def class_names(sets: list[np.ndarray]) -> np.ndarray:
    """A pair of 64-bit sums for each set; equal sets have equal ones."""
    return np.array([[mixed(x + np.uint64(i)).sum(dtype=np.uint64) for i in (3, 5)] for x in sets], np.uint64).reshape(-1, 2)


def _classes(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles and the class's name (one, two) of each document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text").to_pylist(), size)
            names = class_names(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), *map(pa.array, names.T)], ["doc_id", "n_shingles", "one", "two"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, one bigint, two bigint")


def parts_by_range(found: DataFrame, percent: int) -> np.ndarray:
    """About how many parts there are in each size range; ``found`` has n_shingles of each document."""
    starts = size_ranges(found.agg(F.max("n_shingles")).first()[0] or 0, percent)
    own = F.size(F.filter(F.array(*map(F.lit, starts)), lambda x: x <= F.col("n_shingles"))) - 1
    sets, parts = np.zeros(len(starts), np.int64), np.zeros(RANGES, np.int64)
    for k, n in found.where("n_shingles > 0").groupBy(own).count().collect():
        sets[k] = n
    for k, top in enumerate(starts[1:]):
        # Sets at the upper end of a range have parts in the next one, too.
        parts[k] = sets[max(0, k - 1) : k + 1].sum() * (2 * differences(top - 1, percent) + 1)
    return parts


def _dealt(bucket: np.ndarray, *columns: np.ndarray, alike: tuple[np.ndarray, ...] = ()) -> pa.RecordBatch:
    """The rows of ``columns`` as arrays, one row for each bucket.

    A row for each would take several times the space. Columns in ``alike`` have long runs of equal values; they
    come last and once for each run, after a column of the runs' lengths.
    """
    order = np.argsort(bucket.astype(np.int64), kind="stable")
    there, start = np.unique(bucket[order].astype(np.int64), return_index=True)
    out = [(c[order], start) for c in columns]
    if alike:
        alike = tuple(c[order] for c in alike)
        new = np.zeros(len(order), bool)
        new[start] = True
        for c in alike:
            new[1:] |= c[1:] != c[:-1]
        first = np.flatnonzero(new)
        lengths = np.diff(first, append=len(order)).astype(np.uint32)
        out += [(c, np.searchsorted(first, start)) for c in (lengths, *(c[first] for c in alike))]
    arrays = [pa.array([c[a:b].tobytes() for a, b in zip(at, [*at[1:], len(c)])], pa.binary()) for c, at in out]
    return pa.RecordBatch.from_arrays([pa.array(there), *arrays], ["bucket", *"abcd"[: len(arrays)]])


def _by_bucket(dealt: DataFrame, kinds: list[type], run: Callable[..., pa.RecordBatch | None], schema: str) -> DataFrame:
    """Applies ``run`` to each bucket's number and whole columns."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bucket = [], None

        def done() -> Iterator[pa.RecordBatch]:
            columns = [np.frombuffer(b"".join(x), kind) for x, kind in zip(zip(*held), kinds)]
            held.clear()
            if (out := run(bucket, *columns)) is not None:
                yield out

        for batch in batches:
            for i, b in enumerate(batch.column(0).to_pylist()):
                if b != bucket and held:
                    yield from done()
                bucket = b
                held.append([x[i].as_py() for x in batch.columns[1:]])
            # Else it would stay until the next one is there.
            del batch
        if held:
            yield from done()

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(gather, schema)


def _candidates(documents: DataFrame, total: int | np.ndarray, size: int, percent: int) -> DataFrame:
    """Links (a, b) between classes with a common signature, each to the smallest such; a and b are first halves of names.

    In the order of how many classes have a part, empty ones last, the first part that two similar sets have in common comes
    after none but different ones in either set. So it is among the first ``most + 1`` of both (see `parts_of`), and only
    those of them that other classes have too can be common.

    ``total`` is the number of parts in each size range, or in any at most. Only parts of one range are compared, so each
    range has buckets of its own. A set's parts then go to few of them however large the corpus is, and its name and the
    like, written once in each, take little space there.
    """
    first_bucket = np.cumsum([0, *(1 + np.broadcast_to(total, RANGES) // BUCKET)])
    buckets = np.uint64(first_bucket[-1])

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            sets = [x for x in shingle_sets(batch.column("text").to_pylist(), size) if len(x)]
            names = dict(zip(class_names(sets)[:, 0].tolist(), sets))
            new = [x for x in names if x not in seen]
            seen.update(new)
            if not new:
                continue
            found = [(x, *pair) for x in new for pair in parts_of(names[x], percent)]
            marks, about = (np.concatenate([x[i] for x in found]) for i in (1, 2))
            ids = np.repeat(np.array([x[0] for x in found], np.uint64), [len(x[1]) for x in found])
            # One half of a hash gives the bucket, the other is compared there. Chance matches only add candidates.
            start, end = (first_bucket[(about >> 25) + i].astype(np.uint64) for i in (0, 1))
            yield _dealt(start + (marks >> np.uint64(32)) % (end - start), marks.astype(np.uint32), alike=(ids, about))

    def count(bucket: int, marks: np.ndarray, lengths: np.ndarray, ids: np.ndarray, about: np.ndarray) -> pa.RecordBatch | None:
        order = np.argsort(marks, kind="stable")
        ordered = marks[order]
        same = np.concatenate([[False], ordered[1:] == ordered[:-1], [False]])
        order = order[same[1:] | same[:-1]]
        run = np.repeat(np.arange(len(ids), dtype=np.uint32), lengths)[order]
        marks, ids, about = marks[order], ids[run], about[run]
        order = np.lexsort((ids, marks))
        marks, ids, about = marks[order], ids[order], about[order]
        # A class that several tasks found counts once.
        once = np.concatenate([[True], (marks[1:] != marks[:-1]) | (ids[1:] != ids[:-1])])[: len(marks)]
        marks, ids, about = marks[once], ids[once], about[once]
        _, group, n = np.unique(marks, return_inverse=True, return_counts=True)
        n = n[group]
        shared = n > 1
        if not shared.any():
            return None
        n = np.where(about >> 24 & 1, np.iinfo(np.uint32).max, n).astype(np.uint32)
        marks = marks.astype(np.uint64) | np.uint64(bucket) << np.uint64(32)
        return _dealt(ids[shared] % buckets, marks[shared], ids[shared], about[shared], n[shared])

    def choose(_: int, marks: np.ndarray, ids: np.ndarray, about: np.ndarray, n: np.ndarray) -> pa.RecordBatch | None:
        order = np.lexsort((marks, n, about >> 25, ids))
        marks, ids, about = marks[order], ids[order], about[order]
        first = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (about[1:] >> 25 != about[:-1] >> 25)]))
        shared = np.diff([*first, len(ids)])
        # One more than needed, as two parts of a set may have the same hash.
        wanted = shared - (about[first] & ((1 << 24) - 1)).astype(np.int64) + 1
        keep = np.arange(len(ids)) - np.repeat(first, shared) < np.repeat(wanted, shared)
        return _dealt(mixed(marks[keep]) % buckets, marks[keep], ids[keep]) if keep.any() else None

    def link(_: int, marks: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        ids = ids.view(np.int64)
        order = np.lexsort((ids, marks))
        marks, ids = marks[order], ids[order]
        new = np.concatenate([[True], marks[1:] != marks[:-1]])
        least = ids[np.flatnonzero(new)][np.cumsum(new) - 1]
        pairs = np.unique(np.column_stack([ids, least])[ids != least], axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    parts = documents.select("text").mapInArrow(deal, "bucket bigint, a binary, b binary, c binary, d binary")
    shared = _by_bucket(parts, [np.uint32, np.uint32, np.uint64, np.uint32], count, "bucket bigint, a binary, b binary, c binary, d binary")
    chosen = _by_bucket(shared, [np.uint64, np.uint64, np.uint32, np.uint32], choose, "bucket bigint, a binary, b binary")
    return _by_bucket(chosen, [np.uint64, np.uint64], link, "a bigint, b bigint").distinct()


class Tree:
    """Sets in an order that brings like ones together, and above them nodes of ever twice as many."""

    def __init__(self, sets: list[np.ndarray], at: np.ndarray):
        self.at = at[np.lexsort(([sets[i][0] for i in at], [len(sets[i]) for i in at]))]
        bits = np.zeros((len(at), BITS), bool)
        for row, i in enumerate(self.at):
            bits[row, (sets[i] % np.uint64(BITS)).astype(np.int64)] = True
        maps = np.packbits(bits, axis=1).view(np.uint64)
        self.maps, self.sizes = maps, np.array([len(sets[i]) for i in self.at])
        self.filled = np.bitwise_count(maps).sum(1, dtype=np.int64)
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, int, int, int]] = {}

    def node(self, a: int, b: int) -> tuple[np.ndarray, int, int, int]:
        """The OR of the bitmaps a:b, their least number of bits, and the range of sizes."""
        if (a, b) not in self.nodes:
            self.nodes[a, b] = (np.bitwise_or.reduce(self.maps[a:b]), int(self.filled[a:b].min()), int(self.sizes[a:b].min()), int(self.sizes[a:b].max()))
        return self.nodes[a, b]


def similar_groups(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Links the sets at ``left`` to similar ones at ``right`` and returns each set's group.

    Pairs of sets that are already in one group aren't compared.
    """
    group = np.arange(len(sets))
    one = Tree(sets, left)
    two = one if right is left else Tree(sets, right)

    def overlap_too_small(x: tuple, y: tuple) -> bool:
        common = int(np.bitwise_count(x[0] & y[0]).sum())
        most = min(x[3] - max(0, x[1] - common), y[3] - max(0, y[1] - common))
        return most * (100 + percent) < percent * (x[2] + y[2]) or 100 * x[3] < percent * y[2] or 100 * y[3] < percent * x[2]

    open_pairs = [(0, len(left), 0, len(right))]
    while open_pairs:
        a, b, c, d = open_pairs.pop()
        if one is two and c < a or overlap_too_small(one.node(a, b), two.node(c, d)):
            continue
        if max(b - a, d - c) > LEAF:
            halves = [[(i, (i + j) // 2), ((i + j) // 2, j)] if j - i > LEAF else [(i, j)] for i, j in ((a, b), (c, d))]
            open_pairs += [(*x, *y) for x in halves[0] for y in halves[1]][::-1]
            continue
        mine, others = group[one.at[a:b]], group[two.at[c:d]]
        if mine.min() == mine.max() == others.min() == others.max():
            continue
        common = np.bitwise_count(one.maps[a:b, None] & two.maps[None, c:d]).sum(2, dtype=np.int64)
        sizes, sizes_ = one.sizes[a:b, None], two.sizes[None, c:d]
        most = np.minimum(sizes - (one.filled[a:b, None] - common), sizes_ - (two.filled[None, c:d] - common))
        for i, j in np.argwhere(most * (100 + percent) >= percent * (sizes + sizes_)).tolist():
            p, q = one.at[a + i], two.at[c + j]
            if group[p] == group[q]:
                continue
            both = len(sets[p]) + len(sets[q])
            shared = both - len(np.union1d(sets[p], sets[q]))
            if 100 * shared >= percent * (both - shared):
                group[group == group[q]] = group[p]
    return group


def _compare(percent: int):
    """Links the sets of a table (id, shingles); with sides in it, only those of side 0 with those of side 1."""

    def run(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
        one = two = np.arange(len(sets))
        if "side" in group.column_names and len(sides := np.unique(side := group.column("side").to_numpy())) > 1:
            one, two = (np.flatnonzero(side == x) for x in sides)
        found = similar_groups(sets, one, two, percent)
        ids = group.column("id").to_numpy()
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, found, ids)
        keep = ids != least[found]
        return pa.table({"a": ids[keep], "b": least[found][keep]})

    return run


def _large_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links within groups of more than `BLOCK` shingles (id, component, shingles).

    Each set is first compared with one of its group. Only the sets that this doesn't link,
    if any, are compared with all others of the group, block by block.
    """
    hub = sets.groupBy("component").agg(F.min_by("shingles", "id").alias("hub"), F.min("id").alias("hub_id"))

    def near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shingles"):
            pairs = [[np.frombuffer(x, np.uint64) for x in batch.column(c).to_pylist()] for c in ("shingles", "hub")]
            close = []
            for x, y in zip(*pairs):
                either = len(np.union1d(x, y))
                close.append(100 * (len(x) + len(y) - either) >= percent * either)
            names = ["id", "component", "hub_id", "shingles"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(close, pa.bool_())], [*names, "near"])

    judged = settled(sets.join(hub, "component").mapInArrow(near, "id bigint, component bigint, hub_id bigint, shingles binary, near boolean"))
    def blocks_of(sets: Column) -> Column:
        shingles = F.sum(F.when(sets, F.octet_length("shingles")).otherwise(0)) / 8
        return F.least(F.count_if(sets), F.ceil(shingles / BLOCK)).cast("int")

    blocks = judged.groupBy("component").agg(blocks_of(F.col("near")).alias("near_blocks"), blocks_of(~F.col("near")).alias("far_blocks"))
    left = judged.join(blocks.where("far_blocks > 0"), "component")
    # Far blocks come first in the numbering, so a pair of blocks with a far one has a far one first.
    far, all_ = F.col("far_blocks"), F.col("far_blocks") + F.col("near_blocks")
    own = F.when(F.col("near"), far + F.pmod(F.xxhash64("id"), F.col("near_blocks"))).otherwise(F.pmod(F.xxhash64("id"), far)).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("near"), far).otherwise(all_) - 1)
    paired = left.withColumn("side", own).withColumn("other", F.explode(others))
    paired = paired.select("component", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "id", "side", "shingles")
    links = paired.groupBy("component", "i", "j").applyInArrow(_compare(percent), "a bigint, b bigint")
    return judged.where("near and id <> hub_id").select(F.col("id").alias("a"), F.col("hub_id").alias("b")).unionByName(links)


def near_duplicates(documents: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links reach from it.

    ``documents`` holds doc_id and text. Two documents are linked when their sets of
    ``size``-word shingles, A-Z and a-z being equal, have a Jaccard similarity of ``percent`` or more.
    Documents without words or doc_id are linked with nothing. No link is lost, and none between
    documents of equal sets is ever written out.
    """
    found = settled(_classes(documents, size))
    classes = found.where("n_shingles > 0 and doc_id is not null").groupBy("one", "two").agg(F.min("doc_id").alias("id"), F.max("n_shingles").alias("n"))
    candidates = _candidates(documents, parts_by_range(found, percent), size, percent)
    groups = classes.join(components(candidates).withColumnRenamed("id", "one"), "one").select(F.col("id").alias("doc_id"), "component", "n")
    sizes = groups.groupBy("component").agg(F.sum("n").alias("size"), F.count("*").alias("sets")).where("sets > 1").drop("sets")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text").to_pylist(), size)
            names = ["doc_id", "component", "size"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array([x.tobytes() for x in sets], pa.binary())], ["id", *names[1:], "shingles"])

    def sets_of(chosen: DataFrame) -> DataFrame:
        texts = documents.select("doc_id", "text").join(sent(chosen), "doc_id").select("doc_id", "component", "size", "text")
        return texts.mapInArrow(cut, "id bigint, component bigint, size bigint, shingles binary").select("component", "id", "shingles")

    placed = settled(groups.drop("n").join(sizes, "component"))
    links = sets_of(placed.where(F.col("size") <= BLOCK)).groupBy("component").applyInArrow(_compare(percent), "a bigint, b bigint")
    large = placed.where(F.col("size") > BLOCK)
    if not large.isEmpty():
        links = links.unionByName(_large_links(sets_of(large), percent))
    names = classes.join(components(links), "id", "left").select("one", "two", F.coalesce("component", "id").alias("component_id"))
    return found.join(names, ["one", "two"], "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the group of near-duplicates they belong to."""
    return near_duplicates(table(spark, tables_dir, "documents"))
