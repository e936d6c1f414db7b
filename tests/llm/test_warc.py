"""Archives on small made-up pages: round trips, splits of any size, copies, damage."""

import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from tests.conftest import scratch_dir
from vitrina.llm import warc

SCHEMA = "page_id bigint, url string, html string, payload string"


def pages(spark, texts):
    return spark.createDataFrame([(i, None if i % 5 == 0 else f"http://a.example/{i}\r\nX: é", t, "another column") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def local(path: str) -> str:
    return path.removeprefix("file:")


def test_copies_refer_to_the_smallest_page(spark):
    r = random.Random(1)
    kinds = [None, "", "short", "x" * 99, "x" * 100, "é" * 60, *("".join(r.choices("ab é<>\n", k=5000)) for _ in range(4))]
    texts = [r.choice(kinds) for _ in range(200)]
    path = scratch_dir(spark)
    warc.write_archives(pages(spark, texts), path)
    got = {int(x["record_id"].split(":")[-1]): x for x in warc.read_archives(spark, path, split_bytes=4000).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        payload = (text or "").encode()
        first = next(k for k, other in enumerate(texts) if (other or "").encode() == payload) if len(payload) >= 100 else i
        row = got[i]
        assert (row["record_type"], row["payload_bytes"], row["payload_digest"]) == ("response" if first == i else "revisit", len(payload), hashlib.sha256(payload).hexdigest())
        assert row["payload"] == (payload if first == i else None)
        assert row["refers_to"] == (None if first == i else f"urn:page:{first}")
        assert row["target_uri"] == (None if i % 5 == 0 else f"http://a.example/{i}%0D%0AX: é")


def test_every_range_owns_the_records_that_start_in_it():
    """One of the made-up payloads is itself an archive, which doesn't compress; its records must not show."""
    r = random.Random(2)
    row = dict.fromkeys(["record_type", "record_id", "target_uri", "captured_at", "refers_to", "payload_digest", "payload_bytes"])
    inner = b"".join(warc.member(warc.record_bytes(row | {"payload": r.randbytes(300)})) for _ in range(20))
    payloads = [b"", inner, r.randbytes(2000), b"a" * 3_000_000, warc.MAGIC * 50, inner]
    data = b"".join(warc.member(warc.record_bytes(row | {"payload": p})) for p in payloads)
    assert gzip.decompress(data).count(b"a" * 3_000_000) == 1
    for step in (7, 100, 1000, 5000, len(data)):
        found = [x for at in range(0, len(data), step) for x in warc.records(pa.BufferReader(data), at, at + step)]
        assert [x["payload"] for x in found] == payloads


def test_a_damaged_record_costs_no_other(spark):
    rows = [dict.fromkeys(["record_type", "target_uri", "captured_at", "refers_to", "payload_digest", "payload_bytes"]) | {"record_id": str(i), "payload": random.Random(i).randbytes(500)} for i in range(5)]
    members = [warc.member(warc.record_bytes(x)) for x in rows]
    members[1] = members[1][:200] + b"\xff" * 50 + members[1][250:]
    members[4] = members[4][:-20]
    plain = gzip.compress(b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n")
    folder = scratch_dir(spark)
    store, path = warc.file_system(folder)
    store.create_dir(path)
    for name, data in {"a.warc.gz": plain + b"between" + b"".join(members), "empty.warc.gz": b"", "_left": plain}.items():
        with open(f"{path}/{name}", "wb") as file:
            file.write(data)
    got = warc.read_archives(spark, folder).orderBy("file_offset").collect()
    assert [(x["record_type"], x["record_id"]) for x in got] == [("warcinfo", None), ("response", "0"), ("damaged", None), ("response", "2"), ("response", "3"), ("damaged", None)]
    assert got[0]["payload"] == b"abc"


def test_no_pages(spark):
    path = scratch_dir(spark)
    warc.write_archives(pages(spark, []), path)
    assert warc.read_archives(spark, path).count() == 0


def test_archives_are_never_replaced(spark):
    with pytest.raises(Exception, match="only added to"):
        frame = spark.createDataFrame([], warc.RECORD)
        spark.dataSource.register(warc.WarcFiles)
        frame.write.format("warc").mode("overwrite").save(scratch_dir(spark))
