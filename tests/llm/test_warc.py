import base64
import datetime as dt
import gzip
import hashlib
import os
import tempfile
import zlib

from pyspark.sql import functions as F

from scorewright.llm import warc
from tests.llm.samples import odd_texts


def pages(spark, texts, more=()):
    rows = [(i, f"http://example.org/{i}" if i % 4 else None, t, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *more], "page_id long, url string, html string, digest string")


def round_trip(spark, table, **options):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archives"
    warc.write_archives(table, path, **options)
    return path, warc.read_archives(spark, path)


def test_archives_give_back_every_page_and_mark_repeats(spark):
    texts = odd_texts() + ["HTTP/1.1 200 OK\r\n\r\nWARC/1.1\r\n\r\n", "", "é" * 70_000]
    _, records = round_trip(spark, pages(spark, texts))
    captures = warc.assemble_captures(records).collect()
    assert len(captures) == len(texts)
    payloads = [(t or "").encode() for t in texts]
    for c in captures:
        i = int(c.capture_id.split(":")[-1].rstrip(">"))
        first = payloads.index(payloads[i])
        r = c.response
        assert r.payload_bytes == len(payloads[i])
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payloads[i]).digest()).decode()
        assert r.record_type == ("response" if first == i else "revisit")
        assert r.refers_to == (None if first == i else f"<urn:page:response:{first}>")
        assert r.payload == (payloads[i] if first == i else None)
        assert [o.record_type for o in c.others] == ["metadata", "request"]


def test_short_payloads_may_stay_responses(spark):
    _, records = round_trip(spark, pages(spark, ["same", "same", "a longer one", "a longer one"]), min_bytes=10)
    assert records.where("record_type = 'revisit'").count() == 1


def test_odd_pages_and_empty_table(spark):
    _, records = round_trip(spark, pages(spark, ["a"], [(0, "http://x", "a", None), (0, "http://x", "b", None), (None, None, None, None), (None, "u\r\nv", "a", None)]))
    assert records.where("record_type IN ('response', 'revisit')").count() == 5
    assert round_trip(spark, pages(spark, ["a"]).limit(0))[1].count() == 0


def test_every_record_is_a_gzip_member_with_the_headers_that_tools_need(spark):
    when = dt.datetime(2020, 2, 29, 12, tzinfo=dt.timezone.utc)
    path, _ = round_trip(spark, pages(spark, ["one", "two", "one"]).coalesce(1), captured=when)
    (name,) = [f for f in os.listdir(path) if f.startswith("part-")]
    assert name.endswith(".warc.gz")
    data, found = open(f"{path}/{name}", "rb").read(), []
    while data:
        member = zlib.decompressobj(31)
        found.append(member.decompress(data))
        data = member.unused_data
    records = [r for r in found if r]
    assert len(records) == 9
    for record in records:
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert head.startswith(b"WARC/1.1\r\n") and fields["WARC-Date"] == "2020-02-29T12:00:00Z"
        assert fields["WARC-Record-ID"].startswith("<urn:") and fields["WARC-Type"] in ("response", "revisit", "request", "metadata")
        assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"


def test_other_tools_archives_and_damage_are_read_or_reported(spark):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <a>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    digest = lambda value: record.replace(b"<a>", b"<b>\r\nWARC-Payload-Digest: " + value)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(path + "/one.warc.gz", "wb") as fh:
        fh.write(gzip.compress(record) + gzip.compress(digest(b"sha256:00")) + gzip.compress(digest(b"sha1:WRONG")))
    with open(path + "/two.warc.gz", "wb") as fh:
        fh.write(gzip.compress(record) + gzip.compress(record)[:-20])
    rows = warc.read_archives(spark, path).collect()
    assert sorted(r.fault or "" for r in rows) == ["", "", "", "payload does not match its digest", "unreadable from here on: archive ends within a record"]
    assert [r.payload for r in rows if r.record_id] == [b"abc"] * 4


def test_captures_of_linked_lost_and_many_records(spark):
    rows = [("r1", "response", None), ("q1", "request", ["r1"]), ("m1", "metadata", ["q1"]), ("r2", "response", ["q2"]), ("q2", "request", None),
            ("m3", "metadata", ["gone"]), ("m4", "metadata", None), (None, "request", ["r1"]), ("r5", "response", None)]
    rows += [(f"m5-{i:02d}", "metadata", ["r5"]) for i in range(25)]
    table = spark.createDataFrame(rows, "record_id string, record_type string, concurrent_to array<string>")
    found = warc.assemble_captures(table, per_row=10).select("capture_id", "part", F.col("response.record_id").alias("response"), F.transform("others", lambda o: o["record_id"]).alias("others")).collect()
    short = {(r.capture_id, r.part): (r.response, r.others) for r in found}
    assert short["r1", 0] == ("r1", ["m1", "q1"]) and short["r2", 0] == ("r2", ["q2"])
    assert short["gone", 0] == (None, ["m3"]) and short["m4", 0] == (None, ["m4"])
    assert [len(short["r5", p][1]) for p in range(3)] == [10, 10, 5] and len(short) == 7
