"""Web archives: write pages as WARC records, and put the records of each capture together."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from scorewright.llm.tables import read_table, stored
from scorewright.session import new_run_dir

END = "\r\n"
ARCHIVE_BYTES = 64 << 20
NOTHING = gzip.compress(b"", mtime=0)  # a gzip member without content
READ_AT_ONCE = 1 << 20
GIVEN_AT_ONCE = 1 << 14
RECORD = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("concurrent_to", T.ArrayType(T.StringType())),
        T.StructField("target_uri", T.StringType()),
        T.StructField("refers_to", T.StringType()),
        T.StructField("payload_digest", T.StringType()),
        T.StructField("payload_bytes", T.LongType()),
        T.StructField("fault", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]
)


def sha1_base32(data: Column) -> Column:
    """SHA-1 of a binary column in base32, as archive headers carry it."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(F.sha1(data), 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column, record_id: Column, headers: list[Column], body: Column) -> Column:
    """One archive record as binary."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id)]
    lines += [*headers, F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string"))]
    return F.concat(F.concat_ws(END, *lines, F.lit(""), F.lit("")).cast("binary"), body, F.lit(END + END).cast("binary"))


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each row, every one a gzip member of its own."""
    for batch in batches:
        for start in range(0, len(batch), 100):
            rows = batch.column(0).slice(start, 100).to_pylist()
            members = [b"".join(gzip.compress(record, 1, mtime=0) for record in records) for records in rows]
            yield pa.RecordBatch.from_pydict({"value": members})


def _name_archives(spark: SparkSession, path: str) -> None:
    """Give the files just written under ``path`` the ending that archive tools look for."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    written = [f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().endswith(".txt")]

    def rename(file) -> None:
        if not fs.rename(file, jvm.org.apache.hadoop.fs.Path(path, file.getName().removesuffix(".txt") + ".warc.gz")):
            raise OSError(f"cannot rename {file}")

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(rename, written))


def write_archives(
    pages: DataFrame, path: str, id_column: str = "page_id", url: str = "url", html: str = "html", min_bytes: int = 0, captured: dt.datetime | None = None
) -> None:
    """Write pages as WARC files: a response, request and metadata record each.

    Every record is a gzip member of its own, so tools can seek to one. ``captured`` (by default
    the present) is the date of all records.

    The payload is the page in UTF-8; null pages are empty. Of pages with equal payloads of
    at least ``min_bytes``, the one with the smallest id is a response and the others are
    revisit records that refer to it and keep only its HTTP header. Line breaks are taken out
    of addresses; null addresses leave the header away. Repeated ids give repeated records; null
    ids give records without a number, and come last among equal payloads.
    """
    rows = pages.select(F.col(id_column).cast("string").alias("id"), F.col(id_column).alias("order"), F.col(url).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    digested = rows.withColumn("digest", sha1_base32(F.col("payload")))
    keys = stored(digested.select("id", "order", "digest", F.octet_length("payload").alias("size")), "archive-keys")
    repeated = keys.where(F.col("size") >= min_bytes).groupBy("digest").agg(F.min("order").alias("first"), F.count("*").alias("n"))
    repeated = repeated.where("n > 1").select("digest", F.col("first").cast("string").alias("first"))
    rows_in, total = keys.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()

    name = lambda kind, key: F.concat(F.lit(f"<urn:page:{kind}:"), F.coalesce(key, F.lit("")), F.lit(">"))
    marked = digested.join(repeated, "digest", "left")
    first = F.when(F.octet_length("payload") >= min_bytes, F.col("first"))
    revisit = first.isNotNull() & ~first.eqNullSafe(F.col("id"))
    size = F.octet_length("payload").cast("string")
    http = F.concat_ws(END, F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), F.concat(F.lit("Content-Length: "), size), F.lit(""), F.lit("")).cast("binary")
    address = F.regexp_replace("url", "[\\r\\n]", "")
    target = F.concat(F.lit("WARC-Target-URI: "), address)
    main = name("response", F.col("id"))
    beside = F.concat(F.lit("WARC-Concurrent-To: "), main)
    date = F.lit(f"WARC-Date: {(captured or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}")
    response = _record(
        F.when(revisit, "revisit").otherwise("response"), main,
        [date, target, F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
         F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("response", first))),
         F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
         F.lit("Content-Type: application/http; msgtype=response")],
        F.when(revisit, http).otherwise(F.concat(http, F.col("payload"))),
    )
    asked = F.concat_ws(END, F.concat(F.lit("GET "), F.coalesce(address, F.lit("/")), F.lit(" HTTP/1.1")), F.lit(""), F.lit("")).cast("binary")
    request = _record(F.lit("request"), name("request", F.col("id")), [date, target, beside, F.lit("Content-Type: application/http; msgtype=request")], asked)
    note = F.concat(F.lit("page: "), F.coalesce("id", F.lit("")), F.lit(END)).cast("binary")
    metadata = _record(F.lit("metadata"), name("metadata", F.col("id")), [date, target, beside, F.lit("Content-Type: application/warc-fields")], note)
    records = marked.select(F.array(response, request, metadata).alias("records")).mapInArrow(_compressed, "value binary")
    per_file = max(1, int(ARCHIVE_BYTES * rows_in // max(1, total)))
    # The text writer stores bytes as they are; what it puts after each row is an empty gzip member.
    writer = records.select(F.col("value").cast("string")).write.option("encoding", "ISO-8859-1").option("lineSep", NOTHING.decode("latin-1"))
    writer.option("maxRecordsPerFile", per_file).text(path)
    _name_archives(pages.sparkSession, path)


def _read_records(content: bytes, with_payload: bool) -> Iterator[tuple]:
    """Records of one archive, decompressed piece by piece; the last one may be a fault."""
    try:
        yield from _parsed_records(content, with_payload)
    except (ValueError, KeyError, zlib.error) as fault:
        yield (None, None, [], None, None, None, None, f"unreadable from here on: {fault}", None)


def _parsed_records(content: bytes, with_payload: bool) -> Iterator[tuple]:
    stream, within = zlib.decompressobj(31), False
    data, at, eof, given, left = bytearray(), 0, False, 0, b""

    def need(end: int) -> None:
        nonlocal stream, within, eof, given, left
        while len(data) < end and not eof:
            if not left:  # small pieces, since what follows a gzip member is copied
                left = content[given : given + GIVEN_AT_ONCE]
                given += len(left)
            if left:
                data.extend(stream.decompress(left))
                left, within = stream.unused_data, not stream.eof
                if stream.eof:  # archives may hold one gzip member per record
                    stream = zlib.decompressobj(31)
            elif within:
                raise ValueError("archive ends within a record")
            else:
                eof = True

    def find(mark: bytes) -> int:
        start = at
        while (found := data.find(mark, start)) < 0 and not eof:
            start = max(at, len(data) - len(mark))
            need(len(data) + 1)
        return found

    while True:
        need(at + 1)
        if at >= len(data):
            return
        head_end = find(b"\r\n\r\n")
        if head_end < 0:
            raise ValueError("record header without end")
        lines = bytes(data[at:head_end]).decode("utf-8", "replace").split(END)
        headers: dict[str, list[str]] = {}
        for line in lines[1:]:
            name, _, value = line.partition(":")
            headers.setdefault(name.strip().lower(), []).append(value.strip())
        size = int(headers["content-length"][0])
        need(head_end + 4 + size + 4)
        if len(data) < head_end + 4 + size:
            raise ValueError("archive ends within a record")
        body = bytes(data[head_end + 4 : head_end + 4 + size])
        at = head_end + 8 + size
        if at > READ_AT_ONCE:
            del data[:at]
            at = 0
        yield _parse(headers, body, with_payload)


def _parse(headers: dict[str, list[str]], body: bytes, with_payload: bool) -> tuple:
    first = lambda name: headers.get(name, [None])[0]
    kind, payload, fault = first("warc-type"), body, None
    method, _, stated_digest = (first("warc-payload-digest") or "").partition(":")
    digest = stated_digest if method.lower() == "sha1" else None  # other kinds are not compared
    size = len(payload)
    if kind in ("response", "revisit", "request"):
        http, _, payload = body.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":
            stated = [line for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
            size, payload = int(stated[0].partition(b":")[2]) if stated else 0, None
    if payload is not None:
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest not in (None, found):
            fault = "payload does not match its digest"
        digest = found
    return (
        first("warc-record-id"), kind, headers.get("warc-concurrent-to", []), first("warc-target-uri"),
        first("warc-refers-to"), digest, size, fault, payload if with_payload else None,
    )


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the gzip-compressed WARC files under ``path`` (columns of ``RECORD``).

    Revisit records have the size and digest of the full payload but no payload. Without
    ``with_payload`` that column is null. ``fault`` says what is wrong with a record: a payload
    that does not match its SHA-1 digest, or, in a row without id, that the rest of an archive
    cannot be read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(RECORD)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), target)], schema=target)

        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for row in _read_records(content.as_py(), with_payload):
                    rows.append(row)
                    held += len(row[-1] or b"") + 200
                    if held > 16 * READ_AT_ONCE:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORD)


def assemble_captures(records: DataFrame, per_row: int = 1000) -> DataFrame:
    """One nested row per capture: the response with its request and metadata records.

    Records belong together through ``concurrent_to``, whichever names the other; a metadata
    record may also name the request. Returns ``capture_id`` (the response's id), ``part``,
    ``response`` (struct, of type response, revisit or resource) and ``others`` (array of the
    other records, by type and id). A capture with more than ``per_row`` other records goes on
    in rows of ``part`` 1, 2, ..., which repeat no record and have no response. Records whose
    response is missing form a capture under the id they name, or their own, with a null
    response. Repeated records stay repeated. Records without id or type are left out.
    """
    known = records.where("record_id IS NOT NULL AND record_type IS NOT NULL")
    is_main = F.col("record_type").isin("response", "revisit", "resource")
    main, side = known.where(is_main), known.where(~is_main)
    named = side.select(F.col("record_id").alias("a"), F.explode("concurrent_to").alias("b"))
    naming = main.select(F.explode("concurrent_to").alias("a"), F.col("record_id").alias("b"))
    links = named.unionByName(naming).distinct()
    hubs = main.select(F.col("record_id").alias("b")).distinct()
    direct = links.join(hubs, "b").select("a", F.col("b").alias("hub"))
    further = links.join(direct.withColumnRenamed("a", "b"), "b").select("a", "hub")
    missing = named.select("a", F.col("b").alias("hub"))
    ranked = direct.withColumn("hops", F.lit(0)).unionByName(further.withColumn("hops", F.lit(1)))
    ranked = ranked.unionByName(missing.withColumn("hops", F.lit(2)))
    owner = ranked.groupBy("a").agg(F.min(F.struct("hops", "hub")).alias("o")).select(F.col("a").alias("record_id"), "o.hub")

    order = Window.partitionBy("capture_id").orderBy("record_type", "record_id")
    owned = side.join(owner, "record_id", "left").withColumn("capture_id", F.coalesce("hub", "record_id"))
    owned = owned.withColumn("part", F.floor((F.row_number().over(order) - 1) / per_row).cast("int"))
    fields = F.struct("record_type", "record_id", *[c for c in records.columns if c not in ("record_type", "record_id")])
    others = owned.groupBy("capture_id", "part").agg(F.sort_array(F.collect_list(fields)).alias("others"))
    responses = main.select(F.col("record_id").alias("capture_id"), F.lit(0).alias("part"), F.struct(*records.columns).alias("response"))
    return responses.join(others, ["capture_id", "part"], "full")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back and return each capture with its request and metadata."""
    path = new_run_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    captures = assemble_captures(stored(read_archives(spark, path, with_payload=False).drop("payload"), "archive-records"))
    page = lambda record: F.regexp_extract(record, r"(-?\d+)>$", 1).try_cast("long")
    return captures.where("response IS NOT NULL").select(
        page(F.col("capture_id")).alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        page(F.col("response.refers_to")).alias("refers_to"),
        *[F.get(F.filter("others", lambda r: r["record_type"] == kind), F.lit(0)).alias(kind) for kind in ("request", "metadata")],
    )
