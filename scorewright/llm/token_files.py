"""Token shards: one compressed wavelet matrix per file, in document order.

A wavelet matrix keeps a token sequence as one bit-plane per id bit. Together with counts
of ones at block borders it answers, without decoding the sequence: the token at a position
(``access``), how often a token occurs before a position (``rank``), and where its n-th
occurrence stands (``select``).
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorewright.llm.tables import read_table
from scorewright.llm.tokens import TextEncoder, tokenizer_json
from scorewright.session import new_run_dir

MAGIC = b"WVMX"
BLOCK = 512
SHARD_TOKENS = 1 << 22
RANGE_BYTES = 64 << 20
MAX_RANGES = 100_000


class WaveletMatrix:
    """Succinct sequence of unsigned integers with access, rank and select."""

    def __init__(self, planes: list[np.ndarray], size: int):
        self.planes, self.size = planes, size  # packed bits, highest id bit first
        self.ones = []
        for plane in planes:
            per_block = np.bitwise_count(np.pad(plane, (0, -len(plane) % (BLOCK // 8)))).reshape(-1, BLOCK // 8)
            self.ones.append(np.concatenate(([0], np.cumsum(per_block.sum(axis=1, dtype=np.int64)))))
        self.zeros = [size - int(o[-1]) for o in self.ones]

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        """Matrix of ``values``, with as many planes as its largest value has bits."""
        planes = []
        most = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(most))
        for bit in range(most.bit_length() - 1, -1, -1):
            ones = (values & values.dtype.type(1 << bit)).astype(bool)
            planes.append(np.packbits(ones))
            values = np.concatenate((np.compress(~ones, values), np.compress(ones, values)))
        return cls(planes, len(values))

    def _rank1(self, level: int, at: int) -> int:
        block, plane = at // BLOCK, self.planes[level]
        first, last = block * BLOCK // 8, at // 8
        count = int(self.ones[level][block]) + int(np.bitwise_count(plane[first:last]).sum())
        return count + (int(plane[last]) >> (8 - at % 8)).bit_count() if at % 8 else count

    def access(self, at: int) -> int:
        """The value at position ``at``."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at // 8]) >> (7 - at % 8) & 1
            ones = self._rank1(level, at)
            value = value << 1 | bit
            at = self.zeros[level] + ones if bit else at - ones
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the last level keeps the occurrences of ``value`` before ``end``."""
        start = 0
        if value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._rank1(level, start), self._rank1(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def rank(self, value: int, end: int | None = None) -> int:
        """Occurrences of ``value`` before position ``end`` (by default, in all)."""
        start, stop = self._range(value, self.size if end is None else end)
        return stop - start

    def select(self, value: int, n: int) -> int:
        """Position of the ``n``-th occurrence of ``value``, counted from 0; -1 if there is none."""
        start, stop = self._range(value, self.size)
        if not 0 <= n < stop - start:
            return -1
        at = start + n
        for level in range(len(self.planes) - 1, -1, -1):
            bit = at >= self.zeros[level]
            at = self._select_bit(level, at - self.zeros[level] if bit else at, int(bit))
        return at

    def _select_bit(self, level: int, n: int, bit: int) -> int:
        borders = self.ones[level] if bit else np.arange(len(self.ones[level])) * BLOCK - self.ones[level]
        block = int(np.searchsorted(borders, n, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : (block + 1) * BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits == bit)[n - int(borders[block])])

    def values(self) -> np.ndarray:
        """The whole sequence, from the lowest plane up."""
        out = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.size).view(bool)
            before = np.empty_like(out)
            before[~ones] = out[: self.zeros[level]]
            before[ones] = out[self.zeros[level] :] | out.dtype.type(1 << (len(self.planes) - 1 - level))
            out = before
        return out


def pack_shard(ids: list, lengths: list[int], tokens: np.ndarray) -> bytes:
    """One shard file: a header with document ids and token counts, then the compressed planes."""
    matrix = WaveletMatrix.build(tokens)
    squeeze = zstandard.ZstdCompressor(level=1).compress
    planes = [squeeze(p.tobytes()) for p in matrix.planes]
    header = squeeze(json.dumps({"size": matrix.size, "planes": [len(p) for p in planes], "ids": ids, "lengths": lengths}).encode())
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, *planes])


def open_shard(content: bytes) -> tuple[list, list[int], WaveletMatrix]:
    """Document ids, their token counts and the token matrix of a shard file."""
    if content[:4] != MAGIC:
        raise ValueError("not a token shard")
    expand = zstandard.ZstdDecompressor().decompress
    at = 8 + struct.unpack("<I", content[4:8])[0]
    header = json.loads(expand(content[8:at]))
    planes = []
    for size in header["planes"]:
        planes.append(np.frombuffer(expand(content[at : at + size]), np.uint8))
        at += size
    return header["ids"], header["lengths"], WaveletMatrix(planes, header["size"])


def write_token_shards(
    df: DataFrame,
    path: str,
    tokenizer: str,
    id_column: str = "doc_id",
    text: str = "text",
    end_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode every whole text and write token shards under ``path`` in ascending id order.

    ``tokenizer`` is the content of a tokenizer file that :class:`TextEncoder` knows. Each document ends with
    ``end_id``; null and empty texts have only that. A shard holds whole documents and is
    closed once it has ``shard_tokens`` ids, so only a longer document makes a larger file.
    Rows are dealt to tasks by ranges of ids; repeated ids stand next to each other, ordered
    by text. Folder names carry each shard's place and size: ``part`` (its range), ``skip``
    (ids before it in the range) and ``tokens``. Texts are streamed through a task, so ranges
    may grow with the corpus once there are ``MAX_RANGES``.
    """
    spark = df.sparkSession
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    rows = df.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange(min(MAX_RANGES, max(1, -(-size // RANGE_BYTES))), "id").sortWithinPartitions("id", "text")
    encoder_file = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = TextEncoder(encoder_file.value)
        part, skip = TaskContext.get().partitionId(), 0
        ids: list = []
        lengths: list[int] = []
        tokens: list[np.ndarray] = []
        held = 0

        def close() -> pa.RecordBatch:
            content = pack_shard(ids, lengths, np.concatenate(tokens))
            return pa.RecordBatch.from_pydict(
                {"value": [content], "part": [part], "skip": [skip], "tokens": [held]},
                schema=pa.schema([("value", pa.binary()), ("part", pa.int32()), ("skip", pa.int64()), ("tokens", pa.int64())]),
            )

        for batch in batches:
            keys = batch.column(0).to_pylist()
            found, counts = encoder.encode(batch.column(1))
            ends = np.cumsum(counts)
            found, ends = np.insert(found, ends, end_id), ends + np.arange(1, len(ends) + 1)
            first = begin = 0
            while first < len(keys):  # up to the document that fills the shard
                last = min(len(keys), int(np.searchsorted(ends, begin + shard_tokens - held)) + 1)
                end = int(ends[last - 1])
                ids += keys[first:last]
                lengths += (counts[first:last] + 1).tolist()
                tokens.append(found[begin:end])
                held += end - begin
                first, begin = last, end
                if held >= shard_tokens:
                    yield close()
                    ids, lengths, tokens, held, skip = [], [], [], 0, skip + held
        if ids:
            yield close()

    shards = ordered.mapInArrow(encode, "value binary, part int, skip long, tokens long")
    as_text = shards.withColumn("value", F.col("value").cast("string"))  # the text writer stores the bytes as they are
    as_text.write.partitionBy("part", "skip", "tokens").option("maxRecordsPerFile", 1).text(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Shard files under ``path``: ``tokens``, ``first`` and ``content``.

    ``first`` is the number of tokens in all shards before. It comes from the folder names:
    ids before the shard in its range, plus the totals of earlier ranges, of which there
    are at most ``MAX_RANGES``. No file is opened for it.
    """
    place = [F.regexp_extract("path", rf"/{name}=(\d+)/", 1).cast("long").alias(name) for name in ("part", "skip", "tokens")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("content", *place)
    parts = files.groupBy("part").agg(F.sum("tokens").alias("all"))
    parts = parts.select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("before"))
    placed = files.select("part", "skip", "tokens", "content").join(F.broadcast(parts), "part")
    return placed.select("tokens", (F.col("before") + F.col("skip")).alias("first"), "content")


def token_digests(shards: DataFrame) -> DataFrame:
    """Per document of the shard files: its id, first position, token count and checksum."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_tokens", "ids_crc32"]
        for batch in batches:
            for first, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids, lengths, matrix = open_shard(content.as_py())
                data = memoryview(matrix.values().astype("<u4").tobytes())
                ends = np.cumsum(lengths)
                starts = ends - lengths
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [ids, (first + starts).tolist(), lengths, sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return shards.select("first", "content").mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token shards of all documents, read them back and return each document's digest."""
    path = new_run_dir(spark, "token-shards")
    write_token_shards(read_table(spark, data_dir, "documents"), path, tokenizer_json())
    return token_digests(read_token_shards(spark, path))
