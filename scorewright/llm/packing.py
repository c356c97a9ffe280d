"""Best-fit packing of documents into training sequences, keeping sources and copies apart."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.llm.tables import map_text, read_table, stored
from scorewright.llm.tokens import TextEncoder, tokenizer_json

CAPACITY = 2048
PIECES_PER_GROUP = 50_000


class OpenBins:
    """Bins ordered by the room they have left, each with the sources and clusters it holds.

    Sources and clusters are bits of one integer. Bins with equal room and equal bits are
    interchangeable and kept together; a second bitmap marks which amounts of room occur.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms = 0
        self.by_room: list[dict[int, list[int]]] = [{} for _ in range(capacity + 1)]
        self.count = 0

    def place(self, length: int, bits: int) -> tuple[int, int]:
        """Put a piece into the fullest bin that has room and no conflict; bin and offset."""
        rooms = self.rooms >> length
        room = length
        while rooms:
            step = (rooms & -rooms).bit_length() - 1
            room += step
            for held, bins in self.by_room[room].items():
                if not held & bits:
                    number = bins.pop()
                    if not bins:
                        del self.by_room[room][held]
                        if not self.by_room[room]:
                            self.rooms ^= 1 << room
                    self._keep(number, room - length, held | bits)
                    return number, self.capacity - room
            rooms >>= step + 1
            room += 1
        self.count += 1
        self._keep(self.count - 1, self.capacity - length, bits)
        return self.count - 1, 0

    def _keep(self, number: int, room: int, bits: int) -> None:
        if room:
            self.by_room[room].setdefault(bits, []).append(number)
            self.rooms |= 1 << room


def pack_group(pieces: list[tuple[int, object, object]], capacity: int) -> list[tuple[int, int]]:
    """Bin and offset for each ``(length, source, cluster)``, longest pieces placed first.

    A bin never holds two pieces of one source or of one cluster; null conflicts with nothing.
    """
    names: dict[tuple[int, object], int] = {}
    for _, *keys in pieces:
        for kind, key in enumerate(keys):
            if key is not None:
                names[kind, key] = names.get((kind, key), 0) + 1
    shared = {name: 1 << i for i, name in enumerate(n for n, count in names.items() if count > 1)}
    bins = OpenBins(capacity)
    placed = [(0, 0)] * len(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: -pieces[i][0]):
        length, source, cluster = pieces[i]
        placed[i] = bins.place(length, shared.get((0, source), 0) | shared.get((1, cluster), 0))
    return placed


def best_fit_pack(
    df: DataFrame,
    id_column: str = "doc_id",
    length: str = "n_tokens",
    source: str = "source",
    cluster: str = "cluster",
    capacity: int = CAPACITY,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign documents to sequences of ``capacity`` tokens: one row per piece of a document.

    Returns ``id_column``, ``piece`` (number within the document), ``piece_start`` (its first
    token there), ``n_tokens``, ``bin_id`` and ``bin_offset``. A document longer than
    ``capacity`` is cut into full pieces and a rest. Null and non-positive lengths give one
    piece of no tokens with null ``bin_id``. No sequence holds two pieces of one source or of
    one cluster of copies, nor therefore two of one document that names its source.

    Pieces are dealt by hash to groups of about ``pieces_per_group`` and packed there, so a
    frequent source is spread evenly and the only loss to grouping is each group's last open
    sequences. A group that repeated rows make twice as large is packed in several parts.
    """
    size = F.greatest(F.coalesce(F.col(length).cast("long"), F.lit(0)), F.lit(0))
    rows = df.select(
        F.col(id_column).alias("id"), size.alias("size"), F.col(source).alias("source"), F.col(cluster).alias("cluster")
    )
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(capacity).cast("long"))
    pieces = rows.select("*", F.posexplode(starts).alias("piece", "piece_start"))
    pieces = pieces.withColumn("n_tokens", F.least(F.col("size") - F.col("piece_start"), F.lit(capacity))).drop("size")
    groups = max(1, -(-pieces.count() // pieces_per_group))
    dealt = pieces.repartition(groups, "id", "piece").sortWithinPartitions(F.desc("n_tokens"), "id", "piece", "source", "cluster")
    columns = ["id", "piece", "piece_start", "n_tokens"]
    schema = T.StructType(
        [pieces.schema[c] for c in columns] + [T.StructField("bin_id", T.LongType()), T.StructField("bin_offset", T.LongType())]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        first = TaskContext.get().partitionId() << 32

        def placed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(parts).combine_chunks()
            lengths, sources, clusters = (table.column(c).to_pylist() for c in ("n_tokens", "source", "cluster"))
            filled = [i for i, n in enumerate(lengths) if n]
            bins: list[int | None] = [None] * len(lengths)
            offsets: list[int | None] = [None] * len(lengths)
            for i, (number, offset) in zip(filled, pack_group([(lengths[i], sources[i], clusters[i]) for i in filled], capacity)):
                bins[i], offsets[i] = first + number, offset
            arrays = [table.column(c).combine_chunks() for c in columns] + [pa.array(bins, pa.int64()), pa.array(offsets, pa.int64())]
            return pa.RecordBatch.from_arrays([x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in arrays], names=target.names)

        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= 2 * pieces_per_group:
                yield placed(held)
                held, first, rows = [], first + rows, 0
        if rows:
            yield placed(held)

    return dealt.mapInArrow(pack, schema).withColumnRenamed("id", id_column)


def token_lengths(df: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """What packing needs of each document: id, source, token count and cluster of copies.

    A document's length is its number of tokens and one end token. Documents whose texts have
    the same words, ignoring case and white space, form a cluster; texts without words form
    none. Null texts count as empty.
    """
    encoder_file = df.sparkSession.sparkContext.broadcast(tokenizer)

    def start():
        import xxhash

        encoder = TextEncoder(encoder_file.value)

        def measure(texts):
            _, counts = encoder.encode(pa.array([(t or b"").decode("utf-8", "replace") for t in texts], pa.large_string()))
            words = [b" ".join((t or b"").lower().split()) for t in texts]
            clusters = [xxhash.xxh3_128_digest(w) if w else None for w in words]
            return counts + 1, clusters

        return measure

    named = df.select(F.col(id_column), F.col(source).alias("source"), F.col(text).alias("text"))
    return map_text(named, "text", [id_column, "source"], [("n_tokens", T.LongType()), ("cluster", T.BinaryType())], start)


def pack_documents(df: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack a document table (``doc_id``, ``text``, ``source``) into training sequences."""
    return best_fit_pack(stored(token_lengths(df, tokenizer), "packing"), capacity=capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document, or piece of a long one, in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_json())
