"""Packing that keeps the order of documents and cuts them where it costs least."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.llm.tables import read_table
from scorewright.llm.tokens import TextEncoder, tokenizer_json

CAPACITY = 4096
# What a cut costs between documents, after a sentence, or within one, in tokens of padding.
DOCUMENT_CUT = 2
SENTENCE_CUT = 8
INNER_CUT = 32
# Within runs of tokens longer than this without a sentence end, every so many tokens may be cut.
LONG_RUN = 512
RUN_STEP = 64


def best_cuts(places: np.ndarray, costs: np.ndarray, capacity: int) -> np.ndarray:
    """Where to cut a token stream into windows so that padding and cutting cost least.

    ``places`` are the positions that may be cut, ascending from 0 to the stream's end and
    never more than ``capacity`` apart; ``costs`` is the price of each. A window is padded to
    ``capacity`` unless its length is a power of two. Returns the chosen positions, both ends
    included.

    The cheapest way to reach a place ends with a window from an earlier place within reach.
    Padding grows with that place's position alone, so a monotone queue holds the places still
    worth starting from, cheapest first. Windows whose length is a power of two are tried apart.
    """
    number = np.full(int(places[-1]) + 1, -1, np.int32)
    number[places] = np.arange(len(places))
    pairs = []
    length = 1
    while length < capacity:
        late = int(np.searchsorted(places, length))
        begins = number[places[late:] - length]
        known = np.flatnonzero(begins >= 0)
        pairs.append(np.stack((known + late, begins[known])))
        length *= 2
    exact = np.concatenate([np.zeros((2, 0), np.int64), *pairs], axis=1)
    exact = exact[:, np.argsort(exact[0], kind="stable")]
    until = np.searchsorted(exact[0], np.arange(len(places)), side="right").tolist()
    exact_begins = exact[1].tolist()

    position, price = places.tolist(), costs.tolist()
    least = [0] * len(position)
    came = [0] * len(position)
    first, tried = 0, 0
    values, sources = [0], [0]  # the queue: cost plus position of a place, and its number
    for at in range(1, len(position)):
        here = position[at]
        while position[sources[first]] < here - capacity:
            first += 1
        source = sources[first]
        best = values[first] + capacity - here
        if tried < until[at]:
            for begin in exact_begins[tried : until[at]]:
                if least[begin] < best:
                    best, source = least[begin], begin
            tried = until[at]
        best += price[at]
        least[at], came[at] = best, source
        value = best + here
        while len(values) > first and values[-1] > value:
            values.pop()
            sources.pop()
        values.append(value)
        sources.append(at)
    chosen = [len(position) - 1]
    while chosen[-1]:
        chosen.append(came[chosen[-1]])
    return places[chosen[::-1]]


def cut_places(document_ends: np.ndarray, sentence_ends: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that may be cut, ascending from 0, and the cost of each.

    Ends of documents cost least, ends of sentences little. Long runs without either may be cut
    at regular steps, and the last window anywhere, which costs more.
    """
    total = int(document_ends[-1])
    cost = np.zeros(total + 1, np.int32)  # 0: no cut here
    cost[max(0, total - capacity) if capacity >= RUN_STEP else 0 :] = INNER_CUT
    cost[sentence_ends] = SENTENCE_CUT
    cost[document_ends] = cost[0] = DOCUMENT_CUT
    known = np.flatnonzero(cost)
    for i in np.flatnonzero(np.diff(known) > min(LONG_RUN, capacity)):
        cost[known[i] + RUN_STEP : known[i + 1] : RUN_STEP] = INNER_CUT
    places = np.flatnonzero(cost)
    return places, cost[places]


def sentence_closers(tokenizer: str) -> np.ndarray:
    """For every id of a tokenizer file, whether a token with ``.``, ``!`` or ``?`` ends there."""
    vocabulary = json.loads(tokenizer)["model"]["vocab"]
    closes = np.zeros(1 << max(vocabulary.values()).bit_length(), bool)
    closes[[n for token, n in vocabulary.items() if token.removesuffix("</w>").rstrip("\"')]").endswith((".", "!", "?"))]] = True
    return closes


def pack_in_order(
    df: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text", end_id: int = 2, capacity: int = CAPACITY
) -> DataFrame:
    """Cut the stream of all documents into training sequences: one row per piece of a document.

    Returns ``id_column``, ``start`` (ids of the document before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (the piece's place in its sequence) and
    ``token_ids`` (little-endian unsigned 32-bit). Each document is its ids by ``tokenizer``, the
    content of a tokenizer file, and ``end_id``; a null text has only that. Every id lies in
    exactly one piece, and documents follow each other as they do in ``df``. Repeated rows are
    packed once each, null ids stay null, an empty table gives no rows. Other columns are ignored.

    Each Arrow batch of documents is a stream of its own, so no rows are shuffled and a lost
    task repeats only its own sequences. Shorter sequences, whose lengths are powers of two,
    take up the ends of streams. Give a stored table, whose rows keep their order when a task
    is repeated.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast((tokenizer, sentence_closers(tokenizer)))
    rows = df.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"))
    numbers = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType([rows.schema["id"], *[T.StructField(n, T.LongType()) for n in numbers], T.StructField("token_ids", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        file, closers = shared.value
        encoder = TextEncoder(file)
        first = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not len(batch):
                continue
            ids, lengths = encoder.encode(batch.column(1))
            ids = np.insert(ids, np.cumsum(lengths), end_id).astype("<u4")
            lengths = lengths + 1
            ends = np.cumsum(lengths)
            cuts = best_cuts(*cut_places(ends, np.flatnonzero(closers[ids[:-1]]) + 1, capacity), capacity)
            begins = np.union1d(ends - lengths, cuts[:-1])
            stops = np.append(begins[1:], len(ids))
            document = np.searchsorted(ends, begins, side="right")
            window = np.searchsorted(cuts, begins, side="right") - 1
            places = np.append(begins, len(ids)).astype(np.int32) * 4
            columns = [begins - (ends - lengths)[document], stops - begins, lengths[document], first + window, begins - cuts[window]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(document)),
                    *[pa.array(c, pa.int64()) for c in columns],
                    pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(places), pa.py_buffer(ids)]),
                ],
                names=schema.names,
            )
            first += len(cuts) - 1

    return rows.mapInArrow(pack, schema).withColumnRenamed("id", id_column)


def ordered_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of every piece of the documents in sequences of up to 4,096 tokens."""
    pieces = pack_in_order(read_table(spark, data_dir, "documents"), tokenizer_json(name="word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
