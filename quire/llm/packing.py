"""Documents packed into training sequences of a fixed length.

Best-fit decreasing: documents go from long to short, each into the open
sequence with the least room that still takes it. A segment tree over the
room left finds that sequence in logarithmic time. Each task packs a random
share of the documents on its own; a share is large enough that its last,
partly filled sequences don't matter.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import read_table, stored
from quire.llm.tokens import TextEncoder, tokenizer_json

# Pieces packed together in one task.
PIECES_PER_TASK = 50_000


class OpenSequences:
    """Open sequences by the room left, in a segment tree."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: dict[int, list] = {}

    def _add(self, room: int, n: int) -> None:
        i = room + self.leaves
        while i:
            self.count[i] += n
            i >>= 1

    def put(self, room: int, sequence) -> None:
        if room:
            self.open.setdefault(room, []).append(sequence)
            self._add(room, 1)

    def take(self, length: int):
        """``(room, sequence)`` with the least room from ``length`` on, or None."""
        i = length + self.leaves
        if not self.count[i]:
            while i > 1 and (i & 1 or not self.count[i + 1]):
                i >>= 1
            if i <= 1:
                return None
            i += 1
            while i < self.leaves:
                i = 2 * i if self.count[2 * i] else 2 * i + 1
        room = i - self.leaves
        self._add(room, -1)
        return room, self.open[room].pop()


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Each document's ids, ``end_id`` last, cut into pieces that fit.

    ``tokenizer`` is a tokenizer's definition. Only documents longer than
    ``capacity`` are cut; their first piece takes the remainder and may be
    shorter. A null or empty text is a piece of the end id alone. With
    ``keep_ids`` the ids come along as unsigned 32-bit integers in binary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = array_bytes(end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shared.value)
        for batch in batches:
            rows = []
            texts = (text.as_py() for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                ids += end
                total = len(ids) // 4
                at, piece = 0, 0
                while at < total:
                    length = min(capacity, total) if at else (total - 1) % capacity + 1
                    part = ids[4 * at : 4 * (at + length)]
                    rows.append((doc_id, piece, at, length, zlib.crc32(part), part if keep_ids else None))
                    at, piece = at + length, piece + 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = list(zip(*rows)) or [[] for _ in names]
            made = pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)
            yield made if keep_ids else made.select(names[:-1])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def array_bytes(token_id: int) -> bytes:
    return token_id.to_bytes(4, "little")


def pack(pieces: DataFrame, capacity: int, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with the sequence each goes to and its offset there.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; other columns are
    kept. ``order`` names columns that tell pieces apart, for the same packing
    on every run; rows that repeat are packed each. Offsets in a sequence
    follow on from 0 without gaps.
    """
    pieces = stored(pieces, "pieces")
    tasks = max(1, math.ceil(pieces.count() / PIECES_PER_TASK))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rooms = OpenSequences(capacity)
        next_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, offsets = [], []
            for length in batch.column("length").to_pylist():
                found = rooms.take(length) if length < capacity else None
                if found:
                    room, sequence = found
                else:
                    room, sequence, next_id = capacity, next_id, next_id + 1
                ids.append(sequence)
                offsets.append(capacity - room)
                rooms.put(room - length, sequence)
            batch = batch.append_column("sequence_id", pa.array(ids, pa.int64()))
            yield batch.append_column("offset", pa.array(offsets, pa.int64()))

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return (
        pieces.repartition(tasks, F.xxhash64(*order))
        .sortWithinPartitions(F.desc("length"), *order)
        .mapInArrow(fit, schema)
    )


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)`` from packed pieces that kept their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer: str = "byte_bpe_50k.json", end_id: int = 0) -> DataFrame:
    """Where every piece of every document goes."""
    return pack(token_pieces(docs, tokenizer_json(tokenizer), end_id, capacity), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table in sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
