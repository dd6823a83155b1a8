"""Token ids in length-delimited binary files, with an index of offsets.

A record is framed as

    length of the payload     8 bytes
    masked checksum of those  4 bytes
    payload
    masked checksum of it     4 bytes
    line feed                 1 byte

and a payload is the width of an id in bytes (1 byte), whether there is a key
(1 byte), the key (8 bytes) and the ids. Numbers are little-endian and
unsigned, but for the key. A masked checksum is a CRC-32 rotated by 15 bits
plus a constant, so that checksums of data that holds checksums stay sound.
The index tells each record's file, offset and size, so that a reader can take
records in any order.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.common import read_table
from quire.llm.tokens import TextEncoder, tokenizer_json
from quire.session import work_dir

# Bytes of text whose ids go to one file; a file is read as a whole.
TEXT_PER_FILE = 32 << 20
# Bytes of records that are handed on together.
BATCH = 1 << 20

_FRAME = "<QI"
_HEAD = "<BBq"
_MASK = 0xA282EAD8


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


def frame(key: int | None, ids: np.ndarray, width: int) -> bytes:
    """One record without its line feed."""
    payload = struct.pack(_HEAD, width, key is not None, key or 0) + ids.astype(f"<u{width}").tobytes()
    length = len(payload).to_bytes(8, "little")
    return length + masked(length).to_bytes(4, "little") + payload + masked(payload).to_bytes(4, "little")


def unframe(data: bytes | memoryview, at: int = 0) -> tuple[int | None, np.ndarray, int]:
    """Key and ids of the record at ``at``, and where the next one begins."""
    length, check = struct.unpack_from(_FRAME, data, at)
    if masked(data[at : at + 8]) != check:
        raise ValueError(f"broken record length at byte {at}")
    payload = data[at + 12 : at + 12 + length]
    end = at + 12 + length
    if len(payload) < length or masked(payload) != int.from_bytes(data[end : end + 4], "little"):
        raise ValueError(f"broken record at byte {at}")
    width, has_key, key = struct.unpack_from(_HEAD, payload)
    return key if has_key else None, np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_HEAD)), end + 5


def write_records(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of all documents, ``end_id`` last, in ascending ``doc_id``.

    ``tokenizer`` is a tokenizer's definition. Null ``doc_id`` comes first; a
    null text is empty. File names sort in the order of the documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shared.value)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id) < 1 << 16 else 4
        for batch in batches:
            rows, size = [], 0
            texts = (text.as_py() for text in batch.column(1))
            for key, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                rows.append(frame(key, np.append(np.frombuffer(ids, "<u4"), end_id), width))
                size += len(rows[-1])
                if size >= BATCH:
                    yield pa.record_batch([pa.array(rows, pa.binary())], ["record"])
                    rows, size = [], 0
            yield pa.record_batch([pa.array(rows, pa.binary())], ["record"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    files = math.ceil((size + 1) / TEXT_PER_FILE)
    records = docs.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, "record binary")
    # The text writer puts out a string's bytes as they are.
    records.select(F.col("record").cast("string")).write.text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record read back and checked: its place, key, ids and sums.

    ``before`` counts the ids of the records before it in its file.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["file", "offset", "size", "doc_id", "before", "n_tokens", "ids_crc32", "ids"]
        kinds = [pa.string(), *[pa.int64()] * 6, pa.binary()]
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                data = memoryview(content.as_buffer())
                at, before, rows, first = 0, 0, [], 0
                while at < len(data):
                    key, ids, end = unframe(data, at)
                    ids = ids.astype("<u4").tobytes()
                    rows.append((name.as_py(), at, end - at, key, before, len(ids) // 4, zlib.crc32(ids), ids))
                    at, before = end, before + len(ids) // 4
                    if at - first >= BATCH or at >= len(data):
                        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, first = [], at

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = "file string, offset long, size long, doc_id long, before long, n_tokens long, ids_crc32 long, ids binary"
    return files.mapInArrow(parse, schema)


def write_index(spark: SparkSession, records: str, path: str) -> DataFrame:
    """Write the index of the files in ``records`` and return it."""
    read_records(spark, records).drop("ids").write.parquet(path)
    return spark.read.parquet(path)


def with_start(index: DataFrame) -> DataFrame:
    """The index with ``start``, the ids of all records before each one."""
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    earlier = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"))
    return index.join(F.broadcast(files), "file").withColumn("start", F.col("first") + F.col("before"))


def document_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table as records: where each begins, its size and sum."""
    path = work_dir(spark, "token-records")
    write_records(read_table(spark, data_dir, "documents"), f"{path}/records", tokenizer_json("word_bpe_49k.json"), 1)
    index = write_index(spark, f"{path}/records", f"{path}/index")
    return with_start(index).select("doc_id", "start", "n_tokens", "ids_crc32")
