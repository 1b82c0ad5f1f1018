"""Token ids of documents in binary shards, with a minimal perfect hash index for keyed access.

A shard is a header, the documents' keys, the index and the raw ids as unsigned integers of 16 bits, or 32 for a large vocabulary. The
index maps each key to its own slot out of as many slots as there are documents; the slot holds a
fingerprint of the key and the place of its ids. A lookup costs a few hashes, whatever the number
of documents, and the fingerprint tells keys that are not in the shard.

Shards end with a zero byte. That byte is what Spark's text writer puts after each value, so Spark
writes the files to any storage it reaches.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylens.llm.mixing import mix
from paylens.llm.staging import stage
from paylens.llm.tokens import encoder, id_type

MAGIC = b"IDS1"
#: Partition and number of the shard, documents, ids, bytes of the index and of an id.
HEADER = struct.Struct("<4s6Q")
END_ID = 2
SHARD_IDS = 4 << 20
#: Shards in a file, which is read whole.
FILE_SHARDS = 16
#: Slots of a level of the index for each key that reaches it.
LOOSE = 1.6


class PerfectHash:
    """Maps ``n`` distinct 64-bit hashes to the slots 0 to ``n - 1``, level by level.

    A key takes its bit in the first level where no other key wants the same bit; its slot is the
    number of bits set before that one.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = [np.cumsum(bits, dtype=np.int64) - 1 for bits in levels]
        self.bases = np.cumsum([0, *(int(bits.sum()) for bits in levels)])

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        levels = []
        while len(hashes):
            places = cls._places(hashes, len(levels), int(len(hashes) * LOOSE) + 1)
            wanted = np.bincount(places, minlength=int(len(hashes) * LOOSE) + 1)
            levels.append(wanted == 1)
            hashes = hashes[wanted[places] > 1]
        return cls(levels)

    @staticmethod
    def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(hashes, level + 1) % np.uint64(size)).astype(np.int64)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash; -1, or any slot, for one that was not built in."""
        found = np.full(len(hashes), -1, np.int64)
        for level, bits in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            places = self._places(hashes[open_], level, len(bits))
            hit = bits[places]
            found[open_[hit]] = self.bases[level] + self.ranks[level][places[hit]]
        return found

    def dump(self) -> bytes:
        parts = [struct.pack("<Q", len(self.levels))]
        parts += [struct.pack("<Q", len(bits)) + np.packbits(bits).tobytes() for bits in self.levels]
        return b"".join(parts)

    @classmethod
    def load(cls, data: memoryview) -> PerfectHash:
        (count,), at, levels = struct.unpack_from("<Q", data), 8, []
        for _ in range(count):
            (size,) = struct.unpack_from("<Q", data, at)
            packed = np.frombuffer(data, np.uint8, (size + 7) // 8, at + 8)
            levels.append(np.unpackbits(packed, count=size).astype(bool))
            at += 8 + len(packed)
        return cls(levels)


def key_hashes(keys: np.ndarray, missing: np.ndarray) -> np.ndarray:
    """Distinct hashes for sorted keys: repeats of a key are told apart by their number."""
    same = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (missing[1:] != missing[:-1])]) if len(keys) else []
    copy = np.arange(len(keys)) - np.repeat(same, np.diff(np.r_[same, len(keys)]).astype(int)) if len(keys) else keys
    hashes = mix(keys.view(np.uint64), 0)
    odd = (copy > 0) | missing
    hashes[odd] = mix(mix(hashes[odd] + copy[odd].astype(np.uint64), 77), 78) + missing[odd].astype(np.uint64)
    return hashes


class Shard:
    """A shard read from bytes."""

    def __init__(self, data: memoryview):
        _, self.partition, self.number, n, self.n_ids, index, self.width = HEADER.unpack_from(data)
        at = HEADER.size
        self.keys = np.frombuffer(data, np.int64, n, at)
        self.missing = np.frombuffer(data, np.uint8, n, at + 8 * n).astype(bool)
        at += 9 * n
        self.fingerprints = np.frombuffer(data, np.uint32, n, at)
        self.offsets = np.frombuffer(data, np.uint64, n, at + 4 * n)
        self.lengths = np.frombuffer(data, np.uint64, n, at + 12 * n)
        at += 20 * n
        self.index = PerfectHash.load(data[at : at + index])
        end = at + index + self.width * self.n_ids
        self.ids, self.size = data[at + index : end], end + 1

    def ids_at(self, slot: int) -> np.ndarray:
        start = self.width * int(self.offsets[slot])
        stored = np.frombuffer(self.ids, f"<u{self.width}", int(self.lengths[slot]), start)
        return stored.astype("<u4")

    def find(self, hashes: np.ndarray) -> list[tuple[int, np.ndarray] | None]:
        """Place and ids of the document of each hash, None where the shard has none."""
        slots = self.index.slots(hashes)
        prints = (hashes >> np.uint64(32)).astype(np.uint32)
        known = (slots >= 0) & (self.fingerprints[slots] == prints)
        return [(int(self.offsets[s]), self.ids_at(s)) if ok else None for s, ok in zip(slots, known)]


def pack_shard(partition: int, number: int, keys: list[int | None], ids: list[bytes], width: int) -> bytes:
    missing = np.array([key is None for key in keys])
    values = np.array([key or 0 for key in keys], np.int64)
    hashes = key_hashes(values, missing)
    index = PerfectHash.build(hashes)
    lengths = np.array([len(x) // width for x in ids], np.uint64)
    slots = index.slots(hashes)
    order = np.empty(len(keys), np.int64)
    order[slots] = np.arange(len(keys))
    offsets = np.cumsum(lengths, dtype=np.uint64) - lengths
    packed = index.dump()
    head = HEADER.pack(MAGIC, partition, number, len(keys), int(lengths.sum()), len(packed), width)
    prints = (hashes >> np.uint64(32)).astype(np.uint32)
    columns = (values, missing.astype(np.uint8), prints[order], offsets[order], lengths[order])
    return b"".join([head, *(c.tobytes() for c in columns), packed, *ids])


def write_shards(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID) -> None:
    """Encode every text with ``tokenizer`` and write the ids to shards in the new folder ``path``.

    ``end_id`` follows each document. Documents are written in ascending order of ``key``, NULL
    first; rows that repeat a key are all stored, next to each other. A NULL text is empty. The
    tokenizer's file must be readable under the same path on every executor.
    """

    dtype = id_type(tokenizer, end_id)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer, dtype), np.array([end_id], dtype).tobytes()
        partition, number, keys, ids, size = TaskContext.get().partitionId(), 0, [], [], 0

        def shard() -> pa.RecordBatch:
            data = pack_shard(partition, number, keys, ids, len(end))
            return pa.RecordBatch.from_pydict({"shard": pa.array([data], pa.binary())})

        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                rows = batch.slice(start, 64)
                keys += rows.column(0).to_pylist()
                ids += [found + end for found in encode(rows.column(1).to_pylist())]
                size += sum(map(len, ids[-rows.num_rows :]))
                if size >= len(end) * SHARD_IDS:
                    yield shard()
                    number, keys, ids, size = number + 1, [], [], 0
        if keys:
            yield shard()

    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    packed = ordered.mapInArrow(pack, "shard binary").select(F.col("shard").cast("string"))
    packed.write.options(lineSep="\0", maxRecordsPerFile=FILE_SHARDS).text(path)


def shards(data: bytes) -> Iterator[Shard]:
    """The shards of one file."""
    view, at = memoryview(data), 0
    while at < len(data):
        yield (shard := Shard(view[at:]))
        at += shard.size


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id, start, n_tokens, ids_crc32``.

    Every document is found through the index of its shard. ``start`` is the number of ids of all
    documents before it.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0):
                for shard in shards(file.as_py()):
                    found = shard.find(key_hashes(shard.keys, shard.missing))
                    n = len(found)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "partition": pa.array([shard.partition] * n, pa.int64()),
                            "number": pa.array([shard.number] * n, pa.int64()),
                            "doc_id": pa.array(shard.keys, pa.int64(), mask=shard.missing),
                            "place": pa.array([offset for offset, _ in found], pa.int64()),
                            "n_tokens": pa.array([len(ids) for _, ids in found], pa.int64()),
                            "ids_crc32": pa.array([zlib.crc32(ids.tobytes()) for _, ids in found], pa.int64()),
                        }
                    )

    schema = "partition long, number long, doc_id long, place long, n_tokens long, ids_crc32 long"
    files = spark.read.format("binaryFile").load(path).select("content")
    documents = stage(files.mapInArrow(unpack, schema), "shard-documents")
    totals = documents.groupBy("partition", "number").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("partition", "number")) - F.col("total")
    starts = stage(totals.withColumn("before", before).drop("total"), "shard-starts")
    placed = documents.join(starts, ["partition", "number"])
    return placed.select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def look_up(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """``doc_id, ids`` of the documents with the given keys; keys that are not stored give no row."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.array(keys, np.int64)
        for batch in batches:
            for file in batch.column(0):
                for shard in shards(file.as_py()):
                    found = shard.find(mix(wanted.view(np.uint64), 0))
                    hits = [(key, hit[1]) for key, hit in zip(keys, found) if hit]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": pa.array([key for key, _ in hits], pa.int64()),
                            "ids": pa.array([ids.astype(np.int64) for _, ids in hits], pa.list_(pa.int64())),
                        }
                    )

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(search, "doc_id long, ids array<long>")
