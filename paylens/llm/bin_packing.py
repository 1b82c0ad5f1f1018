"""Packing documents into training sequences of several permitted lengths.

Documents are cut into pieces no longer than the longest sequence. The pieces are packed by best
fit, longest first: each goes to the open sequence that it fills best. If none has room, a sequence
of the length that costs least per filled place is opened, judged by what the pieces left over
could fill. In the end every sequence shrinks to the shortest permitted length for its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.staging import stage
from paylens.llm.tokens import encoder, id_type

CAPACITIES = (512, 1024, 2048, 4096)
#: What a sequence costs besides its places, in places: its start-up.
OVERHEAD = 64
#: Pieces that one task packs at a time.
GROUP_PIECES = 50_000


def token_counts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` without its text but with ``length``, the number of its tokens and an end mark."""
    dtype = id_type(tokenizer)
    width = int(dtype[-1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, dtype)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            lengths = []
            for start in range(0, batch.num_rows, 64):
                lengths += [len(ids) // width + 1 for ids in encode([t or "" for t in texts.slice(start, 64).to_pylist()])]
            kept = [name for name in batch.schema.names if name not in (text, "length")]
            columns = [batch.column(batch.schema.get_field_index(name)) for name in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lengths, pa.int64())], [*kept, "length"])

    rest = docs.drop("length")
    schema = rest.drop(text).withColumn("length", F.lit(0).cast("long")).schema
    return rest.mapInArrow(count, schema)


def cheapest_capacity(length: int, sizes: list[int], capacities: tuple[int, ...], overhead: int) -> int:
    """The capacity with the least cost per filled place for a piece and what else could join it.

    ``sizes`` are the pieces still to come, ascending. What they could fill is estimated by taking
    the longest that fits, again and again.
    """
    best, least = capacities[-1], float("inf")
    for capacity in capacities:
        if capacity < length:
            continue
        room, end = capacity - length, len(sizes)
        while room and (end := bisect_left(sizes, room + 1, 0, end)):
            room -= sizes[end - 1]
            end -= 1
        cost = (capacity + overhead) / (capacity - room)
        if cost < least:
            best, least = capacity, cost
    return best


def best_fit(lengths: list[int], capacities: tuple[int, ...], overhead: int = OVERHEAD) -> list[tuple[int, int, int]]:
    """Bin, place in it and capacity of the bin for each piece, none longer than the last capacity."""
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    coming = sorted(lengths)
    rooms: list[tuple[int, int]] = []
    filled: list[int] = []
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for i in order:
        length = lengths[i]
        coming.pop()
        at = bisect_left(rooms, (length, -1))
        if at < len(rooms):
            room, box = rooms.pop(at)
        else:
            room, box = cheapest_capacity(length, coming, capacities, overhead), len(filled)
            filled.append(0)
        placed[i] = (box, filled[box])
        filled[box] += length
        if room > length:
            insort(rooms, (room - length, box))
    final = [capacities[bisect_left(capacities, size)] for size in filled]
    return [(box, start, final[box]) for box, start in placed]


def pack_documents(
    docs: DataFrame,
    key: str = "doc_id",
    length: str = "length",
    capacities: tuple[int, ...] = CAPACITIES,
    overhead: int = OVERHEAD,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """One row per piece: ``bin_id, capacity, bin_start, doc_id, piece, piece_start, piece_length``.

    ``bin_start`` is the piece's place in its sequence, ``piece_start`` its place in the document.
    Rows that repeat a key are packed each. Documents of length 0 or NULL have no pieces. Pieces are
    dealt at random into groups of about ``group_pieces``, packed one by one, so that a task holds a
    bounded number of lengths; each group wastes a few sequences at most.
    """
    longest = max(capacities)
    starts = F.sequence(F.lit(0).cast("long"), F.col(length) - 1, F.lit(longest).cast("long"))
    sized = docs.filter(F.col(length) > 0).select(F.col(key).cast("long").alias("doc_id"), F.col(length), F.posexplode(starts))
    pieces = sized.select(
        "doc_id",
        F.col("pos").alias("piece"),
        F.col("col").alias("piece_start"),
        F.least(F.lit(longest), F.col(length) - F.col("col")).cast("long").alias("piece_length"),
    )
    pieces = stage(pieces, "document-pieces")
    groups = pieces.count() // group_pieces + 1
    dealt = pieces.withColumn("bin_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"], ignore_index=True)
        found = best_fit(group["piece_length"].tolist(), tuple(sorted(capacities)), overhead)
        bins, places, sizes = zip(*found)
        group["bin_id"] = [f"{group['bin_group'].iat[0]}-{box}" for box in bins]
        return group.assign(bin_start=places, capacity=sizes)[columns]

    columns = ["bin_id", "capacity", "bin_start", "doc_id", "piece", "piece_start", "piece_length"]
    schema = "bin_id string, capacity long, bin_start long, doc_id long, piece int, piece_start long, piece_length long"
    return dealt.groupBy("bin_group").applyInPandas(pack, schema)
