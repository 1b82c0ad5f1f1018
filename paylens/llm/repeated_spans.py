"""Removing passages of texts that also occur elsewhere, byte by byte.

Every string of 200 bytes has an anchor, the piece of it with the smallest hash, so equal strings
have equal anchors. Runs of strings with one anchor are segments; segments meet by their anchor's
hash. Equal segments are counted. Where different segments share an anchor, a suffix array over the
runs of bytes in which they agree or differ shows which of their strings are equal. It is built by
grouping suffixes by their Lyndon prefixes, from the largest group down, with previous-smaller
pointers (Baier, 2016).
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.mixing import mix
from paylens.llm.staging import stage

LENGTH = 200
ANCHOR = 40
TASK_ROWS = 2000
#: A byte that UTF-8 never has.
PAD = 255
BASE = np.uint64(0x9FB21C651E98DF25)
CODES = mix(np.arange(256), 31)


def suffix_array(text: list[int]) -> list[int]:
    """The suffixes of ``text`` in order. Its last symbol must be its smallest and occur once."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, size = [0] * n, [0] * n, [0] * n
    start = 0
    for i, s in enumerate(order):
        if text[s] != text[order[start]]:
            start = i
        place[s], group[s] = i, start
        size[start] += 1
    smaller, end = [-1] * n, n
    while end:
        start = group[order[end - 1]]
        for s in sorted(order[start:end]):
            p = s - 1
            while p >= 0 and group[p] >= start:
                p = smaller[p]
            smaller[s] = p
        counts = Counter(smaller[s] for s in order[start:end])
        counts.pop(-1, None)
        levels: dict[int, list[int]] = {}
        for p, k in counts.items():
            levels.setdefault(k, []).append(p)
        for k in sorted(levels, reverse=True):
            moved = Counter(group[p] for p in levels[k])
            for p in levels[k]:  # to the end of its group
                g = group[p]
                size[g] -= 1
                last = g + size[g]
                other = order[last]
                order[last], order[place[p]] = p, other
                place[other], place[p] = place[p], last
            fresh = {g: g + size[g] for g in moved}
            for p in levels[k]:
                group[p] = fresh[group[p]]
            for g, count in moved.items():
                size[fresh[g]] = count
        end = start
    result, free, placed = [n - 1] * n, list(range(n)), [False] * n
    placed[n - 1] = True
    for i in range(n):
        p = result[i] - 1
        while p >= 0 and not placed[p]:
            result[free[group[p]]] = p
            free[group[p]] += 1
            placed[p] = True
            p = smaller[p]
    return result


def first_smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest hash, by its upper half, in each window of ``width``."""
    least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def segments(text: bytes) -> tuple[np.ndarray, ...]:
    """First start, number of starts, anchor's place, its hash and the content's of each segment."""
    n = len(text) - LENGTH + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 5
    data = np.frombuffer(text, np.uint8)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(len(data), BASE))))
        inverse = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(len(data), np.uint64(pow(int(BASE), -1, 1 << 64))))))
        upto = np.concatenate((np.zeros(1, np.uint64), np.cumsum(CODES[data] * powers[:-1])))
        hashed = lambda a, b: (upto[b] - upto[a]) * inverse[a]
        places = np.arange(len(data) - ANCHOR + 1)
        anchors = mix(hashed(places, places + ANCHOR), 32)
        anchor = first_smallest(anchors, LENGTH - ANCHOR + 1)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        count = np.diff(np.append(first, n))
        at = anchor[first]
        content = mix(hashed(first, first + count - 1 + LENGTH) + (at - first).astype(np.uint64) * BASE, 33)
    return first, count, at - first, anchors[at].view(np.int64), content.view(np.int64)


def aligned(contents: list[bytes], places: np.ndarray) -> np.ndarray:
    """The ``contents`` as rows of bytes with their anchors, at ``places``, in one column."""
    table = np.full((len(contents), 2 * LENGTH - ANCHOR), PAD, np.uint8)
    sizes = np.array([len(c) for c in contents])
    rows = np.repeat(np.arange(len(contents)), sizes)
    columns = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(LENGTH - ANCHOR - places, sizes)
    table[rows, columns] = np.frombuffer(b"".join(contents), np.uint8)
    return table


def forks(groups: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(group, column)`` wherever two rows of a group, equal up to there, differ for the first time."""
    keys = np.concatenate((groups.astype(">u4").view(np.uint8).reshape(-1, 4), table), axis=1)
    order = np.argsort(np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel())
    differ = table[order[1:]] != table[order[:-1]]
    found = np.flatnonzero((groups[order[1:]] == groups[order[:-1]]) & differ.any(1))
    return groups[order[found]], differ[found].argmax(1)


def equal_strings(groups: np.ndarray, contents: list[bytes], places: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(content, start, end)`` of all that contents of one group share in strings of 200 bytes.

    Contents of a group have the same anchor, at ``places``, and equal strings lie alike around it.
    The bytes are cut where any two contents of the group part. Two contents have such a run of
    bytes in common as a whole or not at all, so the suffix array is built over runs, not bytes.
    """
    table, middle = aligned(contents, places), LENGTH - ANCHOR
    after, before = forks(groups, table[:, middle:]), forks(groups, np.ascontiguousarray(table[:, middle - 1 :: -1]))
    cuts = np.zeros((groups.max() + 1, table.shape[1]), bool)
    cuts[:, 0] = True
    cuts[after[0], middle + after[1]] = True
    cuts[before[0], middle - before[1]] = True
    row, column = np.nonzero(cuts[groups])
    last = np.flatnonzero(np.diff(row, append=-1))
    end = np.append(column[1:], 0)
    end[last] = table.shape[1]
    with np.errstate(over="ignore"):
        powers, runs = np.cumprod(np.full(table.shape[1], BASE)), np.zeros(len(row), np.uint64)
        for at in range(0, len(table), TASK_ROWS):  # the sums take many times the memory of the bytes
            part = slice(*np.searchsorted(row, (at, at + TASK_ROWS)))
            upto = np.pad(np.cumsum(CODES[table[at : at + TASK_ROWS]] * powers, axis=1), ((0, 0), (1, 0)))
            runs[part] = upto[row[part] - at, end[part]] - upto[row[part] - at, column[part]]
        runs = mix(runs + mix(groups[row], 34), 35)
    symbols = np.unique(runs, return_inverse=True)[1] + 2
    # A 1 ends each content, and a 0 the text.
    text = np.append(np.insert(symbols, last + 1, 1), 0)
    row, column, end = (np.append(np.insert(c, last + 1, c[last]), 0) for c in (row, column, end))
    order = np.array(suffix_array(text.tolist()))
    shared = np.zeros(len(text), np.int64)
    a, b, length = order[:-1], order[1:], 0
    while len(a):
        same = (text[a + length] == text[b + length]) & (text[a + length] > 1)
        a, b, length = a[same], b[same], length + 1
        shared[a] = shared[b] = length
    found = np.flatnonzero(shared)
    owner = row[found]
    first = (middle - places)[owner]
    start = np.maximum(column[found] - first, 0)
    stop = np.minimum(end[found + shared[found] - 1] - first, np.array([len(c) for c in contents])[owner])
    fits = stop - start >= LENGTH
    return owner[fits], start[fits], stop[fits]


def _spans(pieces: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ``pieces`` merged, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(pieces):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row of ``docs``.

    A byte is removed if a string of 200 bytes over it starts anywhere else too, in the same text or
    another. ``kept`` is what remains, as bytes, since a span may end within a character. A NULL
    text is empty; equal rows are copies of each other.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary").alias("body")
    rows = docs.select(F.xxhash64(key, text).alias("row"), F.col(key).cast("long").alias("doc_id"), body)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                found = [segments(data) for data in part.column(1).to_pylist()]
                start, starts, place, anchor, content = (np.concatenate(c) for c in zip(*found))
                row = np.repeat(part.column(0).to_numpy(), [len(f[0]) for f in found])
                # The two counts are below 256 each, so one number holds the whole position.
                columns = [row, start << 16 | starts << 8 | place, anchor, content]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "at", "anchor", "content"])

    schema = "row long, at long, anchor long, content long"
    start, starts = F.shiftright("at", 16), F.shiftright("at", 8).bitwiseAND(255)
    cuts = stage(rows.select("row", "body").mapInArrow(cut, schema), "segments")
    contents = cuts.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("row", "at")).alias("first"))
    contents = stage(contents, "segment-contents")
    several = contents.groupBy("anchor").agg(F.count("*").alias("m"), F.max("n").alias("n")).filter("m > 1")
    unclear = contents.join(several.select("anchor"), "anchor").select("anchor", "first.*")
    lists = unclear.groupBy("row").agg(F.collect_list(F.struct("anchor", "at")).alias("list"))
    fetched = rows.dropDuplicates(["row"]).join(lists, "row").select("row", "body", F.explode("list").alias("s"))
    content = F.substring("body", start.cast("int") + 1, (starts + LENGTH - 1).cast("int")).alias("bytes")
    task = F.pmod(F.xxhash64("anchor"), F.lit(contents.count() // TASK_ROWS + 1)).alias("task")
    fetched = fetched.select("row", "body", "s.*").select("row", "at", "anchor", content, task)

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        groups = np.unique(task["anchor"].to_numpy(), return_inverse=True)[1]
        owner, start, end = equal_strings(groups, task["bytes"].tolist(), task["at"].to_numpy() & 255)
        first = task["at"].to_numpy()[owner] >> 16
        return pd.DataFrame({"row": task["row"].to_numpy()[owner], "start": first + start, "end": first + end})

    partly = fetched.groupBy("task").applyInPandas(compare, "row long, start long, end long")
    copied = cuts.join(contents.filter("n > 1").select("content"), "content")
    copied = copied.select("row", start.alias("start"), (start + starts - 1 + LENGTH).alias("end"))
    repeats = stage(copied.unionByName(partly), "repeats").groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("pieces"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                out = []
                for r in batch.slice(at, 100).to_pylist():
                    spans = _spans([(p["start"], p["end"]) for p in r["pieces"] or []])
                    edges = [0, *(x for span in spans for x in span), len(r["body"])]
                    kept = b"".join(r["body"][a:b] for a, b in zip(edges[::2], edges[1::2]))
                    removed = len(r["body"]) - len(kept)
                    out.append((r["doc_id"], len(r["body"]), removed, len(spans), hashlib.sha256(kept).hexdigest(), kept))
                types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], RESULT)

    joined = rows.join(repeats, "row", "left").select("doc_id", "body", "pieces")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


RESULT = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
