"""The best documents for each of many search items, ranked by the words they share.

The search is turned round: the items are indexed, not the documents. The index, from each term to the
items that hold it, goes to every task; documents stream through it once, and each task keeps a short
heap of the best documents per item. Only the heaps are shuffled, to be merged. Items are
taken in blocks of bounded size, so the index fits a task however many items there are.

Scores are whole numbers, so they are the same in any order of addition and on any machine.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylens.llm.staging import stage

#: Bytes of item text that are indexed at a time.
BLOCK_BYTES = 16 << 20
#: Items times documents that are scored at a time.
CELLS = 1 << 20
#: Each byte of UTF-8 as it counts in terms: digits, letters and all of other alphabets; A to Z as lower case.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8; NULL has none."""
    return (text or "").encode().translate(LETTERS).split()


class ItemIndex:
    """Which items hold which term, and how often."""

    def __init__(self, items: list[tuple]):
        self.ids = [item for item, _ in items]
        postings: dict[bytes, list[tuple[int, int]]] = {}
        for row, (_, text) in enumerate(items):
            for term, times in Counter(terms(text)).items():
                postings.setdefault(term, []).append((row, times))
        self.places = {term: i for i, term in enumerate(postings)}
        self.starts = np.cumsum([0, *map(len, postings.values())])
        flat = np.array([entry for found in postings.values() for entry in found], np.int64).reshape(-1, 2)
        self.rows, self.times = flat[:, 0], flat[:, 1]

    def counts(self, found: list[bytes]) -> dict[int, int]:
        """How often a document's terms hold each of the indexed ones."""
        counts = Counter(map(self.places.get, found))
        counts.pop(None, None)
        return counts

    def scores(self, docs: np.ndarray, places: np.ndarray, values: np.ndarray, n_docs: int) -> np.ndarray:
        """Sums by document and item of each term's value, times its number in the item."""
        sizes = (self.starts[places + 1] - self.starts[places]).astype(np.int64)
        at = np.repeat(self.starts[places] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        total = np.zeros(n_docs * len(self.ids), np.int64)
        np.add.at(total, np.repeat(docs, sizes) * len(self.ids) + self.rows[at], np.repeat(values, sizes) * self.times[at])
        return total.reshape(n_docs, len(self.ids))


def _statistics(docs: DataFrame, index: ItemIndex) -> tuple[int, int, np.ndarray]:
    """Documents with terms, their terms, and the documents that hold each indexed term."""
    size = len(index.places)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            for text in batch.column(1):
                found = terms(text.as_py())
                total[-2:] += bool(found), len(found)
                total[list(set(map(index.places.get, found)) - {None})] += 1
        places = np.flatnonzero(total)
        for at in range(0, len(places), 50_000):
            part = places[at : at + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(total[part])], ["place", "n"])

    found = docs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size + 2, np.int64)
    total[found.column("place").to_numpy()] = found.column("n").to_numpy()
    return int(total[-2]), int(total[-1]), total[:-2]


class Best:
    """The ``top`` best documents of each item seen so far: high scores first, then low ids."""

    def __init__(self, items: int, top: int):
        self.top, self.heaps, self.least = top, [[] for _ in range(items)], np.zeros(items, np.int64)

    def add(self, ids: list[int], scores: np.ndarray) -> None:
        for row, item in zip(*np.nonzero((scores > 0) & (scores >= self.least))):
            heap, entry = self.heaps[item], (int(scores[row, item]), -ids[row])
            if len(heap) < self.top:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.top:
                self.least[item] = heap[0][0]


def _search(docs: DataFrame, index: ItemIndex, top: int) -> DataFrame:
    """``(item, doc_id, score)``: the best documents of each task."""
    n_docs, n_terms, holding = _statistics(docs, index)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, step = Best(len(index.ids), top), max(1, CELLS // max(1, len(index.ids)))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                rows, places, times, lengths = [], [], [], []
                for row, text in enumerate(part.column(1)):
                    found = terms(text.as_py())
                    counts = index.counts(found)
                    rows += [row] * len(counts)
                    places += counts.keys()
                    times += counts.values()
                    lengths.append(100 - 75 + 75 * len(found) * n_docs // max(1, n_terms))
                rows, places, times = (np.array(x, np.int64) for x in (rows, places, times))
                share = 1_000_000_000 * times // (1000 * times + 8 * np.array(lengths, np.int64)[rows])
                best.add(part.column(0).to_pylist(), index.scores(rows, places, weights[places] * share, len(part)))
        found = [(index.ids[i], -doc, score) for i, heap in enumerate(best.heaps) for score, doc in heap]
        for at in range(0, len(found), 10_000):
            columns = zip(*found[at : at + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return docs.mapInArrow(search, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents ``(doc_id, text)`` for each of ``items (item_id, text)``.

    Terms are runs of digits, letters and non-ASCII characters, A to Z read as lower case. A term weighs more the
    fewer documents hold it, and counts for less the more often it comes and the longer the document is.
    Only scores above 0 are ranked, equal ones by ``doc_id``. Items without terms, and those that no
    document shares a term with, have no rows; of rows that repeat an item's id, all terms count
    together. Rows with a NULL id are left out. Every document is read twice for each block of items.
    """
    docs = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    items = items.filter("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = []
    for block in range(blocks):
        mine = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).groupBy("item_id")
        rows = mine.agg(F.array_join(F.collect_list("text"), " ").alias("text")).collect()
        found.append(stage(_search(docs, ItemIndex([tuple(row) for row in rows]), top), "best-documents"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    merged = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return merged.filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
