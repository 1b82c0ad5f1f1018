"""Groups of near copies: texts whose sets of five-word shingles have a Jaccard similarity of 0.8.

Texts with equal sets are one class and are compared once. Two similar sets share some of the shingles
with the lowest hashes (prefix filter), so only classes that share one of those are compared. The prefix
is longer than it must be, by ``SPARE`` of the set: similar sets then share so many of its shingles that
each can drop as many of its most common ones. Which are common is counted exactly, so passages that very
many texts hold form no groups, however large the corpus is.

Each class carries a bitmap of its whole set. Where bitmaps and sizes leave no room for the similarity to
any other of its group, the set itself is never sent there. The rest of a group is joined with itself by a
signature tree: its nodes hold the combined token bitmaps and the range of sizes of the sets below,
which bound the overlap of any two sets of two nodes. Pairs of nodes that cannot reach the
similarity, or that are linked already, are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.components import connected_components
from paylens.llm.mixing import mix
from paylens.llm.staging import stage
from paylens.llm.shingle_sets import shingle_sets

WIDTH = 5
PERCENT = 80
LEAF = 32
#: The prefix is longer than it must be by one in so many shingles.
SPARE = 20
#: Sets of one shared shingle that a task joins at a time, and their shingles; larger groups are joined
#: block by block.
BLOCK, BLOCK_SHINGLES = 4096, 4 << 20
#: 64-bit words of bitmaps that are compared at a time.
COMPARED = 4 << 20
GROUP = ("token", "n", "total")
#: Rows of small groups that share a task.
TASK_ROWS = 4000


class SignatureTree:
    """A binary tree over sets: bitmaps combined by OR, and ranges of sizes."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets])
        bits = 1 << max(9, min(15, int(self.sizes.max()).bit_length() + 2))
        self.maps = np.zeros((len(sets), bits // 64), np.uint64)
        places = np.concatenate(sets).view(np.uint64) % np.uint64(bits)
        rows = np.repeat(np.arange(len(sets)), self.sizes)
        np.bitwise_or.at(self.maps, (rows, (places >> np.uint64(6)).astype(int)), np.uint64(1) << (places & np.uint64(63)))
        # Tokens that share a bit with another of the same set can hide from a bitmap.
        self.hidden = self.sizes - np.bitwise_count(self.maps).sum(1, dtype=np.int64)
        self.label = np.arange(len(sets))
        self.nodes: dict[tuple[int, int], tuple] = {}

    def node(self, lo: int, hi: int) -> tuple:
        if (lo, hi) not in self.nodes:
            sizes = self.sizes[lo:hi]
            self.nodes[lo, hi] = np.bitwise_or.reduce(self.maps[lo:hi]), sizes.min(), sizes.max(), self.hidden[lo:hi].max()
        return self.nodes[lo, hi]

    def join(self, percent: int) -> np.ndarray:
        """Link all sets with at least ``percent`` similarity; gives a label per linked group."""
        todo = [((0, len(self.sets)), (0, len(self.sets)))]
        while todo:
            a, b = todo.pop()
            if a != b and (self._linked(a, b) or not self._reachable(self.node(*a), self.node(*b), percent)):
                continue
            if max(a[1] - a[0], b[1] - b[0]) <= LEAF:
                self._compare(a, b, percent)
                continue
            left, right = self._halves(a), self._halves(b)
            if a == b:  # the last is done first: each half by itself
                todo += [(left[0], left[1]), (left[1], left[1]), (left[0], left[0])]
            else:
                todo += [(x, y) for x in left for y in right]
        return self.label

    @staticmethod
    def _halves(node: tuple[int, int]) -> list[tuple[int, int]]:
        lo, hi = node
        middle = (lo + hi) // 2
        return [(lo, middle), (middle, hi)] if hi - lo > 1 else [node]

    def _linked(self, a: tuple[int, int], b: tuple[int, int]) -> bool:
        first = self.label[a[0]]
        return bool((self.label[slice(*a)] == first).all() and (self.label[slice(*b)] == first).all())

    @staticmethod
    def _reachable(a: tuple, b: tuple, percent: int) -> bool:
        """Whether sets of two nodes can overlap enough, by their bitmaps and sizes."""
        common = int(np.bitwise_count(a[0] & b[0]).sum()) + min(a[3], b[3])
        most = min(common, a[2], b[2])
        return most * (100 + percent) >= percent * (max(a[1], most) + max(b[1], most))

    def _compare(self, a: tuple[int, int], b: tuple[int, int], percent: int) -> None:
        rows, columns = np.arange(*a), np.arange(*b)
        total = self.sizes[rows][:, None] + self.sizes[columns][None]
        common = np.bitwise_count(self.maps[rows][:, None] & self.maps[columns][None]).sum(2, dtype=np.int64)
        common += np.minimum(self.hidden[rows][:, None], self.hidden[columns][None])
        common = np.minimum(common, np.minimum(self.sizes[rows][:, None], self.sizes[columns][None]))
        for i, j in zip(*np.nonzero(common * (100 + percent) >= percent * total)):
            x, y = rows[i], columns[j]
            if self.label[x] == self.label[y]:
                continue
            shared = len(np.intersect1d(self.sets[x], self.sets[y], assume_unique=True))
            if 100 * shared >= percent * (self.sizes[x] + self.sizes[y] - shared):
                self.label[self.label == self.label[y]] = self.label[x]


def bitmap(tokens: np.ndarray) -> np.ndarray:
    """A bitmap of two to four bits for each token, as words of 64 bits; the size is a power of two."""
    words = 1 << max(0, (2 * len(tokens) - 1).bit_length() - 6)
    places = tokens.view(np.uint64) % np.uint64(64 * words)
    found = np.zeros(words, np.uint64)
    np.bitwise_or.at(found, (places >> np.uint64(6)).astype(int), np.uint64(1) << (places & np.uint64(63)))
    return found


def folded(maps: list[np.ndarray], words: int) -> np.ndarray:
    """The same sets as bitmaps of fewer ``words``."""
    return np.stack([np.bitwise_or.reduce(m.reshape(-1, words)) for m in maps])


def could_match(sizes: np.ndarray, maps: list[np.ndarray], parts: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be similar to one of another part, judged by sizes and bitmaps.

    Each set is compared with those of its size or larger, as far as the similarity allows.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, parts, maps = sizes[order], parts[order], [maps[i] for i in order]
    ends = np.searchsorted(sizes, sizes * 100 // percent, "right")
    found, words = np.zeros(len(order), bool), np.array([len(m) for m in maps])
    for width in np.unique(words):
        first, last = np.searchsorted(words, width), np.searchsorted(words, width, "right")
        bits = folded(maps[first : ends[last - 1]], width)
        hidden = sizes[first : ends[last - 1]] - np.bitwise_count(bits).sum(1, dtype=np.int64)
        lo = first
        while lo < last:
            hi = min(last, lo + max(1, int(COMPARED // (width * (ends[min(lo + 127, last - 1)] - lo)))), lo + 128)
            a, b = slice(lo, hi), slice(lo, ends[hi - 1])
            mine, others = slice(lo - first, hi - first), slice(lo - first, ends[hi - 1] - first)
            common = np.bitwise_count(bits[mine, None] & bits[None, others]).sum(2, dtype=np.int64)
            common = np.minimum(common + np.minimum(hidden[mine, None], hidden[None, others]), sizes[a, None])
            fits = common * (100 + percent) >= percent * (sizes[a, None] + sizes[None, b])
            fits &= parts[a, None] != parts[None, b]
            found[a] |= fits.any(1)
            found[b] |= fits.any(0)
            lo = hi
    kept = np.zeros(len(order), bool)
    kept[order] = found
    return kept


def _groups(rows: pd.DataFrame) -> Iterator[np.ndarray]:
    """The places of the rows of each group ``(token, i, j)``."""
    keys = [rows[c].to_numpy() for c in ("j", "i", "token")]
    order = np.lexsort(keys)
    new = np.any([np.diff(key[order]) != 0 for key in keys], axis=0)
    yield from np.split(order, np.flatnonzero(new) + 1)


def _deal(members: DataFrame, rows: int) -> DataFrame:
    """``members (rep, token, n, total, ...)`` with ``i, j``, the blocks of its group to join, and ``task``.

    ``n`` and ``total`` are the classes of the group and the shingles of all of them.
    """
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK), F.ceil(F.col("total") / BLOCK_SHINGLES), F.lit(1)).cast("int")
    mine = F.pmod(F.xxhash64("rep"), blocks).cast("int")
    dealt = members.withColumns({"mine": mine, "other": F.sequence(F.lit(0), blocks - 1)})
    dealt = dealt.withColumn("other", F.explode("other"))
    dealt = dealt.withColumns({"i": F.least("mine", "other"), "j": F.greatest("mine", "other")}).drop("mine", "other")
    alone = (F.col("n") > TASK_ROWS) | (F.col("total") > BLOCK_SHINGLES)
    task = F.when(alone, F.xxhash64("token", "i", "j")).otherwise(F.pmod(F.xxhash64("token"), F.lit(rows // TASK_ROWS + 1)))
    return dealt.withColumn("task", task)


def _comparable(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The ``members`` that may be similar to one of their group that is not in the same ``part`` yet."""
    lists = members.groupBy("rep", "part").agg(F.collect_list(F.struct(*GROUP)).alias("groups"))
    rows = classes.join(lists, "rep").select("rep", "part", "size", "bits", F.explode("groups").alias("g"))

    def test(task: pd.DataFrame) -> pd.DataFrame:
        maps = [np.frombuffer(bits, np.uint64) for bits in task["bits"]]
        sizes, parts, kept = task["size"].to_numpy(), task["part"].to_numpy(), np.zeros(len(task), bool)
        for group in _groups(task):
            kept[group] = could_match(sizes[group], [maps[i] for i in group], parts[group], percent)
        return task.loc[kept, ["rep", "token", "n", "total"]]

    dealt = _deal(rows.select("rep", "part", "size", "bits", "g.*"), members.count())
    return dealt.groupBy("task").applyInPandas(test, "rep long, token long, n long, total long").distinct()


def _links(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all similar sets within each group ``(token, n, total, rep)``."""
    lists = members.groupBy("rep").agg(F.collect_list(F.struct(*GROUP)).alias("groups"))
    found = texts.join(lists, F.col("_id") == F.col("rep")).select("rep", "groups", "_text")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = pa.array([s.tobytes() for s in shingle_sets(part.column(2), WIDTH)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), sets], ["rep", "groups", "set"])

    schema = found.select("rep", "groups", F.lit(b"").alias("set")).schema
    sets = found.mapInArrow(with_sets, schema).select("rep", "set", F.explode("groups").alias("g"))
    dealt = _deal(sets.select("rep", "set", "g.*"), members.count())

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.int64) for s in rows["set"]]
        ids, found = rows["rep"].to_numpy(), []
        for group in _groups(rows):
            order = sorted(group, key=lambda i: (sets[i][0], len(sets[i])))
            labels = SignatureTree([sets[i] for i in order]).join(percent)
            found.append(np.stack([ids[order], ids[order][labels]]))
        a, b = np.concatenate(found, axis=1)
        return pd.DataFrame({"a": a[a != b], "b": b[a != b]})

    return dealt.groupBy("task").applyInPandas(link, "a long, b long")


SUMMARY = "_id long, n_shingles long, class struct<a: long, b: long>, prefix array<long>, bits binary"


def summaries(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Size, class, lowest shingles and bitmap of each text's set; equal sets have equal classes."""
    pair = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    types = [pa.int64(), pair, pa.list_(pa.int64()), pa.binary()]
    for batch in batches:
        rows = []
        for tokens in shingle_sets(batch.column(1), WIDTH):
            a, b = (int(mix(tokens.view(np.uint64), salt).sum(dtype=np.uint64).view(np.int64)) for salt in (21, 22))
            size = len(tokens)
            prefix = size - -(-percent * size // 100) + 1 + size // SPARE if size else 0
            rows.append((size, {"a": a, "b": b}, tokens[:prefix], bitmap(tokens).tobytes()))
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 4, types)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["_id", "n_shingles", "class", "prefix", "bits"])


def _shared(classes: DataFrame, percent: int) -> DataFrame:
    """``(rep, token, n, total)``: the groups of classes that share a shingle of their prefixes.

    Two similar sets share more shingles of their prefixes than either drops here: the share of spare
    ones in the smallest set that it can be similar to. Both order them alike, by the number of classes
    that hold them, so one that both keep is always left.
    """
    tokens = classes.select("rep", "size", F.explode("prefix").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("n")).filter("n > 1")
    lists = tokens.join(shared, "token").groupBy("rep").agg(
        F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("n", "token"))).alias("tokens")
    )
    dropped = F.floor(F.ceil(F.col("size") * percent / 100) / SPARE).cast("int")
    left = F.slice("tokens", 1, F.greatest(F.size("tokens") - dropped, F.lit(0)))
    members = stage(lists.select("rep", "size", F.explode(left).alias("t")).select("rep", "size", "t.token"), "shared-shingles")

    # Shingles with the same classes are one group.
    held = members.groupBy("token").agg(
        F.count("*").alias("n"), F.sum("size").alias("total"), F.bit_xor(F.xxhash64("rep")).alias("who"), F.min("rep").alias("first")
    )
    groups = held.filter("n > 1").groupBy("n", "total", "who", "first").agg(F.min("token").alias("token"))
    return stage(members.join(groups, "token").select("rep", "token", "n", "total"), "similar-classes")


def _whole_clusters(members: DataFrame, classes: DataFrame, texts: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The links within clusters of groups that a task can hold, and the ``members`` of all others.

    Groups with a class in common are one cluster. Similar sets are always in the same one, so it is
    joined as a whole and each set is sent to one task, once.
    """
    tied = members.groupBy("token").agg(F.min("rep").alias("least"))
    clusters = connected_components(members.join(tied, "token").select(F.col("rep").alias("a"), F.col("least").alias("b")))
    sized = clusters.join(classes.select("rep", "size"), F.col("node") == F.col("rep")).select("rep", "component", "size")
    sizes = sized.groupBy("component").agg(F.count("*").alias("n"), F.sum("size").alias("total"))
    placed = stage(sized.join(sizes, "component").select("rep", F.col("component").alias("token"), "n", "total"), "near-clusters")
    fits = (F.col("n") <= BLOCK) & (F.col("total") <= BLOCK_SHINGLES)
    links = stage(_links(placed.filter(fits), texts, percent), "near-links")
    return links, members.join(placed.filter(~fits).select("rep"), "rep", "left_semi")


def _by_group(members: DataFrame, reps: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The links within clusters of any size, found group by group."""
    # The largest group of each class links most near copies; others follow where links may be left.
    largest = members.groupBy("rep").agg(F.max_by(F.struct(*GROUP), F.struct("n", "token")).alias("g"))
    first = stage(_links(largest.select("rep", "g.*"), texts, percent), "near-links")
    known = stage(connected_components(first), "near-components")
    placed = members.join(known, F.col("rep") == F.col("node"), "left").withColumn("part", F.coalesce("component", "rep"))
    # A group is done if its classes are linked, or have all been compared in one larger group.
    chosen = placed.join(largest.select("rep", F.col("g.token").alias("in")), "rep").groupBy("token")
    ends = [f(c).alias(n) for c in ("part", "in") for f, n in ((F.min, f"{c}_lo"), (F.max, f"{c}_hi"))]
    open_ = chosen.agg(*ends).filter("part_lo < part_hi AND in_lo < in_hi")
    rest = stage(placed.join(open_.select("token"), "token").select("rep", "part", "token", "n", "total"), "open-shingles")
    rest = stage(_comparable(rest, reps, percent), "open-shingles")
    return first.unionByName(stage(_links(rest, texts, percent), "near-links"))


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key that can be reached over links of at least ``percent``
    similarity. Texts without words, NULL ones too, are linked with nothing. Rows that repeat a key
    count as one document with the links of all its texts. A row with a NULL key is not linked.
    """
    texts = docs.select(F.col(key).cast("long").alias("_id"), F.col(text).alias("_text"))
    found = texts.mapInArrow(lambda batches: summaries(batches, percent), SUMMARY)
    sets = stage(found.withColumn("row", F.monotonically_increasing_id()), "shingle-sets")
    linkable = sets.filter("n_shingles > 0 AND _id IS NOT NULL")
    first = linkable.groupBy("class").agg(F.min(F.struct("_id", "row")).alias("first"))
    classes = stage(first.select("class", F.col("first._id").alias("rep"), "first.row"), "shingle-classes")
    # Leaving out the copies keeps the wide rows in place: there are far fewer of them than of classes.
    copies = linkable.select("class", "row").join(classes.select("class", F.col("row").alias("first")), "class")
    copies = stage(copies.filter("row <> first").select("row"), "equal-sets")
    reps = linkable.join(copies, "row", "left_anti").select(F.col("_id").alias("rep"), F.col("n_shingles").alias("size"), "prefix", "bits")
    members = _shared(reps, percent)
    members = stage(_comparable(members.withColumn("part", F.col("rep")), reps, percent), "similar-classes")

    links, members = _whole_clusters(members, reps, texts, percent)
    if not members.isEmpty():
        links = links.unionByName(_by_group(members, reps, texts, percent))
    repeated = linkable.groupBy("_id").agg(F.min("class").alias("lo"), F.max("class").alias("hi")).filter("lo <> hi")
    same = linkable.join(repeated, "_id").join(classes, "class").select(F.col("_id").alias("a"), F.col("rep").alias("b"))
    links = links.unionByName(same.filter("a <> b"))
    final = stage(connected_components(links), "near-components")

    named = classes.join(final, F.col("rep") == F.col("node"), "left")
    named = stage(named.select("class", F.coalesce("component", "rep").alias("component_id")), "named-classes")
    linked = F.when((F.col("n_shingles") > 0) & F.col("_id").isNotNull(), F.col("component_id")).otherwise(F.col("_id"))
    return sets.join(named, "class", "left").select(F.col("_id").alias("doc_id"), "n_shingles", linked.alias("component_id"))
