"""Masked pseudo-likelihood scores of documents.

A network predicts every word from its neighbours on both sides. Its vocabulary holds all words of
all documents with their counts, as a table that Spark joins, so it grows with the corpus. A common
word is a leaf of a Huffman tree, and the network decides at each fork on the way to it. Words too
rare to learn from share a leaf with others of the same ending, and take their part of its
probability by their counts. Tasks train the network on their own documents, and their changes are
averaged. A document's score is the sum of the log-probabilities of its words, each given the others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.staging import stage
from paylens.llm.text import SPACE, words

#: Places of the neighbours that a word is predicted from.
AROUND = np.array([-3, -2, -1, 1, 2, 3])
GAP = int(AROUND.max())
WIDTH = 16
#: Leaves for rare words, one for each hashed ending. The lowest bits of a word's id name its leaf.
ENDINGS = 256
#: A common word occurs this often at least, and is at least one in so many words.
LEAST, ONE_IN = 5, 500_000
#: Rounds of training, each on its share of the documents. Corpora of fewer words than ``ENOUGH`` are gone over
#: several times.
ROUNDS, ENOUGH = 4, 4_000_000
#: Parameters that are averaged together, and tasks whose changes are.
PIECE, TASKS = 4096, 512
#: Branches of the tree, which has at least ``ENDINGS`` leaves. A branch's largest forks and those on the way to it are
#: worked out for all of its words together.
BRANCHES, LARGEST = 64, 32
#: Words that are scored at a time.
BLOCK = 32768


def word_id(word: Column) -> Column:
    """A 64-bit id: a hash of the word, then one of its last two letters."""
    ending = F.pmod(F.xxhash64(F.right(word, F.lit(2))), F.lit(ENDINGS))
    return F.shiftleft(F.xxhash64(word), 8).bitwiseOR(ending)


def word_ids(text: Column) -> Column:
    """The id of each word in order."""
    return F.transform(words(text), word_id)


class Network:
    """Log-probabilities of leaves given their neighbours, by one hidden layer and a Huffman tree."""

    def __init__(self, common: np.ndarray, counts: np.ndarray, endings: np.ndarray):
        """``common`` words in ascending order with their ``counts``, and the rare words per ending."""
        self.common = common
        # Words that the corpus lacks count as one more rare word of their ending.
        self.rare = endings + 1
        sizes = np.concatenate((counts, self.rare))
        self.edge = n = len(sizes)
        parent, right, total = np.zeros(2 * n - 1, np.int64), np.zeros(2 * n - 1, bool), np.zeros(2 * n - 1)
        total[:n] = sizes
        bias = np.zeros(n - 1, np.float32)
        heap = [(size, i) for i, size in enumerate(sizes.tolist())]
        heapq.heapify(heap)
        for node in range(n, 2 * n - 1):
            (a_size, a), (b_size, b) = heapq.heappop(heap), heapq.heappop(heap)
            parent[a] = parent[b] = node
            right[b], bias[node - n] = True, np.log(b_size / a_size)
            heapq.heappush(heap, (a_size + b_size, node))
        self._paths(parent, right, n)
        rng = np.random.default_rng(0)
        draw = lambda *shape: rng.normal(0, 0.4, shape).astype(np.float32)
        self.params = [draw(n + 1, WIDTH), draw(len(AROUND), WIDTH), np.zeros((n - 1, WIDTH), np.float32), bias]

    def _paths(self, parent: np.ndarray, right: np.ndarray, n: int) -> None:
        at, live, steps = np.arange(n), np.arange(n), []
        while len(live):
            steps.append((live, parent[at[live]] - n, right[at[live]]))
            at[live] = parent[at[live]]
            live = live[at[live] != len(parent) - 1]
        leaves, nodes, turns = map(np.concatenate, zip(*steps))
        order = np.argsort(leaves, kind="stable")
        self.nodes, self.turns = nodes[order].astype(np.int32), np.where(turns[order], 1, -1).astype(np.float32)
        self.lengths = np.bincount(leaves, minlength=n)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self._branches(leaves[order], n)

    def _branches(self, leaves: np.ndarray, n: int) -> None:
        """Part the tree into ``BRANCHES``, each with the forks that most of its words pass."""
        # Forks are numbered by size, so that every way ends with those at the trunk.
        trunk = self.nodes >= n - BRANCHES
        first = self.starts + np.bincount(leaves[~trunk], minlength=n)
        _, self.branch = np.unique(self.nodes[first] * 2 + (self.turns[first] > 0), return_inverse=True)
        self.branch = self.branch.astype(np.uint8)
        pairs = np.unique(self.branch[leaves] * np.int64(n) + n - 1 - self.nodes)
        branches, forks = pairs // n, n - 1 - pairs % n
        starts = np.searchsorted(branches, np.arange(BRANCHES + 1))
        kept = [forks[a:b][: np.count_nonzero(forks[a:b] >= n - BRANCHES) + LARGEST] for a, b in zip(starts, starts[1:])]
        self.shared = np.unique(np.concatenate(kept))
        self.forks = [np.searchsorted(self.shared, found) for found in kept]
        column = np.arange(len(pairs)) - starts[branches]
        column = column[np.searchsorted(pairs, self.branch[leaves] * np.int64(n) + n - 1 - self.nodes)]
        near = column < np.array([len(found) for found in kept])[self.branch[leaves]]
        self.ways = np.zeros((n, max(map(len, kept))), np.int8)
        self.ways[leaves[near], column[near]] = self.turns[near]
        self.deep = np.bincount(leaves[~near], minlength=n).astype(np.int16)

    def leaves(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf of each word, and whether it shares it with other rare words."""
        place = np.searchsorted(self.common, ids)
        known = np.append(self.common, 0)[place] == ids
        known &= place < len(self.common)
        return np.where(known, place, len(self.common) + (ids & (ENDINGS - 1))).astype(np.int32), ~known

    def _hidden(self, text: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The stretch of ``text`` around the ascending ``places``, its vectors, and the hidden layer between its edges."""
        inputs, offsets, _, _ = self.params
        stretch = text[places[0] - GAP : places[-1] + GAP + 1]
        found = inputs.take(stretch, axis=0)
        near = found[: len(found) - 2 * GAP] * offsets[0]
        moved = np.empty_like(near)
        for k, offset in zip(AROUND[1:], offsets[1:]):
            near += np.multiply(found[GAP + k : len(found) - GAP + k], offset, out=moved)
        return stretch, found, np.tanh(near, out=near)

    def _near_forks(self, leaves: np.ndarray, hidden: np.ndarray, ends: np.ndarray) -> Iterator[tuple]:
        """For each branch, whose words end at ``ends`` of ``leaves``, all of its shared forks together.

        Yields the words' slice and hidden layers with a 1, the forks' places in ``shared``, their vectors, the turns,
        0 where a word does not pass, and how clearly the network takes the right ones.
        """
        _, _, out, bias = self.params
        shared = np.column_stack((out[self.shared], bias[self.shared]))
        layers = np.column_stack((hidden, np.ones(len(hidden), hidden.dtype)))
        for places, start, end in zip(self.forks, [0, *ends.tolist()], ends.tolist()):
            if start < end:
                layer, forks = layers[start:end], shared.take(places, axis=0)
                turns = self.ways.take(leaves[start:end], axis=0)[:, : len(places)].astype(np.float32)
                sums = layer @ forks.T
                sums *= turns
                yield slice(start, end), layer, places, forks, turns, sums

    def _deep_forks(self, leaves: np.ndarray, hidden: np.ndarray) -> Iterator[tuple]:
        """For each step from ``leaves``, longest ways first, the forks passed before those of the branch.

        Yields the forks' numbers, turns and vectors, and how clearly the network takes the right turn.
        """
        _, _, out, bias = self.params
        deep, starts = self.deep[leaves], self.starts[leaves]
        for step in range(deep.max(initial=0)):
            steps = starts[: np.searchsorted(-deep, -step)] + step
            nodes, turns = self.nodes[steps], self.turns[steps]
            forks = out.take(nodes, axis=0)
            sums = np.einsum("nd,nd->n", hidden[: len(nodes)], forks) + bias[nodes]
            yield nodes, turns, forks, sums * turns

    def _orders(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``leaves`` by branch, where each branch ends, and those with deep forks, most of them first."""
        branch, deep = self.branch[leaves], self.deep[leaves]
        ends = np.cumsum(np.bincount(branch, minlength=BRANCHES))
        return np.argsort(branch, kind="stable"), ends, np.argsort(-deep, kind="stable")[: np.count_nonzero(deep)]

    def log_probabilities(self, text: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Of the leaves at the ascending ``places`` of ``text``, which has edges on both sides of each document."""
        found = np.zeros(len(places))
        for at in range(0, len(places), BLOCK):
            block = places[at : at + BLOCK]
            leaves, hidden = text[block], self._hidden(text, block)[2].take(block - block[0], axis=0)
            order, ends, longest = self._orders(leaves)
            total = np.zeros(len(order))
            for part, _, _, _, turns, sums in self._near_forks(leaves[order], hidden.take(order, axis=0), ends):
                total[part] = np.einsum("nk,nk->n", losses(sums), np.abs(turns))
            found[at + order] = -total
            total = np.zeros(len(longest))
            for nodes, _, _, sums in self._deep_forks(leaves[longest], hidden.take(longest, axis=0)):
                total[: len(nodes)] += losses(sums)
            found[at + longest] -= total
        return found

    def gradients(self, text: np.ndarray, places: np.ndarray) -> list[tuple]:
        """Of the summed negative log-probabilities: for each of ``params``, the rows concerned and theirs."""
        stretch, found, hidden = self._hidden(text, places)
        leaves, (inputs, offsets, out, _) = text[places], self.params
        order, ends, longest = self._orders(leaves)
        by_branch, by_length = places[order] - places[0], places[longest] - places[0]
        back, near = np.empty((len(order), WIDTH), found.dtype), np.zeros((len(self.shared), WIDTH + 1), found.dtype)
        for part, layer, forks, vectors, turns, sums in self._near_forks(leaves[order], hidden.take(by_branch, axis=0), ends):
            error = errors(sums, turns)
            near[forks] += error.T @ layer
            np.matmul(error, vectors[:, :-1], out=back[part])
        shared = placed(back, by_branch, len(hidden))
        layer, back = hidden.take(by_length, axis=0), np.zeros((len(longest), WIDTH), found.dtype)
        nodes, deep = [np.zeros(0, np.int32)], [np.zeros(0, np.float32)]
        for at, turns, forks, sums in self._deep_forks(leaves[longest], layer):
            deep.append(errors(sums, turns))
            nodes.append(at)
            forks *= deep[-1][:, None]
            back[: len(at)] += forks
        shared += placed(back, by_length, len(hidden))
        shared *= 1 - hidden * hidden
        around, moved = np.zeros_like(found), np.empty_like(shared)
        for k, offset in zip(AROUND, offsets):
            around[GAP + k : len(found) - GAP + k] += np.multiply(shared, offset, out=moved)
        moved = [np.einsum("nd,nd->d", shared, found[GAP + k : len(found) - GAP + k]) for k in AROUND]
        error, turned = np.concatenate(deep), np.empty(sum(map(len, nodes)))

        def spread() -> Iterator[np.ndarray]:
            for column in layer.T.copy():
                np.concatenate([column[: len(at)] for at in nodes], out=turned)
                yield np.multiply(turned, error, out=turned)
            yield error

        forks, sums = row_sums(np.concatenate(nodes), spread(), len(out))
        forks, sums = np.concatenate((self.shared, forks)), np.vstack((near, sums))
        return [
            row_sums(stretch, around.T, len(inputs)),
            (slice(None), np.stack(moved)),
            (forks, np.ascontiguousarray(sums[:, :-1])),
            (forks, sums[:, -1]),
        ]


def losses(sums: np.ndarray) -> np.ndarray:
    """Negative log-probabilities of the right turns, at most 30 each, given how clearly the network takes them."""
    if sums.min(initial=0) < -30:
        sums = np.maximum(sums, -30)
    found = np.negative(sums)
    np.exp(found, out=found)
    found += 1
    return np.log(found, out=found)


def errors(sums: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """Slopes of ``losses`` before the turns were applied: their logistic function, by way of the faster ``tanh``."""
    found = sums * 0.5
    np.tanh(found, out=found)
    found -= 1
    found *= 0.5
    found *= turns
    return found


def placed(rows: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """``rows`` at their ``places`` among ``size``, the others being 0."""
    source = np.full(size, len(rows))
    source[places] = np.arange(len(rows))
    return np.vstack((rows, np.zeros_like(rows, shape=(1, rows.shape[1])))).take(source, axis=0)


def row_sums(rows: np.ndarray, columns: Iterable[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``size`` rows occur in ``rows``, and for each of them the sums of ``columns``."""
    place = np.zeros(size, np.int64)
    place[rows] = 1
    found = np.flatnonzero(place)
    place[found] = np.arange(len(found))
    rows = place[rows]
    return found, np.stack([np.bincount(rows, column, len(found)).astype(np.float32) for column in columns], 1)


def descend(param: np.ndarray, squares: np.ndarray, rows: np.ndarray | slice, slopes: np.ndarray, rate: float) -> None:
    """Move ``rows`` of ``param`` down their ``slopes``, the less the larger the sum of their ``squares`` so far."""
    total = slopes * slopes
    total += whole_rows(squares)[rows].view(total.dtype).reshape(total.shape)
    whole_rows(squares)[rows] = whole_rows(total)
    step = np.sqrt(total, out=total)
    np.divide(slopes, step, out=step)
    step *= -rate
    step += whole_rows(param)[rows].view(step.dtype).reshape(step.shape)
    whole_rows(param)[rows] = whole_rows(step)


def whole_rows(values: np.ndarray) -> np.ndarray:
    """A view of ``values`` with each row as one value, which NumPy picks and sets much faster than many short rows."""
    return values.view(f"V{values.strides[0]}").ravel() if values.ndim > 1 else values


@dataclass
class Model:
    """A trained network and the counts ``word, n`` of all words."""

    network: Network
    vocabulary: DataFrame


def laid_out(lists: pa.ListArray, edge: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All documents in one array with edges between them, the places of their words, and their lengths."""
    counts = np.diff(lists.offsets.to_numpy())
    places = np.arange(counts.sum()) + GAP * (np.repeat(np.arange(len(counts)), counts) + 1)
    text = np.full(counts.sum() + GAP * (len(counts) + 1), edge, np.int32)
    text[places] = lists.flatten().to_numpy(zero_copy_only=False)
    return text, places, counts


def encoded(docs: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """``docs`` with ``_row``, ``_leaves`` and the ids of ``_rare`` words in place of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    listed = docs.withColumns({"_row": F.monotonically_increasing_id(), "_words": word_ids(F.col(text))}).drop(text)
    kept = [c for c in listed.columns if c != "_words"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(kept))
            ids, ends = lists.flatten().to_numpy(zero_copy_only=False), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            leaves, rare = shared.value.leaves(ids)
            upto = np.concatenate(([0], np.cumsum(rare)))[ends]
            columns = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leaves))]
            columns += [pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(ids[rare], pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *columns], [*kept, "_leaves", "_rare"])

    empty = {"_leaves": F.array().cast("array<int>"), "_rare": F.array().cast("array<bigint>")}
    return stage(listed.mapInArrow(encode, listed.drop("_words").withColumns(empty).schema), "encoded-documents")


def train(documents: DataFrame, network: Network, n_words: int, rate: float = 0.1) -> None:
    """Fit ``network`` to encoded ``documents`` of ``n_words`` in all."""
    repeats = int(np.clip(ENOUGH // max(n_words, 1), 1, 80))
    size = int(np.clip(n_words // 200, 512, 32768))
    for turn in range(ROUNDS):
        chosen = documents.filter(F.pmod("_row", F.lit(ROUNDS)) == turn)
        shared = documents.sparkSession.sparkContext.broadcast(network)

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            local, rng, seen = shared.value, np.random.default_rng(turn), 0
            before, local.params = local.params, [p.copy() for p in local.params]
            squares = [np.ones_like(p) for p in before]
            for batch in batches:
                text, places, _ = laid_out(batch.column(0), local.edge)
                seen += len(places)
                for _ in range(repeats):
                    for at in rng.permutation(np.arange(0, len(places), size)):
                        found = local.gradients(text, places[at : at + size])
                        for p, s, (rows, g) in zip(local.params, squares, found):
                            descend(p, s, rows, g, rate)
            change = np.concatenate([(p - b).ravel() for p, b in zip(local.params, before)])
            local.params = before
            part = TaskContext.get().partitionId() // TASKS
            for piece, at in enumerate(range(0, len(change) if seen else 0, PIECE)):
                row = [[piece], [part], [seen], [change[at : at + PIECE].tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in row], ["piece", "part", "seen", "change"])

        def average(rows: pd.DataFrame) -> pd.DataFrame:
            changes = np.stack([np.frombuffer(c, np.float32) for c in rows["change"]])
            mean = np.average(changes, axis=0, weights=rows["seen"]).astype(np.float32)
            return rows[:1].assign(seen=rows["seen"].sum(), change=[mean.tobytes()])

        schema = "piece long, part long, seen long, change binary"
        changes = chosen.select("_leaves").mapInArrow(fit, schema)
        # Averaged in two steps, so that no group grows with the number of tasks.
        for keys in (["piece", "part"], ["piece"]):
            changes = changes.groupBy(keys).applyInPandas(average, schema)
        found = changes.toArrow().sort_by("piece")
        if found.num_rows:
            change = np.frombuffer(b"".join(found["change"].to_pylist()), np.float32)
            ends = np.cumsum([p.size for p in network.params])
            network.params = [p + c.reshape(p.shape) for p, c in zip(network.params, np.split(change, ends[:-1]))]


def fit_model(docs: DataFrame, text: str = "text") -> tuple[Model, DataFrame]:
    """A model of all ``docs``, and the encoded documents."""
    found = docs.select(F.explode(F.split(text, SPACE)).alias("word")).filter("word <> ''")
    counts = found.groupBy(word_id(F.col("word")).alias("word")).agg(F.count("*").alias("n"))
    vocabulary = stage(counts, "vocabulary")
    n_words = vocabulary.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") >= max(LEAST, n_words // ONE_IN)
    common = vocabulary.filter(is_common).toArrow().sort_by("word")
    rare = vocabulary.filter(~is_common).groupBy(F.col("word").bitwiseAND(F.lit(ENDINGS - 1)).alias("e")).agg(F.sum("n").alias("n")).toArrow()
    endings = np.zeros(ENDINGS, np.int64)
    endings[rare["e"].to_numpy()] = rare["n"].to_numpy()
    network = Network(common["word"].to_numpy(), common["n"].to_numpy(), endings)
    documents = encoded(docs, network, text)
    train(documents, network, n_words)
    return Model(network, vocabulary), documents


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Encoded ``documents`` with ``n_words, log_likelihood, mean_log_likelihood``.

    A text without words has a sum of 0 and no mean.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model.network)
    rest = documents.drop("_rare", "n_words", "log_likelihood", "mean_log_likelihood")
    kept = [c for c in rest.columns if c != "_leaves"]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            network = shared.value
            text, places, counts = laid_out(batch.column(len(kept)), network.edge)
            part = np.concatenate((np.zeros(len(network.common)), np.log(network.rare)))[text[places]]
            upto = np.concatenate(([0.0], np.cumsum(network.log_probabilities(text, places) - part, dtype=np.float64)))
            ends = np.cumsum(counts)
            columns = [*batch.columns[: len(kept)], pa.array(counts.astype(np.int64)), pa.array(upto[ends] - upto[ends - counts])]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "n_words", "_sum"])

    schema = rest.drop("_leaves").withColumns({"n_words": F.lit(0).cast("long"), "_sum": F.lit(0.0)}).schema
    scored = rest.select(*kept, "_leaves").mapInArrow(sums, schema)
    # A rare word has the share n of its leaf; for n = 1, and for unknown words, the logarithm is 0.
    rare = documents.select("_row", F.explode("_rare").alias("word")).join(model.vocabulary.filter("n > 1"), "word")
    shares = rare.groupBy("_row").agg(F.sum(F.log("n")).alias("_shares"))
    total = F.col("_sum") + F.coalesce("_shares", F.lit(0.0))
    found = scored.join(shares, "_row", "left").withColumn("log_likelihood", total).drop("_row", "_sum", "_shares")
    return found.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))


def score_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Train on all of ``docs`` and score each; the text is replaced by the scores."""
    model, documents = fit_model(docs, text)
    return score(documents, model)
