from __future__ import annotations

import random
from collections import Counter

import numpy as np
from corpus import SCHEMA, documents
from pyspark.sql import functions as F

from paylens.llm.masked_scoring import AROUND, ENDINGS, GAP, Network, encoded, fit_model, score, score_documents, word_ids


def sentences(rng: random.Random, n: int) -> str:
    """Made-up prose with a fixed order of kinds of words."""
    kinds = ("the a one", "red old big", "dog cat cow", "sees eats likes")
    return " ".join(rng.choice(kind.split()) for _ in range(n) for kind in kinds)


def test_held_out_prose_scores_above_shuffled_words(spark):
    rng = random.Random(4)
    texts = [sentences(rng, 20) for _ in range(300)]
    model, _ = fit_model(spark.createDataFrame([(t,) for t in texts[:200]], "text string"))
    pairs = []
    for i, text in enumerate(texts[200:]):
        words = text.split()
        rng.shuffle(words)
        pairs += [(i, True, text), (i, False, " ".join(words))]
    held = score(encoded(spark.createDataFrame(pairs, "id int, real boolean, text string"), model.network), model).collect()
    means = {(r.id, r.real): r.mean_log_likelihood for r in held}
    assert np.mean([means[i, True] > means[i, False] for i in range(100)]) > 0.95


def test_counts_and_sums_equal_a_plain_loop(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    model, rows = fit_model(docs)
    network, counts = model.network, Counter()
    listed = {r.doc_id: r.ids for r in docs.select("doc_id", word_ids(F.col("text")).alias("ids")).collect()}
    for ids in listed.values():
        counts.update(ids)
    assert dict(model.vocabulary.collect()) == counts
    inputs, offsets, out, bias = network.params
    place = {word: i for i, word in enumerate(network.common.tolist())}
    leaf = lambda word: place.get(word, len(place) + word % ENDINGS)
    for r in score(rows, model).collect():
        ids = listed[r.doc_id]
        assert r.n_words == len(ids)
        if len(ids) > 3000:
            continue
        edged, total = [network.edge] * 3 + [leaf(word) for word in ids] + [network.edge] * 3, 0.0
        for i, word in enumerate(ids, 3):
            hidden = np.tanh(sum(inputs[edged[i + k]] * offsets[j] for j, k in enumerate(AROUND)))
            start = network.starts[edged[i]]
            for step in range(start, start + network.lengths[edged[i]]):
                node = network.nodes[step]
                total -= np.log1p(np.exp(-network.turns[step] * (hidden @ out[node] + bias[node])))
            if word not in place:
                total += np.log(counts[word] / network.rare[word % ENDINGS])
        assert np.isclose(r.log_likelihood, total, rtol=1e-3)


def test_every_word_has_its_own_probability(spark):
    """Made-up words: 300 common ones and rare ones, each seen another number of times."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300) for _ in range(5 + i)] + ["rarely"] * 4 + ["fairly"] * 2
    rng.shuffle(words)
    model, _ = fit_model(spark.createDataFrame([(" ".join(words),)], "text string"))
    tests = [(w, f"w1 w2 w3 {w} w4 w5 w6") for w in [*(f"w{i}" for i in range(300)), "rarely", "fairly", "nonsensly"]]
    held = score(encoded(spark.createDataFrame(tests, "word string, text string"), model.network), model)
    found = {r.word: r.log_likelihood for r in held.collect()}
    assert len(set(found.values())) == len(tests)
    assert found["rarely"] > found["fairly"] > found["nonsensly"]
    network = model.network
    text = np.full((network.edge, 7), 2, np.int32)
    text[:, 3] = np.arange(network.edge)
    logp = network.log_probabilities(text.ravel(), np.arange(network.edge) * 7 + 3)
    assert np.isclose(np.exp(logp).sum(), 1, atol=1e-3)


def test_gradients_equal_small_differences():
    rng = np.random.default_rng(1)
    network = Network(np.arange(40), rng.integers(5, 900, 40), rng.integers(0, 50, ENDINGS))
    network.params = [rng.normal(0, 0.3, p.shape) for p in network.params]
    text = rng.integers(0, network.edge, 200)
    places = np.sort(rng.choice(np.arange(GAP, 200 - GAP), 120, replace=False))
    for param, (rows, found) in zip(network.params, network.gradients(text, places)):
        full = np.zeros(param.shape)
        full[rows] = found
        for at in rng.choice(param.size, 40, replace=False):
            place, sums = np.unravel_index(at, param.shape), []
            for step in (1e-4, -2e-4):
                param[place] += step
                sums.append(-network.log_probabilities(text, places).sum())
            param[place] += 1e-4
            assert np.isclose(full[place], (sums[0] - sums[1]) / 2e-4, atol=2e-3)


def test_most_forks_are_worked_out_for_many_words_together():
    counts = 2_000_000 // np.arange(10, 20_010)
    network = Network(np.arange(len(counts)), counts, np.full(ENDINGS, 500))
    alone, all_forks = (np.average(steps[: len(counts)], weights=counts) for steps in (network.deep, network.lengths))
    assert alone < all_forks / 4


def test_odd_inputs(spark):
    assert score_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    (row,) = score_documents(spark.createDataFrame([(None, None, 5)], "doc_id long, text string, n_words int")).collect()
    assert (row.n_words, row.log_likelihood, row.mean_log_likelihood) == (0, 0.0, None)
