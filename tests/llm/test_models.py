"""Learned operators: held-out results, and odd rows."""

import tracemalloc

import numpy as np
import pytest
from tidemark.llm import language_model, neighbours, quality
from tidemark.llm.words import slices, string_hashes


def test_quality_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.document_quality(spark, folder).join(labels, "doc_id").filter("held_out and quality is not null").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_pair_terms_equal_all_pairs():
    draw = np.random.default_rng(0)
    model = quality.FactorisationMachine(0.3, draw.normal(size=quality.SIZE), draw.normal(size=(quality.SIZE, 3)))
    feature, value = np.array([3, 8, 900, 4]), np.array([0.5, 1.0, 2.0, 0.1])
    pairs = sum(
        model.factors[feature[i]] @ model.factors[feature[j]] * value[i] * value[j] for i in range(4) for j in range(i)
    )
    want = 0.3 + model.weights[feature] @ value + pairs
    assert model.raw(np.array([0]), feature, value)[0] == pytest.approx(want)


ODD = [(1, None), (2, ""), (3, " "), (None, "some words"), (4, "word " * 3000), (4, "word " * 3000), (5, "The the THE end")]


def test_odd_rows_are_scored(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    some = spark.createDataFrame([(1, 0), (4, 1), (4, None), (5, 1), (None, 1)], "doc_id long, quality int")
    for labels in (none, some):
        assert all(0 <= r.score <= 1 for r in quality.score_documents(docs, labels).collect())
    assert quality.score_documents(docs.filter("false"), some).count() == 0
    assert language_model.score_documents(docs.filter("false"), docs).count() == 0
    assert language_model.score_documents(docs, docs.filter("false")).count() == len(ODD)


def test_base_scores_and_probabilities(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    training = docs.filter("doc_id > 3")
    rows = language_model.score_documents(docs, training).collect()
    counts = {}
    for _, text in [o for o in ODD if o[0] and o[0] > 3]:
        for word in [*text.encode().lower().split(), "end"]:
            counts[word] = counts.get(word, 0) + 1
    total, distinct = sum(counts.values()), len(counts)
    plain = {}
    for doc_id, text in ODD:
        found = [counts.get(w, 0) for w in [*(text or "").encode().lower().split(), "end"]]
        base = sum(np.log10((c + 0.1) / (total + 0.1 * (distinct + 1))) for c in found)
        plain[doc_id] = (len(found), sum(c > 0 for c in found), total, pytest.approx(base))
    assert len(rows) == len(ODD)
    assert all((r.n_tokens, r.n_known, r.train_tokens, r.base_score) == plain[r.doc_id] and r.score < 0 for r in rows)


def test_recurrent_gradients():
    counts = np.ones(language_model.VOCABULARY)
    model = language_model.RecurrentModel(counts)
    draw = np.random.default_rng(1)
    model.weights = {k: draw.normal(0, 0.3, w.shape) for k, w in model.weights.items()}
    places = draw.integers(0, 200, (4, 3))
    before = np.concatenate((np.zeros((1, 3), int), places[:-1]))
    state = np.zeros((3, language_model.STATE))
    grads = model.gradients(state, before, places)[0]

    def loss():
        return -model.score(places.T.ravel(), np.arange(0, 13, 4)).sum() / 12

    model.end = -1  # no place closes a document here, as in score()
    grads = model.gradients(state, before, places)[0]
    for name, at in (("states", (2, 50)), ("inputs", (places[0, 0], 7)), ("classes", (3, 1)), ("words", (0, 4, 9)), ("word_bias", (1, 3))):
        weight, step = model.weights[name], 1e-3
        weight[at] += step
        more = loss()
        weight[at] -= 2 * step
        less = loss()
        weight[at] += step
        assert grads[name][at] == pytest.approx((more - less) / 2 / step, rel=0.05, abs=2e-4)


def test_model_beats_counts_on_held_out_documents(spark, data_root):
    rows = language_model.document_likelihood(spark, f"{data_root}/sf0.01").filter("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_model_learns_from_every_document(spark):
    docs = spark.range(0, 6000, 1, 5).selectExpr("id as doc_id", "concat('red green blue ', id % 7) as text")
    frequent = language_model.frequent_tokens(language_model.count_tokens(docs))
    model, learned = language_model.train(docs, frequent)
    assert learned == frequent.total == 6000 * 5
    assert all(np.isfinite(w).all() for w in model.weights.values())


def test_tokens_of_long_texts_take_little_memory():
    draw = np.random.default_rng(3)
    many = b" ".join(b"w%d" % i for i in draw.integers(0, 10**6, 500_000))
    texts = [many, b"", b"x" * 300_000 + b" end", many[:1000]]
    data = np.frombuffer(b"".join(texts), np.uint8)
    rows = np.cumsum([0, *map(len, texts)])
    tracemalloc.start()
    found, firsts = language_model.tokens(data, rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 * len(data)
    assert np.diff(firsts).tolist() == [len(t.split()) + 1 for t in texts]
    want = [int(string_hashes(np.frombuffer(w, np.uint8), np.array([0]), np.array([len(w)])).view(np.int64)[0]) for w in texts[3].split()]
    assert found[firsts[3] : -1].tolist() == want
    assert found[: len(want) - 1].tolist() == want[:-1]
    assert (found[firsts[1:] - 1] == language_model.END).all()


def test_streams_hold_every_place():
    for n in (1, 15, 16, 2047, 2048, 5000):
        places = np.arange(n)
        parts = language_model.joined(np.array_split(places, 3), 4096)
        cut = [block.T.ravel() for part in parts for block in language_model.streams(part)]
        assert (np.concatenate(cut) == places).all()


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = np.concatenate((draw.normal(size=(2500, 16)), np.repeat(draw.normal(size=(1, 16)), 600, 0), 5 + draw.normal(size=(900, 16)) / 9))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, [1.0] * 3), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(table, query_every=50).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.id, r.score)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    assert sorted(found) == list(range(0, 4000, 50))
    for query, near in found.items():
        score = (unit[query] * unit).sum(axis=1)
        score[query] = -9
        best = sorted(range(len(score)), key=lambda i: (-round(score[i], 12), i))[:5]
        assert [near[r][0] for r in range(1, 6)] == best
        assert [near[r][1] for r in range(1, 6)] == pytest.approx(score[best].tolist())
    assert neighbours.nearest_neighbours(table.filter("false"), 50).count() == 0
    assert neighbours.nearest_neighbours(table.filter("id < 3"), 1).count() == 6


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = cells[np.argsort(neighbours.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_slices_cover_all_rows():
    import pyarrow as pa

    texts = pa.array(["x" * 10, None, "", "é" * 3000, "end"]).slice(1)
    seen = [(first, len(rows) - 1, len(data)) for first, data, rows in slices(texts, 100)]
    assert sum(n for _, n, _ in seen) == 4 and sum(size for *_, size in seen) == 6003
