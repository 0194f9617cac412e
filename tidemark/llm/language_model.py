"""Score documents with a gated recurrent language model.

The model reads one word after the other; its state runs through the whole
document. Words are predicted in two steps, first their class, then the
word within it. It is trained with backpropagation through short windows,
on all training documents: in each round every task trains a copy on its
part of them, and the copies are averaged. Words
outside the model's vocabulary share one token and are told apart by their
counts, so every text has a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import map_batches, stored
from tidemark.llm.words import LOWER, string_hashes, slices, words
from tidemark.session import read_table

END = 1  # stands for the end of a document among the hashes of words
SMOOTHING = 0.1
HASHED_BYTES = 1 << 18
FREQUENT = 1 << 17
CLASS_WORDS = 64
CLASSES = 64
STATE = 24
ROUNDS = 4
COPY_TOKENS = 1 << 19  # a copy of the model is worth sending for so many tokens
STREAMS = 512
STEPS = 16
HELD_TOKENS = 32 * STREAMS * STEPS
BLOCK = 1 << 13
SOFTMAX_ROWS = 1 << 15
CACHED_ROWS = 2048  # keeps the rows of scores worked on at once small
MOST_LOGIT = 80.0
ONES = np.ones(CACHED_ROWS, np.float32)  # a product with them is a quick sum


def tokens(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (signed) of the words of all rows, each row closed by an end,
    and where each row starts (and the last ends). A to Z are lower-cased.

    Hashing takes many times the memory of the bytes hashed, so it works on
    a block of whole words at a time.
    """
    starts, ends, firsts = words(data, rows)
    found = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + HASHED_BYTES, "right")))
        block = LOWER[data[at : ends[last - 1]]]
        found[first:last] = string_hashes(block, starts[first:last] - at, ends[first:last] - at)
        first = last
    return np.insert(found.view(np.int64), firsts[1:], END), firsts + np.arange(len(rows))


def count_tokens(docs: DataFrame) -> DataFrame:
    """token and n: how often every token occurs in ``docs``."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, rows in slices(batch.column(0), 1 << 22):
                counted = pc.value_counts(pa.array(tokens(data, rows)[0]))
                yield pa.record_batch(counted.flatten(), names=["token", "n"])

    return map_batches(docs.select("text"), of_batches, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class Frequent:
    """The most frequent tokens by hash, their counts and places in order
    of frequency; and the totals over all tokens."""

    hashes: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    total: int
    distinct: int

    def find(self, found: np.ndarray) -> np.ndarray:
        """The position of each token in ``hashes``, or -1."""
        at = pc.index_in(pa.array(found), value_set=pa.array(self.hashes))
        return pc.fill_null(at, -1).to_numpy()


def frequent_tokens(counts: DataFrame) -> Frequent:
    """At most FREQUENT tokens come to the driver."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "token").limit(FREQUENT).toArrow()
    hashes, n = np.asarray(top["token"], np.int64), np.asarray(top["n"], np.int64)
    order = np.argsort(hashes)
    return Frequent(hashes[order], n[order], order, total, distinct)


VOCABULARY = CLASS_WORDS * CLASSES
UNKNOWN = VOCABULARY - 1


def sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def by_gate(rows: np.ndarray) -> np.ndarray:
    """The columns of the two gates and of the new state as [3, row, STATE],
    each in one piece of memory, which is quicker to work on."""
    return np.ascontiguousarray(rows.reshape(len(rows), 3, STATE).swapaxes(0, 1))


def logits(states: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Scores of all choices for each state, within what exp can take."""
    x = states @ weights
    x += bias
    # No part of a state is beyond 1, which bounds the scores.
    if not (ONES[: len(weights)] @ np.abs(weights) + np.abs(bias)).max() < MOST_LOGIT:
        np.clip(x, -MOST_LOGIT, MOST_LOGIT, out=x)
    return x


def log_chance(states: np.ndarray, weights: np.ndarray, bias: np.ndarray, choice: np.ndarray) -> np.ndarray:
    """Log probability of each state's choice."""
    out = np.empty(len(states), states.dtype)
    for at in range(0, len(states), CACHED_ROWS):
        x = logits(states[at : at + CACHED_ROWS], weights, bias)
        own = x[np.arange(len(x)), choice[at : at + CACHED_ROWS]]
        out[at : at + CACHED_ROWS] = own - np.log(np.exp(x, out=x) @ ONES[: x.shape[1]])
    return out


def choice_gradients(states: np.ndarray, weights: np.ndarray, bias: np.ndarray, choice: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of the choices' log loss for states, weights and bias."""
    of_states, of_weights, of_bias = np.empty_like(states), np.zeros(weights.shape, weights.dtype), np.zeros(bias.shape, bias.dtype)
    for at in range(0, len(states), CACHED_ROWS):
        own = states[at : at + CACHED_ROWS]
        error = logits(own, weights, bias)
        np.exp(error, out=error)
        error /= (error @ ONES[: error.shape[1]])[:, None]
        error.reshape(-1)[np.arange(0, error.size, error.shape[1]) + choice[at : at + CACHED_ROWS]] -= 1
        of_states[at : at + CACHED_ROWS] = error @ weights.T
        of_weights += own.T @ error
        of_bias += ONES[: len(own)] @ error
    return of_states, of_weights, of_bias


class RecurrentModel:
    """A gated recurrent network over token places, most frequent first.

    Place p belongs to class p // CLASS_WORDS; the last place stands for all
    words outside the vocabulary.
    """

    def __init__(self, counts: np.ndarray, seed: int = 5):
        draw = np.random.default_rng(seed)
        by_class = np.log(counts.reshape(CLASSES, CLASS_WORDS) + 1.0)
        # Without a state to go by, the model gives each word its frequency.
        self.weights = {
            "inputs": draw.normal(0, 0.1, (VOCABULARY, 3 * STATE)),
            "states": draw.normal(0, 1 / np.sqrt(STATE), (STATE, 3 * STATE)),
            "classes": np.zeros((STATE, CLASSES)),
            "class_bias": np.log(np.exp(by_class).sum(axis=1)),
            "words": np.zeros((CLASSES, STATE, CLASS_WORDS)),
            "word_bias": by_class,
        }
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def set_flat(self, flat: np.ndarray) -> None:
        at = 0
        for name, w in self.weights.items():
            self.weights[name] = flat[at : at + w.size].reshape(w.shape)
            at += w.size

    def step(self, state: np.ndarray, before: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what backpropagation needs. ``inputs``: those
        weights by gate."""
        given, own = inputs.take(before, axis=1), by_gate(state @ self.weights["states"])
        given[:2] += own[:2]
        reset, keep = sigmoid(given[:2])
        new = reset * own[2]
        new += given[2]
        np.tanh(new, out=new)
        after = state - new
        after *= keep
        after += new
        return after, reset, keep, new, own[2]

    def log_chances(self, states: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Natural log probability of each place after its state."""
        w = self.weights
        kind, word = np.divmod(places, CLASS_WORDS)
        out = log_chance(states, w["classes"], w["class_bias"], kind)
        order = np.argsort(kind.astype(np.int16), kind="stable")  # short numbers are sorted by radix
        cuts = np.searchsorted(kind[order], np.arange(CLASSES + 1))
        states, word, within = states.take(order, axis=0), word[order], np.empty_like(out)
        for k in np.flatnonzero(np.diff(cuts)):
            mine = slice(cuts[k], cuts[k + 1])
            within[mine] = log_chance(states[mine], w["words"][k], w["word_bias"][k], word[mine])
        out[order] += within
        return out

    def score(self, places: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Natural log probability of each document, all read side by side.

        ``firsts``: where each document starts in ``places``, and the last
        ends. The state starts anew with every document only.
        """
        sizes = np.diff(firsts)
        order = np.argsort(-sizes, kind="stable")
        starts, lengths = firsts[:-1][order], sizes[order]
        totals = np.zeros(len(order))
        state = np.zeros((len(order), STATE), np.float32)
        before = np.zeros(len(order), np.int64)
        inputs = by_gate(self.weights["inputs"])
        held: list[tuple] = []
        rows = 0
        live = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
        for t, n in enumerate(live.tolist()):
            state = self.step(state[:n], before[:n], inputs)[0]
            before = places[starts[:n] + t]
            held.append((state, before))
            rows += n
            if rows >= SOFTMAX_ROWS or t + 1 == len(live):
                chances = self.log_chances(*map(np.concatenate, zip(*held)))
                document = np.concatenate([np.arange(len(h[1])) for h in held])
                totals += np.bincount(document, chances, len(totals))
                held, rows = [], 0
        out = np.zeros(len(order))
        out[order] = totals
        return out

    def gradients(self, state: np.ndarray, before: np.ndarray, places: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients over one window of STEPS x STREAMS places, and the
        state after it. ``before``: the place ahead of each."""
        w = self.weights
        inputs = by_gate(w["inputs"])
        kept, states = [], []
        for t in range(len(places)):
            # A document's end closes it: the next one starts without a state.
            fresh = (state * (before[t] != self.end)[:, None]).astype(np.float32, copy=False)
            state, *parts = self.step(fresh, before[t], inputs)
            kept.append((fresh, *parts))
            states.append(state)
        h, flat = np.concatenate(states), places.ravel()
        n = len(flat)
        kind, word = np.divmod(flat, CLASS_WORDS)
        grads = {name: np.zeros_like(x) for name, x in w.items()}
        back, grads["classes"], grads["class_bias"] = choice_gradients(h, w["classes"], w["class_bias"], kind)
        order = np.argsort(kind.astype(np.int16), kind="stable")  # short numbers are sorted by radix
        cuts = np.searchsorted(kind[order], np.arange(CLASSES + 1))
        by_class, word, of_states = h.take(order, axis=0), word[order], np.empty_like(h)
        for k in np.flatnonzero(np.diff(cuts)):
            mine = slice(cuts[k], cuts[k + 1])
            of_states[mine], grads["words"][k], grads["word_bias"][k] = choice_gradients(
                by_class[mine], w["words"][k], w["word_bias"][k], word[mine])
        back[order] += of_states
        back = back.reshape(len(places), -1, STATE)
        open_ = (before != self.end).astype(h.dtype)[:, :, None]
        later = np.zeros_like(state)
        through = np.empty((*places.shape, 3 * STATE), h.dtype)
        of_new = np.empty_like(back)
        for t in range(len(places) - 1, -1, -1):
            fresh, reset, keep, new, own = kept[t]
            later += back[t]
            d_new = np.multiply(later, (1 - keep) * (1 - new * new), out=of_new[t])
            through[t, :, :STATE] = d_new * (own * reset * (1 - reset))
            through[t, :, STATE : 2 * STATE] = later * ((fresh - new) * keep * (1 - keep))
            through[t, :, 2 * STATE :] = d_new * reset
            later *= keep
            later += through[t] @ w["states"].T
            later *= open_[t]
        through = through.reshape(-1, 3 * STATE)
        grads["states"] = np.concatenate([k[0] for k in kept]).T @ through
        used = before.ravel().astype(np.int16)
        order = np.argsort(used, kind="stable")
        used = used[order]
        firsts = np.flatnonzero(np.diff(used, prepend=-1))
        gates = through.take(order, axis=0)
        gates[:, 2 * STATE :] = of_new.reshape(-1, STATE).take(order, axis=0)
        grads["inputs"][used[firsts]] = np.add.reduceat(gates, firsts, axis=0)
        return {name: g / n for name, g in grads.items()}, state

    end = 0


def joined(parts: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """The same places in arrays of ``size``, the last one shorter."""
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part)
        if n >= size:
            whole = np.concatenate(held)
            for at in range(0, n - size + 1, size):
                yield whole[at : at + size]
            held, n = [whole[n - n % size :]], n % size
    if n:
        yield np.concatenate(held)


def streams(places: np.ndarray) -> Iterator[np.ndarray]:
    """All places, cut into parallel streams [step, stream]: STREAMS long
    ones, then short ones from what is left over."""
    whole = len(places) - len(places) % (STREAMS * STEPS)
    even = len(places) - len(places) % STEPS
    for first, last, width in ((0, whole, STREAMS), (whole, even, (even - whole) // STEPS), (even, len(places), 1)):
        if last > first:
            yield places[first:last].reshape(width, -1).T


def adapt(weights: np.ndarray, grad: np.ndarray, mean: np.ndarray, square: np.ndarray, pace: np.float32) -> None:
    """Move the weights against the running mean of their gradients, scaled
    by that of the squares. All in place; ``grad`` is used up."""
    step = grad - mean
    step *= 0.1
    mean += step
    grad *= grad
    grad -= square
    grad *= 0.001
    square += grad
    np.sqrt(square, out=step)
    step += 1e-6
    np.divide(mean, step, out=step)
    step *= pace
    weights -= step


def fit(model: RecurrentModel, parts: Iterable[np.ndarray], rate: float = 0.01) -> int:
    """Train on a sequence of documents, cut into parallel streams and short
    windows; states are carried from window to window. Returns the number of
    places learned from, which is all of them."""
    mean = {name: np.zeros_like(w) for name, w in model.weights.items()}
    square = {name: np.zeros_like(w) for name, w in model.weights.items()}
    learned = windows = 0
    for part in joined(parts, HELD_TOKENS):
        for after in streams(part):
            before = np.concatenate((np.full((1, after.shape[1]), model.end), after[:-1]))
            state = np.zeros((after.shape[1], STATE), np.float32)
            for at in range(0, len(after), STEPS):
                window = after[at : at + STEPS]
                grads, state = model.gradients(state, before[at : at + STEPS], window)
                windows += 1
                learned += window.size
                pace = np.float32(rate * np.sqrt(1 - 0.999**windows) / (1 - 0.9**windows))
                weight = np.float32(window.size / (STREAMS * STEPS))  # a small window counts for less
                for name, grad in grads.items():
                    grad *= weight
                    adapt(model.weights[name], grad, mean[name], square[name], pace)
    return learned


def trained_copies(docs: DataFrame, frequent: Broadcast, model: RecurrentModel, rate: float) -> DataFrame:
    """The weights of ``model`` after training in each task on all of its
    documents, in blocks: block, n (tokens learned from) and weights."""
    start = docs.sparkSession.sparkContext.broadcast(model)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        copy = deepcopy(start.value)

        def places() -> Iterator[np.ndarray]:
            for batch in batches:
                for _, data, rows in slices(batch.column(0)):
                    at = known.find(tokens(data, rows)[0])
                    yield np.where(at >= 0, np.minimum(known.places[at], UNKNOWN), UNKNOWN)

        n = fit(copy, places(), rate)
        if n:
            flat = copy.flat()
            for block, at in enumerate(range(0, len(flat), BLOCK)):
                columns = [pa.array([block]), pa.array([n]), pa.array([flat[at : at + BLOCK]], pa.list_(pa.float32()))]
                yield pa.record_batch(columns, names=["block", "n", "weights"])

    return map_batches(docs.select("text"), of_batches, "block long, n long, weights array<float>")


def averaged(copies: DataFrame) -> DataFrame:
    """Each block once: n in all and the mean weights, where a copy counts by
    its tokens. A task holds one sum per block, however many copies there are."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for block, n, weights in zip(*(batch.column(i) for i in range(3))):
                total = sums.setdefault(block.as_py(), [0, 0.0])
                total[0] += n.as_py()
                total[1] = total[1] + n.as_py() * np.asarray(weights.values, np.float64)
        for block, (n, total) in sums.items():
            columns = [pa.array([block]), pa.array([n]), pa.array([(total / n).astype(np.float32)], pa.list_(pa.float32()))]
            yield pa.record_batch(columns, names=["block", "n", "weights"])

    return map_batches(copies.repartition("block"), of_batches, copies.schema)


def train(docs: DataFrame, frequent: Frequent, rounds: int = ROUNDS) -> tuple[RecurrentModel, int]:
    """Fit a model on all ``docs``, each in one of the rounds; also returns
    the number of tokens learned from."""
    counts = np.zeros(VOCABULARY)
    inside = frequent.places < UNKNOWN
    counts[frequent.places[inside]] = frequent.counts[inside]
    counts[UNKNOWN] = frequent.total - counts.sum()
    model = RecurrentModel(counts)
    end = frequent.find(np.array([END]))[0]
    model.end = int(min(frequent.places[end], UNKNOWN)) if end >= 0 else UNKNOWN
    learned = 0
    if frequent.total:
        known = docs.sparkSession.sparkContext.broadcast(frequent)
        copies = -(-frequent.total // (rounds * COPY_TOKENS))
        for i in range(rounds):
            mine = docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds)) == i).coalesce(copies)
            blocks = sorted(averaged(trained_copies(mine, known, model, 0.01 * (1 - i / rounds))).collect())
            if blocks:
                model.set_flat(np.concatenate([np.array(b["weights"], np.float32) for b in blocks]))
                learned += blocks[0]["n"]
    return model, learned


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """n_tokens, n_known, train_tokens, base_score and score of all ``docs``.

    base_score is the log10 probability under smoothed word counts, score
    that under the recurrent model. A null or empty text is a single end.
    Rows are scored one by one, so repeated rows and null ids keep theirs.
    """
    counts = stored(count_tokens(training), "token-counts")
    frequent = frequent_tokens(counts)
    shared = docs.sparkSession.sparkContext.broadcast((frequent, train(training, frequent)[0]))  # both of fixed size
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Words outside the vocabulary share the probability of their token by smoothed count.
    inside = frequent.places < UNKNOWN
    outside = frequent.total - int(frequent.counts[inside].sum()) + SMOOTHING * (frequent.distinct + 1 - int(inside.sum()))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shared.value
        logs = np.log10(known.counts + SMOOTHING)
        for batch in batches:
            for first, data, rows in slices(batch.column(2), 1 << 23):
                found, firsts = tokens(data, rows)
                at = known.find(found)
                places = np.where(at >= 0, np.minimum(known.places[at] if len(known.places) else at, UNKNOWN), UNKNOWN)
                base = np.where(at >= 0, logs[at] if len(logs) else 0.0, 0.0)
                apart = np.where(places == UNKNOWN, base - np.log10(outside), 0.0)
                modelled = model.score(places, firsts) / np.log(10) + np.add.reduceat(apart, firsts[:-1])
                rare = np.flatnonzero(at < 0)
                cuts = np.searchsorted(rare, firsts).astype(np.int32)
                columns = [
                    *(batch.column(i).slice(first, len(rows) - 1) for i in (0, 1)),
                    pa.array(np.diff(firsts)),
                    pa.array(np.add.reduceat((at >= 0).astype(np.int64), firsts[:-1])),
                    pa.array(np.add.reduceat(base, firsts[:-1])),
                    pa.array(modelled),
                    pa.ListArray.from_arrays(cuts, pa.array(found[rare])),
                ]
                yield pa.record_batch(columns, names=["row_id", "doc_id", "n_tokens", "n_frequent", "base", "modelled", "rare"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text")
    schema = f"row_id long, doc_id {kind}, n_tokens long, n_frequent long, base double, modelled double, rare array<long>"
    scored = stored(map_batches(numbered, of_batches, schema), "frequent-scores")
    # The counts of all other words are too many for one machine: they are joined.
    rare = scored.select("row_id", F.explode("rare").alias("token")).join(counts, "token", "left")
    of_row = rare.groupBy("row_id").agg(
        F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_base")
    )
    joined = scored.join(of_row, "row_id", "left")
    rare_base = F.coalesce("rare_base", F.lit(0.0))
    every = float(np.log10(frequent.total + SMOOTHING * (frequent.distinct + 1)))
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(frequent.total).cast("long").alias("train_tokens"),
        (F.col("base") + rare_base - F.col("n_tokens") * every).alias("base_score"),
        (F.col("modelled") + rare_base).alias("score"),
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, learning from those outside the held-out tenth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    checksum = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0))
    scored = score_documents(docs, docs.filter(checksum % 10 != 0))
    return scored.select("doc_id", (checksum % 10 == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
