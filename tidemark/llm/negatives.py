"""Hard negatives: rows of another label that score almost as high against
an anchor as a row of its own label.

Scores are exact integer inner products. Components become integers; then
those of several candidates are made non-negative and packed into separated
fields of one wide integer (Kronecker substitution). One multiplication for
each component of the anchor multiplies them all, the sums cannot run into
the next field, and each field gives back one candidate's exact score.

Anchors are a fixed share of the rows. They are dealt into packs, the rows
into lots, and every lot streams past every pack in a task of its own that
keeps a few finds for each anchor. A first pass finds each anchor's
positives, a second one the negatives that score just below them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import map_batches, stored

SCALE = 256
ANCHOR_EVERY = 100
POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80
PACK_ANCHORS = 2048
LOT_ROWS = 1 << 17
BLOCK_ROWS = 1024
# The widest integer that a double multiplies and adds exactly.
WORD_BITS = 53
# Scores of components below this fit a long at up to 512 dimensions.
MOST_COMPONENT = 1 << 27


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all anchors (rows of integers) with all rows.

    As many rows share one number as its bits allow; should not even one
    fit, Python's unlimited integers take the place of doubles.
    """
    anchor_bias, row_bias = (-int(x.min(initial=0)) for x in (anchors, rows))
    left, right = anchors + anchor_bias, rows + row_bias
    field = max(1, (int(left.max(initial=0)) * int(right.max(initial=0)) * anchors.shape[1]).bit_length())
    fields = max(1, WORD_BITS // field)
    exact = np.float64 if field <= WORD_BITS else object
    width = -(-len(rows) // fields)
    wide = np.zeros((width, rows.shape[1]), exact)
    for i in range(fields):
        part = right[i * width : (i + 1) * width]
        wide[: len(part)] += part.astype(exact) * exact_power(field * i, exact)
    products = left.astype(exact) @ wide.T
    products = products.astype(np.int64) if exact is np.float64 else products
    apart = [(products >> (field * i)) & ((1 << field) - 1) for i in range(fields)]
    biased = np.concatenate(apart, axis=1)[:, : len(rows)]
    # Take out what the biases added.
    extra = row_bias * left.sum(axis=1)[:, None] + anchor_bias * rows.sum(axis=1)[None, :]
    return (biased - extra).astype(np.int64)


def exact_power(bits: int, kind: type) -> float | int:
    return kind(1 << bits) if kind is np.float64 else 1 << bits


def integer_rows(rows: DataFrame, scale: int) -> DataFrame:
    """id, label and vector (integers) of the rows that take part."""
    value = F.transform("vector", lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < MOST_COMPONENT))
    usable = rows.filter("id is not null and label is not null and size(vector) > 0").filter(finite)
    return usable.select(F.col("id").cast("long"), "label", F.transform(value, lambda x: F.floor(x * scale).cast("int")).alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(len(column), -1)


def first_by_score(group: np.ndarray, score: np.ndarray, id_: np.ndarray, most: int) -> np.ndarray:
    """Which finds are the first ``most`` of their group: higher scores
    first, then smaller ids."""
    order = np.lexsort((id_, -score, group))
    ordered = group[order]
    start = np.searchsorted(ordered, ordered)
    return order[np.arange(len(order)) - start < most]


class Finds:
    """The best finds so far, a few for each of ``groups`` groups."""

    def __init__(self, groups: int, most: int):
        self.most = most
        self.held = [np.zeros(0, np.int64)] * 3
        self.least = np.full(groups, np.iinfo(np.int64).min)

    def add(self, group: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        every = [np.concatenate(x) for x in zip(self.held, (group, score, id_))]
        best = first_by_score(*every, self.most)
        self.held = [x[best] for x in every]
        # Once a group is full, lower scores than its last one cannot enter.
        count = np.bincount(self.held[0], minlength=len(self.least))
        lowest = np.full(len(self.least), np.iinfo(np.int64).max)
        np.minimum.at(lowest, self.held[0], self.held[1])
        self.least = np.where(count == self.most, lowest, self.least)


def met(anchors: DataFrame, rows: DataFrame, search: Callable, schema: str) -> DataFrame:
    """Let every lot of rows stream past every pack of anchors.

    ``anchors`` and ``rows``: id, label, vector; anchors also ``wanted``.
    ``search`` starts with a pack (ids, labels, vectors, wanted), takes
    blocks of rows (ids, labels, vectors) by ``see`` and returns a batch by
    ``found``.
    """
    block = BLOCK_ROWS
    packs = anchors.count() // PACK_ANCHORS + 1
    lots = rows.count() // LOT_ROWS + 1
    pack, lot = (F.pmod(F.xxhash64("id"), F.lit(n)) for n in (packs, lots))
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in (packs, lots)]
    left = anchors.withColumn("pack", pack).withColumn("lot", every[1]).withColumn("is_row", F.lit(False))
    nothing = F.lit(None).cast(anchors.schema["wanted"].dataType)
    right = rows.withColumn("wanted", nothing).withColumn("lot", lot).withColumn("pack", every[0]).withColumn("is_row", F.lit(True))
    columns = ["pack", "lot", "is_row", "id", "label", "vector", "wanted"]
    dealt = left.select(*columns).union(right.select(*columns))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state, waiting = None, None, []
        for batch in batches:
            place = np.stack([np.asarray(batch.column(i).cast(pa.int64())) for i in range(3)])
            edges = [0, *(np.flatnonzero(np.any(place[:, 1:] != place[:, :-1], axis=0)) + 1).tolist(), len(batch)]
            for first, last in zip(edges, edges[1:]):
                if first == last:
                    continue
                here, is_row = tuple(place[:2, first]), place[2, first]
                if here != at:
                    if state is not None:
                        yield state.found()
                    at, state, waiting = here, None, []
                part = batch.slice(first, last - first)
                if not is_row:
                    waiting.append(part)
                    continue
                if state is None and waiting:
                    pack_rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                    state = search(*_columns(pack_rows), pack_rows.column(6))
                if state is not None:
                    for begin in range(0, len(part), block):
                        state.see(*_columns(part.slice(begin, block)))
        if state is not None:
            yield state.found()

    keyed = dealt.repartition("pack", "lot").sortWithinPartitions("pack", "lot", "is_row")
    return map_batches(keyed, of_batches, schema)


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.asarray(batch.column(3)), np.asarray(batch.column(4)), _matrix(batch.column(5))


class PositiveSearch:
    """The best rows of each anchor's own label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, wanted: pa.Array):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.finds = Finds(len(ids), wanted[0].as_py())

    def see(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        # One product for each label that both sides have.
        for label in np.intersect1d(self.labels, labels):
            mine, theirs = np.flatnonzero(self.labels == label), np.flatnonzero(labels == label)
            scores = packed_scores(self.vectors[mine], vectors[theirs])
            near = (scores >= self.finds.least[mine][:, None]) & (self.ids[mine][:, None] != ids[theirs][None, :])
            a, b = np.nonzero(near)
            self.finds.add(mine[a], scores[a, b], ids[theirs[b]])

    def found(self) -> pa.RecordBatch:
        anchor, score, id_ = self.finds.held
        return pa.record_batch([pa.array(x) for x in (self.ids[anchor], id_, score)], names=["anchor_id", "positive_id", "positive_score"])


class NegativeSearch:
    """For each anchor and positive the best rows of other labels that score
    at most as high as the positive, and not much lower."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, wanted: pa.Array):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        positives = wanted.flatten()
        self.anchor = np.repeat(np.arange(len(ids)), np.diff(np.asarray(wanted.offsets)))
        self.positive, self.most_score, self.least_score = (np.asarray(positives.field(i)) for i in range(3))
        self.rank = np.arange(len(self.anchor)) - np.searchsorted(self.anchor, self.anchor)
        self.finds = Finds(len(self.anchor), NEGATIVES)

    def see(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores = packed_scores(self.vectors, vectors)
        other = self.labels[:, None] != labels[None, :]
        for rank in range(int(self.rank.max(initial=-1)) + 1):
            pairs = np.flatnonzero(self.rank == rank)
            anchor = self.anchor[pairs]
            least = np.maximum(self.least_score[pairs], self.finds.least[pairs])
            mine = scores[anchor]
            a, b = np.nonzero(other[anchor] & (mine <= self.most_score[pairs][:, None]) & (mine >= least[:, None]))
            self.finds.add(pairs[a], mine[a, b], ids[b])

    def found(self) -> pa.RecordBatch:
        pair, score, id_ = self.finds.held
        columns = (self.ids[self.anchor[pair]], self.positive[pair], id_, self.most_score[pair], score)
        return pa.record_batch([pa.array(x) for x in columns], names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def hard_negatives(
    rows: DataFrame, anchor_every: int = ANCHOR_EVERY, positives: int = POSITIVES, least_percent: int = LEAST_PERCENT, scale: int = SCALE
) -> DataFrame:
    """Hard negatives of every row whose id is divisible by ``anchor_every``.

    ``rows``: id, label (a whole number), vector. Components count as
    floor(``scale`` * x). An anchor's positives are the ``positives`` rows of
    its label with the highest scores. Returned are, for each anchor and
    positive, up to five rows of other labels that score at most as high as
    the positive and at least ``least_percent`` percent of that: anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.

    Equal scores go to smaller ids. Rows take no part whose id, label or
    vector is null, whose vector is empty, holds a null or a component that
    is not finite or beyond 2^27 after scaling, or has another length than
    most. Rows that repeat an id count once, by their greatest label and
    vector. An empty table gives an empty one.
    """
    rows = integer_rows(rows, scale)
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("vector") == (common["n"] if common else 0))
    rows = stored(rows.groupBy("id").agg(F.max(F.struct("label", "vector")).alias("r")).select("id", F.col("r.label").cast("long").alias("label"), "r.vector"), "integer-vectors")
    anchors = rows.filter(F.col("id") % anchor_every == 0)

    finds = met(anchors.withColumn("wanted", F.lit(positives)), rows, PositiveSearch, "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    first = finds.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives)
    # The least whole score that is still high enough.
    enough = F.ceil(F.col("positive_score").cast("decimal(20,0)") * least_percent / 100).cast("long")
    wanted = first.groupBy(F.col("anchor_id").alias("of")).agg(
        F.collect_list(F.struct("positive_id", "positive_score", enough.alias("least_score"))).alias("wanted")
    )
    asked = stored(anchors.join(wanted, anchors["id"] == wanted["of"]).select("id", "label", "vector", "wanted"), "anchors")

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    nearly = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = met(asked, rows, NegativeSearch, schema).withColumn("rank", F.row_number().over(nearly))
    return ranked.filter(F.col("rank") <= NEGATIVES).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
