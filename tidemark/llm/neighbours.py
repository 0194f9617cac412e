"""Nearest neighbours by windows on shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along several Hilbert
curves, each with its own projection and shift. Spark range-partitions the
rows by curve and key; windows of neighbouring keys are searched exactly
and their finds merged. The nearest found so far then bound what any other
window of the first curve can still offer, and windows that may hold a
nearer vector are searched too, so no neighbour is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import map_batches, send_library, stored
from tidemark.session import read_table

NEAREST = 5
CURVES = 3
PROJECTED = 6
BITS = 10
WINDOW = 1024
QUERY_PACK = 2048
WINDOWS_PER_TASK = 16


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each cell (row of non-negative integers below 2^bits) on
    the Hilbert curve through all cells."""
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    # Undo the rotations and reflections of each level, from the coarsest on.
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where((x[n - 1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flip
    # The key takes one bit of every dimension in turn.
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> bit & 1)
    return key


def curve_keys(vectors: np.ndarray, curve: int, seed: int) -> np.ndarray:
    """Keys of unit vectors on one curve: its own projection and shift."""
    draw = np.random.default_rng([seed, curve, vectors.shape[1]])
    axes = np.linalg.qr(draw.normal(size=(vectors.shape[1], min(PROJECTED, vectors.shape[1]))))[0]
    placed = vectors @ axes * np.sqrt(vectors.shape[1]) / 8 + 0.5 + draw.uniform(-0.1, 0.1, axes.shape[1])
    return hilbert_keys(np.clip(placed * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64), BITS)


def usable(rows: DataFrame) -> DataFrame:
    """id and vector (array<double>) of the rows that take part: those whose
    vector has a direction and only finite components."""
    value = F.col("vector")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists(value, lambda x: x != 0)
    return rows.select("id", F.col("vector").cast("array<double>").alias("vector")).filter("id is not null").filter(finite & some)


def matrix(column: pa.Array) -> np.ndarray:
    values = np.asarray(column.flatten(), float)
    return values.reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that very long and very short vectors keep their direction.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, most: int) -> pd.DataFrame:
    """The ``most`` nearest rows for each query, by cosine, then id."""
    found = []
    for at in range(0, len(queries), 256):
        mine, mine_ids = queries[at : at + 256], query_ids[at : at + 256]
        rough = mine @ vectors.T
        rough[mine_ids[:, None] == ids[None, :]] = -np.inf
        kept = min(most, rough.shape[1])
        edge = np.partition(rough, rough.shape[1] - kept, axis=1)[:, -kept]
        query, row = np.nonzero((rough >= edge[:, None] - 1e-12) & np.isfinite(rough))
        # Summed pair by pair, equal vectors get equal scores wherever they stand.
        score = (mine[query] * vectors[row]).sum(axis=1)
        found.append(pd.DataFrame({"query_id": mine_ids[query], "id": ids[row], "score": score}))
    found = pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})
    found = found.sort_values(["query_id", "score", "id"], ascending=[True, False, True])
    return found.groupby("query_id", sort=False).head(most).astype({"query_id": "int64", "id": "int64"})


def ordered_windows(rows: DataFrame, query_every: int, most: int, curves: int, seed: int) -> DataFrame:
    """Windows of neighbouring keys on every curve.

    Each row holds what its queries found in it and the windows before and
    after it (query_id, id, score), and on the first curve also its own ids
    and vectors.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = unit(matrix(batch.column(1)))
            for curve in range(curves):
                keys = [pa.array(np.full(len(batch), curve, np.int32)), pa.array(curve_keys(vectors, curve, seed))]
                yield pa.record_batch([*keys, *batch.columns], names=["curve", "key", "id", "vector"])

    def searched(curve: int, held: list[tuple[np.ndarray, np.ndarray]], own: int) -> pa.RecordBatch:
        ids, vectors = held[own]
        asked = ids % query_every == 0
        every = [np.concatenate(x) for x in zip(*held)]
        found = nearest(ids[asked], unit(vectors[asked]), every[0], unit(every[1]), most)
        kept = curve == 0
        columns = [
            pa.array([ids if kept else []], pa.list_(pa.int64())),
            pa.array([vectors.ravel() if kept else []], pa.list_(pa.float64())),
            pa.array([found.to_dict("records")], FINDS),
        ]
        return pa.record_batch(columns, names=["ids", "vectors", "finds"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut the ordered rows into windows; each is searched once the next is complete."""
        recent: list[tuple[np.ndarray, np.ndarray]] = []
        at = None
        for curve, ids, vectors in _runs(batches, WINDOW):
            if curve != at:
                if recent:
                    yield searched(at, recent[-2:], len(recent[-2:]) - 1)
                recent, at = [], curve
            recent = [*recent[-2:], (ids, vectors)]
            if len(recent) > 1:
                yield searched(curve, recent, len(recent) - 2)
        if recent:
            yield searched(at, recent[-2:], len(recent[-2:]) - 1)

    places = map_batches(rows, keyed, "curve int, key long, id long, vector array<double>")
    sorted_rows = places.repartitionByRange("curve", "key", "id").sortWithinPartitions("curve", "key", "id")
    return map_batches(
        sorted_rows.select("curve", "id", "vector"), windows, "ids array<long>, vectors array<double>, finds array<struct<query_id: long, id: long, score: double>>"
    )


FINDS = pa.list_(pa.struct([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]))


def _runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The rows of each curve in runs of ``size``."""
    held: list[tuple[int, np.ndarray, np.ndarray]] = []

    def joined() -> tuple[int, np.ndarray, np.ndarray]:
        return held[0][0], np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held])

    for batch in batches:
        curve, ids, vectors = np.asarray(batch.column(0)), np.asarray(batch.column(1)), matrix(batch.column(2))
        first = 0
        while first < len(ids):
            if held and held[0][0] != curve[first]:
                yield joined()
                held = []
            room = size - sum(len(h[1]) for h in held)
            last = min(int(np.searchsorted(curve, curve[first], "right")), first + room)
            held.append((int(curve[first]), ids[first:last], vectors[first:last]))
            first = last
            if sum(len(h[1]) for h in held) == size:
                yield joined()
                held = []
    if held:
        yield joined()


def best(finds: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest of all finds of each query, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    once = finds.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def search_further(asked: pd.DataFrame, windows: pd.DataFrame, most: int) -> pd.DataFrame:
    """Search the windows that may hold a vector as near as the farthest
    one each query has found (``bound``)."""
    found = []
    if len(asked) and len(windows):
        queries, ids, bounds = unit(np.stack(asked["vector"])), asked["id"].to_numpy(), asked["bound"].to_numpy()
        for of, flat in zip(windows["ids"], windows["vectors"]):
            vectors = unit(np.asarray(flat).reshape(len(of), -1))
            middle = vectors.mean(axis=0)
            middle /= max(np.linalg.norm(middle), 1e-12)
            # No vector of the window is nearer than the query's angle to its middle less its own width.
            width = np.arccos(np.clip((vectors @ middle).min(), -1, 1))
            away = np.arccos(np.clip(queries @ middle, -1, 1)) - width
            open_ = np.cos(np.maximum(away, 0)) >= bounds - 1e-9
            if open_.any():
                found.append(nearest(ids[open_], queries[open_], np.asarray(of), vectors, most))
    if not found:
        return pd.DataFrame({"query_id": np.zeros(0, np.int64), "id": np.zeros(0, np.int64), "score": np.zeros(0)})
    every = pd.concat(found).sort_values(["query_id", "score", "id"], ascending=[True, False, True])
    return every.groupby("query_id", sort=False).head(most)


def nearest_neighbours(rows: DataFrame, query_every: int, most: int = NEAREST, curves: int = CURVES, seed: int = 3) -> DataFrame:
    """The ``most`` nearest rows, by cosine, for every row whose id is
    divisible by ``query_every``: query_id, rank, id, score.

    ``rows``: id, vector. Rows take no part whose id is null or whose vector
    is null, zero, not finite, or of another length than most. Ties go to
    the smaller id; of rows that repeat an id, the nearest counts.
    """
    rows = usable(rows)
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("vector") == (common["n"] if common else 0))
    windows = stored(ordered_windows(rows, query_every, most, curves, seed), "curve-windows")
    first = stored(best(windows.select(F.inline("finds")), most), "first-finds")

    asked = rows.filter(F.col("id") % query_every == 0)
    # With fewer finds than wanted, nothing may be left out yet.
    bounds = first.groupBy(F.col("query_id").alias("of")).agg(
        F.when(F.count("*") == most, F.min("score")).otherwise(-2.0).alias("bound")
    )
    asked = asked.join(bounds, asked["id"] == bounds["of"], "left").select("id", "vector", F.coalesce("bound", F.lit(-2.0)).alias("bound"))
    own = windows.filter(F.size("ids") > 0).select("ids", "vectors")
    packs = asked.count() // QUERY_PACK + 1
    lots = own.count() // WINDOWS_PER_TASK + 1
    # Every pack of queries meets every lot of windows in a task of its own.
    left = asked.withColumn("pack", F.pmod(F.xxhash64("id"), F.lit(packs))).withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(lots - 1))))
    right = own.withColumn("lot", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(lots))).withColumn(
        "pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1)))
    )
    keys = [F.col("pack").cast("long").alias("pack"), F.col("lot").cast("long").alias("lot")]
    send_library(rows.sparkSession)
    further = (
        left.select(*keys, "id", "vector", "bound")
        .groupBy("pack", "lot")
        .cogroup(right.select(*keys, "ids", "vectors").groupBy("pack", "lot"))
        .applyInPandas(lambda a, b: search_further(a, b, most), "query_id long, id long, score double")
    )
    return best(first.select("query_id", "id", "score").union(further), most).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings for one row in fifty."""
    rows = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_neighbours(rows, query_every=50)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")
