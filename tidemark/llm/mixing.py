"""Mix sources to target weights by a splitting tree over source blocks.

Each source is cut into hash blocks. Its target number of words becomes
whole passes over all its blocks plus a prefix of a random block order. A
binary tree then splits the drawn blocks among output shards: every node
sends a random half of its blocks, drawn without replacement, to each side,
so a shard's quotas per source follow the multivariate hypergeometric
distribution. Documents are shuffled inside their shard only.

Runs on DataFrame functions alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.session import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BLOCKS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw_key(seed: int) -> Column:
    """A random but repeatable number for each document."""
    return F.xxhash64(F.lit(seed), "doc_id", F.crc32(F.col("text").cast("binary")))


def source_targets(sources: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Add ``target``, the words to take from each source.

    ``sources``: source, source_size. Sources in code point order, null
    last, carry ``weights`` in turn and share ``share`` times all words.
    None gets more than ``MOST_REPEATS`` times its own words; what is above
    goes to the others by weight. So a source gets weight x level, or its
    limit, with the one level that spends the whole share: sources reach
    their limits in order of limit / weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(MOST_REPEATS)
    everything = Window.partitionBy()
    in_order = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        sources.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * share)
        .withColumn("weight_after", F.sum("weight").over(everything) - F.sum("weight").over(in_order) + F.col("weight"))
        .withColumn("limits_before", F.sum("limit").over(in_order) - F.col("limit"))
        .withColumn("level", (F.col("budget") - F.col("limits_before")) / F.col("weight_after"))
    )
    # The first source, in order, whose limit lies above the level fixes it for all later ones.
    level = F.min(F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    target = F.when(level.isNull(), F.col("limit")).otherwise(F.least("limit", F.col("weight") * level))
    return ranked.withColumn("target", target).select("source", "source_size", "target")


def same_source(left: DataFrame, right: DataFrame) -> Column:
    return left["source"].eqNullSafe(right["source"])


def split_among_shards(drawn: DataFrame, shards: int, seed: int) -> DataFrame:
    """Give each drawn block (source, block, turn) a ``shard`` from 0.

    ``shards`` is a power of two. One row per drawn block, whose number is
    bounded by the block count, not by the documents.
    """
    split = drawn.withColumn("shard", F.lit(0))
    for level in range(int(math.log2(shards))):
        node = Window.partitionBy("shard")
        order = F.xxhash64(F.lit(seed), F.lit(level), "source", "block", "turn")
        place = F.row_number().over(node.orderBy(order, "source", "block", "turn"))
        split = split.withColumn("right", (2 * place > F.count("*").over(node)).cast("int"))
        split = split.withColumn("shard", 2 * F.col("shard") + F.col("right")).drop("right")
    return split


def plan_mix(docs: DataFrame, shards: int = 8, seed: int = 7, blocks: int = BLOCKS) -> DataFrame:
    """The blocks of every source and what the mix takes of them.

    One row per source and block: source, block, n_blocks, source_size,
    target, passes (whole passes over the source), rest (``all``, ``part``
    or ``none`` of the block once more), last_key (of the part) and
    block_shards (the output shard of each turn).
    """
    rows = stored(docs.select("source", word_count(F.col("text")).alias("size"), draw_key(seed).alias("key")), "mix-rows")
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    # The larger a source, the more blocks it has: about as many words in each.
    total = F.greatest(F.sum("source_size").over(Window.partitionBy()), F.lit(1))
    sources = sources.withColumn("n_blocks", F.ceil(F.col("source_size") * blocks / total) + 1)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("passes", passes)
    sources = stored(sources.withColumn("over", F.col("target") - F.col("passes") * F.col("source_size")), "mix-sources")

    of = rows.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    of = of.withColumn("block", F.pmod("key", F.col("n_blocks")))
    sizes = of.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "source", "block"), "block")
    before = F.sum("block_size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("block_size")
    planned = sizes.withColumn("before", before).join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    rest = (
        F.when(F.col("before") + F.col("block_size") <= F.col("over"), "all")
        .when(F.col("before") < F.col("over"), "part")
        .otherwise("none")
    )
    planned = stored(planned.withColumn("rest", rest), "mix-blocks")

    # One block of each source is taken in part: its documents in key order, up to the one that comes nearest.
    cut = planned.filter(F.col("rest") == "part").select(
        F.col("source").alias("name"), F.col("block").alias("cut_block"), (F.col("over") - F.col("before")).alias("room")
    )
    parts = of.join(cut, F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("cut_block")))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    last = (
        parts.select("source", "key", "size", "room", upto.alias("upto"))
        .filter(F.col("upto") - F.col("size") / 2 <= F.col("room"))
        .groupBy(F.col("source").alias("name"))
        .agg(F.max("key").alias("last_key"))
    )
    turns = F.col("passes") + F.when(F.col("rest") == "none", 0).otherwise(1)
    drawn = planned.filter(turns > 0).select("source", "block", F.explode(F.sequence(F.lit(1), turns.cast("int"))).alias("turn"))
    shard_lists = (
        split_among_shards(drawn, shards, seed)
        .groupBy(F.col("source").alias("owner"), F.col("block").alias("owned"))
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("turn", "shard"))), lambda x: x["shard"]).alias("block_shards"))
    )
    return stored(
        planned.join(last, (F.col("rest") == "part") & F.col("source").eqNullSafe(F.col("name")), "left")
        .join(shard_lists, F.col("source").eqNullSafe(F.col("owner")) & (F.col("block") == F.col("owned")), "left")
        .select("source", "block", "n_blocks", "source_size", "target", "passes", "rest", "last_key", "block_shards"),
        "mix-plan",
    )


def draws(docs: DataFrame, plan: DataFrame, seed: int = 7) -> DataFrame:
    """Every document with source_size, target and ``shards``: the output
    shard of each time the mix takes it, none if it does not.

    ``docs`` needs doc_id, text and source; the plan's columns must not be
    among the others. ``seed`` is the plan's.
    """
    counts = plan.groupBy(F.col("source").alias("plan_source")).agg(F.first("n_blocks").alias("plan_blocks"))
    keyed = docs.withColumn("plan_key", draw_key(seed))
    keyed = keyed.join(counts, F.col("source").eqNullSafe(F.col("plan_source"))).withColumn(
        "plan_block", F.pmod("plan_key", "plan_blocks")
    )
    blocks = plan.select(
        F.col("source").alias("block_source"), "block", "source_size", "target", "passes", "rest", "last_key", "block_shards"
    )
    again = (F.col("rest") == "all") | ((F.col("rest") == "part") & F.coalesce(F.col("plan_key") <= F.col("last_key"), F.lit(False)))
    times = F.col("passes") + F.when(again, 1).otherwise(0)
    taken = F.slice(F.coalesce("block_shards", F.array().cast("array<int>")), 1, times.cast("int"))
    return (
        keyed.join(blocks, F.col("source").eqNullSafe(F.col("block_source")) & (F.col("plan_block") == F.col("block")))
        .withColumn("shards", taken)
        .drop("plan_source", "plan_blocks", "plan_block", "block_source", "block", "passes", "rest", "last_key", "block_shards")
    )


def mixed(docs: DataFrame, shards: int = 8, seed: int = 7) -> DataFrame:
    """The mix itself: documents repeated as drawn, with the columns of
    ``docs``, grouped by output shard and shuffled inside it."""
    row = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), "doc_id", "text", "source")
    drawn = draws(row, plan_mix(docs, shards, seed), seed)
    copies = drawn.select("row", "plan_key", F.posexplode("shards").alias("turn", "shard"))
    order = F.xxhash64(F.lit(seed), "plan_key", "turn")
    dealt = copies.withColumn("order", order).repartitionByRange("shard", "order")
    return dealt.sortWithinPartitions("shard", "order").select("row.*")


def mix_documents(docs: DataFrame, shards: int = 8, seed: int = 7) -> DataFrame:
    """What the mix takes of every document.

    Columns: doc_id, size (words; 0 for null), source_size, target, taken
    (words, repeats counted) and shards. Null sources form one source, last
    in order; empty texts take no words; an empty table gives an empty
    result. Runs with the same seed agree.
    """
    rows = draws(docs.select("doc_id", "text", "source"), plan_mix(docs, shards, seed), seed)
    size = word_count(F.col("text"))
    return rows.select(
        "doc_id", size.alias("size"), "source_size", "target", (size * F.size("shards")).alias("taken"), "source", "shards"
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source weights into eight shards."""
    return mix_documents(read_table(spark, data_dir, "documents"))
