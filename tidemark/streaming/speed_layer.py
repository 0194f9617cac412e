"""The speed layer: one stream of broker records feeding the click archive,
the user-status table, a quarantine for undecodable records and the
consumed-range ledger.

Every branch writes from ``foreachBatch`` into tables that take each batch
once (see ``tidemark.sources.batch_table``): a batch replayed after a
failure (Structured Streaming replays the last uncommitted batch with the
same id and the same offsets) adds nothing that is stored already. The
archive holds each position once, however often a record is delivered.
``tidemark.streaming.upkeep`` merges the small files of all tables while the stream goes on.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark import session
from tidemark.functions.timefn import millis_to_instant, millis_to_utc_day
from tidemark.operators.history import BATCH_ORIGIN, BATCH_SECONDS, arrival_interval
from tidemark.operators.status import EVENT_ORDER, named_users, newest_by
from tidemark.schemas import ARCHIVE, CLICK_COLUMNS, ENVELOPE, LEDGER, POSITION_COLUMNS, QUARANTINE
from tidemark.sources import files
from tidemark.sources import messages as msg
from tidemark.sources.batch_table import BatchTable
from tidemark.streaming.status_table import EVENT_TIME, MODE_ORDER, StatusTable

DEFAULT_TRIGGER = "5 seconds"


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Broker records of ``topics`` with the envelope schema.

    ``starting_offsets`` is 'earliest' or Kafka's per-partition JSON (see
    ``tidemark.operators.offsets.starting_offsets_json``); it applies only
    when the query has no checkpoint yet. Needs the Kafka connector jar.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*ENVELOPE.fieldNames())


def envelope_file_stream(spark: SparkSession, folder: str, topics: list[str] | None = None,
                         max_files_per_trigger: int = 1) -> DataFrame:
    """Broker records landed as Parquet files with the envelope schema,
    taken in file modification order, ``max_files_per_trigger`` at a time.
    ``topics`` restricts the stream to those topics."""
    stream = (
        spark.readStream.schema(ENVELOPE)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(folder)
    )
    if topics:
        stream = stream.where(F.col("topic").isin(*topics))
    return stream


@dataclass
class SpeedLayerPaths:
    """Where the speed layer keeps its outputs and checkpoints."""

    root: str
    archive: str = field(init=False)
    status: str = field(init=False)
    quarantine: str = field(init=False)
    ledger: str = field(init=False)
    archive_ends: str = field(init=False)
    checkpoints: str = field(init=False)

    def __post_init__(self):
        r = self.root.rstrip("/")
        self.archive = f"{r}/archive"
        self.status = f"{r}/status"
        self.quarantine = f"{r}/quarantine"
        self.ledger = f"{r}/ledger"
        self.archive_ends = f"{r}/archive_ends"
        self.checkpoints = f"{r}/_checkpoints"


def run_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the run a checkpoint belongs to.

    Batch ids restart at 0 with a new checkpoint, so outputs are
    partitioned by (run, batch_id): a restart from the same checkpoint
    keeps its run id (a replayed batch replaces its own output), and a new
    checkpoint starts a new run that cannot overwrite an earlier one. The
    id is created once and kept in a small file inside the checkpoint
    folder; ids of later runs are greater.
    """
    path = f"{checkpoint.rstrip('/')}/_run_id"
    if not files.exists(spark, path):
        files.write_text(spark, path, f"{time.time_ns() // 1_000_000:014d}-{uuid.uuid4().hex[:12]}")
    return files.read_text(spark, path)


def _overwrite_batch(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = (),
                     run: str = "0") -> None:
    (df.withColumn("run", F.lit(run)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols, "run", "batch_id").parquet(path))


def status_fields(decoded: DataFrame) -> DataFrame:
    """What the status branch reads of decoded records: the fields of a
    user's status and its order, and the payloads of rejected records."""
    payload = F.when(~F.col("accepted"), F.col("value")).alias("value")
    return decoded.select("accepted", *POSITION_COLUMNS, "timestamp", "user_id", "session_id", "cart_amount", "date", payload)


def batch_winners(decoded: DataFrame, mode: str, origin: str = BATCH_ORIGIN,
                  seconds: int = BATCH_SECONDS) -> DataFrame:
    """Each non-empty user's winning click of one batch, as delta rows."""
    clicks = named_users(decoded.where("accepted")).withColumn(
        "arrival_interval", arrival_interval(F.col("timestamp"), origin, seconds))
    values = ["session_id", "cart_amount", *EVENT_ORDER, "arrival_interval"]
    winners = newest_by(clicks, ["user_id"], MODE_ORDER[mode], values)
    return winners.select(
        F.col("user_id").alias("userid"),
        F.col("session_id").alias("lastsessionid"),
        F.col("cart_amount").alias("cartamount"),
        millis_to_instant(F.col("date")).alias("lastvisittime"),
        "arrival_interval", "date", "src_partition", "src_offset", "src_topic",
    )


def offset_ranges(batch: DataFrame) -> list[tuple[str, int, int, int]]:
    """Topic, partition, least offset and greatest offset plus one of a
    batch: one row per partition, none for an empty batch."""
    ranges = batch.groupBy("topic", "partition").agg(F.min("offset"), F.max("offset") + 1)
    return [tuple(row) for row in ranges.collect()]


def archive_rows(decoded: DataFrame) -> DataFrame:
    """Accepted clicks of one batch with their UTC day."""
    return decoded.where("accepted").select(
        *CLICK_COLUMNS, *POSITION_COLUMNS, millis_to_utc_day(F.col("date")).alias("dt"))


def archive_table(spark: SparkSession, paths: SpeedLayerPaths) -> BatchTable:
    """The archive: every accepted position once, in a folder per day."""
    return BatchTable(spark, paths.archive, ARCHIVE, fold=lambda rows: rows, partition_by=("dt",))


def _ends(rows: DataFrame) -> DataFrame:
    return rows.groupBy("topic", "partition").agg(F.max("until_offset").alias("until_offset"))


def archive_ends(spark: SparkSession, paths: SpeedLayerPaths) -> BatchTable:
    """Up to which offset the archive branch has read each partition, kept
    as batches are written: no click is read to find out."""
    schema = T.StructType([field for field in LEDGER.fields if field.name in ("topic", "partition", "until_offset")])
    return BatchTable(spark, paths.archive_ends, schema, fold=_ends)


def quarantine_table(spark: SparkSession, paths: SpeedLayerPaths) -> BatchTable:
    return BatchTable(spark, paths.quarantine, QUARANTINE)


def ledger_table(spark: SparkSession, paths: SpeedLayerPaths) -> BatchTable:
    return BatchTable(spark, paths.ledger, T.StructType([*LEDGER.fields, T.StructField("run", T.StringType())]))


def status_batch_writer(spark: SparkSession, paths: SpeedLayerPaths, mode: str, run: str = "0"):
    """``foreachBatch`` function of the status branch: quarantine, status
    delta, then the ledger."""
    table, quarantine, ledger = StatusTable(spark, paths.status, mode), quarantine_table(spark, paths), ledger_table(spark, paths)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Copies of a record stay: they change neither a user's newest click
        # nor the ranges, so no payload has to be shuffled to find them.
        decoded = status_fields(msg.decode_messages(batch)).persist()
        try:
            ranges = offset_ranges(decoded.select(*[F.col(src).alias(own) for src, own in zip(POSITION_COLUMNS, msg.POSITION)]))
            if not ranges:
                return
            quarantine.write_batch(msg.rejected_records(decoded), batch_id, run)
            table.write_batch(batch_winners(decoded, mode), batch_id, run)
            # The ledger is written last: a batch is recorded only once its
            # outputs are in place.
            rows = [(topic, partition, batch_id, first, until, run) for topic, partition, first, until in ranges]
            ledger.write_batch(spark.createDataFrame(rows, ledger.schema).coalesce(1), batch_id, run)
        finally:
            decoded.unpersist()

    return write


def archived_before(spark: SparkSession, ranges: list[tuple[str, int, int, int]], archive: BatchTable, ends: BatchTable) -> DataFrame | None:
    """The archived positions within the ranges of a batch.

    Offsets grow as a partition is read, so only records before the end
    reached so far can be copies. None where there are none of those.
    """
    reached = {(row["topic"], row["partition"]): row["until_offset"] for row in _ends(ends.read()).collect()}
    late = [r for r in ranges if r[2] < reached.get(r[:2], r[2])]
    if not late:
        return None
    places = spark.createDataFrame(late, "src_topic string, src_partition int, first long, until long")
    return (
        archive.read().where(F.col("src_offset").between(min(r[2] for r in late), max(r[3] for r in late)))
        .select(*POSITION_COLUMNS)
        # One row per partition of the topics.
        .join(F.broadcast(places), ["src_topic", "src_partition"])
        .where((F.col("src_offset") >= F.col("first")) & (F.col("src_offset") < F.col("until")))
        .select(*[F.col(src).alias(own) for src, own in zip(POSITION_COLUMNS, msg.POSITION)])
    )


def archive_batch_writer(paths: SpeedLayerPaths, run: str = "0"):
    """``foreachBatch`` function of the archive branch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ranges = offset_ranges(batch)
        if not ranges:
            return
        archive, ends = archive_table(spark, paths), archive_ends(spark, paths)
        if not archive.has_batch(batch_id, run):
            with msg.each_once(batch, msg.POSITION, archived_before(spark, ranges, archive, ends)) as fresh:
                # Rebalance by day so each day gets few, full files.
                archive.write_batch(archive_rows(msg.decode_messages(fresh, keep=())).hint("rebalance", "dt"), batch_id, run)
        rows = [(topic, partition, until) for topic, partition, _, until in ranges]
        ends.write_batch(spark.createDataFrame(rows, ends.schema).coalesce(1), batch_id, run)

    return write


def start_status_branch(stream: DataFrame, paths: SpeedLayerPaths, mode: str = EVENT_TIME,
                        trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                        name: str | None = None) -> StreamingQuery:
    """Start the status branch (quarantine, status table, ledger)."""
    spark = stream.sparkSession
    checkpoint = f"{paths.checkpoints}/status-{mode}"
    writer = (
        stream.writeStream.foreachBatch(status_batch_writer(spark, paths, mode, run_id(spark, checkpoint)))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def start_archive_branch(stream: DataFrame, paths: SpeedLayerPaths, trigger: str | None = DEFAULT_TRIGGER,
                         available_now: bool = False) -> StreamingQuery:
    """Start the archive branch with its own checkpoint."""
    checkpoint = f"{paths.checkpoints}/archive"
    writer = (
        stream.writeStream.foreachBatch(archive_batch_writer(paths, run_id(stream.sparkSession, checkpoint)))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def prepare_status_table(spark: SparkSession, paths: SpeedLayerPaths, initial: DataFrame | None,
                         mode: str = EVENT_TIME) -> StatusTable:
    table = StatusTable(spark, paths.status, mode)
    table.create(initial)
    return table


def run_speed_layer(spark: SparkSession, stream: DataFrame, root: str, initial_status: DataFrame | None = None,
                    mode: str = EVENT_TIME, trigger: str = DEFAULT_TRIGGER, available_now: bool = False,
                    with_archive: bool = True, checkpoint_root: str | None = None,
                    archive_stream: DataFrame | None = None) -> SpeedLayerPaths:
    """Run the whole speed layer over one stream definition.

    ``archive_stream`` is the same source from the archive's own starting
    position, where that differs from the status table's.

    Both branches read the same source definition and keep their own
    checkpoints (under ``checkpoint_root``, by default
    ``<root>/_checkpoints``). With ``available_now`` the call returns once
    everything available has been processed; otherwise it runs until
    stopped.
    """
    session.prepare(spark)
    paths = SpeedLayerPaths(root)
    if checkpoint_root:
        paths.checkpoints = checkpoint_root.rstrip("/")
    prepare_status_table(spark, paths, initial_status, mode)
    queries = [start_status_branch(stream, paths, mode, trigger, available_now)]
    if with_archive:
        queries.append(start_archive_branch(stream if archive_stream is None else archive_stream, paths, trigger, available_now))
    await_all(queries)
    return paths


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until all queries have ended. If one fails, stop the others and
    raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def read_ledger(spark: SparkSession, paths: SpeedLayerPaths) -> DataFrame:
    """The offsets each batch was the first to consume, per (topic, partition).

    A batch that also received copies of earlier records starts where those
    end; one that received nothing else has no row. The window sees one row
    per batch.
    """
    earlier = Window.partitionBy("topic", "partition").orderBy("run", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
    first_new = F.greatest("from_offset", F.max("until_offset").over(earlier))
    ranges = ledger_table(spark, paths).read().withColumn("__first", first_new)
    return ranges.where(F.col("__first") < F.col("until_offset")).select(
        "topic", "partition", "batch_id", F.col("__first").alias("from_offset"), "until_offset")


def read_quarantine(spark: SparkSession, paths: SpeedLayerPaths) -> DataFrame:
    return quarantine_table(spark, paths).read().distinct()


def read_stream_archive(spark: SparkSession, paths: SpeedLayerPaths) -> DataFrame:
    return archive_table(spark, paths).read()


def read_archive_ends(spark: SparkSession, paths: SpeedLayerPaths) -> DataFrame:
    """Where the archive branch goes on reading each partition."""
    return _ends(archive_ends(spark, paths).read())


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def start_capture(stream: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                  trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Store the stream's records as they arrive, one partition per batch;
    a replayed batch replaces its own partition."""

    run = run_id(stream.sparkSession, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            _overwrite_batch(batch, path, batch_id, run=run)

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()


def read_capture(spark: SparkSession, path: str) -> DataFrame:
    return _read_or_empty(spark, path, ENVELOPE).select(*ENVELOPE.fieldNames())
