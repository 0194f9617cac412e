"""Ingest of landed JSON-lines files into typed, day-partitioned clicks.

Accepted lines go to ``<out>/clicks`` partitioned by dt; rejected lines go
to ``<out>/quarantine`` with their file name and line number; the names of
ingested files go to ``<out>/_files`` after both outputs are written. A
later run skips files already listed there, and lines of a file already
written are skipped too, so a run interrupted between the outputs and the
file list adds nothing twice when repeated.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import CLICK_FIELDS
from tidemark.session import small_table
from tidemark.sources import landing
from tidemark.streaming.replay import landed_files
from tidemark.streaming.speed_layer import _overwrite_batch, _read_or_empty, run_id

INGESTED = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(n, t) for n, t in CLICK_FIELDS]
    + [T.StructField("dt", T.DateType())]
)
QUARANTINED = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
                            T.StructField("line", T.StringType())])
FILES = T.StructType([T.StructField("file_name", T.StringType())])


@dataclass
class IngestResult:
    accepted: DataFrame
    quarantine: DataFrame


def ingest_lines(spark: SparkSession, lines: DataFrame, out: str) -> IngestResult:
    """Ingest the lines of files not yet ingested under ``out``."""
    out = out.rstrip("/")
    done = _read_or_empty(spark, f"{out}/_files", FILES)
    fresh = lines.join(done, "file_name", "left_anti")
    decoded = landing.decode_lines(fresh).persist()
    try:
        accepted = landing.accepted_lines(decoded)
        rejected = landing.rejected_lines(decoded)
        written = _read_or_empty(spark, f"{out}/clicks", INGESTED).select("file_name", "line_no")
        accepted = accepted.join(written, ["file_name", "line_no"], "left_anti")
        accepted.hint("rebalance", "dt").write.mode("append").partitionBy("dt").parquet(f"{out}/clicks")
        held = _read_or_empty(spark, f"{out}/quarantine", QUARANTINED).select("file_name", "line_no")
        rejected.join(held, ["file_name", "line_no"], "left_anti").write.mode("append").parquet(f"{out}/quarantine")
        fresh.select("file_name").distinct().write.mode("append").parquet(f"{out}/_files")
    finally:
        decoded.unpersist()
    return IngestResult(
        accepted=_read_or_empty(spark, f"{out}/clicks", INGESTED).select(*INGESTED.fieldNames()),
        quarantine=_read_or_empty(spark, f"{out}/quarantine", QUARANTINED),
    )


def ingest_folder(spark: SparkSession, folder: str, out: str) -> IngestResult:
    """Ingest every file of a landing folder not yet ingested under ``out``."""
    return ingest_lines(spark, landing.read_landing_folder(spark, folder), out)


def start_folder_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                        available_now: bool = False, trigger: str = "1 minute",
                        max_files_per_trigger: int = 1):
    """Pick up new files of a landing folder as they appear, in modification
    order, and ingest each once.

    The checkpoint records which files were taken; each micro-batch writes
    its clicks (partitioned by dt), its quarantined lines and its file list
    into its own (``run``, ``batch_id``) partitions, so a replayed batch replaces its
    own output and a restart continues with files not yet read. Use an
    output folder of its own for the stream.
    """
    out = out.rstrip("/")
    run = run_id(spark, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        numbered, landed = landing.numbered_batch(batch)
        lines = numbered.select(
            "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "file_modified")
        decoded = landing.decode_lines(lines).persist()
        try:
            names = small_table(spark, [(name,) for _, name, _ in landed], FILES)
            outputs = [
                (landing.accepted_lines(decoded), "clicks", ("dt",)),
                (landing.rejected_lines(decoded), "quarantine", ()),
                (names.coalesce(1), "_files", ()),
            ]
            # Side by side: a batch of small files spends its time on starting and committing each.
            store = inheritable_thread_target(
                lambda output: _overwrite_batch(output[0], f"{out}/{output[1]}", batch_id, output[2], run=run))
            with ThreadPoolExecutor(len(outputs)) as pool:
                list(pool.map(store, outputs))
        finally:
            decoded.unpersist()

    w = landed_files(spark, folder, max_files_per_trigger).writeStream.foreachBatch(write) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()


def read_clicks(spark: SparkSession, out: str) -> DataFrame:
    """The accepted clicks ingested under ``out``."""
    return _read_or_empty(spark, f"{out.rstrip('/')}/clicks", INGESTED).select(*INGESTED.fieldNames())
