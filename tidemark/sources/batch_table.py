"""Tables that a stream extends batch by batch and that upkeep keeps compact
while the stream goes on writing.

A table's folder holds

* ``batches/table_run=R/table_block=B/table_batch=N-<id>/``: the rows of
  micro-batch ``N`` of stream run ``R`` (blocks of a thousand batches keep
  listings short; the names must not be those of columns);
* ``merged/table_part=<id>/``: rows of older batches in fewer, larger files;
* numbered versions (see ``tidemark.sources.versions``), each naming the
  parts that count and, for each run, the last batch they cover.

Nothing is ever changed once written, unless rows are to be erased. A batch counts as soon as its folder
bears a marker, and a retried batch that is there already is not written
again. A reader takes the latest complete version and the batches after it,
so it sees each batch once and never a half-written one.

Upkeep merges batches with the latest parts unless those are more than twice
as large. A row is thus rewritten only when its part grows by half or more,
and the number of parts grows with the logarithm of the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources import files
from tidemark.sources.versions import MARKER, Versions

BLOCK = 1000
STATE = "state.json"
BASES = ("merged", "batches")


def distinct_rows(rows: DataFrame) -> DataFrame:
    return rows.distinct()


class BatchTable:
    """``schema``: the columns of the rows. ``fold`` reduces the rows of
    several batches without changing what the table says. It runs on some
    batches first, then on its own results together with others.

    With ``order_by``, every part is gathered by ``partition_by`` and sorted
    by these columns inside each file, so that a filter on them skips most
    row groups."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 fold: Callable[[DataFrame], DataFrame] = distinct_rows, partition_by: tuple[str, ...] = (), order_by: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.fold = fold
        self.partition_by = partition_by
        self.order_by = order_by
        self.versions = Versions(spark, path)
        self._written: list[str] = []

    def has_batch(self, batch_id: int, run: str) -> bool:
        """Whether the batch is stored completely."""
        return batch_id in self._of_block(run, batch_id // BLOCK, lambda n: n == batch_id)

    def write_batch(self, rows: DataFrame, batch_id: int, run: str = "0") -> None:
        """Store one micro-batch of a run, unless it is stored already."""
        if self.has_batch(batch_id, run):
            return
        folder = f"{self.path}/batches/table_run={run}/table_block={batch_id // BLOCK:09d}/table_batch={batch_id:012d}-{uuid.uuid4().hex[:12]}"
        self._write(rows, folder)
        files.write_text(self.spark, f"{folder}/{MARKER}", "")

    def read(self) -> DataFrame:
        """All rows; those that ``fold`` would merge may still be apart."""
        parts, folded = self._state()
        return self._load([*parts, *(folder for *_, folder in self._after(folded))])

    def batch(self, batch_id: int, run: str = "0") -> DataFrame:
        """The rows of one batch."""
        return self._load([self._of_block(run, batch_id // BLOCK, lambda n: n == batch_id)[batch_id]])

    def compact(self) -> bool:
        """Merge the batches written since the last upkeep; returns whether
        there were any. Readers of earlier versions are left undisturbed."""
        parts, folded = self._state()
        waiting = self._after(folded)
        if not waiting:
            return False
        taken = [folder for *_, folder in waiting]
        weight = sum(files.size(self.spark, folder) for folder in taken)
        while parts and (size := files.size(self.spark, parts[-1])) <= 2 * weight:
            taken.append(parts.pop())
            weight += size
        self._publish(self.fold(self._load(taken)), parts, folded | self._last(waiting))
        return True

    def erase(self, column: str, values: DataFrame) -> list[str]:
        """Publish a version without the rows whose ``column`` is among
        ``values`` (one column), and return the folders that still hold such
        rows.

        Only partition folders with such rows are rewritten; all others keep
        their files. Folders that this object wrote itself are removed at
        once. The returned ones are older: whoever runs the table has to
        remove them, once readers of earlier versions are done.
        """
        parts, folded = self._state()
        waiting = self._after(folded)
        folders = [*parts, *(folder for *_, folder in waiting)]
        if not folders:
            return []
        gone = values.toDF("gone").distinct()
        places = self._load(folders, F.input_file_name().alias("file")).select(column, F.regexp_extract("file", f"/({'|'.join(BASES)})/.*/", 0).alias("place"))
        # One row per partition folder.
        hit = {row["place"].rstrip("/") for row in places.join(gone, F.col(column) == F.col("gone"), "left_semi").select("place").distinct().collect()}
        touched, kept = [], []
        for folder in folders:
            inner = [f"{folder}/{name}" for name in files.names(self.spark, folder) if self.partition_by and "=" in name]
            for place in inner or [folder]:
                (touched if place.removeprefix(self.path) in hit else kept).append(place)
        if touched:
            rows = self._load(touched).join(gone, F.col(column) == F.col("gone"), "left_anti")
            self._publish(rows, kept, folded | self._last(waiting))
        for place in [place for place in touched if any(place.startswith(own) for own in self._written)]:
            files.remove(self.spark, place)
            touched.remove(place)
        return touched

    def count_files(self) -> int:
        """How many files a reader of the table opens."""
        return len(self.read().inputFiles())

    def unused(self) -> list[str]:
        """Folders that no reader of the current version needs. Whoever runs
        the table may remove them once readers of older versions are done."""
        parts, folded = self._state()
        old = [folder for run, batch_id, folder in self._after({}) if batch_id <= folded.get(run, -1)]
        merged = [f"{self.path}/merged/{name}" for name in files.names(self.spark, f"{self.path}/merged")]
        return [folder for folder in old + merged if not any(part.startswith(folder) for part in parts)]

    def _publish(self, rows: DataFrame | None, parts: list[str], folded: dict[str, int]) -> None:
        """Make ``parts`` and ``rows``, stored as one more part, the current
        version."""
        if rows is not None:
            part = f"{self.path}/merged/table_part={uuid.uuid4().hex[:12]}"
            # Few, full files for each partition folder; large ones are split.
            self._write(rows if self.order_by else rows.hint("rebalance", *self.partition_by), part)
            parts = [*parts, part]
        # Relative names: the table can be moved as a whole.
        state = {"parts": [part.removeprefix(f"{self.path}/") for part in parts], "folded": folded}
        self.versions.publish(lambda folder: files.write_text(self.spark, f"{folder}/{STATE}", json.dumps(state)))

    def _state(self) -> tuple[list[str], dict[str, int]]:
        """The parts that count, oldest first, and the last batch of each run
        that they cover."""
        versions = self.versions.complete()
        if not versions:
            return [], {}
        state = json.loads(files.read_text(self.spark, f"{versions[-1]}/{STATE}"))
        return [f"{self.path}/{name}" for name in state["parts"]], state["folded"]

    def _after(self, folded: dict[str, int]) -> list[tuple[str, int, str]]:
        """Run, number and folder of the complete batches after ``folded``."""
        found = []
        for name in files.names(self.spark, f"{self.path}/batches"):
            run = name.removeprefix("table_run=")
            first = folded.get(run, -1) + 1
            blocks = [int(block.removeprefix("table_block=")) for block in files.names(self.spark, f"{self.path}/batches/{name}")]
            for block in blocks:
                if block >= first // BLOCK:
                    found += [(run, n, folder) for n, folder in self._of_block(run, block, lambda n: n >= first).items()]
        return found

    def _of_block(self, run: str, block: int, wanted: Callable[[int], bool]) -> dict[int, str]:
        """The folder of each complete batch among the wanted ones of a
        block. A batch tried twice counts once."""
        root = f"{self.path}/batches/table_run={run}/table_block={block:09d}"
        complete: dict[int, str] = {}
        for name in files.names(self.spark, root):
            number = int(name.removeprefix("table_batch=").split("-")[0])
            if wanted(number) and number not in complete and files.exists(self.spark, f"{root}/{name}/{MARKER}"):
                complete[number] = f"{root}/{name}"
        return complete

    @staticmethod
    def _last(batches: list[tuple[str, int, str]]) -> dict[str, int]:
        last: dict[str, int] = {}
        for run, batch_id, _ in batches:
            last[run] = max(batch_id, last.get(run, -1))
        return last

    def _write(self, rows: DataFrame, folder: str) -> None:
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        rows = rows.select(*columns)
        if self.order_by:
            rows = rows.hint("rebalance", *self.partition_by).sortWithinPartitions(*self.partition_by, *self.order_by)
        rows.write.partitionBy(*self.partition_by).parquet(folder)
        self._written.append(folder)

    def _load(self, folders: list[str], *more: Column) -> DataFrame:
        frames = []
        for base in BASES:
            below = [folder for folder in folders if folder.startswith(f"{self.path}/{base}/")]
            if below:
                rows = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/{base}").parquet(*below)
                frames.append(rows.select(*self.schema.fieldNames(), *more))
        return reduce(DataFrame.union, frames) if frames else self.spark.createDataFrame([], self.schema)
