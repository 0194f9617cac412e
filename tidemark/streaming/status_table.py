"""The serving table for user status, kept as Parquet without a table format.

A micro-batch writes only its own winners, one row per user with the columns
that order it (see ``tidemark.sources.batch_table``). Reading resolves one
row per user: clicks beat the rows the table was created with and compete by
the mode's order, whether upkeep has merged them or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import STORED_STATUS, STORED_STATUS_COLUMNS
from tidemark.sources.batch_table import BatchTable

ARRIVAL = "arrival"
EVENT_TIME = "event_time"

# Order of delta rows per mode; the arrival interval comes first in arrival
# mode, so a later interval overwrites an earlier one whatever its dates.
MODE_ORDER = {
    ARRIVAL: ["arrival_interval", "date", "src_partition", "src_offset", "src_topic"],
    EVENT_TIME: ["date", "src_partition", "src_offset", "src_topic"],
}

WINNER = T.StructType(STORED_STATUS.fields + [
    T.StructField("arrival_interval", T.LongType()),
    T.StructField("date", T.LongType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("src_topic", T.StringType()),
])
ORDER_COLUMNS = [name for name in WINNER.fieldNames() if name not in STORED_STATUS_COLUMNS]
# Layer 0 holds the rows the table was created with, layer 1 clicks.
LAYERED = T.StructType([*WINNER.fields, T.StructField("layer", T.IntegerType())])


class StatusTable(BatchTable):
    """User status, one row per user."""

    def __init__(self, spark: SparkSession, path: str, mode: str = EVENT_TIME):
        if mode not in MODE_ORDER:
            raise ValueError(f"unknown status mode {mode!r}")
        self.mode = mode
        super().__init__(spark, path, LAYERED, self._newest)

    @property
    def current(self) -> str:
        return self.versions.current

    def exists(self) -> bool:
        return bool(self.versions.complete())

    def create(self, initial: DataFrame | None = None) -> None:
        """Create the table if absent, loading ``initial`` rows into it.
        An existing table keeps its rows."""
        if self.exists():
            return
        unordered = [F.lit(None).alias(c) for c in ORDER_COLUMNS]
        rows = None if initial is None else initial.select(*STORED_STATUS_COLUMNS, *unordered, F.lit(0).alias("layer"))
        self._publish(rows, [], {})

    def truncate(self) -> None:
        """Remove every row, keeping the schema: a new, empty version that
        counts all batches written so far."""
        self._publish(None, [], self._last(self._after({})))

    def write_batch(self, winners: DataFrame, batch_id: int, run: str = "0") -> None:
        """Store one micro-batch's winners, unless they are stored already."""
        super().write_batch(winners.select(*WINNER.fieldNames(), F.lit(1).alias("layer")), batch_id, run)

    def read(self) -> DataFrame:
        """One row per user, resolved from all layers."""
        return self._newest(super().read()).select(*STORED_STATUS_COLUMNS)

    def _newest(self, rows: DataFrame) -> DataFrame:
        order = F.struct("layer", *MODE_ORDER[self.mode])
        values = [c for c in LAYERED.fieldNames() if c != "userid"]
        return (
            rows.groupBy("userid").agg(F.max_by(F.struct(*values), order).alias("w"))
            .select("userid", *[F.col(f"w.{c}").alias(c) for c in values])
        )
