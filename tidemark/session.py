"""Session settings, table locations and per-run work folders."""

from __future__ import annotations

import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Nested JSON objects that repeat a key keep the key's last value, as the
# top-level payload keys do, instead of failing the whole record.
SESSION_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def small_table(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A few rows as a table that is part of the plan: reading it starts no
    tasks, which counts where every micro-batch makes some."""
    columns = [list(column) for column in zip(*rows)] or [[] for _ in schema]
    kinds = to_arrow_schema(schema)
    return spark.createDataFrame(pa.Table.from_arrays([pa.array(c, field.type) for c, field in zip(columns, kinds)], schema=kinds), schema)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir``, or the context's checkpoint folder. Where
    neither is set, a local session gets a fresh local folder; a cluster,
    whose machines do not share theirs, gets an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="tidemark-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


def view_path(spark: SparkSession, name: str) -> str:
    """The stable path of a view that one job replaces and others read."""
    return f"{shared_root(spark)}/tidemark/views/{name}"


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared root for one run of ``job``.

    The folder is kept after the run: results are returned as lazy
    DataFrames over files inside it.
    """
    return f"{shared_root(spark)}/tidemark/{job}-{uuid.uuid4().hex[:12]}"
