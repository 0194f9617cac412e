"""Tables written once to the shared folder, and functions run on batches."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import new_work_dir

_sent: set[str] = set()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and return the stored rows.

    Cuts the lineage: work behind ``df`` runs once, and a lost executor
    costs only a reread.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def send_library(spark: SparkSession) -> None:
    """Give the cluster's Python workers this library, once per application."""
    context = spark.sparkContext
    if context.applicationId not in _sent:
        package = Path(__file__).resolve().parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _sent.add(context.applicationId)


def map_batches(df: DataFrame, function: Callable, schema) -> DataFrame:
    """``df.mapInArrow`` with functions that use this library."""
    send_library(df.sparkSession)
    return df.mapInArrow(function, schema)
