"""Tables replaced as a whole: numbered versions under one stable path.

Each version is written to a folder of its own, ``v-000002-<id>``, and
counts once it holds the marker ``_COMMITTED``. A run that dies before that
leaves a folder nobody reads and that blocks no later run. Older versions
stay, so their readers are not disturbed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import files

MARKER = "_COMMITTED"


class Versions:
    """The versions stored under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def complete(self) -> list[str]:
        """Folders of all complete versions, oldest first."""
        folders = [f"{self.path}/{name}" for name in files.names(self.spark, self.path) if name.startswith("v-")]
        return [folder for folder in folders if files.exists(self.spark, f"{folder}/{MARKER}")]

    @property
    def current(self) -> str:
        folders = self.complete()
        if not folders:
            raise FileNotFoundError(f"no complete version under {self.path}")
        return folders[-1]

    def publish(self, write: Callable[[str], None]) -> str:
        """Let ``write`` fill a new version's folder, then make it current."""
        folders = self.complete()
        number = int(folders[-1].rsplit("/", 1)[-1].split("-")[1]) + 1 if folders else 1
        folder = f"{self.path}/v-{number:06d}-{uuid.uuid4().hex[:12]}"
        write(folder)
        files.write_text(self.spark, f"{folder}/{MARKER}", "")
        return folder


def replace_view(rows: DataFrame, path: str) -> DataFrame:
    """Store ``rows`` as the new content of the view at ``path`` and return
    the stored rows."""
    spark = rows.sparkSession
    folder = Versions(spark, path).publish(lambda folder: rows.write.parquet(f"{folder}/rows"))
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def read_view(spark: SparkSession, path: str) -> DataFrame:
    """The current content of the view at ``path``."""
    return spark.read.parquet(f"{Versions(spark, path).current}/rows")
