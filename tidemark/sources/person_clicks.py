"""Clicks laid out by person, so that those of a few people are found in few
files.

Every person belongs to one of a fixed number of buckets. A bucket is a
folder, whose files are sorted by person: a look-up opens the folders of the
people asked for and skips the row groups of everyone else. A person with a
great share of all clicks fills several files, written by several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import ARCHIVE, ARCHIVE_COLUMNS, POSITION_COLUMNS
from tidemark.sources.archive import with_day
from tidemark.sources.batch_table import BatchTable

PERSON_CLICKS = T.StructType([
    T.StructField("person", T.StringType()),
    T.StructField("source", T.StringType()),
    *ARCHIVE.fields,
    T.StructField("bucket", T.IntegerType()),
])
BUCKETS = 64
# People whose ids are compared with the files' statistics one by one.
FEW = 1000


class PersonClicks:
    """The clicks stored at ``path``. ``buckets`` is fixed for the table's
    life: choose it so that a bucket holds a few full files."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.buckets = buckets
        self.table = BatchTable(spark, path, PERSON_CLICKS, partition_by=("bucket",), order_by=("person", "date"))

    def _bucket(self, person: Column) -> Column:
        return F.pmod(F.xxhash64(person), F.lit(self.buckets)).cast("int")

    def add(self, clicks: DataFrame, source: str, batch_id: int) -> None:
        """Store the clicks of identified people (17 fields and position).
        ``source`` names where they come from. Spaces around an id are not
        part of the person."""
        named = with_day(clicks).withColumns({"person": F.trim("user_id"), "source": F.lit(source)}).where("person <> ''")
        self.table.write_batch(named.withColumn("bucket", self._bucket(F.col("person"))), batch_id)

    def of(self, people: DataFrame) -> DataFrame:
        """All clicks of ``people`` (column user_id, without spaces around
        it), each position once: person, source, click, position and dt. Of
        copies in several sources, the one whose source sorts first stays."""
        asked = people.select(F.col("user_id").alias("person")).distinct().withColumn("bucket", self._bucket(F.col("person")))
        # At most one row per bucket.
        near = [row["bucket"] for row in asked.select("bucket").distinct().collect()]
        clicks = self.table.read().where(F.col("bucket").isin(near))
        few = [row["person"] for row in asked.select("person").limit(FEW + 1).collect()]
        if len(few) <= FEW:
            # Literal ids reach the files' statistics; the keys of a join do not.
            clicks = clicks.where(F.col("person").isin(few))
        found = clicks.join(asked, ["bucket", "person"], "left_semi")
        row = F.struct("person", "source", *ARCHIVE_COLUMNS)
        return found.groupBy(*POSITION_COLUMNS).agg(F.min_by(row, "source").alias("row")).select("row.*")
