"""How often jobs look at their input, and what they compare to find copies."""
from pyspark.sql import types as T

from helpers import rows
from tidemark import session
from tidemark.sources.messages import each_once

POSITION_FIELDS = [T.StructField("src_topic", T.StringType()), T.StructField("src_partition", T.IntegerType()),
                   T.StructField("src_offset", T.LongType())]


def test_rows_come_once_and_are_not_sorted_for_it(spark):
    kind = "place long, payload string"
    given = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (2, "c"), (3, "d"), (None, "e"), (None, "e"), (4, "f")], kind)
    stored = spark.createDataFrame([(3,), (3,), (4,), (9,), (9,), (None,)], "place long")
    with each_once(given, ["place"], stored) as kept:
        assert rows(kept) == rows(spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "e")], kind))
        # The few places that come again are sent to the rows.
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    with each_once(given.distinct().where("place = 1"), ["place"]) as kept:
        assert rows(kept) == [(1, "a")]


def test_small_tables_start_no_tasks(spark):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])
    table = session.small_table(spark, [("a", 1), (None, 2)], schema)
    assert rows(table) == rows(spark.createDataFrame([("a", 1), (None, 2)], schema))
    assert "LocalTableScan" in table._jdf.queryExecution().executedPlan().toString()
    assert session.small_table(spark, [], schema).count() == 0
