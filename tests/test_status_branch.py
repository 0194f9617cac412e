"""What the status branch stores of records that are delivered again."""

from pyspark.sql import types as T

from tidemark.schemas import ENVELOPE
from tidemark.streaming import speed_layer
from tidemark.streaming.status_table import StatusTable


def test_status_branch_stores_copies_once(spark, tmp_path):
    # Records made up for the test: an undecodable one and a click, both delivered twice.
    record = T.StructType([*ENVELOPE.fields])
    sent = [{"value": b"{", "topic": "t", "partition": 0, "offset": 1}, {"value": b'{"user_id": "u", "date": 5}', "topic": "t", "partition": 0, "offset": 2}]
    paths = speed_layer.SpeedLayerPaths(str(tmp_path))
    speed_layer.prepare_status_table(spark, paths, None)
    batch = spark.createDataFrame(sent * 2, record)
    speed_layer.status_batch_writer(spark, paths, "event_time")(batch, 0)
    assert speed_layer.quarantine_table(spark, paths).read().count() == 1
    assert [row["userid"] for row in StatusTable(spark, paths.status).read().collect()] == ["u"]
    decoded = speed_layer.status_fields(speed_layer.msg.decode_messages(batch))
    assert "Exchange" not in decoded._jdf.queryExecution().executedPlan().toString()
