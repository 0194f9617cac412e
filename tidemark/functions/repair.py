"""Repair of rejected payloads whose meaning is plain.

* ``unwrap``: the payload is an array of one object; the object is taken.
* ``date``: the click's date is an ISO 8601 UTC time; its epoch milliseconds
  are taken, rounded down.
* ``category``: the category is one string; the array of that string is taken.

The decoding rules then decide anew. Nothing else is repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.decode import JSON_OPTIONS, decode_fields, is_valid_utf8, parse_fields

ARRAY_OF_OBJECT = r"^[ \t\n\r]*\[[ \t\n\r]*\{"
UTC_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?Z\z"
ARRAY_OPTIONS = {k: v for k, v in JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}


def only_object(text: Column) -> Column:
    """The object that is the only element of the array ``text`` starts with;
    null if it starts with anything else."""
    items = F.from_json(text, "array<string>", ARRAY_OPTIONS)
    return F.when(is_valid_utf8(text) & text.rlike(ARRAY_OF_OBJECT) & (F.size(items) == 1), F.get(items, F.lit(0)))


def utc_time_millis(text: Column) -> Column:
    """Epoch milliseconds of an ISO 8601 UTC time; null for other text and
    for times that do not exist."""
    seconds = F.concat(F.substring(text, 1, 19), F.lit("Z")).try_cast("timestamp")
    fraction = F.rpad(F.substring(F.regexp_extract(text, UTC_TIME, 1), 2, 3), 3, "0").try_cast("bigint")
    return F.when(text.rlike(UTC_TIME), F.unix_millis(seconds) + fraction)


def with_repaired(rejected: DataFrame, text_col: str) -> DataFrame:
    """Add the 17 click fields, ``accepted`` and ``repairs``, the names of the
    repairs made in alphabetical order, to rejected payloads."""
    staged = rejected.withColumn("__inner", only_object(F.col(text_col)))
    staged = staged.withColumn("__object", F.coalesce("__inner", text_col))
    staged = staged.withColumn("__fields", parse_fields(F.col("__object")))
    fields = F.col("__fields")
    word = F.when(F.schema_of_variant(fields["category"]) == "STRING", F.try_variant_get(fields["category"], "$", "string"))
    staged = staged.withColumns({"__millis": utc_time_millis(fields["date"]), "__word": word})
    made = {"category": F.col("__word"), "date": F.col("__millis"), "unwrap": F.col("__inner")}
    staged = staged.withColumn("repairs", F.array_compact(F.array(*[F.when(c.isNotNull(), name) for name, c in made.items()])))
    category = F.when(F.col("__word").isNotNull(), F.parse_json(F.to_json(F.array("__word")))).otherwise(fields["category"])
    date = F.coalesce(F.col("__millis").cast("string"), fields["date"])
    staged = staged.withColumn("__mended", fields.withField("date", date).withField("category", category))
    columns, accepted = decode_fields(F.col("__object"), F.col("__mended"))
    return staged.select(*rejected.columns, *[c.alias(name) for name, c in columns.items()], accepted.alias("accepted"), "repairs")
