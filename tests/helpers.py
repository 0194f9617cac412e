"""Shared test helpers: row normalisation and the brute-force click table."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pyarrow.parquet as pq

import plain_decoder


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(norm(x) for x in v.tolist())
    return v


def rows(df) -> list:
    """Spark DataFrame rows as sorted, normalised tuples."""
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def prow(records) -> list:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def plain_clicks(data_dir: str) -> pd.DataFrame:
    """Accepted clicks, each position once, decoded row by row in Python."""
    t = pq.read_table(f"{data_dir}/click_messages.parquet").to_pandas()
    seen = set()
    out = []
    for r in t.itertuples(index=False):
        pos = (r.topic, r.partition, r.offset)
        if pos in seen:
            continue
        seen.add(pos)
        fields = plain_decoder.decode(r.value)
        if fields is None:
            continue
        rec = dict(zip(plain_decoder.NAMES, fields))
        rec.update(src_topic=r.topic, src_partition=r.partition, src_offset=r.offset, timestamp=r.timestamp)
        out.append(rec)
    return pd.DataFrame(out)


def utc_day(ms: int) -> dt.date:
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).date()


def instant(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
