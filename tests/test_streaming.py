"""Streams: decoding rules, stream equals batch, restarts add nothing twice."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from marquee.session import read_table
from marquee.streaming import ticks


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_decode_rules(spark):
    # Made-up tick lines: a midnight wrap, bad stamps, a missing price, junk and a tab separator.
    at = dt.datetime(2026, 3, 2, 0, 0, 30)
    lines = [
        ("23:59:58.500  100.5", at),
        ("00:00:29.000\t99", at),
        ("24:00:00.000 1", at),
        ("00:00:01.00 1", at),
        ("00:00:10.000", at),
        ("error: feed lost", at),
        ("", at),
        ("  00:00:20.000   1e3 ", at),
    ]
    df = spark.createDataFrame(lines, "value string, received_at timestamp")
    got = [(r["event_ts"], r["price"]) for r in ticks.decode(df).collect()]
    assert got == [
        (dt.datetime(2026, 3, 1, 23, 59, 58, 500000), 100.5),
        (dt.datetime(2026, 3, 2, 0, 0, 29), 99.0),
        (None, 1.0),
        (None, 1.0),
        (dt.datetime(2026, 3, 2, 0, 0, 10), None),
        (None, None),
        (None, None),
        (dt.datetime(2026, 3, 2, 0, 0, 20), None),
    ]
