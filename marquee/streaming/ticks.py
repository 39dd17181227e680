"""Decoding tick lines and averaging prices over event-time windows.

A tick line is "HH:mm:ss.SSS<tabs or spaces>price": a UTC time of day at the
source.  Its event time is the latest instant at or before the line's arrival
(``received_at``) with that time of day, which places lines sent just before
midnight on the previous day.  The decoding is one column expression over a
DataFrame, used unchanged for batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.parsing import parse_decimal

# A valid time of day: hours 00-23, minutes and seconds 00-59, three millisecond digits.
STAMP_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\.([0-9]{3})$"
# Characters trimmed around a line: space, tab, line breaks, form feed, vertical tab.
LINE_BLANKS = " \t\r\n\f\u000b"
_DAY_US = 86_400_000_000


def _time_of_day_us(stamp: Column) -> Column:
    """Microseconds since midnight of a valid HH:mm:ss.SSS stamp, else NULL.

    One pattern match validates the stamp; the fields are then read at fixed
    positions, which keeps the expression cheap when it is evaluated more
    than once (window assignment references the event time several times).
    """

    def field(pos: int, size: int) -> Column:
        return F.substring(stamp, pos, size).cast("long")

    ms = field(1, 2) * 3_600_000 + field(4, 2) * 60_000 + field(7, 2) * 1_000 + field(10, 3)
    return F.when(stamp.rlike(STAMP_PATTERN), ms * 1_000)


def decode(lines: DataFrame, value: str = "value", received: str = "received_at") -> DataFrame:
    """Lines plus ``event_ts`` (NULL for a bad stamp) and ``price`` (NULL unless a finite decimal)."""
    text = F.btrim(F.col(value), F.lit(LINE_BLANKS))
    parts = F.split(text, r"[ \t]+", 2)
    stamp = F.get(parts, 0)
    price_text = F.get(parts, 1)
    arrived = F.unix_micros(F.col(received))
    same_day = F.floor(arrived / _DAY_US) * _DAY_US + _time_of_day_us(stamp)
    event_us = F.when(same_day > arrived, same_day - _DAY_US).otherwise(same_day)
    price = parse_decimal(price_text)
    return lines.select(
        F.col(received).alias("received_at"),
        F.col(value).alias("value"),
        F.timestamp_micros(event_us).alias("event_ts"),
        F.when(F.abs(price) != F.lit(float("inf")), price).alias("price"),
    )


def window_average(decoded: DataFrame, width_s: int, watermark: str | None = None) -> DataFrame:
    """Ticks and mean price per epoch-aligned tumbling window of ``width_s`` seconds."""
    valid = decoded.where(F.col("event_ts").isNotNull() & F.col("price").isNotNull())
    if watermark:
        valid = valid.withWatermark("event_ts", watermark)
    grouped = valid.groupBy(F.window("event_ts", f"{int(width_s)} seconds").alias("w"))
    agg = grouped.agg(F.count(F.lit(1)).alias("n_ticks"), F.avg("price").alias("avg_price"))
    return agg.select(
        F.lit(int(width_s)).alias("width_s"),
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "n_ticks",
        "avg_price",
    )


def stream_lines(spark, source: str = "socket", **options) -> DataFrame:
    """An unbounded stream of text lines as one ``value`` column.

    ``source`` is any line-producing streaming source: ``socket`` (options
    host and port) in production, or ``text`` (option path) over a folder of
    files, which has the same schema and needs no network.
    """
    reader = spark.readStream.format(source)
    for key, val in options.items():
        reader = reader.option(key, str(val))
    return reader.load().select(F.col("value").cast("string").alias("value"))
