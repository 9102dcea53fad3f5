"""Tumbling event-time windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_WINDOW_SECONDS = 60


def tumbling(event_time: Column, seconds: int = DEFAULT_WINDOW_SECONDS) -> Column:
    """Fixed, half-open, epoch-aligned window ``struct<start, end>`` of ``seconds``."""
    if int(seconds) != seconds or seconds <= 0:
        raise ValueError("window length must be a positive whole number of seconds")
    return F.window(event_time, f"{int(seconds)} seconds")


def window_bounds(window: str = "window") -> list[Column]:
    """``window_start`` and ``window_end`` columns of a window struct column."""
    return [F.col(f"{window}.start").alias("window_start"),
            F.col(f"{window}.end").alias("window_end")]
