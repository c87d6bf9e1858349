"""Column builders for time: parsing the two source formats and minute-of-day buckets.

Parsing never raises: text of any other shape gives null (``try_to_timestamp``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Post creation time as the stream API writes it, e.g. 'Tue Nov 08 00:35:10 +0000 2016'.
POST_TIME_SHAPE = r"^\S{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
# Everything after the weekday, read with the zone offset.
POST_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"

# Leading feed time, e.g. '2016-11-13 22:17:45' (anything after it, such as ' UTC', is ignored).
FEED_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
FEED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

BUCKET_WIDTHS = {"five_minute_interval": 5, "ten_minute_interval": 10, "fifteen_minute_interval": 15}


def parse_post_time(created_at: Column) -> Column:
    """UTC timestamp of an API creation time; the weekday text is not checked."""
    return F.when(
        created_at.rlike(POST_TIME_SHAPE),
        F.try_to_timestamp(F.substring(created_at, 5, 1 << 20), F.lit(POST_TIME_FORMAT)),
    )


def parse_feed_time(text: Column) -> Column:
    """Whole-second UTC timestamp from the first 19 characters of a feed time."""
    return F.when(
        text.rlike(FEED_TIME_SHAPE),
        F.try_to_timestamp(F.substring(text, 1, 19), F.lit(FEED_TIME_FORMAT)),
    )


def minute_of_day(ts: Column) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def floor_bucket(ts: Column, width: int) -> Column:
    """Minute of day floor-divided by ``width``; null with the time."""
    return F.floor(minute_of_day(ts) / width).cast("int")


def nearest_bucket(ts: Column, width: int) -> Column:
    """Minute of day divided by ``width`` and rounded half up: ``(m + w div 2) div w``."""
    return F.floor((minute_of_day(ts) + width // 2) / width).cast("int")


def bucket_columns(ts: Column, rounding: str = "floor") -> dict[str, Column]:
    """The five/ten/fifteen-minute bucket columns of a time, floor or nearest."""
    fn = floor_bucket if rounding == "floor" else nearest_bucket
    return {name: fn(ts, w) for name, w in BUCKET_WIDTHS.items()}
