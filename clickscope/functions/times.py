"""Time parsing and derived time keys.

Action times are text in ``yyyy-MM-dd HH:mm:ss`` with no zone; the session
zone is UTC, so the parsed timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
MICROS_PER_SECOND = 1_000_000
# Ad-click batches: arrival time cut into two-second intervals aligned to even seconds.
AD_BATCH_SECONDS = 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_action_time(c: Column | str = "action_time") -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` parse; null for null or malformed text."""
    return F.try_to_timestamp(_col(c), F.lit(ACTION_TIME_FORMAT))


def parse_bound(c: Column | str) -> Column:
    """Lenient timestamp parse for task bounds: unpadded fields are accepted,
    a time without a date is not."""
    return F.when(_col(c).rlike(r"^\s*\d{4}-"), _col(c).try_cast("timestamp"))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds, truncating each side to the second."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def format_action_time(c: Column | str) -> Column:
    return F.date_format(_col(c), ACTION_TIME_FORMAT)


def utc_hour(c: Column | str) -> Column:
    return F.date_trunc("hour", _col(c))


def epoch_ms_to_ts(c: Column | str) -> Column:
    """Epoch milliseconds to a timestamp; null outside the representable range."""
    ms = _col(c)
    in_range = ms.between(F.lit(-(2**53)), F.lit(2**53))
    return F.when(in_range, F.timestamp_millis(ms))


def ad_batch_id(arrival: Column | str = "arrival_time") -> Column:
    """Index of the two-second arrival interval a message falls in."""
    micros = F.unix_micros(_col(arrival).cast("timestamp"))
    return F.floor(micros / F.lit(AD_BATCH_SECONDS * MICROS_PER_SECOND)).cast("long")


def ad_batch_end(batch: Column | str = "batch_id") -> Column:
    """End instant of a two-second arrival interval."""
    return F.timestamp_micros(
        (_col(batch) + 1) * F.lit(AD_BATCH_SECONDS * MICROS_PER_SECOND)
    )
