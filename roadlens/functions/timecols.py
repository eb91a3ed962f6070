"""Time arithmetic on instants, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(_c(ts))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two instants in seconds, as a double."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(1_000_000.0)


def utc_hour_start(ts: Column | str) -> Column:
    """The instant at the start of the UTC hour holding ``ts``."""
    us = epoch_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(_MICROS_PER_HOUR)))


def utc_hour_of_day(ts: Column | str) -> Column:
    us = epoch_micros(ts)
    return F.floor(F.pmod(us, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    days = F.floor(epoch_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` holding ``ts``."""
    us = epoch_micros(ts)
    width = seconds * 1_000_000
    return F.timestamp_micros(us - F.pmod(us, F.lit(width)))
