"""Time conversions that never depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
US_PER_HOUR = 3_600_000_000
US_PER_DAY = 86_400_000_000


def millis_to_instant(millis: Column) -> Column:
    """The instant ``millis`` milliseconds after 1970-01-01T00:00:00Z."""
    return F.timestamp_millis(millis)


def millis_to_utc_day(millis: Column) -> Column:
    """The UTC calendar day containing the instant ``millis`` (rounding down)."""
    return F.date_from_unix_date(F.floor(millis / F.lit(MS_PER_DAY)).try_cast("int"))


def instant_to_millis(ts: Column) -> Column:
    """Milliseconds since the epoch, rounded down."""
    return F.unix_millis(ts)


def utc_hour(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(US_PER_HOUR)))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(US_PER_DAY)).cast("int"))
