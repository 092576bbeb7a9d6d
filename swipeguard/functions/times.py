"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lengths of time in microseconds, the resolution of every timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def add_micros(time: Column | str, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + micros)


def period_start(time: Column | str, length: int) -> Column:
    """The start of the period of ``length`` microseconds, counted from the epoch, around ``time``."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, length))


def to_utc_ntz(time: Column | str) -> Column:
    """What a UTC clock shows at an instant, as a timestamp without time zone."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(time), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def utc_date(time: Column | str) -> Column:
    return to_utc_ntz(time).cast("date")


def utc_hour(time: Column | str) -> Column:
    return F.hour(to_utc_ntz(time))


def format_iso_timestamp(time: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``, without the fraction on a whole second."""
    text = F.replace(to_utc_ntz(time).cast("string"), F.lit(" "), F.lit("T"))
    width = F.when(F.pmod(F.unix_micros(time), SECOND) == 0, 19).otherwise(26)
    return F.concat(F.rpad(text, width, "0"), F.lit("+00:00"))
