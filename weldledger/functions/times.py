"""Clock formatting.  Stored times are UTC; people read them at UTC+05:30."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed offset at which register users read times.
LOCAL_OFFSET = "INTERVAL '5:30' HOUR TO MINUTE"

# Layouts are a pattern for the day, and a format for hour, minute, second and AM or PM.
# Log stamps, e.g. 2024-01-02 12:30:00 AM.
LOG_STAMP_FORMAT = ("yyyy-MM-dd", " %02d:%02d:%02d %s")

# The "last updated" label, e.g. 02-Jan-2024 at 12:30 AM.
LABEL_FORMAT = ("dd-MMM-yyyy", " at %02d:%02d %4$s")


def to_local(ts_utc: Column) -> Column:
    """A zone-less UTC timestamp shifted to local wall-clock time."""
    return ts_utc.cast("timestamp_ntz") + F.expr(LOCAL_OFFSET)


def local_stamp(ts_utc: Column, layout: tuple[str, str] = LOG_STAMP_FORMAT) -> Column:
    """Local time as text.

    The clock is printed from its fields: formatting the timestamp itself would
    move times that the session time zone skips when its clocks change.
    """
    local = to_local(ts_utc)
    day, clock = layout
    half = F.when(F.hour(local) < 12, "AM").otherwise("PM")
    hour = (F.hour(local) + 11) % 12 + 1
    return F.concat(F.date_format(F.to_date(local), day), F.format_string(clock, hour, F.minute(local), F.second(local), half))


def local_day(ts_utc: Column) -> Column:
    return F.to_date(to_local(ts_utc))


_MICROS_PER_DAY = 86_400_000_000


def epoch_micros(ts_utc: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less UTC timestamp.

    Built from its date and clock fields, which never involve the session
    time zone (casting a zone-less timestamp to an instant would).
    """
    seconds = F.date_part(F.lit("SECOND"), ts_utc)
    return (
        F.unix_date(F.to_date(ts_utc)).cast("bigint") * F.lit(_MICROS_PER_DAY)
        + F.hour(ts_utc).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts_utc).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def ntz_to_instant(ts_utc: Column) -> Column:
    """A zone-less UTC timestamp as an instant (TIMESTAMP), whatever the session time zone."""
    return F.timestamp_micros(epoch_micros(ts_utc))


def instant_to_ntz(instant: Column) -> Column:
    """An instant as a zone-less UTC timestamp, whatever the session time zone."""
    micros = F.unix_micros(instant)
    days = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
    rest = (micros - days.cast("bigint") * F.lit(_MICROS_PER_DAY)).cast("decimal(18,0)") / F.lit(1_000_000)
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(days, F.lit(0), F.lit(0), rest.cast("decimal(18,6)"))
