"""Time columns computed from epoch microseconds.

The results do not depend on the session time zone: the exchange keeps
UTC+7 all year, so its local date is a fixed offset from UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# The exchange trades on UTC+7 and has no daylight saving time.
EXCHANGE_UTC_OFFSET_HOURS = 7
EXCHANGE_ZONE = "+07:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exchange_day(ts: Column | str) -> Column:
    """Calendar date of an instant in exchange local time (UTC+7)."""
    micros = F.unix_micros(_col(ts)) + F.lit(EXCHANGE_UTC_OFFSET_HOURS * MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def exchange_day_start(day: Column | str) -> Column:
    """The first instant of an exchange-local (UTC+7) calendar day."""
    micros = F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY) - F.lit(EXCHANGE_UTC_OFFSET_HOURS * MICROS_PER_HOUR)
    return F.timestamp_micros(micros)


def utc_day(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def truncate_utc(ts: Column | str, unit_micros: int) -> Column:
    """Start of the whole UTC unit (minute, hour) holding an instant."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def utc_hour(ts: Column | str) -> Column:
    return truncate_utc(ts, MICROS_PER_HOUR)


def utc_minute(ts: Column | str) -> Column:
    return truncate_utc(ts, MICROS_PER_MINUTE)


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_day(ts), "month")


def parse_exchange_time(text: Column | str) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` text as exchange local time; null if it does not parse.

    One pattern check, then fixed-width fields; try_make_timestamp turns an
    impossible date (month 13) into null rather than an error.
    """
    t = F.trim(_col(text))
    fields = [F.substring(t, start, length).cast("int") for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))]
    seconds = F.substring(t, 18, 2).cast("decimal(16,6)")
    stamp = F.try_make_timestamp(*fields, seconds, F.lit(EXCHANGE_ZONE))
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), stamp)


def format_exchange_time(ts: Column | str) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` in exchange local time."""
    local = F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(EXCHANGE_UTC_OFFSET_HOURS * MICROS_PER_HOUR))
    # Render the shifted instant field by field so the session zone plays no part.
    secs = F.unix_micros(local) / F.lit(MICROS_PER_SECOND)
    day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    sod = F.pmod(F.floor(secs), F.lit(86400))
    text = F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(day, "yyyy-MM-dd"),
        (sod / 3600).cast("int"),
        F.pmod(sod / 60, F.lit(60)).cast("int"),
        F.pmod(sod, F.lit(60)).cast("int"),
    )
    return F.when(_col(ts).isNotNull(), text)


def trade_order_key(ts: Column | str = "ts", trade_id: Column | str = "trade_id") -> Column:
    """An exact sort key for trades ordered by (ts, trade_id), as one DECIMAL(38, 0).

    key = micros(ts) * 10^20 + trade_id. Any two trade ids differ by less
    than 10^20, so the key orders exactly like the pair, whatever the signs.
    A single numeric key keeps min_by / max_by in a hash aggregate; a struct
    key would force a sort-based aggregate.
    """
    dec = "decimal(38,0)"
    micros = F.unix_micros(_col(ts)).cast(dec)
    return (micros * F.lit(str(10**20)).cast(dec) + _col(trade_id).cast(dec)).cast(dec)
