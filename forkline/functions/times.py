"""Time-of-day parsing and timestamp arithmetic that ignores the session time zone.

Times of day are carried as seconds past midnight for arithmetic and formatted as
``HH:mm:ss`` text for storage. Timestamps are ``timestamp_ntz`` holding UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.text import collapse_ws, strip_ws

EPOCH = _dt.datetime(1970, 1, 1)

# One pattern covers the four accepted hour forms, tried by strptime as
# '%I:%M %p', '%I %p', '%H:%M' and '%H': hour, optional ':minute', optional am/pm.
_HOUR_TOKEN = r"^([0-9]{1,2})(:([0-9]{1,2}))?( (am|pm))?$"


def hour_token_seconds(tok: Column) -> Column:
    """Seconds past midnight of a stripped, lowercased hour token, or null.

    With am/pm the hour must be 1-12, without it 0-23; minutes 0-59. The token
    column should be a plain column so the pattern is evaluated on a small tree.
    """
    ok = F.coalesce(tok.rlike(_HOUR_TOKEN), F.lit(False))
    # The pattern has fixed the form, so plain cuts find the parts.
    clock = F.substring_index(tok, " ", 1)
    h = F.substring_index(clock, ":", 1).try_cast("int")
    m = F.when(F.contains(clock, F.lit(":")), F.substring_index(clock, ":", -1).try_cast("int")).otherwise(0)
    ap = F.when(F.contains(tok, F.lit(" ")), F.substring_index(tok, " ", -1)).otherwise("")
    hour = F.when(ap == "", h).otherwise(h % 12 + F.when(ap == "pm", 12).otherwise(0))
    valid = (m <= 59) & F.when(ap == "", h <= 23).otherwise((h >= 1) & (h <= 12))
    return F.when(ok, F.when(valid, hour * 3600 + m * 60))


def with_hours_range(df: DataFrame, value_col: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_open`` and ``<prefix>_close`` (seconds) parsed from an 'a--b' range.

    Whitespace runs are collapsed first; the range splits at the first '--'. Both
    sides are null when the value lacks '--'. Intermediate columns keep each
    expression tree small.
    """
    v, l, r = f"{prefix}__v", f"{prefix}__l", f"{prefix}__r"
    out = df.withColumn(v, collapse_ws(F.col(value_col)))
    has_sep = F.coalesce(F.instr(F.col(v), "--"), F.lit(0)) > 0
    out = out.withColumns({
        l: F.when(has_sep, F.lower(strip_ws(F.substring_index(F.col(v), "--", 1)))),
        r: F.when(has_sep, F.lower(strip_ws(F.substr(F.col(v), F.instr(F.col(v), "--") + 2)))),
    })
    out = out.withColumns({
        f"{prefix}_open": hour_token_seconds(F.col(l)),
        f"{prefix}_close": hour_token_seconds(F.col(r)),
    })
    return out.drop(v, l, r)


def seconds_to_hms(sec: Column) -> Column:
    """Seconds past midnight (0..86399) as HH:mm:ss; null stays null."""
    return F.when(sec.isNotNull(), F.format_string(
        "%02d:%02d:%02d", (sec / 3600).cast("int"), ((sec % 3600) / 60).cast("int"), (sec % 60).cast("int")))


def seconds_to_hm(sec: Column) -> Column:
    """Seconds past midnight as HH:mm; null stays null."""
    return F.when(sec.isNotNull(), F.format_string("%02d:%02d", (sec / 3600).cast("int"), ((sec % 3600) / 60).cast("int")))


_HMS = r"^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$"


def parse_hms(c: Column, strict_two_digits: bool = False) -> Column:
    """Seconds past midnight of an H:mm:ss text (one or two hour digits, hours 0-23; two-digit minutes and
    seconds 0-59), else null."""
    pat = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})$" if strict_two_digits else _HMS
    t = strip_ws(c)
    h = F.regexp_extract(t, pat, 1).cast("int")
    m = F.regexp_extract(t, pat, 2).cast("int")
    s = F.regexp_extract(t, pat, 3).cast("int")
    ok = F.coalesce(t.rlike(pat), F.lit(False))
    return F.when(ok & (h <= 23) & (m <= 59) & (s <= 59), h * 3600 + m * 60 + s)


def midnight(ts: Column) -> Column:
    """The timestamp_ntz at 00:00 of the timestamp's date."""
    return F.to_date(ts).cast("timestamp_ntz")


def add_seconds(ts: Column, seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, ts)


def at_time_of_day(ts: Column, seconds: Column) -> Column:
    """The date of ``ts`` at the given seconds past midnight."""
    return add_seconds(midnight(ts), seconds)


def floor_half_hour(ts: Column) -> Column:
    """Timestamp floored to the half hour, independent of the session time zone."""
    mins = F.hour(ts) * 60 + F.minute(ts)
    return F.timestamp_add("MINUTE", mins - mins % 30, midnight(ts))


def ntz_literal(value: _dt.datetime | _dt.date | str) -> Column:
    """A timestamp_ntz literal that does not pass through any time zone."""
    if isinstance(value, (_dt.datetime, _dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def epoch_seconds_to_ntz(sec: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 as a timestamp_ntz."""
    return F.timestamp_add("SECOND", sec, ntz_literal(EPOCH))


def time_of_day_seconds(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def go_add_month(d: Column) -> Column:
    """Same day of the next month with overflow carried forward (2026-01-31 -> 2026-03-03)."""
    first = F.trunc(d, "month")
    return F.date_add(F.add_months(first, 1), F.dayofmonth(d) - 1)


def minute_text(time: Column, between: str = " ") -> Column:
    """``yyyy-MM-dd HH:mm`` of a time without a zone, whatever the session's zone; ``between`` parts date and hour."""
    text = time.cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit(between), F.substring(text, 12, 5))
