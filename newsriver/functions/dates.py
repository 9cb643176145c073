"""Date and time expressions.

Instants are Spark TIMESTAMP values (UTC-based); wall times of the news are in
Asia/Seoul unless a text states its own offset. Every expression here gives the
same result whatever the session time zone is.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsriver import vocab

_CANON_FMT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Extended ISO 8601 as the stores write it: date, 'T' or space, time with seconds,
# optional fraction, optional Z or +-HH:MM.
STORED_ISO = (r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?"
              r"(Z|[+-]\d{2}:\d{2})?\z")
# What the loader accepts from a message: seconds and fraction optional, or a date alone.
MESSAGE_ISO = (r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?"
               r"(Z|[+-]\d{2}:\d{2})?)?\z")
BASIC_DATE = r"^(\d{4})(\d{2})(\d{2})\z"


def _g(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def _assemble(y, mo, d, h, mi, s, frac, off) -> Column:
    frac6 = F.rpad(F.substring(F.when(frac == "", F.lit("0")).otherwise(frac), 1, 6), 6, "0")
    off_txt = F.when(off == "", F.lit(vocab.NEWS_OFFSET)).otherwise(off)
    return F.concat(y, F.lit("-"), mo, F.lit("-"), d, F.lit("T"), h, F.lit(":"), mi, F.lit(":"),
                    s, F.lit("."), frac6, off_txt)


def parse_stored_iso(text: Column) -> Column:
    """Instant of an ISO text as stored in the landing zone; no offset means Seoul
    wall time; any other or impossible text gives null."""
    ok = text.rlike(STORED_ISO)
    canon = _assemble(*[_g(text, STORED_ISO, i) for i in range(1, 9)])
    return F.when(ok, F.try_to_timestamp(canon, F.lit(_CANON_FMT)))


def parse_message_date(text: Column) -> Column:
    """Struct(instant, offset_minutes, local_text) for a message's ``published`` text.

    Accepts extended ISO 8601 (seconds and fraction optional, Z or +-HH:MM optional),
    a date alone, or a basic yyyyMMdd date (midnight). Without an offset the wall
    time is Seoul's. ``local_text`` is the stated wall time as ISO text
    (``.ffffff`` only when non-zero) followed by the stated offset, if any.
    Anything else gives a null instant.
    """
    iso = text.rlike(MESSAGE_ISO)
    basic = text.rlike(BASIC_DATE)
    g = [_g(text, MESSAGE_ISO, i) for i in range(1, 9)]
    b = [_g(text, BASIC_DATE, i) for i in range(1, 4)]
    y = F.when(iso, g[0]).otherwise(b[0])
    mo = F.when(iso, g[1]).otherwise(b[1])
    d = F.when(iso, g[2]).otherwise(b[2])

    def dflt(c: Column, v: str) -> Column:
        return F.when(iso & (c != ""), c).otherwise(F.lit(v))

    h, mi, s = dflt(g[3], "00"), dflt(g[4], "00"), dflt(g[5], "00")
    frac = F.when(iso, g[6]).otherwise(F.lit(""))
    off = F.when(iso, g[7]).otherwise(F.lit(""))
    instant = F.when(iso | basic, F.try_to_timestamp(_assemble(y, mo, d, h, mi, s, frac, off),
                                                     F.lit(_CANON_FMT)))
    sign = F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = (F.when(off == "Z", F.lit(0))
                      .when(off != "", sign * (F.substring(off, 2, 2).cast("int") * 60
                                               + F.substring(off, 5, 2).cast("int"))))
    frac6 = F.rpad(frac, 6, "0")
    frac_txt = F.when((frac != "") & (frac6.cast("int") != 0), F.concat(F.lit("."), frac6)).otherwise(F.lit(""))
    off_txt = F.when(off == "Z", F.lit("+00:00")).otherwise(off)
    local_text = F.concat(y, F.lit("-"), mo, F.lit("-"), d, F.lit("T"), h, F.lit(":"), mi, F.lit(":"), s,
                          frac_txt, off_txt)
    return F.struct(instant.alias("instant"), offset_minutes.cast("int").alias("offset_minutes"),
                    local_text.alias("local_text"))


def local_wall(ts: Column, tz: str = vocab.NEWS_TZ) -> Column:
    """Wall-clock time of an instant in ``tz`` as TIMESTAMP_NTZ."""
    return F.convert_timezone(None, F.lit(tz), ts)


def local_date(ts: Column, tz: str = vocab.NEWS_TZ) -> Column:
    """Calendar date of an instant in ``tz``."""
    return F.to_date(local_wall(ts, tz))


def wall_iso(ts: Column, tz: str = vocab.NEWS_TZ, offset_text: str | None = None) -> Column:
    """ISO text of an instant's wall time in ``tz``: seconds, then ``.ffffff`` only
    when the microseconds are non-zero, then ``offset_text`` when given."""
    wall = local_wall(ts, tz)
    base = F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(wall, "SSSSSS")
    txt = F.concat(base, F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(F.lit("")))
    return F.concat(txt, F.lit(offset_text)) if offset_text else txt


def instant_lit(text: str) -> Column:
    """A constant instant from ISO text with an offset (folded by Catalyst)."""
    return F.to_timestamp(F.lit(text), "yyyy-MM-dd'T'HH:mm:ssXXX")


def day_start(d: date | str, tz_offset: str = vocab.NEWS_OFFSET) -> Column:
    """Midnight of a calendar day in the news time zone, as a constant instant."""
    if isinstance(d, str):
        d = date.fromisoformat(d)
    return instant_lit(f"{d.isoformat()}T00:00:00{tz_offset}")


def report_time(day: Column) -> Column:
    """When the report on a Seoul day runs: 01:00 of the next day there, 16:00 UTC of the day itself."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400 + 16 * 3600)


def as_date(d: date | str) -> date:
    return date.fromisoformat(d) if isinstance(d, str) else d


def previous_day(d: date | str) -> date:
    return as_date(d) - timedelta(days=1)
