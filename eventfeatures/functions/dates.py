"""Lenient reading of event date text and landing-time helpers.

Event logs carry their dates as free text.  A value is a date when, after
trimming surrounding white space, it reads ``YYYY-M[M]-D[D]`` of a real
calendar day, optionally followed by ``T`` or a space and anything (a time of
day, usually).  ``YYYY`` and ``YYYY-M[M]`` alone name the first day of that
year or month.  Everything else (other orders or separators, impossible days
such as ``2024-02-30``, empty text, null) becomes null instead of failing.

These are Spark's own string-to-date rules, so the heavy lifting is a
``try_cast`` that stays inside whole-stage codegen.  The only extra is a
shape check that rejects what Spark accepts beyond those rules (a leading
sign or a year longer than four digits).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A four-digit year, then either the end of the text or a dash.
_YEAR_FIRST = r"^\s*[0-9]{4}(-|\s*$)"

SECONDS_PER_DAY = 86400


def lenient_date_expr(text: str) -> str:
    """Spark SQL for the date named by the SQL expression ``text``, else null."""
    pattern = _YEAR_FIRST.replace("\\", "\\\\")
    return f"CASE WHEN ({text}) RLIKE '{pattern}' THEN try_cast(({text}) AS DATE) END"


def lenient_date(text: Column | str) -> Column:
    """Date named by ``text`` (a column or column name) under the lenient rules above, else null."""
    if isinstance(text, str):
        return F.expr(lenient_date_expr(f"`{text}`"))
    return F.when(text.rlike(_YEAR_FIRST), text.try_cast("date"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / SECONDS_PER_DAY).cast("int"))


def run_date(ts: Column | str, run_hour_utc: int = 6) -> Column:
    """First daily run that sees a row landed at ``ts``.

    A run for date ``D`` starts at ``D + 1 day`` at ``run_hour_utc`` UTC and sees
    rows with ``landed_at`` strictly before that instant, so a row is first
    visible to the run dated ``utc_date(ts - run_hour_utc h)``.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    shifted = F.unix_seconds(c) - run_hour_utc * 3600
    return F.date_from_unix_date(F.floor(shifted / SECONDS_PER_DAY).cast("int"))


def run_cutoff(as_of: _dt.date, run_hour_utc: int = 6) -> Column:
    """The instant at which the daily run for ``as_of`` starts, as a timestamp literal."""
    start = _dt.datetime.combine(as_of + _dt.timedelta(days=1), _dt.time(run_hour_utc),
                                 tzinfo=_dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(start.timestamp())))


def as_date(value: _dt.date | str) -> _dt.date:
    """Accept a ``date`` or ISO text for a caller-given day."""
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)
