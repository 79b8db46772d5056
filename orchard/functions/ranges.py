"""Half-open day ranges over time columns, and day labels for output units.

A range is ``start 00:00 <= column < end 00:00`` on calendar days. How the
bounds and the day label are built depends on the column's type:

* ``timestamp_ntz`` and ``date``: wall-clock values, compared with typed
  literals, so the result never depends on the session time zone.
* ``timestamp`` (an instant): days are local days in a given zone; the bounds
  are the instants of local midnight, built with ``make_timestamp``.
* integer columns: day codes ``yyyyMMdd``, compared as integers; a code that
  is not a real calendar date drops out.
* string columns: parsed strictly as wall-clock text first (see
  :func:`orchard.functions.columns.parse_wallclock`); unparseable text drops
  out like a null.

Bounds are literals, so for the first three kinds Catalyst pushes the range
into the Parquet/ORC scan (``PushedFilters``) and skips row groups. Nulls
never satisfy a comparison, so they drop out everywhere.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.functions.columns import col, parse_wallclock

_ISO_DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
MICROS_PER_DAY = 86_400_000_000


def parse_day(value: str | dt.date) -> dt.date:
    """A calendar day from a ``date`` or zero-padded ISO text ``yyyy-MM-dd``."""
    if isinstance(value, dt.datetime):
        if value.time() != dt.time(0):
            raise ValueError(f"day bound must be a midnight: {value!r}")
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str) and _ISO_DAY.match(value):
        try:
            return dt.date.fromisoformat(value)
        except ValueError:
            pass
    raise ValueError(f"day must be yyyy-MM-dd: {value!r}")


@dataclass(frozen=True)
class DayRange:
    """``column`` within ``[start, end)`` on calendar days."""

    column: str
    start: dt.date
    end: dt.date

    @classmethod
    def of(cls, column: str, start, end) -> DayRange:
        lo, hi = parse_day(start), parse_day(end)
        if hi < lo:
            raise ValueError(f"range for {column!r} ends before it starts: {lo} > {hi}")
        if not column:
            raise ValueError("range column is empty")
        return cls(column, lo, hi)

    def days(self) -> list[dt.date]:
        return [self.start + dt.timedelta(days=i) for i in range((self.end - self.start).days)]


def as_ranges(ranges) -> list[DayRange]:
    """Normalise ``DayRange`` objects or ``(column, start, end)`` triples."""
    out = []
    for r in ranges:
        out.append(r if isinstance(r, DayRange) else DayRange.of(*r))
    return out


def day_text(day: dt.date) -> str:
    return day.isoformat()


def runs(days: Iterable[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """Consecutive days merged into half-open ``[first, last + 1)`` runs."""
    out: list[list[dt.date]] = []
    for d in sorted(set(days)):
        if out and out[-1][1] == d:
            out[-1][1] = d + dt.timedelta(days=1)
        else:
            out.append([d, d + dt.timedelta(days=1)])
    return [(a, b) for a, b in out]


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.TimestampNTZType):
        return "wallclock"
    if isinstance(dtype, T.DateType):
        return "date"
    if isinstance(dtype, T.TimestampType):
        return "instant"
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return "daycode"
    if isinstance(dtype, T.StringType):
        return "text"
    raise TypeError(f"cannot take days from a column of type {dtype.simpleString()}")


def _session_zone(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.session.timeZone")


class DayColumn:
    """Bounds and day labels for one column of one frame."""

    def __init__(self, df: DataFrame, column: str, time_zone: str | None = None):
        if column not in df.columns:
            raise ValueError(f"no column {column!r}")
        self.name = column
        self.kind = _kind(df.schema[column].dataType)
        self.zone = time_zone or _session_zone(df)
        raw = col(column)
        if self.kind == "text":
            self.value = parse_wallclock(raw)
        elif self.kind == "daycode":
            self.value = raw
        else:
            self.value = raw

    def bound(self, day: dt.date) -> Column:
        if self.kind in ("wallclock", "text"):
            return F.lit(day_text(day)).cast(T.TimestampNTZType())
        if self.kind == "date":
            return F.lit(day_text(day)).cast(T.DateType())
        if self.kind == "instant":
            return F.make_timestamp(F.lit(day.year), F.lit(day.month), F.lit(day.day),
                                    F.lit(0), F.lit(0), F.lit(0), F.lit(self.zone))
        return F.lit(day.year * 10000 + day.month * 100 + day.day)

    def code_date(self) -> Column:
        """The calendar date a ``yyyyMMdd`` code names, or null if it names none."""
        s = self.value.cast("string")
        iso = F.concat_ws("-", F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2))
        return F.when((self.value >= 10000101) & (self.value <= 99991231), iso.try_cast(T.DateType()))

    def between(self, start: dt.date, end: dt.date) -> Column:
        pred = (self.value >= self.bound(start)) & (self.value < self.bound(end))
        if self.kind == "daycode":
            pred = pred & self.code_date().isNotNull()
        return pred

    def label(self) -> Column:
        """The day as ``yyyy-MM-dd`` text."""
        if self.kind in ("wallclock", "text", "date"):
            return F.date_format(self.value, "yyyy-MM-dd")
        if self.kind == "instant":
            local_micros = F.unix_micros(F.from_utc_timestamp(self.value, self.zone))
            return F.date_format(
                F.date_from_unix_date(F.floor(local_micros / F.lit(MICROS_PER_DAY)).cast("int")),
                "yyyy-MM-dd")
        return F.date_format(self.code_date(), "yyyy-MM-dd")

    def within(self, days: Iterable[dt.date]) -> Column:
        """True where the column falls on one of ``days``; days become runs."""
        preds = [self.between(a, b) for a, b in runs(days)]
        return reduce(lambda x, y: x | y, preds) if preds else F.lit(False)


def range_predicate(df: DataFrame, r: DayRange, time_zone: str | None = None) -> Column:
    return DayColumn(df, r.column, time_zone).between(r.start, r.end)


def filter_time_range(df: DataFrame, column: str, start, end, time_zone: str | None = None) -> DataFrame:
    """Rows with ``start 00:00 <= column < end 00:00``; nulls drop out."""
    return df.where(range_predicate(df, DayRange.of(column, start, end), time_zone))


def filter_any_range(df: DataFrame, ranges, time_zone: str | None = None) -> DataFrame:
    """Rows where at least one column lies in its own range, each kept once."""
    rs = as_ranges(ranges)
    if not rs:
        raise ValueError("no ranges given")
    preds = [range_predicate(df, r, time_zone) for r in rs]
    return df.where(reduce(lambda a, b: a | b, preds))


def filter_numeric_range(df: DataFrame, column: str, lo: int, hi: int) -> DataFrame:
    """Rows with ``lo <= column < hi``, compared as integers; nulls drop out."""
    if isinstance(lo, bool) or isinstance(hi, bool) or not isinstance(lo, int) or not isinstance(hi, int):
        raise TypeError("numeric range bounds must be integers")
    if hi < lo:
        raise ValueError(f"numeric range ends before it starts: {lo} > {hi}")
    c = col(column)
    return df.where((c >= F.lit(lo)) & (c < F.lit(hi)))


def filter_condition(df: DataFrame, condition: str | Column | None) -> DataFrame:
    """Apply an optional SQL predicate; unknown (null) counts as false.

    ``None`` or blank text keeps every row.
    """
    if condition is None:
        return df
    if isinstance(condition, str):
        if not condition.strip():
            return df
        return df.where(F.expr(condition))
    return df.where(condition)


def day_owners(ranges: Sequence[DayRange]) -> dict[dt.date, int]:
    """For each requested day, the index of the first range that covers it."""
    owner: dict[dt.date, int] = {}
    for i, r in enumerate(ranges):
        for d in r.days():
            owner.setdefault(d, i)
    return owner


def requested_days(ranges: Sequence[DayRange]) -> list[dt.date]:
    return sorted({d for r in ranges for d in r.days()})


def assign_day(df: DataFrame, ranges, key: str = "dt", overlap: str = "any",
               days: Iterable[dt.date] | None = None, time_zone: str | None = None) -> DataFrame:
    """Label in-range rows with their ``yyyy-MM-dd`` day in column ``key``.

    With one range, a row gets at most one day. With several, ``overlap="any"``
    gives a row once to each distinct day on which any column falls within its
    own range; ``overlap="first"`` gives each day to the first listed range
    that covers it, and a column only places rows on days it owns. Rows with
    no day are dropped; repeated rows stay repeated.

    ``days`` narrows the work to a subset of requested days (for example the
    ones not yet complete); ownership is still decided on the full ranges.
    """
    rs = as_ranges(ranges)
    if not rs:
        raise ValueError("no ranges given")
    if overlap not in ("any", "first"):
        raise ValueError(f"overlap must be 'any' or 'first': {overlap!r}")
    if key in df.columns:
        raise ValueError(f"partition key {key!r} clashes with a column")
    keep = None if days is None else set(days)
    owner = day_owners(rs)
    cols = []
    for i, r in enumerate(rs):
        mine = [d for d in r.days() if (overlap == "any" or owner[d] == i)]
        if keep is not None:
            mine = [d for d in mine if d in keep]
        dc = DayColumn(df, r.column, time_zone)
        cols.append((dc.within(mine), dc.label()))
    if len(cols) == 1:
        pred, label = cols[0]
        return df.where(pred).withColumn(key, label)
    any_pred = reduce(lambda a, b: a | b, [p for p, _ in cols])
    labels = F.array(*[F.when(p, lab) for p, lab in cols])
    day_set = F.array_distinct(F.array_compact(labels))
    return df.where(any_pred).withColumn(key, F.explode(day_set))
