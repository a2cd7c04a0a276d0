"""Narrowing a stored table to the stretch of time that a new batch can touch."""

from datetime import timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from profilemill.functions.dates import to_microseconds, utc_date


class Span(NamedTuple):
    """A closed range of time in microseconds since 1970. Without bounds it is empty."""

    first: int | None
    last: int | None

    @classmethod
    def of(cls, rows: DataFrame, time: str) -> "Span":
        """From the least to the greatest ``time`` in ``rows``. This runs a job."""
        return cls(
            *rows.agg(unix_micros(F.min(time)), unix_micros(F.max(time))).first()
        )

    @classmethod
    def covering(cls, rows: DataFrame, time: str, most: int = 4) -> "list[Span]":
        """Up to ``most`` spans that hold every ``time``, parted at the widest gaps of over a day. This runs a job.

        So a late row adds a short span of its own, and not all the time since.
        """
        bounds = (unix_micros(bound(time)) for bound in (F.min, F.max))
        per_day = rows.dropna(subset=time).groupBy(utc_date(col(time))).agg(*bounds)
        days = sorted(cls(first, last) for _, first, last in per_day.collect())
        if not days:
            return [cls(None, None)]
        gaps = sorted(
            ((b.first - a.last, a.last, b.first) for a, b in pairwise(days)),
            reverse=True,
        )
        edges = [
            edge
            for width, *both in gaps[: most - 1]
            if width > to_microseconds(timedelta(days=1))
            for edge in both
        ]
        edges = sorted([days[0].first, *edges, days[-1].last])
        return list(map(cls, edges[0::2], edges[1::2]))

    def widened(self, before: timedelta, after: timedelta) -> "Span":
        return (
            self
            if self.first is None
            else Span(
                self.first - to_microseconds(before), self.last + to_microseconds(after)
            )
        )

    def meets(self, start: str, end: str) -> Column:
        """Whether a row's range from ``start`` to ``end`` touches the span.

        The bounds are constants, so Parquet skips the row groups that lie outside them.
        """
        if self.first is None:
            return lit(False)
        first, last = (timestamp_micros(lit(bound)) for bound in self)
        return (col(end) >= first) & (col(start) <= last)
