"""The fixed analysis clock and the constants every layer shares."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class AsOf:
    """Analysis clock.

    ``as_of_ts`` is the last instant that counts; rows created later are treated
    as not yet happened.  ``last_complete_month`` is the first day of the last
    calendar month that is fully observed.
    """

    as_of_date: dt.date = dt.date(2026, 9, 17)
    calendar_start: dt.date = dt.date(2019, 1, 1)

    @property
    def as_of_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.as_of_date, dt.time(23, 59, 59))

    @property
    def as_of_month(self) -> dt.date:
        return self.as_of_date.replace(day=1)

    @property
    def last_complete_month(self) -> dt.date:
        return self.last_complete_month_end.replace(day=1)

    @property
    def last_complete_month_end(self) -> dt.date:
        """The as-of date itself if it ends a month, else the end of the month before."""
        tomorrow = self.as_of_date + dt.timedelta(days=1)
        return tomorrow.replace(day=1) - dt.timedelta(days=1)

    def days_before(self, days: int) -> dt.date:
        return self.as_of_date - dt.timedelta(days=days)


DEFAULT_AS_OF = AsOf()

def as_of_ts_literal(cfg: AsOf):
    """The as-of time as a TIMESTAMP_NTZ literal, parsed from text so that the
    session time zone never shifts it."""
    from pyspark.sql import functions as F

    return F.lit(cfg.as_of_ts.isoformat(sep=" ")).cast("timestamp_ntz")


# Far-future end date of an open Type 2 spell.
OPEN_END = dt.date(9999, 12, 31)
