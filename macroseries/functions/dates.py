"""Date handling of the loaders.

A run has one clock, ``as_of`` (a timestamp without time zone), and a
lookback of ``days``. The paged API is asked for whole dates: from the
calendar date of ``as_of`` minus ``days`` to the calendar date of ``as_of``.
The quote feed keeps the time of day instead: a record is kept when its date,
read as midnight, is at or after ``as_of`` minus ``days``; it has no upper
bound.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_FORMAT = "yyyy-MM-dd"


def iso_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` text into a date."""
    return F.to_date(text, ISO_FORMAT)


def iso_text(day: Column) -> Column:
    """Format a date or timestamp as ``YYYY-MM-DD`` text."""
    return F.date_format(day, ISO_FORMAT)


def lookback_start_date(as_of: Column, days: Column) -> Column:
    """Calendar date of ``as_of`` minus ``days`` days."""
    return F.date_sub(F.to_date(as_of), days)


def quote_cutoff(as_of: Column, days: Column) -> Column:
    """``as_of`` minus ``days`` days, time of day kept."""
    return as_of - F.make_dt_interval(days=days)


def midnight(day: Column) -> Column:
    """A date read as a timestamp without time zone at 00:00."""
    return day.cast("timestamp_ntz")


# Publication calendars: every calendar day, Monday to Friday, or the last
# day of each month.
DAILY = "daily"
BUSINESS_DAY = "business_day"
MONTH_END = "month_end"


def on_calendar(day: Column, calendar: Column) -> Column:
    """Whether ``day`` is a publication date of ``calendar``."""
    return (F.when(calendar == F.lit(DAILY), F.lit(True))
             .when(calendar == F.lit(MONTH_END), day == F.last_day(day))
             .otherwise(F.weekday(day) < 5))


def weekdays_between(first: Column, last: Column) -> Column:
    """Monday-to-Friday dates from ``first`` to ``last``, both included.

    Closed form, no date list: five per whole week, plus the weekdays among
    the remaining 0 to 6 days. Those are counted on a two-week axis where the
    first week's Monday is 0 and the next week's Monday is 7, so weekdays are
    positions 0-4 and 7-11.
    """
    days = F.datediff(last, first) + 1
    rest = F.pmod(days, F.lit(7))
    start = F.weekday(first)
    end = start + rest
    this_week = F.greatest(F.lit(0), F.least(end, F.lit(5)) - start)
    next_week = F.greatest(F.lit(0), F.least(end, F.lit(12)) - F.greatest(start, F.lit(7)))
    whole_weeks = ((days - rest) / F.lit(7)).cast("int")
    return F.when(days > 0, whole_weeks * 5 + this_week + next_week).otherwise(F.lit(0))


def month_ends_between(first: Column, last: Column) -> Column:
    """Last days of months from ``first`` to ``last``, both included."""
    months = (F.year(last) * 12 + F.month(last)) - (F.year(first) * 12 + F.month(first))
    last_counts = F.when(last == F.last_day(last), F.lit(1)).otherwise(F.lit(0))
    return F.when(last >= first, months + last_counts).otherwise(F.lit(0))


def calendar_dates_between(first: Column, last: Column, calendar: Column) -> Column:
    """Publication dates of ``calendar`` from ``first`` to ``last``, both included."""
    return (F.when(calendar == F.lit(DAILY), F.greatest(F.datediff(last, first) + 1, F.lit(0)))
             .when(calendar == F.lit(MONTH_END), month_ends_between(first, last))
             .otherwise(weekdays_between(first, last)))
