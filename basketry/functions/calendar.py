"""Calendar expressions: day counts, weekday numbers and name decoding."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names, Monday first; the position is the day number 0-6.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
             "Saturday", "Sunday"]

# English month names, January first; the position plus one is the month.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_days(start, end) -> Column:
    """Completed 24-hour periods from ``start`` to ``end``.

    ``datediff`` counts midnights (23:00 to 01:00 would be one day); the
    elapsed-time rule needs whole periods, which ``timestamp_diff`` gives.
    """
    return F.timestamp_diff("DAY", _col(start), _col(end))


def day_of_week(ts) -> Column:
    """Day of the week with Monday 0 to Sunday 6."""
    return F.weekday(_col(ts)).cast("int")


def weekend_flag(dow) -> Column:
    """1 for Saturday and Sunday (5 and 6), 0 on other days, null if unknown."""
    d = _col(dow)
    return F.when(d.isNull(), F.lit(None)).otherwise(d.isin(5, 6).cast("int")).cast("int")


def calendar_parts(ts="InvoiceDate") -> dict[str, Column]:
    """Year, Month, Day, DayOfWeek and Hour of a timestamp, in that order."""
    t = _col(ts)
    return {
        "Year": F.year(t).cast("int"),
        "Month": F.month(t).cast("int"),
        "Day": F.dayofmonth(t).cast("int"),
        "DayOfWeek": day_of_week(t),
        "Hour": F.hour(t).cast("int"),
    }


def _name_lookup(names: list[str], first: int):
    pairs = chain.from_iterable((F.lit(n.lower()), F.lit(i + first)) for i, n in enumerate(names))
    return F.create_map(*pairs)


def decode_day_name(name) -> Column:
    """Full English day name (any case, blanks around) to 0-6; else null."""
    key = F.lower(F.trim(_col(name)))
    return F.try_element_at(_name_lookup(DAY_NAMES, 0), key).cast("int")


def decode_month_name(name) -> Column:
    """Full English month name (any case, blanks around) to 1-12; else null."""
    key = F.lower(F.trim(_col(name)))
    return F.try_element_at(_name_lookup(MONTH_NAMES, 1), key).cast("int")
