"""Calendar dates and years of date text, which the load keeps as text.

Accepted forms, with no surrounding white space: month/day/year (``M/D/YYYY`` with one or two
digits for month and day) and ``YYYY-MM-DD``. The text must name a real Gregorian date; anything
else is NULL. Validity is checked with integer arithmetic rather than a date parser, so the result
depends on neither the parser's leniency nor the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_DAY_YEAR = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})\z"


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def _date_parts(text: Column) -> tuple[Column, Column, Column, Column]:
    """Year, month and day of the text, and whether they name a real date."""
    mdy = text.rlike(MONTH_DAY_YEAR)
    iso = text.rlike(ISO_DATE)
    month = F.when(mdy, F.regexp_extract(text, MONTH_DAY_YEAR, 1)).when(iso, F.regexp_extract(text, ISO_DATE, 2))
    day = F.when(mdy, F.regexp_extract(text, MONTH_DAY_YEAR, 2)).when(iso, F.regexp_extract(text, ISO_DATE, 3))
    year = F.when(mdy, F.regexp_extract(text, MONTH_DAY_YEAR, 3)).when(iso, F.regexp_extract(text, ISO_DATE, 1))
    y, m, d = year.cast("int"), month.cast("int"), day.cast("int")
    return y, m, d, (y >= 1) & (m >= 1) & (m <= 12) & (d >= 1) & (d <= _days_in_month(y, m))


def date_text_year(text: Column) -> Column:
    """Year of a real date written as ``M/D/YYYY`` or ``YYYY-MM-DD``, else NULL (an int column)."""
    year, _, _, real = _date_parts(text)
    return F.when(real, year)


def date_text(text: Column) -> Column:
    """The real date written as ``M/D/YYYY`` or ``YYYY-MM-DD``, else NULL (a date column)."""
    year, month, day, real = _date_parts(text)
    return F.when(real, F.make_date(year, month, day))
