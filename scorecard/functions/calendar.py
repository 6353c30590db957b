"""Period arithmetic. Periods are month-end dates held as ``yyyymmdd`` integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_to_date(period: Column | str) -> Column:
    """``yyyymmdd`` integer to a date (NULL when it is not a valid date)."""
    return F.try_to_date(_col(period).cast("string"), "yyyyMMdd")


def fiscal_month(period: Column | str, start_month: int = 4) -> Column:
    """Month of the fiscal year: the start month is 1, the month before it 12."""
    month = (_col(period) % 10000) / 100
    return (F.pmod(month.cast("int") - start_month, F.lit(12)) + 1).cast("int")


def months_to_year_end(period: Column | str, start_month: int = 4) -> Column:
    """Months left in the fiscal year after this one (12 minus the fiscal month)."""
    return (F.lit(12) - fiscal_month(period, start_month)).cast("int")


def fiscal_year(period: Column | str, start_month: int = 4) -> Column:
    """Fiscal year label ``yy/yy``: with an April start, 20230331 is 22/23 and 20230430 is 23/24."""
    p = _col(period)
    year = (p / 10000).cast("int")
    month = ((p % 10000) / 100).cast("int")
    first = F.when(month >= start_month, year).otherwise(year - 1)
    return F.format_string("%02d/%02d", F.pmod(first, F.lit(100)), F.pmod(first + 1, F.lit(100)))


def year_month(period: Column | str) -> Column:
    """``yyyymm`` as an integer."""
    return (_col(period) / 100).cast("int")


def year_month_label(period: Column | str) -> Column:
    """``yyyy_mm`` text."""
    p = _col(period)
    return F.format_string("%04d_%02d", (p / 10000).cast("int"), ((p % 10000) / 100).cast("int"))


def month_label(period: Column | str) -> Column:
    """Upper-case English three-letter month name, e.g. ``OCT``."""
    return F.upper(F.date_format(int_to_date(period), "MMM"))


def fiscal_year_end(period: Column | str, start_month: int = 4) -> Column:
    """Last month end (``yyyymmdd``) of the fiscal year that contains ``period``."""
    p = _col(period)
    year = (p / 10000).cast("int")
    month = ((p % 10000) / 100).cast("int")
    first = F.when(month >= start_month, year).otherwise(year - 1)
    end = F.last_day(F.add_months(F.make_date(first, F.lit(start_month), F.lit(1)), 11))
    return F.date_format(end, "yyyyMMdd").cast("int")
