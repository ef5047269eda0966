"""Date parsing and date parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_iso_date(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else (or an impossible day) is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    ok = c.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(ok, F.try_to_date(c, "yyyy-MM-dd"))


def parse_us_date(col: Column | str, pivot_year: int = 69) -> Column:
    """``M/d/yyyy`` or ``M/d/yy`` text to a date.

    Two-digit years follow the usual century rule: ``pivot_year``..99 are
    19xx and 00..``pivot_year - 1`` are 20xx.  Impossible dates give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    m = F.regexp_extract(c, r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$", 1)
    d = F.regexp_extract(c, r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$", 2)
    y = F.regexp_extract(c, r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$", 3)
    year = F.when(F.length(y) == 2,
                  F.when(y.cast("int") >= pivot_year, y.cast("int") + 1900)
                  .otherwise(y.cast("int") + 2000)).otherwise(y.cast("int"))
    text = F.format_string("%04d-%02d-%02d", year, m.cast("int"), d.cast("int"))
    return F.when(c.rlike(r"^\d{1,2}/\d{1,2}/(\d{2}|\d{4})$"), F.try_to_date(text, "yyyy-MM-dd"))


def iso_weekday(date_col: Column) -> Column:
    """Weekday number with 1 = Monday and 7 = Sunday."""
    return ((F.dayofweek(date_col) + 5) % 7 + 1).cast("int")


def date_parts(date_col: Column, prefix: str = "") -> list[Column]:
    """Day, month and year of a date as integer columns."""
    return [F.dayofmonth(date_col).cast("int").alias(f"{prefix}day"),
            F.month(date_col).cast("int").alias(f"{prefix}month"),
            F.year(date_col).cast("int").alias(f"{prefix}year")]


def weekday_name(date_col: Column) -> Column:
    """English weekday name, capitalised (Monday)."""
    return F.date_format(date_col, "EEEE")


def packed_timestamp_parts(col: Column | str) -> tuple[Column, Column, Column]:
    """Year, month and day from a number whose decimal digits start ``yyyyMMdd``."""
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("long").cast("string")
    return (F.substring(text, 1, 4).cast("int"),
            F.substring(text, 5, 2).cast("int"),
            F.substring(text, 7, 2).cast("int"))
