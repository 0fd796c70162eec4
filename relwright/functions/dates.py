"""Partial publication dates and the warehouse's month codes.

A date is three integers, 0 for an unknown part. Month codes: 0 unknown, 1-12 months,
13 the whole year, 14-17 the quarters Q1 to Q4.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from relwright.sources.xml import whole_number

# Month abbreviations recognised in publication dates, matched exactly (case matters).
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

YEAR_CODE = 13
QUARTER_CODES = {1: 14, 2: 15, 3: 16, 4: 17}


def _month_map() -> Column:
    pairs = []
    for i, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.create_map(*pairs)


def month_number(text: Column) -> Column:
    """1-12 for an exact month abbreviation, else 0 (numbers, seasons, other cases)."""
    return F.coalesce(F.try_element_at(_month_map(), text), F.lit(0))


def is_month_name(text: Column) -> Column:
    return text.isin(MONTH_ABBREVIATIONS)


def normalize_pub_date(pub_date: Column) -> tuple[Column, Column, Column]:
    """(year, month, day) integers from a parsed PubDate struct.

    Year and Day are whole numbers or 0; Month follows ``month_number``. A MedlineDate,
    when present, overrides all three: year from characters 1-4, month from 6-8, day 0.
    Season never sets a month.
    """
    medline = pub_date["MedlineDate"]
    has_medline = medline.isNotNull()
    year = F.when(has_medline, whole_number(F.substring(medline, 1, 4), "int")).otherwise(
        whole_number(pub_date["Year"], "int")
    )
    month = F.when(has_medline, month_number(F.substring(medline, 6, 3))).otherwise(
        month_number(pub_date["Month"])
    )
    day = F.when(has_medline, F.lit(0)).otherwise(whole_number(pub_date["Day"], "int"))
    return (
        F.coalesce(year, F.lit(0)).cast("int"),
        F.coalesce(month, F.lit(0)).cast("int"),
        F.coalesce(day, F.lit(0)).cast("int"),
    )


def month_text_unrecognised(pub_date: Column) -> Column:
    """True when the date carries month text that is not an exact abbreviation.

    A Month element (or MedlineDate characters 6-8) that is present but unrecognised;
    an absent month is not unrecognised.
    """
    medline = pub_date["MedlineDate"]
    month = pub_date["Month"]
    return F.coalesce(
        F.when(medline.isNotNull(), ~is_month_name(F.substring(medline, 6, 3))).otherwise(
            F.when(month.isNotNull(), ~is_month_name(month))
        ),
        F.lit(False),
    )


def quarter_of(month: Column) -> Column:
    """Quarter 1-4 of a month 1-12; null for month 0."""
    return F.when(month.between(1, 12), ((month - 1) / 3).cast("int") + 1)


def time_id(year: Column, month_code: Column) -> Column:
    """Time dimension key: year * 100 + month code."""
    return year.cast("bigint") * 100 + month_code.cast("bigint")


def grain_of(month_code: Column) -> Column:
    return (
        F.when(month_code <= 12, F.lit("month"))
        .when(month_code == YEAR_CODE, F.lit("year"))
        .otherwise(F.lit("quarter"))
    )


def months_between_calendar(start: Column, end: Column) -> Column:
    """Whole calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_timestamp(at) -> Column:
    """A timestamp literal for a datetime taken as UTC when it carries no zone."""
    import datetime as dt

    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (at - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
