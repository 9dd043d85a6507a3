"""Strict parsing of the text dates and times carried by the booking export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact layout of a booking time: yyyy-MM-dd HH:mm:ss, nothing before or after.
TIMESTAMP_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# Exact layout of a stay date: yyyy-MM-dd.
DATE_LAYOUT = r"^\d{4}-\d{2}-\d{2}\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` to ``timestamp_ntz``; any other text gives NULL.

    The layout is checked first because a cast alone also accepts looser forms
    (single-digit fields, surrounding spaces); ``try_cast`` then rejects impossible
    values such as 30 February.
    """
    text = _col(c)
    return F.when(text.rlike(TIMESTAMP_LAYOUT), text.try_cast("timestamp_ntz"))


def parse_date(c: str | Column) -> Column:
    """Text ``yyyy-MM-dd`` (spaces trimmed) to ``date``; other text gives NULL.

    Impossible dates (2017-02-30, 0000-00-00) and other layouts (2016/07/14) are
    NULL; far-future years such as 2161 are kept.
    """
    return exact_date(F.trim(_col(c)))


def exact_date(c: str | Column) -> Column:
    """As ``parse_date``, but spaces around the text make it unreadable too."""
    text = _col(c)
    return F.when(text.rlike(DATE_LAYOUT), F.try_to_date(text, "yyyy-MM-dd"))


def format_timestamp(c: str | Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text (the export's own layout)."""
    return F.date_format(_col(c), TIMESTAMP_FORMAT)


def is_unreadable(c: str | Column, parsed: Column) -> Column:
    """True when the text is present but its parsed value is NULL."""
    return _col(c).isNotNull() & parsed.isNull()
