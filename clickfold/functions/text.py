"""Text column helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(text: Column) -> Column:
    """Text of the exact form yyyy-MM-dd read as a date; NULL for anything else.

    Other shapes (``dd/MM/yyyy``, ``N/A``, empty text) and impossible dates give NULL
    instead of failing the job.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def date_prefix(text: Column) -> Column:
    """First ten characters of a timestamp text (shorter text is kept whole)."""
    return F.substring(text, 1, 10)


def join_names(names: Column, separator: str = ", ") -> Column:
    """Sorted names joined into one display string."""
    return F.array_join(F.sort_array(names), separator)
