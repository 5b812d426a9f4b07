"""Derived columns for marts and reports, computed from flattened records."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions.times import utc_date

DAYS_PER_YEAR = 365.25
INPATIENT_CLASS = "inpatient encounter"
# Clinical statuses indicating that the patient currently has the condition.
ONGOING_STATUSES = ("active", "recurrence")


def reference_id(reference: Column | str) -> Column:
    """Extract the ID from a reference's second path segment: ``Patient/123`` gives ``123``.

    The first segment is not validated. Returns null if there is no slash, and an empty string for
    an absolute URL.
    """
    return F.get(F.split(reference, "/", 3), 1)


def named_id(reference: Column | str) -> Column:
    """Return ``reference_id`` with empty IDs as null, for reports that treat them as missing."""
    return F.nullif(reference_id(reference), F.lit(""))


def age_years(birth_date: Column | str, as_of: Column | date | None = None) -> Column:
    """Return the age in fractional years on ``as_of``, which defaults to today in UTC."""
    as_of_date = utc_date(F.current_timestamp()) if as_of is None else F.lit(as_of)
    return F.datediff(as_of_date, birth_date) / DAYS_PER_YEAR


def length_of_stay_days(
    start: Column | str = "admission_time", end: Column | str = "discharge_time"
) -> Column:
    """Return the length of stay in UTC calendar days.

    The result is null for an ongoing stay and negative if the end date precedes the start date.
    """
    return F.datediff(utc_date(end), utc_date(start))


def null_if_negative(value: Column) -> Column:
    """Replace negative values with null."""
    return F.when(value >= 0, value)


def is_finite(value: Column | str) -> Column:
    """Check that a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")
