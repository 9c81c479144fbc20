"""Numeric features derived from the string and map fields of profiles."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Account age uses a fixed reference date so that features are reproducible across runs.
AGE_AS_OF = date(2022, 1, 1)
DAYS_PER_YEAR = 365.25

# Prefix shared by all elite years.
CENTURY_PREFIX = "20"


def vote_total(useful: Column, funny: Column, cool: Column) -> Column:
    """Sum the votes a user received. Returns null if any count is null or the sum overflows."""
    return F.try_add(F.try_add(useful, funny), cool)


def count_elite_years(elite: Column) -> Column:
    """Count elite years by matching ``CENTURY_PREFIX``. Note that 2020 is counted twice."""
    return F.regexp_count(elite, F.lit(CENTURY_PREFIX))


def friend_count_proxy(friends: Column) -> Column:
    """Return a rough proxy for friend count: the occurrences of ``20`` in the list, plus one."""
    return F.regexp_count(friends, F.lit(CENTURY_PREFIX)) + 1


def list_length(text: Column) -> Column:
    """Count the entries in a comma-separated list. The strings ``""`` and ``"None"`` count as 1."""
    return F.regexp_count(text, F.lit(",")) + 1


def account_age(member_since: Column, as_of: date = AGE_AS_OF) -> Column:
    """Return the years from a year-month-day string to ``as_of``, or null for an invalid date."""
    is_well_formed = member_since.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
    signup_date = F.when(is_well_formed, member_since.try_cast("date"))
    return F.datediff(F.lit(as_of), signup_date) / DAYS_PER_YEAR


def checkin_total(time_slots: Column) -> Column:
    """Sum a map's non-null counts. Returns 0 if it has none, and null for a null map or overflow."""
    zero = F.lit(0).cast("decimal(38, 0)")
    total = F.aggregate(
        F.map_values(time_slots), zero, lambda acc, count: acc + F.zeroifnull(count)
    )
    return total.try_cast("long")
