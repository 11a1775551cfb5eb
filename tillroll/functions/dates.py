"""Date parsing and ISO week expressions. The table stores dates as raw strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.cells import matches_date_format


def parse_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` as a Gregorian date, returning null for invalid dates such as February 30 or year 0."""
    return F.when(
        matches_date_format(text) & ~text.startswith("0000"), text.try_cast("date")
    )


def iso_week(date: Column) -> Column:
    """Return the date's ISO 8601 week in batch id format."""
    year = F.extract(F.lit("YEAROFWEEK"), date).cast("string")
    week = F.weekofyear(date).cast("string")
    return F.concat(F.lpad(year, 4, "0"), F.lit("-W"), F.lpad(week, 2, "0"))
