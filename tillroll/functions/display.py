"""Value formatting for reports and exports, without scientific notation or thousands separators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"


def _format_number(number: Column, pattern: str) -> Column:
    return F.call_function("format_number", number, F.lit(pattern))


def format_decimal(number: Column, decimals: int = 2) -> Column:
    """Format a number with exactly ``decimals`` decimal places."""
    return _format_number(number, "0." + "0" * decimals)


def format_money(amount: Column, currency: str) -> Column:
    """Format an amount with a currency prefix and two decimal places."""
    return F.concat(F.lit(currency), format_decimal(amount))


def or_not_available(text: Column) -> Column:
    """Return the text, or ``N/A`` if it is null."""
    return F.coalesce(text, F.lit(NOT_AVAILABLE))


def format_percent(number: Column) -> Column:
    """Format a percentage, such as ``12.50%``, or return ``N/A`` for null."""
    return or_not_available(F.concat(format_decimal(number), F.lit("%")))


def format_signed_percent(number: Column) -> Column:
    """Format a signed percentage, such as ``+12.5%``, or return ``N/A`` for null."""
    return or_not_available(F.concat(_format_number(number, "+0.0;-0.0"), F.lit("%")))


def as_text(value: Column) -> Column:
    """Cast the value to a string, replacing null with an empty string."""
    return F.coalesce(value.cast("string"), F.lit(""))


def pad_right(value: Column, width: int) -> Column:
    """Right-pad the value with spaces to ``width`` code points, without truncating."""
    text = as_text(value)
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), " ")


def pad_or_truncate(value: Column, width: int) -> Column:
    """Right-pad or truncate the value to exactly ``width`` code points."""
    return F.rpad(as_text(value), width, " ")
