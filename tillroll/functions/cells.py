"""Expressions for splitting raw CSV lines, cleaning cells and parsing numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trim the ASCII space and all control characters below it. Other Unicode whitespace is preserved.
_TRIM_CHARS = "".join(map(chr, range(0x21)))

# Matches a comma followed by one RFC 4180 cell. A quoted cell keeps its opening quote as a marker, and ends at
# an unescaped quote before a comma or at the end of the line.
_CSV_CELL_PATTERN = r',("(?:[^"]++|""|"(?!,|\z))*+|[^,]*+)"?'

# The only accepted number and date formats: no sign, exponent or thousands separator, and no calendar validation.
_INTEGER_PATTERN = r"\A[0-9]+\z"
_DECIMAL_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"
_DATE_PATTERN = r"\A[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\z"


def split_csv_line(line: Column) -> Column:
    """Split one physical line into an array of cells, to be read with `csv_cell`.

    Every line must be accounted for, which rules out the built-in readers: ``read.csv`` drops blank lines,
    and ``from_csv`` fails the job on a very wide line and can return the previous row for a blank one.
    """
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_CELL_PATTERN)
    )
    return F.when(line.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def csv_cell(cells: Column, index: int) -> Column:
    """Return the cell at a zero-based index, or null if it is missing or empty."""
    return F.nullif(F.get(cells, index), F.lit(""))


def matches_word(cell: Column, word: str) -> Column:
    """Return whether the cell matches ``word``, ignoring case and surrounding whitespace. Never null."""
    return F.coalesce(
        cell.rlike(rf"\A(?i)[\x00-\x20]*{word}[\x00-\x20]*\z"), F.lit(False)
    )


def clean_text(cell: Column) -> Column:
    """Trim the cell, replacing null with an empty string."""
    return F.when(_min_boundary_char(cell) >= "!", cell).otherwise(_trim(cell))


def clean_numeric_text(cell: Column) -> Column:
    """Trim the cell and strip the quotes that spreadsheet exports leave around numbers."""
    return F.when(_min_boundary_char(cell) >= "0", cell).otherwise(
        _trim(F.btrim(_trim(cell), F.lit('"')))
    )


def parse_int(cell: Column) -> Column:
    """Parse ASCII digits as an int, returning null for any other input or on overflow."""
    return F.when(cell.rlike(_INTEGER_PATTERN), cell.try_cast("int"))


def parse_double(cell: Column) -> Column:
    """Parse ASCII digits with an optional fractional part as a double, returning null for any other input."""
    return F.when(cell.rlike(_DECIMAL_PATTERN), cell.try_cast("double"))


def matches_date_format(cell: Column) -> Column:
    """Return whether the cell matches ``YYYY-MM-DD`` with a month of 01-12 and a day of 01-31."""
    return cell.rlike(_DATE_PATTERN)


def _unquote(marked: Column) -> Column:
    content = F.replace(F.substr(marked, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(marked.startswith('"'), content).otherwise(marked)


def _trim(cell: Column) -> Column:
    return F.btrim(F.coalesce(cell, F.lit("")), F.lit(_TRIM_CHARS))


def _min_boundary_char(cell: Column) -> Column:
    """Return a value that sorts like the lesser of the first and last characters.

    Used as a cheap check to skip trimming, which most cells do not need.
    """
    return F.least(cell, F.right(cell, F.lit(1)))
