"""Parsing and validation of ``YYYY-WNN`` batch ids, which sort chronologically as strings."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for the canonical id, its accepted variants, and detecting candidate ids in path components.
_CANONICAL_ID_PATTERN = r"\A[0-9]{4}-W[0-9]{2}\z"
_LENIENT_ID_PATTERN = r"([0-9]{4})[-_]?[wW]([0-9]{1,2})"
_PATH_COMPONENT_PATTERN = rf"\A{_LENIENT_ID_PATTERN}(\.[A-Za-z0-9]+)?\z"
_ID_PREFIX_PATTERN = r"[0-9]{4}[-_]?[wW]"


def is_batch_id(text: Column) -> Column:
    """Return whether the text is a batch id in canonical format."""
    return text.rlike(_CANONICAL_ID_PATTERN)


def parse_batch_id(typed: str) -> str:
    """Normalise a user-supplied batch id, such as ``2026_w5``, to canonical format."""
    match = re.fullmatch(_LENIENT_ID_PATTERN, typed.strip())
    if not match:
        raise ValueError(
            f"{typed!r} is not a batch id; expected YYYY-WNN, such as 2026-W05"
        )
    return f"{match[1]}-W{match[2]:0>2}"


def parse_folder_batch_id(path: str) -> str | None:
    """Return the batch id in a folder path, or None if it is absent, malformed or ambiguous."""
    candidates = (
        part for part in path.split("/") if re.search(_ID_PREFIX_PATTERN, part)
    )
    ids = {
        parse_batch_id(part) if re.fullmatch(_LENIENT_ID_PATTERN, part) else None
        for part in candidates
    }
    return ids.pop() if len(ids) == 1 else None


def extract_batch_from_path(path: Column) -> Column:
    """Extract a struct of ``batch_id`` and ``id_status`` from a path.

    The status is ``malformed``, ``absent``, ``ambiguous`` or ``found``. The id is null unless the status is
    ``found``, because guessing could load a file into the wrong week.
    """
    candidates = F.filter(
        F.split(path, "/"), lambda part: part.rlike(_ID_PREFIX_PATTERN)
    )
    ids = F.array_distinct(F.transform(candidates, _to_canonical_id))
    status = (
        F.when(
            F.exists(candidates, lambda part: ~part.rlike(_PATH_COMPONENT_PATTERN)),
            "malformed",
        )
        .when(F.size(ids) == 0, "absent")
        .when(F.size(ids) > 1, "ambiguous")
        .otherwise("found")
    )
    return F.struct(
        F.when(status == "found", F.get(ids, 0)).alias("batch_id"),
        status.alias("id_status"),
    )


def _to_canonical_id(component: Column) -> Column:
    year, week = (
        F.regexp_extract(component, _PATH_COMPONENT_PATTERN, group) for group in (1, 2)
    )
    return F.concat(year, F.lit("-W"), F.lpad(week, 2, "0"))
