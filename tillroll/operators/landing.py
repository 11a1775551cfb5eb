"""Validate CSV files in the landing zone and parse their lines into raw rows."""

from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.batch_ids import extract_batch_from_path
from tillroll.functions.cells import csv_cell, split_csv_line
from tillroll.operators.batches import broadcast_join_on_batch, with_row_count
from tillroll.operators.cleaning import pushdown_barrier, is_header
from tillroll.operators.lookups import SizedFrame, materialise_with_size
from tillroll.schema import FIELDS
from tillroll.sources.scratch import materialise

# Characters allowed in a landing path, and column names required in a file's first line.
_SAFE_PATH_PATTERN = r"\A[A-Za-z0-9_./-]+\z"
_HEADER_NAMES = ("order_id", "transaction_id", "customer_id")

PREFLIGHT_LINE_NUMBERS = (1, 2)
ACCEPTED = "accepted"
UNREADABLE = "unreadable"
NOT_OPENED = "not_opened"


@dataclass(frozen=True)
class Landing:
    """Delivered files (``file_id``, ``file_path``) and their lines (``file_id``, ``line_no``, ``line_text``).

    Files must be under ``zone``. ``default_batch`` is the fallback when a path does not identify a single batch.
    A reader that validates files itself stores the `run_preflight` result in ``judged`` and supplies lines only
    for accepted files. ``tallies`` holds the per-file line statistics set by `with_line_stats`.
    """

    files: DataFrame
    lines: DataFrame
    zone: str
    default_batch: str | None = None
    judged: DataFrame | None = None
    tallies: DataFrame | None = None


def with_line_stats(landing: Landing) -> Landing:
    """Return a copy with materialised line statistics, so validation, input counts and the ledger share one scan."""
    return replace(landing, tallies=materialise(compute_line_stats(landing.lines)))


def get_line_stats(landing: Landing) -> DataFrame:
    """Return the materialised line statistics if available, otherwise compute them."""
    return (
        compute_line_stats(landing.lines)
        if landing.tallies is None
        else landing.tallies
    )


def compute_line_stats(lines: DataFrame) -> DataFrame:
    """Compute line, header and record counts per ``file_id``, plus preflight statistics for the first two lines."""
    line_no = F.col("line_no")
    text = F.col("line_text")
    return lines.groupBy("file_id").agg(
        F.count("*").alias("line_count"),
        F.count_if(is_header_line()).alias("header_lines"),
        F.count_if(~is_header_line()).alias("records"),
        F.count_if(line_no.isin(*PREFLIGHT_LINE_NUMBERS)).alias("screened_lines"),
        F.count_if(line_no.isin(*PREFLIGHT_LINE_NUMBERS) & (text != "")).alias(
            "opening_lines"
        ),
        F.bool_or(reduce(and_, map(text.contains, _HEADER_NAMES), line_no == 1)).alias(
            "has_header"
        ),
    )


def identify_batches(files: DataFrame) -> DataFrame:
    """Extract ``batch_id`` from each file's path, with an ``id_status`` explaining any missing ID."""
    files_with_batch = files.select(
        "file_id",
        "file_path",
        extract_batch_from_path(F.col("file_path")).alias("batch"),
    )
    return files_with_batch.select("file_id", "file_path", "batch.*")


def path_rejection_reason(path: Column, zone: str) -> Column:
    """Return the reason a path must not be read, or null if the path is valid."""
    zone_prefix = zone.rstrip("/") + "/"
    return (
        F.when(~path.rlike(_SAFE_PATH_PATTERN), "bad_characters")
        .when(path.contains(".."), "traversal")
        .when(
            ~path.startswith(zone_prefix) | (path == zone_prefix),
            "outside_landing_zone",
        )
    )


def run_preflight(landing: Landing) -> DataFrame:
    """Return each file with its ``batch_id``, ``line_count`` and ``verdict`` (``accepted`` or the first failure)."""
    return _validate_files(landing, get_line_stats(landing))


def run_quick_preflight(landing: Landing) -> DataFrame:
    """Validate files like `run_preflight`, but read only the first two lines of each and omit ``line_count``."""
    if landing.tallies is None:
        line_stats = compute_line_stats(
            landing.lines.filter(F.col("line_no").isin(*PREFLIGHT_LINE_NUMBERS))
        )
    else:
        line_stats = landing.tallies.filter(F.col("screened_lines") > 0)
    return _validate_files(landing, line_stats).drop("line_count")


def accepted_files(landing: Landing) -> DataFrame:
    """Return ``file_id``, ``file_path`` and ``batch_id`` of valid files. Each file is validated independently."""
    return (
        run_quick_preflight(landing)
        .filter(F.col("verdict") == ACCEPTED)
        .drop("verdict")
    )


def is_rejected() -> Column:
    """Return whether a file's ``verdict`` is a rejection reason."""
    return ~F.col("verdict").isin(ACCEPTED, NOT_OPENED)


def load_records(landing: Landing) -> DataFrame:
    """Return `raw_rows` for all files that pass preflight."""
    return raw_rows(landing.lines, materialise_with_size(accepted_files(landing)))


def raw_rows(lines: DataFrame, valid_files: SizedFrame) -> DataFrame:
    """Parse each record of the accepted files into 16 string fields plus file ID, batch, path and row number.

    Fields are mapped by position. Blank, short and malformed lines count as records; only headers are skipped.
    """
    parsed_df = _accepted_data_lines(lines, valid_files).withColumn(
        "cells", split_csv_line(F.col("line_text"))
    )
    return parsed_df.select(
        "file_id",
        "batch_id",
        F.col("file_path").alias("source_file"),
        F.col("line_no").alias("row_no"),
        pushdown_barrier(
            csv_cell(parsed_df["cells"], index).alias(name)
            for index, name in enumerate(FIELDS)
        ),
    )


def count_records(
    lines: DataFrame, valid_files: SizedFrame, line_stats: DataFrame | None = None
) -> DataFrame:
    """Count ``input_records`` per accepted batch from the source lines, independently of the cleaning output."""
    batches = valid_files.rows.select("batch_id").distinct()
    if line_stats is None:
        return with_row_count(
            batches, _accepted_data_lines(lines, valid_files), "input_records"
        )
    counts = (
        line_stats.join(valid_files.lookup(), "file_id")
        .groupBy("batch_id")
        .agg(F.sum("records").alias("input_records"))
    )
    return broadcast_join_on_batch(batches, counts, "left").fillna(0, ["input_records"])


def is_header_line() -> Column:
    """Return whether a line is the file's header or a repeated header."""
    text = F.col("line_text")
    cells = split_csv_line(text)
    may_be_header = text.rlike(r'\A(?i)[\x00-\x20"]*order_id')
    is_repeated_header = F.when(
        may_be_header, is_header(csv_cell(cells, 0), csv_cell(cells, 1))
    ).otherwise(False)
    return (F.col("line_no") <= 1) | is_repeated_header


def _accepted_data_lines(lines: DataFrame, valid_files: SizedFrame) -> DataFrame:
    return lines.filter(~is_header_line()).join(valid_files.lookup(), "file_id")


def _validate_files(landing: Landing, line_stats: DataFrame) -> DataFrame:
    if landing.judged is not None:
        return landing.judged
    batch_id = F.coalesce("batch_id", F.lit(landing.default_batch))
    content_verdict = (
        F.when(F.col("line_count").isNull(), "empty")
        .when(F.col("opening_lines") < len(PREFLIGHT_LINE_NUMBERS), "too_short")
        .when(~F.col("has_header"), "bad_header")
        .when(batch_id.isNull(), "no_batch_id")
        .otherwise(ACCEPTED)
    )
    return (
        identify_batches(landing.files)
        .join(line_stats, "file_id", "left")
        .select(
            "file_id",
            "file_path",
            batch_id.alias("batch_id"),
            F.coalesce("line_count", F.lit(0)).alias("line_count"),
            F.coalesce(
                path_rejection_reason(F.col("file_path"), landing.zone), content_verdict
            ).alias("verdict"),
        )
    )
