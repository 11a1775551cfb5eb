"""File ingestion and its ledger, which records each landed file's outcome and, if cleaned, its output counts."""

import logging
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.batches import distinct_batch_ids, collect_batch_ids
from tillroll.operators.cleaning import CLEAN
from tillroll.operators.landing import (
    ACCEPTED,
    Landing,
    is_rejected,
    run_preflight,
    run_quick_preflight,
    get_line_stats,
)
from tillroll.operators.registry import filter_successful
from tillroll.plans.cleaning import AccountingError, clean_files
from tillroll.schema import DUPLICATE_KIND, INVALID_KIND, LEDGER, TEXT, columns
from tillroll.sources.lake import Lake
from tillroll.sources.scratch import materialise

log = logging.getLogger(__name__)

REFUSED = "refused"
PASSED_OVER = "passed_over"
CLEANED = "cleaned"

# Maps each ledger count column to the output whose rows it counts.
_ROUTE_BY_COUNT_COLUMN = {
    "clean_records": CLEAN,
    "invalid_records": INVALID_KIND,
    "duplicate_records": DUPLICATE_KIND,
}


def ingest_files(lake: Lake, landing: Landing) -> DataFrame:
    """Clean the accepted files of batches that have not yet succeeded, and return the landed files' ledger entries.

    Clean rows appear in the table only after a separate load step; the weekly run performs both.
    """
    successful_batches = collect_batch_ids(filter_successful(lake.registry.read()))
    pending_files = filter_accepted_files(landing).filter(
        ~F.col("batch_id").isin(*successful_batches)
    )
    clean_files(lake, landing.lines, pending_files)
    return update_ledger(lake, landing, distinct_batch_ids(pending_files))


def filter_accepted_files(landing: Landing) -> DataFrame:
    """Return ``file_id``, ``file_path`` and ``batch_id`` of files that pass preflight, and log the rejected ones."""
    preflight_results = materialise(run_quick_preflight(landing))
    for file in preflight_results.filter(is_rejected()).collect():
        log.warning("Refused %r: %s", file.file_path, file.verdict)
    return preflight_results.filter(~is_rejected()).drop("verdict")


def update_ledger(lake: Lake, landing: Landing, cleaned: Collection[str]) -> DataFrame:
    """Write and return a ledger entry for each landed file, given the ids of the batches just ``cleaned``.

    A cleaned file's record counts come from the stored outputs and, with its header lines, must equal its line count.
    The ledger has one entry per path. A skipped file keeps its existing entry.
    """
    is_cleaned = (F.col("verdict") == ACCEPTED) & F.col("batch_id").isin(*cleaned)
    outcome = (
        F.when(is_rejected(), REFUSED).when(is_cleaned, CLEANED).otherwise(PASSED_OVER)
    )
    header_counts = get_line_stats(landing).select("file_id", "header_lines")
    counts = {
        name: F.when(is_cleaned, F.zeroifnull(name))
        for name in ("header_lines", *_ROUTE_BY_COUNT_COLUMN)
    }
    entries = materialise(
        run_preflight(landing)
        .join(header_counts, "file_id", "left")
        .join(_count_outputs_per_file(lake, cleaned), "file_path", "left")
        .withColumns({"outcome": outcome, **counts})
        .select(*LEDGER.names)
    )
    if mismatch := entries.filter(
        sum(map(F.col, counts)) != F.col("line_count")
    ).first():
        raise AccountingError(
            f"The {mismatch.line_count} lines of {mismatch.file_path} are not all accounted for"
        )
    existing_paths = lake.ledger.read().select(
        "file_path", F.lit(PASSED_OVER).alias("outcome")
    )
    lake.ledger.write(entries.join(existing_paths, existing_paths.columns, "left_anti"))
    return entries


def _count_outputs_per_file(lake: Lake, batch_ids: Collection[str]) -> DataFrame:
    lineage = replace(lake.clean, schema=columns(source_file=TEXT, batch_id=TEXT)).read(
        batch_ids
    )
    clean_rows = lineage.withColumn("reject_kind", F.lit(CLEAN))
    counts = (
        F.count_if(F.col("reject_kind") == kind).alias(name)
        for name, kind in _ROUTE_BY_COUNT_COLUMN.items()
    )
    output_rows = clean_rows.union(
        lake.quarantined(batch_ids).select(*clean_rows.columns)
    )
    return output_rows.groupBy(F.col("source_file").alias("file_path")).agg(*counts)
