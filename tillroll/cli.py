"""Command-line interface with one subcommand per data lake operation.

The exit code is 0 on success, 1 if a file was rejected or a batch or check failed, and 2 for invalid arguments.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.batch_ids import parse_batch_id
from tillroll.operators.batches import distinct_batch_ids
from tillroll.operators.landing import is_rejected, run_quick_preflight
from tillroll.operators.quality import DUPLICATE_CHECK
from tillroll.operators.registry import SUCCESS, list_batch_statuses
from tillroll.plans import loading, migration, repair, report_audit, weekly_run
from tillroll.plans.reporting import Reporter
from tillroll.queries import by_name
from tillroll.session import build_session
from tillroll.settings import (
    DEFAULT_CURRENCY,
    DEFAULT_THRESHOLDS,
    ReportSettings,
    SettingError,
    RuleThresholds,
)
from tillroll.sources.exported import ExportedTables
from tillroll.sources.inventory import ReportInstance
from tillroll.sources.lake import HISTORICAL, REPORTS, Lake
from tillroll.sources.scratch import materialise
from tillroll.sources.text_store import TextStore
from tillroll.sources.text_table import write_text_table

# Terminal output is truncated to this many rows, with a notice. Use --output to save the full result.
_MAX_DISPLAY_ROWS = 2000

# Validation checks in display order, with single-row results first.
_CHECKS = ("overview", DUPLICATE_CHECK, "batch", "status", "category")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        return 0 if options.command(options) else 1
    except FileNotFoundError as error:
        parser.error(f"no such path: {error}")
    except SettingError as error:
        parser.error(str(error))


def _process(options: Namespace) -> bool:
    """Clean, load and report on landing files. Fails if a file is rejected."""
    settings = _build_report_settings(options)
    lake = _lake(options)
    landing = weekly_run.load_landing_from_paths(
        lake, options.paths or [lake.landing_zone], options.batch
    )
    outcomes = weekly_run.process_batches(lake, landing, settings)
    _output_result(outcomes, options)
    batch_ids = distinct_batch_ids(outcomes)
    for line in (
        report_audit.closing_summary(Reporter.of_lake(lake, settings), batch_ids)
        .in_order()
        .collect()
    ):
        print(line.line_text)
    succeeded = (
        bool(batch_ids) and outcomes.filter(F.col("status") != SUCCESS).isEmpty()
    )
    return succeeded and run_quick_preflight(landing).filter(is_rejected()).isEmpty()


def _ledger(options: Namespace) -> bool:
    """List every file seen by a run, with its outcome and a breakdown of its line counts."""
    _output_result(
        _lake(options)
        .ledger.read()
        .drop("file_id")
        .sort(F.desc("outcome"), "file_path"),
        options,
    )
    return True


def _resume(options: Namespace) -> bool:
    """Reprocess every RUNNING or FAILED batch from its landing files."""
    outcomes = weekly_run.resume_from_landing_zone(
        _lake(options), _build_report_settings(options)
    )
    _output_result(outcomes, options)
    return outcomes.filter(F.col("outcome") != SUCCESS).isEmpty()


def _report(options: Namespace) -> bool:
    """Regenerate and publish one report type."""
    report = next(report for report in REPORTS if report.name == options.kind)
    reporter = Reporter.of_lake(_lake(options), _build_report_settings(options))
    batch_ids = (
        [None]
        if report == HISTORICAL
        else options.batch or distinct_batch_ids(reporter.transactions)
    )
    reporter.publish([ReportInstance(report, batch_id) for batch_id in batch_ids])
    print("Published in", reporter.lake.report_folder(report))
    return True


def _rebuild_reports(options: Namespace) -> bool:
    """Backfill missing reports for completed batches."""
    rebuilt = weekly_run.rebuild_missing_reports(
        Reporter.of_lake(_lake(options), _build_report_settings(options))
    )
    _output_result(rebuilt.sort("report", "batch_id"), options)
    return True


def _audit_reports(options: Namespace) -> bool:
    """Check the published reports against the table. Fails if one is stale or missing."""
    states = report_audit.audit_reports(
        Reporter.of_lake(_lake(options), _build_report_settings(options))
    )
    _output_result(states.sort("batch_id", "report"), options)
    return states.filter(F.col("state") != report_audit.PASS).isEmpty()


def _status(options: Namespace) -> bool:
    """List every registered batch."""
    _output_result(
        list_batch_statuses(_lake(options).registry.read()).sort("batch_id"), options
    )
    return True


def _validate(options: Namespace) -> bool:
    """Validate the full table. Fails on duplicate transaction ids."""
    lake = _lake(options)
    checks = materialise(loading.validate_table(lake.spark, lake.open_table().name))
    _store(checks, options)
    for name in _CHECKS:
        _show(
            checks.filter(F.col("check_name") == name).sort(
                F.desc("sales"), F.desc("records"), "group_value"
            )
        )
    return checks.filter(
        (F.col("check_name") == DUPLICATE_CHECK) & (F.col("records") > 0)
    ).isEmpty()


def _deduplicate(options: Namespace) -> bool:
    """Deduplicate by transaction id across all batches and quarantine the duplicates."""
    removed_counts = repair.deduplicate_history(_lake(options))
    print(
        "Removed:",
        ", ".join(
            f"{count} from {batch_id}"
            for batch_id, count in sorted(removed_counts.items())
        )
        or "none",
    )
    return True


def _sync_partitions(options: Namespace) -> bool:
    """Drop table partitions whose folder no longer exists."""
    print("Dropped:", ", ".join(loading.sync_partitions(_lake(options))) or "none")
    return True


def _import(options: Namespace) -> bool:
    """Import a deployment that was exported as Parquet tables."""
    migration.import_deployment(
        _lake(options), ExportedTables(build_session(), options.folder)
    )
    return _status(options)


def _import_text(options: Namespace) -> bool:
    """Import a deployment stored as tab-delimited text."""
    migration.import_store(
        _lake(options), TextStore(build_session(), options.folder, options.registry)
    )
    return _status(options)


def _export_text(options: Namespace) -> bool:
    """Write the table as tab-delimited text."""
    print(
        "Declared as", write_text_table(_lake(options).transactions(), options.folder)
    )
    return True


def _query(options: Namespace) -> bool:
    """Run a query over exported tables, and show or save its result."""
    result = by_name()[options.name](build_session(), options.folder)
    if options.output:
        _store(result, options)
    else:
        _show(result)
    return True


def _lake(options: Namespace) -> Lake:
    return Lake(build_session(), options.lake, options.table)


def _build_report_settings(options: Namespace) -> ReportSettings:
    return ReportSettings(
        RuleThresholds(options.min_pair_count, options.min_confidence), options.currency
    )


def _output_result(df: DataFrame, options: Namespace) -> None:
    _store(df, options)
    _show(df)


def _store(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> ArgumentParser:
    lake_args = ArgumentParser(add_help=False)
    lake_args.add_argument(
        "--lake",
        required=True,
        help="root folder of all stores; deliveries land in its raw/",
    )
    lake_args.add_argument("--table", help="[database.]name of the transactions table")
    report_args = ArgumentParser(add_help=False, parents=[lake_args])
    report_args.add_argument(
        "--min-pair-count", type=int, default=DEFAULT_THRESHOLDS.min_pair_count
    )
    report_args.add_argument(
        "--min-confidence", type=float, default=DEFAULT_THRESHOLDS.min_confidence
    )
    report_args.add_argument("--currency", default=DEFAULT_CURRENCY)
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="a new folder for the whole result as Parquet"
    )
    parser = ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[Namespace], bool], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    process_parser = add_command("process", _process, report_args, output_args)
    process_parser.add_argument(
        "paths",
        nargs="*",
        help="files or folders in the landing zone; by default all of it",
    )
    process_parser.add_argument(
        "--batch", type=parse_batch_id, help="the batch of files whose path names none"
    )
    add_command("resume", _resume, report_args, output_args)
    add_command("ledger", _ledger, lake_args, output_args)
    report_parser = add_command("report", _report, report_args)
    report_parser.add_argument("kind", choices=[report.name for report in REPORTS])
    report_parser.add_argument(
        "--batch", type=parse_batch_id, action="append", help="by default every batch"
    )
    add_command("rebuild-reports", _rebuild_reports, report_args, output_args)
    add_command("audit-reports", _audit_reports, report_args, output_args)
    add_command("status", _status, lake_args, output_args)
    add_command("validate", _validate, lake_args, output_args)
    add_command("deduplicate", _deduplicate, lake_args)
    add_command("sync-partitions", _sync_partitions, lake_args)
    add_command("import", _import, lake_args, output_args).add_argument("folder")
    import_text_parser = add_command(
        "import-text", _import_text, lake_args, output_args
    )
    import_text_parser.add_argument(
        "folder", help="holds clean/<batch_id>/ and reject/<batch_id>/<reject_kind>/"
    )
    import_text_parser.add_argument(
        "registry", help="the registry as a tab-delimited file with a header"
    )
    add_command("export-text", _export_text, lake_args).add_argument("folder")
    query_parser = add_command("query", _query, output_args)
    query_parser.add_argument(
        "name", choices=by_name(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("folder")
    return parser
