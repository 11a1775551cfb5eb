"""The weekly pipeline from landed files to published reports, plus resuming batches and rebuilding missing reports.

All batches in a run go through each stage together, so a fifty-week backlog takes as many Spark jobs as
one week. Every stage overwrites a batch's entire output and SUCCESS is recorded last, so a run can safely
be interrupted at any point and restarted. If a stage raises, the batches are retried individually.
"""

import logging
from collections.abc import Collection, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.accounting import UNBALANCED, ZERO_CLEAN
from tillroll.operators.batches import (
    distinct_batch_ids,
    materialise_locally,
    collect_batch_ids,
    filter_batches,
    broadcast_join_on_batch,
    with_row_count,
)
from tillroll.operators.landing import Landing, with_line_stats
from tillroll.operators.registry import (
    INCONSISTENT,
    PROCESS,
    RETRY,
    SKIP,
    filter_interrupted,
    build_restart_plan,
    filter_successful,
)
from tillroll.plans.attempts import AttemptTracker
from tillroll.plans.cleaning import clean_files, imbalance
from tillroll.plans.intake import filter_accepted_files, update_ledger
from tillroll.plans.loading import register_batches
from tillroll.plans.reporting import Reporter
from tillroll.session import run_concurrently
from tillroll.settings import DEFAULT_SETTINGS, ReportSettings
from tillroll.sources.inventory import (
    ReportInstance,
    Inventory,
    count_published_rows,
    get_expected_reports,
)
from tillroll.sources.lake import EVALUATION, RECOMMENDATIONS, WEEKLY, Lake, ReportType
from tillroll.sources.landed_files import read_landing
from tillroll.sources.scratch import create_small_df

log = logging.getLogger(__name__)

# The status reported for an inconsistent batch, and the outcome for a batch with no input files to reprocess.
ERROR, NO_INPUT = "ERROR", "NO_INPUT"

_OUTCOME_SCHEMA = (
    "batch_id string, action string, status string, input_records bigint, clean_records bigint, "
    "invalid_records bigint, duplicate_records bigint, total_sales double, rule_count bigint, "
    "train_batch string, recommendations_tested bigint, hits bigint"
)


def load_landing_from_paths(
    lake: Lake, paths: Iterable[str], batch_id: str | None = None
) -> Landing:
    """Load files and folders from the lake's landing zone, without opening the files of successful batches.

    ``batch_id`` applies to files whose path does not identify exactly one batch.
    """
    successful_batches = collect_batch_ids(filter_successful(lake.registry.read()))
    return read_landing(
        lake.spark,
        paths,
        lake.landing_zone,
        batch_id,
        lambda batch: batch not in successful_batches,
    )


def process_paths(
    lake: Lake,
    paths: Iterable[str],
    batch_id: str | None = None,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load the paths with `load_landing_from_paths` and run `process_batches` on them."""
    return process_batches(
        lake, load_landing_from_paths(lake, paths, batch_id), settings
    )


def process_batches(
    lake: Lake,
    landing: Landing,
    settings: ReportSettings = DEFAULT_SETTINGS,
    inventory: Inventory | None = None,
) -> DataFrame:
    """Clean, load and report on each landed batch that has not yet succeeded. Returns one row per landed batch.

    For a successful batch, only its missing reports are published. A batch that fails a check is marked FAILED and
    does not stop the others. Every file is recorded in the lake's ledger. ``inventory`` describes the outputs of
    earlier runs, if they were written to a different store.
    """
    lake.open_table()
    inventory = inventory or Inventory.of_lake(lake)
    landing = with_line_stats(landing)
    accepted_files = filter_accepted_files(landing)
    plan = build_restart_plan(
        accepted_files, lake.registry.read(), inventory.clean_folders
    )
    actions = dict(
        plan.filter(F.col("accepted_files") > 0).select("batch_id", "action").collect()
    )

    def get_batches_by_action(*target_actions: str) -> list[str]:
        return sorted(
            batch for batch, action in actions.items() if action in target_actions
        )

    _log_inconsistent_batches(get_batches_by_action(INCONSISTENT))
    missing_reports = _find_missing_reports(
        lake, get_batches_by_action(SKIP), inventory
    )
    outcomes = create_small_df(
        lake.spark, actions.items(), "batch_id string, action string"
    )
    if pending_batches := get_batches_by_action(PROCESS, RETRY):
        outcomes = broadcast_join_on_batch(
            outcomes,
            _run_with_batch_fallback(
                lake,
                landing,
                accepted_files,
                pending_batches,
                settings,
                missing_reports,
            ),
            "left",
        )
    else:
        update_ledger(lake, landing, cleaned=())
        Reporter.of_lake(lake, settings).publish(missing_reports)
    status = F.when(F.col("action") == INCONSISTENT, ERROR).otherwise(F.col("status"))
    outcomes = broadcast_join_on_batch(
        outcomes, lake.registry.read().select("batch_id", "status")
    )
    return materialise_locally(
        outcomes.withColumn("status", status).to(StructType.fromDDL(_OUTCOME_SCHEMA))
    ).sort("batch_id")


def resume_from_landing_zone(
    lake: Lake, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run `resume_batches` on the lake's landing zone, opening only the files of interrupted batches."""
    interrupted_batches = collect_batch_ids(filter_interrupted(lake.registry.read()))
    landing_zone = lake.landing_zone
    paths = [landing_zone] if lake.storage.exists(landing_zone) else []
    return resume_batches(
        lake,
        read_landing(
            lake.spark,
            paths,
            landing_zone,
            is_due=lambda batch: batch in interrupted_batches,
        ),
        settings,
    )


def resume_batches(
    lake: Lake, landing: Landing, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reprocess every RUNNING or FAILED batch from its landed files. Returns one row per such batch."""
    interrupted_batches = materialise_locally(
        filter_interrupted(lake.registry.read()).select("batch_id", "status")
    )
    batch_ids = collect_batch_ids(interrupted_batches)
    state_before = materialise_locally(
        with_row_count(
            interrupted_batches,
            filter_batches(lake.transactions(), batch_ids),
            "stale_rows",
        )
    )
    accepted_files = filter_batches(filter_accepted_files(landing), batch_ids)
    if resumable_batches := distinct_batch_ids(accepted_files):
        _run_with_batch_fallback(
            lake, landing, accepted_files, resumable_batches, settings
        )
    state_after = broadcast_join_on_batch(
        state_before.withColumnRenamed("status", "previous_status"),
        lake.registry.read(),
    )
    outcomes = with_row_count(
        state_after, filter_batches(lake.transactions(), batch_ids), "table_rows"
    ).select(
        "batch_id",
        "previous_status",
        "stale_rows",
        F.when(F.col("batch_id").isin(*resumable_batches), F.col("status"))
        .otherwise(NO_INPUT)
        .alias("outcome"),
        "input_records",
        "clean_records",
        "rejected_records",
        "table_rows",
    )
    return materialise_locally(outcomes).sort("batch_id")


def rebuild_missing_reports(
    reporter: Reporter, inventory: Inventory | None = None
) -> DataFrame:
    """Publish the missing reports of successful batches. Returns each report with its main CSV's ``data_rows``."""
    lake = reporter.lake
    inventory = inventory or Inventory.of_lake(lake)
    successful_batches = set(collect_batch_ids(filter_successful(reporter.registry)))
    _log_inconsistent_batches(successful_batches - inventory.clean_folders)
    missing_reports = _find_missing_reports(
        lake, successful_batches & inventory.clean_folders, inventory
    )
    reporter.publish(missing_reports)
    return count_published_rows(lake, missing_reports)


def _run_with_batch_fallback(
    lake: Lake,
    landing: Landing,
    accepted_files: DataFrame,
    batch_ids: Collection[str],
    settings: ReportSettings,
    missing_reports: Collection[ReportInstance] = (),
) -> DataFrame:
    """Run the batches together and, if that raises, retry each one individually, oldest first.

    Raises only if every attempt raises, or if publishing the ``missing_reports`` of other batches fails.
    """
    results, errors = [], []

    def try_run_batches(
        selected_ids: Collection[str], reports: Collection[ReportInstance] = ()
    ) -> None:
        try:
            results.append(
                _run_stages(
                    lake,
                    landing,
                    filter_batches(accepted_files, selected_ids),
                    settings,
                    reports,
                )
            )
        except Exception as error:
            log.exception("The attempt at %s broke off", ", ".join(selected_ids))
            errors.append(error)
            lake.reopen()

    try_run_batches(batch_ids, missing_reports)
    if errors and (len(batch_ids) > 1 or missing_reports):
        for batch in sorted(batch_ids):
            try_run_batches([batch])
    if not results:
        raise errors[-1]
    if errors:
        Reporter.of_lake(lake, settings).publish(missing_reports)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )


def _run_stages(
    lake: Lake,
    landing: Landing,
    accepted_files: DataFrame,
    settings: ReportSettings,
    missing_reports: Collection[ReportInstance],
) -> DataFrame:
    """Run all stages for the accepted files' batches. Returns their reconciliation counts and summary metrics."""
    tracker = AttemptTracker(lake, accepted_files)
    with tracker.stage("Cleaning"):
        reconciliation = clean_files(
            lake, landing.lines, accepted_files, landing.tallies
        )
        for counts in reconciliation.collect():
            tracker.note_counts(counts)
            if counts.verdict == UNBALANCED:
                tracker.fail(counts.batch_id, imbalance(counts))
            elif counts.verdict == ZERO_CLEAN:
                tracker.fail(counts.batch_id, "No clean rows")
    with tracker.stage("Loading and reporting"):
        lake.withdraw(tracker.failed())
        for batch, error_message in register_batches(
            lake, tracker.clean_counts()
        ).items():
            tracker.fail(batch, error_message)
        loaded_batches = list(tracker.clean_counts())
        reporter = Reporter.of_lake(lake, settings, tracker.hoped_for_registry())
        cleaned_batches = loaded_batches + collect_batch_ids(
            reconciliation.filter(F.col("verdict") == ZERO_CLEAN)
        )
        report_results, _ = run_concurrently(
            lake.spark,
            partial(
                reporter.publish,
                get_expected_reports(loaded_batches).union(missing_reports),
            ),
            partial(update_ledger, lake, landing, cleaned_batches),
        )
    tracker.succeed()
    return (
        broadcast_join_on_batch(
            reconciliation,
            _compute_summary_metrics(report_results, loaded_batches),
            "left",
        )
        if loaded_batches
        else reconciliation
    )


def _compute_summary_metrics(
    report_results: Mapping[ReportType, DataFrame], batch_ids: Collection[str]
) -> DataFrame:
    sales = filter_batches(report_results[WEEKLY], batch_ids).select(
        "batch_id", "total_sales"
    )
    holdout = report_results[EVALUATION].withColumnRenamed("eval_batch", "batch_id")
    return with_row_count(
        broadcast_join_on_batch(sales, holdout),
        report_results[RECOMMENDATIONS],
        "rule_count",
    )


def _log_inconsistent_batches(batch_ids: Collection[str]) -> None:
    for batch in sorted(batch_ids):
        log.error(
            "Batch %s is registered as SUCCESS, but its clean folder is gone; leaving it alone",
            batch,
        )


def _find_missing_reports(
    lake: Lake, successful_batches: Collection[str], inventory: Inventory
) -> set[ReportInstance]:
    return {
        report
        for report in get_expected_reports(successful_batches) - inventory.editions
        if not report.is_in(lake)
    }
